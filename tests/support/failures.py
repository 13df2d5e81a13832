"""Fault injection helpers, such as failing a job after it writes data but before it writes the commit marker."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq

from pawledger import storage


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


def fail_on_marker(pattern: str) -> AbstractContextManager:
    """Patch marker writes to raise ``Stopped`` when the marker path matches ``pattern``."""
    original_leave_marker = storage.leave_marker

    def write_marker_or_fail(spark, location: str, text: str = "") -> None:
        if re.search(pattern, location):
            raise Stopped(location)
        original_leave_marker(spark, location, text)

    return mock.patch.object(storage, "leave_marker", write_marker_or_fail)


def corrupt_files(files: Iterable[Path], column: str, value) -> list[str]:
    """Corrupt the Parquet files that contain ``value`` in ``column`` and return their names."""
    matching_files = [
        file for file in files if value in pq.read_table(file)[column].to_pylist()
    ]
    assert matching_files
    for file in matching_files:
        file.write_text("damaged")
    return [file.name for file in matching_files]
