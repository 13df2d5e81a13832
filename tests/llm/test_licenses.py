from __future__ import annotations

import random
import re
from pathlib import Path

import pytest

from pawledger.llm.license_knowledge import LICENSE_RULES
from pawledger.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose
from tests.support.compare import collect_sorted_rows

BSD_HEADER = """/*
 * Copyright (c) 2020 Example, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
BSD_THIRD_CLAUSE = " * 3. Neither name may be used to endorse or promote products without prior written permission.\n"
DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.\n */'
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GPL_HEADER = """# You can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation, either version 2
# of the License, or (at your option) any later version."""

CASES = {
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "RELEASED  UNDER THE\nMIT LICENCE": (["MIT"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under the LGPL v2.1.": (["LGPL-2.1-only"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "a | b |\nLicensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Available under a Creative\nCommons Attribution-ShareAlike 3.0 notice.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Some-note)\nint x;": (
        ["MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    GPL_HEADER: (["GPL-2.0-or-later"], "copyleft"),
    BSD_HEADER + DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_HEADER + BSD_THIRD_CLAUSE + DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    (BSD_HEADER + BSD_THIRD_CLAUSE)
    .replace("1.", "-")
    .replace("2.", "-")
    .replace("3.", "-"): (["BSD-3-Clause"], "permissive"),
    f"{MIT_GRANT} {MIT_NOTICE}": (["MIT"], "permissive"),
    f"{MIT_NOTICE} {MIT_GRANT}": ([], "unknown"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "We discussed the Apache License, Version 2.0 at lunch.": ([], "unknown"),
    "Licensed under the Apache License, Version 2.0, except the data, which is licensed under CC BY-NC 4.0.": (
        ["Apache-2.0", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Licensed under LGPL v2.1, MPL 1.1 or GPLv2 or later.": (
        ["LGPL-2.1-only", "MPL-1.1", "GPL-2.0-or-later"],
        "copyleft",
    ),
    "Licensed under the MIT License, which is compatible with the GPL.": (
        ["MIT"],
        "permissive",
    ),
    "Code is licensed under MIT and weights are licensed under the Example Research License.": (
        ["MIT", "Unrecognised"],
        "unknown",
    ),
    "This file isn't licensed under the MIT License.": ([], "unknown"),
    "It can’t be distributed under the GPL or the MIT License.": ([], "unknown"),
    "// All rights reserved.\n// Use of this code is governed by a BSD-style\n// license.": (
        ["BSD"],
        "permissive",
    ),
    "Licensed under CC BY-NC.": (["CC-BY-NC"], "restricted"),
    "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nAll Rights Reserved.": (
        ["MPL-1.1"],
        "copyleft",
    ),
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": (
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    "The car is reliable. Human rights matter to everyone. She asked for permission.": (
        [],
        "none",
    ),
    "licensed under MIT or " * 20_000: (["MIT"], "permissive"),
    "Er kam mit der Bahn.": ([], "none"),
    generate_prose(20_000, 1)
    + "\nLicensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
}

# Full license texts installed by Debian-based distributions.
LICENCE_FOLDER = Path("/usr/share/common-licenses")
LICENCE_FILES = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "Artistic": ("Artistic", "copyleft"),
    "BSD": ("BSD-3-Clause", "permissive"),
    "CC0-1.0": ("CC0-1.0", "permissive"),
    "GFDL-1.3": ("GFDL-1.3-only", "copyleft"),
    "GPL-2": ("GPL-2.0-only", "copyleft"),
    "GPL-3": ("GPL-3.0-only", "copyleft"),
    "LGPL-2.1": ("LGPL-2.1-only", "copyleft"),
    "LGPL-3": ("LGPL-3.0-only", "copyleft"),
    "MPL-1.1": ("MPL-1.1", "copyleft"),
    "MPL-2.0": ("MPL-2.0", "copyleft"),
}

IDENTIFIERS = {
    MIT_GRANT: ["MIT_PERMISSION"],
    MIT_NOTICE: ["MIT_NOTICE"],
    'It is provided "as is", without warranty.': ["NO_WARRANTY"],
    "Redistribution and use in source and binary forms are permitted.": [
        "BSD_PERMISSION"
    ],
    "Redistributions of source code must retain this.": ["BSD_SOURCE"],
    "Redistributions in binary form must reproduce this.": ["BSD_BINARY"],
    "No name may be used to endorse or promote products without permission.": [
        "BSD_ENDORSEMENT"
    ],
    "Released under the GPL v3 or the Artistic License 2.0, all rights reserved.": [
        "GPL:3.0",
        "ARTISTIC:2.0",
        "RIGHTS_RESERVED",
    ],
    "All rights reserved.": ["RIGHTS_RESERVED"],
    "Ask about licensing.": ["UNKNOWN"],
    "The weather is reliable.": [],
}


def reference_licenses(identifiers: list[str]) -> list[str]:
    """Match each rule against the sentence identifiers, replacing every matched sequence with the rule's license."""
    items = [(*identifier.partition(":")[::2], None) for identifier in identifiers]
    for pattern, license_name in LICENSE_RULES:
        for start in range(len(items)):
            end = start
            for token in pattern.split():
                if end < len(items) and items[end][0] == token.rstrip("?"):
                    end += 1
                elif not token.endswith("?"):
                    break
            else:
                items[start:end] = [(None, None, license_name.format(items[start][1]))]
    licenses = list(
        dict.fromkeys(license_name for *_, license_name in items if license_name)
    )
    return [name for name in licenses if name != "All-Rights-Reserved"] or licenses


@pytest.fixture(scope="module")
def scanned(docs_of) -> dict[str, tuple]:
    rows = (
        scan_licenses(docs_of(list(CASES)))
        .select("text", "licenses", "usage", "legal_sentences")
        .collect()
    )
    return {text: result for text, *result in rows}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_and_usage(scanned, text):
    assert tuple(scanned[text][:2]) == CASES[text]


def test_sentences_are_reported_in_order(scanned):
    assert scanned[BSD_HEADER + DISCLAIMER][2][-4:] == [
        "BSD_PERMISSION",
        "BSD_SOURCE",
        "BSD_BINARY",
        "NO_WARRANTY",
    ]


@pytest.mark.skipif(
    not LICENCE_FOLDER.is_dir(), reason="This system has no folder of common licences."
)
def test_identifies_full_license_texts(docs_of):
    texts = [
        (LICENCE_FOLDER / name).read_text(encoding="utf-8") for name in LICENCE_FILES
    ]
    actual = collect_sorted_rows(
        scan_licenses(docs_of(texts)), "doc_id", "licenses", "usage"
    )
    assert [(*licenses[:1], usage) for _, licenses, usage in actual] == list(
        LICENCE_FILES.values()
    )


def test_random_sentence_sequences_match_reference(docs_of):
    rng = random.Random(1)
    sentences = list(IDENTIFIERS)
    sequences = [
        [
            sentence
            for start in rng.choices(range(len(sentences)), k=3)
            for sentence in sentences[start:][: rng.randrange(5)]
        ]
        for _ in range(400)
    ]
    wrapped_texts = [
        re.sub(" ", lambda _: rng.choice([" ", " ", "  ", "\n", "\n# "]), " ".join(seq))
        for seq in sequences
    ]
    expected = [
        [name for sentence in seq for name in IDENTIFIERS[sentence]]
        for seq in sequences
    ]
    actual = collect_sorted_rows(
        scan_licenses(docs_of(wrapped_texts)), "doc_id", "legal_sentences", "licenses"
    )
    assert actual == [
        (doc_id, names, reference_licenses(names))
        for doc_id, names in enumerate(expected)
    ]


def test_edge_case_rows(odd_docs):
    actual = collect_sorted_rows(
        scan_licenses(odd_docs), "licenses", "usage", "n_unknown_sentences", "row"
    )
    assert actual == [([], "none", 0, "own")] * len(EDGE_CASE_ROWS)


def test_empty_input(no_docs):
    assert scan_licenses(no_docs).isEmpty()
