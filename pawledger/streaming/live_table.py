"""Shared infrastructure for streaming jobs: the file source, checkpointing and restart behaviour."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pawledger.sinks.stored import StoredTable
from pawledger.sources.schemas import TABLES
from pawledger.sources.shelter import Shelter
from pawledger.storage import file_stream_options


def with_streaming_tables(
    shelter: Shelter, files_per_batch: int = 1000, **folders: str
) -> Shelter:
    """Return a copy of ``shelter`` that reads each named table as a Parquet file stream from the given folder."""

    def read_stream(table: str) -> DataFrame:
        reader = shelter.spark.readStream.schema(TABLES[table].schema)
        return reader.options(**file_stream_options(files_per_batch)).parquet(
            folders[table]
        )

    return shelter.with_tables(**{table: read_stream(table) for table in folders})


class LiveTable(ABC):
    """A persisted table that is updated incrementally from a stream.

    ``shelter`` provides the tables named in ``STREAMS`` as streams and the rest as static lookups. ``folder``
    holds the stored tables and the stream's checkpoint. Spark may replay a batch after a restart, so writes are
    idempotent: each stored table applies a batch only once.
    """

    STREAMS: tuple[str, ...]
    COLUMNS: str
    KEYS: tuple[str, ...]
    PARTITIONED_BY = "animal_id"

    def __init__(self, shelter: Shelter, folder: str) -> None:
        self.shelter = shelter
        self.folder = folder
        self._tables: list[StoredTable] = []
        self.result = self._stored(
            "result", self.COLUMNS, self.PARTITIONED_BY, self.KEYS
        )

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``merge``."""

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch of ``stream`` to the stored tables. By default, upsert it into the result table."""
        self.result.apply(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return the result table as of the last committed batch."""
        return self.result.read()

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or else process available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result table."""
        self.start().awaitTermination()
        return self.read()

    def _stored(
        self, name: str, schema: str, partition_col: str, keys: Sequence[str] = ()
    ) -> StoredTable:
        self._tables.append(
            StoredTable(
                self.shelter.spark, f"{self.folder}/{name}", schema, partition_col, keys
            )
        )
        return self._tables[-1]

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if any(table.has(batch_id) for table in self._tables):
            # On replay, merge skips committed writes, but Spark's state store advances only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        self.merge(batch_id, batch_df)
