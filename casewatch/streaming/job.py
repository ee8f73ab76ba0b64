"""Base class for the streaming jobs: change feed reads, checkpointing and versioned micro-batch writes.

These jobs accept arbitrarily late data, so a watermark could never evict rows from a state store.
State is kept in sorted tables instead, and each micro-batch reads only the pages containing its keys.
Writes are idempotent: each batch ID maps to a table version that is written only once, so a batch
that Spark replays after a restart is neither lost nor duplicated.
"""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casewatch import files
from casewatch.session import resolve_output_dir
from casewatch.sinks.stored_table import Merge, StoredTable
from casewatch.sources.tables import CaseTables, Source

log = logging.getLogger(__name__)

# Version 0 of a table is its initial state, and batch n writes version n + 1.
STARTING_VERSION = 0


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `<output>/<name>` and resumes from there."""

    name: str

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: files.Location | None = None,
        files_per_batch: int = 1000,
    ):
        self.spark = spark
        self.source = CaseTables(spark, source)
        self.folder = files.child(resolve_output_dir(spark, output), self.name)
        self._files_per_batch = files_per_batch

    def prepare(self) -> None:
        """Write the job's initial state, if any, unless a previous run already did."""

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write `version` of the job's tables. Must be idempotent, since a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def feed(self, table: str) -> DataFrame:
        return self.source.stream(table, self._files_per_batch)

    def table(
        self,
        name: str,
        schema: StructType | str,
        merge: Merge | None = None,
        order: str | None = None,
    ) -> StoredTable:
        return StoredTable(
            self.spark, files.child(self.folder, name), schema, merge, order=order
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '5 minutes'), or process the available files and stop."""
        changes = self.changes()
        self.prepare()
        checkpoint = files.child(self.folder, "checkpoint")
        writer = changes.writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(self._run_batch)
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, STARTING_VERSION + 1 + batch_id)
        log.info("%s: batch %d is stored", self.name, batch_id)
