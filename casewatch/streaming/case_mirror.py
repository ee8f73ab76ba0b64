"""Maintain a replica of the case table from its change feed."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from casewatch.files import Location
from casewatch.operators.changes import (
    apply_changes,
    get_latest_changes,
    drop_deleted_rows,
    with_tracking_columns,
    tracked_schema,
)
from casewatch.sinks.stored_table import StoredTable
from casewatch.sources.schemas import CASE_CHANGES, CASE_KEY, CASES, SCHEMAS
from casewatch.sources.tables import Source
from casewatch.streaming.job import STARTING_VERSION, StreamJob


class CaseMirror(StreamJob):
    """Upserts the latest change per case from each micro-batch, merging by event time."""

    name = "case_mirror"

    @cached_property
    def cases(self) -> StoredTable:
        return self.table(
            "cases",
            tracked_schema(SCHEMAS[CASES]),
            partial(apply_changes, key=CASE_KEY),
        )

    def prepare(self) -> None:
        if self.cases.version is None:
            self.cases.replace(
                with_tracking_columns(self.source.cases), STARTING_VERSION
            )

    def changes(self) -> DataFrame:
        return self.feed(CASE_CHANGES).drop("logged_at")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.cases.add(get_latest_changes(batch_df, CASE_KEY), version)

    def result(self) -> DataFrame:
        return drop_deleted_rows(self.cases.read()).select(
            *SCHEMAS[CASES].names, "change_id"
        )


def stream_case_upsert(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Update the case replica and return it, including the ID of the change that wrote each row."""
    return CaseMirror(spark, source, output).catch_up()
