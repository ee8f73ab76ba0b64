"""Route new and updated cases by the exclusion rules as they arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casewatch.files import Location
from casewatch.functions.rules import first_matching_rule
from casewatch.operators.changes import deduplicate_changes, drop_deleted_rows
from casewatch.operators.fold import union_by_name
from casewatch.session import staging
from casewatch.sinks.stored_table import StoredTable
from casewatch.sources.schemas import CASE_CHANGES, CASE_KEY, SCHEMAS
from casewatch.sources.tables import Source
from casewatch.streaming.job import StreamJob


class CaseScreening(StreamJob):
    """Appends each case insert or update once to the `kept` or `excluded` table. Rules are loaded at startup."""

    name = "case_screening"

    @cached_property
    def routes(self) -> dict[str, StoredTable]:
        schema = StructType(
            [*SCHEMAS[CASE_CHANGES], StructField("rule_id", LongType())]
        )
        return {
            route: self.table(route, schema, order="change_id")
            for route in ("kept", "excluded")
        }

    def changes(self) -> DataFrame:
        return drop_deleted_rows(self.feed(CASE_CHANGES)).withColumn(
            "rule_id", first_matching_rule(self.source.rules)
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        processed_changes = union_by_name(
            *[table.read(before=version) for table in self.routes.values()]
        )
        with staging(self.spark) as stage:
            new_changes = stage(deduplicate_changes(batch_df, processed_changes, stage))
            self.routes["kept"].add(
                new_changes.filter(F.col("rule_id").isNull()), version
            )
            self.routes["excluded"].add(
                new_changes.filter(F.col("rule_id").isNotNull()), version
            )

    def result(self) -> DataFrame:
        route_dfs = [
            table.read().withColumn("route", F.lit(route))
            for route, table in self.routes.items()
        ]
        return union_by_name(*route_dfs).select(
            "change_id", CASE_KEY, "route", "rule_id"
        )


def stream_case_screening(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Screen the available case changes and return each one's route and first matching rule."""
    return CaseScreening(spark, source, output).catch_up()
