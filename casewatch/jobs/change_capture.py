"""Snapshot-based change data capture (CDC) for a case database that only supports full extracts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults, files
from casewatch.errors import BusinessError
from casewatch.jobs.snapshot import snapshot_folder, take_snapshot
from casewatch.operators.fold import union_by_name
from casewatch.operators.joins import look_up
from casewatch.operators.sizing import estimate_size_bytes
from casewatch.operators.skew import find_hot_keys, lookup_value
from casewatch.plans.as_of import source_as_of
from casewatch.session import run_concurrently, resolve_output_dir, staging
from casewatch.sinks.publication import publishing
from casewatch.sinks.report_folder import dated_name
from casewatch.sources.schemas import CASE_KEY, CASES, TASKS
from casewatch.sources.tables import CaseTables, Source

RECORD_KEYS = {CASES: CASE_KEY, TASKS: "task_id"}
_RECORD_SCHEMA = "record_key string, operation string, changed_columns array<string>"
# Rows are several times larger in memory than on disk, and each task should sort its partition without spilling.
_STORED_BYTES_PER_TASK = 16 * 2**20


def capture_changes(
    spark: SparkSession, output: files.Location, old_date: date, new_date: date
) -> DataFrame:
    """Compare the stored snapshots for two dates and return one row per changed record.

    A record is all rows sharing a key, with null treated as one key. Values are compared exactly and duplicate rows
    are ignored. The changes overwrite `<new_date> changes since <old_date>`, where each table includes all rows from
    the new snapshot for its inserted and updated records.
    """
    old_tables, new_tables = (
        CaseTables(spark, snapshot_folder(output, day)) for day in (old_date, new_date)
    )
    output_name = dated_name(new_date, f"changes since {old_date:%Y%m%d}")
    with publishing(spark, output) as staging_dir:

        def write_table_changes(table: str) -> None:
            folder = files.child(staging_dir, output_name, f"{table}.parquet")
            _write_changes(
                old_tables.read(table),
                new_tables.read(table),
                RECORD_KEYS[table],
                folder,
            )

        run_concurrently(spark, write_table_changes, RECORD_KEYS)

    def read_table_changes(table: str) -> DataFrame:
        changes_df = spark.read.schema(_RECORD_SCHEMA).parquet(
            files.child(output, output_name, f"{table}.parquet")
        )
        return changes_df.select(
            F.lit(table).alias("table_name"),
            "record_key",
            "operation",
            "changed_columns",
        )

    return union_by_name(*map(read_table_changes, RECORD_KEYS)).distinct()


def snapshot_change_capture(
    spark: SparkSession,
    source: Source,
    output: files.Location | None = None,
    run_date: date = defaults.LATER_RUN_DATE,
    snapshot_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Snapshot cases and tasks before and after applying the full change feeds, then diff the two snapshots."""
    if run_date <= snapshot_date:
        raise BusinessError(
            f"the run date must be after {snapshot_date}, the date of the source's snapshot"
        )
    output = resolve_output_dir(spark, output)
    take_snapshot(spark, source, output, snapshot_date, RECORD_KEYS)
    take_snapshot(spark, source_as_of(spark, source), output, run_date, RECORD_KEYS)
    return capture_changes(spark, output, snapshot_date, run_date)


def _write_changes(old_df: DataFrame, new_df: DataFrame, key: str, folder: str) -> None:
    """Write the diff of two snapshots. Each record is compared within one partition, except for hot keys."""
    columns = old_df.columns
    combined_df = union_by_name(
        old_df.withColumn("was", F.lit(True)), new_df.withColumn("now", F.lit(True))
    )
    hot_keys = {
        hot_key.value: hot_key.slices for hot_key in find_hot_keys(key, combined_df)
    }
    is_hot = lookup_value(F.col(key), hot_keys).isNotNull()
    with staging(old_df.sparkSession) as stage:
        changes_df = _diff_collected_records(combined_df.filter(~is_hot), key, columns)
        if hot_keys:
            # This form of `is_hot` can be pushed down to Parquet, which then skips pages without hot keys.
            is_non_null_hot_key = F.col(key).isin(
                [value for value in hot_keys if value is not None]
            )
            skewed_df = combined_df.filter(
                is_non_null_hot_key | (F.col(key).isNull() & F.lit(None in hot_keys))
            )
            changes_df = union_by_name(
                changes_df, _diff_skewed_records(skewed_df, key, columns, stage)
            )
        files.writer_with_success_marker(changes_df).parquet(folder)


def _diff_collected_records(
    combined_df: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Collect each record's rows in a single shuffle and keep only the changed records."""
    old_rows, new_rows = F.col("was"), F.col("now")
    num_partitions = max(
        combined_df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(combined_df) // _STORED_BYTES_PER_TASK,
    )

    def collect_rows(flag_col: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col(flag_col), F.struct(*columns)))
        ).alias(flag_col)

    def get_name_if_changed(col_name: str) -> Column:
        old_values, new_values = (
            F.sort_array(F.array_distinct(rows[col_name]))
            for rows in (old_rows, new_rows)
        )
        return F.when(
            (F.col("operation") == "update") & (old_values != new_values), col_name
        )

    # Most keys have one row per snapshot, so partial aggregation before the shuffle would not help.
    records_df = (
        combined_df.repartition(num_partitions, key)
        .groupBy(key)
        .agg(collect_rows("was"), collect_rows("now"))
    )
    return (
        records_df.filter(old_rows != new_rows)
        .withColumn(
            "operation", _change_operation(F.size(old_rows) > 0, F.size(new_rows) > 0)
        )
        .select(
            F.col(key).cast("string").alias("record_key"),
            "operation",
            F.array_compact(F.array(*map(get_name_if_changed, sorted(columns)))).alias(
                "changed_columns"
            ),
            new_rows,
        )
        .select("record_key", "operation", "changed_columns", F.inline_outer(new_rows))
    )


def _diff_skewed_records(
    combined_df: DataFrame,
    key: str,
    columns: list[str],
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Diff records by aggregating rather than collecting their rows, so a hot key cannot overload one task."""
    in_old, in_new = F.col("was"), F.col("now")
    # Build a null-safe join key, since the record key itself can be null.
    join_key = F.coalesce(F.concat(F.lit(":"), F.col(key).cast("string")), F.lit(""))
    deduplicated_df = stage(
        combined_df.groupBy(*columns)
        .agg(*_presence_flags())
        .withColumn("record", join_key)
    )
    changed_keys_df = stage(
        deduplicated_df.groupBy("record", F.col(key).cast("string").alias("record_key"))
        .agg(*_presence_flags(), F.bool_or(in_old != in_new).alias("differs"))
        .filter("differs")
        .select(
            "record", "record_key", _change_operation(in_old, in_new).alias("operation")
        )
    )
    unpivot_structs = [
        F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value"))
        for name in columns
    ]
    changed_columns_df = (
        look_up(
            deduplicated_df,
            changed_keys_df.filter(F.col("operation") == "update"),
            "record",
            "left_semi",
        )
        .select("record", in_old, in_new, F.inline(F.array(*unpivot_structs)))
        .groupBy("record", "name", "value")
        .agg(*_presence_flags())
        .filter(in_old != in_new)
        .groupBy("record")
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
    )
    # Once materialized, this result is known to be small, so the join needs no sampling or shuffle.
    change_summary_df = stage(
        changed_keys_df.join(changed_columns_df, "record", "left")
    )
    upserts_df = look_up(deduplicated_df.filter(in_new), change_summary_df, "record")
    return union_by_name(
        upserts_df, changed_keys_df.filter(F.col("operation") == "delete")
    ).select(
        "record_key",
        "operation",
        F.coalesce("names", F.array()).alias("changed_columns"),
        *columns,
    )


def _change_operation(in_old: Column, in_new: Column) -> Column:
    return F.when(~in_old, "insert").when(~in_new, "delete").otherwise("update")


def _presence_flags() -> list[Column]:
    return [
        F.coalesce(F.bool_or(flag_col), F.lit(False)).alias(flag_col)
        for flag_col in ("was", "now")
    ]
