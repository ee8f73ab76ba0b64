"""Build a short worklist of stalled cases for each caseworker."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults, files
from casewatch.analytics.workload import get_assignments
from casewatch.operators.ranking import top_n_per_group
from casewatch.plans.case_facts import has_only_time_registration
from casewatch.session import materialize, resolve_output_dir, get_shuffle_partitions
from casewatch.sinks.publication import publishing
from casewatch.sinks.report_folder import dated_name
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source


def caseworker_worklists(
    spark: SparkSession,
    source: Source,
    output: files.Location | None = None,
    run_date: date = defaults.RUN_DATE,
    list_length: int = 10,
) -> DataFrame:
    """Write and return each caseworker's oldest open cases that have only time registration in progress.

    Output is partitioned as `<yyyyMMdd> worklists/caseworker=<name>`. A rerun replaces all of the date's
    partitions once the new ones are complete, removing the worklists of caseworkers with no remaining matches.
    """
    candidates_df = get_assignments(CaseTables(spark, source)).filter(
        F.col("sagsbehandler").isNotNull() & has_only_time_registration()
    )
    oldest_first = [F.asc_nulls_last("opened_at"), CASE_KEY]
    ranked_df = top_n_per_group(
        candidates_df,
        "sagsbehandler",
        oldest_first,
        list_length,
        position="list_no",
        population="candidates",
    )
    worklists_df = materialize(
        ranked_df.select(
            "sagsbehandler", "list_no", CASE_KEY, "opened_at", "candidates"
        )
    )

    # There are many small worklists, so set the partition count to parallelize the write regardless of data size.
    partitioned_df = (
        worklists_df.withColumn("caseworker", _folder_name(F.col("sagsbehandler")))
        .repartition(get_shuffle_partitions(spark), "caseworker")
        .sortWithinPartitions("caseworker", "list_no")
    )
    with publishing(spark, resolve_output_dir(spark, output)) as staging_dir:
        folder = files.child(staging_dir, dated_name(run_date, "worklists"))
        files.writer_with_success_marker(partitioned_df).partitionBy(
            "caseworker"
        ).parquet(folder)
    return worklists_df


def _folder_name(username: Column) -> Column:
    """Return the username, or its SHA-256 hash if it is not a portable directory name."""
    return F.when(username.rlike(r"^[a-z0-9][a-z0-9 ._-]{0,62}\z"), username).otherwise(
        F.sha2(username, 256)
    )
