"""Distribution of open cases by caseworker, type and age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults
from casewatch.functions.dates import day
from casewatch.functions.predicates import caseworker, is_unclosed, lacks_closing_date
from casewatch.functions.text import normalize_or_null
from casewatch.operators.fold import (
    MeasureGroup,
    any_row,
    min_value,
    union_by_name,
    sum_or_zero,
)
from casewatch.operators.joins import look_up
from casewatch.operators.ranking import top_n_per_group
from casewatch.plans.case_facts import (
    has_only_time_registration,
    open_detail_facts,
    filter_open_cases,
    aggregate_by_case,
    work_facts,
)
from casewatch.sources.schemas import CASE_KEY, CASEWORKERS
from casewatch.sources.tables import CaseTables, Source


def get_assignments(tables: CaseTables) -> DataFrame:
    """Aggregate open rows by caseworker and case, with the earliest opening date and the case's work facts."""
    unclosed_cases = tables.cases.filter(
        F.col(CASE_KEY).isNotNull() & is_unclosed()
    ).select(CASE_KEY, caseworker(), "sagsdato")
    facts = aggregate_by_case(
        open_detail_facts(tables.details), work_facts(tables.tasks)
    ).filter("has_open_detail")
    return (
        look_up(unclosed_cases, facts, CASE_KEY)
        .groupBy("sagsbehandler", CASE_KEY, "has_work", "has_other_work")
        .agg(F.min("sagsdato").alias("opened_at"))
    )


def caseworker_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count each caseworker's open cases, and how many have no work or only time registration in progress.

    `stalled_share` is the fraction of open cases in either category. Unassigned cases are grouped into one row, and a
    case whose rows list different caseworkers is counted under each of them.
    """
    tables = CaseTables(spark, source)
    teams = tables.read(CASEWORKERS).select(
        F.col("username").alias("sagsbehandler"), "team"
    )
    counts = {
        "open_cases": F.count("*"),
        "idle_cases": F.count_if(~F.col("has_work")),
        "time_only_cases": F.count_if(has_only_time_registration()),
    }
    stalled_share = (F.col("idle_cases") + F.col("time_only_cases")) / F.col(
        "open_cases"
    )
    return (
        get_assignments(tables)
        .groupBy("sagsbehandler")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .join(teams, "sagsbehandler", "left")
        .select("sagsbehandler", "team", *counts, stalled_share.alias("stalled_share"))
    )


def open_case_aging(
    spark: SparkSession, source: Source, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Count open cases by type and age band, by type, and in total, to show where old cases accumulate.

    Each case is counted once per grain, using its earliest date and, if its details conflict, the type that sorts first.
    """
    tables = CaseTables(spark, source)
    facts = aggregate_by_case(
        MeasureGroup(
            tables.cases,
            is_unclosed=any_row(is_unclosed()),
            opened=min_value(day("sagsdato")),
        ),
        MeasureGroup(
            tables.details,
            has_open_detail=any_row(lacks_closing_date()),
            sagsart=min_value(normalize_or_null("sagsart")),
        ),
    )
    age = F.datediff(F.lit(run_date), "opened")
    age_band = (
        F.when(age <= 90, "to_90")
        .when(age <= 365, "91_365")
        .when(age <= 730, "366_730")
        .when(age > 730, "over_730")
        .otherwise("unknown")
    )
    open_cases = facts.filter(F.col("is_unclosed") & F.col("has_open_detail")).select(
        "sagsart", age_band.alias("age_band"), F.lit(1).alias("cases")
    )
    grain = F.get(F.lit(["band", "type", None, "total"]), F.grouping_id().cast("int"))
    # A rollup over empty input has no grand total row, so add a placeholder row that does not affect the counts.
    return (
        union_by_name(open_cases, spark.range(1, numPartitions=1).select())
        .rollup("sagsart", "age_band")
        .agg(grain.alias("grain"), sum_or_zero("cases").alias("cases"))
        .filter((F.col("cases") > 0) | (F.col("grain") == "total"))
        .select("grain", "sagsart", "age_band", "cases")
    )


def review_sample(
    spark: SparkSession,
    source: Source,
    run_date: date = defaults.RUN_DATE,
    per_caseworker: int = 5,
) -> DataFrame:
    """Return a reproducible audit sample of each caseworker's open cases.

    The cases with the smallest SHA-256 digest of `<yyyyMMdd>:<case key>` are selected, so the sample
    is deterministic for a given run date and varies between dates.
    """
    tables = CaseTables(spark, source)
    hashed_cases = (
        filter_open_cases(
            tables.cases.select(CASE_KEY, "tilstand", caseworker()), tables.details
        )
        .select("sagsbehandler", CASE_KEY)
        .distinct()
        .withColumn(
            "lot", F.sha2(F.concat(F.lit(f"{run_date:%Y%m%d}:"), CASE_KEY), 256)
        )
    )
    sampled_cases = top_n_per_group(
        hashed_cases,
        "sagsbehandler",
        ["lot"],
        per_caseworker,
        position="draw_no",
        population="population",
    )
    return sampled_cases.select("sagsbehandler", "draw_no", CASE_KEY, "population")
