"""Single-scan, low-shuffle aggregations over the task table, the largest source table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.dates import day
from casewatch.functions.predicates import is_in_progress
from casewatch.functions.text import normalize_text
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source

# 2**14 registers give a standard error of 0.8% using 8 kB per month.
SKETCH_PRECISION_BITS = 14


def approx_active_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Count tasks started per month and estimate their distinct cases, monthly and over a rolling 12 months.

    One HyperLogLog sketch is built per month. The rolling estimates come from the union of those sketches.
    """
    monthly_sketches = (
        CaseTables(spark, source)
        .tasks.filter(F.col(CASE_KEY).isNotNull() & F.col("startdato").isNotNull())
        .groupBy(F.trunc(day("startdato"), "month").alias("month"))
        .agg(
            F.count("*").alias("task_rows"),
            F.hll_sketch_agg(F.xxhash64(CASE_KEY), SKETCH_PRECISION_BITS).alias(
                "sketch"
            ),
        )
    )
    is_same_month = F.col("months_later") == 0
    return (
        monthly_sketches.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(11)))
        )
        .groupBy(F.add_months("month", "months_later").alias("month_start"))
        .agg(
            F.max(F.when(is_same_month, F.col("task_rows"))).alias("task_rows"),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("sketch"))).alias(
                "cases"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cases_12m"),
        )
        .filter(F.col("task_rows").isNotNull())
        .withColumn("cases_12m", F.greatest("cases", "cases_12m"))
    )


def approx_task_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p50, p90, p99 and maximum duration of finished tasks per title, as a basis for deadlines.

    Durations are whole days, so a histogram is smaller and faster than a quantile sketch. Each percentile
    is the shortest duration within which that share of tasks finished (the nearest-rank method).
    """
    days, task_count = F.col("days"), F.col("count")
    histogram = (
        CaseTables(spark, source)
        .tasks.withColumn("days", F.datediff(day("afsluttetdato"), day("startdato")))
        .filter(days >= 0)
        .groupBy(normalize_text("titel").alias("title"), days)
        .count()
    )
    title_window = Window.partitionBy("title")

    def compute_percentile(percent: int) -> Column:
        meets_threshold = 100 * F.col("finished_by_then") >= percent * F.col("finished")
        return F.min(F.when(meets_threshold, days)).alias(f"p{percent}_days")

    return (
        histogram.withColumn(
            "finished_by_then", F.sum(task_count).over(title_window.orderBy(days))
        )
        .withColumn("finished", F.sum(task_count).over(title_window))
        .groupBy("title")
        .agg(
            F.sum(task_count).alias("tasks"),
            compute_percentile(50),
            compute_percentile(90),
            compute_percentile(99),
            F.max(days).alias("max_days"),
        )
    )


def frequent_task_titles(
    spark: SparkSession, source: Source, min_percent: float = 1
) -> DataFrame:
    """Return titles used by at least `min_percent` of titled in-progress tasks, as candidates for new patterns.

    Counts are exact; map-side partial aggregation keeps the shuffle small.
    """
    counts = (
        CaseTables(spark, source)
        .tasks.filter(F.col("titel").isNotNull() & is_in_progress())
        .groupBy(normalize_text("titel").alias("title"))
        .agg(F.count("*").alias("task_rows"))
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("task_rows")).scalar()
    ).filter(F.col("task_rows") * 100 >= F.col("total_rows") * min_percent)
