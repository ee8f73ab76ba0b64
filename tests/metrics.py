"""Helpers that run an action and collect its Spark task metrics."""

from collections.abc import Callable
from contextlib import suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of rows the action reads from files."""
    return _sum_stage_metric(spark, action, lambda stage: stage.inputRecords())


def rows_shuffled_or_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of rows the action shuffles or writes to files."""
    return _sum_stage_metric(
        spark, action, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


def bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the action's total shuffle write size in bytes."""
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteBytes())


def stages_without_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the action's stages that ran tasks but read no rows, such as schema inference stages."""
    return _sum_stage_metric(
        spark,
        action,
        lambda stage: stage.numCompleteTasks() > 0
        and stage.inputRecords() + stage.shuffleReadRecords() == 0,
    )


def _sum_stage_metric(
    spark: SparkSession,
    action: Callable[[], object],
    get_metric: Callable[[JavaObject], int],
) -> int:
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    total = 0
    for stage_id in stage_ids:
        # Spark evicts skipped stages from the status store early. They did no work, so they are safe to ignore.
        with suppress(Py4JJavaError):
            total += get_metric(context.statusStore().lastStageAttempt(stage_id))
    return total
