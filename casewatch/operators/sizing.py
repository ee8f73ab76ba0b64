"""Estimate a DataFrame's size from its query plan without running a job. PySpark has no public API for this."""

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def count_input_files(df: DataFrame) -> int:
    """Return the number of input files if the plan only projects and filters one table, otherwise 0."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return len(df._jdf.inputFiles()) if plan.nodeName() == "LogicalRelation" else 0
