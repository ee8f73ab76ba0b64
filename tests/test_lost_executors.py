"""Check that partitioning is deterministic when shuffle output is recomputed after executor loss."""

import pytest
from pyspark import SparkContext

from casewatch.catalog import QUERIES
from tests.comparison import bag


def simulate_shuffle_loss(sc: SparkContext) -> None:
    tracker = sc._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_statuses = tracker.shuffleStatuses().values().iterator()
    while shuffle_statuses.hasNext():
        shuffle_statuses.next().removeOutputsOnExecutor(
            sc.getConf().get("spark.executor.id")
        )
    tracker.incrementEpoch()


@pytest.mark.parametrize(
    "name",
    ["case_task_listing", "case_register", "date_order_violations", "unattended_cases"],
)
def test_partitions_are_unchanged_after_shuffle_recomputation(
    spark, odd_tables, as_if_large, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitions = QUERIES[name](spark, odd_tables).rdd.glom()
    before = list(map(bag, partitions.collect()))
    simulate_shuffle_loss(spark.sparkContext)
    assert len(before) > 1
    assert list(map(bag, partitions.collect())) == before


def test_shuffle_loss_exposes_nondeterministic_partitioning(spark):
    salted_df = spark.range(100).selectExpr(
        "id", "reflect('java.lang.Math', 'random') AS salt"
    )
    partitions = salted_df.repartition(4, "salt").drop("salt").rdd.glom()
    before = list(map(bag, partitions.collect()))
    simulate_shuffle_loss(spark.sparkContext)
    assert list(map(bag, partitions.collect())) != before
