"""Tests that the generic operators match their plain Spark equivalents and spread hot keys across partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators import joins, skew, timeline
from casewatch.operators.changes import (
    apply_changes,
    drop_deleted_rows,
    with_tracking_columns,
)
from casewatch.operators.components import connected_components
from casewatch.operators.fold import (
    MeasureGroup,
    any_row,
    distinct_values,
    aggregate_by_key,
    min_value,
    total,
)
from casewatch.operators.number_sets import BitsetLayout
from casewatch.operators.ranges import with_range_number
from casewatch.operators.ranking import sort_by, sort_with_rank, top_n_per_group
from tests.comparison import bag

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(autouse=True)
def keep_partitions_apart(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def create_keyed_df(spark, index_column: str, key_counts: dict) -> DataFrame:
    """Create a DataFrame with the given number of rows per key and a sequential index in `index_column`."""
    keys = Counter(key_counts).elements()
    return spark.createDataFrame(
        [(key, i) for i, key in enumerate(keys)], f"key string, {index_column} int"
    )


def uniform_key_counts(start: int, stop: int) -> dict[str, int]:
    return {f"k{i}": 1 for i in range(start, stop)}


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_aggregate_by_key_combines_tables_without_fan_out(spark):
    left_df = create_keyed_df(spark, "x", {"a": 2, "b": 1, None: 1})
    right_df = create_keyed_df(spark, "y", {"a": 3, "c": 1})
    aggregated_df = aggregate_by_key(
        "key",
        MeasureGroup(
            left_df,
            rows=total(F.lit(1)),
            has_one=any_row(F.col("x") == 1),
            least=min_value(F.col("x")),
        ),
        MeasureGroup(right_df, values=distinct_values(F.col("y") % 2)),
    )
    assert sorted(aggregated_df.collect()) == [
        ("a", 2, True, 0, [0, 1]),
        ("b", 1, False, 2, []),
        ("c", 0, False, None, [1]),
    ]


def test_find_hot_keys_splits_all_keys_above_threshold(spark, configure):
    configure(skew.ROWS_PER_SLICE_SETTING, 10)
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 15000 THEN id % 500 WHEN id < 18000 THEN -1 ELSE id END key"
    )
    configure("spark.sql.shuffle.partitions", 40)
    assert {
        hot_key.value for hot_key in skew.find_hot_keys("key", df) if hot_key.slices > 1
    } == set(range(-1, 500))
    # With two shuffle partitions, 500 keys of 30 rows each balance out without salting.
    configure("spark.sql.shuffle.partitions", 2)
    assert [hot_key.value for hot_key in skew.find_hot_keys("key", df)] == [-1]


def test_find_hot_keys_detects_keys_and_skewed_side_from_sample(spark, configure):
    configure(skew.ROWS_PER_SLICE_SETTING, 5_000)
    id_col = F.col("id")
    left_df = spark.range(90_000).select(F.when(id_col % 3 > 0, id_col).alias("key"))
    right_df = spark.range(90_000).select(
        F.when(id_col % 3 == 0, 7).otherwise(id_col).alias("key")
    )
    hot_keys = skew.find_hot_keys("key", left_df, right_df)
    assert {(hot_key.value, hot_key.side) for hot_key in hot_keys} == {
        (None, 0),
        (7, 1),
    }
    assert all(5 <= hot_key.slices <= 8 for hot_key in hot_keys)


def test_find_hot_keys_detects_keys_clustered_in_single_files(
    spark, configure, tmp_path
):
    configure(skew.ROWS_PER_SLICE_SETTING, 1_000)
    clustered_df = spark.range(40_000, numPartitions=8).selectExpr(
        "-1 - id div 5000 AS id"
    )
    spark.range(5_200, numPartitions=520).union(clustered_df).toDF("key").write.parquet(
        f"{tmp_path}/keys"
    )
    hot_keys = skew.find_hot_keys("key", spark.read.parquet(f"{tmp_path}/keys"))
    assert sorted(hot_key.value for hot_key in hot_keys) == list(range(-8, 0))


def test_salt_is_independent_of_row_order_within_partition(spark):
    ascending_df = spark.range(0, 100, 1, numPartitions=1)
    descending_df = spark.range(99, -1, -1, numPartitions=1)
    ascending_salts, descending_salts = (
        dict(df.select("id", skew.deterministic_salt(df, 5)).collect())
        for df in (ascending_df, descending_df)
    )
    assert ascending_salts == descending_salts
    assert set(ascending_salts.values()) == set(range(5))


def test_duplicate_rows_get_different_salt_per_partition(spark):
    duplicates_df = spark.range(600, numPartitions=6).select(
        F.lit("same").alias("value")
    )
    assert bag(duplicates_df.select(skew.deterministic_salt(duplicates_df, 6))) == {
        (salt,): 100 for salt in range(6)
    }


def test_look_up_spreads_duplicates_from_one_file_across_partitions(spark, tmp_path):
    create_keyed_df(spark, "x", {"hot": 600}).drop("x").coalesce(1).write.parquet(
        f"{tmp_path}/copies"
    )
    joined_df = joins.look_up(
        spark.read.parquet(f"{tmp_path}/copies"),
        create_keyed_df(spark, "y", {"hot": 1}),
        "key",
    )
    assert bag(joined_df) == {("hot", 0): 600}
    assert max_partition_fraction(joined_df) < 0.28


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_look_up_splits_hot_and_null_keys(spark, how):
    df = create_keyed_df(
        spark, "x", {"hot": 400, "unknown": 400, None: 400} | uniform_key_counts(0, 100)
    )
    lookup_df = create_keyed_df(
        spark, "y", {"hot": 1, None: 1} | uniform_key_counts(50, 150)
    )
    joined_df = joins.look_up(df, lookup_df, "key", how)
    assert bag(joined_df) == bag(df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.28


def test_semi_and_anti_joins_preserve_duplicate_counts(spark):
    df = create_keyed_df(spark, "x", {"hot": 50, "twice": 2, "out": 1, None: 2}).select(
        F.lit(0).alias("x"), "key"
    )
    members_df = create_keyed_df(spark, "y", {"hot": 3, "twice": 50, None: 1})
    assert bag(joins.semi_join(df, members_df, "key")) == {
        (0, "hot"): 50,
        (0, "twice"): 2,
    }
    assert bag(joins.anti_join(df, members_df, "key")) == {(0, "out"): 1, (0, None): 2}


@pytest.mark.parametrize(
    ("join", "how"), [(joins.pair_rows, "inner"), (joins.pair_or_keep_rows, "left")]
)
def test_salted_join_splits_hot_keys_on_either_side(spark, join, how):
    left_df = create_keyed_df(
        spark,
        "x",
        {"left": 300, "right": 2, "both": 20, "alone": 60, None: 60}
        | uniform_key_counts(0, 100),
    )
    right_df = create_keyed_df(
        spark,
        "y",
        {"left": 2, "right": 300, "both": 25, "orphan": 60, None: 60}
        | uniform_key_counts(50, 150),
    )
    joined_df = join(left_df, right_df, "key")
    assert bag(joined_df) == bag(left_df.join(right_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.28


def test_left_join_adds_no_rows_when_duplicates_leave_salt_buckets_empty(spark):
    left_df = create_keyed_df(spark, "x", {"hot": 1})
    right_df = create_keyed_df(spark, "y", {"hot": 300}).withColumn("y", F.lit(7))
    assert bag(joins.pair_or_keep_rows(left_df, right_df, "key")) == {
        ("hot", 0, 7): 300
    }


@pytest.mark.parametrize(("member_rows", "other_rows"), [(100, 200), (1, 200), (1, 1)])
def test_join_for_members_drops_non_member_keys_regardless_of_skew(
    spark, member_rows, other_rows
):
    left_df = create_keyed_df(
        spark, "x", {"in": member_rows, "out": other_rows} | uniform_key_counts(0, 20)
    )
    right_df = create_keyed_df(
        spark, "y", {"in": 3, "out": other_rows} | uniform_key_counts(0, 20)
    )
    members_df = create_keyed_df(spark, "z", {"in": 1} | uniform_key_counts(10, 30))
    assert bag(joins.join_for_members(left_df, right_df, members_df, "key")) == bag(
        left_df.join(members_df, "key").join(right_df, "key")
    )


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 4, 8], [0, 2, 3, 5, 7, 8, 9]])
def test_range_number_counts_cut_points_below_value(spark, cuts):
    bucketed_df = with_range_number(spark.range(-1, 11), F.col("id"), cuts, "range")
    assert dict(bucketed_df.collect()) == {
        value: sum(cut < value for cut in cuts) for value in range(-1, 11)
    }


def test_sort_by_spreads_hot_key_across_partitions(spark):
    sorted_df = sort_by(
        create_keyed_df(spark, "x", {"k5": 600, None: 5} | uniform_key_counts(10, 400)),
        "key",
    )
    keys = [row.key for row in sorted_df.collect()]
    assert keys == [None] * 5 + sorted(keys[5:])
    assert max_partition_fraction(sorted_df) < 0.28


def test_sort_with_rank_orders_by_code_point_and_ranks_ties_equally(spark):
    key_counts = {
        "S2023-9": 500,
        None: 400,
        "S2023-118": 2,
        "": 1,
        "\N{FULLWIDTH TILDE}": 1,
        "🏗": 1,
    } | uniform_key_counts(0, 300)
    ranked_df = sort_with_rank(create_keyed_df(spark, "x", key_counts), "key", "rank")
    keys = sorted(
        Counter(key_counts).elements(), key=lambda key: (key is not None, key)
    )
    assert [(row.key, row.rank) for row in ranked_df.collect()] == [
        (key, keys.index(key) + 1) for key in keys
    ]
    assert max_partition_fraction(ranked_df) < 0.28


def test_top_n_per_group_matches_window_function(spark):
    df = create_keyed_df(spark, "x", {"hot": 300, None: 20, "small": 2})
    window = Window.partitionBy("key")
    baseline_df = df.withColumns(
        {
            "size": F.count("*").over(window),
            "no": F.row_number().over(window.orderBy(F.desc("x"))),
        }
    )
    top_df = top_n_per_group(
        df, "key", [F.desc("x")], 3, position="no", population="size"
    )
    assert bag(top_df) == bag(baseline_df.filter("no <= 3"))


def test_timeline_scan_carries_state_across_hot_key_blocks(spark):
    start = F.lit("2025-01-01").cast("timestamp_ntz")
    df = create_keyed_df(
        spark, "x", {"hot": 600, "warm": 80, "cold": 3, "single": 1}
    ).withColumn("at", start + F.make_dt_interval(mins=F.col("x") * 37 % 701))
    x = F.col("x")
    window = Window.partitionBy("key").orderBy("at")
    scanned_df = timeline.Timeline(df, "key", "at").scan(
        df,
        before=timeline.lag(x),
        after=timeline.lead(x),
        evens=timeline.running_count(x % 2 == 0),
    )
    baseline_df = df.select(
        "*",
        *[expr.over(window) for expr in (F.lag(x), F.lead(x), F.count_if(x % 2 == 0))],
    )
    assert bag(scanned_df) == bag(baseline_df)
    assert (
        max_partition_fraction(scanned_df) < 0.5 < max_partition_fraction(baseline_df)
    )


def test_bitsets_span_multiple_words_and_ignore_out_of_range_values(spark):
    intervals = [
        ("a", -9, 0),
        ("a", 60, 62),
        ("a", 122, 999),
        ("a", 90, 80),
        ("b", -999, 999),
        ("c", 200, 300),
    ]
    df = spark.createDataFrame(intervals, "key string, first int, last int")
    layout = BitsetLayout(first=-1, last=130)
    members_df = (
        aggregate_by_key(
            "key",
            MeasureGroup(df, **layout.union("days", F.col("first"), F.col("last"))),
        )
        .withColumn("number", F.explode(F.sequence(F.lit(-1), F.lit(130))))
        .filter(layout.holds("days", F.col("number")))
        .select("key", "number")
    )
    assert set(members_df.collect()) == {
        (key, n)
        for key, first, last in intervals
        for n in range(-1, 131)
        if first <= n <= last
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(3).sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:895]
    ring = nodes[895:]
    edges = [
        *zip(chain, chain[1:]),
        *[(node, max(star)) for node in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [(-1, -1), edges[0], edges[0][::-1]]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert bag(components_df) == bag(
        (node, min(component), len(component))
        for component in (chain, star, ring)
        for node in component
    )


@pytest.mark.parametrize(
    "deliveries",
    [[[0, 1, 2, 3, 4, 5]], [[1, 3, 5], [0, 2, 4]], [[0, 2, 4], [1, 3, 5, 5], [0, 2]]],
    ids=["at once", "winners first", "with repeats"],
)
def test_apply_changes_is_order_independent_and_idempotent(spark, deliveries):
    noon = datetime(2025, 1, 1, 12)
    hour = timedelta(hours=1)
    changes = [
        ("a", "older, logged later", 9, noon, False),
        ("a", "newer", 1, noon + hour, False),
        ("b", "saved", 2, noon, False),
        ("b", None, 3, noon, True),
        ("c", None, 4, noon, True),
        ("c", "back again", 5, noon + hour, False),
    ]
    snapshot = [
        ("a", "one"),
        ("a", "two"),
        ("d", "kept"),
        ("d", "kept"),
        (None, "kept"),
    ]
    target_df = with_tracking_columns(
        spark.createDataFrame(snapshot, "key string, value string")
    )
    for batch in deliveries:
        target_df = apply_changes(
            target_df,
            spark.createDataFrame([changes[n] for n in batch], target_df.schema),
            "key",
        )
    assert bag(drop_deleted_rows(target_df).select("key", "value")) == bag(
        [("a", "newer"), ("c", "back again"), *snapshot[2:]]
    )
