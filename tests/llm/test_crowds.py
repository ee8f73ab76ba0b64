"""A heavily duplicated row (hot key) is distributed across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from casewatch.llm.crowds import HotKeyGroups
from casewatch.llm.line_dedup import remove_repeated_chunks
from casewatch.llm.mixing import fixed_weights, plan_mix
from casewatch.llm.packing import PackingConfig, read_pieces, write_packed
from casewatch.llm.sharding import assign_shards
from casewatch.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    assert_columns_pass_through,
    create_documents_df,
    generate_lines,
    with_conflicting_columns,
)
from tests.settings import LARGE_DATA_SETTINGS, configured

COPIES = 600
DUPLICATE_TEXT = "\n".join([*generate_lines(999, 2), *generate_lines(0, 8)])
NO_COALESCE_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
OPERATORS = {
    "line dedup": (remove_repeated_chunks, ["text", "removed_lines"]),
    "mixing": (
        lambda docs: plan_mix(docs, fixed_weights({"web": 1}), share=1.5),
        ["size", "target", "taken"],
    ),
    "sharding": (lambda docs: assign_shards(docs, 7), ["shard", "slot"]),
}


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed documents where the duplicated row shares its null ID with some distinct texts."""
    distinct_rows = [
        (i if i < 180 else None, "\n".join(generate_lines(i, 8))) for i in range(200)
    ]
    return with_conflicting_columns(
        create_documents_df(
            spark, distinct_rows + [(None, DUPLICATE_TEXT, "crowd")] * COPIES
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_split_across_tasks_without_changing_results(spark, crowded, name):
    operator, output_columns = OPERATORS[name]
    expected = operator(crowded).collect()
    with configured(spark, NO_COALESCE_SETTINGS):
        actual = assert_columns_pass_through(
            operator(crowded).withColumn("task", F.spark_partition_id()),
            *output_columns,
        )

    def count_outputs(rows):
        return Counter(
            repr([row[column] for column in ("doc_id", "lang", *output_columns)])
            for row in rows
        )

    assert count_outputs(actual) == count_outputs(expected)
    assert (
        max(Counter(row.task for row in actual if row.lang == "crowd").values())
        < COPIES / 2
    )


def test_distinct_texts_with_same_id_are_not_a_hot_key(spark, as_if_large):
    docs = create_documents_df(spark, [(7, f"text {i}") for i in range(COPIES)])
    assert HotKeyGroups(docs, "doc_id", docs, F.xxhash64("doc_id", "text")).marks == []


def test_packing_distributes_hot_key_across_all_pools(spark, as_if_large, tmp_path):
    encoded = spark.createDataFrame(
        [(7, bytes([1, 0, 2, 0, 3, 0]))] * COPIES, "doc_id long, token_ids binary"
    )
    index = write_packed(encoded, tmp_path, PackingConfig(length=6, pool_tokens=300))
    tokens_per_file = [
        row[1] for row in index.groupBy("file").sum("n_tokens").collect()
    ]
    assert len(tokens_per_file) == 6 and max(tokens_per_file) < 450
    assert [tuple(row) for row in read_pieces(spark, tmp_path).collect()] == [
        (7, 0, [1, 2, 3])
    ] * COPIES


def test_near_dedup_partially_deduplicates_hot_key_before_shuffle(crowded):
    deduplicated = drop_near_duplicates(crowded)
    assert Counter(row.lang for row in deduplicated.collect()) == {
        "en": 200,
        "crowd": 1,
    }
    assert (
        "row_number(), 1, Partial"
        in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
