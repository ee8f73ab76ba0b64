from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casewatch.llm.mixing import (
    round_robin_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
)
from casewatch.llm.queries import source_mix
from tests.llm.corpus import (
    assert_columns_pass_through,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def size(text):
    return len((text or "").encode().split())


def create_corpus(spark, **documents_per_source):
    """Create the given number of ten-word documents for each source."""
    sources = [
        None if name == "null" else name
        for name, count in documents_per_source.items()
        for _ in range(count)
    ]
    return create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), "en", name)
            for doc_id, name in enumerate(sources)
        ],
    )


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


def assert_exact_budgets(rows):
    for source_rows in group_by_source(rows).values():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(doc_epochs % 1 > 0 for doc_epochs in epochs) <= 1
        assert all(
            0 <= doc_epochs <= 3 and doc_epochs - min(epochs) <= 1
            for doc_epochs in epochs
        )


def test_targets_match_manual_calculation_when_excess_is_redistributed_twice(spark):
    # In code-point order, Z, a, é and null get weights 5, 2, 1 and 5. Z hits its cap first, then a after receiving Z's excess.
    rows = plan_mix(
        create_corpus(spark, a=7, é=50, null=42, Z=1), round_robin_weights((5, 2, 1))
    ).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"Z": 30, "a": 210, "é": 760 / 6, None: 3800 / 6}
    )
    assert_exact_budgets(rows)


def test_budget_cutoff_matches_sorted_scan_regardless_of_partitioning(spark, configure):
    docs = create_corpus(spark, big=300, small=40, unwanted=5)
    weights = fixed_weights({"big": 2, "small": 1})
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(7).cast("long"), "doc_id", "text"), 1
    )
    expected = Counter({i: 0 for i in range(345)})
    for source, budget in (("big", 1_633), ("small", 817)):
        sorted_ids = [
            row.doc_id
            for row in docs.filter(F.col("source") == source)
            .orderBy(sort_key)
            .collect()
        ]
        for doc_id in sorted_ids * 3:
            expected[doc_id] += min(10, budget)
            budget -= min(10, budget)
    for partitions in (1, 13):
        configure("spark.sql.shuffle.partitions", partitions)
        planned = plan_mix(
            docs.repartition(partitions), weights, share=2_450 / 3_450, seed=7
        )
        assert {row.doc_id: row.taken for row in planned.collect()} == expected


def test_mixed_corpus_matches_plan_for_edge_case_rows(odd_documents, as_if_large):
    weights = round_robin_weights((5, 2, 1))
    planned = assert_columns_pass_through(
        plan_mix(odd_documents, weights), "size", "target", "taken"
    )
    assert len(planned) == len(make_edge_case_rows()) and all(
        row.size == size(row.text) for row in planned
    )
    assert_exact_budgets(planned)

    mixed = assert_columns_pass_through(mix_sources(odd_documents, weights))
    assert list(mixed[0].asDict()) == odd_documents.columns
    word_counts = Counter()
    for row in mixed:
        word_counts[row.doc_id] += size(row.text)
        assert any(
            row.doc_id == plan_row.doc_id and (plan_row.text or "").startswith(row.text)
            for plan_row in planned
        )
    for row in planned:
        word_counts[row.doc_id] -= row.taken
    assert not any(word_counts.values())


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert mix_sources(no_documents, round_robin_weights((1,))).collect() == []
    (row,) = plan_mix(
        create_documents_df(spark, [(1, None)]), round_robin_weights((1,))
    ).collect()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0.0, 0)


def test_source_mix_allocates_full_word_budget_without_python_udfs(spark, data_dir):
    planned = source_mix(spark, data_dir / "sf0.01")
    rows = planned.collect()
    assert_exact_budgets(rows)
    assert sum(
        source_rows[0].target for source_rows in group_by_source(rows).values()
    ) == pytest.approx(sum(row.size for row in rows))
    assert "Python" not in planned._jdf.queryExecution().executedPlan().toString()
