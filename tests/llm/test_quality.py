import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm import quality
from casewatch.llm.boosting import BoostingParams, grow_forest
from casewatch.llm.queries import quality_scores
from casewatch.llm.tables import read_table
from casewatch.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_manual_calculation():
    actual = dict(
        zip(
            STATISTICS,
            text_statistics(pa.array(["go go go go.\nA 12\n\nA 12"]))[0],
            strict=True,
        )
    )
    expected = {
        "bytes": 23,
        "upper_case_share": 2 / 23,
        "digit_share": 4 / 23,
        "words": 8,
        "mean_word_bytes": 15 / 8,
        "letterless_word_share": 2 / 8,
        "distinct_word_share": 4 / 8,
        "top_word_share": 3 / 8,
        "doubled_word_share": 2 / 8,
        "repeated_trigram_share": 0,
        "lines": 3,
        "repeated_line_share": 1 / 3,
        "sentence_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b c a b c", "c a b c", "c", generate_text(1, 500)]
    batch_stats = text_statistics(pa.array(texts))
    assert (
        batch_stats
        == np.vstack([text_statistics(pa.array([text], pa.string())) for text in texts])
    ).all()
    assert not batch_stats[:2].any() and np.isfinite(batch_stats).all()
    assert batch_stats[
        len(EDGE_CASE_TEXTS), STATISTICS.index("repeated_trigram_share")
    ] == pytest.approx(1 / 6)


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (3_000, 5))
    labels = ((rows[:, 0] > 0.2) ^ (rows[:, 1] > -0.3)).astype(float)
    forest = grow_forest(
        rows[:2_000], labels[:2_000], BoostingParams(trees=30, depth=3)
    )
    probabilities = forest.probabilities(rows[2_000:])
    assert ((probabilities > 0.5) == labels[2_000:]).mean() > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            forest.base + sum(get_leaf_value(tree, row) for tree in range(30))
            for row in rows[2_000:2_050]
        ]
    )
    assert probabilities[:50] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_holdout_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    labels = read_table(spark, data_dir / "sf0.01", "labels")
    scores = quality_scores(spark, data_dir / "sf0.01").collect()
    true_labels = dict(labels.select("doc_id", "quality").collect())
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9

    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.01" / "documents.parquet"
    )
    flip_holdout_expr = (
        "IF(crc32(CAST(doc_id AS STRING)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flip_holdout_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert sorted(quality_scores(spark, tmp_path).collect()) == sorted(scores)


def test_training_sample_is_capped_and_skips_invalid_labels(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "grow_forest", lambda rows, labels, boosting: labels.tolist()
    )
    docs = create_documents_df(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in [*range(30), 0]]
    )
    invalid_labels = [(2, None), (3, 7), (4, 0), (4, 1), (None, 1), (99, 1)]
    labels = spark.createDataFrame(
        [(0, 1), (0, 1), (1, 0), *invalid_labels], LABEL_SCHEMA
    )
    assert quality.fit_quality_model(docs, labels) == [1, 0]
    assert (
        len(
            quality.fit_quality_model(
                docs, docs.selectExpr("doc_id", "1 AS quality"), max_training_rows=5
            )
        )
        == 5
    )


def test_scores_all_edge_case_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id >= 20)) for doc_id in range(30)], LABEL_SCHEMA
    )
    model = quality.fit_quality_model(odd_documents, labels)
    rows = assert_columns_pass_through(
        quality.score_quality(odd_documents, model), "score"
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 1 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert quality.score_quality(no_documents, model).collect() == []

    untrained_model = quality.fit_quality_model(no_documents, labels)
    assert {
        row.score
        for row in quality.score_quality(odd_documents, untrained_model).collect()
    } == {0.5}
