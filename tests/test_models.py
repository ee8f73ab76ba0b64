"""Tests for the ML models, evaluated on held-out cases."""

import random
import string
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casewatch.models.case_type import case_type_inference
from casewatch.models.noise import noise_case_classifier
from casewatch.models.stall_risk import stall_risk_scores
from casewatch.models.title_clusters import task_title_clusters
from casewatch.sources.tables import CaseTables, resolve_table_locations
from tests.comparison import assert_matches_sql, fetch_sql_rows
from tests.tables import case, detail, task, write_tables

# Reference SQL for each model's output columns, excluding the last one (the prediction).
KNOWN_FACTS = {
    noise_case_classifier: """
        SELECT sagsuuid, arg_max(is_noise, review_id) AS label,
            label IS NOT NULL AND right(sagsuuid, 1) NOT IN ('0', '1', '2', '3') AS is_training
        FROM building_cases LEFT JOIN case_reviews USING (sagsuuid) WHERE sagsuuid IS NOT NULL GROUP BY sagsuuid
    """,
    case_type_inference: """
        SELECT sagsuuid, if(count(DISTINCT kind) = 1, min(kind), NULL) AS known_type,
            known_type IS NOT NULL AND (min(sagsdato) < '2024-01-01') IS TRUE AS is_training
        FROM building_cases
        LEFT JOIN (SELECT sagsuuid, nullif(lower(trim(sagsart, ' ')), '') AS kind FROM case_details) USING (sagsuuid)
        WHERE sagsuuid IS NOT NULL GROUP BY sagsuuid
    """,
    stall_risk_scores: """
        SELECT sagsuuid, min(sagsdato)::DATE AS opened, opened < '2023-01-01' AS is_training,
            if(opened < '2024-01-01', max(coalesce(afslutningsdato::DATE, 'infinity')) > opened + 365, NULL) AS stalled
        FROM building_cases JOIN case_details USING (sagsuuid) WHERE sagsdato IS NOT NULL GROUP BY sagsuuid
    """,
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive case scores higher than a negative one."""
    positive_ranks = scores.rank()[labels.astype(bool)]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores) - len(positive_ranks)
    )


def to_pandas_by_case(df) -> pd.DataFrame:
    return df.toPandas().set_index("sagsuuid").sort_index()


def override_source_columns(spark, source, **overrides: dict) -> dict:
    tables = CaseTables(spark, source)
    return {
        **resolve_table_locations(source),
        **{
            table: tables.read(table).withColumns(columns)
            for table, columns in overrides.items()
        },
    }


def uppercase_and_pad(column_name: str):
    return F.concat(F.lit("  "), F.upper(column_name), F.lit(" "))


def generate_random_words(count: int, length: int = 12) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def source(data_dir):
    return data_dir / "sf0.01"


def test_noise_classifier_detects_held_out_noise_without_label_leakage(spark, source):
    scored = to_pandas_by_case(noise_case_classifier(spark, source))
    held_out = scored[scored.label.notna() & ~scored.is_training]
    assert compute_roc_auc(held_out.label, held_out.score) >= 0.8

    flipped_source = override_source_columns(
        spark,
        source,
        case_reviews={
            "is_noise": F.col("is_noise") != F.col("sagsuuid").rlike("[0-3]$")
        },
        building_cases={
            "titel": uppercase_and_pad("titel"),
            "sagsnummer": uppercase_and_pad("sagsnummer"),
            "tilstand": F.lit(""),
        },
    )
    assert list(
        to_pandas_by_case(noise_case_classifier(spark, flipped_source)).score
    ) == pytest.approx(list(scored.score), abs=1e-6)


def test_case_type_inference_predicts_held_out_types_without_label_leakage(
    spark, source
):
    predictions = to_pandas_by_case(case_type_inference(spark, source))
    held_out = predictions[predictions.known_type.notna() & ~predictions.is_training]
    assert (held_out.predicted_type == held_out.known_type).mean() >= 0.65
    assert set(predictions.predicted_type) <= set(
        predictions[predictions.is_training].known_type
    )

    new_type = F.when(F.col("sagsuuid").isin(list(held_out.index)), "ny art").otherwise(
        F.col("sagsart")
    )
    relabeled_source = override_source_columns(
        spark,
        source,
        case_details={"sagsart": new_type},
        building_cases={"titel": uppercase_and_pad("titel")},
    )
    assert to_pandas_by_case(
        case_type_inference(spark, relabeled_source)
    ).predicted_type.equals(predictions.predicted_type)


def test_stall_risk_ranks_held_out_cases_without_closing_date_leakage(spark, source):
    scored = to_pandas_by_case(stall_risk_scores(spark, source))
    held_out = scored[scored.stalled.notna() & ~scored.is_training]
    assert compute_roc_auc(held_out.stalled, held_out.risk) >= 0.62

    closing_date = F.when(
        ~F.col("sagsuuid").isin(list(held_out.index)), F.col("afslutningsdato")
    )
    reopened_source = override_source_columns(
        spark,
        source,
        case_details={"afslutningsdato": closing_date},
        building_cases={"tilstand": F.lit("")},
    )
    assert list(
        to_pandas_by_case(stall_risk_scores(spark, reopened_source)).risk
    ) == pytest.approx(list(scored.risk), abs=1e-6)


@pytest.mark.parametrize("model", KNOWN_FACTS, ids=lambda model: model.__name__)
def test_edge_cases_match_reference_sql_and_get_valid_predictions(
    spark, odd_tables, model
):
    result_df = model(spark, odd_tables)
    assert (
        assert_matches_sql(
            result_df.drop(result_df.columns[-1]), odd_tables, KNOWN_FACTS[model]
        )
        > 0
    )
    predictions = [row[-1] for row in result_df.collect()]
    assert all(isinstance(value, str) or 0 <= value <= 1 for value in predictions)


@pytest.mark.parametrize(
    ("year", "reviews", "expected"),
    [
        (2024, [], [0.5, None, 0.5]),
        (
            2020,
            [{"review_id": 1, "sagsuuid": "a", "is_noise": False}],
            [0, "småbygning", 1],
        ),
    ],
    ids=["nothing to learn from", "a single outcome"],
)
def test_returns_fallback_predictions_when_model_cannot_be_fitted(
    spark, tmp_path, year, reviews, expected
):
    cases = [case("a", sagsdato=datetime(year, 6, 1))]
    tables = write_tables(
        tmp_path, building_cases=cases, case_details=[detail("a")], case_reviews=reviews
    )
    assert [model(spark, tables).first()[-1] for model in KNOWN_FACTS] == expected


def test_case_type_inference_supports_many_classes(spark, tmp_path):
    years = [2020] * 10 + [2024]
    samples = [
        (f"{word} {n}", word, year)
        for word in generate_random_words(200)
        for n, year in enumerate(years)
    ]
    tables = write_tables(
        tmp_path,
        building_cases=[
            case(key, titel=f"Ny {word}", sagsdato=datetime(year, 6, 1))
            for key, word, year in samples
        ],
        case_details=[detail(key, sagsart=word) for key, word, _ in samples],
    )
    held_out = case_type_inference(spark, tables).where("NOT is_training").collect()
    assert len(held_out) == 200 and all(
        row.predicted_type == row.known_type for row in held_out
    )


def test_noise_classifier_uses_rare_predictive_word_in_large_vocabulary(
    spark, tmp_path
):
    words = generate_random_words(40_000)
    titles = [" ".join(words[start::100]) for start in range(100)] * 3 + ["sjælden"] * 2
    cases = [
        case(f"{i}f", sagsnummer="1", titel=title) for i, title in enumerate(titles)
    ]
    tables = write_tables(
        tmp_path,
        building_cases=[
            *cases,
            *[
                case(title, sagsnummer="1", titel=title)
                for title in ("sjælden", "ukendt")
            ],
        ],
        case_reviews=[
            {"review_id": n, "sagsuuid": f"{n}f", "is_noise": n >= 300}
            for n in range(len(cases))
        ],
    )
    scores = to_pandas_by_case(noise_case_classifier(spark, tables)).score
    assert scores["sjælden"] > 2 * scores["ukendt"]


@pytest.mark.parametrize("uses", [1, 5])
def test_equally_rare_titles_cluster_with_their_misspellings(spark, tmp_path, uses):
    base_titles = generate_random_words(1_200)
    titles = base_titles * uses + [f"{title[:5]}æ{title[6:]}" for title in base_titles]
    clusters_df = task_title_clusters(
        spark,
        write_tables(
            tmp_path, case_tasks=[task(1, None, titel=title) for title in titles]
        ),
    )
    assert clusters_df.groupBy("kind").count().groupBy("count").count().collect() == [
        (2, 1_200)
    ]


def test_title_variants_share_a_cluster(spark, tmp_path):
    # The misspellings are synthetic test data.
    clusters = {
        "tidsregistrering": {
            "Tidsregistrering": 900,
            "Intern tidsregistrering": 50,
            "Tidsregistering": 1,
            "TIDSREG": 1,
        },
        "mangelbrev": {
            "Mangelbrev": 700,
            " Mangelbrev nr. 2": 1,
            "Mangelbrve": 1,
            "ord " * 9_000 + "mangelbrev": 1,
        },
        "besigtigelse": {"Besigtigelse": 400},
        "xyz": {"xyz 1": 1, "xyz 2": 1},
        "???": {"???": 1},
    }
    titles = [
        title
        for variants in clusters.values()
        for title, count in variants.items()
        for _ in range(count)
    ]
    tables = write_tables(
        tmp_path, case_tasks=[task(1, None, titel=title) for title in [*titles, None]]
    )
    actual = {
        row.title: (row.kind, row.task_rows)
        for row in task_title_clusters(spark, tables).collect()
    }
    assert actual == {
        title.strip().lower(): (label, count)
        for label, variants in clusters.items()
        for title, count in variants.items()
    }


def test_top_clusters_cover_most_tasks_and_time_registration_is_distinct(spark, source):
    titles = task_title_clusters(spark, source).toPandas().set_index("title")
    assert [(titles.task_rows.sum(),)] == fetch_sql_rows(
        source, "SELECT count(titel) FROM case_tasks"
    )
    assert (
        titles.groupby("kind").task_rows.sum().nlargest(40).sum()
        > 0.99 * titles.task_rows.sum()
    )
    variant_labels = titles.kind[
        ["tidsregistrering", "tidsreg", "intern tidsregistrering", "tidsregistering"]
    ]
    assert variant_labels.nunique() == 1
    assert variant_labels.iloc[0] not in set(
        titles.kind[["tidsplan fra bygherre", "registrering af areal", "visitering"]]
    )


def test_empty_input_returns_no_clusters(spark, empty_tables):
    assert task_title_clusters(spark, empty_tables).collect() == []
