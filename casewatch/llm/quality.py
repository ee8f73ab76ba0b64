"""Text quality scoring with boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.batches import to_matrix, make_batch_udf, matrix_to_list_array
from casewatch.llm.boosting import BoostingParams, TreeEnsemble, grow_forest
from casewatch.llm.columns import column, text_or_empty
from casewatch.llm.text_statistics import STATISTICS, text_statistics
from casewatch.session import materialize

MAX_TRAINING_ROWS = 50_000


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    boosting_params: BoostingParams = BoostingParams(),
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> TreeEnsemble:
    """Fit the model on up to `max_training_rows` documents labelled 0 or 1 in `labels_df`, sampled by id hash.

    The limit also bounds the broadcast (the ids) and the data collected to the driver (about 100 bytes per row).
    Labels that are null, invalid, conflicting or have no matching document are ignored. Duplicate labels
    count once. With no labels, the model scores every text 0.5. Other columns are ignored.
    """
    texts_df = docs_df.select(
        column(id_column).alias("id"), _valid_text(text_column).alias("text")
    )
    valid_labels_df = (
        labels_df.select(
            column(id_column).alias("id"),
            column(label_column).cast("double").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
    )
    sampled_labels_df = _sample_by_id_hash(
        materialize(valid_labels_df), max_training_rows
    )
    sample = (
        texts_df.join(F.broadcast(sampled_labels_df), "id")
        .select("id", "label", statistics(F.col("text")).alias("statistics"))
        .groupBy("id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("id")
    )
    return grow_forest(
        to_matrix(sample["statistics"], len(STATISTICS)),
        sample["label"].to_numpy(),
        boosting_params,
    )


def score_quality(
    docs_df: DataFrame, model: TreeEnsemble, *, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability of label 1. The score depends only on the text.

    Null is treated as empty text, whose statistics are all zero. All rows are kept, and identical texts get the same
    score. Empty input produces empty output. An existing `score` column is replaced; all others pass through.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return docs_df.withColumn(
        "score", make_batch_udf(score_texts, "double")(_valid_text(text_column))
    )


def statistics(text: Column) -> Column:
    """Return the model's feature vector for a text, in `STATISTICS` order."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(np.ascontiguousarray(text_statistics(texts)))

    return make_batch_udf(extract_features, "array<float>")(text)


def _sample_by_id_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows with the lowest id hashes. Prefiltering on a loose threshold keeps the final sort small."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53
    return (
        rows.filter(hash_fraction * rows.count() < 2 * max_rows + 100)
        .orderBy(hash_fraction, "id")
        .limit(max_rows)
    )


def _valid_text(name: str) -> Column:
    return F.make_valid_utf8(text_or_empty(name))
