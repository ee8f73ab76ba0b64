"""Per-language text likelihoods, estimated from hashed byte trigrams of words."""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    matrix_to_list_array,
    slices,
)
from casewatch.llm.columns import column

UNDETERMINED = "und"
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
# Minimum probability mass reserved for unseen trigrams, however much training text a language has.
_MIN_NOVELTY = 0.02
# Each byte appears in three trigrams, so multiplying their probabilities would count its evidence three times.
_OVERLAP = 3


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios for each language and trigram bucket, relative to a uniform distribution.

    The first language, `UNDETERMINED`, is that uniform baseline. It scores highest for text unlike any known language.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array with one score for each of `languages`. All scores are 0 for a text without letters."""

        def score_texts(texts: pa.Array) -> pa.Array:
            buckets, offsets = _hash_trigrams(texts)
            scores = np.zeros((len(texts), len(self.languages)))
            has_trigrams = np.diff(offsets) > 0
            for language_index, ratios in enumerate(self.log_ratios[1:], 1):
                scores[has_trigrams, language_index] = np.add.reduceat(
                    ratios.take(buckets), offsets[:-1][has_trigrams], dtype=np.float64
                )
            return matrix_to_list_array(scores / _OVERLAP)

        return make_batch_udf(score_texts, "array<double>")(_pad_text(text))


def fit_language_model(
    docs: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Fit a model on the trigram counts of all labelled texts. It takes 256 kB per language, regardless of corpus size.

    Labels are trimmed and lower-cased. Rows whose label is null, empty or `und`, or whose text has no letters,
    are ignored; duplicate rows are counted separately. If no rows remain, the model contains only `und`.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            for language in chunk["language"].unique():
                buckets, _ = _hash_trigrams(
                    chunk["text"].filter(pc.equal(chunk["language"], language))
                )
                counts[language.as_py()] += np.bincount(buckets, minlength=_BUCKETS)
        for language, bucket_counts in counts.items():
            seen = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "n": bucket_counts[seen],
                }
            )

    counts_table = (
        docs.select(
            F.lower(F.trim(column(label_column))).alias("language"),
            _pad_text(column(text_column)).alias("text"),
        )
        .filter(~F.col("language").isin("", UNDETERMINED))
        .mapInArrow(count_trigrams, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = (UNDETERMINED, *sorted(counts_table["language"].unique().to_pylist()))
    counts = np.zeros((len(languages), _BUCKETS))
    language_indices = pc.index_in(counts_table["language"], pa.array(languages))
    counts[language_indices.to_numpy(), counts_table["bucket"].to_numpy()] = (
        counts_table["n"].to_numpy()
    )
    counts[0] = 1
    # Witten-Bell smoothing: estimate the probability of an unseen trigram from the rate of first occurrences.
    total = counts.sum(axis=1, keepdims=True)
    distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    unseen_prob = np.maximum(distinct / (total + distinct), _MIN_NOVELTY)
    return LanguageModel(
        languages,
        np.log((1 - unseen_prob) * _BUCKETS * counts / total + unseen_prob).astype(
            np.float32
        ),
    )


def _pad_text(text: Column) -> Column:
    return F.concat(
        F.lit(" "), F.coalesce(F.make_valid_utf8(text), F.lit("")), F.lit(" ")
    )


def _hash_trigrams(padded_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte of a word, and the offsets that delimit the texts."""
    data, offsets = flatten_bytes(pc.utf8_lower(padded_texts))
    non_letters = bytes(
        byte for byte in range(128) if chr(byte) not in string.ascii_lowercase
    )
    letters = np.frombuffer(
        data.tobytes().translate(bytes.maketrans(non_letters, bytes(len(non_letters)))),
        np.uint8,
    )
    starts = np.flatnonzero(letters[1:-1] > 0)
    letters_u32 = letters.astype(np.uint32)
    trigrams = (letters_u32[:-2] << 16 | letters_u32[1:-1] << 8 | letters_u32[2:]).take(
        starts
    )
    # Knuth's multiplicative hash.
    buckets = trigrams * np.uint32(2_654_435_761) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(starts, offsets)
