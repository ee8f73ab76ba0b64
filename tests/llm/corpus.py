"""Small test corpora. All texts are synthetic, including the junk and malformed ones."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he in er an re on at en nd ing ly wh ou".split(),
    "de": "sch ein ich ung keit ge ver zu ä ö ü ß tz pf".split(),
    "fr": "eau ou oi é è ê ç que ment ier elle eux aux ai".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "ΟΔΟΣ İstanbul é ǅ ẞ no break\x1cfile\x85next",
    "漢字とカナ 🦀👩‍👩‍👧 \x00 ﻿￿",
    "\n\nblank lines\n\n\naround\n",
]
# All intermediate and output column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_0 _1 _slice key Count size lot cell range row_number position result hash span spans originals removed "
    "removed_lines fingerprint terms text_key component_id leader copy vote host declared verdict likelihoods language "
    "confidence score token_ids n_tokens decoded shard slot target taken weight budget epoch id label pool a.b x`y "
    "part mark whole crowds_passed"
).split()


def generate_text(seed: int, num_words: int = 60, language: str = "en") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def generate_lines(seed: int, num_lines: int, words_per_line: int = 8) -> list[str]:
    return [generate_text(1000 * seed + i, words_per_line) for i in range(num_lines)]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text and word, nulls in every column, and duplicate rows and IDs."""
    regular_rows = [
        (20 + i, generate_text(i), "en", f"source{i % 3}") for i in range(9)
    ]
    return [
        *[(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        (10, "\n".join(generate_lines(1, 3_000)), "en", "web"),
        (11, "ab" * 20_000, None, None),
        (None, generate_text(50), "en", None),
        (None, None, None, None),
        (-(2**63), generate_text(51), "en", ""),
        (20, generate_text(52), "en", "web"),
        *regular_rows,
        *regular_rows[:2],
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("a_map")
    )


def assert_columns_pass_through(result_df: DataFrame, *overwritten: str) -> list:
    """Assert that conflicting columns appear once each and are unchanged unless overwritten, then return the rows."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in overwritten
    )
    return rows
