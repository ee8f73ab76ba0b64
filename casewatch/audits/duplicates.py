"""Duplicate case detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.text import normalize_text
from casewatch.operators.components import connected_components
from casewatch.operators.fold import union_by_name
from casewatch.operators.joins import anti_join, semi_join, look_up, pair_rows
from casewatch.session import staging
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source

PLACEHOLDER_ADDRESS = "ukendt adresse"
# One-letter prefixes that identify the source field of a text value.
_NUMBER, _TITLE, _ADDRESS = "n", "t", "a"


def duplicate_case_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group cases that match, directly or transitively, on case number or on both title and address.

    Only distinct text values shared by at least two cases are considered. Each of a case's title-address combinations
    forms a composite key. A case is linked only to the smallest case key with the same number or composite key, so
    n cases produce n edges rather than n^2 pairs. The group ID is the smallest case key in the group.
    """
    with staging(spark) as stage:
        shared_texts = stage(
            _find_shared_texts(stage(_texts(CaseTables(spark, source))))
        )
        titles, addresses = _filter_by_kind(shared_texts, _TITLE), _filter_by_kind(
            shared_texts, _ADDRESS
        )
        edges, high_fanout_cases = [
            _build_edges(_filter_by_kind(shared_texts, _NUMBER))
        ], _find_high_fanout_cases(shared_texts)
        if not high_fanout_cases.isEmpty():
            high_fanout_cases = stage(high_fanout_cases)
            edges.append(
                _find_candidate_pairs(titles, high_fanout_cases).intersect(
                    _find_candidate_pairs(addresses, high_fanout_cases)
                )
            )
            titles = anti_join(titles, high_fanout_cases, CASE_KEY)
        edges.append(
            _build_edges(
                _find_shared_texts(stage(_build_composite_keys(titles, addresses)))
            )
        )
        groups = connected_components(union_by_name(*edges))
    return groups.toDF(CASE_KEY, "group_id", "group_size")


def _texts(tables: CaseTables) -> DataFrame:
    """Return each case's distinct normalized numbers, titles and addresses, dropping empty and placeholder values."""

    def extract_texts(df: DataFrame, **prefixes: str) -> DataFrame:
        text_cols = [
            F.concat(F.lit(prefix), normalize_text(col_name))
            for col_name, prefix in prefixes.items()
        ]
        return df.filter(F.col(CASE_KEY).isNotNull()).select(
            CASE_KEY, F.explode(F.array(*text_cols)).alias("text")
        )

    case_texts = extract_texts(tables.cases, sagsnummer=_NUMBER, titel=_TITLE)
    texts = union_by_name(
        case_texts, extract_texts(tables.details, sagsadresse=_ADDRESS)
    )
    return texts.filter(
        ~F.col("text").isin(_NUMBER, _TITLE, _ADDRESS, _ADDRESS + PLACEHOLDER_ADDRESS)
    ).distinct()


def _filter_by_kind(texts: DataFrame, kind: str) -> DataFrame:
    return texts.filter(F.col("text").startswith(kind))


def _find_shared_texts(texts: DataFrame) -> DataFrame:
    """Return rows whose text is shared by multiple cases, with the case count and smallest case key per text."""
    text_counts = texts.groupBy("text").agg(
        F.count("*").alias("sharers"), F.min(CASE_KEY).alias("first")
    )
    return look_up(texts, text_counts.filter(F.col("sharers") > 1), "text")


def _build_edges(shared_texts: DataFrame) -> DataFrame:
    return shared_texts.select(F.col("first").alias("a"), F.col(CASE_KEY).alias("b"))


def _build_composite_keys(titles: DataFrame, addresses: DataFrame) -> DataFrame:
    titles = titles.select(CASE_KEY, F.col("text").alias("title"))
    # Length-prefix the title so that the boundary between title and address is unambiguous.
    composite_key = F.concat_ws(":", F.length("title"), "title", "text")
    return pair_rows(titles, addresses.select(CASE_KEY, "text"), CASE_KEY).select(
        CASE_KEY, composite_key.alias("text")
    )


def _find_high_fanout_cases(shared_texts: DataFrame) -> DataFrame:
    """Return cases with more title-address combinations than total matches on their individual text values.

    For these cases it is cheaper to find title matches and address matches separately and intersect them. Both
    strategies link the same cases, so each case uses the cheaper one, based only on its own text values.
    """
    title_count, address_count = (
        F.count_if(F.col("text").startswith(kind)) for kind in (_TITLE, _ADDRESS)
    )
    fanout_flags = shared_texts.groupBy(CASE_KEY).agg(
        (title_count.cast("double") * address_count > F.sum("sharers")).alias("sprawls")
    )
    return fanout_flags.filter("sprawls")


def _find_candidate_pairs(texts: DataFrame, cases: DataFrame) -> DataFrame:
    """Pair each of the given cases with every case that shares a text value with it."""
    case_texts = semi_join(texts, cases, CASE_KEY).select(
        F.col(CASE_KEY).alias("a"), "text"
    )
    return (
        pair_rows(case_texts, texts.select(F.col(CASE_KEY).alias("b"), "text"), "text")
        .select("a", "b")
        .distinct()
    )
