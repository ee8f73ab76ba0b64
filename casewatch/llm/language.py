"""Language identification that combines a document's text with evidence from its markup, URL and host.

    posterior ∝ P(text | language) · P(tag | language) · P(suffix | language) · prior(language | host)

The text likelihood dominates for long texts; the other evidence disambiguates short ones. The prior is estimated
from the corpus: each row casts a soft vote based on its text and tag, the votes are summed by host, domain and
suffix, and each level is smoothed towards its parent. A row's own vote is excluded from its prior (leave-one-out).

The texts are scanned twice, once to vote and once to predict, which is cheaper than shuffling them.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from casewatch.llm import markup
from casewatch.llm.columns import bind, stash_columns, column, restore_columns
from casewatch.llm.language_model import LanguageModel
from casewatch.operators.joins import look_up
from casewatch.operators.ranges import constant_array
from casewatch.operators.sizing import get_broadcast_threshold
from casewatch.session import materialize, staging

# Country-code TLDs with one dominant language.
SUFFIXES_BY_LANGUAGE = {
    "da": ("dk",),
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fi": ("fi",),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "no": ("no",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "zh": ("cn", "tw"),
}
_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for the evidence other than the text.

    declared_odds: how many times more likely a page is to declare its true language than any given other one.
    suffix_odds: how many times more likely a country suffix is for its dominant language than for any given other one.
    smoothing: the pseudocount, in rows, of the parent level's estimate when smoothing a suffix, domain or host.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 5.0


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    weights: EvidenceWeights = EvidenceWeights(),
    *,
    text: Column | str = "text",
    declared: Column | str | None = None,
    host: Column | str | None = None,
) -> DataFrame:
    """Add the most likely `language`, its posterior as `confidence`, and the text-only prediction `text_language`.

    `declared` is a language tag. `host` is a host name or any other identifier of a row's source.

    Null evidence and tags of unknown languages are ignored. A text without letters, including null or empty text,
    gets `und` as its `text_language`, and its language is inferred from the other evidence. Text that resembles no
    known language is `und`. Ties are broken in favour of `und`, then by language code. Duplicate rows each vote and
    get the same result. Empty input gives empty output. Output columns replace existing columns of the same name;
    all others pass through.
    """
    predictions_df = _predict_language(docs, model, weights, text, declared, host)
    output_columns = ("language", "confidence", "text_language")
    return restore_columns(
        predictions_df,
        docs,
        **{name: F.col("verdict")[name] for name in output_columns},
    )


def identify_page_languages(
    pages: DataFrame,
    model: LanguageModel,
    weights: EvidenceWeights = EvidenceWeights(),
    *,
    html_column: str = "html",
    url_column: str = "url",
) -> DataFrame:
    """Run `identify_languages` on web pages, extracting all evidence from their HTML and URL."""
    html = column(html_column)
    text = markup.extract_visible_text(html)
    declared = markup.extract_declared_language(html)
    return identify_languages(
        pages,
        model,
        weights,
        text=text,
        declared=declared,
        host=markup.extract_host(column(url_column)),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    weights: EvidenceWeights = EvidenceWeights(),
    *,
    min_confidence: float = 0.5,
    text: Column | str = "text",
    declared: Column | str | None = None,
    host: Column | str | None = None,
) -> DataFrame:
    """Return, unchanged, the rows that contain a letter and are identified as one of `languages` (default: all known)."""
    languages = list(model.languages[1:] if languages is None else languages)
    predictions_df = _predict_language(
        docs,
        model,
        weights,
        text,
        declared,
        host,
        has_letter=_to_string_column(text).rlike(r"\p{L}"),
    )
    is_accepted = bind(
        F.col("verdict"),
        lambda pred: pred["language"].isin(languages)
        & (pred["confidence"] >= min_confidence),
    )
    return restore_columns(
        predictions_df.filter(F.col("has_letter") & is_accepted), docs
    )


def _predict_language(
    docs: DataFrame,
    model: LanguageModel,
    weights: EvidenceWeights,
    text: Column | str,
    declared: Column | str | None,
    host: Column | str | None,
    **temp_columns: Column,
) -> DataFrame:
    """Return `docs` with its columns stashed and the prediction added as a `verdict` struct."""
    languages = constant_array(model.languages, StringType())
    host = F.lower(_to_string_column(host))
    df = stash_columns(
        docs,
        likelihoods=model.log_likelihoods(_to_string_column(text)),
        declared=F.regexp_extract(F.lower(_to_string_column(declared)), "[a-z]+", 0),
        hinted=_language_for_suffix(markup.extract_suffix(host)),
        host=_key(host),
        domain=_key(markup.extract_domain(host)),
        suffix=_key(markup.extract_suffix(host)),
        **temp_columns,
    )

    def add_log_odds(scores: Column, language_column: str, odds: float) -> Column:
        def build_boosts(language: Column) -> Column:
            return F.transform(
                languages,
                lambda code: F.when(code == language, math.log(odds)).otherwise(0.0),
            )

        return _add_arrays(scores, bind(F.col(language_column), build_boosts))

    doc_scores = add_log_odds(F.col("likelihoods"), "declared", weights.declared_odds)
    df = df.withColumn("vote", bind(doc_scores, _vote))
    with_votes_df, corpus_votes = _with_host_votes(df, len(model.languages))

    def compute_posterior(vote: Column) -> Column:
        uniform_prior = F.array_repeat(F.lit(1 / len(corpus_votes)), len(corpus_votes))
        prior = _smooth_votes(
            constant_array(corpus_votes, DoubleType()),
            vote,
            uniform_prior,
            weights.smoothing,
        )
        for level in _LEVELS:
            prior = _smooth_votes(
                F.coalesce(f"{level}_votes", vote), vote, prior, weights.smoothing
            )
        return _softmax(
            _add_arrays(
                add_log_odds(doc_scores, "hinted", weights.suffix_odds),
                F.transform(prior, lambda p: F.log(p)),
            )
        )

    def get_top_language(scores: Column) -> Column:
        return languages[F.array_position(scores, F.array_max(scores)) - 1]

    def build_prediction(posterior: Column) -> Column:
        return F.struct(
            get_top_language(posterior).alias("language"),
            F.array_max(posterior).alias("confidence"),
            get_top_language(F.col("likelihoods")).alias("text_language"),
        )

    return with_votes_df.withColumn(
        "verdict", bind(bind(F.col("vote"), compute_posterior), build_prediction)
    )


def _with_host_votes(
    df: DataFrame, num_languages: int
) -> tuple[DataFrame, Sequence[float]]:
    """Add the vote totals for each row's host, domain and suffix, and also return the corpus-wide totals."""

    def sum_votes(name: str) -> Column:
        return F.array(
            *[
                F.coalesce(F.sum(F.col(name)[i]), F.lit(0.0))
                for i in range(num_languages)
            ]
        )

    spark = df.sparkSession
    with staging(spark) as stage:
        lookup_df = host_votes_df = stage(
            df.groupBy(*_LEVELS).agg(sum_votes("vote").alias("host_votes"))
        )
        corpus_votes = host_votes_df.agg(sum_votes("host_votes")).first()[0]
        for level in _LEVELS[:-1]:
            level_votes_df = host_votes_df.groupBy(level).agg(
                sum_votes("host_votes").alias(f"{level}_votes")
            )
            lookup_df = look_up(
                lookup_df, level_votes_df, level, "left", sampled=host_votes_df
            )
        lookup_df = materialize(lookup_df.drop(*_LEVELS[:-1]))
    # Hosts are hashed, so every row of the lookup table has the same size.
    if lookup_df.count() * 8 * len(_LEVELS) * (
        num_languages + 4
    ) <= get_broadcast_threshold(spark):
        return df.join(F.broadcast(lookup_df), "host", "left"), corpus_votes
    return look_up(df, lookup_df, "host", "left"), corpus_votes


def _vote(scores: Column) -> Column:
    """Return a row's posterior under a uniform prior, or all zeros (no vote) if all its scores are equal."""
    is_uninformative = F.array_max(scores) == F.array_min(scores)
    return F.when(
        is_uninformative, F.array_repeat(F.lit(0.0), F.size(scores))
    ).otherwise(_softmax(scores))


def _smooth_votes(
    votes: Column, own_vote: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Return the Dirichlet posterior mean of the other rows' votes plus `smoothing * parent_prior` pseudocounts."""
    other_votes = F.zip_with(
        votes, own_vote, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalise(
        F.zip_with(other_votes, parent_prior, lambda count, p: count + smoothing * p)
    )


def _softmax(scores: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return bind(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalise(bind(scores, exponentiate))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind(
            sum_expr, lambda total: F.transform(values, lambda value: value / total)
        )

    return bind(weights, divide_by_sum)


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _to_string_column(col_or_name: Column | str | None) -> Column:
    return (
        column(col_or_name) if isinstance(col_or_name, str) else F.lit(col_or_name)
    ).cast("string")


def _key(name: Column) -> Column:
    return F.when(name.isNotNull(), F.xxhash64(name))


def _language_for_suffix(suffix: Column) -> Column:
    language_by_tld = {
        tld: language
        for language, suffixes in SUFFIXES_BY_LANGUAGE.items()
        for tld in suffixes
    }
    lookup_map = F.map_from_arrays(
        constant_array(language_by_tld, StringType()),
        constant_array(language_by_tld.values(), StringType()),
    )
    return F.try_element_at(lookup_map, suffix)
