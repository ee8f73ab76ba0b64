"""I-Match fingerprints with randomised lexicons, in built-in functions only.

The lexicon holds the terms that are neither very common nor very rare. A text's signature is the hash
of its sorted distinct lexicon terms, so it ignores word order, repeats, filler words and typing errors.
Further signatures from random subsets of the lexicon let some survive the change of a few real terms
(Chowdhury et al., TOIS 2002; Kołcz, Chowdhury and Alspector, KDD 2004). The near copy of a long text changes
many terms, so the subsets shrink from one to the next, and some hold just enough of a given text's terms.

None of those outlasts the rewriting of half a text. So the lexicon is also cut at random into slivers, subsets so thin
that many hold only a term or two of a text. One sliver's signature proves nothing, but their share grades likeness.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from casewatch.llm.columns import (
    bind,
    stash_columns,
    hex64,
    indices,
    restore_columns,
    text_or_empty,
)
from casewatch.operators.joins import look_up
from casewatch.operators.ranges import constant_array
from casewatch.session import materialize

_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_SEPARATOR = "-"
_RANGE_SEPARATOR = "/"
_RANGE_HASH_DIGITS = 4
# Up to this many terms, a few megabytes, every task gets the lexicon and no text is shuffled.
MAX_BROADCAST_TERMS = 300_000
_TERMS_PER_BUCKET = 8
_SAMPLING_HASH_SPACE = 2**32
_TERM_HASH_SPACE = 2**31


@dataclass(frozen=True)
class SignatureConfig:
    """Which signatures make up a fingerprint: one of the whole lexicon, and one for each of `subsets`.

    share: the part of the lexicon that the first subset keeps.
    shrink: each further subset keeps this many times the share of the one before it. By default the last one
        suits a text with some 3,000 lexicon terms; near copies of much richer texts call for more subsets.
    min_terms: fewer terms say too little about a text. That signature then hashes all the text's lexicon terms,
        or if those are too few as well, all its terms.
    sliver_share: each sliver takes this part of what the earlier ones left of the lexicon, so texts of any length
        meet some thin ones. Less grades likeness more finely, and makes fingerprints longer.
    """

    subsets: int = 24
    share: float = 0.5
    shrink: float = 0.8
    min_terms: int = 10
    seed: int = 0
    sliver_share: float = 0.05

    def __post_init__(self):
        if (
            self.subsets < 0
            or self.min_terms < 1
            or not (0 < self.share <= 1 and 0 < self.shrink <= 1)
        ):
            raise ValueError(
                "share and shrink must lie in (0, 1], min_terms be positive and subsets not negative"
            )
        if not 0 < self.sliver_share < 1:
            raise ValueError("sliver_share must lie between 0 and 1")

    @property
    def shares(self) -> list[float]:
        """The part of the lexicon that each subset keeps."""
        return [self.share * self.shrink**number for number in range(self.subsets)]


def build_lexicon(
    docs: DataFrame,
    *,
    min_idf: float = 0.7,
    max_idf: float = 7.0,
    text_column: str = "text",
) -> DataFrame:
    """The `term_hash` and `idf` of the terms in the band that at least two rows share, counted over all rows.

    A term is a lower-cased run of letters and digits, and its idf is ln(rows / rows that hold it). However
    large the corpus, the lexicon has at most exp(max_idf) times as many terms as the average text.
    Null texts count as empty and repeated rows count each time. An empty table has an empty lexicon.
    """
    idf = math.log(max(docs.count(), 1)) - F.log("count")
    return materialize(
        docs.select(
            F.explode(_distinct_terms(text_or_empty(text_column))).alias("term")
        )
        .groupBy(F.xxhash64("term").alias("term_hash"))
        .count()
        .filter((F.col("count") > 1) & idf.between(min_idf, max_idf))
        .select("term_hash", idf.alias("idf"))
    )


class Fingerprinter:
    """Fingerprints texts against one lexicon, which may stem from another corpus or an earlier run."""

    def __init__(
        self,
        lexicon: DataFrame,
        signatures: SignatureConfig = SignatureConfig(),
        broadcast_terms: int = MAX_BROADCAST_TERMS,
    ):
        self._lexicon = lexicon.select("term_hash")
        self._signatures = signatures
        size = lexicon.count()
        self._contains = (
            _build_membership_test(self._lexicon, size)
            if size <= broadcast_terms
            else None
        )

    def apply(
        self, docs: DataFrame, *, text_column: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add each whole text's fingerprint: its signatures in hex, joined by hyphens, and its slivers' by slashes.

        Equal texts get equal fingerprints, and null counts as empty. Texts without any term match only
        if they are equal. Every row is kept, repeated ones too, and an empty table gives an empty one.
        A column called `name` is replaced; all others pass through, nulls included.
        """
        rows = stash_columns(docs, text=text_or_empty(text_column))
        text = F.col("text")
        if not self._contains:
            rows = self._join_terms(rows)

        def of_terms(terms: Column) -> Column:
            kept = (
                F.filter(terms, self._contains)
                if self._contains
                else F.sort_array(F.coalesce("terms", F.array()))
            )
            stand_in = F.when(F.size(terms) > 0, _digest(terms)).otherwise(
                F.xxhash64(text)
            )
            return _fingerprint(kept, stand_in, self._signatures)

        return restore_columns(
            rows, docs, **{name: bind(F.sort_array(_distinct_terms(text)), of_terms)}
        )

    def _join_terms(self, rows: DataFrame) -> DataFrame:
        """Find each text's lexicon terms by shuffling, for a lexicon too large to send to every task."""
        rows = rows.withColumn("text_key", F.sha2("text", 256))
        terms = rows.select(
            "text_key", F.explode(_distinct_terms(F.col("text"))).alias("term")
        )
        found = look_up(
            terms.withColumn("term_hash", F.xxhash64("term")),
            self._lexicon,
            "term_hash",
            "left_semi",
        )
        return look_up(
            rows,
            found.groupBy("text_key").agg(F.collect_set("term").alias("terms")),
            "text_key",
            "left",
        )


def is_near_duplicate(first: Column, second: Column) -> Column:
    """Whether two fingerprints agree on any signature but a sliver's."""
    return F.array_contains(_signature_matches(first, second), True)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The share of signatures on which two fingerprints agree, of slivers counting those that either text touches."""

    def slivers(fingerprint: Column) -> Column:
        return bind(
            F.split(fingerprint, _RANGE_SEPARATOR),
            lambda parts: F.slice(parts, 2, F.size(parts)),
        )

    def share(flags: Column, both: Column) -> Column:
        numbers = F.transform(
            both, lambda one: F.left(one, F.length(one) - _RANGE_HASH_DIGITS)
        )
        agreeing = (
            F.size(F.array_remove(flags, False))
            + F.size(both)
            - F.size(F.array_distinct(both))
        )
        return agreeing / (F.size(flags) + F.size(F.array_distinct(numbers)))

    of_both = F.concat(slivers(first), slivers(second))
    return bind(
        _signature_matches(first, second),
        lambda flags: bind(of_both, lambda both: share(flags, both)),
    )


def _signature_matches(first: Column, second: Column) -> Column:
    own, other = (
        F.split(F.substring_index(one, _RANGE_SEPARATOR, 1), _SEPARATOR)
        for one in (first, second)
    )
    return F.zip_with(own, other, lambda a, b: a == b)


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _build_membership_test(lexicon: DataFrame, size: int) -> Callable[[Column], Column]:
    """A test in constant time for use inside array functions: the lexicon as a constant array of hash buckets."""
    buckets = [[] for _ in range(size // _TERMS_PER_BUCKET + 1)]
    for term_hash in sorted(row.term_hash for row in lexicon.collect()):
        buckets[term_hash % len(buckets)].append(term_hash)
    table = constant_array(buckets, ArrayType(LongType()))
    count = F.lit(len(buckets))
    return lambda term: F.array_contains(
        table[F.pmod(F.xxhash64(term), count)], F.xxhash64(term)
    )


def _fingerprint(kept: Column, stand_in: Column, signatures: SignatureConfig) -> Column:
    """The signatures of a text's sorted lexicon terms. If it has too few, each but the slivers' is `stand_in`."""
    limits = constant_array(
        [int(share * _SAMPLING_HASH_SPACE) for share in signatures.shares], LongType()
    )

    def if_enough(members: Column, digest: Column, otherwise: Column) -> Column:
        return F.when(F.size(members) >= signatures.min_terms, digest).otherwise(
            otherwise
        )

    def all_signatures(codes: Column, whole: Column) -> Column:
        def of_subset(limit: Column, subset: Column) -> Column:
            drawn = _sample_term_hashes(
                codes, limit, F.xxhash64(subset, F.lit(signatures.seed))
            )
            return bind(
                drawn, lambda chosen: if_enough(chosen, F.xxhash64(chosen), whole)
            )

        wide = F.concat_ws(
            _SEPARATOR,
            F.transform(F.array_prepend(F.transform(limits, of_subset), whole), hex64),
        )
        slivers = bind(
            F.sort_array(codes),
            lambda ascending: _range_signatures(ascending, signatures.sliver_share),
        )
        return F.concat_ws(_RANGE_SEPARATOR, wide, slivers)

    def of_terms(terms: Column) -> Column:
        hashed = F.transform(
            terms, lambda term: F.shiftrightunsigned(F.xxhash64(term), 33)
        )
        first = if_enough(terms, _digest(terms), stand_in)
        return bind(
            hashed,
            lambda codes: bind(first, lambda whole: all_signatures(codes, whole)),
        )

    return bind(kept, of_terms)


def _range_signatures(ascending: Column, share: float) -> Column:
    """For each sliver that holds any of the term hashes, its number from 1 and a few digits of their hash, in hex.

    A sliver is a range of hashes, so one pass over the sorted ones finds the members of all.
    """

    def number(code: Column) -> Column:
        return F.floor(F.log((code + 1) / _TERM_HASH_SPACE) / math.log(1 - share)) + 1

    def of_runs(numbers: Column, cuts: Column) -> Column:
        def signature(run: Column) -> Column:
            digest = F.xxhash64(
                F.slice(ascending, cuts[run] + 1, cuts[run + 1] - cuts[run])
            )
            values = 16**_RANGE_HASH_DIGITS
            return F.lower(
                F.hex(numbers[cuts[run]] * values + digest.bitwiseAND(values - 1))
            )

        return F.transform(indices(F.greatest(F.size(cuts) - 1, F.lit(0))), signature)

    def of_numbers(numbers: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(numbers))
        changes = F.filter(
            places, lambda at: ~F.get(numbers, at).eqNullSafe(F.get(numbers, at - 1))
        )
        return bind(changes, lambda cuts: of_runs(numbers, cuts))

    return bind(F.transform(ascending, number), of_numbers)


def _sample_term_hashes(codes: Column, limit: Column, salt: Column) -> Column:
    """The 31-bit term hashes whose lot is below the limit. A multiplication gives the lot, which spares a hash."""
    odd = F.shiftrightunsigned(salt, 32).bitwiseOR(1)
    return bind(
        odd,
        lambda factor: F.filter(
            codes,
            lambda code: (code * factor).bitwiseAND(_SAMPLING_HASH_SPACE - 1) < limit,
        ),
    )


def _digest(terms: Column) -> Column:
    return F.xxhash64(F.concat_ws(" ", terms))
