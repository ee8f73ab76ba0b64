"""Approximate maximum inner product search (MIPS) using a few Gaussian random projections.

The squared distance between two projected vectors is their true squared distance times a chi-square variable. A
query therefore traverses a kd-tree of the projections nearest first, verifies candidates on the original vectors,
and stops once any better vector would most likely have been found already (Sun et al., "SRS", VLDB 2014).
Adding one coordinate reduces MIPS to nearest-neighbour search (Bachrach et al., RecSys 2014).

Every vector is indexed in one shard of bounded size. Each block of queries is run against each shard, and the
per-shard top-k results are merged.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.batches import to_matrix
from casewatch.llm.columns import column, indices
from casewatch.llm.kdtree import KdTree
from casewatch.session import materialize

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_QUERIES_PER_GROUP = 32
# Above this fraction of a shard, fetching rows individually costs more per query than a batched matrix product.
_WIDE_SHELL_THRESHOLD = 1 / 8

_TopKResult = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters.

    projections: number of random projections, which is the dimensionality of the kd-tree.
    confidence: minimum probability of finding a true neighbour, and therefore a lower bound on expected recall.
    shard_rows, block_rows: approximate number of vectors and queries per task, respectively.
    """

    projections: int = 12
    confidence: float = 0.95
    shard_rows: int = 32_768
    block_rows: int = 1_024
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.confidence < 1
            or min(self.projections, self.shard_rows, self.block_rows) < 1
        ):
            raise ValueError(
                "confidence must lie between 0 and 1, and all sizes must be positive"
            )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
    *,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` approximate neighbours per query, as `query_id`, one-based `rank`, `vec_id` and `score`.

    The score is the inner product of the original vectors in double precision, and ties go to the smaller id.
    With `exclude_self`, the vector with the same id as the query is excluded from its results.

    A row is ignored if its id is null, or its vector is null, empty, all zeros or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the
    smallest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = (
        materialize(_prepare_vectors(df, id_column, vector_column))
        for df in (queries, vectors)
    )
    num_blocks = max(1, math.ceil(queries.count() / config.block_rows))
    num_shards = max(1, math.ceil(vectors.count() / config.shard_rows))

    def group_by_tile(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(
                bucket_column, F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")
            )
            .withColumn(replica_column, F.explode(indices(F.lit(num_replicas))))
            .withColumn("length", F.size("vector"))
            .groupBy("length", "shard", "block")
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return _RESULT_SCHEMA.empty_table()
        index = ShardIndex(*_ids_and_vectors(shard.sort_by("id")), config)
        query_ids, query_vectors = _ids_and_vectors(block)
        top_k = index.best_of_each(
            query_vectors, k, query_ids if exclude_self else None
        )
        results = [
            (np.full(len(ids), query_id), ids, scores)
            for query_id, (ids, scores, _) in zip(query_ids, top_k)
        ]
        return pa.table(
            [np.concatenate(parts) for parts in zip(*results)], _RESULT_SCHEMA
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(vectors, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class ShardIndex:
    """Search index over one shard's vectors, backed by a kd-tree of their projections. Ids must be unique."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self._ids, self._vectors = ids, vectors
        self._scale = _norms(vectors).max()
        scaled = vectors / self._scale
        unit_vectors = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.einsum("nd,nd->n", scaled, scaled), 0))]
        )
        self._projection = np.random.default_rng(config.seed).standard_normal(
            (unit_vectors.shape[1], config.projections)
        )
        self._tree = KdTree(np.einsum("nd,dm->nm", unit_vectors, self._projection))
        self._threshold = chi_square_quantile(config.confidence, config.projections)

    def best_of_each(
        self, queries: np.ndarray, k: int, excluded_ids: Sequence[int] | None = None
    ) -> Iterator[_TopKResult]:
        """Yield the result of `best` for each query. Each group of queries shares one matrix product for wide shells."""
        # Limit the group size so its score matrix uses no more memory than the vectors.
        group_size = min(_QUERIES_PER_GROUP, queries.shape[1])
        for start in range(0, len(queries), group_size):
            group = _QueryGroup(queries[start : start + group_size], self._vectors)
            for i, query in enumerate(group.queries):
                excluded_id = None if excluded_ids is None else excluded_ids[start + i]
                yield self.best(query, k, excluded_id, partial(group.estimates, i))

    def best(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        estimate_scores: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> _TopKResult:
        """Return the ids and scores of the top `k` matches found, and the number of vectors verified.

        `estimate_scores` returns the scores of the given rows up to rounding error. It affects neither the stopping
        point nor the result, but in a wide shell it avoids sorting and verifying vectors that cannot be in the top k.
        """
        norm = _norms(query[None, :])[0]
        rows, scores, kth_score, num_verified = (
            np.empty(0, np.int64),
            np.empty(0),
            -np.inf,
            0,
        )
        # Upper bound on the rounding difference between two summation orders. Infinite if a score might overflow.
        error_bound = (
            2 * float(norm) * float(self._scale) * len(query) * sys.float_info.epsilon
            + sys.float_info.min
        )

        def get_distance_limit(score: float) -> float:
            """Return the squared projected distance at which the search stops, given the k-th best score."""
            # The small margin prevents rounding from stopping the search partway through duplicates of the query.
            return self._threshold * (2 - 2 * (score / norm / self._scale) + 1e-12)

        def prune_shell(
            shell: np.ndarray, distances: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            if len(shell) <= _WIDE_SHELL_THRESHOLD * len(self._ids):
                return np.zeros(len(shell), bool), np.ones(len(shell), bool)
            estimates = estimate_scores(shell)
            # Even this shell's best scores cannot stop the search before these rows, so their order does not matter.
            always_visited = distances <= get_distance_limit(
                _kth_largest(np.append(scores, estimates), k) + error_bound
            )
            # Use k + 1 because one of those rows may be the excluded vector.
            score_cutoff = max(
                kth_score,
                _kth_largest(estimates.compress(always_visited), k + 1) - error_bound,
            )
            is_candidate = estimates >= score_cutoff - error_bound
            return is_candidate & always_visited, is_candidate & ~always_visited

        projected_query = query / norm @ self._projection[:-1]
        for candidates, distance in self._tree.nearest_first(
            projected_query,
            prune_shell if estimate_scores and error_bound < np.inf else None,
        ):
            if distance > get_distance_limit(kth_score):
                break
            num_verified += len(candidates)
            exact_scores = np.einsum(
                "nd,d->n", self._vectors.take(candidates, axis=0), query
            )
            qualifying = np.flatnonzero(exact_scores >= kth_score)
            if len(qualifying):
                qualifying = qualifying[
                    self._ids[candidates[qualifying]] != excluded_id
                ]
                rows, scores = np.append(rows, candidates[qualifying]), np.append(
                    scores, exact_scores[qualifying]
                )
                order = np.lexsort((self._ids[rows], -scores))[:k]
                rows, scores = rows[order], scores[order]
                kth_score = scores[-1] if len(scores) == k else -np.inf
        # Sum from left to right so scores are reproducible across machines.
        return (
            self._ids[rows],
            np.cumsum(self._vectors[rows] * query, axis=1)[:, -1],
            num_verified,
        )


class _QueryGroup:
    """A batch of queries scored against a shard in one matrix product, computed lazily on first use."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray):
        self.queries = queries
        self._vectors = vectors
        self._products = None

    def estimates(self, query_index: int, rows: np.ndarray) -> np.ndarray:
        if self._products is None:
            self._products = self.queries @ self._vectors.T
        return self._products[query_index].take(rows)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection, using the incomplete gamma function's series for the CDF."""

    def cdf(value: float) -> float:
        shapes = (degrees / 2 + term for term in range(int(value) + 50))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _kth_largest(values: np.ndarray, k: int) -> float:
    """Return the k-th largest value, or negative infinity if there are fewer than `k` values."""
    if len(values) < k:
        return -np.inf
    # The minimum of k block maxima is a lower bound that filters out most values before the costlier selection.
    lower_bound = values[: len(values) // k * k].reshape(k, -1).max(axis=1).min()
    return np.partition(values[values >= lower_bound], -k)[-k]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling to avoid overflow and underflow on extreme components."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), to_matrix(
        table["vector"], table["length"][0].as_py()
    ).astype(np.float64, copy=False)


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = F.forall(
        "vector",
        lambda value: F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False)),
    )
    # Casting float to double is lossless, so floats are stored and shuffled at half the size and upcast at search time.
    storage_type = (
        "array<float>"
        if dict(vectors.dtypes)["vector"] == "array<float>"
        else "array<double>"
    )
    return (
        vectors.filter(
            F.col("id").isNotNull()
            & is_finite
            & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").cast(storage_type).alias("vector"))
    )
