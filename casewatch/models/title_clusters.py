"""Cluster free-text task titles into activity types.

Titles are standard phrases with a long tail of numbered, annotated and misspelt variants. MinHash LSH over
character trigrams buckets similar normalised titles, and each is compared only with the most frequent title
in each of its buckets. Sufficiently similar pairs become edges, and each connected component is a cluster.
A rare variant links only to its closest match, so a title fragment cannot merge two clusters. The number of
clusters need not be known in advance, and rare activities are treated the same as common ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.predicates import is_in_progress
from casewatch.functions.text import normalize_text, null_if_empty
from casewatch.operators.components import connected_components
from casewatch.operators.joins import look_up
from casewatch.session import materialize, staging
from casewatch.sources.tables import CaseTables, Source

SIMILARITY_THRESHOLD = 0.8
# A misspelling may have one edit per LETTERS_PER_EDIT characters, up to MAX_EDIT_DISTANCE edits.
LETTERS_PER_EDIT = 5
MAX_EDIT_DISTANCE = 2
# A normalised title is a rare variant if it occurs once, or a similar one is at least this many times as frequent.
VARIANT_RATIO = 100
_NUM_MINHASHES = 24
# Narrow bands match a title contained in a longer one. Wide bands stay selective when there are many titles.
_BAND_WIDTHS = (1, 2, 3)


def task_title_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per distinct title with its `kind`, the most frequent normalised title in its cluster.

    `similarity` is the trigram overlap coefficient with the closest title it links to. It is 1 for the title
    that names a cluster, and null for a singleton cluster. Tasks without a title are excluded.
    """
    with staging(spark) as stage:
        titles = stage(
            CaseTables(spark, source)
            .tasks.filter(F.col("titel").isNotNull())
            .groupBy(normalize_text("titel").alias("title"))
            .agg(
                F.count("*").alias("task_rows"),
                F.count_if(is_in_progress()).alias("rows_in_progress"),
            )
            .withColumn("wording", _normalize_title(F.col("title")))
        )
        # Nodes sort by descending frequency, so a component's minimum node is its most frequent title.
        node = F.struct((-F.sum("task_rows")).alias("rarity"), "wording")
        nodes = (
            titles.filter(F.col("wording").isNotNull())
            .groupBy("wording")
            .agg(node.alias("a"))
        )
        edges = stage(
            _build_edges(
                _find_candidate_pairs(
                    stage(nodes.select("a", F.explode(_lsh_buckets()).alias("bucket")))
                )
            )
        )
        clusters = (
            connected_components(edges)
            .join(
                edges.groupBy("a").agg(F.max("overlap").alias("overlap")),
                F.col("node") == F.col("a"),
                "left",
            )
            .select(
                "node.wording",
                F.col("component.wording").alias("kind"),
                F.coalesce("overlap", F.lit(1.0)).alias("similarity"),
            )
        )
        cluster_name = F.coalesce("kind", "wording", "title").alias("kind")
        clustered = look_up(titles, clusters, "wording", "left")
        return materialize(
            clustered.select(
                "title", cluster_name, "similarity", "task_rows", "rows_in_progress"
            )
        )


def _normalize_title(title: Column) -> Column:
    """Strip serial numbers and punctuation from a title. Return null if no words remain."""
    return null_if_empty(
        F.array_join(
            F.regexp_extract_all(title, F.lit(r"(?U)\b(?!nr\b)[\p{L}\p{M}]+"), 0), " "
        )
    )


def _trigrams(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(
            F.concat(F.lit(" "), text, F.lit(" ")), F.lit("(?=(...))"), 1
        )
    )


def _lsh_buckets() -> Column:
    """Return the LSH buckets of `wording` by hashing each band of its MinHash signature."""
    indices = F.sequence(F.lit(1), F.lit(_NUM_MINHASHES))

    def minhash(trigrams: Column) -> Column:
        return F.transform(
            indices,
            lambda seed: F.array_min(
                F.transform(trigrams, lambda x: F.xxhash64(seed, x))
            ),
        )

    def hash_bands(signature: Column) -> Column:
        def hash_bands_of_width(width: int) -> Column:
            return F.transform(
                indices, lambda start: F.xxhash64(F.slice(signature, start, width))
            )

        return F.concat(*map(hash_bands_of_width, _BAND_WIDTHS))

    return F.array_distinct(
        F.transform(
            F.transform(F.array(_trigrams(F.col("wording"))), minhash), hash_bands
        )[0]
    )


def _find_candidate_pairs(bucketed: DataFrame) -> DataFrame:
    """Pair each title `a` with the most frequent title `b` in each of its buckets."""
    representatives = (
        bucketed.groupBy("bucket")
        .agg(F.min("a").alias("b"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        look_up(bucketed, representatives, "bucket")
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
        .distinct()
    )


def _build_edges(candidates: DataFrame) -> DataFrame:
    """Filter candidate pairs down to similarity edges. A title has at most one outgoing edge per bucket."""
    title_a = F.col("a.wording")
    title_b = F.col("b.wording")
    shared_count = F.size(F.array_intersect(_trigrams(title_a), _trigrams(title_b)))
    overlap = shared_count / F.least(
        F.size(_trigrams(title_a)), F.size(_trigrams(title_b))
    )
    is_misspelt = F.levenshtein(title_a, title_b, MAX_EDIT_DISTANCE).between(
        0, F.length(title_b) / LETTERS_PER_EDIT
    )
    title_window = Window.partitionBy("a")
    frequency = -F.col("a.rarity")
    max_neighbour_frequency = -F.min("b.rarity").over(title_window)
    return (
        candidates.filter((overlap >= SIMILARITY_THRESHOLD) | is_misspelt)
        .withColumn("overlap", overlap)
        .withColumn(
            "is_variant",
            (frequency == 1) | (max_neighbour_frequency >= VARIANT_RATIO * frequency),
        )
        .withColumn(
            "place", F.row_number().over(title_window.orderBy(F.desc("overlap"), "b"))
        )
        .filter(~F.col("is_variant") | (F.col("place") == 1))
        .select("a", "b", "overlap")
    )
