"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and BK-tree search.

Exact duplicates share a fingerprint and are collapsed first. Fingerprints within Hamming distance r match on at least
one of r + 1 bit blocks (Manku, Jain and Das Sarma, WWW 2007), so each is assigned to one shard per block and probes
only that shard's trees. Each shard is split into trees of bounded size, which are joined to their probes with a
broadcast join if they fit under the session's threshold, and a shuffle join otherwise. Skewed block values are
subdivided by the remaining bits, which keeps the work linear without missing any matches.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from casewatch.llm.batches import make_batch_udf
from casewatch.llm.bktree import build_tree, search_tree
from casewatch.llm.columns import (
    stash_columns,
    document_key,
    indices,
    restore_columns,
    text_or_empty,
)
from casewatch.operators.components import connected_components
from casewatch.operators.joins import look_up
from casewatch.operators.ranges import constant_array
from casewatch.operators.sizing import will_be_broadcast
from casewatch.session import materialize, staging

HASH_SEED = 42
TREE_SIZE = 2_048
_TREES_PER_BUCKET = 4
_HASH_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a long: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Shingles are space-joined and weighted by
    frequency. A text with fewer than `shingle_words` words is a single shingle; null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text: bytes | None) -> bytes:
        words = (text or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def simhash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(compute_simhash, texts.to_pylist())), "<i8")
        )

    return make_batch_udf(simhash_texts, "long")(text.cast("binary"))


def near_duplicate_groups(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = TREE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. A shared id does not connect rows, and
    `component_id` is null only if all ids in the group are. Other columns are ignored. Empty input produces empty output.
    """
    groups_df = _assign_groups(
        docs_df, shingle_words, max_distance, tree_size, id_column, text_column
    )
    return groups_df.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = TREE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group found by `near_duplicate_groups`.

    Null ids sort last, and ties on id are broken by text hash. If rows match on both, an arbitrary one is kept.
    """
    groups_df = _assign_groups(
        docs_df, shingle_words, max_distance, tree_size, id_column, text_column
    )
    canonical_keys_df = (
        groups_df.filter(F.col("key") == F.col("leader")).select("key").distinct()
    )
    deduplicated_df = (
        stash_columns(docs_df, key=document_key(docs_df, id_column, text_column))
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .filter(F.col("copy") == 1)
        .join(canonical_keys_df, "key", "left_semi")
    )
    return restore_columns(deduplicated_df, docs_df)


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints that give the same components as all matching pairs."""
    if not 0 <= max_distance < 64 or tree_size < 1:
        raise ValueError(
            "max_distance must lie between 0 and 63, and tree_size must be positive"
        )

    def build_trees(member_lists: pa.Array) -> pa.Array:
        return pa.array(
            [build_tree(members.values.to_numpy()) for members in member_lists],
            pa.list_(pa.int32()),
        )

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                members, parents, probes = (cell.values.to_numpy() for cell in row)
                probe_idx, match_idx = map(
                    np.concatenate,
                    zip(*search_tree(members, parents, probes, max_distance)),
                )
                yield pa.record_batch(
                    list(_spanning_edges(probes[probe_idx], members[match_idx])),
                    ["a", "b"],
                )

    num_shards = max(
        1, math.ceil(1.25 * (max_distance + 1) * fingerprints_df.count() / tree_size)
    )
    with staging(fingerprints_df.sparkSession) as stage:
        trees_df = stage(
            _assign_buckets(
                fingerprints_df, max_distance, _TREES_PER_BUCKET * tree_size, stage
            )
            .groupBy(F.pmod("cell", F.lit(num_shards)).alias("shard"))
            .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
            .withColumn(
                "part",
                F.explode(indices(F.ceil(F.size("members") / tree_size).cast("int"))),
            )
            .withColumn(
                "members", F.slice("members", F.col("part") * tree_size + 1, tree_size)
            )
            .withColumn(
                "parents", make_batch_udf(build_trees, "array<int>")(F.col("members"))
            )
        )
        probes_df = trees_df.select(
            "shard",
            F.col("part").alias("probing_part"),
            F.col("members").alias("probes"),
        )
        joined_df = probes_df.join(
            F.broadcast(trees_df) if will_be_broadcast(trees_df) else trees_df, "shard"
        )
        joined_df = joined_df.filter(F.col("part") <= F.col("probing_part")).select(
            "members", "parents", "probes"
        )
        return materialize(joined_df.mapInArrow(probe_trees, "a long, b long"))


def _assign_groups(
    docs_df: DataFrame,
    shingle_words: int,
    max_distance: int,
    tree_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's canonical (smallest) key as `leader`."""
    simhash = fingerprint(text_or_empty(text_column), shingle_words)
    with staging(docs_df.sparkSession) as stage:
        keyed_df = stage(
            docs_df.select(
                document_key(docs_df, id_column, text_column).alias("key"),
                simhash.alias("fingerprint"),
            )
        )
        distinct_df = stage(
            keyed_df.groupBy("fingerprint").agg(
                F.min("key").alias("first"), F.count("*").alias("copies")
            )
        )
        components_df = connected_components(
            build_fingerprint_edges(
                distinct_df.select("fingerprint"), max_distance, tree_size
            )
        )
        connected_df = stage(
            distinct_df.join(components_df, F.col("fingerprint") == F.col("node"))
        )
        component_keys_df = connected_df.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        canonical_keys_df = (
            look_up(connected_df, component_keys_df, "component")
            .select("fingerprint", "leader")
            .union(
                distinct_df.filter(F.col("copies") > 1).select("fingerprint", "first")
            )
            .groupBy("fingerprint")
            .agg(F.min("leader").alias("leader"))
        )
        groups_df = look_up(keyed_df, canonical_keys_df, "fingerprint", "left")
        return materialize(groups_df.withColumn("leader", F.coalesce("leader", "key")))


def _assign_buckets(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Bucket fingerprints so that every pair within `max_distance` shares a bucket and none exceeds `max_bucket_size`.

    A bucket (`cell`) is keyed by a mask and the masked bits. Masks only grow, and n unmasked bits cap its size at 2^n.
    """
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    pending_df, masks, bucket_dfs = (
        fingerprints_df.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = constant_array(
            [_refine_mask(mask, max_distance + 1) for mask in masks],
            ArrayType(LongType()),
        )
        mask = F.explode(
            F.map_from_arrays(constant_array(masks, LongType()), refined_masks)[
                F.col("mask")
            ]
        )
        bucket_id = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        assigned_df = pending_df.select("fingerprint", mask.alias("mask")).withColumn(
            "cell", bucket_id
        )
        oversized_df = stage(
            assigned_df.groupBy("cell", "mask")
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        masks = sorted(
            row.mask for row in oversized_df.select("mask").distinct().collect()
        )
        if masks:
            pending_df = stage(
                look_up(assigned_df, oversized_df.select("cell"), "cell", "left_semi")
            )
            assigned_df = look_up(
                assigned_df, oversized_df.select("cell"), "cell", "left_anti"
            )
        bucket_dfs.append(assigned_df.select("cell", "fingerprint"))
    return reduce(DataFrame.union, bucket_dfs)


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unmasked bits into blocks and return one extended mask per block, as signed longs."""
    unmasked_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]


def _spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
