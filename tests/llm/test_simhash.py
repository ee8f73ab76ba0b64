import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from casewatch.llm import bktree, simhash
from casewatch.llm.queries import simhash_groups
from casewatch.llm.tables import read_table
from tests.llm.corpus import (
    assert_columns_pass_through,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints():
    """Return distinct signed fingerprints: a dense cluster varying in only 14 bits, a chain, and random outliers."""
    rng = random.Random(0)
    bits = rng.sample(range(64), 14)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << bit for bit in bits if rng.random() < 0.5) for _ in range(250)
    ]
    for _ in range(30):
        chain.append(chain[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    return sorted(
        {
            value - 2**63
            for value in [*cluster, *chain, *[rng.getrandbits(64) for _ in range(200)]]
        }
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bktree_finds_exactly_the_pairs_within_radius(radius):
    values = np.array(generate_clustered_fingerprints())
    parents = bktree.build_tree(values)
    edges = list(
        zip(parents[1:], bktree.hamming_distance(values[1:], values[parents[1:]]))
    )
    assert len(set(edges)) == len(edges)
    query_indices, match_indices = map(
        np.concatenate, zip(*bktree.search_tree(values, parents, values, radius))
    )
    assert sorted(
        zip(values[query_indices], values[match_indices])
    ) == find_pairs_within_radius(values.tolist(), radius)


@pytest.mark.parametrize(("tree_size", "broadcast"), [(2_048, "10m"), (12, "-1")])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, configure, tree_size, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast)
    values = generate_clustered_fingerprints()
    edges = simhash.build_fingerprint_edges(
        spark.createDataFrame(zip(values), "fingerprint long"), 2, tree_size
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_radius(values, 2)
    )


def test_simhash_groups_match_brute_force(spark, data_dir):
    docs = read_table(spark, data_dir / "sf0.001", "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_radius(fingerprints.values(), 2)
    )
    expected = {
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    }
    assert (
        set(map(tuple, simhash_groups(spark, data_dir / "sf0.001").collect()))
        == expected
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


def test_near_duplicates_join_large_group_of_exact_duplicates(spark, as_if_large):
    text = generate_text(1, 4_000)
    texts = [
        f"{text} {generate_text(2, 4)}",
        generate_text(3, 300),
        *[text] * 40,
        text.upper(),
    ]
    groups = simhash.near_duplicate_groups(
        create_documents_df(spark, enumerate(texts))
    ).collect()
    assert Counter(row.component_id for row in groups) == {0: 42, 1: 1}


def test_fingerprint_handles_text_exceeding_shingle_batch_size(spark):
    text = "la " * 70_000
    actual = spark.range(1).select(simhash.fingerprint(F.lit(text))).first()[0]
    assert actual % 2**64 == xxhash.xxh64_intdigest(b"la la la", 42)


def test_groups_and_deduplicates_edge_case_rows(odd_documents, no_documents):
    actual = Counter(
        (row[0], row[1] % 2**64, row[2])
        for row in simhash.near_duplicate_groups(odd_documents).collect()
    )
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, value, doc_id if value else 0) for doc_id, value in fingerprints
    )

    deduplicated = assert_columns_pass_through(
        simhash.drop_near_duplicates(odd_documents)
    )
    expected = {
        row for row in make_edge_case_rows() if (row[1] or "").strip() or row[0] == 0
    }
    assert Counter(row[:4] for row in deduplicated) == Counter(expected)
    assert simhash.drop_near_duplicates(no_documents).collect() == []
