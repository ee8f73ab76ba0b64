import math
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from casewatch.llm.queries import shard_assignment
from casewatch.llm.sharding import FEISTEL_ROUNDS, assign_shards, permute, write_shards
from tests.llm.corpus import (
    assert_columns_pass_through,
    create_documents_df,
    make_edge_case_rows,
)


def reference_permutation(index, count, seed):
    radix = math.isqrt(count - 1) + 1
    while True:
        left, right = divmod(index, radix)
        for round_number in range(1, FEISTEL_ROUNDS + 1):
            round_hash = 42
            for value in (seed, round_number, right):
                round_hash = xxhash.xxh64_intdigest(
                    struct.pack("<q", value), round_hash
                )
            left, right = right, (left + round_hash - (round_hash >> 63 << 64)) % radix
        index = left * radix + right
        if index < count:
            return index


@pytest.mark.parametrize("count", [1, 2, 5, 64, 65, 1_025])
def test_feistel_cycle_walk_is_a_permutation(spark, count):
    actual = [
        row[0]
        for row in spark.range(count).select(permute(F.col("id"), count, 3)).collect()
    ]
    assert actual == [reference_permutation(i, count, 3) for i in range(count)]
    assert sorted(actual) == list(range(count))


def test_permutation_does_not_overflow_at_a_trillion_rows(spark):
    count = 10**12 + 1
    actual = [
        row[0]
        for row in spark.range(count - 5, count)
        .select(permute(F.col("id"), count))
        .collect()
    ]
    assert actual == [
        reference_permutation(i, count, 0) for i in range(count - 5, count)
    ]


def test_id_rank_determines_shard_and_slot_regardless_of_partitioning(spark, configure):
    ids = sorted(i**3 - 500 for i in range(900))
    docs = create_documents_df(spark, [(doc_id, "the same text") for doc_id in ids])
    expected = {
        doc_id: divmod(reference_permutation(rank, 900, 5), 7)
        for rank, doc_id in enumerate(ids)
    }
    for partitions in (1, 11):
        configure("spark.sql.shuffle.partitions", partitions)
        assigned = assign_shards(docs.repartition(partitions), 7, seed=5)
        assert {
            row.doc_id: (row.slot, row.shard) for row in assigned.collect()
        } == expected


def test_assigns_unique_slot_to_each_edge_case_row(odd_documents, no_documents):
    rows = assert_columns_pass_through(assign_shards(odd_documents, 4), "shard", "slot")
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert sorted(4 * row.slot + row.shard for row in rows) == list(range(len(rows)))
    assert assign_shards(no_documents, 4).collect() == []


def test_many_null_ids_are_numbered_across_ranges(spark):
    docs = create_documents_df(
        spark, [(i % 3 or None, str(i % 400)) for i in range(900)]
    )
    rows = assign_shards(docs, 3).collect()
    assert sorted(3 * row.slot + row.shard for row in rows) == list(range(900))


def test_written_shards_are_sorted_by_slot(spark, data_dir, tmp_path):
    assigned = shard_assignment(spark, data_dir / "sf0.01")
    assert "Python" not in assigned._jdf.queryExecution().executedPlan().toString()
    write_shards(assigned, tmp_path / "shards")
    for shard in range(24):
        part_files = sorted(
            (tmp_path / "shards" / f"shard={shard}").glob("part-*.parquet")
        )
        slots = [
            slot
            for part_file in part_files
            for slot in pq.ParquetFile(part_file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(range(shard, 1_000, 24))))
