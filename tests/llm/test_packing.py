import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.errors import BusinessError, IncompleteOutputError
from casewatch.llm import bpe
from casewatch.llm.best_fit import best_fit_decreasing
from casewatch.llm.packing import PackingConfig, read_index, read_pieces, write_packed
from casewatch.llm.queries import BYTE_TOKENIZER, packed_sequences
from casewatch.llm.tables import read_table, resolve_tokenizer_path


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=40)
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)
    used_slots = [
        (bin_id, slot)
        for bin_id, offset, size in zip(bins, offsets, sizes)
        for slot in range(offset, offset + size)
    ]
    assert len(set(used_slots)) == len(used_slots) and all(
        slot < capacity for _, slot in used_slots
    )


def test_edge_case_rows_are_split_losslessly_and_files_match_index(
    spark, odd_documents, tmp_path
):
    encoded = bpe.encode(
        odd_documents, bpe.Tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER)), id_bytes=4
    )
    config = PackingConfig(
        length=100, id_bytes=4, end_id=70_000, pad_id=70_001, pool_tokens=25_000
    )
    index = write_packed(encoded, tmp_path / "a", config).collect()
    expected = Counter()
    for doc in encoded.collect():
        ids = (*np.frombuffer(doc.token_ids, "<u4").tolist(), 70_000)
        expected.update(
            (doc.doc_id, start, ids[start : start + 100])
            for start in range(0, len(ids), 100)
        )
    pieces = read_pieces(spark, tmp_path / "a").collect()
    assert (
        Counter((row.doc_id, row.doc_offset, tuple(row.token_ids)) for row in pieces)
        == expected
    )

    file_names = {row.file for row in index}
    assert len(file_names) > 1
    for name in file_names:
        matrix = np.load(tmp_path / "a" / name, mmap_mode="r")
        segments = dict(
            np.load(tmp_path / "a" / name.replace("ids.npy", "segments.npz"))
        )
        cu_seqlens = np.split(segments["cu_seqlens"], segments["row_offsets"][1:-1])
        for row in (row for row in index if row.file == name):
            positions = [
                position for size in np.diff(row.cu_seqlens) for position in range(size)
            ]
            assert segments["position_ids"][row.row].tolist() == positions + [0] * (
                100 - row.n_tokens
            )
            assert cu_seqlens[row.row].tolist() == row.cu_seqlens
            assert zlib.crc32(matrix[row.row, : row.n_tokens]) == row.ids_crc32
            assert (matrix[row.row, row.n_tokens :] == 70_001).all()

    write_packed(encoded.repartition(5, "text"), tmp_path / "b", config)
    assert all(
        (tmp_path / "a" / name).read_bytes() == (tmp_path / "b" / name).read_bytes()
        for name in file_names
    )


def test_documents_round_trip_with_low_padding_overhead(spark, data_dir, tmp_path):
    index = packed_sequences(
        spark, data_dir / "sf0.001", tmp_path / "with space"
    ).collect()
    assert sum(row.n_tokens for row in index) > 0.98 * 2_048 * len(index)
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(read_pieces(spark, tmp_path / "with space").collect()):
        token_ids_by_doc[piece.doc_id] += piece.token_ids
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    docs = read_table(spark, data_dir / "sf0.001", "documents").collect()
    assert token_ids_by_doc == {
        doc.doc_id: [*reference_tokenizer.encode(doc.text).ids, 50_256] for doc in docs
    }


def test_handles_empty_input_and_rejects_incomplete_output_and_nonempty_directory(
    spark, tmp_path
):
    empty_docs = spark.createDataFrame(
        [(1, None), (2, b"")], "doc_id long, token_ids binary"
    )
    with pytest.raises(IncompleteOutputError):
        read_index(spark, tmp_path)
    assert write_packed(empty_docs, tmp_path / "a").collect() == []
    assert (
        write_packed(
            empty_docs.limit(0), tmp_path / "b", PackingConfig(end_id=1)
        ).collect()
        == []
    )
    with pytest.raises(BusinessError, match="not empty"):
        write_packed(empty_docs, tmp_path)
