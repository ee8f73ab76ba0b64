import hashlib
import json
import random
import string
import struct

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.llm import bpe
from casewatch.llm.merges import MergeTable
from casewatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_digests
from casewatch.llm.tables import read_table, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "s",
    "'ll",
    "a",
    "Σ",
    "́",
    "1",
    "!",
    "<|endoftext|>",
    "<|",
    "à",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def both(request) -> tuple[bpe.Tokenizer, tokenizers.Tokenizer]:
    path = resolve_tokenizer_path(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected
    assert tokenizer.decode(ids, offsets).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_and_special_tokens_match_reference(both):
    special_texts = [
        "a  <|endoftext|>  b<|startoftext|><|endof",
        "text|>",
        "<|ENDOFTEXT|>",
        "a" * 1_001,
        "!'s ''ll",
    ]
    assert_matches_reference_tokenizer(
        both,
        [*EDGE_CASE_TEXTS, *special_texts, generate_text(1, 3_000).replace(" ", "")],
    )


def test_very_long_words_match_reference(both):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters,
        "ab",
        "漢字かな",
        "-=_.*",
        ["a" * 301, "o" * 150, "l", "n", "aa"],
        ["-" * 777, ">"],
    ]
    assert_matches_reference_tokenizer(
        both,
        ["".join(rng.choices(alphabet, k=20_000))[:60_000] for alphabet in alphabets],
    )


def test_characters_across_unicode_versions_match_reference(both):
    code_points = [
        *range(0x3400),
        *range(0xA640, 0xAC10),
        *range(0xF900, 0x20000),
        *range(0x31340, 0x33500, 16),
    ]
    assert_matches_reference_tokenizer(
        both, [f"A{chr(code_point)}  {chr(code_point)}̣b" for code_point in code_points]
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_batches_match_reference(both, texts):
    assert_matches_reference_tokenizer(both, texts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 5)] * 3),
        max_size=12,
        unique_by=lambda merge: merge[:2],
    ),
    st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=12), max_size=6),
)
def test_vectorized_merges_match_sequential_merges(merges, words):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}

    def merge_sequentially(word):
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
        return word

    symbols = np.array([symbol for word in words for symbol in word], np.int32)
    is_word_end = np.array(
        [pos == len(word) - 1 for word in words for pos in range(len(word))], bool
    )
    tokens = MergeTable(np.array(merges, np.int32), longest_token=12).apply(
        symbols, is_word_end
    )
    assert tokens[tokens >= 0].tolist() == [
        token for word in words for token in merge_sequentially(word)
    ]


def test_full_cache_does_not_affect_results(both, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 0)
    for seed in range(3):
        assert_matches_reference_tokenizer(
            both, [generate_text(seed, 200, "de"), "x<|endoftext|>"]
        )


@pytest.mark.parametrize("id_bytes", [None, 2])
def test_byte_level_round_trip_is_lossless_on_edge_case_rows(odd_documents, id_bytes):
    tokenizer = bpe.Tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded = bpe.decode(
        bpe.encode(odd_documents, tokenizer, id_bytes=id_bytes),
        tokenizer,
        id_bytes=id_bytes,
    )
    rows = assert_columns_pass_through(decoded, "token_ids", "n_tokens", "decoded")
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row.decoded == (row.text or "")
        and len(row.token_ids) == row.n_tokens * (id_bytes or 1)
        for row in rows
    )


def test_decoding_skips_null_and_unknown_ids(spark, no_documents):
    tokenizer = bpe.Tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 99_999, 65],), ([127],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == [
        "",
        "",
        "ab",
        "�",
    ]
    assert bpe.encode(no_documents, tokenizer).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    with open(resolve_tokenizer_path(BYTE_TOKENIZER), encoding="utf-8") as file:
        unsupported_config = json.load(file) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "changed.json").write_text(
        json.dumps(unsupported_config), encoding="utf-8"
    )
    with pytest.raises(ValueError, match="normalizers"):
        bpe.Tokenizer(tmp_path / "changed.json")


def test_token_digests_match_reference(spark, data_dir):
    reference = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = set()
    for doc in read_table(spark, data_dir / "sf0.001", "documents").collect():
        ids = reference.encode(doc.text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                doc.doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert (
        set(map(tuple, token_digests(spark, data_dir / "sf0.001").collect()))
        == expected
    )
