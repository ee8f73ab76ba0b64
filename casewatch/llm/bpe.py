"""Byte-pair encoding and decoding with a byte-level `tokenizer.json`, without a shuffle.

Each task cuts its texts into pieces, finds the distinct pieces that it has not met yet, and merges
all their words together (`merges.py`). The ids are those of the tokenizers library without added
special tokens, truncation or padding. A special token that is spelled out in a text gets its own id.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch import files
from casewatch.llm.batches import (
    make_batch_udf,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from casewatch.llm.columns import stash_columns, column, restore_columns
from casewatch.llm.merges import MergeTable
from casewatch.llm.word_splitting import BYTE_ALPHABET, WordSplitter, token_to_bytes

_SLICE_BYTES = 4 * 2**20
# A task remembers the ids of the pieces that it meets first, which are mostly the frequent ones.
_MEMO_BYTES = 16 * 2**20
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Tokenizer:
    """A tokenizer file in the form that the tasks use. Settings that it cannot honour are refused."""

    def __init__(self, path: files.Location):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        _check_supported(settings)
        model = settings["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        self._merges = MergeTable(merges, longest_token=max(map(len, ids)))
        self._inner_symbols = np.array(
            [ids[letter] for letter in BYTE_ALPHABET], np.int32
        )
        self._final_symbols = np.array(
            [ids[letter + suffix] for letter in BYTE_ALPHABET], np.int32
        )

        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        specials = [token.encode() for token in self.special_ids]
        self._splitter = WordSplitter(settings, specials)
        self._known_pieces = pa.array(specials, pa.large_binary())
        self._known_ids = pa.array(
            [[number] for number in self.special_ids.values()], pa.list_(pa.int32())
        )

        self._decodes_bytes = settings["decoder"] is not None
        spellings = {
            number: token_to_bytes(token) if self._decodes_bytes else token.encode()
            for token, number in ids.items()
            if token not in self.special_ids
        } | dict(zip(self.special_ids.values(), specials))
        self.size = max(spellings) + 1
        self._spellings = pa.array(map(spellings.get, range(self.size)), pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets that delimit them."""
        data, offsets = flatten_bytes(texts)
        cuts = self._splitter.piece_offsets(data, offsets)
        pieces = to_binary_array(data, cuts).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The inverse of `encode`, as far as the file has a decoder; without one, tokens are joined by spaces."""
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self.size))
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        if not self._decodes_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of distinct pieces, merging only those that are not remembered."""
        places = (
            pc.fill_null(pc.index_in(pieces, self._known_pieces), -1).to_numpy().copy()
        )
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._known_ids) + np.arange(len(unknown))
        new_pieces = pieces.take(unknown)
        ids = pa.concat_arrays([self._known_ids, self._merge(new_pieces)])
        if self._known_pieces.nbytes + self._known_ids.nbytes < _MEMO_BYTES:
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, new_pieces]),
                ids,
            )
        return ids.take(places)

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        by_piece = self._splitter.words(
            [piece.decode(errors="replace") for piece in pieces.to_numpy(False)]
        )
        data, word_offsets = flatten_bytes(
            pa.array(list(chain.from_iterable(by_piece)), pa.large_string())
        )
        ends_word = np.zeros(len(data), bool)
        ends_word[word_offsets[word_offsets > 0] - 1] = True
        symbols = np.where(
            ends_word, self._final_symbols[data], self._inner_symbols[data]
        )
        tokens = self._merges.apply(symbols, ends_word)
        starts = np.flatnonzero(tokens >= 0)
        piece_offsets = word_offsets[
            lengths_to_offsets(np.fromiter(map(len, by_piece), np.int64))
        ]
        return to_list_array(tokens[starts], np.searchsorted(starts, piece_offsets))


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    if model["type"] != "BPE":
        raise ValueError(f"the tokenizer's model is {model['type']}, not BPE")
    faults = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    faults += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in settings["added_tokens"])
    ]
    if settings["decoder"] is not None and settings["decoder"]["type"] != "ByteLevel":
        faults.append(f"a {settings['decoder']['type']} decoder")
    endings = {"", model.get("end_of_word_suffix") or ""}
    if any(
        letter + ending not in model["vocab"]
        for letter in BYTE_ALPHABET
        for ending in endings
    ):
        faults.append("a vocabulary that lacks some bytes")
    if faults:
        raise ValueError(f"unsupported in a tokenizer file: {', '.join(faults)}")


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    id_bytes: int | None = None,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add each whole text's `token_ids` and `n_tokens`.

    The ids are an array, or with `id_bytes` (2 or 4) a binary of little-endian unsigned integers, which
    is cheaper to move. `round_trip` also adds `decoded`, what `decode` gives, without a second Python pass.

    Null and empty texts get no ids. Every row is kept, repeated ones too, and an empty table gives an
    empty one. A column named like a result is replaced; all others pass through, nulls included.
    """
    if id_bytes is not None and (
        id_bytes not in (2, 4) or tokenizer.size > 256**id_bytes
    ):
        raise ValueError(f"id_bytes must be 2 or 4, and hold {tokenizer.size} ids")

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        stored = (
            to_binary_array(ids.astype(f"<u{id_bytes}"), offsets).cast(pa.binary())
            if id_bytes
            else to_list_array(ids, offsets)
        )
        decoded = [tokenizer.decode(ids, offsets)] if round_trip else []
        return pa.StructArray.from_arrays(
            [stored, pa.array(np.diff(offsets), pa.int64()), *decoded], list(fields)
        )

    fields = {"token_ids": "binary" if id_bytes else "array<int>", "n_tokens": "bigint"}
    if round_trip:
        fields["decoded"] = "string"
    result_type = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    encoded = stash_columns(
        docs,
        result=make_batch_udf(encode_texts, result_type, _SLICE_BYTES)(
            column(text_column)
        ),
    )
    return restore_columns(
        encoded, docs, **{name: F.col("result")[name] for name in fields}
    )


def decode(
    rows: DataFrame,
    tokenizer: Tokenizer,
    *,
    id_bytes: int | None = None,
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add `decoded`, the text of ids in either form that `encode` gives, special tokens included.

    Null and empty ids give the empty text. Single ids that are null or unknown are skipped, and bytes
    that are not UTF-8 become U+FFFD. Rows and other columns are treated as by `encode`.
    """

    def decode_ids(stored: pa.Array) -> pa.Array:
        if id_bytes:
            data, offsets = flatten_bytes(stored)
            return tokenizer.decode(
                data.view(f"<u{id_bytes}").astype(np.int64), offsets // id_bytes
            )
        lengths = pc.fill_null(pc.list_value_length(stored), 0).to_numpy()
        return tokenizer.decode(
            pc.fill_null(stored.flatten(), -1).to_numpy(), lengths_to_offsets(lengths)
        )

    return rows.withColumn(
        "decoded",
        make_batch_udf(decode_ids, "string", _SLICE_BYTES)(column(ids_column)),
    )
