"""Language-agnostic text statistics for quality filtering, vectorised over a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewatch.llm.batches import flatten_bytes

_BYTE_KINDS = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "non_ascii_share": bytes(range(128, 256)),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
}
STATISTICS = (
    "bytes",
    *_BYTE_KINDS,
    "symbol_share",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "lines",
    "mean_line_bytes",
    "repeated_line_share",
    "sentence_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per `STATISTICS` entry. Null and empty texts give zeros."""
    texts = pc.fill_null(texts, "")
    return np.column_stack(
        [*_byte_statistics(texts), *_word_statistics(texts), *_line_statistics(texts)]
    ).astype(np.float32)


class _EncodedSegments:
    """Dictionary-encoded non-empty segments (words or lines) of a batch of texts."""

    def __init__(self, segments: pa.ListArray):
        encoded = segments.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        self.lengths = pc.binary_length(self.distinct).to_numpy()
        segment_ids = encoded.indices.to_numpy()
        is_non_empty = self.lengths[segment_ids] > 0
        self.numbers = segment_ids[is_non_empty]
        self.owners = pc.list_parent_indices(segments).to_numpy()[is_non_empty]
        self._texts = len(segments)
        self.count = self.tally(self.owners)

    def tally(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, self._texts)

    def share(self, totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(self.count, 1)

    def mean(self, values_by_segment_id: np.ndarray | pa.Array) -> np.ndarray:
        return self.share(
            self.tally(self.owners, np.asarray(values_by_segment_id)[self.numbers])
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, segment) pair."""
        keys, counts = np.unique(self.owners << 32 | self.numbers, return_counts=True)
        return keys >> 32, counts


def _byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    num_categories = len(_BYTE_KINDS) + 1
    byte_to_category = np.full(256, num_categories - 1, np.uint8)
    for category, byte_values in enumerate(_BYTE_KINDS.values()):
        byte_to_category[list(byte_values)] = category
    lengths = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * num_categories, lengths)
    bin_indices += byte_to_category[data]
    counts = np.bincount(bin_indices, minlength=len(texts) * num_categories).reshape(
        -1, num_categories
    )
    return [lengths, *(counts.T / np.maximum(lengths, 1))]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = _EncodedSegments(pc.ascii_split_whitespace(texts))
    text_indices, counts = words.frequencies()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, counts)
    repeats_previous = (np.diff(words.numbers) == 0) & (np.diff(words.owners) == 0)
    return [
        words.count,
        words.mean(words.lengths),
        words.mean((words.lengths > 1) & (words.lengths <= 3)),
        words.mean(words.lengths > 15),
        words.mean(pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))),
        words.share(words.tally(text_indices)),
        words.share(top_word_counts),
        words.share(words.tally(words.owners[1:][repeats_previous])),
        words.share(words.tally(_repeated_trigrams(words))),
    ]


def _repeated_trigrams(words: _EncodedSegments) -> np.ndarray:
    """Return the text index of each word trigram that already occurred earlier in the same text."""
    text_indices = words.owners
    word_ids = words.numbers.astype(np.int64)
    base = len(words.distinct) | 1
    hashes = (word_ids[:-2] * base + word_ids[1:-1]) * base + word_ids[2:]
    hash_bits = 63 - len(words.count).bit_length()
    keys = np.sort(
        (text_indices[2:] << hash_bits | hashes & (2**hash_bits - 1))[
            text_indices[:-2] == text_indices[2:]
        ]
    )
    return keys[1:][np.diff(keys) == 0] >> hash_bits


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    lines = _EncodedSegments(pc.split_pattern(texts, "\n"))
    text_indices, counts = lines.frequencies()
    return [
        lines.count,
        lines.mean(lines.lengths),
        lines.share(lines.tally(text_indices, counts - 1)),
        lines.mean(pc.match_substring_regex(lines.distinct, r"[.!?]\s*$")),
    ]
