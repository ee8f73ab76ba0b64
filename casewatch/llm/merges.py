"""Vectorized byte-pair encoding (BPE) merges, applied in rounds to a batch of words in one flat symbol array."""

import numpy as np

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A vocabulary's BPE merge rules, given as (left id, right id, merged id) in rank order.

    `longest_token` is the maximum token length, in symbols.
    """

    def __init__(self, merges: np.ndarray, longest_token: int):
        left, right, self._merged = merges.astype(np.int32).reshape(-1, 3).T
        rank = np.arange(len(left), dtype=np.int32)
        # Duplicate pairs keep their last rank. A trailing sentinel key keeps every search in bounds.
        keys, last_occurrence = np.unique(
            self._pair_keys(left, right)[::-1], return_index=True
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(rank[::-1][last_occurrence], np.int32(_NO_MERGE))

        first_use = np.full(merges.max(initial=0) + 1, _NO_MERGE)
        np.minimum.at(
            first_use, np.concatenate([left, right]), np.concatenate([rank, rank])
        )
        self._enables_earlier = first_use[self._merged] < rank
        self._reach = None if self._enables_earlier.any() else longest_token

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._pair_keys(left, right)
        positions = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )

    def apply(self, symbols: np.ndarray, is_word_end: np.ndarray) -> np.ndarray:
        """Fully merge every word. Each token is stored at its first symbol's position; other positions hold -1.

        In each round, every word merges its lowest-rank pair. Words with no mergeable pair are dropped from the
        working arrays, and only pairs adjacent to a merge are looked up again.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, is_word_end = symbols.astype(np.int32), is_word_end.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        is_stale = np.ones(len(symbols), bool)
        while len(symbols):
            pairs = np.flatnonzero(is_stale & ~is_word_end)
            ranks[pairs] = self._rank_of(symbols[pairs], symbols[pairs + 1])

            bounds = np.concatenate([[0], np.flatnonzero(is_word_end) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = symbols[finished]

            is_candidate = ranks == min_ranks
            if self._reach and np.diff(bounds).max() > 3 * self._reach:
                is_candidate |= ranks == self._lowest_nearby(ranks)
            selected = self._compatible(
                np.flatnonzero(is_candidate & (ranks != _NO_MERGE)), ranks, bounds
            )
            symbols[selected], is_word_end[selected] = (
                self._merged[ranks[selected]],
                is_word_end[selected + 1],
            )
            ranks[selected], is_active[selected + 1] = _NO_MERGE, False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[selected] = is_stale[selected - 1] = True
            active_indices = np.flatnonzero(is_active)
            symbols, is_word_end, positions, ranks, is_stale = (
                values[active_indices]
                for values in (symbols, is_word_end, positions, ranks, is_stale)
            )
        return tokens

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank around each position, over a radius of at least the maximum token length.

        No earlier merge can consume a symbol from a pair of that rank, so a very long word can be merged at many
        positions in one round.
        """
        block_mins = np.pad(
            np.minimum.reduceat(ranks, np.arange(0, len(ranks), self._reach)), 1, "edge"
        )
        return np.repeat(
            np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]]),
            self._reach,
        )[: len(ranks)]

    def _compatible(
        self, pairs: np.ndarray, ranks: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Select the pairs that can be merged in one round while matching sequential left-to-right BPE.

        Keeps every second pair in a run like `aaaa`. A pair whose result may enable a lower-rank merge is kept
        only if it is the first candidate in its word.
        """
        run_start = np.maximum.accumulate(
            np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
        )
        pairs = pairs[
            ((pairs - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[pairs])
        ]
        enables_earlier = self._enables_earlier[ranks[pairs]]
        if enables_earlier.any():
            first_in_word = (
                np.diff(np.searchsorted(bounds, pairs, "right"), prepend=0) > 0
            )
            return pairs[first_in_word | ~enables_earlier]
        return pairs
