"""The byte-pair encoding (BPE) merge loop, implemented on contiguous arrays of subword parts and merge ranks."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

SHORT_WORD_LIMIT = 48
REMOVED_TOKEN = -1
_NO_RANK = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Merges:
    """BPE merge rules. The rule of rank ``r`` replaces the two token ids packed in ``pairs[r]`` with ``results[r]``."""

    pairs: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the merge table from (left id, right id, merged id) tuples in rank order."""
        left, right, results = np.array(rules, np.int64).reshape(-1, 3).T
        return cls(left << 32 | right, results.astype(np.int32))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._index.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges to each word, given as single-byte token ids, until no rule matches.

        The result has the same length as ``symbols``. Each word's span holds its tokens in order, with
        `REMOVED_TOKEN` in the unused positions.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= SHORT_WORD_LIMIT
        tokens = self._merge_short(symbols, starts[is_short], lengths[is_short])
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            tokens[start:end] = self._merge_long(symbols[start:end].tolist())
        return tokens

    def _merge_short(
        self, symbols: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Repeatedly scan each word for its lowest-ranked pair, merge it, and update the two adjacent ranks.

        Words with the same number of parts are rows of one matrix, where ``ranks[w, i]`` is the rank of the pair
        starting at ``parts[w, i]``. Each step shortens the rows by one part, then appends the words of that length.
        """
        tokens = np.full(len(symbols), REMOVED_TOKEN, np.int32)
        max_width = lengths.max(initial=0)
        starts = word_starts[:0]
        parts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.uint32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = word_starts[lengths == width]
            new_parts = symbols[new_starts[:, None] + columns]
            new_ranks = np.full(new_parts.shape, _NO_RANK, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_parts[:, :-1], new_parts[:, 1:])
            starts, parts, ranks = map(
                np.concatenate,
                ([starts, new_starts], [parts, new_parts], [ranks, new_ranks]),
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_RANK
            tokens[starts[~can_merge, None] + columns] = parts[~can_merge]

            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None] + 1)
            starts = starts[can_merge]
            merge_pos = merge_pos[can_merge]
            parts = parts[keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep_mask].reshape(len(merge_pos), width - 1)
            rows = np.arange(len(merge_pos))
            parts[rows, merge_pos], ranks[rows, merge_pos] = (
                self.results[min_ranks[can_merge]],
                _NO_RANK,
            )
            for boundary in merge_pos - 1, merge_pos:
                in_bounds = (boundary >= 0) & (boundary < width - 2)
                valid_rows = rows[in_bounds]
                left = boundary[in_bounds]
                ranks[valid_rows, left] = self._ranks(
                    parts[valid_rows, left], parts[valid_rows, left + 1]
                )
        return tokens

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Apply merges in the same order as `_merge_short`, using a heap because scanning takes quadratic time."""
        end, heap = len(parts), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end or parts[pos] == REMOVED_TOKEN:
                return None
            return self._rank_of_pair.get(parts[pos] << 32 | parts[next_pos[pos]])

        def push_pair(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, rank * end + pos)

        for pos in range(end):
            push_pair(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), end)
            if get_pair_rank(pos) == rank:
                parts[pos], parts[next_pos[pos]] = (
                    int(self.results[rank]),
                    REMOVED_TOKEN,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return parts
