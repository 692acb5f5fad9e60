"""Tokenize batches of text into 64-bit word hashes directly on UTF-8 bytes, without allocating a string per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LONG_SPAN = 64
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(chars: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that marks the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(chars.encode("ascii"))] = True
    return table


IS_SPACE = byte_class(" \t\n\v\f\r")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing step to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by a space, and their offsets. Nulls count as empty."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1).astype(
        np.int64
    )
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_kinds(
        cls, data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
    ) -> "Words":
        """Tokenize into maximal runs of bytes of the same class. Class 0 is skipped and must include spaces."""
        run_starts = np.flatnonzero(
            np.diff(byte_classes, prepend=byte_classes.dtype.type(0)).astype(bool)
        )
        word_runs = np.flatnonzero(byte_classes[run_starts])
        starts = run_starts[word_runs]
        return cls(
            np.pad(data, (0, 8)),
            starts,
            run_starts[word_runs + 1] - starts,
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        data, offsets = text_bytes(texts)
        return cls.of_kinds(data, offsets, ~IS_SPACE.take(data))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = splitmix64(
            self._eight_bytes(self.starts, self.lengths)
        ) + self.lengths.astype(np.uint64)
        remaining = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            chunks = self._eight_bytes(
                self.starts[remaining] + offset, self.lengths[remaining] - offset
            )
            hashes[remaining] = splitmix64(hashes[remaining] ^ chunks)
            remaining = remaining[self.lengths[remaining] > offset + 8]
        for word_index, start, length in zip(
            remaining, self.starts[remaining], self.lengths[remaining]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` (at most 8) of each word. Prefix hashes are distinct from full-word hashes."""
        return splitmix64(
            self._eight_bytes(self.starts, np.minimum(self.lengths, n_bytes))
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased shingles of ``n_words`` words, including duplicates, and per-text offsets.

    A text with fewer words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = Words.between_spaces(pc.utf8_lower(texts))
    counts = words.counts
    hashes = np.pad(words.hashes(), (0, n_words))
    total_words = words.bounds[-1]
    words_left = np.repeat(words.bounds[1:], counts) - np.arange(total_words)
    shingle_hashes = np.zeros(total_words, np.uint64)
    for step in range(n_words):
        shingle_hashes = shingle_hashes * np.uint64(0x9E3779B97F4A7C15) + hashes[
            step : step + total_words
        ] * (words_left > step)
    is_complete = words_left >= np.repeat(np.minimum(counts, n_words), counts)
    n_shingles = np.maximum(counts - n_words + 1, counts > 0)
    return splitmix64(shingle_hashes[is_complete]), np.concatenate(
        [[0], np.cumsum(n_shingles)]
    )
