"""Vectorized text and word operations on batches stored as a single array of UTF-8 bytes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchcast.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    list_sums,
    lengths_to_offsets,
    ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")


class Texts(NamedTuple):
    """Concatenated byte strings: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column. Nulls become empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return copies of the given ranges of ``data``, which may overlap."""
        return Texts(
            self.data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
        )

    def without(
        self, starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray
    ) -> "Texts":
        """Return the texts with sorted, disjoint ranges of ``data`` removed (one list per text)."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_bytes = list_sums(ends - starts, span_offsets)
        return Texts(
            self.data[keep_mask], lengths_to_offsets(self.lengths - removed_bytes)
        )

    def column(self) -> pa.LargeBinaryArray:
        """Return the texts as an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def make_word_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


class Words(NamedTuple):
    """The words in a batch of texts as ranges of ``data``, grouped per text by ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, translation_table: bytes) -> "Words":
        """Apply a table from :func:`make_word_translation_table` and split each text on spaces."""
        data = np.frombuffer(
            texts.data.tobytes().translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def column(self) -> pa.LargeBinaryArray:
        """Return all words as an Arrow binary column."""
        word_bytes = np.frombuffer(self.data.tobytes().translate(None, b" "), np.uint8)
        return Texts(word_bytes, lengths_to_offsets(self.ends - self.starts)).column()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word."""
        lengths = self.ends - self.starts
        uint64_windows = sliding_uint64(self.data)

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
            chunks = mix64(uint64_windows[positions] << excess_bits)
            return mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` words in each text; return the hashes and their offsets.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    n_words = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(n_words)) * (width - 1)
    size = len(hashes) + len(n_words) * (width - 1)
    padded = np.zeros(size + width, np.uint64)
    padded[ranges(starts, n_words)] = hashes
    shingle_hashes = np.zeros(size, np.uint64)
    for shift in range(width):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += padded[shift : shift + size]
    n_shingles = np.maximum(n_words - (width - 1), n_words > 0)
    return shingle_hashes[ranges(starts, n_shingles)], lengths_to_offsets(n_shingles)


def deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each list, and their offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def slices_by_size(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into slices of at most ``max_bytes``. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = max(start + 1, max_end)
        yield slice(start, end)
        start = end
