"""Per-task steps of suffix-array deduplication: select suffixes, sort a bucket, find duplicates.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer)
is the position whose next ``prefix_len`` bytes have the smallest hash, so equal windows have their
anchors at the same offset. Only the suffixes that start at anchors are sorted. Each carries its
*segment*: the bytes of all windows with that anchor, split there into ``before`` and ``suffix``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from matchcast.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    lengths_to_offsets,
    mix64,
    run_start_mask,
)
from matchcast.llm.texts import Texts


class Anchors(NamedTuple):
    """Anchors in text order. All positions are byte offsets from the start of the batch."""

    text: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead_hash: np.ndarray

    def take(self, rows) -> "Anchors":
        """Select anchors by index or boolean mask."""
        return Anchors(*(column[rows] for column in self))


def find_anchors(
    texts: Texts, chunk_start: int, chunk_end: int, window_size: int, prefix_len: int
) -> Anchors:
    """Find anchors of windows that start in ``[chunk_start, chunk_end)`` and lie within a text."""
    data = texts.data[chunk_start : chunk_end + window_size - 1]
    n_windows = max(0, len(data) - window_size + 1)
    hashes = _prefix_hashes(data, prefix_len)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window_size - prefix_len + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    minimizers = minimizers[:n_windows]

    is_segment_start = run_start_mask(minimizers)
    boundaries = (
        np.concatenate([texts.offsets, texts.offsets - window_size + 1]) - chunk_start
    )
    is_segment_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
    starts = np.flatnonzero(is_segment_start)
    ends = np.append(starts, n_windows)[1:] + window_size - 1 + chunk_start
    anchor_pos = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    text_idx = np.searchsorted(texts.offsets, starts + chunk_start, "right") - 1
    anchors = Anchors(
        text_idx,
        anchor_pos + chunk_start,
        starts + chunk_start,
        ends,
        hashes[anchor_pos].view(np.int64),
    )
    return anchors.take(ends <= texts.offsets[text_idx + 1])


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort the rows of ``keys`` using Bentley and Sedgewick's three-way radix quicksort.

    Each unsorted run is partitioned around a pivot on one key. The equal partition advances to the
    next key, so a shared prefix is never compared twice. Each step is vectorized across all runs.
    """
    order = np.arange(len(keys))
    positions = order.copy()
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while len(positions):
        run_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[positions]
        values = keys[rows, depths[run_ids]]
        pivot = values[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][run_ids]
        partition_ids = 3 * run_ids + (values >= pivot) + (values > pivot)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        unsorted = (sizes > 1) & (depths < keys.shape[1])
        positions = positions[np.repeat(unsorted, sizes)]
        sizes, depths = sizes[unsorted], depths[unsorted]
    return order


class Ranking(NamedTuple):
    """Each string's sort rank (``place``) and the longest common prefix array (``common``)."""

    place: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray, width: int) -> "Ranking":
        """Sort strings of at most ``width`` bytes, as if they were padded with zeros."""
        texts = Texts.of(strings)
        matrix = padded_rows(
            texts.data, texts.offsets[:-1], texts.lengths, width + -width % 8
        )
        order = multikey_quicksort(matrix.view(">u8").astype(np.uint64))
        matrix = matrix[order]
        mismatches = matrix[1:] != matrix[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
        return cls(np.argsort(order), np.append(0, lcp).astype(np.int32))

    def classes(self, length: int) -> np.ndarray:
        """Return class ids by rank. Strings share an id iff their first ``length`` bytes match."""
        return np.cumsum(self.common < length)


class WindowFlags(NamedTuple):
    """Two masks, indexed by distance from window start to anchor (rows) and segment (columns)."""

    repeated: np.ndarray
    undecided: np.ndarray


def compare_bucket(
    before: pa.ChunkedArray, suffix: pa.ChunkedArray, window_size: int
) -> WindowFlags:
    """Flag windows duplicated within a bucket, and those that may have a duplicate in another.

    Two windows are equal if they match from the anchor onwards, which makes them adjacent among
    the sorted suffixes, and also match before the anchor. A window matching the bucket's first or
    last suffix may have duplicates across that boundary, so one copy of it is marked undecided.
    """
    max_distance = pc.binary_length(before).to_numpy()
    min_distance = window_size - pc.binary_length(suffix).to_numpy()
    forward_ranking = Ranking.of(suffix, window_size)
    backward_ranking = Ranking.of(pc.binary_reverse(before), window_size)
    flags = WindowFlags(*np.zeros((2, max_distance.max() + 1, len(suffix)), bool))
    for distance in range(min_distance.min(), max_distance.max() + 1):
        rows = np.flatnonzero((min_distance <= distance) & (distance <= max_distance))
        classes = forward_ranking.classes(window_size - distance)
        suffix_class = classes[forward_ranking.place[rows]]
        before_class = backward_ranking.classes(distance)[backward_ranking.place[rows]]
        window_class = suffix_class << 32 | before_class
        order = np.argsort(window_class)
        rows = rows[order]
        suffix_class = suffix_class[order]
        is_first = run_start_mask(window_class[order])
        flags.repeated[distance, rows] = ~(is_first & np.roll(is_first, -1))
        at_boundary = (suffix_class == classes[0]) | (suffix_class == classes[-1])
        flags.undecided[distance, rows] = is_first & at_boundary
    return flags


def padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return ranges of ``data`` as the zero-padded rows of a matrix."""
    matrix = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    matrix *= np.arange(width) < lengths[:, None]
    return matrix


def _prefix_hashes(data: np.ndarray, prefix_len: int) -> np.ndarray:
    """Hash the next ``prefix_len`` bytes at every position with enough bytes remaining."""
    word_size = min(prefix_len, 8)
    hashes = mix64(sliding_uint64(data) << np.uint64(64 - 8 * word_size))
    for step in _doubling_steps(word_size, prefix_len):
        mixed = hashes[:-step] * GOLDEN_GAMMA
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
    return hashes[: max(0, len(data) - prefix_len + 1)]


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding window to ``target_width``, each at most doubling it."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
