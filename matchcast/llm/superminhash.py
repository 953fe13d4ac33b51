"""SuperMinHash signatures (Ertl, 2017) and LSH band keys for a batch of sets."""

import math

import numpy as np

from matchcast.llm.arrays import GOLDEN_GAMMA, offsets_to_parent_indices, mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max


def signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Compute one signature of ``size`` slots per set.

    The probability that two sets match in a slot equals their Jaccard similarity. Each element
    generates its own permutation of the slots, and its candidate value for the slot of rank ``j``
    is ``j`` plus a random fraction; each slot keeps the minimum. Because an element uses each rank
    only once, the slots are negatively correlated and estimate similarity with less variance than
    independent MinHashes. Later ranks cannot lower a filled slot, so a set stops as soon as all are
    filled: after one or two ranks for a long text, instead of after ``size`` hashes per element.
    """
    signature_matrix = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    set_idx = offsets_to_parent_indices(offsets)
    permutations = None
    rank_seeds = mix64(
        (np.arange(size, dtype=np.uint64) + np.uint64(seed * size + 1)) * GOLDEN_GAMMA
    )
    for rank in range(size):
        hashes = mix64(elements ^ rank_seeds[rank])
        swap_idx = rank + ((hashes >> 32) * np.uint64(size - rank) >> 32).view(np.int64)
        slot = swap_idx if permutations is None else permutations.swap(rank, swap_idx)
        candidate_values = hashes & 0xFFFFFFFF | np.uint64(rank << 32)
        np.minimum.at(signature_matrix.ravel(), set_idx * size + slot, candidate_values)
        active_idx = np.flatnonzero(
            (signature_matrix == _EMPTY_SLOT).any(axis=1)[set_idx]
        )
        if not len(active_idx):
            break
        elements = elements[active_idx]
        set_idx = set_idx[active_idx]
        if permutations is None:
            permutations = _Permutations(len(active_idx), size)
            permutations.swap(0, swap_idx[active_idx])
        else:
            permutations.keep(active_idx)
    return signature_matrix


class _Permutations:
    """Incremental Fisher-Yates shuffle state for each active element."""

    def __init__(self, n_elements: int, size: int):
        self._slots = np.tile(
            np.arange(size, dtype=np.min_scalar_type(size - 1)), n_elements
        )
        self._starts = np.arange(n_elements) * size

    def swap(self, rank: int, swap_idx: np.ndarray) -> np.ndarray:
        selected_slots = self._slots[self._starts + swap_idx]
        self._slots[self._starts + swap_idx] = self._slots[self._starts + rank]
        return selected_slots

    def keep(self, active_idx: np.ndarray) -> None:
        self._starts = self._starts[active_idx]


def required_band_count(
    similarity: float, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return the number of bands needed to meet ``false_negative_rate`` at this similarity."""
    band_match_prob = similarity**rows_per_band
    return (
        1
        if band_match_prob >= 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
    )


def band_keys(signature_matrix: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` slots, along with its index, to a signed 64-bit key."""
    bands = signature_matrix.reshape(
        len(signature_matrix), signature_matrix.shape[1] // rows_per_band, rows_per_band
    )
    keys = np.arange(bands.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
