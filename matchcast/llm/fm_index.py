"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard of documents.

The Burrows-Wheeler transform (BWT) is stored in a level-wise wavelet tree. The levels process a
symbol's bits from the least significant up, so traversing them for symbol ``c`` maps a position to
the count of smaller symbols plus the rank of ``c``, which is one step of backward search.
"""

import numpy as np

from matchcast.llm.arrays import ranges, run_start_mask
from matchcast.llm.bit_vectors import RankedBits

SUFFIX_SAMPLE_INTERVAL = 16


class FmIndex:
    """Counts and locates phrases without storing the text or its full suffix array.

    ``symbols`` are 1-based word ids, and ``offsets`` are the document boundaries. Each document
    ends with a separator that matches nothing, so a match never spans two documents.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        sample_interval: int = SUFFIX_SAMPLE_INTERVAL,
    ):
        text = np.insert(symbols.astype(np.uint32), offsets[1:], 0)
        suffixes = suffix_array(text)
        self._size = len(text)

        self._levels = []
        bwt = text[suffixes - 1]
        for _ in range(int(text.max(initial=0)).bit_length()):
            ones = (bwt & 1).astype(bool)
            zeros = np.flatnonzero(~ones)
            self._levels.append((RankedBits.of(ones), len(zeros)))
            bwt = bwt[np.concatenate([zeros, np.flatnonzero(ones)])] >> 1

        # Start sampling at each document's first word so that locate() never crosses a separator.
        n_samples = -(-np.diff(offsets) // sample_interval)
        sample_positions = (
            np.repeat(offsets[:-1], n_samples) + ranges(0, n_samples) * sample_interval
        )
        positions = np.full(len(text), -1, np.int32)
        positions[
            sample_positions + np.repeat(np.arange(len(n_samples)), n_samples)
        ] = sample_positions
        positions = positions[suffixes]
        self._sampled = RankedBits.of(positions >= 0)
        self._samples = positions[positions >= 0]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized backward search for the phrases ``symbols[start:start + length]``.

        Returns each phrase's first row in the suffix array and its number of occurrences.
        Symbol 0 represents a word that is not in the shard's vocabulary.
        """
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._size
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            rows = bounds[:, active]
            for bit, (ones, n_zeros) in enumerate(self._levels):
                rank = ones.rank(rows)
                rows = np.where(symbol >> bit & 1, n_zeros + rank, rows - rank)
            bounds[:, active] = rows * (symbol > 0)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the word position of each row's suffix by LF-mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            active = active[~is_sampled]
            steps = steps + 1
            for ones, n_zeros in self._levels:
                rank = ones.rank(rows)
                rows = np.where(ones.get(rows), n_zeros + rank, rows - rank)
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``text`` must end with the separator 0. Separators sort by position, so every tie is resolved by
    the end of a document.
    """
    is_separator = text == 0
    rank = np.where(is_separator, np.cumsum(is_separator), text + is_separator.sum())
    order = np.arange(len(text))
    unresolved = np.arange(len(text))
    prefix_length = 1
    while len(unresolved):
        tied = order[unresolved]
        keys = rank[tied] << 32 | rank.take(tied + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[unresolved] = tied = tied[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[tied] = np.maximum.accumulate(unresolved * is_run_start)
        unresolved = unresolved[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return order
