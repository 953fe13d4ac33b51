"""A bit vector with a rank directory, used by the token files and the FM-index."""

from typing import NamedTuple

import numpy as np

from matchcast.llm.arrays import lengths_to_offsets

_WORDS_PER_BLOCK = 1024


class RankedBits(NamedTuple):
    """Bits packed into 64-bit words, with absolute ranks per block and relative ranks per word."""

    words: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "RankedBits":
        """Pack a boolean array and build its rank directory."""
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        words.view(np.uint8)[: len(packed)] = packed
        absolute_ranks = lengths_to_offsets(np.bitwise_count(words))[:-1]
        block_ranks = absolute_ranks[::_WORDS_PER_BLOCK].copy()
        word_ranks = (
            absolute_ranks - np.repeat(block_ranks, _WORDS_PER_BLOCK)[: len(words)]
        )
        return cls(words, block_ranks, word_ranks.astype(np.uint16))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.words[positions >> 6] >> _bit_offsets(positions)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count set bits before each position in constant time. A position may equal the length."""
        word_indices = positions >> 6
        lower_bits = self.words[word_indices] & (
            (np.uint64(1) << _bit_offsets(positions)) - np.uint64(1)
        )
        ranks = (
            self.block_ranks[word_indices // _WORDS_PER_BLOCK]
            + self.word_ranks[word_indices]
        )
        return ranks + np.bitwise_count(lower_bits)


def _bit_offsets(positions: np.ndarray) -> np.ndarray:
    return (positions & 63).astype(np.uint64)
