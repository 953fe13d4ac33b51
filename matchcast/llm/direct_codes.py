"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of token ids.

Ids are replaced by their frequency rank, and each rank is split into chunks of bits. Level 0 stores
the first chunk of every value, level 1 the second chunk of values that need one, and so on. A
bitmap per level marks the values that continue, and its rank directory gives their position in the
next level. Any token can therefore be read in a few lookups, without decoding its neighbours.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from matchcast.llm.bit_vectors import RankedBits

# Bits per chunk at each level. Each divides 8, and together they hold any 32-bit rank.
CHUNK_BITS = (8, 4, 4, 8, 8)


class DirectCodes(NamedTuple):
    """Ids by descending frequency, packed chunks, and a continuation bitmap per non-final level."""

    symbols: np.ndarray
    chunks: list[np.ndarray]
    continues: list[RankedBits]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "DirectCodes":
        """Encode a sequence of ids."""
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        rank_by_id = np.zeros(len(counts), np.uint32)
        rank_by_id[symbols] = np.arange(len(symbols))
        remaining = rank_by_id[ids]
        chunks = []
        continues = []
        for bits in CHUNK_BITS:
            chunks.append(_pack(remaining.astype(np.uint8) & _mask(bits), bits))
            remaining = remaining >> bits
            if not remaining.any():
                break
            continues.append(RankedBits.of(remaining > 0))
            remaining = remaining[np.flatnonzero(remaining > 0)]
        return cls(symbols.astype(np.uint32), chunks, continues)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``, reading only their chunks, bits and rank entries."""
        ranks = np.zeros(len(positions), np.uint32)
        active, shift = np.arange(len(positions)), 0
        for level, (chunks, bits) in enumerate(
            zip(self.chunks, CHUNK_BITS, strict=False)
        ):
            byte, bit = np.divmod(positions * bits, 8)
            ranks[active] |= ((chunks[byte] >> bit) & _mask(bits)).astype(
                np.uint32
            ) << shift
            if level < len(self.continues):
                has_next = self.continues[level].get(positions)
                active = active[has_next]
                positions = self.continues[level].rank(positions[has_next])
            shift += bits
        return self.symbols[ranks]

    def decode(self, length: int) -> np.ndarray:
        """Decode the first ``length`` ids. Sequential reads skip rank queries, so are faster."""
        return self.symbols[self._ranks_from(0, length)]

    def _ranks_from(self, level: int, length: int) -> np.ndarray:
        bits = CHUNK_BITS[level]
        ranks = _unpack(self.chunks[level], bits)[:length].astype(np.uint32)
        if level < len(self.continues):
            bitmap = self.continues[level].words.view(np.uint8)
            continued = np.flatnonzero(
                np.unpackbits(bitmap, count=length, bitorder="little").view(bool)
            )
            ranks[continued] |= self._ranks_from(level + 1, len(continued)) << bits
        return ranks

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the underlying arrays by name, for serialization."""
        arrays = {"symbols": self.symbols}
        arrays |= {
            f"chunks_{level}": chunks for level, chunks in enumerate(self.chunks)
        }
        for level, bitmap in enumerate(self.continues):
            arrays |= {
                f"{name}_{level}": array for name, array in bitmap._asdict().items()
            }
        return arrays

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "DirectCodes":
        """Rebuild from :meth:`arrays`. Nothing is copied, so the arrays may be memory-mapped."""
        n_levels = sum(name.startswith("chunks_") for name in arrays)
        continues = [
            RankedBits(*(arrays[f"{name}_{level}"] for name in RankedBits._fields))
            for level in range(n_levels - 1)
        ]
        return cls(
            arrays["symbols"],
            [arrays[f"chunks_{n}"] for n in range(n_levels)],
            continues,
        )


def _mask(bits: int) -> np.uint8:
    return np.uint8((1 << bits) - 1)


def _pack(chunks: np.ndarray, bits: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    packed = chunks[::chunks_per_byte].copy()
    for slot in range(1, chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * bits
    return packed


def _unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    return np.column_stack(
        [packed >> shift & _mask(bits) for shift in range(0, 8, bits)]
    ).ravel()
