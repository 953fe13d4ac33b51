"""Batch tokenization with a ``tokenizers`` vocabulary file."""

import functools
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from matchcast.llm.arrays import to_list_array, lengths_to_offsets
from matchcast.llm.texts import Texts, slices_by_size

# Size limit for each worker's cache of text pieces and their token ids.
MEMO_BYTES = 40 << 20

_BYTES_PER_CALL = 256 << 10
_BLANKS, _MARKS = " \n", '.,:;!?")*#%$&'
_BYTE_CLASS_TABLE = bytes(
    (chr(byte) in _BLANKS) + 2 * (chr(byte) in _MARKS) for byte in range(256)
)
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = sorted(
    set(range(256)) - set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
)
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


class Encoder:
    """Tokenizer wrapper that caches ids per distinct word and matches the library's output exactly.

    A byte-level BPE never merges a visible character with following whitespace, or a letter with
    following punctuation. Texts are split at these boundaries, and only uncached pieces are passed
    to the library, which dominates the run time. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = _splits_into_words(self._tokenizer)
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        boundaries = _find_word_boundaries(texts) if self._by_word else texts.offsets
        pieces = (
            Texts(texts.data, boundaries).column().cast(pa.binary()).dictionary_encode()
        )
        encoded = self._look_up(pieces.dictionary).take(pieces.indices)
        first_piece = np.searchsorted(boundaries, texts.offsets)
        offsets = encoded.offsets.to_numpy()[first_piece].astype(np.int64)
        return encoded.flatten().to_numpy(), offsets

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hit_rows = np.flatnonzero(input_indices >= 0)
        cache_rows = np.full(len(pieces), -1)
        cache_rows[input_indices[hit_rows]] = hit_rows
        misses = pieces.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._pieces) + np.arange(len(misses))
        new_ids = [
            self._ask(misses[chunk])
            for chunk in slices_by_size(misses, _BYTES_PER_CALL)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_rows] += 1
        ids = self._ids.take(cache_rows)
        while self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget_rarest_quarter()
        return ids

    def _ask(self, pieces: pa.Array) -> pa.ListArray:
        ids = [self._ids_of(piece) for piece in pieces.cast(pa.string()).to_pylist()]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return to_list_array(flat_ids, lengths_to_offsets(list(map(len, ids))))

    def _ids_of(self, piece: str) -> list[int]:
        """Encode one piece. Plain words need no splitting, so they skip pre-tokenization."""
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(piece):
            byte_level_word = (
                piece.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            return [token.id for token in self._model.tokenize(byte_level_word)]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    def _forget_rarest_quarter(self) -> None:
        retained_rows = np.sort(np.argsort(-self._uses)[: len(self._uses) * 3 // 4])
        self._pieces, self._ids = self._pieces.take(retained_rows), self._ids.take(
            retained_rows
        )
        self._uses = self._uses[retained_rows] * np.float32(0.9)


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the per-process encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and set(_BLANKS + _MARKS).isdisjoint(
            "".join(token.content for token in added_tokens)
        )
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which it is safe to split.

    These are text boundaries, whitespace after a known visible character, and punctuation after a
    known letter.
    """
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    candidates = np.flatnonzero(byte_classes != 0)
    padded = np.concatenate([np.zeros(3, np.uint8), texts.data])
    prev1 = padded[2:][candidates]
    prev2 = padded[1:][candidates]
    prev3 = padded[candidates]
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    # In UTF-8, C3 is the lead byte of accented Latin letters and the multiply and divide signs.
    after_letter |= (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    # All non-ASCII whitespace has lead byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev1 < 0x7F) | (prev2 > 0xC2) & (prev2 < 0xE0)
    after_visible |= (prev3 == 0xE0) | (prev3 > 0xE3) & (prev3 < 0xF0)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[
        candidates[after_letter | after_visible & (byte_classes[candidates] == 1)]
    ] = is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
