"""Language-agnostic text structure and spelling features for the quality classifier."""

import string

import numpy as np

from matchcast.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from matchcast.llm.texts import (
    WHITE_SPACE,
    Texts,
    Words,
    deduplicate_lists,
    shingles,
    make_word_translation_table,
)

# Byte classes whose frequencies are measured. Non-ASCII bytes are excluded, as most are letters.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~+=_",
    "markup": "|<>{}[]\\",
}
FEATURES = (
    *_BYTE_CLASSES,
    "brevity",
    "short_words",
    "long_words",
    "capitalised_words",
    "stutters",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
    "rare_trigrams",
)

# Byte trigrams are counted in this many hash buckets. The least frequent buckets that together
# hold this fraction of a corpus's trigrams are considered rare.
TRIGRAM_BUCKETS = 1 << 18
_RARE_FRACTION = 0.01

# The Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B9)

_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_WORD_TRANSLATION_TABLE = make_word_translation_table(WHITE_SPACE, lower=False)
_LINE_TRANSLATION_TABLE = bytes.maketrans(b" \n", b"\n ")


def hash_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every byte trigram within a text, and the per-text offsets."""
    data = np.append(texts.data, np.zeros(2, np.uint32))
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    is_within_text = np.ones(len(trigrams), bool)
    for shift in (1, 2):
        is_within_text[texts.offsets[texts.offsets >= shift] - shift] = False
    buckets = (
        trigrams[is_within_text]
        * _FIBONACCI_HASH_MULTIPLIER
        // np.uint32(2**32 // TRIGRAM_BUCKETS)
    )
    return buckets, lengths_to_offsets(np.maximum(texts.lengths - 2, 0))


def rare_bucket_mask(counts: np.ndarray) -> np.ndarray:
    """Flag rare buckets, given a corpus's trigram counts. Tied counts get the same flag."""
    sorted_counts = np.sort(counts)
    cumulative_counts = lengths_to_offsets(sorted_counts)[
        np.searchsorted(sorted_counts, counts, "right")
    ]
    return cumulative_counts <= _RARE_FRACTION * counts.sum()


def text_features(texts: Texts, is_rare: np.ndarray) -> np.ndarray:
    """Return one row per text and one column per name in ``FEATURES``, with values in [0, 1]."""
    trigrams, trigram_offsets = hash_trigrams(texts)
    n_texts = len(texts.lengths)
    n_classes = len(_BYTE_CLASSES) + 1
    class_ids = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    classified_idx = np.flatnonzero(class_ids != 0)
    bins = (
        offsets_to_parent_indices(np.searchsorted(classified_idx, texts.offsets))
        * n_classes
        + class_ids[classified_idx]
    )
    byte_counts = np.bincount(bins, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    words = Words.of(texts, _WORD_TRANSLATION_TABLE)
    lines = Words.of(texts, _LINE_TRANSLATION_TABLE)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[words.offsets] = False
    flags = (
        lengths <= 3,
        lengths >= 16,
        (first_bytes >= ord("A")) & (first_bytes <= ord("Z")),
        repeats_previous,
    )
    return np.column_stack(
        [
            byte_counts[:, 1:] / np.maximum(texts.lengths, 1)[:, None],
            1 / (1 + words.counts),
            *(
                list_sums(flag, words.offsets) / np.maximum(words.counts, 1)
                for flag in flags
            ),
            _duplicate_fraction(*shingles(hashes, words.offsets, 2)),
            _duplicate_fraction(*shingles(hashes, words.offsets, 6)),
            _duplicate_fraction(lines.hashes(), lines.offsets),
            list_sums(is_rare.take(trigrams), trigram_offsets)
            / np.maximum(np.diff(trigram_offsets), 1),
        ]
    ).astype(np.float32)


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_values = np.diff(offsets)
    n_distinct = np.diff(deduplicate_lists(values, offsets)[1])
    return (n_values - n_distinct) / np.maximum(n_values, 1)
