"""Test the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from matchcast.llm.arrays import merge_spans
from matchcast.llm.bit_vectors import RankedBits
from matchcast.llm.texts import (
    WHITE_SPACE,
    Texts,
    Words,
    deduplicate_lists,
    shingles,
    slices_by_size,
    make_word_translation_table,
)
from tests.llm.corpora import lower_ascii, split_words

TEXTS = st.lists(st.none() | st.text("aAb \n\0é", max_size=40), max_size=6)


@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words = Words.of(Texts.of(column), make_word_translation_table(WHITE_SPACE))
    expected = [split_words(lower_ascii(text)) for text in texts]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.column().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@given(TEXTS, st.integers(1, 5))
def test_short_texts_have_one_shingle_and_shingles_respect_text_boundaries(
    texts, width
):
    words = Words.of(
        Texts.of(pa.array(texts, pa.string())), make_word_translation_table(WHITE_SPACE)
    )
    _, offsets = deduplicate_lists(*shingles(words.hashes(), words.offsets, width))
    expected = [
        len(
            {
                tuple(doc_words[i : i + width])
                for i in range(max(len(doc_words) - width + 1, bool(doc_words)))
            }
        )
        for doc_words in (split_words(lower_ascii(text)) for text in texts)
    ]
    assert np.diff(offsets).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-20, 20), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_ids, starts, starts + lengths)))
    covered = {
        (doc_id, position)
        for doc_id, start, length in spans
        for position in range(start, start + length)
    }
    assert [
        (doc_id, position)
        for doc_id, start, end in merged
        for position in range(start, end)
    ] == sorted(covered)
    assert not any((doc_id, end) in covered for doc_id, _, end in merged)


def test_rank_counts_set_bits_before_each_position():
    bits = np.random.default_rng(1).random(3 * 65_536) < 0.97
    ranked_bits = RankedBits.of(bits)
    positions = np.arange(len(bits) + 1)
    assert (ranked_bits.get(positions[:-1]) == bits).all()
    assert (ranked_bits.rank(positions) == np.append(0, np.cumsum(bits))).all()


def test_oversized_text_gets_its_own_batch():
    column = pa.array(["ab", None, "c", "defghij", "k"])
    assert list(slices_by_size(column, 3)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
