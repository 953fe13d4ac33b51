"""Tests that fill-in-the-middle examples match a Python reference and round-trip to the input."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchcast.llm import queries
from matchcast.llm.fill_in_middle import (
    InfillingConfig,
    MultibyteIndex,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_dicts

ROWS = [
    *make_edge_case_documents(),
    *(document(n, generate_text(n, 8) + " 漢😀é`@[{Zz") for n in range(60)),
    *(document(100 + n, "<<PS>é<M") for n in range(40)),
    *(document(200 + n, "word") for n in range(10)),
    *(
        document(300 + n, f"has {marker} inside")
        for n, marker in enumerate(InfillingConfig().markers)
    ),
]


def fill_in_middle_reference(row, settings=InfillingConfig()):
    text, doc_id = row["text"] or "", row["doc_id"]
    units = (
        re.findall("[A-Za-z]+|[^A-Za-z]", text)
        if settings.unit == "word"
        else list(text)
    )
    digest = sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}")
    hashes = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    segments = [
        marker + segment
        for marker, segment in zip(settings.markers, (prefix, suffix, middle))
    ]
    form, lengths = "psm", (len(prefix), len(middle))
    if (
        not text
        or any(m in text for m in settings.markers)
        or hashes[2] % 100 >= settings.percent
    ):
        form = "plain"
        lengths = (None, None)
        segments = [text]
    elif hashes[3] % 100 < settings.suffix_first_percent:
        form = "spm"
        segments = [segments[1], segments[0], segments[2]]
    columns = "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"
    return dict(zip(columns, (doc_id, len(units), form, *lengths, "".join(segments))))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.text(st.sampled_from("a \0é߿ࠀ漢￿😀") | st.characters(codec="utf-8")))
def test_index_stores_only_multibyte_characters_and_converts_offsets_both_ways(text):
    index = MultibyteIndex.of(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:end].encode()) for end in char_offsets])
    assert len(index.byte_starts) == sum(not character.isascii() for character in text)
    assert index.to_bytes(char_offsets).tolist() == byte_offsets.tolist()
    assert index.to_chars(byte_offsets).tolist() == char_offsets.tolist()


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(),
        InfillingConfig(7, 100, 50, "character", ("«pre»", "«suf»", "«mid»")),
    ],
    ids=["words", "characters"],
)
def test_examples_match_reference_and_round_trip(spark, settings):
    examples = fill_in_middle(create_documents_df(spark, ROWS), settings)
    expected = [
        fill_in_middle_reference(row, settings) | {"restored": row["text"] or ""}
        for row in ROWS
    ]
    assert_rows_equal(examples.withColumn("restored", restore_text(settings)), expected)
    assert {row["form"] for row in expected} == {"plain", "psm", "spm"}
    assert any(row["middle_chars"] == 0 for row in expected)


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 3 AS doc_id, string(X'61FF62E2') AS text")
    assert collect_dicts(fill_in_middle(invalid_df)) == [
        fill_in_middle_reference(document(3, "a�b�"))
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert collect_dicts(fill_in_middle(no_documents)) == []


@pytest.mark.parametrize(
    "markers", [("a", "a", "b"), ("ab", "bc", "d"), ("|p|", "s", "m"), "ab"]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="cannot overlap"):
        InfillingConfig(markers=markers)


def test_infilling_query_matches_reference_on_generated_corpus(corpus):
    expected = []
    for row in collect_dicts(corpus.documents()):
        example = fill_in_middle_reference(row)
        digests = {
            "output_sha256": sha256(example.pop("output")),
            "restored_sha256": sha256(row["text"] or ""),
        }
        expected.append({"n": example.pop("n_units")} | example | digests)
    assert_rows_equal(queries.infilling_examples(corpus.spark, corpus.folder), expected)
