"""Test suffix-array deduplication against a brute-force sliding-window count."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchcast.llm.repeated_passages import remove_repeated_passages
from matchcast.llm.suffix_sorting import find_anchors, multikey_quicksort
from matchcast.llm.texts import Texts
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_dicts


def remove_repeated_passages_reference(rows, window_size):
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield {
            "doc_id": row["doc_id"],
            "n_bytes": len(text),
            "spans": spans,
            "kept": retained_bytes,
        }


def check(spark, rows, window_size, **options):
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window_size, **options
    )
    assert_rows_equal(
        result, list(remove_repeated_passages_reference(rows, window_size))
    )


def test_removes_only_repeats_of_at_least_200_bytes(spark):
    ascii_text = generate_text("plain", 400).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:200]
    too_short = ascii_text[300:499]
    intra_doc = ascii_text[500:800]
    split_passage = ascii_text[900:1200]
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{too_short}F",
        f"G{too_short}H",
        f"{intra_doc} between {intra_doc}",
    ]
    texts += [
        split_passage,
        split_passage[:150],
        split_passage[150:],
        "é" * 100,
        "ü" * 101,
        "ab " * 30_000,
        "\0" * 201,
    ]
    check(
        spark,
        [document(n, text) for n, text in enumerate(texts)]
        + make_edge_case_documents(),
        200,
    )


@pytest.mark.parametrize("bucket_suffixes", [25, 200])
def test_detects_repeats_across_bucket_boundaries(spark, bucket_suffixes):
    rng = random.Random(1)

    def generate_noise(length):
        return "".join(rng.choices("ab\0", k=length))

    passage = generate_noise(45)
    phrase = generate_noise(17)
    rows = [
        document(
            n, generate_noise(12) + (phrase if n % 3 else passage) + generate_noise(12)
        )
        for n in range(300)
    ]
    rows += [document(n, generate_noise(rng.randrange(300))) for n in range(300, 330)]
    check(
        spark,
        rows + [document(400, generate_noise(80))] * 60,
        24,
        bucket_suffixes=bucket_suffixes,
    )


def test_empty_input_returns_no_rows(no_documents):
    assert collect_dicts(remove_repeated_passages(no_documents)) == []


@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), max_size=60))
def test_multikey_quicksort_matches_builtin_sort(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 4)
    order = multikey_quicksort(keys)
    assert sorted(order) == list(range(len(rows)))
    assert [rows[n] for n in order] == sorted(rows)


@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=4), st.integers(1, 30))
def test_each_window_has_one_content_defined_anchor(strings, window_size):
    texts = Texts.of(pa.array(strings))
    anchors = find_anchors(texts, 0, len(texts.data), window_size, -(-window_size // 3))
    windows = [
        (
            texts.data[start : start + window_size].tobytes().decode(),
            anchor_position - start,
        )
        for anchor_position, span_start, span_end in zip(
            anchors.at, anchors.start, anchors.end
        )
        for start in range(span_start, span_end - window_size + 1)
    ]
    expected = [
        text[i : i + window_size]
        for text in strings
        for i in range(len(text) - window_size + 1)
    ]
    assert [window for window, _ in windows] == expected
    assert len(set(windows)) == len(set(expected))
