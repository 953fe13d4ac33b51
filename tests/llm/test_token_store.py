"""Tests for token store round trips against the reference tokenizer and for random access."""

import os
from contextlib import nullcontext
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchcast.llm import curriculum
from matchcast.llm.direct_codes import DirectCodes
from matchcast.llm.texts import Texts
from matchcast.llm.token_store import (
    DEFAULT_VOCABULARY,
    Segment,
    TokenStore,
    storage_sort_keys,
)
from matchcast.llm.tokenizing import Encoder
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_dicts

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "a",
    "é",
    "漢",
    "'s",
    "1",
    "!",
    "😀",
]
TEXT_FRAGMENTS += [".", ",", "×", "'"]


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text(
        "utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_word_cache_preserves_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("matchcast.llm.tokenizing.MEMO_BYTES", 1000)
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("n_symbols", [1, 256, 257, 5000, 70_000])
def test_direct_codes_support_random_access(n_symbols):
    rng = np.random.default_rng(n_symbols)
    ids = rng.permutation(
        np.append(rng.zipf(1.3, 200_001) % n_symbols, range(n_symbols))
    )
    codes = DirectCodes.from_arrays(DirectCodes.encode(ids).arrays())
    positions = rng.permutation(len(ids))
    assert (codes.at(positions) == ids[positions]).all()
    assert (codes.decode(len(ids)) == ids).all()


def test_skewed_ids_compress_below_two_bytes_per_token():
    ids = 50_000 - np.random.default_rng(0).zipf(1.3, 2_000_000) % 50_000
    assert sum(
        array.nbytes for array in DirectCodes.encode(ids).arrays().values()
    ) < 1.4 * len(ids)


@pytest.mark.parametrize(
    ("n_tokens", "n_symbols"), [(1, 1), (9000, 300), (3_000_000, 70_000)]
)
def test_remote_store_uses_range_reads(tmp_path, monkeypatch, n_tokens, n_symbols):
    rng = np.random.default_rng(n_tokens)
    ids = rng.integers(n_symbols, size=n_tokens)
    path = str(tmp_path / "segment.dac")
    doc_ids = pa.array([None], pa.int64())
    offsets = np.array([0, n_tokens])
    Segment(doc_ids, offsets, DirectCodes.encode(ids)).write(f"file:{path}")
    with pa.OSFile(path) as file:
        mock_file = Mock(wraps=file)
        mock_fs = Mock(open_input_file=lambda _: nullcontext(mock_file))
        monkeypatch.setattr(
            "matchcast.llm.token_store._locate", lambda uri: (mock_fs, uri)
        )
        assert Segment.read_at(path, np.array([n_tokens // 2])).tolist() == [
            ids[n_tokens // 2]
        ]
        assert sum(call.args[0] for call in mock_file.read_at.call_args_list) <= 300_000
        positions = rng.permutation(n_tokens)[:100_000]
        assert (Segment.read_at(path, positions) == ids[positions]).all()


def test_missing_tokenizer_dir_raises_clear_error(
    spark, no_documents, tmp_path, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        TokenStore(spark, tmp_path / "tokens").write(no_documents)


def test_documents_round_trip_in_id_order(spark, tmp_path):
    rows = [
        document(n, generate_text(n, n)) for n in range(60)
    ] + make_edge_case_documents()
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    TokenStore(spark, tmp_path / "a store").write(
        create_documents_df(spark, rows), segment_tokens=300
    )
    store = TokenStore(spark, tmp_path / "a store")
    stored = sorted(collect_dicts(store.documents()), key=lambda row: row["start"])

    def encode_to_bytes(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 0], "<u4").tobytes()

    expected = [
        {"doc_id": row["doc_id"], "ids": encode_to_bytes(row["text"])} for row in rows
    ]
    assert_rows_equal(
        [{"doc_id": row["doc_id"], "ids": row["ids"]} for row in stored], expected
    )
    non_null_ids = sorted(row["doc_id"] for row in rows if row["doc_id"] is not None)
    assert [row["doc_id"] for row in stored] == [None, None, *non_null_ids]
    end_offsets = np.cumsum([len(row["ids"]) // 4 for row in stored]).tolist()
    assert [row["start"] for row in stored] == [0, *end_offsets[:-1]]
    assert [row["start"] + row["n_tokens"] for row in stored] == end_offsets

    stream = np.frombuffer(b"".join(row["ids"] for row in stored), "<u4")
    positions_df = spark.range(-7, len(stream) + 50, 7).toDF("position")
    expected_tokens = [
        {"position": pos, "token_id": int(stream[pos])}
        for pos in range(0, len(stream), 7)
    ]
    assert_rows_equal(store.tokens_at(positions_df), expected_tokens)
    with pytest.raises(FileExistsError):
        store.write(create_documents_df(spark, rows))


def test_storage_sort_keys_preserve_file_order(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [document(n, generate_text(n, n)) for n in range(50)]
    )
    descending_df = docs_df.repartitionByRange(4, -docs_df.doc_id).sortWithinPartitions(
        -docs_df.doc_id
    )
    descending_df.write.parquet(str(tmp_path / "docs"))
    store = TokenStore(spark, tmp_path / "tokens")
    store.write(spark.read.parquet(str(tmp_path / "docs")), order=storage_sort_keys())
    assert [row.doc_id for row in store.documents().sort("start").collect()] == [
        *range(50)
    ][::-1]


def test_position_column_preserves_training_order_after_repartition(spark, tmp_path):
    docs_df = create_documents_df(
        spark,
        [document(n, generate_text(n, 10), source="abc"[n % 3]) for n in range(60)],
    )
    schedules = curriculum.assign_schedules_round_robin(
        docs_df, curriculum.STANDARD_SCHEDULES
    )
    plan_df = curriculum.plan_mix(docs_df, schedules)
    mix_df = curriculum.apply_training_order(docs_df, plan_df, position="moment")
    mix_df.repartition(5, "text").write.parquet(str(tmp_path / "mix"))
    store = TokenStore(spark, tmp_path / "tokens")
    store.write(spark.read.parquet(str(tmp_path / "mix")), order=["moment", "doc_id"])
    expected_order = sorted(
        (pos, row["doc_id"])
        for row in collect_dicts(plan_df)
        for pos in row["positions"]
    )
    stored = store.documents().sort("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for _, doc_id in expected_order]
    with pytest.raises(ValueError, match="already"):
        curriculum.apply_training_order(docs_df, plan_df, position="Text")


def test_duplicate_rows_are_distributed_across_tasks(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [document(7, generate_text("repeated", 5))] * 120, n_parts=4
    )
    segments = collect_dicts(
        TokenStore(spark, tmp_path / "tokens").write(docs_df).index()
    )
    counts = [segment["n_documents"] for segment in segments]
    assert sum(counts) == 120 and max(counts) <= 40


def test_empty_input_creates_empty_store(spark, no_documents, tmp_path):
    assert (
        collect_dicts(
            TokenStore(spark, tmp_path / "tokens").write(no_documents).documents()
        )
        == []
    )
