"""Test that cached token counts match the tokenizer libraries and only cache misses are encoded."""

import hashlib
import os
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchcast.llm import queries
from matchcast.llm.token_counts import TokenCountCache
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_final_plan, collect_dicts

ROWS = [
    *make_edge_case_documents(),
    *(document(doc_id, generate_text(doc_id % 7, 30)) for doc_id in range(40)),
    document(50, "before<|endoftext|>after, <s> it's   spaced\r\n"),
    document(51, "café"),
    document(52, "café"),
]


def vocabulary(filename):
    return Path(os.environ["TOKENIZER_DIR"]) / filename


def count_tokens_reference(rows, vocab_file="byte_bpe_50k.json"):
    texts = [row["text"] or "" for row in rows]
    if vocab_file.endswith(".json"):
        tokenizer = Tokenizer.from_file(str(vocabulary(vocab_file)))
        encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    else:
        encoded = sentencepiece.SentencePieceProcessor(
            str(vocabulary(vocab_file))
        ).encode(texts)
    return [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(text.encode()),
            "n_tokens": len(token_ids),
        }
        for row, text, token_ids in zip(rows, texts, encoded)
    ]


def count_distinct_texts(rows):
    return len({row["text"] or "" for row in rows})


def test_shared_cache_directory_isolates_counts_per_tokenizer(spark, tmp_path):
    for vocab_file in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        cache = TokenCountCache(spark, tmp_path, vocabulary(vocab_file))
        result = cache.count(create_documents_df(spark, ROWS))
        assert_rows_equal(result.rows, count_tokens_reference(ROWS, vocab_file))
        assert result.n_encoded == cache.entries().count() == count_distinct_texts(ROWS)


def test_incremental_run_encodes_and_appends_only_new_texts(spark, tmp_path):
    TokenCountCache(spark, tmp_path).count(create_documents_df(spark, ROWS))
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    extended_rows = [
        *ROWS,
        document(60, ROWS[-1]["text"]),
        document(61, "new"),
        document(62, "new"),
    ]
    cache = TokenCountCache(spark, tmp_path)
    for n_new in (1, 0):
        result = cache.count(create_documents_df(spark, extended_rows))
        assert_rows_equal(result.rows, count_tokens_reference(extended_rows))
        assert (result.n_encoded, cache.entries().count()) == (
            n_new,
            count_distinct_texts(extended_rows),
        )
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_cache_hits_use_stored_counts_and_ignore_duplicate_entries(spark, tmp_path):
    cache = TokenCountCache(spark, tmp_path)
    entry_columns = F.lit(hashlib.sha256(b"known").digest()).alias("digest"), F.expr(
        "77L AS n_tokens"
    )
    spark.range(2).select(*entry_columns).write.parquet(
        f"{tmp_path}/tokenizer={cache.version}"
    )
    result = cache.count(
        create_documents_df(spark, [document(1, "known"), document(2, "other")])
    )
    assert dict(result.rows.select("doc_id", "n_tokens").collect()) == {1: 77, 2: 1}


def test_small_batch_prefilters_large_cache_without_sort_merge_join(spark, tmp_path):
    cache = TokenCountCache(spark, tmp_path)
    entries_df = spark.range(300_000).selectExpr(
        "unhex(sha2(string(id), 256)) digest", "id n_tokens"
    )
    entries_df.write.parquet(f"{tmp_path}/tokenizer={cache.version}")
    candidates_df = cache.entries(entries_df.filter("n_tokens < 1000"))
    assert (
        "SortMergeJoin" not in get_final_plan(candidates_df)
        and 1000 <= len(candidates_df.collect()) < 1050
    )
    result = cache.count(
        spark.range(-1, 1000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert result.n_encoded == 1
    counts = dict(result.rows.select("doc_id", "n_tokens").collect())
    assert counts == {-1: 2} | {doc_id: doc_id for doc_id in range(1000)}


def test_invalid_utf8_is_counted_as_replacement_characters(spark, tmp_path):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    (expected,) = count_tokens_reference([document(1, "a�b")])
    result = TokenCountCache(spark, tmp_path).count(invalid_utf8_df)
    assert collect_dicts(result.rows) == [expected | {"n_bytes": 3}]


def test_empty_input_writes_no_cache_files(spark, no_documents, tmp_path):
    result = TokenCountCache(spark, tmp_path).count(no_documents)
    assert (collect_dicts(result.rows), result.n_encoded, list(tmp_path.iterdir())) == (
        [],
        0,
        [],
    )


def test_missing_or_unsupported_vocabulary_raises_descriptive_error(
    spark, tmp_path, monkeypatch
):
    with pytest.raises(ValueError, match="neither"):
        TokenCountCache(spark, tmp_path, "ranks.tiktoken")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        TokenCountCache(spark, tmp_path)


def test_token_counts_match_reference_on_generated_corpus(corpus):
    expected = count_tokens_reference(collect_dicts(corpus.documents()))
    expected = [row | {"over_limit": row["n_tokens"] > 1024} for row in expected]
    assert_rows_equal(queries.token_counts(corpus.spark, corpus.folder), expected)
