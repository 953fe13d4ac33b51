"""Test the corpus queries on the generated tables."""

import hashlib
import os
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchcast.llm import queries, queries_sql
from matchcast.llm.__main__ import main
from matchcast.llm.corpus import Corpus
from matchcast.llm.token_store import DEFAULT_VOCABULARY
from tests.llm import test_near_duplicates, test_quality_rules, test_repeated_passages
from tests.llm.corpora import split_words
from tests.support import assert_rows_equal, select_columns, collect_dicts


def table(corpus, name):
    return pq.read_table(f"{corpus.folder}/{name}.parquet").to_pylist()


def run(query, corpus):
    return collect_dicts(query(corpus.spark, corpus.folder))


@pytest.mark.parametrize("query", [queries.line_dedup, queries.benchmark_overlap])
def test_query_matches_reference_sql(corpus, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus.folder}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_rows_equal(run(query, corpus), expected.to_pylist())


def test_suffix_dedup_matches_brute_force(corpus):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in test_repeated_passages.remove_repeated_passages_reference(
            table(corpus, "documents"), 200
        )
    ]
    assert_rows_equal(run(queries.suffix_dedup, corpus), expected)


def test_near_dedup_matches_brute_force(corpus):
    expected = test_near_duplicates.find_near_duplicates_reference(
        table(corpus, "documents"), 85
    )
    assert_rows_equal(run(queries.near_dedup, corpus), list(expected))


def test_curriculum_mix_is_within_half_a_document_of_each_source_target(corpus):
    rows = run(queries.curriculum_mix, corpus)
    sampled_words = Counter()
    word_counts = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in table(corpus, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    for row in rows:
        assert row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    for source, target in targets.items():
        max_doc_size = max(row["size"] for row in rows if row["source"] == source)
        assert abs(sampled_words[source] - target) <= max_doc_size / 2


def test_token_files_cli_matches_reference_tokenizer(corpus, tmp_path):
    main(["token_files", "--data", corpus.folder, "--output", str(tmp_path / "report")])
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    expected, start = [], 0
    for row in sorted(table(corpus, "documents"), key=lambda row: row["doc_id"]):
        token_ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        crc = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append(
            dict(
                doc_id=row["doc_id"],
                start=start,
                n_tokens=len(token_ids),
                ids_crc32=crc,
            )
        )
        start += len(token_ids)
    assert_rows_equal(pq.read_table(tmp_path / "report").to_pylist(), expected)


def test_shuffled_shards_preserve_all_texts(corpus):
    texts = {row["doc_id"]: row["text"].encode() for row in table(corpus, "documents")}
    expected = [
        {"doc_id": doc_id, "size": len(text) + 1, "text_crc32": zlib.crc32(text)}
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        select_columns(run(queries.shuffled_shards, corpus), *expected[0]), expected
    )


def test_quality_rules_match_reference_metrics_and_labels(corpus):
    rows = run(queries.adaptive_quality_rules, corpus)
    expected = [
        test_quality_rules.compute_expected_metrics(row)
        for row in table(corpus, "documents")
    ]
    assert_rows_equal(select_columns(rows, *expected[0]), expected)
    quality_labels = {
        row["doc_id"]: row["quality"] == 1 for row in table(corpus, "labels")
    }
    eligible_rows = [
        row
        for row in rows
        if row["doc_id"] in quality_labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == quality_labels[row["doc_id"]] for row in eligible_rows
    ) > 0.98 * len(eligible_rows)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(corpus, query, label):
    rows_by_id = {row["doc_id"]: row for row in run(query, corpus)}
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
    held_out = [
        row for row in table(corpus, "labels") if rows_by_id[row["doc_id"]]["held_out"]
    ]
    for true_class in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row[label] == true_class
        ]
        assert predictions.count(true_class) >= 0.9 * len(predictions)


def test_single_file_is_partitioned_to_default_parallelism(corpus):
    larger_corpus = Corpus(corpus.spark, corpus.folder.replace("sf0.01", "sf0.1"))
    partition_counts = (
        larger_corpus.documents().groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(partition_counts) == corpus.spark.sparkContext.defaultParallelism
    assert sum(n_rows for _, n_rows in partition_counts) == len(
        table(larger_corpus, "documents")
    )
