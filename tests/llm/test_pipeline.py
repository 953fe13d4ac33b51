"""Test the pipeline end to end on a corpus with known cases. The toxic terms are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SCHEMA,
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_dicts

BENCHMARK_ITEM = generate_text("benchmark item", 30)
CLEAN_DOCS = [
    document(n, generate_text(n, 80), source=("bulk", "middle", "scarce")[n % 3])
    for n in range(150)
]
TOXIC_DOCS = [
    document(
        200 + n, " snerk ".join(generate_text(f"{n} {part}", 20) for part in range(4))
    )
    for n in range(20)
]
DUPLICATE_DOCS = [
    document(300, CLEAN_DOCS[0]["text"]),
    document(301, CLEAN_DOCS[1]["text"] + " more"),
]
CONTAMINATED_DOC = document(
    400, f"{generate_text('before', 50)} {BENCHMARK_ITEM} {generate_text('after', 50)}"
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row in TOXIC_DOCS)}
        for row in CLEAN_DOCS + TOXIC_DOCS
    ]
    pq.write_table(
        pa.Table.from_pylist(CLEAN_DOCS + TOXIC_DOCS, SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return data_dir


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tables, tmp_path):
    edge_cases = make_edge_case_documents()
    docs = create_documents_df(
        spark,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + [CONTAMINATED_DOC] + edge_cases,
    )
    input_columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tables)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = pq.read_table(tmp_path / name).to_pylist()
        assert name == "token_output" or docs.columns == input_columns

    distinct_rows = CLEAN_DOCS + [
        row for n, row in enumerate(edge_cases) if row not in edge_cases[:n]
    ]
    assert ids(outputs["toxicity"]) == ids(
        CLEAN_DOCS + DUPLICATE_DOCS + [CONTAMINATED_DOC] + edge_cases
    )
    assert ids(outputs["near_dedup"]) == ids(distinct_rows + [CONTAMINATED_DOC])
    assert ids(outputs["decontamination"]) == ids(distinct_rows)

    mixed_rows = outputs["mixing"]
    assert all(split_words(row["text"]) for row in mixed_rows)
    # Of the 72,000-word budget, bulk and middle are capped at 3 * 4,000 each; scarce gets 1/6 of the rest.
    assert [
        min(ids(mixed_rows)[row["doc_id"]] for row in CLEAN_DOCS[n::3])
        for n in range(3)
    ] == [3, 3, 2]
    early_source_counts = Counter(
        row["source"] for row in mixed_rows[: len(mixed_rows) // 3]
    )
    assert early_source_counts["bulk"] > 3 * early_source_counts["scarce"]
    token_rows = sorted(outputs["token_output"], key=lambda row: row["start"])
    assert [row["doc_id"] for row in token_rows] == [
        row["doc_id"] for row in mixed_rows
    ]


def test_pipeline_handles_empty_corpus(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_table(tables / f"{name}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    report = corpus_pipeline.run(
        spark, str(tmp_path), token_dir=str(tmp_path / "tokens")
    )
    assert report.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert collect_dicts(report) == [] and (tmp_path / "tokens" / "index").exists()
