"""Test that the external shuffle preserves all rows, balances shards and is deterministic."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from matchcast.llm.sharding import fisher_yates, estimate_record_bytes, write_shards
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts, settings


def played(swaps):
    permutation = list(range(len(swaps)))
    for i, j in enumerate(swaps):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def test_fisher_yates_matches_sequential_swaps(spark):
    rng = random.Random(0)
    cases = [
        list(swaps) for n in range(6) for swaps in product(*map(range, range(1, n + 1)))
    ]
    cases += [
        [rng.randint(0, step) for step in range(700)],
        [0] * 300,
        [0, *range(299)],
    ]
    swaps = spark.createDataFrame([(case,) for case in cases], "swaps array<int>")
    for row in collect_dicts(swaps.withColumn("order", fisher_yates(F.col("swaps")))):
        assert row["order"] == played(row["swaps"])


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    rows = [
        document(n, generate_text(n, 20)) for n in range(200)
    ] + make_edge_case_documents()
    rows += [document(7, "one row many times")] * 1100
    shard_rows = collect_dicts(
        write_shards(
            create_documents_df(spark, rows), tmp_path / "out", 8, bucket_bytes=20_000
        )
    )
    assert_rows_equal(
        [row["record"] for row in shard_rows], add_conflicting_columns(rows)
    )
    counts = Counter(row["shard"] for row in shard_rows)
    assert (
        sorted(counts) == list(range(8))
        and max(counts.values()) - min(counts.values()) == 1
    )
    positions = sorted((row["shard"], row["slot"]) for row in shard_rows)
    assert positions == [
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    ]
    assert (
        len({row["shard"] for row in shard_rows if row["record"]["doc_id"] != 7}) == 8
    )
    assert len(list((tmp_path / "out").glob("shard=*"))) == 8


def test_order_depends_on_seed_but_not_partitioning(spark, tmp_path):
    rows = [document(n, "equal texts") for n in range(400)]

    def get_shuffled_ids(dir_name, docs, seed):
        shards_df = write_shards(docs, tmp_path / dir_name, 3, seed, bucket_bytes=9000)
        return [row.record.doc_id for row in shards_df.sort("shard", "slot").collect()]

    baseline = get_shuffled_ids("first", create_documents_df(spark, rows), seed=1)
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        assert (
            get_shuffled_ids("again", create_documents_df(spark, rows[::-1], 1), seed=1)
            == baseline
        )
    assert (
        get_shuffled_ids("other", create_documents_df(spark, rows), seed=2) != baseline
    )
    assert 170 < sum(a < b for a, b in zip(baseline, baseline[1:])) < 230


def test_wide_records_are_bucketed_by_total_size_and_match_reference_shuffle(
    spark, tmp_path
):
    wide_columns = (
        "repeat('<p>', 2000) AS html",
        "array_repeat(repeat('x', 100), 30) AS `links.all`",
    )
    docs = spark.range(300).selectExpr("id AS doc_id", "'short' AS text", *wide_columns)
    n_bytes = docs.agg(F.sum(estimate_record_bytes(docs))).first()[0]
    assert n_bytes == pytest.approx(300 * 9000, rel=0.05)
    n_buckets = math.ceil(n_bytes / 300_000)

    doc_hashes = (
        spark.range(300)
        .selectExpr("xxhash64(7, id) AS draw", "xxhash64(draw)", "id")
        .collect()
    )
    swap_hashes_df = spark.range(n_buckets * 300).selectExpr(
        "id", "xxhash64(7, id div 300, int(id % 300))"
    )
    swap_hashes, expected_order = dict(swap_hashes_df.collect()), []
    for bucket_id in range(n_buckets):
        bucket = [
            doc_id
            for _, bucket_hash, doc_id in sorted(doc_hashes)
            if bucket_hash % n_buckets == bucket_id
        ]
        assert len(bucket) * 9000 < 1.5 * 300_000
        permutation = played(
            [
                swap_hashes[300 * bucket_id + step] % (step + 1)
                for step in range(len(bucket))
            ]
        )
        expected_order += [bucket[position] for position in permutation]
    shards_df = write_shards(docs, tmp_path / "out", 3, seed=7, bucket_bytes=300_000)
    expected = [
        (*divmod(position, 100), doc_id)
        for position, doc_id in enumerate(expected_order)
    ]
    assert (
        sorted(shards_df.select("shard", "slot", "record.doc_id").collect()) == expected
    )


def test_empty_input_returns_no_rows(no_documents, tmp_path):
    assert collect_dicts(write_shards(no_documents, tmp_path / "out", 8)) == []
