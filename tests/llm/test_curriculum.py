"""Tests for source mixing: target sizes, epochs and schedule-based positions."""

from collections import Counter

import numpy as np
import pytest

from matchcast.llm.curriculum import (
    STANDARD_SCHEDULES,
    apply_training_order,
    plan_mix,
    assign_schedules_round_robin,
)
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_dicts, settings


def create_schedules_df(spark, **weights):
    rows = [
        (source, [float(weight) for weight in knots])
        for source, knots in weights.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>")


def make_source_documents(**counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        document(n, generate_text(n, 10), source=source)
        for n, source in enumerate(sources)
    ]


def test_redistributes_capped_source_shortfall_by_weight(spark):
    docs = create_documents_df(
        spark,
        make_source_documents(A=2, B=15, a=83) + [document(100, None, source=None)],
    )
    plan = collect_dicts(
        plan_mix(docs, assign_schedules_round_robin(docs, STANDARD_SCHEDULES))
    )
    # Splitting 1,000 words 5:2:1 gives A 625, capped at 3 * 20. The excess takes B to its 3 * 150 cap.
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(
        {"A": 60, "B": 450, "a": 490, None: 0}
    )
    sampled_words = Counter()
    for row in plan:
        sampled_words[row["source"]] += row["size"] * len(row["positions"])
    assert sampled_words == {"A": 60, "B": 450, "a": 490, None: 0}


def test_mix_of_generated_corpus_matches_reference(corpus):
    docs = corpus.documents()
    plan = plan_mix(docs, assign_schedules_round_robin(docs, STANDARD_SCHEDULES))
    plan_by_id = {row["doc_id"]: row for row in collect_dicts(plan)}
    sort_key_expr = "shiftrightunsigned(xxhash64(42, doc_id, source, xxhash64(text), 0L), 2) AS draw"
    rows = sorted(
        collect_dicts(docs.selectExpr("*", sort_key_expr)), key=lambda row: row["draw"]
    )
    sizes = Counter()
    progress_grid = np.linspace(0, 1, 20_001)
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    schedule_indices = {source: index % 3 for index, source in enumerate(sorted(sizes))}

    low, high = 0, sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            name: min(scale * (5, 2, 1)[schedule_indices[name]], 3 * sizes[name])
            for name in sizes
        }
        low, high = (
            (scale, high) if sum(targets.values()) < sizes.total() else (low, scale)
        )
    word_offsets = Counter()
    for row in rows:
        source, size = row["source"], len(split_words(row["text"]))
        cum_weights = np.interp(
            progress_grid, [0, 0.5, 1], STANDARD_SCHEDULES[schedule_indices[source]]
        ).cumsum()
        quantiles = (
            np.arange(3) * sizes[source] + word_offsets[source] + size / 2
        ) / targets[source]
        word_offsets[source] += size
        positions = np.interp(
            quantiles[(quantiles < 1) & (size > 0)],
            cum_weights / cum_weights[-1],
            progress_grid,
        ).tolist()
        assert plan_by_id[row["doc_id"]]["target"] == pytest.approx(targets[source])
        assert plan_by_id[row["doc_id"]]["positions"] == pytest.approx(
            positions, abs=1e-3
        )


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    docs = create_documents_df(
        spark, make_source_documents(fading=50, rising=25, late=50, unplanned=5)
    )
    weights = create_schedules_df(spark, fading=(2, 0), rising=(0, 2), late=(0, 0, 4))
    plan = plan_mix(docs, weights, budget=1500)
    rows = collect_dicts(plan)

    def get_positions(source):
        return sorted(
            pos for row in rows if row["source"] == source for pos in row["positions"]
        )

    quantiles = [(n + 0.5) / 50 for n in range(50)]
    assert get_positions("fading") == pytest.approx(
        [1 - (1 - q) ** 0.5 for q in quantiles]
    )
    assert get_positions("rising") == pytest.approx([q**0.5 for q in quantiles])
    assert get_positions("late") == pytest.approx([(1 + q**0.5) / 2 for q in quantiles])
    assert get_positions("unplanned") == []
    expected_order = sorted(
        (pos, row["doc_id"]) for row in rows for pos in row["positions"]
    )
    ordered_rows = collect_dicts(apply_training_order(docs, plan))
    assert [row["doc_id"] for row in ordered_rows] == [
        doc_id for _, doc_id in expected_order
    ]


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = make_edge_case_documents()
    docs = create_documents_df(spark, rows)
    weights = assign_schedules_round_robin(docs, STANDARD_SCHEDULES)
    plan = plan_mix(docs, weights, budget=1e9)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(
            plan_mix(create_documents_df(spark, rows[::-1], 1), weights, budget=1e9),
            collect_dicts(plan),
        )
    non_blank_rows = [row for row in rows if split_words(row["text"])]
    assert_rows_equal(
        apply_training_order(docs, plan), add_conflicting_columns(non_blank_rows) * 3
    )


def test_duplicate_rows_are_sampled_and_positioned_individually(spark):
    duplicates = [
        document(7, generate_text("repeated", 10), lang=str(n)) for n in range(60)
    ]
    docs = create_documents_df(spark, make_source_documents(web=40) + duplicates)
    plan = plan_mix(docs, create_schedules_df(spark, web=(1, 1)), budget=500)
    rows = collect_dicts(plan)
    assert len(rows) == 100 and {row["source_size"] for row in rows} == {1000}
    positions = sorted(pos for row in rows for pos in row["positions"])
    assert positions == pytest.approx([(n + 0.5) / 50 for n in range(50)])
    mix = collect_dicts(apply_training_order(docs, plan))
    sampled_duplicates = [
        row["lang"] for row in mix if row["text"] == duplicates[0]["text"]
    ]
    assert (
        len(mix) == 50
        and 20 <= len(set(sampled_duplicates)) == len(sampled_duplicates) <= 40
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="weights from 0 up"):
        plan_mix(
            create_documents_df(spark, make_source_documents(web=1)),
            create_schedules_df(spark, web=(1, -1)),
        )


def test_empty_input_returns_no_rows(no_documents):
    plan = plan_mix(
        no_documents, assign_schedules_round_robin(no_documents, STANDARD_SCHEDULES)
    )
    assert (
        collect_dicts(plan)
        == collect_dicts(apply_training_order(no_documents, plan))
        == []
    )
