"""Tests that generic operators match naive implementations regardless of partitioning."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from matchcast.operators import sampling
from matchcast.operators.keyed import first_per_key, latest
from matchcast.operators.numbering import with_running_total
from matchcast.operators.timeline import Timeline, with_preceding_top_n, forward_fill
from matchcast.schemas import INT, STRING, record
from tests.support import assert_rows_equal, create_df, collect_dicts

EVENT_SCHEMA = record(key=STRING, at=INT, value=INT)


@pytest.fixture(scope="module")
def events():
    """Return time-ordered events for skewed keys, with runs of nulls longer than a time slice."""
    rng = random.Random(3)
    counts_by_key = {"hot": 700, None: 150, "warm": 40, "cold": 1}
    return [
        {
            "key": key,
            "at": ts,
            "value": rng.randrange(50) if ts % 200 > 120 and ts % 3 else None,
        }
        for key, count in counts_by_key.items()
        for ts in range(count)
    ]


def get_preceding_values(events, event):
    preceding_rows = [
        row for row in events if row["key"] == event["key"] and row["at"] < event["at"]
    ]
    return [row["value"] for row in preceding_rows if row["value"] is not None]


@pytest.fixture(params=[None, 0.3, 1.0], ids=["uncut", "few cuts", "many cuts"])
def sliced(request, spark, events):
    df = create_df(spark, EVENT_SCHEMA, events)
    timeline = Timeline(
        "key", ["at"], request.param and df.sample(request.param, seed=1)
    )
    df = timeline.assign(df)
    return timeline, df.filter("value IS NULL"), df.filter("value IS NOT NULL")


def test_forward_fill_spans_empty_slices(events, sliced):
    timeline, null_df, non_null_df = sliced
    df = null_df.union(timeline.carry_last(non_null_df, 1))
    df = timeline.own_rows(
        df.withColumn("last", forward_fill("value", timeline.window))
    )
    expected = [
        event | {"last": ([None] + get_preceding_values(events, event))[-1]}
        for event in events
        if event["value"] is None
    ]
    assert_rows_equal(df.filter("value IS NULL"), expected)


def test_sliding_window_spans_multiple_slices(events, sliced):
    timeline, _, non_null_df = sliced
    rolling_sum = F.zeroifnull(
        F.sum("value").over(timeline.window.rowsBetween(-45, -1))
    )
    df = timeline.carry_last(non_null_df, 45).withColumn("total", rolling_sum)
    expected = []
    for event in (event for event in events if event["value"] is not None):
        preceding = get_preceding_values(events, event)
        expected.append(
            event | {"total": sum(preceding[-45:]), "number": len(preceding) + 1}
        )
    assert_rows_equal(
        timeline.own_rows(timeline.with_row_number(df, non_null_df, "number")), expected
    )


def test_with_preceding_top_n(events, sliced):
    timeline, null_df, non_null_df = sliced
    df = null_df.union(timeline.carry_greatest(non_null_df, "value", 4))
    df = timeline.own_rows(
        with_preceding_top_n(df, "value", 4, timeline.window, "best")
    )
    top_values = [
        sorted(get_preceding_values(events, event), reverse=True)[:4]
        for event in events
    ]
    assert_rows_equal(
        df, [event | {"best": values} for event, values in zip(events, top_values)]
    )


def test_first_per_key_and_latest_keep_whole_rows(spark):
    rows = [
        {"key": "k", "at": ts, "value": value}
        for ts, value in [(2, 7), (None, 8), (3, None)]
    ]
    df = create_df(spark, EVENT_SCHEMA, rows)
    assert collect_dicts(first_per_key(df, ["key"], ["at"])) == [rows[1]]
    assert collect_dicts(latest(df, ["key"], ["at"])) == [rows[2]]


def test_running_total_over_uneven_blocks(spark):
    rows = [{"key": None, "at": i * i, "value": i % 4} for i in range(30)]
    result_df, total = with_running_total(
        create_df(spark, EVENT_SCHEMA, rows[::-1]), "value", ["at"], 2000, "sum"
    )
    expected_sums = list(accumulate(row["value"] for row in rows))
    assert total == expected_sums[-1]
    assert_rows_equal(
        result_df, [row | {"sum": value} for row, value in zip(rows, expected_sums)]
    )


def sample_ids(df, size, seed=1):
    sampled_df = df.filter(
        sampling.build_exact_sample_filter(df, ["id"], lambda _: size, seed)
    )
    return {row_id for (row_id,) in sampled_df.collect()}


@pytest.mark.parametrize("size", [0, 1, 3001, 20_000])
def test_sample_has_exact_size(spark, size):
    assert len(sample_ids(spark.range(20_000), size)) == size


def test_sample_depends_only_on_seed(spark, monkeypatch):
    df = spark.range(20_000)
    baseline_ids = sample_ids(df, 3000)
    assert 1400 < sum(row_id < 10_000 for row_id in baseline_ids) < 1600
    assert len(baseline_ids & sample_ids(df, 3000, seed=2)) < 600
    monkeypatch.setattr(sampling, "_SORTABLE_ROWS", 0)
    assert sample_ids(df.repartition(3), 3000) == baseline_ids


def test_sample_larger_than_input_raises(spark):
    with pytest.raises(ValueError, match="more rows"):
        sample_ids(spark.range(5), 6)
