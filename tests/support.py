"""Test helpers for comparing results and injecting job failures."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest

from matchcast.operators.skew import MIN_SLICE_SETTING
from matchcast.sources.literals import create_local_df
from matchcast.sources.table import Table
from tests.worlds import SCHEMAS


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_queries_concurrently(queries, dataset, *args):
    """Run queries concurrently and return a function that maps each query to its rows.

    Small jobs spend most of their time waiting, so overlapping them saves time.
    """

    def run_query(query):
        return collect_dicts(query(dataset.spark, dataset.folder, *args))

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
    return lambda query: futures[query].result()


def read_input_rows(dataset, table_name):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(dataset.path(table_name)).to_pylist()


def run_duckdb_query(dataset, sql):
    """Run a DuckDB query against the dataset's tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(dataset.path(name)).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def select_columns(rows, *columns):
    """Select the given columns from a list of dict rows."""
    return [{name: row[name] for name in columns} for row in rows]


def assert_rows_equal(actual, expected):
    """Assert that rows are equal, ignoring row order and floating-point rounding."""
    actual, expected = (_sort_rows(rows) for rows in (actual, expected))
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got.keys() == wanted.keys()
        assert all(
            _is_close(got[name], wanted[name]) for name in got
        ), f"{got} != {wanted}"


def _sort_rows(rows):
    rows = rows if isinstance(rows, list) else collect_dicts(rows)
    inexact_columns = {
        name for row in rows for name, v in row.items() if isinstance(v, float | list)
    }
    return sorted(
        rows,
        key=lambda row: [
            repr(row[name]) for name in sorted(row.keys() - inexact_columns)
        ],
    )


def _is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def accuracy(predictions):
    """Return the fraction of predictions that match their label at a 0.5 threshold."""
    return mean((row["prob"] > 0.5) == (row["label"] == "Win") for row in predictions)


def compute_baseline_accuracy(column, rows):
    """Return the accuracy of predicting a win if and only if the given column is positive."""
    return mean(((row[column] or 0) > 0) == (row["label"] == "Win") for row in rows)


def compute_min_accuracy(rows):
    """Return the rank-difference baseline accuracy minus two standard errors."""
    return compute_baseline_accuracy("rank_diff", rows) - 2 / math.sqrt(
        len({row["match_id"] for row in rows})
    )


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_table_scan_stats(df):
    """Execute a DataFrame and return a (row count, is shuffled) pair for each keyed table scan.

    A shuffle downstream of a join does not mark the scan as shuffled.
    """

    def find_scans(node, is_shuffled):
        name = node.nodeName()
        if name.startswith("Scan parquet") and "matchcast_" in name:
            yield node.metrics().apply("numOutputRows").value(), is_shuffled
        elif name == "AdaptiveSparkPlan":
            yield from find_scans(node.executedPlan(), is_shuffled)
        elif name.endswith("QueryStage"):
            yield from find_scans(node.plan(), is_shuffled)
        else:
            is_shuffled = name == "Exchange" or is_shuffled and "Join" not in name
            for index in range(node.children().size()):
                yield from find_scans(node.children().apply(index), is_shuffled)

    df.collect()
    return list(find_scans(df._jdf.queryExecution().executedPlan(), False))


def count_rows_on_disk(table):
    """Count the rows in all Parquet files the table has written, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.folder).glob("*/*.parquet")
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def planned_as_if_huge(spark):
    """Force large-table code paths on small data: skew slicing, shuffles, almost no broadcasts."""
    overrides = {MIN_SLICE_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr("matchcast.operators.joins.BROADCAST_ROWS", 0)
        patch.setattr("matchcast.sources.buckets.SMALL_TABLE_BYTES", 0)
        yield


@contextmanager
def stopped_at(table_name, after_commits=0):
    """Inject a failure between a table's file write and commit, and assert the block raises."""
    original_commit = Table._commit
    commit_attempts = []

    def failing_commit(table, *args, **kwargs):
        if table.folder.endswith(table_name):
            commit_attempts.append(table)
            if len(commit_attempts) > after_commits:
                raise RuntimeError("stopped for the test")
        original_commit(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="for the test"
    ):
        patch.setattr(Table, "_commit", failing_commit)
        yield
