"""Shared fixtures for the Spark session, input datasets and streaming sources."""

import os
from pathlib import Path

import pytest

from matchcast.models.encoding import Encoder
from matchcast.models.training import Examples
from matchcast.session import build_session
from matchcast.sources.dataset import Dataset
from matchcast.streaming.runner import StreamConfig, read_parquet_stream
from tests.by_hand import sort_by_fetch_order
from tests.support import planned_as_if_huge, read_input_rows, stopped_at
from tests.worlds import SCHEMAS, generate_edge_case_tables, write_rows, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark):
    """A generated dataset large enough to train models on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """A small synthetic edge-case dataset with many nulls, ties and duplicates."""
    return Dataset(
        spark,
        write_dataset(
            generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("odd")
        ),
    )


@pytest.fixture(scope="session")
def toy(spark):
    """Examples where ``signal`` is predictive and ``trap`` leaks the label (inverted in test)."""
    df = spark.range(0, 9000, 1, 1).selectExpr(
        "string(id) AS match_id",
        "'p' AS puuid",
        "if(id % 5 = 0, 'test', 'train') AS split",
        "pmod(hash(id, 1), 100) AS signal",
        "if(id % 7 = 0, NULL, pmod(hash(id, 2), 100)) AS noise",
        "1 AS constant",
        "if(signal + pmod(hash(id, 3), 60) > 80, 'Win', 'Loss') AS label",
        "int((label = 'Win') = (split = 'train')) AS trap",
    )
    return Examples(df, Encoder(("signal", "trap", "noise", "constant"), {}))


@pytest.fixture
def as_if_huge(spark):
    with planned_as_if_huge(spark):
        yield


@pytest.fixture
def schedule(tmp_path):
    return StreamConfig(tmp_path / "progress")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write each batch as one file in a landing directory and return a stream that reads it."""

    def write_batches(name, *batches):
        landing_dir = tmp_path / name
        for rows in batches:
            write_rows(
                rows,
                SCHEMAS[name],
                landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            )
        return read_parquet_stream(spark, landing_dir, SCHEMAS[name], files_per_batch=1)

    return write_batches


@pytest.fixture
def roughly(odd, deliver, monkeypatch):
    """Run a streaming job with out-of-order input, one forced restart and frequent compaction."""
    monkeypatch.setattr("matchcast.sources.table.COMPACT_AT_PARTS", 1)

    def run_with_restart(name, start_query, stop_at):
        rows = read_input_rows(odd, name)
        rows = sort_by_fetch_order(rows) if "fetch_id" in rows[0] else rows
        start_query(deliver(name, rows[len(rows) // 2 :])).awaitTermination()
        stream = deliver(name, rows[: len(rows) // 2])
        with stopped_at(stop_at):
            start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()

    return run_with_restart
