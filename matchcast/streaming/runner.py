"""Read landing directories as streams and apply each micro-batch to tables.

Responses can arrive days late and must still be processed, so fetch times have no watermark.
Unbounded state is kept in tables or RocksDB, never on the executor heap. Batches are aggregated and
merged using order-independent, idempotent rules. Each write records its batch ID, so replaying a
batch after a restart is a no-op.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from matchcast.sources.dataset import Dataset
from matchcast.sources.files import HadoopDirectory
from matchcast.sources.json_lines import Feed, select_feed_bodies, parse_lines
from matchcast.sources.scratch import new_scratch_path
from matchcast.sources.table import ProgressMarkers

_REPLAY_BATCHES = 3
_MAX_ROWS_PER_FILE = 100_000

# Changelog checkpointing uploads only the keys a batch changed, instead of a full state snapshot.
# No-data micro-batches are disabled, so expired state is evicted by the next non-empty batch.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_CONF_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a streaming query.

    If ``every`` is set, e.g. to ``"60 seconds"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. Either way, a restart resumes from the checkpoint.
    """

    checkpoint_dir: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, ProgressMarkers], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query passing each micro-batch and its progress markers to ``process_batch``."""

        def process_with_markers(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(batch_df, {f"stream {query_id}": batch_id})

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_with_markers)
            .option("checkpointLocation", str(self.checkpoint_dir))
            .trigger(**trigger)
            .start()
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started within this context."""
    with _CONF_LOCK:
        previous_conf = {
            name: spark.conf.get(name, None) for name in _ROCKSDB_STATE_CONF
        }
        try:
            for name, value in _ROCKSDB_STATE_CONF.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_conf.items():
                spark.conf.unset(name)
                if value is not None:
                    spark.conf.set(name, value)


def create_small_state_session(
    spark: SparkSession, n_partitions: int = 2
) -> SparkSession:
    """Create a session for streams with only a few hundred state keys.

    Every micro-batch opens and commits one state store per shuffle partition, even unused ones.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    return session


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(str(source_dir))
    )


def read_lines_stream(
    spark: SparkSession,
    feed: Feed,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream and parse a feed's JSON Lines files, keeping both valid and malformed lines."""
    text_df = _create_stream_reader(spark, files_per_batch).text(
        f"{landing_dir}/{feed.name}", lineSep="\n"
    )
    return parse_lines(text_df, feed)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def replay(data: Dataset, name: str, n_batches: int = _REPLAY_BATCHES) -> DataFrame:
    """Replay a dataset table as a stream of about ``n_batches`` micro-batches.

    A table with enough files is streamed in place; otherwise it is first staged as smaller files.
    """
    spark = data.spark
    df = getattr(data, name)
    source_dir = data.path(name)
    if HadoopDirectory(spark, source_dir).count("*.parquet") < n_batches:
        source_dir = new_scratch_path(spark, f"{name}-landing")
        df.write.option("maxRecordsPerFile", _rows_per_file(df, n_batches)).parquet(
            source_dir
        )
    n_files = HadoopDirectory(spark, source_dir).count("*.parquet")
    return read_parquet_stream(spark, source_dir, df.schema, ceil(n_files / n_batches))


def replay_lines(
    data: Dataset, feed: Feed, n_batches: int = _REPLAY_BATCHES
) -> DataFrame:
    """Stage a dataset's raw lines for one feed as files and replay them as a stream."""
    landing_dir = new_scratch_path(data.spark, "landing")
    bodies_df = select_feed_bodies(data.landed_lines, feed)
    feed_dir = f"{landing_dir}/{feed.name}"
    bodies_df.write.option(
        "maxRecordsPerFile", _rows_per_file(bodies_df, n_batches)
    ).text(feed_dir)
    n_files = HadoopDirectory(data.spark, feed_dir).count("*.txt")
    return read_lines_stream(data.spark, feed, landing_dir, ceil(n_files / n_batches))


def _rows_per_file(df: DataFrame, n_batches: int) -> int:
    return min(_MAX_ROWS_PER_FILE, ceil(df.count() / n_batches))
