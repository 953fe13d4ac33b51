"""Processed-file tracking for incremental ingestion from the landing directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from matchcast.schemas import LONG, STRING, record
from matchcast.sources.files import HadoopDirectory
from matchcast.sources.json_lines import Feed, read_files
from matchcast.sources.literals import create_empty_df
from matchcast.sources.scratch import checkpoint
from matchcast.sources.spec import TableSpec
from matchcast.sources.table import Table

_FILE_SCHEMA = record(path=STRING, length=LONG, modified_ms=LONG)
PROCESSED_FILES = TableSpec(_FILE_SCHEMA, tuple(_FILE_SCHEMA.names))

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class PendingFiles:
    """A feed's files that are unprocessed, or whose size or modification time has changed.

    Files are listed once, at construction. Later arrivals are picked up by the next run. If a run
    stops before :meth:`finish`, all of its files remain pending.
    """

    def __init__(
        self, spark: SparkSession, feed: Feed, landing_dir: str, ledger_dir: str
    ):
        self.spark = spark
        self.feed = feed
        self._ledger = Table(spark, f"{ledger_dir}/{feed.name}", PROCESSED_FILES)
        self._files = checkpoint(
            self._ledger.absent(self._listing(HadoopDirectory(spark, landing_dir)))
        )

    def lines(self) -> DataFrame:
        """Read and parse the lines of the pending files."""
        paths = [
            _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", file.path)
            for file in self._files.collect()
        ]
        return read_files(self.spark, self.feed, paths)

    def finish(self) -> None:
        """Mark the pending files as processed. Call once all their data has been stored."""
        self._ledger.append(self._files)

    def _listing(self, landing_dir: HadoopDirectory) -> DataFrame:
        if not landing_dir.has(self.feed.name):
            return create_empty_df(self.spark, _FILE_SCHEMA)
        files = self.spark.read.format("binaryFile").load(
            landing_dir.child(self.feed.name)
        )
        return files.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified_ms"
        )
