"""Binned training data, partitioned into shards once and reused across boosting passes.

A shard is one element of a checkpointed RDD: a hash partition of the examples at one byte per
feature, plus their boosting margins. Shard assignment depends only on the row key and the row
count, and passes sum integers, so results do not depend on the cluster configuration.

Spark passes an RDD's bytes to Python as they are stored. With a DataFrame, multi-megabyte values
would be copied into progressively larger Arrow buffers on every pass.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from matchcast.functions.encodings import WIN
from matchcast.models.binning import Binning, coalesce_batches, fit_binning
from matchcast.models.encoding import Encoder
from matchcast.plans.model_data import ROW_KEY
from matchcast.schemas import INT, record
from matchcast.sources.scratch import checkpoint_rdd
from matchcast.sources.shipping import ship_package

# Approximate maximum number of training rows per shard. Smaller tables are still split into
# several shards, provided each has enough rows for split finding.
SHARD_ROWS = 200_000
_SMALL_TABLE_SHARDS, _LEAST_SHARD_ROWS = 8, 2_000
_SHARDS_PER_TASK = 12

# Maximum number of tasks whose partial aggregates are merged by one reducer or by the driver.
_FAN_IN = 32

_BYTES = BinaryType()
_PARCEL = record(number=INT, rows=_BYTES)
_SHARD = record(number=INT, n_fit=INT, won=_BYTES, bins=_BYTES, margins=_BYTES)


class Shard(NamedTuple):
    """A set of binned rows: the first ``n_fit`` are for training and the rest for validation.

    ``margins`` is indexed by ``[fit, row]`` and is empty until margins are first checkpointed.
    """

    number: int
    n_fit: int
    won: np.ndarray
    bins: np.ndarray
    margins: np.ndarray


class Tally(NamedTuple):
    """Aggregates from a pass. Across shards, ``sums`` are reduced by sum and ``peaks`` by max."""

    sums: np.ndarray
    peaks: np.ndarray

    def joined(self, other: "Tally") -> "Tally":
        """Merge two partial aggregates."""
        return Tally(self.sums + other.sums, np.maximum(self.peaks, other.peaks))


@dataclass(frozen=True)
class Shards:
    """An RDD of shards in ``n_tasks`` partitions, and the binning used to build them."""

    spark: SparkSession
    stored: RDD[Shard]
    binning: Binning
    n_fit: int
    n_shards: int
    n_tasks: int

    @classmethod
    def deal(
        cls, train_df: DataFrame, validation_df: DataFrame, encoder: Encoder
    ) -> "Shards":
        """Fit the binning on ``train_df``, then bin and shard both DataFrames in one shuffle."""
        return cls._deal(
            train_df, [(train_df, F.lit(False)), (validation_df, F.lit(True))], encoder
        )

    @classmethod
    def deal_divided(
        cls, rows: DataFrame, is_held_out: Column, encoder: Encoder
    ) -> "Shards":
        """Like :meth:`deal`, but split one DataFrame by a predicate and bin it in a single scan.

        Rows where ``is_held_out`` is null are dropped.
        """
        assigned_df = rows.filter(is_held_out.isNotNull())
        return cls._deal(
            rows.filter(~is_held_out), [(assigned_df, is_held_out)], encoder
        )

    @classmethod
    def _deal(
        cls,
        train_df: DataFrame,
        parts: Iterable[tuple[DataFrame, Column]],
        encoder: Encoder,
    ) -> "Shards":
        spark = train_df.sparkSession
        ship_package(spark)
        binning, n_fit = fit_binning(train_df, encoder)
        min_shards = min(_SMALL_TABLE_SHARDS, n_fit // _LEAST_SHARD_ROWS)
        n_shards = max(min_shards, math.ceil(n_fit / SHARD_ROWS))
        n_tasks = min(
            n_shards,
            _balanced_task_count(n_shards, spark.sparkContext.defaultParallelism),
        )
        bins_field = ("bins", np.uint8, (len(binning.features),))
        row_dtype = np.dtype(
            [("held_out", bool), ("lot", np.int64), ("won", bool), bins_field]
        )

        def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
            rows = np.empty(len(batch), row_dtype)
            for name, column in zip(row_dtype.names, batch.columns[:3]):
                rows[name] = column.to_numpy(zero_copy_only=False)
            rows["bins"] = binning.bins(batch.columns[3:]).T
            return rows

        def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _pack_rows_by_shard(rows, n_shards)
                for rows in coalesce_batches(map(bin_batch, batches))
            )

        def assemble_shards(chunks: Iterable[Row]) -> Iterator[Shard]:
            for shard_id, group in groupby(chunks, lambda chunk: chunk.number):
                rows = _sort_rows(
                    np.frombuffer(b"".join(chunk.rows for chunk in group), row_dtype)
                )
                labels = rows["won"].copy()
                bins = np.ascontiguousarray(rows["bins"].T)
                n_train = int((~rows["held_out"]).sum())
                yield Shard(shard_id, n_train, labels, bins, np.zeros((0, len(rows))))

        key_hash = F.xxhash64(F.lit("shard"), *ROW_KEY)
        is_win = F.col("label").eqNullSafe(WIN)
        tagged_dfs = (
            df.select(is_held_out, key_hash, is_win, *binning.columns())
            for df, is_held_out in parts
        )
        shards_rdd = (
            reduce(DataFrame.union, tagged_dfs)
            .mapInArrow(bin_and_pack, _PARCEL)
            .selectExpr("*", f"number % {n_tasks} AS task")
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("number")
            .rdd.mapPartitions(assemble_shards)
        )
        return cls(
            spark, checkpoint_rdd(spark, shards_rdd), binning, n_fit, n_shards, n_tasks
        )

    @property
    def table(self) -> DataFrame:
        """A DataFrame with one row per shard and its arrays as binary columns."""
        return self.spark.createDataFrame(self.stored.map(_serialize_shard), _SHARD)

    def tally(self, aggregate_shard: Callable[[Shard], Tally]) -> Tally:
        """Apply ``aggregate_shard`` to every shard and merge the results with a tree reduction."""
        tallies = self.stored.map(aggregate_shard)
        n_tasks = self.n_tasks
        while n_tasks > _FAN_IN:
            n_tasks = math.ceil(n_tasks / _FAN_IN)
            keyed_rdd = tallies.mapPartitionsWithIndex(
                partial(_assign_reducers, n_tasks)
            )
            tallies = keyed_rdd.reduceByKey(
                Tally.joined, n_tasks, partitionFunc=int
            ).values()
        return tallies.reduce(Tally.joined)

    def with_margins(self, compute_margins: Callable[[Shard], np.ndarray]) -> "Shards":
        """Return shards with updated margins, checkpointed to survive executor loss."""
        updated_rdd = self.stored.map(
            lambda shard: shard._replace(margins=compute_margins(shard))
        )
        return replace(self, stored=checkpoint_rdd(self.spark, updated_rdd))

    def fingerprint(self) -> int:
        """Return a hash of all rows' bins, labels and training/validation assignments."""
        return self.table.selectExpr(
            "bit_xor(xxhash64(number, n_fit, won, bins))"
        ).first()[0]


def _balanced_task_count(n_shards: int, n_cores: int) -> int:
    """Return the fewest tasks that keep all cores busy, as each adds overhead to every pass."""
    return n_cores * math.ceil(n_shards / (n_cores * _SHARDS_PER_TASK))


def _pack_rows_by_shard(rows: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Pack the rows into one binary value per shard, so that Spark has few rows to sort."""
    shard_ids = rows["lot"] % n_shards
    order = shard_ids.argsort()
    shard_ids, offsets = np.unique(shard_ids[order], return_index=True)
    chunks = [part.tobytes() for part in np.split(rows.take(order), offsets)[1:]]
    columns = [pa.array(shard_ids, pa.int32()), pa.array(chunks, pa.binary())]
    return pa.record_batch(columns, _PARCEL.names)


def _sort_rows(rows: np.ndarray) -> np.ndarray:
    """Sort by held-out flag and key hash, using the other fields to order duplicate keys."""
    rows = rows.take(np.lexsort([rows["lot"], rows["held_out"]]))
    if (rows["lot"][1:] != rows["lot"][:-1]).all():
        return rows
    sort_keys = [rows["held_out"], rows["lot"], rows["won"], *rows["bins"].T]
    return rows.take(np.lexsort(sort_keys[::-1]))


def _serialize_shard(shard: Shard) -> tuple:
    return shard.number, shard.n_fit, *(values.tobytes() for values in shard[2:])


def _assign_reducers(
    n_tasks: int, task: int, tallies: Iterable[Tally]
) -> Iterator[tuple[int, Tally]]:
    """Key a task's partial aggregates by which of the ``n_tasks`` reducers will merge them."""
    return ((task % n_tasks, tally) for tally in tallies)
