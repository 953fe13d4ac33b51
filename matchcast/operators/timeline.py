"""Skew-tolerant lookback windows over each key's events.

A window partitioned by player sorts the most active player's entire history in a single task.
A :class:`Timeline` splits long histories into slices of roughly equal size and partitions by key
and slice instead. The state a slice needs (the last N rows, the top N rows or a row count) is
computed from earlier slices and carried forward, so results are exact for any slice boundaries.
Keys with short histories have one slice and incur no overhead.

    timeline = Timeline("puuid", ["at"], sample)
    games = timeline.carry_last(timeline.assign(games), 1)
    games = timeline.own_rows(games.withColumn("before", F.lag("win").over(timeline.window)))
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchcast.operators.keyed import top_per_key
from matchcast.operators.skew import SAMPLES_PER_SLICE
from matchcast.sources.scratch import checkpoint, materialize_to_parquet
from matchcast.sources.shipping import ship_package

_SLICE = "_slice"
_LAST_SLICE = "_last_slice"
_CARRIED_FORWARD = "_carried"
_HAS_NEXT_SLICE = f"{_LAST_SLICE} > 0 AND {_SLICE} < {_LAST_SLICE}"


class Timeline:
    """Range-partitions each key's events into slices, ascending by the ``order`` columns."""

    def __init__(self, key: str, order: Sequence[str], sample: DataFrame | None):
        """Compute slice boundaries from a sample of the events drawn at ``get_sample_fraction``.

        Pass ``None`` if there are no hot keys. The sample affects only partitioning. There are at
        most a few boundaries per shuffle partition, so they can be broadcast at any table size.
        """
        self.key = key
        self.order = list(order)
        self.window = Window.partitionBy(key, _SLICE, _LAST_SLICE).orderBy(*order)
        self._most_cuts = 0
        if sample is not None:
            row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
            self._cuts = checkpoint(
                sample.select(key, *order, row_number.alias("place"))
                .filter(f"place % {SAMPLES_PER_SLICE} = 0")
                .groupBy(F.col(key).alias("_cut_key"))
                .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
            )
            self._most_cuts = self._cuts.agg(F.max(F.size("_cuts"))).first()[0] or 0

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the number of slice boundaries for each row's key. Only the key column is required.

        Hot-key events are read separately. If the events come from an expensive join, mark its
        input so that Spark can push the hot-key filter below the join.
        """
        if not self._most_cuts:
            return rows.selectExpr("*", f"0 AS {_LAST_SLICE}")
        n_boundaries = f"zeroifnull(array_size(_cuts)) AS {_LAST_SLICE}"
        return self._beside_cuts(rows).selectExpr(*rows.columns, n_boundaries)

    def assign(self, events: DataFrame) -> DataFrame:
        """Assign each event a slice index: the number of its key's boundaries at or before it.

        Hot-key events are materialized once, because the carry-forward step reads them again.
        """
        if _LAST_SLICE not in events.columns:
            events = self.mark(events)
        unsliced = events.selectExpr(
            "*", f"0 AS {_SLICE}", f"false AS {_CARRIED_FORWARD}"
        )
        if not self._most_cuts:
            return unsliced
        is_hot = F.col(_LAST_SLICE) > 0
        rows = self._beside_cuts(events.filter(is_hot)).withColumn("_passed", F.lit(0))
        sort_key = f"struct({', '.join(self.order)})"
        for bit in reversed(range(self._most_cuts.bit_length())):
            probe_index = f"_passed + {1 << bit}"
            step = f"if(try_element_at(_cuts, {probe_index}) <= {sort_key}, {probe_index}, _passed)"
            rows = rows.withColumn("_passed", F.expr(step))
        hot_events = rows.selectExpr(
            *events.columns, f"_passed AS {_SLICE}", f"false AS {_CARRIED_FORWARD}"
        )
        # The literal lets the optimizer prune this branch from queries that select only hot keys.
        cold_events = unsliced.filter(~is_hot).withColumn(_LAST_SLICE, F.lit(0))
        return cold_events.union(materialize_to_parquet(hot_events, "hot-events"))

    def carry_last(self, events: DataFrame, count: int) -> DataFrame:
        """Copy into each slice the ``count`` assigned events immediately preceding it."""

        def with_expiry_slice(
            candidates: DataFrame, newest_first: WindowSpec
        ) -> DataFrame:
            return candidates.withColumn(
                "_until", F.lag(_SLICE, count).over(newest_first)
            )

        return self._carry(
            events, count, [F.desc(name) for name in self.order], with_expiry_slice
        )

    def carry_greatest(
        self, events: DataFrame, value_col: str, count: int
    ) -> DataFrame:
        """Copy into each slice the top ``count`` earlier events by ``value_col``.

        An event is carried through the slice by which ``count`` greater values have appeared.
        """

        def with_expiry_slice(
            candidates: DataFrame, rank_window: WindowSpec
        ) -> DataFrame:
            candidates = candidates.withColumn("_earliness", -F.col(_SLICE))
            candidates = with_preceding_top_n(
                candidates, "_earliness", count, rank_window, "_rivals"
            )
            expiry_slice = F.expr(f"-try_element_at(_rivals, {count})")
            return candidates.withColumn("_until", expiry_slice)

        return self._carry(events, count, [F.desc(value_col)], with_expiry_slice)

    def greatest_at(
        self,
        events: DataFrame,
        condition: Column,
        value_col: str,
        count: int,
        output_col: str,
    ) -> DataFrame:
        """Return the events matching ``condition``, each with its preceding top ``count`` values.

        The struct ``value_col`` is replaced by the array that :func:`with_preceding_top_n` would
        add. This uses one window for any ``count`` and builds arrays only for matching events.
        """
        ship_package(events.sparkSession)
        row = F.when(condition, F.struct(*events.drop(value_col).columns)).alias("_row")
        # The window leaves each slice's events contiguous and sorted.
        ordered = events.select(
            F.row_number().over(self.window).alias("_place"), value_col, row
        )
        schema = ordered.select("_row", F.array(value_col).alias(output_col)).schema
        return ordered.mapInArrow(
            partial(_add_preceding_top_n_to_batches, count), schema
        ).select("_row.*", output_col)

    def own_rows(self, rows: DataFrame) -> DataFrame:
        """Drop the carried-forward rows and the slice columns once the windows are computed."""
        return rows.filter(f"NOT {_CARRIED_FORWARD}").drop(
            _SLICE, _LAST_SLICE, _CARRIED_FORWARD
        )

    def with_row_number(
        self, rows: DataFrame, events: DataFrame, output_col: str
    ) -> DataFrame:
        """Number ``rows`` from 1 across each key's full history of assigned ``events``."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = rows.withColumn(
            output_col, F.count_if(~F.col(_CARRIED_FORWARD)).over(running_window)
        )
        if not self._most_cuts:
            return rows
        slice_window = Window.partitionBy(self.key).orderBy(_SLICE)
        offsets = (
            events.filter(_HAS_NEXT_SLICE)
            .groupBy(self.key, _SLICE, _LAST_SLICE)
            .count()
            .withColumn("_before", F.sum("count").over(slice_window))
            .withColumn("_until", F.lead(_SLICE).over(slice_window))
            .transform(_replicate_to_later_slices)
            .selectExpr(f"{self.key} AS _cut_key", f"{_SLICE} AS _to", "_before")
        )
        join_condition = F.expr(f"{self.key} <=> _cut_key AND {_SLICE} = _to")
        return (
            rows.join(F.broadcast(offsets), join_condition, "left")
            .withColumn(output_col, F.expr(f"{output_col} + coalesce(_before, 0)"))
            .drop("_cut_key", "_to", "_before")
        )

    def _beside_cuts(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(self._cuts), F.expr(f"{self.key} <=> _cut_key"), "left"
        )

    def _carry(
        self,
        events: DataFrame,
        count: int,
        rank_order: list[Column],
        with_expiry_slice: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Copy each slice's top rows into later slices until they drop out of the top ``count``."""
        if not self._most_cuts:
            return events
        source_events = events.filter(_HAS_NEXT_SLICE)
        candidates = top_per_key(
            source_events, [self.key, _SLICE], rank_order, count, "_place"
        )
        candidates = with_expiry_slice(
            candidates, Window.partitionBy(self.key).orderBy(*rank_order)
        )
        copies = _replicate_to_later_slices(candidates).withColumn(
            _CARRIED_FORWARD, F.lit(True)
        )
        return events.unionByName(copies.select(events.columns))


def _replicate_to_later_slices(rows: DataFrame) -> DataFrame:
    """Replicate each row into later slices, through ``_until`` or, if null, the last slice."""
    end_slice = f"coalesce(_until, {_LAST_SLICE})"
    return rows.filter(f"{end_slice} > {_SLICE}").withColumn(
        _SLICE, F.expr(f"explode(sequence({_SLICE} + 1, {end_slice}))")
    )


def _add_preceding_top_n_to_batches(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each non-null row with its preceding top ``count`` values. Slices may span batches."""
    carryover = []
    for batch in batches:
        row_numbers, values, rows = batch.columns
        values = pa.concat_arrays([*carryover, values])
        # Pad for the previous batch's carryover and a trailing sentinel that captures this batch's.
        padding = len(values) - len(batch), 1
        slice_ids = np.pad(row_numbers.to_numpy() == 1, padding).cumsum()
        output_mask = np.pad(
            np.asarray(rows.is_valid()), padding, constant_values=(False, True)
        )
        top_values = _compute_preceding_top_n(values, slice_ids, output_mask, count)
        carryover = [top_values[-1].values]
        yield pa.record_batch([rows.drop_null(), top_values[:-1]], ["row", "greatest"])


def _compute_preceding_top_n(
    values: pa.StructArray, slice_ids: np.ndarray, output_mask: np.ndarray, count: int
) -> pa.ListArray:
    """Run the :func:`with_preceding_top_n` algorithm on the values' ranks; rank 0 means null."""
    fields = pa.table(values.flatten(), [field.name for field in values.type])
    sort_keys = [(name, "ascending") for name in fields.column_names]
    order = pc.sort_indices(fields, sort_keys, null_placement="at_start").to_numpy()
    ranks = np.zeros(len(slice_ids), np.int64)
    ranks[order] = np.arange(1, len(slice_ids)) * np.asarray(values.is_valid())[order]
    # Offset each slice's ranks above all earlier ones, so the running maximum resets per slice.
    slice_offsets = slice_ids * len(slice_ids)
    candidates = slice_offsets + ranks
    top_ranks = np.empty((output_mask.sum(), count), np.int64)
    for i in range(count):
        running_max = np.maximum(
            slice_offsets, np.append(0, np.maximum.accumulate(candidates[:-1]))
        )
        candidates, top_ranks[:, i] = (
            np.minimum(candidates, running_max),
            (running_max - slice_offsets)[output_mask],
        )
    list_offsets = np.append(0, np.count_nonzero(top_ranks, axis=1).cumsum())
    return pa.ListArray.from_arrays(
        list_offsets, values.take(order[top_ranks[top_ranks > 0] - 1])
    )


def forward_fill(value_col: str, window: WindowSpec) -> Column:
    """Return the latest non-null ``value_col`` up to the current row, as used in an as-of join.

    Pass a struct to fill whole records, so that null fields are not filled from older records.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value_col, ignorenulls=True).over(running_window)


def with_preceding_top_n(
    rows: DataFrame, value_col: str, count: int, window: WindowSpec, output_col: str
) -> DataFrame:
    """Add the array ``output_col`` with the top ``count`` non-null values of the preceding rows.

    The first element is the running maximum. Each value is compared with the preceding maximum,
    and the smaller of the two becomes a candidate for the second element, and so on. This takes
    ``count`` passes over one sort, with constant state per pass regardless of history length.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    top_cols = [f"_greatest_{i}" for i in range(count)]
    rows = rows.withColumn("_entrant", F.col(value_col))
    for top_col in top_cols:
        next_candidate = f"if(_entrant IS NULL OR {top_col} IS NULL, NULL, least(_entrant, {top_col}))"
        rows = rows.withColumn(top_col, F.max("_entrant").over(preceding_window))
        rows = rows.withColumn("_entrant", F.expr(next_candidate))
    return rows.withColumn(output_col, F.array_compact(F.array(*top_cols))).drop(
        "_entrant", *top_cols
    )
