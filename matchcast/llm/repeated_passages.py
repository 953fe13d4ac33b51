"""Exact substring deduplication with a distributed, sparse suffix array.

1. Each text names its anchored suffixes (see :mod:`matchcast.llm.suffix_sorting`). Those whose
   leading bytes occur nowhere else cannot be part of a repeat, and are shed by their hash alone.
2. Sampled splitters range-partition the others by their leading bytes. Each bucket is sorted by
   multikey quicksort, and neighbours are compared byte for byte.
3. A passage that a third of the corpus shares fills many buckets, so what touches a bucket's
   boundary is compared across it: first by the same sort, reading backwards from the anchor, and
   what little touches a boundary again by grouping the windows themselves.

Hashes only ever rule out; every removal rests on equal bytes.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm import arrays
from matchcast.llm.frames import (
    ROW_KEY_TYPE,
    SPANS_TYPE,
    join_to_documents,
    row_key,
    materialize,
    text,
)
from matchcast.llm.suffix_sorting import (
    Anchors,
    compare_bucket,
    find_anchors,
    padded_rows,
)
from matchcast.llm.tasks import (
    rebatch_by_row_count,
    map_partitions,
    split_batches,
    make_text_udf,
)
from matchcast.llm.texts import Texts
from matchcast.operators.joins import join_lookup
from matchcast.session import get_shuffle_partitions

MIN_BYTES = 200
SUFFIXES_PER_BUCKET = 60_000

_WINDOW_BATCH_SIZE = 1 << 16
_RANGES_PER_SHUFFLE_PARTITION = 4

# A row is either a stretch whose anchor is at ``at``, or a range ``start .. end`` to be removed.
_WORK_SCHEMA = f"row_key {ROW_KEY_TYPE}, at long, before binary, suffix binary, start long, end long"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a string of ``min_bytes`` that also starts anywhere else.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    half-open byte ranges, and the ``kept`` bytes, which need not be valid UTF-8 any more.

    All occurrences go, also overlapping ones and those within one text, and matches never cross
    documents. A repeated row is a second occurrence. Null texts count as empty, and texts shorter
    than ``min_bytes`` stay whole; long ones are scanned piece by piece. Null ids are allowed, other
    columns are ignored, and no rows give no rows. ``bucket_suffixes`` are sorted at a time.
    """
    lead = math.ceil(min_bytes / 3)
    rows = docs.select(row_key(), text()).withColumn("row_hash", F.xxhash64("row_key"))
    suspects = join_to_documents(
        rows, _find_duplicate_prefix_hashes(rows, min_bytes, lead), "row_hash", "inner"
    )
    stretches = materialize(
        _extract_candidate_segments(suspects, min_bytes, lead), "stretches"
    )
    forwards = _sort_and_compare(stretches, min_bytes, lead, bucket_suffixes)
    backwards = _sort_and_compare(forwards, min_bytes, lead, bucket_suffixes)
    ranges = [
        stretches.select("row_key", "start", "end"),
        forwards.select("row_key", "start", "end"),
        backwards.selectExpr("row_key", "-end AS start", "-start AS end"),
        _find_duplicate_windows(backwards.filter("at IS NOT NULL"), min_bytes),
    ]
    removals = (
        reduce(DataFrame.unionByName, ranges)
        .filter("start IS NOT NULL")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    )
    cut = make_text_udf(docs.sparkSession, _cut, f"spans {SPANS_TYPE}, kept binary")
    return (
        join_to_documents(rows, removals, "row_key")
        .select("row_key.doc_id", "text", cut("text", "ranges").alias("cut"))
        .selectExpr("doc_id", "bigint(octet_length(text)) AS n_bytes", "cut.*")
    )


def _iter_anchor_batches(
    batches: Iterator[pa.RecordBatch], window: int, lead: int
) -> Iterator[tuple[pa.RecordBatch, Texts, Anchors]]:
    """The anchors of a bounded number of windows at a time, even within one very long text."""
    for batch in split_batches(batches, _WINDOW_BATCH_SIZE):
        texts = Texts.of(batch["text"])
        for first in range(0, len(texts.data) - window + 1, _WINDOW_BATCH_SIZE):
            yield batch, texts, find_anchors(
                texts, first, first + _WINDOW_BATCH_SIZE, window, lead
            )


def _find_duplicate_prefix_hashes(rows: DataFrame, window: int, lead: int) -> DataFrame:
    """For each ``row_hash``, the hashes of its anchors' leading bytes that occur more than once."""

    def list_leads(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, _, anchors in _iter_anchor_batches(batches, window, lead):
            is_first = arrays.run_start_mask(anchors.text, anchors.lead_hash)
            first_two = anchors.take(is_first | np.roll(is_first, 1))
            yield [batch["row_hash"].take(first_two.text), first_two.lead_hash]

    leads = map_partitions(
        rows.drop("row_key"), list_leads, "row_hash long, lead_hash long"
    )
    leads = materialize(leads, "leads")
    shared = leads.groupBy("lead_hash").count().filter("count > 1").drop("count")
    per_row = join_lookup(leads, shared, ["lead_hash"], "left_semi").groupBy("row_hash")
    return materialize(
        per_row.agg(F.collect_set("lead_hash").alias("leads")), "shared-leads"
    )


def _extract_candidate_segments(
    suspects: DataFrame, window: int, lead: int
) -> DataFrame:
    """Cut out the stretches with shared leads.

    Periodic text has a run of equal stretches. They are removed at once, and one goes on for all.
    """

    def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, texts, anchors in _iter_anchor_batches(batches, window, lead):
            anchors = anchors.take(
                np.isin(anchors.lead_hash, batch["leads"].flatten().to_numpy())
            )
            owner, at, start, end, _ = anchors
            keys = batch["row_key"]
            origin = texts.offsets[owner]
            echoes = _find_consecutive_duplicates(texts, anchors, window)
            both = np.union1d(echoes - 1, echoes)
            yield _build_removal_columns(
                keys, owner[both], (start - origin)[both], (end - origin)[both]
            )
            owner, at, start, end, origin = np.delete(
                [owner, at, start, end, origin], echoes, 1
            )
            yield _build_sort_columns(
                keys.take(owner), at - origin, texts, start, at, end
            )

    return map_partitions(suspects, cut_stretches, _WORK_SCHEMA)


def _find_consecutive_duplicates(
    texts: Texts, anchors: Anchors, window: int
) -> np.ndarray:
    """The numbers of the stretches that equal the one before them."""
    lengths = anchors.end - anchors.start
    alike = np.flatnonzero(~arrays.run_start_mask(anchors.lead_hash, lengths))
    if not len(alike):
        return alike
    data = texts.data[anchors.start[0] : anchors.end[-1]]
    starts = anchors.start - anchors.start[0]
    own, last = (
        padded_rows(data, starts[n], lengths[n], 2 * window) for n in (alike, alike - 1)
    )
    return alike[(own == last).all(axis=1)]


def _sort_and_compare(
    work: DataFrame, window: int, lead: int, bucket_suffixes: int
) -> DataFrame:
    """Sort the stretches of ``work``; give the ranges to remove and the undecided rest, mirrored.

    A mirrored stretch has its bytes reversed and its position negated, so the same step can be
    applied again to sort by what comes before the anchor.
    """
    stretches = work.filter("at IS NOT NULL").select(
        "row_key", "at", "before", "suffix"
    )
    n_buckets = max(1, math.ceil(stretches.count() / bucket_suffixes))
    n_ranges = min(
        n_buckets,
        _RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(work.sparkSession),
    )
    tie_breaker = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("tie")
    ranges = stretches.select("*", tie_breaker).repartitionByRange(
        n_ranges, "suffix", "tie"
    )
    at_once = math.inf
    if n_ranges < n_buckets:
        # A range of several buckets has to arrive in order, so that it can be cut anywhere.
        ranges, at_once = ranges.sortWithinPartitions("suffix"), bucket_suffixes

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for bucket in rebatch_by_row_count(batches, at_once):
            yield from _sort_bucket(bucket, window, lead)

    return materialize(
        map_partitions(ranges.drop("tie"), sort_buckets, _WORK_SCHEMA),
        "sorted-suffixes",
    )


def _sort_bucket(bucket: pa.Table, window: int, lead: int) -> Iterator[list]:
    keys, at, before, suffix = bucket.columns
    keys, at = keys.combine_chunks(), at.to_numpy()
    repeated, undecided = compare_bucket(before, suffix, window)

    row, edge = np.nonzero(np.diff(repeated, axis=0, prepend=False, append=False).T)
    row = row[::2]
    nearest = edge[::2]
    farthest = edge[1::2] - 1
    yield _build_removal_columns(
        keys, row, at[row] - farthest, at[row] - nearest + window
    )

    row = np.flatnonzero(undecided.any(axis=0))
    nearest = undecided[:, row].argmax(axis=0)
    farthest = len(undecided) - 1 - undecided[::-1, row].argmax(axis=0)
    before = before.take(row)
    suffix = suffix.take(row)
    joined = pc.binary_join_element_wise(before, suffix, pa.scalar(b"", suffix.type))
    mirrored = Texts.of(pc.binary_reverse(joined))
    turn = mirrored.offsets[:-1] + pc.binary_length(suffix).to_numpy()
    start = turn - (window - nearest)
    end = turn + farthest
    yield _build_sort_columns(
        keys.take(row), -(at[row] + lead), mirrored, start, turn - lead, end
    )


def _find_duplicate_windows(stretches: DataFrame, window: int) -> DataFrame:
    """Compare the windows themselves. Each bucket left only a few of any one kind undecided."""
    windows = stretches.selectExpr(
        "*",
        f"explode(sequence(0, length(before) + length(suffix) - {window})) AS shift",
    ).selectExpr(
        "row_key",
        "at - length(before) + shift AS start",
        f"substring(concat(before, suffix), shift + 1, {window}) AS content",
    )
    copies = F.count("*").over(Window.partitionBy("content"))
    repeated = windows.withColumn("copies", copies).filter("copies > 1")
    return repeated.selectExpr("row_key", "start", f"start + {window} AS end")


def _build_sort_columns(
    keys: pa.Array, at: np.ndarray, texts: Texts, start, anchor, end
) -> list:
    nothing = pa.nulls(len(keys))
    before = texts.pieces(start, anchor).column()
    suffix = texts.pieces(anchor, end).column()
    return [keys, at, before, suffix, nothing, nothing]


def _build_removal_columns(
    keys: pa.Array, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list:
    row, start, end = arrays.merge_spans(row, start, end)
    return [keys.take(row), *[pa.nulls(len(row))] * 3, start, end]


def _cut(column: pa.Array, ranges: pa.ListArray) -> list:
    texts, flat = Texts.of(column), ranges.flatten()
    owner = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    owner, start, end = arrays.merge_spans(
        owner, *(field.to_numpy() for field in flat.flatten())
    )
    offsets = arrays.parent_indices_to_offsets(owner, len(column))
    origin = texts.offsets[owner]
    kept = texts.without(origin + start, origin + end, offsets)
    return [arrays.to_span_array(start, end, offsets), kept.column()]
