"""Sharding by a two-pass external shuffle.

The first pass uses a seeded hash to distribute records into buckets that fit in memory. The second
loads each bucket, applies a Fisher-Yates shuffle and writes it. Concatenating the buckets gives a
uniformly random order, which is split into shards with equal row counts. Only built-in Spark
functions are used, and the texts cross the network once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from matchcast.llm.frames import doc_id, let, releasing_shuffles, materialize
from matchcast.operators.joins import Bounded
from matchcast.operators.numbering import with_running_total
from matchcast.session import get_shuffle_partitions

BUCKET_BYTES = 4 << 20

# Memory overhead per record and per field, and the maximum number of buckets per task.
_RECORD_BYTES, _FIELD_BYTES = 192, 16
_BUCKETS_PER_TASK = 32

# Duplicate rows are detected by their JSON encoding and numbered in runs spread across tasks.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_COPIES_PER_RUN = 1024


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle ``docs``, write them to the Parquet partitions ``path/shard=N`` and read them back.

    The result has the whole input row as the struct ``record``, its ``shard`` and its ``slot``,
    which counts from 0 without gaps. Shard row counts differ by at most one. The order depends on
    the rows, the seed and ``bucket_bytes``, but not on partitioning. ``path`` must not exist.

    Every row is written once. Duplicate texts, duplicate rows and rows with a null or duplicate id
    are assigned to buckets independently, so they cannot cause skew. Null, empty and very long
    texts and columns of any name are written unchanged. Empty input creates no shard directories.
    """
    spark = docs.sparkSession
    records, n_bytes = _assign_record_ids(docs)
    n_buckets = max(1, math.ceil(n_bytes / bucket_bytes))
    random_key = F.xxhash64(F.lit(seed), "identity")
    bucketed_records = records.select(
        F.pmod(F.xxhash64(random_key), F.lit(n_buckets)).alias("bucket"),
        F.struct(random_key.alias("draw"), "record").alias("entry"),
    )
    counts = bucketed_records.groupBy("bucket").agg(F.count("*").alias("n"))
    counts, n_rows = with_running_total(
        counts, "n", ["bucket"], n_buckets - 1, "through"
    )
    offsets = counts.selectExpr("bucket", "through - n AS offset")

    n_tasks = max(
        get_shuffle_partitions(spark), math.ceil(n_buckets / _BUCKETS_PER_TASK)
    )
    buckets = (
        bucketed_records.unionByName(offsets, allowMissingColumns=True)
        .withColumn(
            "task", F.expr(f"int(bucket * {min(n_tasks, n_buckets)} div {n_buckets})")
        )
        .repartitionById(min(n_tasks, n_buckets), "task")
        .groupBy("task", "bucket")
        .agg(F.collect_list("entry").alias("entries"), F.max("offset").alias("offset"))
    )
    shuffled = buckets.select("offset", F.posexplode_outer(_shuffle_bucket(seed)))
    shards = (
        shuffled.selectExpr("offset + pos AS place", "col AS record")
        .withColumn("shard", F.expr(f"int(place * {n_shards} div {max(n_rows, 1)})"))
        .withColumn(
            "slot",
            F.expr(f"place - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}"),
        )
        .select("record", "slot", "shard")
    )
    with releasing_shuffles(spark):
        ordered = shards.sortWithinPartitions("shard", "slot")
        ordered.write.parquet(str(path), partitionBy="shard", compression="zstd")
    return spark.read.schema(shards.schema).parquet(str(path))


def fisher_yates(swaps: Column) -> Column:
    """Permute ``0 .. n-1`` by swapping positions ``i`` and ``swaps[i] <= i`` for each ``i``.

    Spark arrays are immutable, so applying the swaps one by one would take O(n^2). This traces
    them in O(n log n): step ``i`` puts item ``i`` at position ``swaps[i]``, where it stays until
    a later step ``k`` selects that position and moves it to position ``k``, and so on.
    """
    return let(swaps, _permutation_from_swaps)


def _permutation_from_swaps(swaps: Column) -> Column:
    n = F.size(swaps)

    def resolve_positions(next_swap: Column) -> Column:
        pointers = F.transform(swaps, lambda _, pos: F.coalesce(next_swap[pos], pos))
        doubling_rounds = F.sequence(F.lit(0), F.ceil(F.log2(n + 1)).cast("int"))
        roots = F.aggregate(
            doubling_rounds,
            pointers,
            lambda acc, _: F.transform(acc, lambda pos: acc[pos]),
        )
        return let(
            roots,
            lambda roots: F.transform(
                swaps, _make_final_position_fn(next_swap, roots, n)
            ),
        )

    positions = let(_next_swap_steps(swaps), resolve_positions)
    return _values_sorted_by_key(
        F.transform(positions, lambda pos, item: _key_value_struct(pos, item))
    )


def _make_final_position_fn(next_swap: Column, roots: Column, n: Column):
    return lambda pos, item: F.coalesce(roots[next_swap[n + item]], pos)


def _next_swap_steps(swaps: Column) -> Column:
    """Return the first step targeting each position, then per step the next with that target."""
    n = F.size(swaps)
    initial_events = F.transform(swaps, lambda _, pos: _key_value_struct(pos, pos))
    swap_events = F.transform(swaps, lambda pos, step: _key_value_struct(pos, n + step))

    def find_successors(events: Column) -> Column:
        def find_successor(event: Column, index: Column) -> Column:
            next_event = F.get(events, index + 1)
            return _key_value_struct(
                event["value"],
                F.when(next_event["key"] == event["key"], next_event["value"] - n),
            )

        return _values_sorted_by_key(F.transform(events, find_successor))

    return let(F.sort_array(F.concat(initial_events, swap_events)), find_successors)


def _key_value_struct(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def _values_sorted_by_key(pairs: Column) -> Column:
    return F.sort_array(pairs)["value"]


def _shuffle_bucket(seed: int) -> Column:
    """Shuffle a bucket's records, sorting first so the result is independent of input order."""
    entries = F.col("entries")
    initial_order = _values_sorted_by_key(
        F.transform(
            entries, lambda entry, index: _key_value_struct(entry["draw"], index)
        )
    )
    swaps = F.transform(
        entries,
        lambda _, i: F.pmod(F.xxhash64(F.lit(seed), "bucket", i), i + 1).cast("int"),
    )
    permutation = fisher_yates(swaps)
    return let(
        initial_order,
        lambda order: F.transform(permutation, lambda i: entries[order[i]]["record"]),
    )


def _assign_record_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """Assign each ``record`` a unique ``identity`` and estimate the total size in bytes."""
    records = docs.select(F.struct(doc_id()).alias("id"), F.struct("*").alias("record"))
    record_sizes = docs.select(
        F.struct(doc_id()).alias("id"), estimate_record_bytes(docs).alias("size")
    )
    id_stats = record_sizes.groupBy("id").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    n_duplicate_ids, n_bytes = id_stats.agg(
        F.count_if(F.col("n") > 1), F.sum("size")
    ).first()
    if n_duplicate_ids:
        duplicate_ids = Bounded(
            id_stats.filter("n > 1").select("id"), n_duplicate_ids
        ).broadcast_if_small()
        disambiguated = materialize(
            _disambiguate_duplicate_ids(records.join(duplicate_ids, "id", "left_semi")),
            "numbered-copies",
        )
        records = records.join(duplicate_ids, "id", "left_anti").unionByName(
            disambiguated, allowMissingColumns=True
        )
    identity = F.struct(records.drop("record").columns).alias("identity")
    return records.select(identity, "record"), n_bytes or 0


def estimate_record_bytes(docs: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes. Nested values are sized by their JSON length."""
    size = F.lit(_RECORD_BYTES + _FIELD_BYTES * len(docs.columns)).cast("long")
    for field in docs.schema:
        value = F.col(f"`{field.name.replace('`', '``')}`")
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(value))
        elif not isinstance(field.dataType, NumericType):
            size += F.octet_length(F.to_json(F.array(value)))
    return size


def _disambiguate_duplicate_ids(records: DataFrame) -> DataFrame:
    """Distinguish rows sharing an id by ``content`` hash, and identical rows by ``copy`` number."""
    return (
        records.groupBy(
            F.sha2(F.to_json("record", _MICROSECOND_TIMESTAMP_OPTIONS), 256).alias(
                "content"
            )
        )
        .agg(F.first("record").alias("record"), F.count("*").alias("n"))
        .selectExpr("*", f"explode(sequence(0, n - 1, {_COPIES_PER_RUN})) AS run")
        .repartition("content", "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, n) - 1)) AS copy",
        )
        .select("content", "copy", "record")
    )
