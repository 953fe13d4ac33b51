"""Mix data sources according to target weights that change over the course of training.

Each source has a weight schedule. Its integral sets the source's share of the budget, and its
running integral is the source's cumulative demand in words. A source's documents are taken in a
seeded order that repeats each epoch, and each is assigned the training position at which demand
reaches its word offset. Sorting by that position interleaves the sources. Only built-in Spark
functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.frames import (
    WORD_PATTERN,
    join_to_documents,
    doc_id,
    let,
    materialize,
    text,
)
from matchcast.operators.joins import join_lookup
from matchcast.operators.numbering import with_row_number
from matchcast.session import get_shuffle_partitions

MAX_EPOCHS = 3

# Schedules with mean weights of 5, 2 and 1: decaying for bulk text, peaking in the middle of
# training, and ramping up at the end for scarce text.
STANDARD_SCHEDULES = ((7, 5, 3), (1, 3, 1), (0.5, 0.5, 2.5))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """Compute how often and at which training positions each document is sampled.

    ``schedules`` has one row per ``source`` with ``weights``: two or more non-negative values at
    evenly spaced points from the start to the end of training, linearly interpolated. ``budget``
    is in words and defaults to the corpus word count. Each source is capped at ``max_epochs``
    times its size; any shortfall is redistributed to the other sources by weight.

    Returns ``doc_id, source, size, source_size, target, positions`` for each input row, with one
    position between 0 and 1 for each time it is sampled. Documents are sampled whole, so a source
    misses its target by at most half a document. The plan depends only on the data and the seed.

    Null is treated as a regular source. Sources without a schedule and documents without words are
    never sampled. Each ``copy`` of a duplicate row is sampled and positioned independently. Long
    documents are not split. Other columns are ignored, and empty input produces an empty plan.
    """
    doc_sizes = docs.select(
        _mix_key(),
        F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "mix_key", "copy"), 2)
    slice_width = 2**62 // get_shuffle_partitions(docs.sparkSession) + 1
    supply = _add_duplicate_index(doc_sizes).withColumns(
        {
            "origin": F.struct("mix_key.source"),
            "draw": sort_hash,
            "slice": F.call_function("div", sort_hash, F.lit(slice_width)),
        }
    )
    supply = materialize(supply, "supply")
    slices = materialize(_compute_slice_offsets(supply), "supply-slices")
    demand = _integrate_schedules(
        slices.select("origin", "source_size").distinct(), schedules
    )
    targets = _with_targets(materialize(demand, "demand"), budget, max_epochs)

    slice_window = Window.partitionBy("origin", "slice").orderBy(
        "draw", "mix_key", "copy"
    )
    midpoint_offset = (
        F.col("slice_offset") + F.sum("size").over(slice_window) - F.col("size") / 2
    )
    slice_targets = slices.drop("source_size").join(targets, "origin")
    joined = join_lookup(supply, slice_targets, ["origin", "slice"])
    return joined.withColumn("supplied", midpoint_offset).select(
        "mix_key.doc_id",
        "mix_key.source",
        "size",
        "source_size",
        "target",
        _training_positions(max_epochs).alias("positions"),
        "mix_key",
        "copy",
    )


def apply_training_order(
    docs: DataFrame, plan: DataFrame, position: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per planned position, range-sorted by position.

    Ties are broken by ``doc_id``. Rows with the same id, source and text are interchangeable. The
    output has exactly the columns of ``docs``, unless ``position`` names an extra column to hold
    the position. That column lets the order be restored after a later repartition or rewrite.
    """
    if position and position.lower() in map(str.lower, docs.columns):
        raise ValueError(f"the documents have a column named {position} already")
    rows = docs.select(_mix_key(), F.struct("*").alias("row"))
    keys_are_unique = plan.filter("copy > 0").isEmpty()
    rows = (
        rows.withColumn("copy", F.lit(0).cast("long"))
        if keys_are_unique
        else _add_duplicate_index(rows)
    )
    sampled = plan.filter(F.size("positions") > 0).select(
        "mix_key", "copy", "positions"
    )
    exploded = join_to_documents(rows, sampled, ["mix_key", "copy"], "inner").select(
        F.explode("positions").alias("position"), "mix_key", "row"
    )
    extra_cols = [F.col("position").alias(position)] if position else []
    return exploded.orderBy("position", "mix_key").select("row.*", *extra_cols)


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign weight schedules to sources round-robin, in code point order with nulls last."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    sources = docs.select(F.isnull("source").alias("unnamed"), _source()).distinct()
    partitioned = sources.repartitionByRange(n_partitions, "unnamed", "source")
    partitioned = partitioned.withColumn("part", F.spark_partition_id())
    numbered, _ = with_row_number(
        partitioned, ["part", "unnamed", "source"], n_partitions - 1, "turn"
    )
    choices = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return numbered.select(
        "source", choices[(F.col("turn") - 1) % len(schedules)].alias("weights")
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _mix_key() -> Column:
    return F.struct(doc_id(), _source(), F.xxhash64(text()).alias("text_hash")).alias(
        "mix_key"
    )


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """Number each ``mix_key``'s rows from 0, windowing per input partition to avoid skew."""
    df = materialize(df.withColumn("part", F.spark_partition_id()), "copies")
    group_cols = ["mix_key", "part"]
    running_count = F.sum("count").over(Window.partitionBy("mix_key").orderBy("part"))
    end_offsets = (
        df.groupBy(group_cols)
        .count()
        .select(*group_cols, running_count.alias("through"))
    )
    duplicate_index = F.col("through") - F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("part")
    )
    return (
        df.join(end_offsets, group_cols)
        .withColumn("copy", duplicate_index)
        .drop("part", "through")
    )


def _compute_slice_offsets(supply: DataFrame) -> DataFrame:
    """Compute each slice's word offset in its source. Slices spread a hot source across tasks."""
    source_window = Window.partitionBy("origin")
    word_sum = F.sum("words")
    totals = supply.groupBy("origin", "slice").agg(F.sum("size").alias("words"))
    return totals.select(
        "origin",
        "slice",
        (word_sum.over(source_window.orderBy("slice")) - F.col("words")).alias(
            "slice_offset"
        ),
        word_sum.over(source_window).alias("source_size"),
    )


def _integrate_schedules(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Integrate each schedule, adding cumulative ``areas`` per knot and the mean ``weight``."""
    raw_weights = F.col("weights").cast("array<double>")
    is_valid = (F.size(raw_weights) >= 2) & F.forall(
        raw_weights, lambda w: (w >= 0) & (w < float("inf"))
    )
    is_unique = F.count("*").over(Window.partitionBy("source")) == 1
    error = F.raise_error(
        F.lit("a source needs one schedule of two or more weights from 0 up")
    )
    validated = schedules.select(
        F.struct(_source()).alias("origin"),
        F.when(is_valid & is_unique, raw_weights).otherwise(error).alias("weights"),
    )
    weights = F.col("weights")
    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(weights) - 1),
        F.array(F.lit(0.0)),
        lambda acc, k: F.array_append(
            acc, acc[k - 1] + (weights[k - 1] + weights[k]) / 2
        ),
    )
    return (
        sources.join(validated, "origin", "left")
        .withColumn("weights", F.coalesce(weights, F.lit([0.0, 0.0])))
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1) / (F.size(weights) - 1))
    )


def _with_targets(
    demand: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count by weighted water-filling, up to its epoch cap."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    total_budget = F.sum("source_size") if budget is None else F.lit(float(budget))
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = total_budget - F.sum(F.when(is_capped, cap).otherwise(0))
        (next_level,) = demand.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-14):
            return demand.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _training_positions(max_epochs: int) -> Column:
    """Return the positions where the source's cumulative demand reaches the document's midpoint."""
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("supplied")
    )
    within_target = F.filter(
        offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    total_area = F.element_at("areas", -1)
    return F.transform(
        within_target,
        lambda offset: let(
            offset / F.col("target") * total_area, _invert_schedule_integral
        ),
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Invert the running integral of a schedule, which is quadratic between adjacent knots."""
    weights, areas = F.col("weights"), F.col("areas")

    def solve_segment(knot: Column) -> Column:
        remaining = area - areas[knot]
        weight = weights[knot]
        slope = weights[knot + 1] - weights[knot]
        root = F.sqrt(F.greatest(weight * weight + 2 * slope * remaining, F.lit(0.0)))
        return (knot + 2 * remaining / (weight + root)) / (F.size(weights) - 1)

    return let(
        F.size(F.filter(areas, lambda knot_area: knot_area < area)) - 1, solve_segment
    )
