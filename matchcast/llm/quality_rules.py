"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol counts differ between German and English, or between a forum and a
code site. Each signal therefore has a quantile sketch per language and source, and a document fails
a rule if it is an outlier within its group. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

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
from matchcast.operators.joins import Bounded, join_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Quantiles are accurate to this relative error; values below the floor are clamped to it.
SKETCH_ERROR = 0.01
SKETCH_FLOOR = 1e-6
_SKETCH_GAMMA = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)

# A group's typical range lies between its outer octiles. A sketch's CDF is a floating-point sum,
# so comparisons with a quantile allow for rounding error.
TAIL_QUANTILE = 1 / 8
_ROUNDING_TOLERANCE = 1e-9


class QualityRule(NamedTuple):
    """A non-negative ``signal``, and the ``step`` by which a single occurrence changes it.

    Both are SQL expressions over the columns of :func:`measure`. When a signal has no spread, for
    example because almost no document has a symbol, the step's sketch provides a minimum margin.
    """

    name: str
    signal: str
    step: str
    fails_low: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", "1 / n_words", fails_low=True),
    QualityRule("symbols", "n_symbols / n_words", "1 / n_words"),
    QualityRule("capitals", "n_capitals / word_chars", "1 / n_words"),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", "1 / n_lines"),
    QualityRule(
        "repeated_words", "n_repeat_words / n_words", f"{2 * REPEAT_WINDOW} / n_words"
    ),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    multiplier: float = 3.0,
    prior_weight: float = 100,
) -> DataFrame:
    """Check each document's metrics against the :func:`thresholds` of its language and source.

    Returns one row per input row with the columns of :func:`measure`, ``failed_rules`` and
    ``kept``. A rule fails if the signal is more than the document's own step beyond a threshold, so
    a tie passes. Documents that fail the fixed base rules are rejected and excluded from sketches.

    A null language or source forms its own group. Null and empty texts have zero counts and fail
    the base rules. Duplicate rows are all counted. Long texts are not truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    metrics = materialize(measure(docs), "signals")
    sketches = materialize(
        sketch_signals(metrics.filter("NOT base_failed"), rules), "signal-sketches"
    )
    limits = Bounded.counted(
        materialize(thresholds(sketches, rules, multiplier, prior_weight), "thresholds")
    )
    return apply_thresholds(metrics, limits, rules)


def apply_thresholds(
    metrics: DataFrame, limits: Bounded, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Join document metrics to their thresholds, and add ``failed_rules`` and ``kept``."""

    def check_rule(rule: QualityRule) -> Column:
        limit = F.col("limits")[rule.name]
        signal = _signal_value(rule.signal)
        step = _signal_value(rule.step)
        return F.when(
            (signal - step > limit["high"]) | (signal + step < limit["low"]), rule.name
        )

    return (
        join_lookup(metrics, limits.broadcast_if_small(), ["group"])
        .withColumn("failed_rules", F.array_compact(F.array(*map(check_rule, rules))))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("limits")
    )


def drop_low_quality(docs: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected by :func:`evaluate_quality_rules`, keeping all columns."""
    join_key = F.struct(doc_id(), _text_hash(), _group_key()).alias("key")
    failed_keys = rule_results.filter("NOT kept").selectExpr(
        "struct(doc_id, text_hash, group) AS key"
    )
    keyed_rows = docs.select(join_key, F.struct("*").alias("row"))
    return join_to_documents(
        keyed_rows, failed_keys.distinct(), "key", "left_anti"
    ).select("row.*")


def measure(docs: DataFrame) -> DataFrame:
    """Compute the per-document metrics used by the rules, without a shuffle.

    ``n_lines`` counts lines with a word, and ``n_dup_lines`` those equal to an earlier line.
    ``n_repeat_words`` counts the words covered by any 8-gram that repeats within the text.
    ``base_failed`` flags texts of under 20 words, or with over 30% of their words in such 8-grams.
    """

    def count_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def count_lines(lines: Column) -> Column:
        n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines")
        )

    lines = F.filter(F.split(text(), "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = docs.select(
        doc_id(),
        _text_hash(),
        _group_key(),
        let(F.regexp_extract_all(text(), F.lit(WORD_PATTERN), 0), count_words).alias(
            "words"
        ),
        let(lines, count_lines).alias("lines"),
        F.regexp_count(text(), F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text(), F.lit(r"\p{Lu}")).alias("n_capitals"),
    ).select(
        "doc_id", "text_hash", "group", "words.*", "lines.*", "n_symbols", "n_capitals"
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    long_casts = {name: F.col(name).cast("long") for name in metrics.columns[3:]}
    return metrics.withColumns(long_casts).withColumn(
        "base_failed", F.expr(base_failed)
    )


def sketch_signals(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Sketch each rule's signal and step per group, as rows of ``group, rule, of, bin, n``.

    This is DDSketch (Masson, Rim and Lee, 2019): bins grow geometrically, so there are under two
    thousand at any data size. Sketches merge by adding counts, so the result is independent of
    partitioning and sketches from separate crawls can be combined with a union.
    """
    entries = [
        F.struct(F.lit(rule.name), F.lit(field), _signal_value(getattr(rule, field)))
        for rule in rules
        for field in ("signal", "step")
    ]
    values = metrics.select(
        "group", F.inline(F.array(*entries)).alias("rule", "of", "x")
    )
    bin_index = F.ceil(
        F.ln(F.greatest("x", F.lit(SKETCH_FLOOR))) / math.log(_SKETCH_GAMMA)
    ).alias("bin")
    return (
        values.dropna()
        .groupBy("group", "rule", "of", bin_index)
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each rule's signal and step sketches by ``group_cols``, summing their bin counts."""
    return sketches.groupBy(*group_cols, "rule", "of", "bin").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Estimate the named quantiles of each sketch, keyed by ``group_cols``, ``rule`` and ``of``."""
    sketch_window = Window.partitionBy(*group_cols, "rule", "of")
    cdf = F.sum("n").over(sketch_window.orderBy("bin")) / F.sum("n").over(sketch_window)

    def estimate_quantile(name: str) -> Column:
        bin_index = F.min(
            F.when(
                F.col("share") >= quantiles[name] - _ROUNDING_TOLERANCE, F.col("bin")
            )
        )
        return (2 * F.pow(F.lit(_SKETCH_GAMMA), bin_index) / (_SKETCH_GAMMA + 1)).alias(
            name
        )

    by_sketch = sketches.withColumn("share", cdf).groupBy(*group_cols, "rule", "of")
    return by_sketch.agg(*map(estimate_quantile, quantiles))


def thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    multiplier: float = 3.0,
    prior_weight: float = 100,
) -> DataFrame:
    """Return one row per ``group`` with ``limits``, a map from rule name to ``low`` and ``high``.

    A limit lies ``multiplier`` widths beyond an outer octile, where a width is that octile's
    distance from the median plus the median step. Each octile is clamped to ``multiplier``
    interquartile ranges beyond its quartile, so that outliers cannot distort the limit.

    Each group's sketch is first smoothed with its language's sketch, weighted as ``prior_weight``
    extra documents, and each language's sketch likewise with the corpus's. A group's own data
    therefore gains influence gradually as the group grows.
    """
    sketches = sketches.withColumn("lang", F.struct("group.lang"))
    lang_sketches = _smooth_with_parent_sketches(
        merge_sketches(sketches, "lang"), merge_sketches(sketches), prior_weight
    )
    group_sketches = _smooth_with_parent_sketches(sketches, lang_sketches, prior_weight)
    quantiles = estimate_quantiles(
        group_sketches,
        ["group"],
        lower=TAIL_QUANTILE,
        q1=0.25,
        median=0.5,
        q3=0.75,
        upper=1 - TAIL_QUANTILE,
    )
    step = F.expr("max(if(of = 'step', median, NULL)) OVER (PARTITION BY group, rule)")
    median = F.col("median")
    iqr_margin = multiplier * (F.col("q3") - F.col("q1"))
    lower = F.greatest("lower", F.col("q1") - iqr_margin)
    upper = F.least("upper", F.col("q3") + iqr_margin)
    fails_low = F.col("rule").isin([rule.name for rule in rules if rule.fails_low])
    low = F.when(fails_low, lower - multiplier * (median - lower + step)).otherwise(0.0)
    limit = F.struct(
        low.alias("low"), (upper + multiplier * (upper - median + step)).alias("high")
    )
    entries = quantiles.withColumn("entry", F.struct("rule", limit)).filter(
        "of = 'signal'"
    )
    return entries.groupBy("group").agg(
        F.map_from_entries(F.collect_list("entry")).alias("limits")
    )


def _smooth_with_parent_sketches(
    sketches: DataFrame, parents: DataFrame, prior_weight: float
) -> DataFrame:
    """Add the parent's bins to each sketch as pseudocounts that sum to ``prior_weight``."""
    join_keys = parents.drop("bin", "n").columns
    total = F.sum("n").over(Window.partitionBy(join_keys))
    scaled_parents = parents.withColumn("n", prior_weight * F.col("n") / total)
    pseudocounts = join_lookup(
        sketches.drop("bin", "n").distinct(), scaled_parents, join_keys, "inner"
    )
    group_cols = sketches.drop("rule", "of", "bin", "n").columns
    return merge_sketches(sketches.unionByName(pseudocounts), *group_cols)


def _group_key() -> Column:
    fields = (F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    return F.struct(*fields).alias("group")


def _text_hash() -> Column:
    return F.xxhash64(text()).alias("text_hash")


def _signal_value(expression: str) -> Column:
    return F.when(F.col("n_words") > 0, F.expr(expression).cast("double"))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. N-grams are built and sorted only if a hash repeats."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        phrase = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(phrase.alias("phrase"), start.alias("at"))

    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(
            let(
                F.sort_array(F.transform(starts, build_window)),
                _repeated_window_coverage,
            )
        )
    )


def _repeated_window_coverage(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (window["phrase"] == prev_window["phrase"]) | (
            window["phrase"] == next_window["phrase"]
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return let(F.sort_array(F.filter(windows, is_duplicate)["at"]), count_covered_words)
