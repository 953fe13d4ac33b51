"""Line-level deduplication: remove boilerplate lines that appear on many distinct sites.

A line repeated within one site may be real content, while a line shared by many sites is
boilerplate such as a cookie notice, a licence or a menu. Only built-in Spark functions are used.
"""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.frames import join_to_documents, let, row_key, materialize, text
from matchcast.operators.joins import join_lookup

MIN_SITES = 10
PRECISION = 11

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 6
_TRIM_CHARS = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    precision: int = PRECISION,
) -> DataFrame:
    """Drop every occurrence of each line that appears on at least ``min_sites`` distinct sites.

    Returns one row per input row: ``doc_id``, the cleaned ``text``, ``n_lines`` and
    ``removed_lines``, the sorted zero-based numbers of the dropped lines.

    Lines are split on ``\\n``, trimmed of whitespace and compared by a 64-bit hash. Blank lines are
    always kept. A null site is not counted, but its documents are still cleaned. Null text stays
    null and, like empty text, has zero lines. Duplicate rows do not affect site counts. Runtime is
    linear in text length. Other columns are ignored, and empty input produces an empty result.
    """
    occurrences = materialize(extract_line_occurrences(docs, site), "lines")
    frequent_lines = find_frequent_lines(occurrences, min_sites, precision).select(
        "line_hash"
    )
    removals = (
        join_lookup(
            occurrences.drop("site"), frequent_lines, ["line_hash"], "left_semi"
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )
    removed_lines = F.col("removed_lines")
    cleaned_text = let(_lines(), lambda lines: _join_lines_except(lines, removed_lines))
    return join_to_documents(
        docs.select(row_key(), "text"), removals, "row_key"
    ).select(
        "row_key.doc_id",
        F.when(removed_lines.isNull(), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.when(text() == "", 0)
        .otherwise(F.size(_lines()))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(removed_lines, F.array().cast("array<int>")).alias("removed_lines"),
    )


def extract_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return one narrow row per non-blank line: ``row_key, site, line_no, line_hash``."""

    def hash_line(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    hashed = docs.select(
        row_key(),
        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"),
        F.transform(_lines(), hash_line).alias("hashes"),
    )
    lines = hashed.select("row_key", "site", F.posexplode_outer("hashes"))
    return lines.toDF("row_key", "site", "line_no", "line_hash").filter(
        "line_hash IS NOT NULL"
    )


def build_site_sketches(
    occurrences: DataFrame, precision: int = PRECISION
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sites per ``line_hash``, with 2^precision registers.

    Partial aggregation sketches each task's rows before merging, so even a hot key, such as a line
    found in a third of the corpus, costs only one small sketch per task.
    """
    return occurrences.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", precision).alias("sketch")
    )


def merge_sketches(sketch_dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge :func:`build_site_sketches` results from several crawls without rereading the texts."""
    all_sketches = reduce(DataFrame.unionByName, sketch_dfs)
    return all_sketches.groupBy("line_hash").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, precision: int = PRECISION
) -> DataFrame:
    """Return the lines found on at least ``min_sites`` sites: ``line_hash, n_sites, is_exact``.

    Sketch estimates are used for lines clearly above or below the threshold. Only borderline lines
    are joined back to their occurrences for an exact distinct count.
    """
    error_margin = math.ceil(
        min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    n_sites = F.col("n_sites")
    estimates = build_site_sketches(occurrences, precision).select(
        "line_hash", F.hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates = materialize(
        estimates.filter(n_sites >= min_sites - error_margin), "suspect-lines"
    )
    is_above_margin = n_sites > min_sites + error_margin
    borderline = candidates.filter(~is_above_margin).select("line_hash")
    exact_counts = (
        join_lookup(
            occurrences.select("line_hash", "site"),
            borderline,
            ["line_hash"],
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("is_exact"))
        .filter(n_sites >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts)
    )


def _lines() -> Column:
    return F.split(text(), "\n")


def _join_lines_except(lines: Column, excluded_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), excluded_indices
    )
    return F.array_join(
        F.transform(remaining_indices, lambda index: lines[index]), "\n"
    )
