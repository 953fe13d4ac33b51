"""Test quality rule metrics and per-group adaptive thresholds against Python references."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchcast.llm import quality_rules
from matchcast.operators.joins import Bounded
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, select_columns, collect_dicts


def compute_expected_metrics(row):
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b ", "😀|\n", "a\n", " \n", "<b>\r\n"]
    rows = [
        document(n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_documents()
    rows += [document(200, "x " * 8), document(201, "x " * 9)]
    expected = [compute_expected_metrics(row) for row in rows]
    assert_rows_equal(
        select_columns(
            collect_dicts(quality_rules.measure(create_documents_df(spark, rows))),
            *expected[0]
        ),
        expected,
    )


def test_documents_are_evaluated_against_their_group_thresholds(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 60).replace(" ", "* ")

    rows = [document(n, generate_text(n, 60), source="news") for n in range(120)]
    rows += [
        document(200 + n, generate_symbol_heavy_text(n), source="code")
        for n in range(30)
    ]
    rows += [
        document(300 + n, generate_symbol_heavy_text(n), lang=None, source=None)
        for n in range(12)
    ]
    outliers = [
        document(n, generate_symbol_heavy_text(n), source=name)
        for n, name in ((400, "news"), (401, "tiny"))
    ]
    docs = create_documents_df(spark, rows + outliers + make_edge_case_documents())
    evaluated_df = quality_rules.evaluate_quality_rules(docs)
    base_passed_rows = [
        row for row in collect_dicts(evaluated_df) if not row["base_failed"]
    ]
    assert {
        row["doc_id"]: row["failed_rules"]
        for row in base_passed_rows
        if not row["kept"]
    } == {
        400: ["symbols"],
        401: ["symbols"],
    }
    expected = [
        row
        for row in rows + make_edge_case_documents()
        if not compute_expected_metrics(row)["base_failed"]
    ]
    assert_rows_equal(
        quality_rules.drop_low_quality(docs, evaluated_df),
        add_conflicting_columns(expected),
    )


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    values = np.random.default_rng(0).lognormal(size=5001).tolist()
    metrics_df = spark.createDataFrame(
        list(enumerate(values)), "group int, x double"
    ).selectExpr("group % 7 AS group", "x", "1 AS n_words")
    sketches = quality_rules.sketch_signals(
        metrics_df, [quality_rules.QualityRule("x", "x", "0")]
    )
    merged_sketch = quality_rules.merge_sketches(sketches).filter("of = 'signal'")
    (estimated,) = collect_dicts(
        quality_rules.estimate_quantiles(merged_sketch, [], lower=0.25, upper=0.75)
    )
    assert merged_sketch.agg(F.sum("n")).first()[0] == 5001
    exact = np.quantile(values, [0.25, 0.75])
    assert [estimated["lower"], estimated["upper"]] == pytest.approx(exact, rel=0.01)


def compute_expected_failures(metric_rows, rule):
    """Yield whether each row is outside the thresholds derived from its group's smoothed sketch."""
    gamma = 1.01 / 0.99
    base_passed_rows = [row for row in metric_rows if not row["base_failed"]]

    def evaluate_ratio(expression, row):
        numerator, denominator = (
            row.get(operand, operand) for operand in expression.split(" / ")
        )
        return int(numerator) / denominator

    def estimate_quantile(expression, group, probability):
        bin_weights = Counter()
        for group_keys in ((), ("lang",), ("lang", "source")):
            rows = [
                row
                for row in base_passed_rows
                if all(row["group"][key] == group[key] for key in group_keys)
            ]
            values = (max(evaluate_ratio(expression, row), 1e-6) for row in rows)
            bins = Counter(math.ceil(math.log(x, gamma)) for x in values)
            bins.update(
                {bin_id: 100 * weight for bin_id, weight in bin_weights.items()}
            )
            bin_weights = {
                bin_id: bins[bin_id] / bins.total() for bin_id in sorted(bins)
            }
        position = np.searchsorted(
            np.cumsum(list(bin_weights.values())), probability - 1e-9
        )
        return 2 * gamma ** list(bin_weights)[position] / (gamma + 1)

    thresholds = {}
    for group in {tuple(row["group"].items()) for row in base_passed_rows}:
        octiles = (
            estimate_quantile(rule.signal, dict(group), n / 8) for n in (1, 2, 4, 6, 7)
        )
        low, q1, median, q3, high = octiles
        low, high = max(low, q1 - 3 * (q3 - q1)), min(high, q3 + 3 * (q3 - q1))
        step = estimate_quantile(rule.step, dict(group), 1 / 2)
        low -= 3 * (median - low + step) if rule.fails_low else low
        thresholds[group] = low, high + 3 * (high - median + step)
    for row in metric_rows:
        low, high = thresholds.get(tuple(row["group"].items()), (0, math.inf))
        signal, step = (
            evaluate_ratio(expression, row) if row["n_words"] else low
            for expression in rule[1:3]
        )
        yield signal - step > high or signal + step < low


def test_rule_results_match_reference_on_generated_corpus(corpus):
    evaluated_rows = collect_dicts(
        quality_rules.evaluate_quality_rules(corpus.documents())
    )
    failures = zip(
        *(
            compute_expected_failures(evaluated_rows, rule)
            for rule in quality_rules.RULES
        )
    )
    for row, failure_flags in zip(evaluated_rows, failures, strict=True):
        assert row["failed_rules"] == [
            rule.name
            for rule, failed in zip(quality_rules.RULES, failure_flags)
            if failed
        ]
        assert row["kept"] == (not row["base_failed"] and not any(failure_flags))


def test_thresholds_adapt_to_distribution_tails_and_vary_smoothly_with_group_size(
    spark,
):
    values_by_source = {
        "short tail": [0.5, 1.0] * 4000 + [1.1] * 2000,
        "long tail": [0.5, 1.0] * 4000 + [2.0] * 2000,
    } | {str(n): np.linspace(1, 9, n).tolist() for n in (30, 99, 100, 1000)}
    rows = [
        (("en", source), x, 1)
        for source, values in values_by_source.items()
        for x in values
    ]
    schema = "group struct<lang: string, source: string>, x double, n_words int"
    rules = [quality_rules.QualityRule("x", "x", "0")]
    sketches = quality_rules.sketch_signals(spark.createDataFrame(rows, schema), rules)
    thresholds_df = quality_rules.thresholds(sketches, rules)
    upper_bounds = dict(
        thresholds_df.selectExpr("group.source", "limits.x.high").collect()
    )
    assert [upper_bounds["short tail"], upper_bounds["long tail"]] == pytest.approx(
        [1.4, 5], rel=0.05
    )
    assert (
        upper_bounds["30"]
        < upper_bounds["99"]
        == pytest.approx(upper_bounds["100"], rel=0.03)
    )
    assert upper_bounds["100"] != upper_bounds["1000"]


def test_thresholds_are_inclusive(spark):
    metrics_df = spark.range(7).selectExpr(
        "1 AS group", "id", "1 AS n_words", "false base_failed"
    )
    thresholds_df = spark.sql(
        "SELECT 1 AS group, map('id', struct(2D AS low, 4D AS high)) AS limits"
    )
    rules = [quality_rules.QualityRule("id", "id", "1", fails_low=True)]
    evaluated_df = quality_rules.apply_thresholds(
        metrics_df, Bounded(thresholds_df, 1), rules
    )
    assert sorted(row["id"] for row in collect_dicts(evaluated_df) if row["kept"]) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert collect_dicts(quality_rules.evaluate_quality_rules(no_documents)) == []
