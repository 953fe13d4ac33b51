"""Tests for line deduplication, compared with a reference that counts distinct sites exactly."""

from collections import defaultdict

from pyspark.sql import functions as F

from matchcast.llm import boilerplate
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_dicts


def remove_boilerplate_reference(rows, min_sites):
    def split_lines(row):
        return row["text"].split("\n") if row["text"] else []

    sites_by_line = defaultdict(set)
    for row in rows:
        for line in split_lines(row):
            sites_by_line[line.strip(" \t\v\f\r")] |= {row["source"]} - {None}
    frequent_lines = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    for row in rows:
        removed_indices = [
            n
            for n, line in enumerate(split_lines(row))
            if line.strip(" \t\v\f\r") in frequent_lines
        ]
        retained_lines = [
            line
            for line in split_lines(row)
            if line.strip(" \t\v\f\r") not in frequent_lines
        ]
        text = row["text"] and "\n".join(retained_lines)
        yield dict(
            doc_id=row["doc_id"],
            text=text,
            n_lines=len(split_lines(row)),
            removed_lines=removed_indices,
        )


def test_removes_only_lines_shared_by_enough_distinct_sites(spark):
    rows = make_edge_case_documents()
    for n in range(12):
        lines = [
            generate_text(n, 8),
            "",
            "Accept cookies" + " \r" * (n % 2),
            generate_text(-n - 1, 8),
        ]
        lines += ["just enough sites"] * (n < 3) + ["one site short"] * 5 * (n < 2)
        rows.append(document(n, "\n".join(lines), source=f"site{n}"))
    rows += [
        document(20 + n, "one site short\nhouse style", source="site0")
        for n in range(9)
    ]
    rows.append(document(30, "one site short\nAccept cookies", source=None))
    rows += [document(None, "Accept cookies")] * 2
    rows.append(document(31, "Accept cookies\nstays\n" * 20_000))
    result = boilerplate.remove_boilerplate(
        create_documents_df(spark, rows), min_sites=3
    )
    assert_rows_equal(result, list(remove_boilerplate_reference(rows, 3)))


def test_only_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = {
        "rare": 40,
        "just under": 999,
        "just enough": 1000,
        "everywhere": 6000,
    }
    occurrences = spark.createDataFrame(
        list(site_counts.items()), "line_hash string, n int"
    ).selectExpr("line_hash", "explode(sequence(1L, n) || sequence(1L, n)) AS site")
    frequent_lines = collect_dicts(
        boilerplate.find_frequent_lines(occurrences, min_sites=1000, precision=8)
    )
    assert {row["line_hash"]: row["is_exact"] for row in frequent_lines} == {
        "just enough": True,
        "everywhere": False,
    }


def test_merges_sketches_from_separate_crawls(spark):
    crawls = [
        create_documents_df(
            spark, [document(n, "shared", source=f"site{n}") for n in sites]
        )
        for sites in (range(4), range(2, 7))
    ]
    sketches = (
        boilerplate.build_site_sketches(boilerplate.extract_line_occurrences(docs))
        for docs in crawls
    )
    merged = boilerplate.merge_sketches(sketches)
    assert merged.select(F.hll_sketch_estimate("sketch")).first()[0] == 7


def test_empty_input_returns_no_rows(no_documents):
    assert collect_dicts(boilerplate.remove_boilerplate(no_documents)) == []
