"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from matchcast.llm import near_duplicates
from matchcast.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from matchcast.llm.components import connected_components
from matchcast.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from matchcast.llm.superminhash import signatures
from tests.llm.corpora import (
    create_documents_df,
    document,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_dicts, settings


def find_near_duplicates_reference(rows, threshold_percent):
    def build_shingle_set(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets, labels = [build_shingle_set(row["text"]) for row in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if n_common and 100 * n_common >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            other["doc_id"]
            for other, other_label in zip(rows, labels)
            if other_label == label
        ]
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        doc_id = row["doc_id"]
        yield dict(
            doc_id=doc_id,
            n_shingles=len(shingles),
            component_id=min_id,
            kept=doc_id == min_id,
        )


def check(spark, rows, config):
    result = group_near_duplicates(create_documents_df(spark, rows), config).drop(
        "text_key"
    )
    expected = list(
        find_near_duplicates_reference(rows, round(100 * config.similarity))
    )
    assert_rows_equal(result, expected)
    return expected


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_grouping_handles_exact_threshold_transitive_matches_and_edge_cases(spark):
    texts = [numbered_words(0, 104), numbered_words(0, 89)]
    texts += [numbered_words(200, 304), numbered_words(200, 288)]
    texts += [numbered_words(start, start + 104) for start in (1021, 1007, 1000, 1014)]
    texts += [
        "Few Words",
        "few \n words",
        "few words more",
        "É",
        "é",
        generate_text("no id", 50),
    ]
    rows = [
        document(n, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    component_ids = [
        row["component_id"] for row in check(spark, rows, MatchingConfig(0.85))
    ]
    assert component_ids[:14] == [0, 0, 2, 3, 4, 4, 4, 4, 8, 8, 10, 11, 12, 13]


def test_finds_all_matches_in_groups_split_across_tasks(spark):
    rng = random.Random(3)

    def make_variant(n_changes):
        words = numbered_words(0, 120).split()
        for position in rng.sample(range(5, 115, 15), n_changes):
            words[position] = f"x{rng.random()}"
        return " ".join(words)

    texts = [make_variant(2 + n % 2) for n in range(100)] + [
        make_variant(1) for _ in range(3)
    ]
    texts += [f"{numbered_words(500, 600)} {generate_text(n, 25)}" for n in range(60)]
    rows = [
        document(n, text)
        for n, text in enumerate(texts + [generate_text("copied", 40)] * 80)
    ]
    expected = check(spark, rows, MatchingConfig(0.8, block_shingles=2000))
    assert 62 < len({row["component_id"] for row in expected}) < 150


def test_templated_pages_just_below_threshold_are_pruned_before_tiling(
    spark, monkeypatch
):
    tile_row_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    pages = [f"{numbered_words(0, 37)} a{n} b{n} c{n}" for n in range(2000)]
    expected = check(
        spark, [document(*page) for page in enumerate(pages)], MatchingConfig(0.85)
    )
    assert (
        all(row["kept"] for row in expected)
        and tile_row_counts[0] >= 2000
        and tile_row_counts[1:] == [0]
    )


def test_keeps_one_complete_row_per_group(spark):
    edge_cases = make_edge_case_documents()
    rows = [
        document(5, generate_text(1, 200) + " tail"),
        document(4, generate_text(1, 200), source="first"),
    ]
    expected = [
        row for n, row in enumerate(edge_cases) if row not in edge_cases[:n]
    ] + rows[1:]
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, rows + edge_cases)),
        add_conflicting_columns(expected),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert collect_dicts(drop_near_duplicates(no_documents)) == []


def test_connected_components_handles_path_and_star_graphs_across_partitions(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(6)
        )
        expected = {n: 0 for n in range(1, 200)} | {
            n: 500 for n in (*range(501, 600), 999)
        }
        assert sorted(components_df.collect()) == sorted(expected.items())


def test_signatures_with_early_termination_match_full_permutations():
    size, lengths = 16, [1, 0, 3, 40, 200]
    elements = mix64(np.arange(1, sum(lengths) + 1, dtype=np.uint64))
    seeds = mix64(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    signature_matrix = signatures(elements, lengths_to_offsets(lengths), size)
    for signature, set_elements in zip(
        signature_matrix.tolist(), np.split(elements, lengths_to_offsets(lengths)[1:-1])
    ):
        expected = [2**64 - 1] * size
        for element in set_elements:
            slots = list(range(size))
            for rank, random_bits in enumerate(mix64(element ^ seeds).tolist()):
                swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 32 | random_bits % 2**32
                )
        assert signature == expected


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    size, n_pairs = 128, 400
    elements = mix64(np.arange(1, 60 * n_pairs + 1, dtype=np.uint64)).reshape(
        n_pairs, 60
    )
    left, right = (
        signatures(sets.ravel(), lengths_to_offsets([45] * n_pairs), size)
        for sets in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.75 * 0.5 * 0.5 / size
