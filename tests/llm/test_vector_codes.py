"""Tests that product quantisation with metric trees matches a brute-force reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchcast.llm import queries
from matchcast.llm.anchor_trees import Forest
from matchcast.llm.vector_codes import (
    QuantisationConfig,
    compress_vectors,
    decode_vector,
)
from tests.support import assert_rows_equal, collect_dicts

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
CONFLICTING_COLUMNS = "row rows vector code error carried points sums".split()
SMALL_QUANTISATION = QuantisationConfig(n_parts=2, n_entries=5, n_rounds=3, scale=8)


def vector(vec_id, embedding, label=None):
    return {"vec_id": vec_id, "embedding": embedding, "label": label}


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        3
    )
    return vectors_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def compute_squared_distances(subvectors, codebooks):
    return ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)


def quantise_reference(rows, config):
    rows = [row for row in rows if row["embedding"] is not None]
    rows = [
        r
        for r in rows
        if all(x is not None and math.isfinite(x) for x in r["embedding"])
    ]
    rows.sort(
        key=lambda row: (row["vec_id"] is None, row["vec_id"] or 0, row["embedding"])
    )
    padded_dim = config.n_parts * math.ceil(
        max(len(r["embedding"]) for r in rows) / config.n_parts
    )
    padded = [
        row["embedding"] + [0] * (padded_dim - len(row["embedding"])) for row in rows
    ]
    scaled = np.array(
        [[math.floor(config.scale * x) for x in embedding] for embedding in padded]
    )
    subvectors = np.stack(np.split(scaled, config.n_parts, axis=1))
    codebooks = subvectors[:, : config.n_entries].copy()
    for _ in range(config.n_rounds):
        nearest = compute_squared_distances(subvectors, codebooks).argmin(axis=2)
        for subspace, cluster in np.ndindex(codebooks.shape[:2]):
            if len(members := subvectors[subspace][nearest[subspace] == cluster]):
                codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    distances = compute_squared_distances(subvectors, codebooks)
    codes = distances.argmin(axis=2).T.tolist()
    errors = distances.min(axis=2).sum(axis=0).tolist()
    encoded_rows = [
        {
            "vec_id": r["vec_id"],
            "carried": {"label": r["label"]},
            "code": bytes(c),
            "error": e,
        }
        for r, c, e in zip(rows, codes, errors)
    ]
    return encoded_rows, codebooks


@given(st.integers(0, 10**6), st.integers(1, 300), st.sampled_from([1, 3, 50, 2**27]))
def test_forest_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    seed, n_vectors, bound
):
    rng = np.random.default_rng(seed)
    subvectors = rng.integers(-bound, bound, (3, n_vectors, 2))
    codebooks = rng.integers(-bound, bound, (3, 6, 2))
    forest = Forest.build(subvectors, leaf_points=1 + seed % 5)
    distances = compute_squared_distances(subvectors, codebooks)
    codes, errors = forest.encode(codebooks)
    assert codes.T.tolist() == distances.argmin(axis=2).tolist()
    assert errors.tolist() == distances.min(axis=2).sum(axis=0).tolist()
    totals = forest.totals(codebooks)
    for subspace, cluster in np.ndindex(3, 6):
        members = subvectors[subspace][codes[:, subspace] == cluster]
        assert totals[subspace, cluster].tolist() == [
            *members.sum(axis=0),
            len(members),
        ]


def test_clusters_and_duplicates_are_assigned_at_node_level():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-4000, 4000, (1, 16, 8))
    subvectors = centroids[:, rng.integers(0, 16, 6000)] + rng.integers(
        -100, 100, (1, 6000, 8)
    )
    subvectors[:, :2000] = subvectors[:, 0]
    assignments = Forest.build(subvectors).search(centroids)
    assert len(assignments.places) == 0 and len(assignments.balls) == 16


def test_edge_case_vectors_across_blocks_match_reference_k_means(spark):
    rng = np.random.default_rng(2)
    rows = [
        vector(n, (rng.integers(-9, 9, 6) / 4).tolist(), n % 3 or None)
        for n in range(400)
    ]
    rows += [
        vector(-1, None),
        vector(-2, [1.0, None]),
        vector(-3, [math.nan]),
        vector(-4, []),
    ]
    rows += [
        vector(-5, [-math.inf]),
        vector(-6, [-0.01]),
        vector(None, [3.0] * 6),
        vector(-7, []),
    ]
    rows += [rows[0]] * 200
    encoded_df, codebooks = compress_vectors(
        create_vectors_df(spark, rows), SMALL_QUANTISATION, ["label"], 600
    )
    expected, expected_codebooks = quantise_reference(rows, SMALL_QUANTISATION)
    assert_rows_equal(encoded_df, expected)
    assert codebooks.tolist() == expected_codebooks.tolist()


def test_round_trip_is_lossless_with_fewer_vectors_than_centroids(spark):
    rows = [vector(2, [0.5, -1.25, 3.0, 0.0]), vector(1, [2.0, 0.125, -7.0, 1.0])]
    encoded_df, codebooks = compress_vectors(
        create_vectors_df(spark, rows), SMALL_QUANTISATION
    )
    decoded_df = encoded_df.select(
        "vec_id",
        "error",
        decode_vector(codebooks, SMALL_QUANTISATION.scale).alias("vector"),
    )
    expected = [
        {"vec_id": row["vec_id"], "error": 0, "vector": row["embedding"]}
        for row in rows
    ]
    assert_rows_equal(decoded_df, expected)


@pytest.mark.parametrize("rows", [[], [vector(1, None)]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    encoded_df, codebooks = compress_vectors(create_vectors_df(spark, rows))
    assert (
        collect_dicts(encoded_df.select("*", decode_vector(codebooks))),
        codebooks.size,
    ) == ([], 0)


def test_rejects_components_that_overflow_squared_error(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(create_vectors_df(spark, [vector(1, [1e30] * 8)]))


def test_query_matches_reference_on_generated_embeddings(corpus):
    expected, codebooks = quantise_reference(
        collect_dicts(corpus.embeddings()), QuantisationConfig()
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    error_by_label = Counter()
    for row in expected:
        error_by_label[row["carried"]["label"]] += row["error"]
    for row in expected:
        label_error = error_by_label[row.pop("carried")["label"]]
        row |= {
            "code": row["code"].hex(),
            "label_error": label_error,
            "codebooks_sha256": digest,
        }
    assert_rows_equal(queries.vector_codes(corpus.spark, corpus.folder), expected)
