"""Compress vectors to a few bytes by product quantisation, using exact integer arithmetic.

Each vector is split into subvectors, each stored as the index of its nearest codebook centroid.
Codebooks are trained by k-means over all vectors. Metric trees are built once per block of vectors
and checkpointed. In each iteration, tasks search their trees, using sums cached per node in place
of individual points, and Spark aggregates the partial totals. Vectors are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.anchor_trees import Forest
from matchcast.llm.arrays import to_list_array, ranges
from matchcast.llm.tasks import rebatch_by_row_count, map_partitions
from matchcast.llm.texts import Texts
from matchcast.sources.scratch import checkpoint

# Vector components per forest. This bounds task memory regardless of the vector dimension.
BLOCK_COMPONENTS = 1 << 19

_FOREST_SCHEMA = (
    "points array<int>, vectors array<int>, children array<int>, starts array<int>, "
    "counts array<int>, sums array<long>, radii array<double>"
)


@dataclass(frozen=True)
class QuantisationConfig:
    """Code size and k-means iteration count. Components are scaled to ``floor(scale * x)``."""

    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if not 1 <= self.n_entries <= 256:
            raise ValueError("an index must fit in one byte")


class CompressedVectors(NamedTuple):
    """The encoded rows and the integer ``codebooks[subvector, centroid, component]``."""

    rows: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    vectors: DataFrame,
    config: QuantisationConfig = QuantisationConfig(),
    carry: Sequence[str] = (),
    block_components: int = BLOCK_COMPONENTS,
) -> CompressedVectors:
    """Train codebooks on all ``vec_id, embedding`` rows and encode every vector with them.

    Returns ``vec_id``, a ``code`` of one byte per subvector, the squared ``error`` in scaled units
    and, if ``carry`` lists pass-through columns, a ``carried`` struct. Other columns are ignored.

    Centroids are initialised from the vectors with the lowest ids (nulls last), so there are never
    more centroids than vectors. Each iteration sets a centroid to the floored mean of its cluster,
    or leaves it unchanged if the cluster is empty. Ties go to the lower index. The result is
    independent of partitioning.

    Null vectors and those with a null, NaN or infinite component are dropped. Short and empty
    vectors are zero-padded, and duplicate rows are preserved. Empty input returns no rows and empty
    codebooks. Raises an error if a component is so large that a squared error may overflow a long.
    """
    passthrough_cols = [F.struct(*carry).alias("carried")] if carry else []
    valid_vectors = vectors.select(
        F.struct(F.col("vec_id").cast("long").alias("vec_id"), *passthrough_cols).alias(
            "row"
        ),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).filter(F.forall("vector", lambda x: F.abs(x) < math.inf))
    max_dim = valid_vectors.agg(F.max(F.size("vector"))).first()[0]
    subvector_dim = math.ceil((max_dim or 1) / config.n_parts)
    seeds = valid_vectors.orderBy(F.asc_nulls_last("row.vec_id"), "vector").limit(
        config.n_entries
    )
    codebooks = _scale_subvectors(
        seeds.select("vector").toArrow()["vector"], config, subvector_dim
    )

    row_type = valid_vectors.schema["row"].dataType

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in rebatch_by_row_count(
            batches, max(1, block_components // config.n_parts // subvector_dim)
        ):
            forest = Forest.build(
                _scale_subvectors(block["vector"], config, subvector_dim)
            )
            columns = [
                block["row"].combine_chunks(),
                *(values.ravel() for values in forest),
            ]
            yield [to_list_array(values, [0, len(values)]) for values in columns]

    schema = (
        f"rows array<struct<{_format_schema_fields(row_type, ': ')}>>, {_FOREST_SCHEMA}"
    )
    forests = checkpoint(map_partitions(valid_vectors, build_forests, schema))
    for _ in range(config.n_rounds if codebooks.size else 0):
        totals = _aggregate_cluster_stats(forests, codebooks)
        sums, counts = totals[..., :-1], totals[..., -1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows, forest in _deserialize_forests(batches, subvector_dim):
            codes, errors = forest.encode(codebooks)
            packed = Texts(codes.ravel(), np.arange(len(codes) + 1) * config.n_parts)
            yield [*rows.flatten(), packed.column(), errors]

    schema = f"{_format_schema_fields(row_type, ' ')}, code binary, error long"
    return CompressedVectors(map_partitions(forests, encode, schema), codebooks)


def decode_vector(
    codebooks: np.ndarray, scale: int = QuantisationConfig.scale
) -> Column:
    """Return a column that reconstructs the approximate vector from each row's ``code``."""

    def build_lookup_sql(subspace: int, codebook: np.ndarray) -> str:
        entries = (
            ", ".join(f"{x!r}D" for x in entry) for entry in (codebook / scale).tolist()
        )
        index = f"int(conv(hex(substr(code, {subspace + 1}, 1)), 16, 10))"
        return f"array({', '.join(f'array({entry})' for entry in entries)})[{index}]"

    if not codebooks.size:
        return F.lit(None).cast("array<double>")
    return F.concat(*(F.expr(build_lookup_sql(*item)) for item in enumerate(codebooks)))


def _aggregate_cluster_stats(forests: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Compute per-cluster sums and counts for one k-means iteration.

    Each task pre-aggregates to at most one value per output cell, regardless of partition size.
    """
    n_subvectors, n_centroids, subvector_dim = codebooks.shape
    n_cells = n_subvectors * n_centroids * (subvector_dim + 1)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partial_sums = np.zeros(n_cells, np.int64)
        for _, forest in _deserialize_forests(batches, subvector_dim):
            partial_sums += forest.totals(codebooks).ravel()
        yield [np.flatnonzero(partial_sums), partial_sums[partial_sums != 0]]

    cell_sums = (
        map_partitions(forests, aggregate_partition, "cell int, amount long")
        .groupBy("cell")
        .sum("amount")
    )
    totals = np.zeros(n_cells, np.int64)
    collected = cell_sums.toArrow()
    totals[collected[0].to_numpy()] = collected[1].to_numpy()
    return totals.reshape(n_subvectors, n_centroids, subvector_dim + 1)


def _deserialize_forests(
    batches: Iterator[pa.RecordBatch], subvector_dim: int
) -> Iterator[tuple[pa.StructArray, Forest]]:
    shapes = {
        "points": (-1, subvector_dim),
        "children": (-1, 2),
        "sums": (-1, subvector_dim),
    }
    for batch in batches:
        for i in range(len(batch)):
            flat_arrays = {
                name: batch[name][i].values.to_numpy() for name in Forest._fields
            }
            arrays = (
                values.reshape(shapes.get(name, -1))
                for name, values in flat_arrays.items()
            )
            yield batch["rows"][i].values, Forest(*arrays)


def _scale_subvectors(
    vectors: pa.ChunkedArray, config: QuantisationConfig, subvector_dim: int
) -> np.ndarray:
    """Scale vectors to a zero-padded integer array indexed by subvector, vector and component."""
    list_array = vectors.combine_chunks()
    padded_dim = config.n_parts * subvector_dim
    scaled = np.floor(list_array.flatten().to_numpy() * config.scale)
    if np.abs(scaled).max(initial=0) > math.isqrt(2**63 // padded_dim) // 2 - 1:
        raise ValueError(
            "a component is too large for exact errors; use a smaller scale"
        )
    padded = np.zeros(len(list_array) * padded_dim, np.int64)
    padded[
        ranges(
            np.arange(len(list_array)) * padded_dim,
            list_array.value_lengths().to_numpy(),
        )
    ] = scaled
    return (
        padded.reshape(len(list_array), config.n_parts, subvector_dim)
        .swapaxes(0, 1)
        .copy()
    )


def _format_schema_fields(struct, separator: str) -> str:
    return ", ".join(
        f"{field.name}{separator}{field.dataType.simpleString()}" for field in struct
    )
