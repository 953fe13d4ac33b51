"""Discretize features into one-byte bin indices, computed once per fit and shared by all trees."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import WIN
from matchcast.models.encoding import Encoder
from matchcast.models.trees import N_BINS
from matchcast.plans.model_data import ROW_KEY

# Approximate sample size for computing quantile bin edges. Rows are sampled by key hash.
QUANTILE_SAMPLE_ROWS = 50_000

# Pseudo-count used to smooth each category's win rate towards the overall win rate.
_PRIOR_ROWS = 20

# Binned rows are narrow, so Spark's batches are coalesced until they reach this many rows.
TARGET_BATCH_ROWS = 100_000


@dataclass(frozen=True)
class Binning:
    """Ordered features, their bin ``edges``, and per-category win rates (``shares``).

    Categorical features are target-encoded by win rate, so a single split separates high from low
    win rates. Categories not seen in training use the ``overall`` rate. Bin 0 is reserved for
    null and NaN numeric values.
    """

    features: Sequence[str]
    edges: Mapping[str, Sequence[float]]
    shares: Mapping[str, Mapping[str, float]]
    overall: float

    def only(self, features: Sequence[str]) -> "Binning":
        """Return the binning restricted to ``features``."""
        edges = {name: self.edges[name] for name in features}
        win_rates = {
            name: self.shares[name] for name in features if name in self.shares
        }
        return Binning(tuple(features), edges, win_rates, self.overall)

    def columns(self) -> list[Column]:
        """Return the feature columns cast to the types that :meth:`bins` expects."""
        return [
            F.col(f).cast("string" if f in self.shares else "float")
            for f in self.features
        ]

    def numbers(self, name: str, column: pa.Array) -> np.ndarray:
        """Return a feature's numeric values, target-encoding categories. Null numerics are NaN."""
        if name in self.shares:
            categories = pa.array(list(self.shares[name]), column.type)
            win_rates = pa.array(list(self.shares[name].values()), pa.float32())
            column = win_rates.take(
                pc.index_in(column, value_set=categories)
            ).fill_null(self.overall)
        return column.to_numpy(zero_copy_only=False)

    def bins(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return bin indices with shape ``(n_features, n_rows)``."""
        bins = np.zeros((len(self.features), len(columns[0])), np.uint8)
        for feature_bins, name, column in zip(
            bins, self.features, columns, strict=True
        ):
            values = self.numbers(name, column)
            feature_bins += ~np.isnan(values)
            for edge in self.edges[name]:
                feature_bins += values > edge
        return bins


def coalesce_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays on the last (row) axis into batches of about ``TARGET_BATCH_ROWS``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.shape[-1] for chunk in buffer) >= TARGET_BATCH_ROWS:
            yield np.concatenate(buffer, axis=-1)
            buffer = []
    if buffer:
        yield np.concatenate(buffer, axis=-1)


def fit_binning(
    train: DataFrame, encoder: Encoder, sample_size: int = QUANTILE_SAMPLE_ROWS
) -> tuple[Binning, int]:
    """Fit a binning and return it with the row count. The result is independent of partitioning."""
    map_entries = "".join(
        f", '{name}', string(`{name}`)" for name in encoder.categories
    )
    unpivot_expr = f"explode(map('', ''{map_entries})) AS (name, value)"
    grouped = train.selectExpr(unpivot_expr, "label").dropna().groupBy("name", "value")
    stats = sorted(
        grouped.agg(F.count("*"), F.count_if(F.col("label") == WIN)).collect()
    )
    if not stats:
        raise ValueError("there are no training rows to fit a model on")
    (_, _, n_rows, n_wins), win_rates = stats[0], {
        name: {} for name in encoder.categories
    }
    for name, value, count, wins in stats[1:]:
        win_rates[name][value] = (wins + _PRIOR_ROWS * n_wins / n_rows) / (
            count + _PRIOR_ROWS
        )

    base_binning = Binning(encoder.features, {}, win_rates, n_wins / n_rows)
    is_sampled = F.pmod(F.xxhash64(*ROW_KEY), F.lit(n_rows)) < sample_size
    sample = train.filter(is_sampled).select(base_binning.columns()).toArrow()
    edges = {
        name: _compute_bin_edges(base_binning.numbers(name, sample[name]))
        for name in encoder.features
    }
    return replace(base_binning, edges=edges), n_rows


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return the inclusive upper edge of every bin except the last.

    Low-cardinality features get one bin per distinct value.
    """
    sorted_values = np.sort(values[~np.isnan(values)])
    if len(distinct := np.unique(sorted_values)) < N_BINS:
        return distinct[:-1].tolist()
    return np.unique(
        sorted_values[np.arange(1, N_BINS - 1) * len(sorted_values) // (N_BINS - 1)]
    ).tolist()
