"""Symmetric (oblivious) decision trees over binned features: each level shares one split.

A tree of depth 8 therefore has eight splits and 256 leaf values, and the eight split outcomes
form the bits of a row's leaf index. Binned data is feature-major: ``bins[feature, row]``.
"""

import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

N_BINS = 32

# Rows are processed in chunks of this size so that the working set fits in the CPU cache.
STRIP_ROWS = 32_768

_STORED = pa.schema({"splits": pa.list_(pa.int64()), "leaves": pa.list_(pa.float64())})


class Tree(NamedTuple):
    """A (feature, threshold) split per level, tested as ``bin > threshold``, and leaf values."""

    splits: np.ndarray
    leaves: np.ndarray

    def steps(self, bins: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's log-odds."""
        return self.leaves.take(get_leaf_indices(self.splits, bins))


def iter_row_slices(stop: int, start: int = 0) -> Iterator[slice]:
    """Yield consecutive slices of at most ``STRIP_ROWS`` rows."""
    return (
        slice(row, min(row + STRIP_ROWS, stop))
        for row in range(start, stop, STRIP_ROWS)
    )


def get_leaf_indices(splits: np.ndarray, bins: Sequence[np.ndarray]) -> np.ndarray:
    """Return the leaf index of each row."""
    leaf_indices = np.zeros(len(bins[0]), np.uint8 if len(splits) <= 8 else np.uint32)
    goes_right = np.empty(len(leaf_indices), bool)
    bits = goes_right.view(np.uint8)
    for feature, threshold in reversed(splits.tolist()):
        np.greater(bins[feature], threshold, out=goes_right)
        leaf_indices += leaf_indices
        leaf_indices += bits
    return leaf_indices


def picked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, which must all be in bounds."""
    # "wrap" is NumPy's fastest bounds-handling mode for in-range indices.
    return values.take(indices.astype(np.intp, copy=False), mode="wrap")


def add_leaves(
    margin: np.ndarray, leaves: np.ndarray, leaf_indices: np.ndarray
) -> None:
    """Add the value of each row's leaf to its log-odds in place."""
    margin += picked(leaves, leaf_indices)


def add_tree_predictions(
    margin: np.ndarray, trees: Sequence[Tree], bins: Sequence[np.ndarray]
) -> None:
    """Add each tree's predictions, in order, to the rows' log-odds in place."""
    for chunk in iter_row_slices(len(margin)):
        chunk_margin = margin[chunk]
        chunk_bins = [values[chunk] for values in bins]
        for tree in trees:
            add_leaves(
                chunk_margin, tree.leaves, get_leaf_indices(tree.splits, chunk_bins)
            )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic function, clipping so that results stay strictly between 0 and 1."""
    values = log_odds.clip(-30, 30)
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.divide(1, values, out=values)


def choose_splits(
    bins: Sequence[np.ndarray],
    residuals: np.ndarray,
    feature_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Greedily choose each level's split to maximize the squared-error gain over all its nodes.

    ``feature_mask[level, feature]`` marks each level's candidate features, and ``penalty`` is
    added to every node's row count (L2 regularization). Histograms are rebuilt only for the
    smaller side of a split; the other side is derived by subtraction. A feature's histograms are
    maintained through the last level at which it is a candidate.
    """
    n_rows = len(residuals)
    # Residuals are below 1 in magnitude, so this offset packs the count and total into one sum.
    offset = float(1 << (4 * n_rows).bit_length())
    weights = residuals + offset

    def build_cumulative_hist(
        cells: Iterator[np.ndarray], weights: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        sums = np.array(
            [np.bincount(ids, weights, n_nodes * N_BINS) for ids in cells], float
        )
        sums = sums.reshape(-1, n_nodes, N_BINS).cumsum(axis=2)
        counts = np.rint(sums * (1 / offset))
        return np.stack([sums - counts * offset, counts], dtype=np.float32)

    splits = np.zeros((len(feature_mask), 2), np.int64)
    node_starts = np.zeros(n_rows, np.min_scalar_type(N_BINS << len(feature_mask)))
    active_features = np.flatnonzero(feature_mask.any(axis=0))
    hist = build_cumulative_hist(
        (bins[feature] for feature in active_features), weights, 1
    )
    for level in range(len(feature_mask)):
        if level:
            is_needed, n_nodes = (
                feature_mask[level:, active_features].any(axis=0),
                hist.shape[2],
            )
            active_features, hist = active_features[is_needed], hist.compress(
                is_needed, axis=1
            )
            feature, threshold = splits[level - 1].tolist()
            goes_right = bins[feature] > threshold
            minority_rows = np.flatnonzero(
                ~goes_right if 2 * np.count_nonzero(goes_right) > n_rows else goes_right
            )
            starts = picked(node_starts, minority_rows)
            cells = (
                starts + picked(bins[feature], minority_rows)
                for feature in active_features
            )
            minority_hist = build_cumulative_hist(
                cells, picked(weights, minority_rows), n_nodes
            )
            node_starts[minority_rows] = starts + n_nodes * N_BINS
            hist = np.concatenate([hist - minority_hist, minority_hist], axis=2)
        is_candidate = feature_mask[level, active_features]
        left_hist = hist.compress(is_candidate, axis=1)
        sides = (left_hist, left_hist[..., -1:] - left_hist)
        gain = sum(
            (total * total / (count + penalty)).sum(axis=1) for total, count in sides
        )
        candidate_index, threshold = divmod(int(gain.argmax()), N_BINS)
        splits[level] = active_features[is_candidate][candidate_index], threshold
    return splits


def to_parquet(trees: Sequence[Tree]) -> bytes:
    """Serialize trees to Parquet bytes, with one row per tree."""
    columns = [tree.splits.ravel() for tree in trees], [tree.leaves for tree in trees]
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(list(columns), schema=_STORED), buffer, use_dictionary=False
    )
    return buffer.getvalue()


def from_parquet(content: bytes) -> list[Tree]:
    """Deserialize trees written by :func:`to_parquet`."""
    table = pq.read_table(io.BytesIO(content))
    return [
        Tree(splits.values.to_numpy().reshape(-1, 2), leaves.values.to_numpy())
        for splits, leaves in zip(table["splits"], table["leaves"], strict=True)
    ]
