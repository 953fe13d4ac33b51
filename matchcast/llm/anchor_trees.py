"""Ball trees built with the anchors hierarchy (Moore, 2000) for nearest-centroid search.

Trees are built middle-out. About sqrt(n) points are chosen as anchors by farthest-first traversal.
The anchor nodes are merged bottom-up, smallest enclosing ball first, and every large node is then
split top-down in the same way. All nodes at one level are processed as a batch.
"""

from typing import NamedTuple

import numpy as np

from matchcast.llm.arrays import lengths_to_offsets, offsets_to_parent_indices, ranges

LEAF_POINTS = 32

# Prune a candidate centroid only if its distance margin exceeds any possible rounding error.
_ROUNDING_TOLERANCE = 1e-9


class ClusterAssignment(NamedTuple):
    """Centroid assignments for whole nodes (``balls``) and single point indices (``places``)."""

    balls: np.ndarray
    ball_entries: np.ndarray
    places: np.ndarray
    place_entries: np.ndarray


class Forest(NamedTuple):
    """One ball tree per subspace of a set of vectors; node ``p`` is the root for subspace ``p``.

    Node ``i`` covers ``counts[i]`` rows of ``points`` from ``starts[i]``, and caches their sum and
    maximum distance from their mean. ``vectors`` maps each point (a subvector) to the index of its
    source vector. Both ``children`` of a leaf are -1.
    """

    points: np.ndarray
    vectors: np.ndarray
    children: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, subvectors: np.ndarray, leaf_points: int = LEAF_POINTS) -> "Forest":
        """Build the trees from the integer array ``subvectors[subspace, vector, component]``."""
        n_subspaces, n_vectors, dim = subvectors.shape
        points = subvectors.reshape(-1, dim)
        children, leaf_ids = _build_trees(
            points.astype(np.float64), n_subspaces, leaf_points
        )
        levels = _levels(children, n_subspaces)
        counts = np.bincount(leaf_ids, minlength=len(children))
        starts = np.zeros(len(children), np.int64)
        starts[:n_subspaces] = np.arange(n_subspaces) * n_vectors
        parents = [nodes[children[nodes, 0] >= 0] for nodes in levels]
        for nodes in reversed(parents):
            counts[nodes] = counts[children[nodes]].sum(axis=1)
        for nodes in parents:
            left, right = children[nodes].T
            starts[left], starts[right] = starts[nodes], starts[nodes] + counts[left]

        order = np.argsort(starts[leaf_ids], kind="stable")
        points = points[order]
        prefix_sums = np.cumulative_sum(
            points, axis=0, dtype=np.int64, include_initial=True
        )
        sums = prefix_sums[starts + counts] - prefix_sums[starts]
        radii = np.zeros(len(children))
        float_points = points.astype(np.float64)
        for nodes in levels:
            means = np.repeat(sums[nodes] / counts[nodes, None], counts[nodes], axis=0)
            sq_dists = _squared_norms(
                float_points.take(ranges(starts[nodes], counts[nodes]), axis=0) - means
            )
            radii[nodes] = np.sqrt(
                np.maximum.reduceat(sq_dists, lengths_to_offsets(counts[nodes])[:-1])
            )
        int32_fields = (points, order % n_vectors, children, starts, counts)
        return cls(*(values.astype(np.int32) for values in int32_fields), sums, radii)

    def search(self, codebooks: np.ndarray) -> ClusterAssignment:
        """Find each point's nearest centroid in ``codebooks[subspace, centroid]``.

        Ties go to the lowest index. A node inherits its parent's candidates and prunes any that are
        farther from every point in its ball than the centroid nearest to its mean is. A node with
        only one candidate left is not expanded.
        """
        centroid_sq_dists = _squared_norms(codebooks[:, :, None] - codebooks[:, None])
        centroid_dists = np.sqrt(centroid_sq_dists)
        nodes = np.arange(len(codebooks))
        candidates = ~np.tril(centroid_sq_dists == 0, -1).any(axis=2)
        assigned_nodes = []
        node_codes = []
        leaves = []
        leaf_candidates = []
        while len(nodes):
            subspaces = self._part_at(self.starts[nodes], codebooks)
            means = self.sums[nodes] / self.counts[nodes, None]
            sq_dists = _candidate_distances(means, subspaces, candidates, codebooks)
            nearest = sq_dists.argmin(axis=1)
            margins = (1 - _ROUNDING_TOLERANCE) * sq_dists - sq_dists.min(
                axis=1, keepdims=True
            )
            candidates = candidates & (
                margins
                <= 2 * self.radii[nodes, None] * centroid_dists[subspaces, nearest]
            )
            is_assigned = candidates.sum(axis=1) == 1
            is_leaf = self.children[nodes, 0] < 0
            assigned_nodes.append(nodes[is_assigned])
            node_codes.append(nearest[is_assigned])
            leaves.append(nodes[is_leaf & ~is_assigned])
            leaf_candidates.append(candidates[is_leaf & ~is_assigned])
            should_expand = ~is_leaf & ~is_assigned
            nodes = self.children[nodes[should_expand]].ravel()
            candidates = np.repeat(candidates[should_expand], 2, axis=0)

        leaves = np.concatenate(leaves)
        point_indices = ranges(self.starts[leaves], self.counts[leaves])
        candidates = np.repeat(
            np.concatenate(leaf_candidates), self.counts[leaves], axis=0
        )
        subspaces = self._part_at(point_indices, codebooks)
        nearest = _candidate_distances(
            self.points[point_indices], subspaces, candidates, codebooks
        ).argmin(axis=1)
        return ClusterAssignment(
            np.concatenate(assigned_nodes),
            np.concatenate(node_codes),
            point_indices,
            nearest,
        )

    def totals(self, codebooks: np.ndarray) -> np.ndarray:
        """Return the sum of the assigned points, then their count, per subspace and centroid."""
        nodes, node_codes, point_indices, point_codes = self.search(codebooks)
        n_subspaces, n_centroids, dim = codebooks.shape
        subspaces = self._part_at(
            np.concatenate([self.starts[nodes], point_indices]), codebooks
        )
        cluster_ids = subspaces * n_centroids + np.concatenate(
            [node_codes, point_codes]
        )
        sums = np.concatenate([self.sums[nodes], self.points[point_indices]])
        counts = np.concatenate(
            [self.counts[nodes], np.ones(len(point_indices), np.int64)]
        )
        totals = np.zeros((dim + 1, n_subspaces * n_centroids), np.int64)
        for total, values in zip(totals, [*sums.T, counts], strict=True):
            np.add.at(total, cluster_ids, values)
        return totals.T.reshape(n_subspaces, n_centroids, dim + 1)

    def encode(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid per subspace and its squared quantization error."""
        nodes, node_codes, point_indices, point_codes = self.search(codebooks)
        flat_codes = np.zeros(len(self.points), np.uint8)
        sizes = self.counts[nodes]
        flat_codes[ranges(self.starts[nodes], sizes)] = np.repeat(node_codes, sizes)
        flat_codes[point_indices] = point_codes
        subspaces = self._part_at(np.arange(len(self.points)), codebooks)
        codes = np.zeros((len(self.points) // len(codebooks), len(codebooks)), np.uint8)
        errors = np.zeros(codes.shape, np.int64)
        codes[self.vectors, subspaces] = flat_codes
        errors[self.vectors, subspaces] = _squared_norms(
            self.points - codebooks[subspaces, flat_codes]
        )
        return codes, errors.sum(axis=1)

    def _part_at(self, point_indices: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
        return point_indices // (len(self.points) // len(codebooks))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _candidate_distances(
    points: np.ndarray,
    subspaces: np.ndarray,
    candidates: np.ndarray,
    codebooks: np.ndarray,
) -> np.ndarray:
    """Return squared distances (exact for integers), with the int64 maximum for non-candidates."""
    rows, codes = np.nonzero(candidates)
    flat_codebooks = codebooks.reshape(-1, codebooks.shape[2])
    centroids = flat_codebooks.take(
        subspaces[rows] * codebooks.shape[1] + codes, axis=0
    )
    candidate_sq_dists = _squared_norms(points.take(rows, axis=0) - centroids)
    sq_dists = np.full(
        candidates.shape, np.iinfo(np.int64).max, candidate_sq_dists.dtype
    )
    sq_dists[candidates] = candidate_sq_dists
    return sq_dists


def _build_trees(
    points: np.ndarray, n_trees: int, leaf_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's children and each point's leaf. Equal points share a leaf of any size."""
    children = np.full((2 * len(points), 2), -1)
    n_nodes = n_trees
    leaf_ids = np.repeat(np.arange(n_trees), len(points) // n_trees)
    active = np.arange(len(points))
    while len(active := active[np.bincount(leaf_ids)[leaf_ids[active]] > leaf_points]):
        active = active[np.argsort(leaf_ids[active], kind="stable")]
        roots, sizes = np.unique(leaf_ids[active], return_counts=True)
        n_anchors = np.ceil(np.minimum(np.sqrt(sizes), 2 * sizes / leaf_points)).astype(
            int
        )
        offsets = lengths_to_offsets(sizes)
        pivots, radii, anchor_ids = _select_anchors(points[active], offsets, n_anchors)
        is_valid = (radii >= 0) & (radii[:, 1:2] >= 0)
        group_ids = offsets_to_parent_indices(offsets)
        nodes = np.where(
            is_valid, n_nodes + np.cumsum(is_valid).reshape(is_valid.shape) - 1, -1
        )
        is_split = is_valid[group_ids, 0]
        active = active[is_split]
        leaf_ids[active] = nodes[group_ids, anchor_ids][is_split]
        n_nodes = _merge_balls_bottom_up(
            pivots, radii, nodes, roots, children, n_nodes + is_valid.sum()
        )
    return children[:n_nodes], leaf_ids


def _select_anchors(
    points: np.ndarray, offsets: np.ndarray, n_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's anchor points and radii (-1 if unused), and each point's anchor."""
    group_ids = offsets_to_parent_indices(offsets)
    starts = offsets[:-1]
    max_anchors = n_anchors.max()
    pivots = np.zeros((len(n_anchors), max_anchors, points.shape[1]))
    pivots[:, 0] = points[starts]
    cluster_ids = group_ids * max_anchors
    sq_dists = _squared_norms(points - pivots[group_ids, 0])
    for anchor in range(1, max_anchors):
        max_sq_dists = np.maximum.reduceat(sq_dists, starts)
        farthest = np.flatnonzero(sq_dists == np.repeat(max_sq_dists, np.diff(offsets)))
        pivot = pivots[:, anchor] = points[farthest[np.searchsorted(farthest, starts)]]
        # Triangle inequality: a point within half the distance from its current anchor to the new
        # one cannot be reassigned.
        thresholds = _squared_norms(pivots - pivot[:, None]) / 4
        thresholds[anchor >= n_anchors] = np.inf
        candidates = np.flatnonzero(sq_dists > thresholds.take(cluster_ids))
        new_sq_dists = _squared_norms(
            points.take(candidates, axis=0) - pivot.take(group_ids[candidates], axis=0)
        )
        is_nearer = new_sq_dists < sq_dists[candidates]
        moved = candidates[is_nearer]
        sq_dists[moved], cluster_ids[moved] = (
            new_sq_dists[is_nearer],
            group_ids[moved] * max_anchors + anchor,
        )
    radii = np.full(len(n_anchors) * max_anchors, -1.0)
    np.maximum.at(radii, cluster_ids, np.sqrt(sq_dists))
    return pivots, radii.reshape(-1, max_anchors), cluster_ids % max_anchors


def _merge_balls_bottom_up(
    centres: np.ndarray,
    radii: np.ndarray,
    nodes: np.ndarray,
    roots: np.ndarray,
    children: np.ndarray,
    n_nodes: int,
) -> int:
    """Merge each group's ``nodes`` pairwise up to its root, and return the updated node count."""
    sq_norms = _squared_norms(centres)
    dot_products = np.einsum("gai,gbi->gab", centres, centres)
    sq_dists = sq_norms[:, :, None] + sq_norms[:, None] - 2 * dot_products
    pair_radii = _enclosing_radius(
        np.sqrt(sq_dists.clip(0)), radii[:, :, None], radii[:, None]
    )
    is_unused = nodes < 0
    pair_radii[
        is_unused[:, :, None] | is_unused[:, None] | np.eye(nodes.shape[1], dtype=bool)
    ] = np.inf
    remaining = (~is_unused).sum(axis=1)
    while len(groups := np.flatnonzero(remaining > 1)):
        best_pairs = pair_radii[groups].reshape(len(groups), -1).argmin(axis=1)
        left, right = (
            (groups, index) for index in np.divmod(best_pairs, nodes.shape[1])
        )
        remaining[groups] -= 1
        is_non_root = remaining[groups] > 1
        parents = np.where(
            is_non_root, n_nodes + np.cumsum(is_non_root) - 1, roots[groups]
        )
        n_nodes += is_non_root.sum()
        children[parents] = np.column_stack([nodes[left], nodes[right]])

        radius = pair_radii[*left, right[1]]
        delta = centres[right] - centres[left]
        fraction = (radius - radii[left]) / np.sqrt(_squared_norms(delta)).clip(
            _ROUNDING_TOLERANCE
        )
        centres[left] += delta * fraction.clip(0, 1)[:, None]
        radii[left], nodes[left], nodes[right] = radius, parents, -1
        centre_dists = np.sqrt(_squared_norms(centres[groups] - centres[left][:, None]))
        updated_radii = _enclosing_radius(centre_dists, radius[:, None], radii[groups])
        updated_radii[(nodes[groups] < 0) | (nodes[groups] == parents[:, None])] = (
            np.inf
        )
        pair_radii[left] = pair_radii[groups, :, left[1]] = updated_radii
        pair_radii[right] = pair_radii[groups, :, right[1]] = np.inf
    return n_nodes


def _enclosing_radius(
    distance: np.ndarray, radius_a: np.ndarray, radius_b: np.ndarray
) -> np.ndarray:
    return np.maximum(
        (distance + radius_a + radius_b) / 2, np.maximum(radius_a, radius_b)
    )


def _levels(children: np.ndarray, n_trees: int) -> list[np.ndarray]:
    levels = [np.arange(n_trees)]
    while (next_level := children[levels[-1]].ravel()).max() >= 0:
        levels.append(next_level[next_level >= 0])
    return levels
