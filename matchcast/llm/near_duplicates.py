"""Near-duplicate grouping: SuperMinHash, LSH banding, exact verification and union-find.

Exact duplicates are removed first. The text with the smallest node id in each band bucket is its
leader, and all texts that share a bucket with a leader form a candidate group, or *star*. Every
candidate pair therefore belongs to some star, and pairs are never materialized. A task verifies one
star on full shingle sets and returns only the edges needed to connect it.

A star too large for one task is verified in blocks. If it still has several components, an exact
count prunes the texts with too many unshared shingles to match any other component. Remaining texts
outside the largest component are compared with every block, one block pair (*tile*) at a time, so
no candidate is missed.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm import arrays, superminhash
from matchcast.llm.components import connected_components
from matchcast.llm.frames import join_to_documents, doc_id, materialize, text
from matchcast.llm.tasks import make_text_udf
from matchcast.llm.texts import (
    WHITE_SPACE,
    Texts,
    Words,
    deduplicate_lists,
    shingles,
    make_word_translation_table,
)
from matchcast.operators.joins import join_lookup
from matchcast.sources.shipping import ship_package

_WORDS = make_word_translation_table(WHITE_SPACE)


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for the similarity threshold, candidate generation and task sizing.

    Enough bands of ``band_rows`` rows are used to keep the false negative probability below
    ``miss`` for a pair exactly at ``similarity``. A block holds about ``block_shingles`` shingles,
    and each text counts as at least a thousandth of a block.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss: float = 1e-7
    seed: int = 0
    block_shingles: int = 1_000_000

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text as 64-bit hashes, with their list offsets."""
        words = Words.of(Texts.of(column), _WORDS)
        return deduplicate_lists(
            *shingles(words.hashes(), words.offsets, self.shingle_words)
        )

    def reached_by(self, overlap, total):
        """Check whether ``overlap / total`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return overlap * threshold.denominator >= total * threshold.numerator


def group_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` and the text digest for every row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its
    distinct shingles, or by its whole word sequence if shorter than one shingle. Two texts match if
    their Jaccard similarity is at or above the threshold. ``component_id`` is the smallest id in
    the connected component, and the document with that id is ``kept``.

    Null, empty and blank texts never match. Null ids sort last, and duplicate rows get identical
    results. Long texts are not truncated. Other columns are ignored, and empty input produces
    empty output.
    """
    signatures = materialize(_compute_signatures(docs, matching), "signatures")
    texts = (
        signatures.filter("n_shingles > 0")
        .groupBy("text_key", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    texts = materialize(texts, "distinct-texts")
    forest = _build_duplicate_forest(docs, texts, matching)
    text_roots = _with_roots(texts.select("node", "text_key", "first_id"), forest)
    component_ids = text_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    text_components = join_lookup(text_roots, component_ids, ["root"], "inner").select(
        "text_key", "component_id"
    )
    return join_lookup(signatures, text_components, ["text_key"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "doc_id <=> coalesce(component_id, doc_id) AS kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Duplicate rows are kept once."""

    def dedup_key(text_key: Column) -> Column:
        return F.concat_ws(":", F.hex(text_key), doc_id()).alias("identity")

    groups = group_near_duplicates(docs, matching)
    retained_keys = (
        groups.filter("kept").select(dedup_key(F.col("text_key"))).distinct()
    )
    keyed_rows = docs.select(dedup_key(_text_key()), F.struct("*").alias("row"))
    dedup_window = Window.partitionBy("identity").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = keyed_rows.withColumn(
        "copy", F.row_number().over(dedup_window)
    ).filter("copy = 1")
    # Each task deduplicates locally before the window's shuffle, which the join then reuses.
    return deduplicated.join(
        retained_keys.hint("shuffle_hash"), "identity", "left_semi"
    ).select("row.*")


def _text_key() -> Column:
    return F.unhex(F.sha2(text(), 256).substr(1, 32)).alias("text_key")


def _compute_signatures(docs: DataFrame, matching: MatchingConfig) -> DataFrame:
    band_rows = matching.band_rows
    n_bands = superminhash.required_band_count(
        matching.similarity, band_rows, matching.miss
    )

    def compute_band_keys(column: pa.Array) -> list:
        shingle_hashes, offsets = matching.shingle_sets(column)
        signatures = superminhash.signatures(
            shingle_hashes, offsets, n_bands * band_rows, matching.seed
        )
        keys = superminhash.band_keys(signatures, band_rows).ravel()
        return [
            np.diff(offsets),
            arrays.to_list_array(keys, np.arange(len(offsets)) * n_bands),
        ]

    signature_udf = make_text_udf(
        docs.sparkSession, compute_band_keys, "n_shingles long, bands array<long>"
    )
    with_signatures = docs.select(
        doc_id(), _text_key(), signature_udf(text()).alias("signature")
    )
    return with_signatures.select("doc_id", "text_key", "signature.*")


def _build_duplicate_forest(
    docs: DataFrame, texts: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Build the ``node, root`` forest of all verified matches."""
    stars = _build_candidate_stars(texts, matching)
    candidate_keys = texts.join(stars, "node", "left_semi").select("text_key", "node")
    candidate_texts = join_to_documents(
        docs.select(_text_key(), text()), candidate_keys, "text_key", "inner"
    )
    candidate_texts = materialize(
        candidate_texts.select("node", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )

    assigned_block = F.array(F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    all_blocks = F.expr("sequence(0L, n_blocks - 1)")
    block = F.explode(
        F.when(F.expr("node = leader"), all_blocks).otherwise(assigned_block)
    )
    blocks = stars.select(
        "leader", block.alias("tile"), "node", F.col("node").alias("root")
    )
    forest = connected_components(_verify(blocks, candidate_texts, matching))

    large_stars = stars.filter("n_blocks > 1")
    if large_stars.count() == 0:
        return forest
    disconnected = _filter_multi_component_stars(_with_roots(large_stars, forest))
    tiles = _build_block_pairs(
        _prune_candidates(
            materialize(disconnected, "divided-stars"), candidate_texts, matching
        )
    )
    new_edges = _verify(tiles, candidate_texts, matching)
    return (
        connected_components(forest.union(new_edges)) if new_edges.count() else forest
    )


def _build_candidate_stars(texts: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return ``leader, node, load, n_blocks`` for each star member, including the leader."""
    load = F.greatest(
        F.col("n_shingles") / matching.block_shingles, F.lit(0.001)
    ).alias("load")
    entries = texts.select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    members = join_lookup(entries, buckets.filter("n > 1"), ["bucket"], "inner").select(
        "leader", "node"
    )
    members = materialize(
        members.distinct().join(texts.select("node", load), "node"), "star-members"
    )
    block_counts = members.groupBy("leader").agg(
        _n_blocks(F.lit(True)).alias("n_blocks")
    )
    return materialize(join_lookup(members, block_counts, ["leader"], "inner"), "stars")


def _n_blocks(counts: Column) -> Column:
    """Count the blocks needed for members where ``counts`` is true, at most one per member."""
    return F.least(
        F.ceil(F.sum(F.when(counts, F.col("load")).otherwise(0))), F.count_if(counts)
    )


def _with_roots(rows: DataFrame, forest: DataFrame) -> DataFrame:
    return rows.join(forest, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _filter_multi_component_stars(members: DataFrame) -> DataFrame:
    star_flags = members.groupBy("leader").agg(
        F.expr("min(root) < max(root) AS divided")
    )
    return join_lookup(members, star_flags.filter("divided"), ["leader"], "left_semi")


def _prune_candidates(
    members: DataFrame, fetched: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Keep texts that share enough shingles with other components to reach the threshold.

    A pair's union also includes the other text's unshared shingles, so the star's minimum unshared
    count tightens the bound. This eliminates very large stars of pages that share only a template.
    """

    def list_shingles(column: pa.Array) -> list:
        shingle_hashes, offsets = matching.shingle_sets(column)
        return [arrays.to_list_array(shingle_hashes.view(np.int64), offsets)]

    shingles_udf = make_text_udf(
        members.sparkSession, list_shingles, "shingles array<long>"
    )
    node_shingles = (
        join_to_documents(
            fetched, members.select("node", "root").distinct(), "node", "inner"
        )
        .select("node", "root", shingles_udf("text")["shingles"].alias("shingles"))
        .selectExpr("node", "root", "explode_outer(shingles) AS shingle")
    )
    node_shingles = materialize(node_shingles, "held-shingles")
    shared_flags = node_shingles.groupBy("shingle").agg(
        F.expr("min(root) < max(root) AS shared")
    )
    count_exprs = F.count_if("shared").alias("n_shared"), F.count_if(
        ~F.col("shared")
    ).alias("n_own")
    shingle_counts = (
        join_lookup(node_shingles, shared_flags, ["shingle"], "inner")
        .groupBy("node")
        .agg(*count_exprs)
    )
    shingle_counts = materialize(
        members.join(shingle_counts, "node"), "counted-members"
    )
    n_shared = F.col("n_shared")
    n_unshared = F.col("n_own")
    candidates = shingle_counts.filter(
        matching.reached_by(n_shared, n_shared + n_unshared)
    )
    min_unshared = candidates.groupBy("leader").agg(F.min("n_own").alias("least_own"))
    can_match = matching.reached_by(
        n_shared, n_shared + n_unshared + F.col("least_own")
    )
    eligible = join_lookup(candidates, min_unshared, ["leader"], "inner").filter(
        can_match
    )
    return materialize(eligible.select(members.columns), "linkable-members")


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Pair up the blocks of each star, skipping pairs entirely within its largest component."""
    component_sizes = members.groupBy("leader", "root").count()
    largest = component_sizes.groupBy("leader").agg(
        F.expr("max(struct(count, root)).root AS main")
    )
    flagged = join_lookup(members, largest, ["leader"], "inner").selectExpr(
        "*", "root != main AS stray"
    )
    block_counts = flagged.groupBy("leader").agg(
        _n_blocks(F.col("stray")).alias("n_stray"),
        _n_blocks(~F.col("stray")).alias("n_main"),
    )
    block_expr = "if(stray, pmod(xxhash64(node), n_stray), n_stray + pmod(xxhash64(node), n_main))"
    partner_expr = "explode(sequence(0L, n_stray + if(stray, n_main, 0) - 1))"
    tile_expr = "least(block, partner) * (n_stray + n_main) + greatest(block, partner)"
    return (
        join_lookup(
            flagged,
            materialize(block_counts.filter("n_stray > 0"), "tile-counts"),
            ["leader"],
            "inner",
        )
        .selectExpr("*", f"{block_expr} AS block", f"{partner_expr} AS partner")
        .selectExpr("leader", f"{tile_expr} AS tile", "node", "root")
    )


def _verify(
    tiles: DataFrame, fetched: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return edges that connect the matching texts within each ``leader, tile`` group."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        new_roots = _find_min_reachable_roots(
            *matching.shingle_sets(tile["text"]), roots, matching
        )
        changed_roots, first_indexes = np.unique(
            roots[new_roots != roots], return_index=True
        )
        return pa.table(
            {
                "node": changed_roots,
                "root": new_roots[new_roots != roots][first_indexes],
            }
        )

    ship_package(tiles.sparkSession)
    texts_by_tile = join_to_documents(fetched, tiles, "node", "inner").groupBy(
        "leader", "tile"
    )
    return materialize(
        texts_by_tile.applyInArrow(verify_tile, "node long, root long"), "links"
    )


def _find_min_reachable_roots(
    shingle_hashes: np.ndarray,
    offsets: np.ndarray,
    roots: np.ndarray,
    matching: MatchingConfig,
) -> np.ndarray:
    """Return the smallest root reachable from each set via verified matches or shared roots.

    The traversal expands one component at a time and compares each member only with unvisited
    sets, so a group of near duplicates takes one comparison per member.
    """
    sizes = np.diff(offsets)
    vocabulary, shingle_ids, doc_freqs = np.unique(
        shingle_hashes, return_inverse=True, return_counts=True
    )
    can_match = matching.reached_by(
        arrays.list_sums(doc_freqs[shingle_ids] > 1, offsets), sizes
    )
    unvisited = np.flatnonzero(can_match)[np.argsort(roots[can_match])]
    new_roots = roots.copy()
    member_mask = np.zeros(len(vocabulary), bool)
    while len(unvisited):
        root, frontier = roots[unvisited[0]], []
        matched = roots[unvisited] == root
        while len(unvisited):
            if matched.any():
                matched = np.isin(roots[unvisited], roots[unvisited[matched]])
                new_roots[np.isin(roots, roots[unvisited[matched]])] = root
                frontier.extend(unvisited[matched])
                unvisited = unvisited[~matched]
                unvisited_shingles = shingle_ids[
                    arrays.ranges(offsets[unvisited], sizes[unvisited])
                ]
                unvisited_offsets = arrays.lengths_to_offsets(sizes[unvisited])
            if not frontier:
                break
            member = frontier.pop()
            member_shingles = shingle_ids[offsets[member] : offsets[member + 1]]
            member_mask[member_shingles] = True
            overlap = arrays.list_sums(
                member_mask[unvisited_shingles], unvisited_offsets
            )
            member_mask[member_shingles] = False
            matched = matching.reached_by(
                overlap, sizes[member] + sizes[unvisited] - overlap
            )
    return new_roots
