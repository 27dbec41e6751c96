"""Exact Jaccard similarity self-join of documents on their word shingles.

Candidates come from prefix filtering: two sets can only be similar if they share one of their rarest
shingles. Such sets form a candidate group, keyed by its most central set (`centre`). Each group is
partitioned into cells by size band, and each cell into tiles of bounded weight. Within a tile, bitmap
signatures give an upper bound on each overlap, and only the pairs that pass are intersected exactly.

Tables with one row per text or shingle grow with the corpus, so joining to them requires a shuffle. These
joins are salted to mitigate skew from heavily duplicated texts and frequent shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr
from pyspark.sql.pandas.types import from_arrow_schema

from dialhouse.llm.batches import rows_to_columns
from dialhouse.llm.documents import row_key, filter_by_row_keys
from dialhouse.llm.shingles import build_ranked_shingle_sets, text_digest
from dialhouse.operators.graph import connected_components
from dialhouse.operators.lookup import ROW_COUNT, lookup_join, salted_join
from dialhouse.sources.scratch import materialize

_CELL_KEYS = ["centre", "band"]
# A set's weight is max(size, _MIN_WEIGHT), which bounds both the set count and the byte size of a block.
_MIN_WEIGHT = 1024
_BITS_PER_SHINGLE = 4
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    n-grams of `shingle_words` words; a shorter document is a single shingle. Each tile compares two blocks
    of about `block_sets` sets each, which affects performance but not results.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    block_sets: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def blocks(self, weight_sql: str) -> str:
        """Build SQL for the number of blocks needed to hold the given weight."""
        return f"ceil(({weight_sql}) / {self.block_sets * _MIN_WEIGHT})"


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning row_key, doc_id, n_shingles, component_id and is_first for each row.

    `component_id` is the smallest doc_id in the connected component, and `is_first` marks that document.
    Identical texts are compared only once. A cell too large for one tile is first compared in a ring of
    tiles that each include its centre. Only sets outside the cell's largest component are then compared
    with all the others, so a large cluster of near-duplicates takes linear work with no loss of recall.

    Null, empty and blank texts have no shingles and match nothing, and long texts are not truncated. Rows
    with the same id and text get the same result. Rows with null ids can match but sort last, so a
    component_id is null only if all its ids are. Empty input returns no rows, and extra columns are ignored.
    """
    doc_digests, sets = _build_shingle_sets(docs, similarity)
    components = _find_components(sets, similarity).selectExpr(
        "node AS set_id", "component"
    )
    first_docs = doc_digests.groupBy("digest").agg(
        expr("min(struct(doc_id IS NULL, doc_id, row_key)) AS first")
    )
    texts = (
        sets.select("digest", "set_id", "size")
        .join(components, "set_id", "left")
        .join(first_docs, "digest")
    )
    texts = materialize(texts, "texts")
    canonical_docs = (
        texts.where("component IS NOT NULL")
        .groupBy("component")
        .agg(expr("min(first) AS leader"))
    )
    texts = lookup_join(
        texts, materialize(canonical_docs, "leaders"), "component", "left"
    )
    texts = materialize(
        texts.selectExpr("digest", "size", "coalesce(leader, first) AS first"), "texts"
    )
    return salted_join(doc_digests, texts, ["digest"]).selectExpr(
        "row_key",
        "doc_id",
        "size AS n_shingles",
        "IF(size = 0, doc_id, first.doc_id) AS component_id",
        "size = 0 OR row_key = first.row_key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each `group_near_duplicates` component, with all its columns.

    Documents with no words are kept. Rows with the same id and text are deduplicated to one.
    """
    duplicates = (
        group_near_duplicates(docs, similarity).groupBy("row_key", "is_first").count()
    )
    duplicates = materialize(
        duplicates.where("NOT is_first OR count > 1"), "near-duplicates"
    )
    unique_docs = filter_by_row_keys(docs, duplicates, "left_anti")
    repeated_keys = duplicates.where("is_first")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_row_keys(docs, repeated_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts (a, b, similarity) and each row's doc_id, set_id and n_shingles.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer
    `group_near_duplicates` if you only need components. Both functions handle edge cases the same way.
    """
    doc_digests, sets = _build_shingle_sets(docs, similarity)
    members = _assign_cells(sets, similarity).selectExpr(
        "*",
        "set_id AS component",
        "blocks AS open_blocks",
        "0 AS settled_blocks",
        "false AS settled",
    )
    edges = _compare(
        _build_exhaustive_tiles(members), sets, similarity, spanning=False
    ).distinct()
    membership = salted_join(
        doc_digests,
        sets.selectExpr("digest", "set_id", "size AS n_shingles"),
        ["digest"],
    )
    return materialize(edges, "links"), membership.select(
        "doc_id", "set_id", "n_shingles"
    )


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's doc_id and n_links, the number of other rows it matches, using `find_similar_pairs`."""
    edges, members = find_similar_pairs(docs, similarity)
    doc_counts = materialize(
        members.where("n_shingles > 0").groupBy("set_id").count(), "copies"
    )
    neighbours = lookup_join(
        edges.selectExpr("stack(2, a, b, b, a) AS (own, set_id)"), doc_counts, "set_id"
    )
    counts = neighbours.selectExpr("own AS set_id", "count").union(
        doc_counts.selectExpr("set_id", "count - 1")
    )
    totals = materialize(
        counts.groupBy("set_id").agg(expr("sum(count) AS n_links")), "link-counts"
    )
    return lookup_join(members, totals, "set_id", "left").selectExpr(
        "doc_id", "coalesce(n_links, 0) AS n_links"
    )


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    doc_digests = docs.select(
        row_key(), "doc_id", text_digest(), expr("octet_length(text) AS bytes")
    )
    doc_digests = materialize(doc_digests, "digests")
    text_bytes = doc_digests.selectExpr("coalesce(sum(bytes), 0)").first()[0]
    sets = build_ranked_shingle_sets(
        docs, text_bytes, similarity.shingle_words, similarity.fraction
    )
    return doc_digests, materialize(sets, "shingle-sets")


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    members = _assign_cells(sets, similarity)
    components = materialize(
        connected_components(_compare(_build_ring_tiles(members), sets, similarity)),
        "groups",
    )
    large_cell_members = members.where("blocks > 2")
    if large_cell_members.isEmpty():
        return components
    tiles = _build_exhaustive_tiles(
        _mark_settled(large_cell_members, components, similarity)
    )
    edges = materialize(_compare(tiles, sets, similarity).select("a", "b"), "links")
    if edges.isEmpty():
        return components
    return connected_components(edges.union(components.select("node", "component")))


def _assign_cells(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to cells that each span two adjacent size bands, and add each cell's count of `blocks`."""
    numerator, denominator = similarity.fraction.as_integer_ratio()
    # Positional filter: if this is the first shingle two sets share, the other's size is at most `reach`.
    max_size_sql = (
        f"(n_shared - rank) * {numerator + denominator} DIV {numerator} - size"
    )
    postings = sets.selectExpr(
        "set_id", "size", "n_shared", "posexplode(prefix) AS (rank, shingle)"
    )
    postings = postings.withColumn("reach", expr(max_size_sql))
    shingle_stats = postings.groupBy("shingle").agg(
        expr(f"count(*) AS {ROW_COUNT}"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
        expr("min(struct(size - n_shared, set_id)).set_id AS centre"),
    )
    shingle_stats = materialize(
        shingle_stats.where(f"{ROW_COUNT} > 1 AND least_size <= most_reach"), "holders"
    )
    # Bands are slightly wider than the maximum size ratio, so rounding can't put similar sets two bands apart.
    band_sql = f"floor(log({1.01 * denominator / numerator}D, size))"
    members = (
        salted_join(
            postings,
            shingle_stats.drop(ROW_COUNT),
            ["shingle"],
            keys_from=shingle_stats,
        )
        .where("reach >= least_size AND size <= most_reach")
        .select("centre", "set_id", "size")
        .distinct()
        .selectExpr(
            "centre",
            "set_id",
            f"greatest(size, {_MIN_WEIGHT}) AS weight",
            f"stack(2, {band_sql}, true, {band_sql} - 1, false) AS (band, native)",
        )
    )
    members = materialize(members, "cell-members")
    cells = members.groupBy(*_CELL_KEYS).agg(
        expr("count(*) > 1 AND any(native) AS needed"),
        expr(f"{similarity.blocks('sum(weight)')} AS blocks"),
    )
    return lookup_join(
        members, materialize(cells.where("needed").drop("needed"), "cells"), _CELL_KEYS
    )


def _block(num_blocks_col: str) -> str:
    return f"pmod(xxhash64(centre, band, set_id), {num_blocks_col})"


def _build_ring_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per small cell. In larger cells, each tile holds two adjacent blocks and the centre set."""
    tiles_sql = f"""
        CASE WHEN blocks <= 2 THEN array(0L)
             WHEN set_id = centre THEN sequence(0L, blocks - 1)
             ELSE array({_block("blocks")}, ({_block("blocks")} + 1) % blocks) END"""
    return members.selectExpr(
        *_CELL_KEYS, "set_id", "set_id AS component", f"{tiles_sql} AS tiles"
    )


def _mark_settled(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-component cells, marking those in the largest component as `settled`."""
    labelled = members.join(
        components.selectExpr("node AS set_id", "component"), "set_id", "left"
    )
    labelled = labelled.selectExpr(
        *_CELL_KEYS, "set_id", "weight", "coalesce(component, set_id) AS component"
    )
    labelled = materialize(labelled, "crowded-cells")
    component_weights = labelled.groupBy(*_CELL_KEYS, "component").agg(
        expr("sum(weight) AS weight")
    )
    cells = component_weights.groupBy(*_CELL_KEYS).agg(
        expr("max(struct(weight, component)).component AS largest"),
        expr(f"{similarity.blocks('max(weight)')} AS settled_blocks"),
        expr(f"{similarity.blocks('sum(weight) - max(weight)')} AS open_blocks"),
    )
    cells = materialize(cells.where("open_blocks > 0"), "open-cells")
    return lookup_join(labelled, cells, _CELL_KEYS).withColumn(
        "settled", expr("component = largest")
    )


def _build_exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per pair of blocks in a cell, skipping pairs where both blocks are `settled`."""
    block_sql = f"IF(settled, open_blocks + {_block('settled_blocks')}, {_block('open_blocks')})"
    other_blocks_sql = "sequence(0L, open_blocks - 1 + IF(settled, 0, settled_blocks))"
    tiles_sql = f"transform({other_blocks_sql}, other -> shiftleft(least(block, other), 32) + greatest(block, other))"
    with_block = members.withColumn("block", expr(block_sql))
    return with_block.selectExpr(
        *_CELL_KEYS, "set_id", "component", f"{tiles_sql} AS tiles"
    )


def _compare(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool = True,
) -> DataFrame:
    """Compare the sets within each tile and return the similar pairs as edges."""
    threshold = similarity.fraction

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            rows_to_columns(
                _find_tile_edges(tile.sort_by("set_id"), threshold, spanning),
                _EDGE_SCHEMA,
            ),
            _EDGE_SCHEMA,
        )

    shared_shingles = sets.where("shared IS NOT NULL").select(
        "set_id", "size", "shared"
    )
    tiles = (
        members.join(shared_shingles, "set_id")
        .withColumn("tile", explode("tiles"))
        .drop("tiles")
    )
    return tiles.groupBy(*_CELL_KEYS, "tile").applyInArrow(
        compare_tile, from_arrow_schema(_EDGE_SCHEMA)
    )


def _find_tile_edges(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield edges between a tile's components. If `spanning`, merge on each edge to yield a spanning forest."""
    set_ids, sizes, components = (
        tile[name].to_numpy() for name in ("set_id", "size", "component")
    )
    sets = [np.frombuffer(shared, np.uint64) for shared in tile["shared"].to_pylist()]
    shared_counts = np.array(list(map(len, sets)))
    signatures = _compute_bitmap_signatures(sets)
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        min_distance = np.bitwise_count(signatures[candidates] ^ signatures[i]).sum(
            axis=1, dtype=np.int64
        )
        min_distance = np.maximum(
            min_distance, np.abs(shared_counts[candidates] - shared_counts[i])
        )
        max_overlap = (shared_counts[candidates] + shared_counts[i] - min_distance) // 2
        candidates = candidates[
            max_overlap * denominator >= numerator * (sizes[candidates] + sizes[i])
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            nearest = sets[j].take(np.searchsorted(sets[j], sets[i]), mode="clip")
            overlap = np.count_nonzero(nearest == sets[i])
            if overlap * denominator >= numerator * (sizes[i] + sizes[j]):
                yield set_ids[i], set_ids[j], overlap / (sizes[i] + sizes[j] - overlap)
                if spanning:
                    components = np.where(
                        components == components[j], components[i], components
                    )
                    candidates = candidates[components[candidates] != components[i]]


def _compute_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build XOR bitmaps whose Hamming distance is a lower bound on the size of the sets' symmetric difference."""
    num_bits = 64 * (_BITS_PER_SHINGLE * max(map(len, sets)) // 64 + 1)
    bucket_counts = (
        np.bincount((shingles % num_bits).astype(np.int64), minlength=num_bits)
        for shingles in sets
    )
    return np.array(
        [np.packbits(counts & 1).view(np.uint64) for counts in bucket_counts]
    )
