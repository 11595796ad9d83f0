"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Deduplicate identical texts.
2. Use PartEnum to give each set a few signatures, such that similar sets always share one.
3. Compare sets that share a signature exactly, in tiles of bounded size. Each tile returns a
   spanning forest instead of all matching pairs.
4. The first pass assigns each set to one or two tiles, which connects a duplicate cluster of any
   size at linear cost. A second pass covers every unconnected pair that shares a signature.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.llm.arrays import sizes_to_group_ids
from holdall.llm.corpus import doc_key, filter_by_key, spool, text_bytes
from holdall.llm.partenum import PartEnum
from holdall.llm.shingle_index import index_shingles
from holdall.operators.graphs import connected_components
from holdall.operators.keyed import skew_safe_join
from holdall.sources.folders import frees_scratch

# Texts with more copies than this are deduplicated before the shuffle, and the rest after it.
_HOT_KEY_MIN_COPIES = 100
_ROW_BYTES = 100
# Sets with more shingles than this use proportionally more of a tile's capacity.
_SHINGLES_PER_SET = 1000
_MATRIX_CELLS = 4 << 20


def near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    A document's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased; a
    shorter document has one shingle of all its words. Two documents are linked if their Jaccard
    similarity is at least `scheme.percent`. `component_id` is the minimum `doc_id` in the
    connected component.

    A null or blank text has no shingles and is never linked. Rows are linked by text, even if
    their ids are null or duplicated; a component with only null ids has a null id. Other columns
    are ignored. `options` are passed to `link_documents`.
    """
    linked = link_documents(docs, **options)
    return linked.select(
        "doc.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum `doc_id` in each group, with all its columns.

    A null id is kept only if its group has no other id. Rows with the same id and text count as
    one document and are deduplicated to one row. Each document without words is its own group.
    """
    linked = link_documents(docs, **options).groupBy("doc", "first").count()
    duplicates = spool(linked.filter("doc != first OR count > 1"), "surplus_documents")
    unique_docs = filter_by_key(docs, duplicates, "left_anti")
    repeated_keys = duplicates.filter("doc = first")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = filter_by_key(docs, repeated_keys, "left_semi")
    rows = repeated_docs.select(doc_key(), F.struct("*").alias("row"))
    deduplicated = rows.groupBy("doc").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


@frees_scratch
def link_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PartEnum = PartEnum(),
    block_bytes: int = 4 << 20,
    tile_sets: int = 250,
) -> DataFrame:
    """Return each row's `doc` key, `n_shingles`, and the key of its group's `first` document.

    A task computes signatures for about `block_bytes` of text at a time, and compares about
    `tile_sets` sets with as many others (fewer for large sets). Neither setting affects the result.
    """
    text_key = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key")
    members = spool(
        docs.select(doc_key(), text_key, text_bytes().alias("bytes")), "members"
    )
    text_stats = members.groupBy("text_key").agg(
        F.count("*").alias("n"), F.max("bytes").alias("bytes")
    )
    n_bytes = text_stats.agg(F.sum(F.col("bytes") + _ROW_BYTES)).first()[0] or 1
    hot_keys = spool(
        text_stats.filter(F.col("n") > _HOT_KEY_MIN_COPIES).select("text_key"),
        "crowded_texts",
    )
    texts = docs.select(text_key, "text")
    pre_deduplicated = texts.join(hot_keys, "text_key", "left_anti").unionByName(
        texts.join(hot_keys, "text_key", "left_semi").distinct()
    )
    indexed = index_shingles(
        pre_deduplicated, math.ceil(n_bytes / block_bytes), shingle_words, scheme
    )
    sets = spool(indexed, "shingle_sets")

    components = _ComponentFinder(sets, scheme.percent, tile_sets).components()
    nodes = _relabel_components(
        sets.select("text_key", "n_shingles", "node"), "node", components
    )
    labelled_docs = spool(
        skew_safe_join(members, nodes, "text_key", "inner"), "placed_documents"
    )
    nulls_last = F.struct(F.col("doc.doc_id").isNull(), "doc")
    canonical_docs = labelled_docs.groupBy("component").agg(
        F.min_by("doc", nulls_last).alias("first")
    )
    canonical_key = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("doc")
    )
    return skew_safe_join(labelled_docs, canonical_docs, "component").select(
        "doc", "n_shingles", canonical_key.alias("first")
    )


class _ComponentFinder:
    """Finds the connected components among sets that share signatures."""

    def __init__(self, sets: DataFrame, percent: int, tile_sets: int):
        self._sets = sets.filter(F.size("signatures") > 0)
        self._postings = self._sets.select(
            "node", F.explode("signatures").alias("signature")
        )
        tile_fraction = (
            F.greatest(F.col("n_shingles") / _SHINGLES_PER_SET, F.lit(1)) / tile_sets
        )
        self._weights = self._sets.select(
            "node", F.least(tile_fraction, F.lit(1)).alias("weight")
        )
        self._percent = percent

    def components(self) -> DataFrame:
        """Return the `component` of each `node` that has signatures."""
        initial_tiles = spool(self._home_tiles(), "home_tiles")
        edges = self._verified(
            initial_tiles.select("node", F.explode("tiles").alias("tile"))
        )
        initial_components = spool(
            _relabel_components(initial_tiles, "node", _find_components(edges)),
            "rough_components",
        )

        new_edges = self._verified(self._remaining_tiles(initial_components))
        for endpoint in ("node", "neighbour"):
            labels = initial_components.select(
                F.col("node").alias(endpoint), "component"
            )
            new_edges = (
                new_edges.join(labels, endpoint)
                .withColumn(endpoint, F.col("component"))
                .drop("component")
            )
        merged = _find_components(
            new_edges.filter(F.col("node") != F.col("neighbour")).distinct()
        )
        return _relabel_components(initial_components, "component", merged).select(
            "node", "component"
        )

    def _home_tiles(self) -> DataFrame:
        """Assign first-pass `tiles`, grouping each `node` by the minimum node sharing a signature.

        A group too large for one tile is hash-partitioned with two salts, so its tiles overlap.
        """
        min_nodes = self._postings.groupBy("signature").agg(
            F.min("node").alias("group")
        )
        node_groups = (
            skew_safe_join(self._postings, min_nodes, "signature")
            .groupBy("node")
            .min("group")
        )
        node_groups = node_groups.toDF("node", "group").join(self._weights, "node")
        tile_counts = node_groups.groupBy("group").agg(
            _tile_count(F.col("weight")).alias("n_tiles")
        )
        tiles = [
            _tile_key(_hash_block_id(salt, F.col("n_tiles")), F.lit(0))
            for salt in range(2)
        ]
        joined = skew_safe_join(node_groups, tile_counts, "group")
        return joined.select("node", F.array_distinct(F.array(*tiles)).alias("tiles"))

    def _remaining_tiles(self, initial_components: DataFrame) -> DataFrame:
        """Build tiles covering every pair of nodes that share a signature but not a component.

        A signature is skipped if its nodes are all in one component or have all been compared. The
        others are grouped by their minimum component. Each group is split into blocks, with those
        of its largest component by weight last. Each of the other blocks is paired with itself and
        with all later blocks.
        """
        postings = self._postings.join(initial_components, "node").withColumn(
            "home", F.col("tiles")[0]
        )
        is_unresolved = _has_multiple_values("component") & (
            _has_multiple_values("home.group") | _has_multiple_values("home.row")
        )
        unresolved_signatures = (
            postings.groupBy("signature")
            .agg(F.min("component").alias("group"), is_unresolved.alias("open"))
            .filter("open")
        )
        members = skew_safe_join(
            postings, unresolved_signatures, "signature", "inner"
        ).select("group", "node", "component")
        members = spool(members.distinct().join(self._weights, "node"), "open_pools")

        weights = members.groupBy("group", "component").agg(
            F.sum("weight").alias("weight")
        )
        group_stats = weights.groupBy("group").agg(
            F.max(F.struct("weight", "component")).alias("main"),
            F.sum("weight").alias("total"),
        )
        fits_one_tile = F.col("total") <= 2
        n_other_blocks = F.when(fits_one_tile, 1).otherwise(
            F.ceil(F.col("total") - F.col("main.weight"))
        )
        n_main_blocks = F.when(fits_one_tile, 0).otherwise(F.ceil("main.weight"))
        in_main = ~fits_one_tile & (F.col("component") == F.col("main.component"))
        block = F.when(
            in_main, n_other_blocks + _hash_block_id(0, n_main_blocks)
        ).otherwise(_hash_block_id(0, n_other_blocks))
        paired_blocks = F.sequence(
            F.lit(0), n_other_blocks + F.when(in_main, 0).otherwise(n_main_blocks) - 1
        )
        assignments = skew_safe_join(
            members, spool(group_stats, "pool_shapes"), "group"
        ).select(
            "group",
            "node",
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        tile = _tile_key(F.least("block", "partner"), F.greatest("block", "partner"))
        return assignments.select("node", tile.alias("tile"))

    def _verified(self, tiles: DataFrame) -> DataFrame:
        tile_shingles = tiles.join(self._sets.select("node", "shingles"), "node")
        percent = self._percent
        return (
            tile_shingles.select("tile.*", "node", "shingles")
            .groupBy("group", "row", "column")
            .applyInArrow(
                lambda tile: _find_spanning_edges(tile, percent),
                "node long, neighbour long",
            )
        )


def _tile_count(weight: Column) -> Column:
    """Return the number of tiles needed for the total `weight`.

    Decimal sums are order-independent, so a retried task assigns the same tiles.
    """
    return F.ceil(F.sum(weight.cast("decimal(20, 8)"))).cast("long")


def _hash_block_id(salt: int, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), n_blocks)


def _tile_key(row: Column, column: Column) -> Column:
    return F.struct("group", row.alias("row"), column.alias("column"))


def _has_multiple_values(name: str) -> Column:
    return F.min(name) != F.max(name)


def _find_components(edges: DataFrame) -> DataFrame:
    symmetric_edges = F.array(
        F.struct("node", "neighbour"),
        F.struct(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")),
    )
    edges = spool(edges.select(F.inline(symmetric_edges)), "links")
    return (
        edges.toDF("node", "component")
        if edges.isEmpty()
        else connected_components(edges)
    )


def _relabel_components(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Set `component` to the component of the node in `node_col`, defaulting to the node itself."""
    joined = skew_safe_join(
        df, components.select("node", "component").toDF(node_col, "found"), node_col
    )
    return joined.withColumn("component", F.coalesce("found", node_col)).drop("found")


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Compare all sets in a tile and link each to the minimum node of its connected component."""
    tile = tile.sort_by("node")
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    intersections = _intersection_sizes(np.concatenate(sets), sizes)
    adjacency = 100 * intersections >= percent * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, True)
    roots = np.arange(len(sets))
    while (
        (min_roots := np.where(adjacency, roots, len(sets)).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    nodes = tile["node"].to_numpy()
    is_non_root = nodes != nodes[roots]
    return pa.table(
        {"node": nodes[is_non_root], "neighbour": nodes[roots][is_non_root]}
    )


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only elements that occur in more than one set are counted.
    """
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = sizes_to_group_ids(sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sizes), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
