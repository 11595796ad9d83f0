"""Graph algorithms implemented as iterative joins.

Each runs to convergence with no iteration limit. Pointer jumping lets a chain of n nodes converge
in about log n iterations. Every iteration is materialized to shared scratch storage, which is
cleaned up at the end. Partial aggregation limits skew from high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.operators.keyed import skew_safe_join
from holdall.sources.folders import frees_scratch, materialize


@frees_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in `links` with the smallest node id in its `component`.

    `links` holds (node, neighbour) in both directions. Each iteration hooks a node and its parent
    to the minimum grandparent among the node's neighbours (FastSV; Zhang, Azad and Hu, 2020).
    """
    initial_parent = F.least("node", F.min("neighbour")).alias("parent")
    forest = materialize(links.groupBy("node").agg(initial_parent), "components")
    while True:
        parent_lookup = forest.select(
            F.col("node").alias("parent"), F.col("parent").alias("offer")
        )
        grandparents = forest.select("node", "parent").join(parent_lookup, "parent")
        neighbour_candidates = (
            links.join(
                grandparents.select(F.col("node").alias("neighbour"), "offer"),
                "neighbour",
            )
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
            .join(forest, "node")
            .filter(F.col("offer") < F.col("parent"))
            .select(F.explode(F.array("node", "parent")).alias("node"), "offer")
        )
        updated = (
            grandparents.unionByName(neighbour_candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("offer").alias("parent"),
                (F.min("offer") < F.min("parent")).alias("moved"),
            )
        )
        forest = materialize(updated, "components")
        if forest.filter("moved").isEmpty():
            return forest.select("node", F.col("parent").alias("component"))


@frees_scratch
def heaviest_paths(edges: DataFrame) -> DataFrame:
    """Return the maximum `total` weight of a path ending at each `node` with an incoming edge.

    `edges` holds (source, node, weight) and must form a DAG. The empty path counts, so totals are
    at least 0. In addition to its edges, each node keeps one shortcut to an ancestor on its best
    path, which is extended on every iteration.
    """
    edges = edges.select(
        "source", "node", "weight", F.lit(1).cast("long").alias("hops")
    )

    def select_best_paths(candidates: DataFrame) -> DataFrame:
        best = F.max(F.struct("offer", "hops", "source", "weight")).alias("best")
        best_per_node = candidates.groupBy("node").agg(
            best, F.max("total").alias("known")
        )
        total = F.greatest("best.offer", "known")
        has_improved = total > F.col("known")
        return materialize(
            best_per_node.select(
                "node", "best.*", total.alias("total"), has_improved.alias("grew")
            ),
            "paths",
        )

    paths = select_best_paths(
        edges.withColumns({"offer": F.col("weight"), "total": F.lit(0)})
    )
    while not paths.filter("grew").isEmpty():
        source_paths = paths.select(
            F.col("node").alias("source"),
            F.struct("source", "weight", "hops", "total").alias("behind"),
        )
        edges_with_shortcuts = edges.unionByName(
            paths.drop("offer", "grew"), allowMissingColumns=True
        )
        paths = select_best_paths(
            edges_with_shortcuts.join(source_paths, "source", "left").select(
                "node",
                "total",
                (F.col("weight") + F.zeroifnull("behind.total")).alias("offer"),
                F.coalesce("behind.source", "source").alias("source"),
                (F.col("weight") + F.zeroifnull("behind.weight")).alias("weight"),
                (F.col("hops") + F.zeroifnull("behind.hops")).alias("hops"),
            )
        )
    return paths.select("node", "total")


@frees_scratch
def with_depth(forest: DataFrame) -> DataFrame:
    """Add `depth`, the number of `parent` hops from each `node` to its root. Roots have no row."""
    depths = forest.withColumns({"ancestor": F.col("parent"), "depth": F.lit(1)})
    depths = materialize(depths, "depths")
    while not depths.filter(F.col("ancestor").isNotNull()).isEmpty():
        ancestor_lookup = depths.select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth").alias("above"),
        )
        updated = skew_safe_join(depths, ancestor_lookup, "ancestor").withColumns(
            {
                "ancestor": F.col("above.ancestor"),
                "depth": F.col("depth") + F.zeroifnull("above.depth"),
            }
        )
        depths = materialize(updated.drop("above"), "depths")
    return depths.drop("ancestor")
