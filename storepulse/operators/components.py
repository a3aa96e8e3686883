"""Connected components of nodes linked, directly or transitively, by shared values."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.skew import lookup_join
from storepulse.session import staged, staging, written


def linked_groups(node_links: DataFrame) -> DataFrame:
    """Group ``node`` values connected, directly or transitively, by a shared ``link``.

    Returns ``node``, ``group_id`` (the group's smallest node) and ``group_size`` for every node
    that shares a link. Nodes with the same link form a star around the smallest one instead of
    being connected pairwise, so even a heavily skewed link adds only one edge per node.
    """
    hubs = (
        node_links.groupBy("link")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter(F.col("hub") != F.col("last"))
        .drop("last")
    )
    with staged(hubs) as shared_links:
        hub_edges = lookup_join(node_links, shared_links, ["link"]).filter(
            "node <> hub"
        )
        labels = label_connected_components(
            hub_edges.select("hub", "node").toDF("a", "b")
        )
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, groups, ["label"]).drop("label")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in the edge list ``(a, b)``.

    Each iteration labels every node with the highest-ranked of itself and its neighbours, then
    merges nodes with the same label, until no edges remain. Nodes rank first by degree, so a hub
    and its neighbours merge in one iteration, and then by a per-iteration hash, so long chains
    shrink by a constant factor. The latter is randomised contraction (Boegeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020).
    """
    with staging() as stage:
        edges, label_stack = stage(edges.distinct()), []
        for iteration in count():
            label_stack.append(stage(_choose_labels(edges, iteration)))
            edges = stage(_contract_edges(edges, label_stack[-1]))
            if edges.isEmpty():
                break

        # Propagate the final labels from the most contracted graph back to the original nodes.
        labels = label_stack.pop()
        while label_stack:
            joined = lookup_join(
                label_stack.pop(), labels.toDF("label", "final"), ["label"], "left"
            )
            labels = joined.select("node", F.coalesce("final", "label").alias("label"))
            if label_stack:
                labels = stage(labels)
        return written(labels, "components")


def _choose_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def build_rank_key(node_col: str, degree: Column) -> Column:
        tiebreaker = F.xxhash64(F.lit(iteration), node_col)
        return F.struct(
            degree.alias("degree"),
            tiebreaker.alias("lot"),
            F.col(node_col).alias("node"),
        )

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    degrees = symmetric_edges.groupBy("b").agg(F.count("*").alias("degree"))
    top_ranked = F.greatest(
        F.max(build_rank_key("b", F.col("degree"))), build_rank_key("a", F.count("*"))
    )
    return (
        lookup_join(symmetric_edges, degrees, ["b"])
        .groupBy("a")
        .agg(top_ranked["node"].alias("label"))
        .withColumnRenamed("a", "node")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for node_col in "ab":
        edges = lookup_join(edges, labels.toDF(node_col, f"new_{node_col}"), [node_col])
    label_cols = ["new_a", "new_b"]
    remaining_edges = edges.filter(F.col("new_a") != F.col("new_b"))
    return remaining_edges.select(
        F.least(*label_cols).alias("a"), F.greatest(*label_cols).alias("b")
    ).distinct()
