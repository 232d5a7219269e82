"""Graph algorithms on edge tables, with an iteration count that is logarithmic in the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected `edges` (`a`, `b`) with the smallest node in its component as `root`.

    Roots themselves get no row. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until every component is a star.
    """
    links = edges.where("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links = checkpoint(links.distinct())
    while True:
        outgoing = links.select("node", "root", lit(1).alias("parents"))
        incoming = links.select(
            col("root").alias("node"), "root", lit(0).alias("parents")
        )
        neighbourhoods = (
            outgoing.unionByName(incoming)
            .groupBy("node")
            .agg(
                F.min("root").alias("least"),
                F.sum("parents").alias("parents"),
                count("*").alias("degree"),
            )
        )
        # Convergence check: in a star forest, a node with a smaller neighbour has no other neighbours.
        internal_nodes = neighbourhoods.where("parents > 0 and degree > 1").select(
            col("node").alias("root"), "least"
        )
        internal_nodes, metrics = checkpoint_with_metrics(
            internal_nodes, nodes=count("*")
        )
        if not metrics["nodes"]:
            return links
        large_star = lookup_join(links, internal_nodes, ["root"], spread_by=["node"])
        large_star = checkpoint(
            large_star.select(
                "node", coalesce("least", "root").alias("root")
            ).distinct()
        )
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("least"))
        relinked_node = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        small_star = lookup_join(large_star, min_roots, ["node"], spread_by=["root"])
        links = checkpoint(
            small_star.select(
                relinked_node.alias("node"), col("least").alias("root")
            ).distinct()
        )


def follow_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Traverse `edges` (`node`, `next`; one row per node) from each `start` until the chain ends or cycles.

    Returns `start`, `node` and `steps` for each node reached, including the start itself at 0 steps. Uses pointer
    jumping: each iteration doubles both the traversed length of every path and the distance that one jump covers.
    """
    visits, metrics = checkpoint_with_metrics(
        start_nodes.select(
            "start", col("start").alias("node"), lit(0).cast("bigint").alias("steps")
        ),
        longest=F.max("steps"),
    )
    jumps = edges.select("node", "next")
    jump_length = 1
    while metrics["longest"] == jump_length - 1:
        jumps = checkpoint(jumps)
        next_visits = lookup_join(
            visits, jumps, ["node"], spread_by=["start"], how="inner"
        ).select(
            "start",
            col("next").alias("node"),
            (col("steps") + jump_length).alias("steps"),
        )
        first_visits = (
            visits.unionByName(next_visits)
            .groupBy("start", "node")
            .agg(F.min("steps").alias("steps"))
        )
        visits, metrics = checkpoint_with_metrics(first_visits, longest=F.max("steps"))
        jump_length *= 2
        if metrics["longest"] == jump_length - 1:
            midpoints = jumps.select(
                col("node").alias("source"), col("next").alias("node")
            )
            doubled_jumps = lookup_join(
                midpoints, jumps, ["node"], spread_by=["source"], how="inner"
            )
            jumps = doubled_jumps.select(col("source").alias("node"), "next")
    return visits
