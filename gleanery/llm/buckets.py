"""Cluster similar items from hash buckets without an all-pairs comparison in each bucket.

Each bucket is first checked as a star graph: every member is compared with one hub, giving one pair per member.
This resolves a bucket of duplicates of any size. It misses members that are similar to each other but not to
the hub, so `find_unresolved_buckets` returns the members that still need to be compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, max_by, struct

from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import lookup_join, sparse_join
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics


def find_shared_buckets(items: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `hub` for every member of a bucket with multiple members.

    `items` must be materialised, with columns `node`, `buckets` (an array) and `copies` (the exact duplicate count).
    The member with the most copies is the hub, since variants tend to be closer to their original than to each other.
    """
    exploded = items.select(explode("buckets").alias("bucket"), "node", "copies")
    # Most buckets have a single member, so shuffle only counts in the pass over all buckets.
    shared_buckets = (
        exploded.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    members = checkpoint(
        sparse_join(exploded, shared_buckets, ["bucket"], ["node"], "semi")
    )
    hubs = members.groupBy("bucket").agg(max_by("node", "copies").alias("hub"))
    return checkpoint(
        lookup_join(members.drop("copies"), hubs, ["bucket"], ["node"], "inner")
    )


def star_edges(members: DataFrame) -> DataFrame:
    """Return the distinct (`hub`, `node`) edges, excluding self-loops."""
    return members.where("node != hub").select("hub", "node").distinct()


def find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `component` and `lead` for buckets whose non-hub members span multiple components.

    `components` maps each `node` linked so far to its `root`. `lead` is the largest component in the bucket. Every edge
    missed by the star comparisons has an endpoint outside it, so only those members need further comparison.
    """
    non_hub_members = lookup_join(
        members.where("node != hub"), components, ["node"], []
    )
    assignments = checkpoint(
        non_hub_members.select(
            "bucket", "node", coalesce("root", "node").alias("component")
        )
    )
    component_sizes = assignments.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))["component"]
    unresolved = (
        component_sizes.groupBy("bucket")
        .agg(largest.alias("lead"), count("*").alias("parts"))
        .where("parts > 1")
    )
    return checkpoint(
        lookup_join(
            assignments, unresolved.drop("parts"), ["bucket"], ["node"], "inner"
        )
    )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the connected components (`node`, `root`) after adding `edges` (`a`, `b`)."""
    edges, metrics = checkpoint_with_metrics(edges, count=count("*"))
    if not metrics["count"]:
        return components
    return connected_components(
        components.selectExpr("node as a", "root as b").unionByName(edges)
    )
