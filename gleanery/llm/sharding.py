"""Sharding by balanced label propagation, with built-in functions only.

Linked documents are first dealt out evenly. In each sweep a join shows every one of them the shards of its
neighbours, and it asks to move to the shard that most of them are in. Quotas decide who may (Ugander and Backstrom,
"Balanced Label Propagation for Partitioning Massive Graphs", WSDM 2013): two shards exchange as many as want to go
both ways, and beyond that a shard admits only as many as it has room for. Unlinked documents then fill the room
that is left, so the shards' row counts end at most one apart.

Only ids move. Votes are counted in partial aggregates, so a hub with millions of links is no burden to one task,
and only one number per shard is ever collected.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    md5,
    stack,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from gleanery.functions.expressions import constant
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import number_rows, with_running_aggregates, total
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics


def shard_documents(docs: DataFrame, shards: int, order: Sequence[Column]) -> DataFrame:
    """`assign_shards` for whole documents (`doc_id`, `text` and any other columns), with equal texts as links.

    The texts are left behind while the shards are worked out, and are fetched by a digest of the row afterwards.
    """
    row = struct("*")
    row_digest = unhex(md5(to_json(row))).alias("row_digest")
    keys = {f"key{index}": column for index, column in enumerate(order)}
    described = [
        row_digest,
        unhex(md5("text")).alias("group"),
        *[key.alias(name) for name, key in keys.items()],
    ]
    outlines = checkpoint(docs.select("doc_id", *described))
    placed = assign_shards(
        outlines.drop("group"), build_group_edges(outlines, "group"), shards, list(keys)
    )
    contents = docs.select(
        row_digest, row.dropFields("shard", "slot").alias("row")
    ).dropDuplicates(["row_digest"])
    fetched = lookup_join(
        contents,
        placed.select("row_digest", "shard", "slot"),
        ["row_digest"],
        [],
        "inner",
    )
    return fetched.select("row.*", "shard", "slot")


def build_group_edges(rows: DataFrame, group: str) -> DataFrame:
    """Links (`a`, `b`) from every `doc_id` to the smallest one with the same non-null `group`: a star, not a clique."""
    ids = rows.select("doc_id", col(group).alias("group"))
    spans = (
        ids.groupBy("group")
        .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
        .where("a < last")
    )
    return lookup_join(
        ids, spans.drop("last"), ["group"], ["doc_id"], "inner"
    ).selectExpr("a", "doc_id as b")


def assign_shards(
    rows: DataFrame,
    links: DataFrame,
    shards: int,
    order: Sequence[str] = ("doc_id",),
    max_sweeps: int = 10,
) -> DataFrame:
    """Add to `rows` (`doc_id` and other narrow columns) a `shard` from 0 and a gapless `slot` from 0 within it.

    Documents joined by `links` (`a`, `b`) tend to share a shard, and row counts differ by at most one. A group that
    outgrows a shard overflows into others. Slots follow the columns `order`. Reruns agree.

    Rows that repeat an id are linked to its first row and get a slot each, as do rows without an id. Links to itself
    or to a null or unknown id are ignored, and repeated links count once. Columns named `shard` or `slot` are
    replaced, and no rows give no rows.
    """
    carried = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    packed = rows.select(
        "doc_id", struct(*order).alias("order"), struct(*carried).alias("row")
    )
    tagged = packed.withColumn("lot", xxhash64("doc_id")).withColumn(
        "tie", xxhash64("row")
    )
    nodes, seen = checkpoint_with_metrics(
        number_rows(tagged, ["lot", "tie"], "node").drop("lot", "tie"), count=count("*")
    )
    capacities = [
        seen["count"] // shards + (shard < seen["count"] % shards)
        for shard in range(shards)
    ]

    linked = _propagate_labels(
        _arcs(nodes.select("doc_id", "node"), links), capacities, max_sweeps
    )
    unlinked = lookup_join(
        nodes.select("node"), linked.select("node"), ["node"], [], "anti"
    )
    labels = linked.unionByName(
        _fill_shards(unlinked, _remaining_capacity(linked, capacities))
    )
    keys = {f"key{index}": col("order")[name] for index, name in enumerate(order)}
    placed = (
        lookup_join(nodes, labels, ["node"], [], "inner")
        .withColumns(keys)
        .drop("order", "doc_id")
    )
    slotted = with_running_aggregates(
        placed, ["shard"], [*keys, "node"], slot=total(lit(1))
    )
    return slotted.select("row.*", "shard", "slot")


def _arcs(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each link in both directions, as `node` and `neighbour`."""
    documents = checkpoint(
        nodes.groupBy("doc_id").agg(
            F.min("node").alias("first"), count("*").alias("rows")
        )
    )
    one_end = lookup_join(
        links.select("a", "b"),
        documents.selectExpr("doc_id as a", "first"),
        ["a"],
        ["b"],
        "inner",
    )
    edges = lookup_join(
        one_end,
        documents.selectExpr("doc_id as b", "first as node"),
        ["b"],
        ["a"],
        "inner",
    )
    repeats = lookup_join(
        nodes, documents.where("rows > 1"), ["doc_id"], ["node"], "inner"
    )
    pairs = (
        edges.select("node", "first")
        .union(repeats.select("node", "first"))
        .where("node != first")
    )
    both_ways = stack(lit(2), "node", "first", "first", "node").alias(
        "node", "neighbour"
    )
    return checkpoint(pairs.select(both_ways).distinct())


def _propagate_labels(
    arcs: DataFrame, capacities: list[int], max_sweeps: int
) -> DataFrame:
    """The `shard` of each linked `node`, from the sweep that cut the fewest links."""
    by_degree = number_rows(
        arcs.groupBy("node").agg((-count("*")).alias("fewest")),
        ["fewest", "node"],
        "rank",
    )
    dealt = ((col("rank") - 1) % len(capacities)).cast("int")
    labels = checkpoint(by_degree.select("node", "rank", dealt.alias("shard")))
    best = labels
    best_cut = float("inf")
    idle_sweeps = 0
    for sweep in range(max_sweeps + 1):
        wishes, seen = checkpoint_with_metrics(
            _propose_moves(arcs, labels, sweep),
            cut=F.sum("cut"),
            movers=count("target"),
        )
        if (seen["cut"] or 0) < best_cut:
            best = labels
            best_cut = seen["cut"] or 0
            idle_sweeps = 0
        else:
            idle_sweeps += 1
        if not best_cut or idle_sweeps == 2 or sweep == max_sweeps:
            break
        if seen["movers"]:
            moves = _select_moves_within_quota(
                wishes.where("target is not null"),
                _remaining_capacity(labels, capacities),
            )
            moved = lookup_join(labels, moves, ["node"], [])
            labels = checkpoint(
                moved.select("node", "rank", coalesce("target", "shard").alias("shard"))
            )
    return best.select("node", "shard")


def _propose_moves(arcs: DataFrame, labels: DataFrame, sweep: int) -> DataFrame:
    """Per `node`: its `shard`, its `cut` links, and the `target` shard that would `gain` most, if any does.

    Two neighbours that moved towards each other at once would only swap places. So in even sweeps a node may follow
    only neighbours that rank before it by degree, and in odd sweeps only those that rank after it.
    """
    neighbours = labels.selectExpr(
        "node as neighbour", "rank as neighbour_rank", "shard as target"
    )
    direction = 1 if sweep % 2 == 0 else -1
    votes = (
        lookup_join(arcs, neighbours, ["neighbour"], ["node"], "inner")
        .groupBy("node", "target")
        .agg(
            count("*").alias("votes"),
            F.min(direction * col("neighbour_rank")).alias("leader"),
        )
    )
    choice = when(
        col("leader") < direction * col("rank"),
        struct("votes", -col("leader"), "target"),
    )
    at_home = F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0))
    gain = F.max(choice)["votes"] - at_home
    return (
        lookup_join(votes, labels, ["node"], [], "inner")
        .groupBy("node", "shard")
        .agg(
            (F.sum("votes") - at_home).alias("cut"),
            when(gain > 0, F.max(choice)["target"]).alias("target"),
            gain.alias("gain"),
        )
    )


def _select_moves_within_quota(movers: DataFrame, room: list[int]) -> DataFrame:
    """`node` and `target` of the moves within the quota of their pair of shards, greatest gain first."""
    pair = Window.partitionBy(least("shard", "target"), greatest("shard", "target"))
    rivals = (
        Window.partitionBy("target")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wanted = col("count")
    exchanged = least(wanted, F.sum(wanted).over(pair) - wanted)
    left = constant(room, "array<bigint>")[col("target")] - coalesce(
        F.sum("surplus").over(rivals), lit(0)
    )
    admitted = greatest(least("surplus", left), lit(0))
    demand = (
        movers.groupBy("shard", "target")
        .count()
        .withColumn("surplus", wanted - exchanged)
    )
    quotas = demand.select(
        "shard", "target", (wanted - col("surplus") + admitted).alias("quota")
    )

    ranked = movers.select("node", "shard", "target", (-col("gain")).alias("loss"))
    queued = with_running_aggregates(
        ranked, ["shard", "target"], ["loss", "node"], ahead=total(lit(1))
    )
    within = lookup_join(queued, quotas, ["shard", "target"], ["node"], "inner").where(
        "ahead < quota"
    )
    return within.select("node", "target")


def _remaining_capacity(labels: DataFrame, capacities: list[int]) -> list[int]:
    loads = dict(labels.groupBy("shard").count().collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _fill_shards(unlinked: DataFrame, room: list[int]) -> DataFrame:
    """Give each `node` a `shard`, so that every shard takes exactly its `room`."""
    ends = constant(list(accumulate(room)), "array<bigint>")
    strides = constant(
        [2**power for power in reversed(range(len(room).bit_length()))], "array<int>"
    )

    def bisect(shard: Column, stride: Column) -> Column:
        return when(
            get(ends, shard + stride - 1) < col("rank"), shard + stride
        ).otherwise(shard)

    return number_rows(unlinked, ["node"], "rank").select(
        "node", aggregate(strides, lit(0), bisect).alias("shard")
    )
