"""Shards of even size that keep linked documents together, with built-in functions only.

This is balanced label propagation (Ugander and Backstrom, 2013). Linked documents start evenly spread. In each
iteration they ask for the shard that holds most of their neighbours, and quotas between each two shards decide how
many bytes may move. Unlinked documents cut no edge wherever they lie, so they come last and level the shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.groups import (
    explode_salts,
    join_groups,
    edge_salt,
    summarize_groups,
    with_preceding_weight,
)
from tillhouse.llm.texts import text_or_empty
from tillhouse.operators.grids import literal_table
from tillhouse.session import materialize


def assign_shards(
    documents: DataFrame,
    shards: int = 16,
    links: DataFrame | None = None,
    slack: float = 0.01,
    max_iterations: int = 20,
) -> DataFrame:
    """The manifest of the shards: every row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1 for a separator, and null counts as empty. Slots count from 0 in each
    shard, in a shuffled but repeatable order. ``links`` pairs ids as ``one`` and ``other``; by default equal texts
    are linked. Quotas keep a shard within ``slack`` of the mean size, give or take the documents at their edges, so
    a group that is too large for one shard is split.

    Links to unknown ids are ignored, and a row with a null id has none. Repeated rows each get a slot, and no
    documents give no rows.
    """
    if shards < 1:
        raise ValueError(f"Can't fill {shards} shards")
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    hashed = materialize(documents.select("doc_id", *_size_and_checksum(), digest))
    rows = hashed.drop("digest")
    count, total = rows.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    edges, degrees = _build_graph(
        _link_duplicate_texts(hashed) if links is None else links
    )

    rows = materialize(rows.join(degrees, "doc_id", "left"))
    mean_size = total // max(count, 1)
    kind = (
        when(col("degree") > 0, "linked")
        .when(col("size") > mean_size, "large")
        .otherwise("small")
    )
    weights = dict(rows.groupBy(kind).sum("size").collect())

    linked = rows.filter(kind == "linked")
    nodes = linked.groupBy("doc_id", "degree").agg(F.sum("size").alias("size"))
    nodes = _balance_shards(nodes, weights.get("linked", 0), [0] * shards, count)
    nodes = _propagate_labels(
        nodes, edges, int(total / shards * (1 + slack)), count, max_iterations
    )
    placed = materialize(linked.join(nodes.select("doc_id", "shard"), "doc_id"))
    # The small documents even out what the large ones leave.
    for filler in ("large", "small"):
        loads = dict(placed.groupBy("shard").sum("size").collect())
        held = [loads.get(shard, 0) for shard in range(shards)]
        filled = _balance_shards(
            rows.filter(kind == filler), weights.get(filler, 0), held, count
        )
        placed = placed.unionByName(materialize(filled))
    slotted = with_preceding_weight(
        placed.drop("degree"), lit(1), count, within=["shard"]
    )
    return slotted.select(
        "doc_id", "size", "text_crc32", "shard", col("before").alias("slot")
    )


def write_shards(documents: DataFrame, manifest: DataFrame, folder: str) -> None:
    """Write a new folder of Parquet, in which ``shard=N`` holds each ``slot`` and whole ``document`` in order.

    Rows that the manifest can't tell apart, as they share id, size and checksum, each take one of their slots.
    """
    entry = struct("doc_id", "size", "text_crc32").alias("entry")
    rows = documents.select(
        struct("*").alias("document"), "doc_id", *_size_and_checksum()
    )
    rows = rows.select(
        "document", entry, xxhash64(to_json("document")).alias("variant")
    )
    count = manifest.count()
    claims, slots = (
        with_preceding_weight(materialize(side), lit(1), count, within=["entry"])
        for side in (rows.drop("document"), manifest.select(entry, "shard", "slot"))
    )
    places = claims.join(slots, ["entry", "before"])
    placed = rows.dropDuplicates(["entry", "variant"]).join(
        places, ["entry", "variant"]
    )
    placed.select("shard", "slot", "document").orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def _size_and_checksum() -> tuple[Column, Column]:
    text = text_or_empty().cast("binary")
    return (length(text).cast("long") + 1).alias("size"), crc32(text).alias(
        "text_crc32"
    )


def _build_graph(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each link from both ends as ``doc_id``, ``neighbour`` and the neighbour's part, and each id's ``degree``."""
    both_ways = links.filter("one != other").selectExpr(
        "stack(2, one, other, other, one) AS (doc_id, neighbour)"
    )
    edges = materialize(both_ways.distinct())
    degrees = summarize_groups(
        edges, "neighbour", "doc_id", F.count("*").alias("degree")
    )
    dealt = join_groups(edges, degrees, "neighbour", "doc_id").select(
        *edges.columns, edge_salt("doc_id", "degree")
    )
    return materialize(dealt), degrees.selectExpr("neighbour AS doc_id", "degree")


def _link_duplicate_texts(hashed: DataFrame) -> DataFrame:
    """A link from each copy of a text to the first, which connects a group without pairing all its members."""
    groups = summarize_groups(
        hashed,
        "digest",
        "doc_id",
        F.min("doc_id").alias("other"),
        F.count("*").alias("copies"),
    )
    return join_groups(
        hashed, groups.filter("copies > 1"), "digest", "doc_id"
    ).selectExpr("doc_id AS one", "other")


def _balance_shards(
    rows: DataFrame, weight: int, loads: Sequence[int], count: int
) -> DataFrame:
    """Give ``rows``, of ``weight`` bytes in all, the ``shard`` that brings the emptiest shards up to one level."""
    level = min(
        (weight + held) / filled
        for filled, held in enumerate(accumulate(sorted(loads)), 1)
    )
    ends = list(accumulate(max(0.0, level - load) for load in loads))[:-1]
    middle = col("before") + col("size") / 2
    shard = size(F.filter(lit(ends).cast("array<double>"), lambda end: end <= middle))
    return with_preceding_weight(rows, col("size"), count).select(
        *rows.columns, shard.alias("shard")
    )


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, capacity: int, count: int, max_iterations: int
) -> DataFrame:
    """Move nodes until the quotas admit none, or the last iterations have not cut fewer edges."""
    nodes, cuts = materialize(nodes), []
    for iteration in range(max_iterations):
        wishes = materialize(_propose_moves(nodes, edges, iteration))
        sums = (
            expr("sum(size) AS bytes"),
            expr("min(size) AS smallest"),
            expr("sum(cut) AS cut"),
        )
        flows = wishes.groupBy("shard", "target", "ready").agg(*sums).collect()
        cuts.append(sum(flow.cut for flow in flows))
        if (
            not _compute_move_quotas(flows, capacity, ready_only=False)
            or len(cuts) > 4
            and cuts[-1] >= cuts[-5]
        ):
            break
        if quotas := _compute_move_quotas(flows, capacity, ready_only=True):
            nodes = materialize(
                _apply_moves(wishes, quotas, count).select(*nodes.columns)
            )
    return nodes


def _propose_moves(nodes: DataFrame, edges: DataFrame, iteration: int) -> DataFrame:
    """Add each node's ``cut`` edges, a better ``target`` shard if it has one, its ``gain`` and whether it is ``ready``.

    Neighbours that moved at once would trade places for ever. So in even iterations a node only follows a better
    connected one, and in odd iterations a changing half of the nodes may move.
    """
    rank = expr(
        "shiftleft(least(degree, 1073741824), 32) + shiftrightunsigned(xxhash64(doc_id), 32)"
    )
    voters = nodes.select(
        col("doc_id").alias("neighbour"),
        "shard",
        rank.alias("rank"),
        explode_salts("degree"),
    )
    votes = edges.join(voters, ["neighbour", "_part"]).groupBy("doc_id", "shard")
    votes = votes.agg(F.count("*").alias("votes"), F.max("rank").alias("rank"))
    ballots = votes.groupBy("doc_id").agg(
        collect_list(struct("votes", "rank", "shard")).alias("ballot")
    )

    best = array_max("ballot")
    at_home = expr(
        "aggregate(ballot, 0L, (sum, option) -> sum + IF(option.shard = shard, option.votes, 0))"
    )
    turn = (
        xxhash64("doc_id", lit(iteration)) < 0 if iteration % 2 else best["rank"] > rank
    )
    return nodes.join(ballots, "doc_id", "left").select(
        *nodes.columns,
        coalesce(col("degree") - at_home, lit(0)).alias("cut"),
        when(best["votes"] > at_home, best["shard"]).alias("target"),
        (best["votes"] - at_home).alias("gain"),
        coalesce((best["votes"] > at_home) & turn, lit(False)).alias("ready"),
    )


def _compute_move_quotas(
    flows: Sequence[Row], capacity: int, ready_only: bool
) -> list[tuple[int, int, int]]:
    """The bytes that may go from one shard to another: as many as come back, plus a part of the target's room."""
    room, asked, smallest = {}, {}, {}
    for flow in flows:
        room[flow.shard] = room.get(flow.shard, capacity) - flow.bytes
        if flow.target is not None and (flow.ready or not ready_only):
            route = flow.shard, flow.target
            asked[route] = asked.get(route, 0) + flow.bytes
            smallest[route] = min(smallest.get(route, flow.smallest), flow.smallest)
    quotas = []
    for wanted, (shard, target) in sorted(
        (wanted, route) for route, wanted in asked.items()
    ):
        swapped = min(wanted, asked.get((target, shard), 0))
        if swapped < max(smallest[shard, target], smallest.get((target, shard), 0)):
            swapped = 0
        quota = min(wanted, swapped + room[target])
        if quota >= smallest[shard, target]:
            room[target] -= quota - swapped
            quotas.append((shard, target, quota))
    return quotas


def _apply_moves(
    wishes: DataFrame, quotas: Sequence[tuple[int, int, int]], count: int
) -> DataFrame:
    """Grant the wishes that gain most, as far as their quota goes. There is at most one quota per two shards."""
    limits = literal_table(
        wishes.sparkSession, quotas, "shard int, target int, quota bigint"
    )
    asking = wishes.filter("ready").withColumn("tier", -floor(log2("gain")))
    queued = with_preceding_weight(
        asking, col("size"), count, within=["shard", "target"], first_by=["tier"]
    )
    queued = queued.join(broadcast(limits), ["shard", "target"], "left")
    answered = queued.withColumn(
        "shard", expr("IF(before + size <= quota, target, shard)")
    )
    return wishes.filter("NOT ready").unionByName(answered.select(*wishes.columns))
