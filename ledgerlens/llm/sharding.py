"""Assign linked items to shards of equal size by balanced label propagation.

Every step is a DataFrame operation over narrow rows (ids, link keys, shards), so texts are
read once and never shuffled.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ranking import ROWS_PER_BUCKET, gapless_rank
from ledgerlens.llm.storage import written

#: Steps of the histogram by which a shard's free places are dealt out to those who want them.
QUOTA_STEPS = 4096
#: Rounds without progress after which propagation ends. Ties and places fall differently in each.
PATIENCE = 2
#: A hub with more than one part in so many of all rows is joined by copying its facts to every task.
LARGE_HUB_PARTS = 10_000


def _lookup(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), index.cast("int") + 1)


def _loads(df: DataFrame, shards: int) -> list[int]:
    """Rows per shard; the answer has one number per shard, whatever the input."""
    found = {r["shard"]: r["n"] for r in df.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def join_hubs(rows: DataFrame, hubs: DataFrame, total: int, key: str = "hub", members: str = "members") -> DataFrame:
    """``rows`` with the columns of ``hubs``, which has one row per ``key`` and its number of ``members``.

    Of ``total`` rows, fewer than ``LARGE_HUB_PARTS`` hubs can hold more than one part in as many.
    Those are broadcast, so their members stay spread over tasks; the rest is joined by shuffle.
    """
    is_large = F.col(members) * LARGE_HUB_PARTS > total
    large = hubs.where(is_large)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(hubs.where(~is_large), key)
    return rows.join(F.broadcast(large), key).unionByName(others)


def _spread(state: DataFrame, capacity: int) -> DataFrame:
    """For each hub its ``members`` and over how many more shards than they fill they are spread (``surplus``)."""
    parts = state.groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("n")).groupBy("hub").agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("members"))
    return parts.select("hub", "members", F.greatest(F.lit(0), F.col("parts") - F.ceil(F.col("members") / F.lit(capacity))).alias("surplus"))


def _surplus_parts(state: DataFrame, capacity: int) -> int:
    return _spread(state, capacity).agg(F.sum("surplus")).first()[0] or 0


def deal_hubs(sizes: dict[int, int], places: list[int]) -> list[tuple[int, int, int, list[tuple[float, int]]]]:
    """Deal hubs to shards with ``places``, the largest first and each whole where one has room for it.

    ``sizes`` has the number of hubs of each size. Returns (size, first, end, parts): hubs of that
    size with ranks from ``first`` to before ``end`` go to the shards in ``parts``, each of which
    takes the members up to a share of the hub. A hub that fits nowhere fills the emptiest shards.
    """
    room, plan = np.array(places, np.int64), []
    for size in sorted(sizes, reverse=True):
        first, end = 0, sizes[size]
        while first < end:
            # As many for each shard as leave all with about the same room.
            level = max(0, (int(room.sum()) - size * (end - first)) // len(room))
            many = np.maximum(0, room - level) // size
            if not many.any():
                many[room.argmax()] = room.max() >= size
            for shard in np.argsort(-room, kind="stable").tolist():
                take = min(int(many[shard]), end - first)
                if take:
                    plan.append((size, first, first + take, [(1.0, shard)]))
                    room[shard] -= take * size
                    first += take
            if not many.any():
                parts, dealt = [], 0
                while dealt < size:
                    shard = int(room.argmax())
                    take = min(size - dealt, int(room[shard])) if room[shard] > 0 else size - dealt
                    dealt += take
                    room[shard] -= take
                    parts.append((dealt / size, shard))
                plan.append((size, first, first + 1, parts))
                first += 1
    return plan


def exchanges(wishes: np.ndarray, free: np.ndarray) -> np.ndarray:
    """How many of the ``wishes`` (from, to) can come true at once if no shard may gain more than ``free``.

    All are granted first. Then shards that would overflow turn items away, first those whose own
    shard has room to keep them, so places that leaving items vacate are used in the same round.
    """
    moves = wishes.copy()
    while True:
        room = free - moves.sum(axis=0) + moves.sum(axis=1)
        over = np.where(moves.any(axis=0), room, 0)
        to = int(over.argmin())
        if over[to] >= 0:
            return moves
        source = int(np.where(moves[:, to] > 0, room, np.iinfo(np.int64).min).argmax())
        back = min(-room[to], moves[source, to])
        moves[source, to] -= min(back, room[source]) if room[source] > 0 else back


def _dealt(state: DataFrame, links: DataFrame, places: list[int]) -> DataFrame:
    """``state`` after the items of ``links``, a part of it, were dealt out anew, each with its smallest hub."""
    spark = state.sparkSession
    homes = written(links.groupBy("item").agg(F.min("hub").alias("home")), "shard-homes")
    others = _loads(state.join(homes, "item", "left_anti").select("item", "shard").distinct(), len(places))
    sizes = written(homes.groupBy("home").agg(F.count(F.lit(1)).alias("size")), "shard-sizes")
    histogram = {r["size"]: r["n"] for r in sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(
        deal_hubs(histogram, [p - n for p, n in zip(places, others)]), "size bigint, first bigint, end bigint, parts array<struct<upto: double, shard: int>>"
    )
    ranked = gapless_rank(sizes, "size", [F.col("home")], ["home"], sum(histogram.values()))
    dealt = ranked.join(F.broadcast(plan), "size").where("rank >= first and rank < end").select("home", "size", "parts")
    share = F.pmod(F.xxhash64("item", F.lit(3)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    to = F.get(F.filter("parts", lambda p: p["upto"] > share), F.lit(0))["shard"]
    moves = join_hubs(homes, written(dealt, "shard-deals"), sum(n * size for size, n in histogram.items()), "home", "size").select("item", to.alias("to"))
    return written(state.join(moves, "item", "left").select("item", "hub", F.coalesce("to", "shard").alias("shard")), "shard-dealt")


def _round(state: DataFrame, places: list[int], total: int, turn: int) -> DataFrame | None:
    """One round of label propagation over ``state`` (``item``, ``hub``, ``shard``); None if nothing may move."""
    shards, capacity = len(places), max(1, *places)
    free = np.maximum(0, np.array(places) - _loads(state.select("item", "shard").distinct(), shards))
    votes = state.groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("votes"))
    # A hub's shards by votes; among equal ones those with free places first, then by a draw of the round.
    is_open = (_lookup(free.tolist(), F.col("shard")) > 0).alias("open")
    ranked = F.sort_array(F.collect_list(F.struct("votes", is_open, F.xxhash64("hub", "shard", F.lit(turn)).alias("tie"), "shard")), False)
    best = written(votes.groupBy("hub").agg(ranked.alias("ranked"), F.sum("votes").alias("members")), f"shard-votes-{turn}")
    # A hub larger than a shard goes to as many shards as it fills, each member to a fixed one.
    part = F.floor(F.pmod(F.xxhash64("item", F.lit(3)), F.lit(1 << 20)) / F.lit(float(1 << 20)) * F.col("members") / F.lit(capacity)).cast("int")
    wish = F.get("ranked", part)
    wishes = written(
        join_hubs(state, best, total)
        .select("item", "shard", "hub", wish.alias("wish"))
        .where(F.col("wish").isNotNull())
        .groupBy("item", "shard")
        .agg(F.max(F.struct("wish.votes", "wish.open", "wish.tie", F.col("wish.shard").alias("to"), "hub")).alias("wish"))
        .select("item", "shard", "wish.to", F.pmod(F.xxhash64("wish.hub", F.lit(turn)), F.lit(QUOTA_STEPS)).alias("step"))
        .where(F.col("to") != F.col("shard")),
        f"shard-wishes-{turn}",
    )
    wanted = np.zeros((shards, shards), np.int64)
    for r in wishes.groupBy("shard", "to").agg(F.count(F.lit(1)).alias("n")).collect():
        wanted[r["shard"], r["to"]] = r["n"]
    granted = exchanges(wanted, free)
    quota = [(a, b, int(granted[a, b])) for a, b in np.argwhere(granted).tolist()]
    if not quota:
        return None
    # Places go by step of the hub's hash; within a step that no longer fits whole, by the item's.
    queue = wishes.groupBy("shard", "to", "step").agg(F.count(F.lit(1)).alias("wanted"))
    ahead = F.sum("wanted").over(Window.partitionBy("shard", "to").orderBy("step"))
    queue = queue.select("shard", "to", "step", "wanted", (ahead - F.col("wanted")).alias("ahead"))
    queue = queue.join(F.broadcast(state.sparkSession.createDataFrame(quota, "shard int, to int, quota bigint")), ["shard", "to"])
    luck = F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    # At most one row for each two shards and step, whatever the input: small enough for every task.
    moves = wishes.join(F.broadcast(queue), ["shard", "to", "step"]).where(F.col("ahead") + luck * F.col("wanted") < F.col("quota")).select("item", "to")
    return written(state.join(moves, "item", "left").select("item", "hub", F.coalesce("to", "shard").alias("shard")), f"shard-round-{turn}")


def start_shard(shards: int) -> Column:
    """The shard in which an ``item`` starts, by its hash."""
    return F.pmod(F.xxhash64("item", F.lit(11)), F.lit(shards)).cast("int")


def propagate_shards(links: DataFrame, places: list[int], progress: list[int] | None = None) -> DataFrame:
    """Gather linked items in the shards of their neighbours; returns ``item``, ``shard``, ``hub``.

    ``links`` has a row (``item``, ``hub``) for each hub that an item belongs to; items of one hub
    are neighbours, and shard ``s`` has room for ``places[s]`` items. Items start where their hash
    says. In each round every hub counts its members per shard, an item asks for the shard
    where its neighbours are most numerous, and shards exchange as many items as have room after
    all moves, whole hubs first. A hub that is larger than a shard is sent to as many as it fills.
    Rounds end when every hub is together, or when ``PATIENCE`` of them in a row bring no
    more hubs together; the best state counts. Hubs that are still apart are then dealt out whole,
    largest first, to the room that the others leave; if that isn't enough, all hubs are.
    ``progress`` receives the number of surplus parts of hubs at the start and after each round.
    The driver sees counts per hub size and per two shards.
    """
    capacity = max(1, *places)
    state = written(links.select("item", "hub", start_shard(len(places)).alias("shard")), "shard-links")
    total = state.count()
    best_state, fewest, idle = state, _surplus_parts(state, capacity), 0
    progress = [] if progress is None else progress
    progress.append(fewest)
    for turn in count():
        if not fewest or idle == PATIENCE:
            break
        moved = _round(state, places, total, turn)
        if moved is None:
            break
        state, surplus = moved, _surplus_parts(moved, capacity)
        progress.append(surplus)
        idle = idle + 1 if surplus >= fewest else 0
        if not idle:
            best_state, fewest = state, surplus
    gathered = best_state
    for only_apart in (True, False):
        if fewest:
            apart = join_hubs(gathered, written(_spread(gathered, capacity), "shard-spread"), total).where("surplus > 0") if only_apart else gathered
            state = _dealt(gathered, apart.select("item", "hub"), places)
            surplus = _surplus_parts(state, capacity)
            if surplus < fewest:
                best_state, fewest = state, surplus
    return best_state.groupBy("item").agg(F.min("shard").alias("shard"), F.min("hub").alias("hub"))


def balanced_shards(items: DataFrame, shards: int) -> DataFrame:
    """Put ``items`` into ``shards`` whose row counts are at most one apart, copies together.

    ``items`` has ``item`` (an id), ``hub`` (what linked items share, or null) and any further
    columns. Returns them all with ``shard`` and ``slot``, the gapless position in the shard;
    columns of those names are replaced.
    Items whose hub occurs once, or is null, are unlinked: they start where their hash says and
    fill the gaps that linked ones leave. A hub is split only where it is larger than a shard or
    the hubs placed before it leave no shard with room for it whole. Rows that repeat an ``item``
    are kept and may land in different shards. An empty table gives an empty result.
    """
    items = written(items.drop("shard", "slot"), "shard-items")
    linked = items.where(F.col("hub").isNotNull())
    hubs = written(linked.groupBy("hub").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shard-hubs")
    rows = items.count()
    wanted = [rows // shards + (s < rows % shards) for s in range(shards)]
    placed = written(propagate_shards(join_hubs(linked.select("item", "hub"), hubs, rows).select("item", "hub").distinct(), wanted), "shard-placed")
    apart = placed.groupBy("hub").agg((F.min("shard") != F.max("shard")).alias("_apart"))
    placed = join_hubs(placed, written(hubs.join(apart, "hub"), "shard-apart"), rows).select(
        "item", F.col("shard").alias("_to"), F.col("hub").alias("_hub"), F.col("members").alias("_n"), "_apart"
    )
    joined = items.join(placed, "item", "left").select(
        *[F.col(f"`{c}`") for c in items.columns], F.coalesce("_to", start_shard(shards)).alias("shard"), "_hub", "_n", "_apart"
    )
    joined = written(joined, "shard-labels")
    # Whole hubs rank first, then split ones, so the rows beyond a shard's size are unlinked wherever possible.
    # A hub keeps to one bucket of the ranking unless it is larger than a bucket should be.
    part = F.pmod(F.xxhash64("item"), F.floor(F.col("_n") / ROWS_PER_BUCKET) + 1)
    ranked = gapless_rank(
        joined, "shard", [F.coalesce("_hub", F.xxhash64("item")), part], ["_hub", "item"], rows,
        priority=F.coalesce(F.col("_apart").cast("int"), F.lit(2)),
    ).drop("_n", "_apart")
    loads = _loads(joined, shards)
    over, gap_ends, gap_shards, gap_first = [], [], [], []
    surplus = filled = 0
    for s in range(shards):
        over.append(surplus)
        surplus += max(0, loads[s] - wanted[s])
        if loads[s] < wanted[s]:
            gap_first.append(loads[s] - filled)  # slot of a moved row: this plus its number
            filled += wanted[s] - loads[s]
            gap_ends.append(filled)
            gap_shards.append(s)
    stays = F.col("rank") < _lookup(wanted, F.col("shard"))
    if not gap_ends:
        return ranked.withColumnRenamed("rank", "slot").drop("_hub")
    number = _lookup(over, F.col("shard")) + F.col("rank") - _lookup(wanted, F.col("shard"))
    ends = F.array(*[F.lit(e).cast("long") for e in gap_ends])
    gap = F.size(F.filter(ends, lambda e: e <= F.col("_number")))
    return (
        ranked.withColumn("_number", F.when(~stays, number))
        .withColumn("_gap", F.when(~stays, gap))
        .withColumn("slot", F.when(stays, F.col("rank")).otherwise(_lookup(gap_first, F.col("_gap")) + F.col("_number")))
        .withColumn("shard", F.when(stays, F.col("shard")).otherwise(_lookup(gap_shards, F.col("_gap"))).cast("int"))
        .drop("rank", "_hub", "_number", "_gap")
    )
