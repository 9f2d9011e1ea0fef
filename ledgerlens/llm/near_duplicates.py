"""Near-duplicate documents by weighted MinHash signatures over their five-word shingles.

A document is the multiset of its shingles. BagMinHash signatures agree in each position with a
probability equal to the weighted Jaccard similarity of two multisets; bands of the signature
bring candidates together, and the multisets themselves decide. Large groups of near copies are
settled through one central member; an exact filter on rare shingles finds the links of those that
lie too far from it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected
from ledgerlens.llm.storage import written
from ledgerlens.llm.textbytes import hashed_words, mix, plain_words, text_blocks

#: Bands and positions of each: of pairs at a similarity of 0.8 one in 2,000 shares no band, at 0.85 one in 100,000.
BANDS, BAND_ROWS = 25, 6
#: Sizes within this factor share a class when open texts look for partners.
SIZE_CLASS = 1.06
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle hash, count) of the distinct shingles of each text.

    A text with fewer than ``words`` words is one shingle; a text without words has none.
    """
    hashes, _, rows = hashed_words(data, bounds, plain_words())
    n = len(hashes)
    if not n:
        return rows, hashes, rows
    ahead = np.append(hashes, np.zeros(words, np.uint64))
    row_ahead = np.append(rows, np.full(words, -1))
    total = np.zeros(n, np.uint64)
    for j in range(words):
        total = total * np.uint64(0xD6E8FEB86659FD93) + ahead[j : j + n] * (row_ahead[j : j + n] == rows)
    whole = row_ahead[words - 1 : words - 1 + n] == rows
    whole |= np.append(True, rows[1:] != rows[:-1])
    # One integer sorts by row and then by shingle: 12 bits of row, 52 of hash.
    keys = np.sort((rows[whole].astype(np.uint64) << np.uint64(52)) | (mix(total[whole]) >> np.uint64(12)))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1), counts


def bag_minhash(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures (``texts`` x ``size``, float32) of multisets given as (row, element, weight).

    The weight axis of an element is cut at 1, 2, 4, 8 and so on. Each piece has a Poisson process
    of points at a rate equal to its width, seeded by element and piece alone; a point has a time,
    a signature position and a weight, and counts if the element's weight exceeds it. A position
    keeps the earliest time. Later points than a text's slowest position are never drawn, so long
    texts cost little more than one point for each shingle.
    """
    times = np.full(texts * size, np.inf)
    level = np.frexp((weights - 1).astype(float))[1]  # last piece that the weight reaches into
    for piece in range(int(level.max(initial=-1)) + 1):
        some = slice(None) if not piece else level >= piece
        _draw_points(times.reshape(texts, size), rows[some], mix(elements[some] + np.uint64(piece * int(_STEP) % (1 << 64))), weights[some], piece)
    return times.reshape(texts, size).astype(np.float32)


def _draw_points(times: np.ndarray, row: np.ndarray, seed: np.ndarray, weight: np.ndarray, piece: int) -> None:
    """Draw the points of one weight piece of each element and keep the earliest in ``times``."""
    size = times.shape[1]
    low, width = (0, 1) if not piece else (1 << piece - 1, 1 << piece - 1)
    now = np.zeros(len(row))
    drawn = 0
    while len(row):
        many = int(np.clip(16384 // len(row), 1, 64))
        random = mix(seed[:, None] + np.arange(drawn + 1, drawn + many + 1, dtype=np.uint64) * _STEP)
        drawn += many
        # 40 bits are the gap to the next point, 24 its position.
        at = (random >> np.uint64(24)).astype(float)
        at += 0.5
        at *= 2.0**-40
        np.log(at, out=at)
        at /= -width
        at[:, 0] += now
        np.cumsum(at, axis=1, out=at)
        place = (random & np.uint64(0xFFFFFF)).astype(np.int64) % size
        place += row[:, None] * size
        now = at[:, -1]
        if piece:
            height = low + (mix(random) >> np.uint64(32)).astype(float) * 2.0**-32 * width
            counts = np.floor(height) < weight[:, None]
            np.minimum.at(times.reshape(-1), place[counts], at[counts])
        else:
            np.minimum.at(times.reshape(-1), place.ravel(), at.ravel())
        alive = np.flatnonzero(now < times.max(axis=1)[row])
        row, seed, now, weight = row[alive], seed[alive], now[alive], weight[alive]


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = signatures.view(np.uint32).astype(np.uint64).reshape(len(signatures), BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] * _STEP + np.uint64(1)
    for j in range(BAND_ROWS):
        key = mix(key ^ parts[:, :, j]) + _STEP
    return key.view(np.int64)


def signatures(docs: DataFrame, words: int = 5) -> DataFrame:
    """Per row of ``docs`` (``item``, ``text``): ``item``, ``content`` (a 128-bit digest of the
    shingle multiset, equal for texts with equal words) and ``bands`` (keys; null without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("item")
            for first, bounds, data in text_blocks(batch.column("text")):
                n = len(bounds) - 1
                rows, shingles, counts = shingle_counts(data, bounds, words)
                signed = bag_minhash(rows, shingles, counts, n, BANDS * BAND_ROWS)
                keys = _band_keys(signed)
                sums = np.zeros((n, 2), np.uint64)
                for side in (0, 1):
                    np.add.at(sums[:, side], rows, mix(shingles ^ np.uint64(side + 1 << 60)) * counts.astype(np.uint64))
                some = np.bincount(rows, minlength=n) > 0
                bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [
                        items.slice(first, n),
                        pa.array([row.tobytes() for row in sums], pa.binary()),
                        pa.array([k if s else None for k, s in zip(bands.to_pylist(), some)], pa.list_(pa.int64())) if not some.all() else bands,
                    ],
                    names=["item", "content", "bands"],
                )

    return docs.select("item", "text").mapInArrow(sign, "item bigint, content binary, bands array<bigint>")


def compared(pairs: DataFrame, texts: DataFrame, words: int = 5) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``similarity``, the weighted Jaccard of their texts' shingle
    multisets: shared count over joint count. ``texts`` has ``item`` and ``text``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                both = pa.concat_arrays([part.column("text_a"), part.column("text_b")])
                n = part.num_rows
                found = [(rows + first, s, c) for first, bounds, data in text_blocks(both) for rows, s, c in [shingle_counts(data, bounds, words)]]
                rows, shingles, counts = (np.concatenate(x) for x in zip(*found))
                total = np.bincount(rows % n, counts, n)
                order = np.lexsort((shingles, rows % n))
                rows, shingles, counts = rows[order] % n, shingles[order], counts[order]
                twin = np.flatnonzero((rows[1:] == rows[:-1]) & (shingles[1:] == shingles[:-1]))
                shared = np.bincount(rows[twin], np.minimum(counts[twin], counts[twin + 1]), n)
                similarity = shared / np.maximum(total - shared, 1)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(similarity)], names=["a", "b", "similarity"])

    return (
        pairs.join(texts.select(F.col("item").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("item").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a bigint, b bigint, similarity double")
    )


def _elements(texts: DataFrame, words: int) -> DataFrame:
    """The shingles of ``texts`` (``item``, ``text``), the second of two equal ones unlike the first:
    ``node``, ``version`` (tells texts of one item apart), ``size`` (elements of the text), ``element``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("item")
            for first, bounds, data in text_blocks(batch.column("text")):
                n = len(bounds) - 1
                rows, shingles, counts = shingle_counts(data, bounds, words)
                versions = np.zeros(n, np.uint64)
                np.add.at(versions, rows, mix(shingles) * counts.astype(np.uint64))
                sizes = np.bincount(rows, counts, n).astype(np.int64)
                again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                rows, shingles = np.repeat(rows, counts), np.repeat(shingles, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        items.slice(first, n).take(pa.array(rows)),
                        pa.array(versions.view(np.int64)[rows]),
                        pa.array(sizes[rows]),
                        pa.array(mix(shingles + again.astype(np.uint64) * _STEP).view(np.int64)),
                    ],
                    names=["node", "version", "size", "element"],
                )

    return texts.select("item", "text").mapInArrow(split, "node bigint, version bigint, size bigint, element bigint")


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size + 1e-6) / math.log(SIZE_CLASS)).cast("int")


def linkable_pairs(texts: DataFrame, open_nodes: DataFrame, threshold: float, words: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of different groups that may reach ``threshold``; none that does is missing.

    ``texts`` has ``item`` and ``text``; ``open_nodes`` has ``node``, ``group`` and ``outside``, and each
    pair has a node that is outside. Two texts of n and m elements are that similar only if they share
    k = threshold / (1 + threshold) * (n + m) of them. Put all elements in one order, rare ones first:
    then the first n - k + 1 of one text and the first m - k + 1 of the other have one in common.
    Edits make rare shingles, so a text far from all others finds no partner, however many lie around it.
    """
    share = threshold / (1 + threshold)
    elements = written(_elements(texts.join(open_nodes.select(F.col("node").alias("item")).hint("merge"), "item"), words), "elements")
    shared = elements.groupBy("element").agg(F.count(F.lit(1)).alias("holders"))
    order = Window.partitionBy("node", "version").orderBy("holders", "element")
    placed = elements.join(shared.hint("merge"), "element").withColumn("place", F.dense_rank().over(order) - 1).where("holders > 1")
    # The largest partner for which an element at this place still counts.
    largest = F.least((F.col("size") - F.col("place")) / share - F.col("size"), F.col("size") / threshold)
    placed = placed.where(largest >= threshold * F.col("size") - 1e-6).withColumn(
        "partner", F.explode(F.sequence(_size_class(threshold * F.col("size") - 2e-6), _size_class(largest)))
    )
    placed = placed.select("node", "size", "place", "element", "partner", _size_class(F.col("size")).alias("own"))
    placed = written(placed.join(open_nodes, "node"), "rare-elements")
    outside = placed.where("outside").select(
        "element", F.col("own").alias("partner"), F.col("partner").alias("own"), *[F.col(c).alias(f"other_{c}") for c in ("node", "group", "size", "place")]
    )
    needed = share * (F.col("size") + F.col("other_size")) - 1e-6
    return (
        outside.join(placed, ["element", "partner", "own"])
        .where((F.col("group") != F.col("other_group")) & (F.col("size") - F.col("place") >= needed) & (F.col("other_size") - F.col("other_place") >= needed))
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """Group near copies: one row per distinct ``item`` with ``group``, its group's smallest item.

    ``docs`` has ``item`` (a long) and ``text``; other columns are ignored. Texts with equal words
    form one node. In every band bucket each node is compared with one of them, the head: the node that
    meets most others over all bands, so the centre of a group of near copies. Groups join through the
    links that hold. Where a bucket still holds several groups, the nodes outside the largest of them look
    for links by their rare shingles (``linkable_pairs``). So the groups are at least those that comparing
    all pairs of every bucket would give, while a bucket costs a comparison for each member and not for each pair.

    Rows without an item are left out. Null, empty and wordless texts have equal (no) words and
    form one group. Rows that repeat an item with other texts link it wherever one of the texts
    does. An empty table gives an empty result.
    """
    docs = docs.where(F.col("item").isNotNull())
    signed = written(signatures(docs, words), "signatures")
    nodes = signed.groupBy("content").agg(F.min("item").alias("node"), F.first("bands").alias("bands"))
    nodes = written(nodes, "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(members.join(buckets, "band"), "buckets")
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    heads = members.join(met, "node").groupBy("band").agg(F.max_by("node", F.struct("met", "node")).alias("head"))
    # Texts travel once, by the same join at every size, for all nodes that share a bucket.
    texts = docs.select("item", "text").join(met.select(F.col("node").alias("item")).hint("merge"), "item")
    texts = written(texts, "candidate-texts")
    pairs = members.join(heads, "band").where("node != head").select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b"))
    pairs = written(pairs.distinct(), "pairs")
    links = written(compared(pairs, texts, words).where(F.col("similarity") >= threshold).select("a", "b"), "links")
    groups = connected(links).select(F.col("item").alias("node"), "group")

    totals = groups.groupBy("group").agg(F.count(F.lit(1)).alias("total"))
    placed = members.join(groups.join(totals, "group"), "node", "left").select(
        "band", "node", F.struct(F.coalesce("total", F.lit(1)).alias("total"), F.coalesce("group", "node").alias("group")).alias("in")
    )
    placed = written(placed, "placed")
    split = placed.groupBy("band").agg(F.max("in").alias("top"), F.min("in").alias("least")).where("top != least").select("band", "top")
    open_nodes = placed.join(split, "band").groupBy("node").agg(F.first("in.group").alias("group"), F.max(F.col("in") != F.col("top")).alias("outside"))
    rest = linkable_pairs(texts, written(open_nodes, "open-nodes"), threshold, words).join(pairs, ["a", "b"], "left_anti")
    more = compared(written(rest, "open-pairs"), texts, words).where(F.col("similarity") >= threshold).select("a", "b")
    groups = connected(written(links.union(more), "all-links"))
    final = nodes.join(groups.select(F.col("item").alias("node"), "group"), "node", "left").select(
        "content", F.coalesce("group", "node").alias("group")
    )
    return signed.select("item", "content").join(final, "content").groupBy("item").agg(F.min("group").alias("group"))
