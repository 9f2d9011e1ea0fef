"""Pack tokenised documents into sequences of equal length with little padding.

Documents are cut into pieces of at most one sequence. How pieces of each length go together is a
cutting-stock problem over the histogram of lengths: column generation solves its linear program,
and the rounded patterns are dealt out to the pieces in rank order.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.memo import Memo
from ledgerlens.llm.ranking import gapless_rank
from ledgerlens.llm.storage import written
from ledgerlens.llm.textbytes import raw_texts

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE vocabulary in the rank format (base64 token, id)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


def added_tokens(ranks_path: str) -> dict[str, int]:
    """Strings that are one token wherever they stand, from the JSON file beside the rank file."""
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as vocabulary:
        tokens = json.load(vocabulary)["added_tokens"]
    for t in tokens:
        if t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]):
            raise ValueError(f"added token {t['content']!r} depends on white space or words around it, which is not supported")
    return {t["content"]: t["id"] for t in tokens}


#: Short texts of each generation whose ids a worker remembers; workers keep them while other steps run.
REMEMBERED = 200_000
#: Most bytes of a text that is remembered. Longer ones seldom repeat and are encoded at once: looking up
#: their words one by one takes longer than encoding does.
SHORT = 32


@lru_cache(maxsize=1)
def word_tokens(ranks_path: str) -> tuple[Callable[[str], bytes], Memo]:
    """An encoder to 32-bit little-endian ids, and its results for short texts, kept by a worker between tasks."""
    import tiktoken

    coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=load_ranks(ranks_path), special_tokens=added_tokens(ranks_path))
    encode = lambda text: coder.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
    return encode, Memo(lambda texts: [encode(text.decode("utf-8", "replace")) for text in texts], REMEMBERED)


def token_ids(texts: list[bytes], ranks_path: str) -> list[bytes]:
    """The ids of each UTF-8 text, 32-bit little-endian."""
    encode, known = word_tokens(ranks_path)
    short = known.joined([[text] if len(text) <= SHORT else [] for text in texts])
    return [ids if len(text) <= SHORT else encode(text.decode("utf-8", "replace")) for text, ids in zip(texts, short)]


def token_pieces(docs: DataFrame, ranks_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Tokenise ``docs`` (``item``, ``text``), put ``end_id`` after each, and cut at every ``capacity`` ids.

    Returns a row for each piece: ``item``, ``start`` (ids before it), ``length``, ``ids`` (32-bit
    little-endian) and ``item_tokens`` (all ids of the document). Added tokens of the vocabulary,
    such as ``<|endoftext|>``, get their own ids. Null and empty texts are one piece that holds
    ``end_id`` alone; repeated rows are documents of their own. The vocabulary files must exist
    where tasks run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        step = 4 * capacity
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                row, start, ids, total = [], [], [], []
                for i, code in enumerate(token_ids(raw_texts(part.column("text")).to_pylist(), ranks_path)):
                    code += end
                    for begin in range(0, len(code), step):
                        row.append(i)
                        start.append(begin // 4)
                        ids.append(code[begin : begin + step])
                        total.append(len(code) // 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column("item").take(pa.array(row)), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    names=["item", "start", "length", "ids", "item_tokens"],
                )

    return docs.select("item", "text").mapInArrow(run, "item bigint, start bigint, length bigint, ids binary, item_tokens bigint")


def _best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The most valuable multiset of ``sizes`` that fits in ``room`` (unbounded knapsack), as a count of each."""
    useful = np.flatnonzero(values > 1e-9)
    worth, pattern, space = np.zeros(room + 1), np.zeros(len(sizes)), room
    for value, size in zip(values[useful].tolist(), sizes[useful].tolist()):
        while size <= room:  # 1, 2, 4, ... of a size make up any number of it
            np.maximum(worth[size:], worth[:-size] + value, out=worth[size:])
            value, size = 2 * value, 2 * size
    values, sizes = values[useful], sizes[useful]
    while fits := int(np.searchsorted(sizes, space, "right")):
        gains = worth[space - sizes[:fits]] + values[:fits]
        best = int(gains.argmax())
        pattern[useful[best]] += 1
        space -= int(sizes[best])
    return pattern


def length_classes(lengths: np.ndarray, counts: np.ndarray, classes: int) -> np.ndarray:
    """For each of the ascending ``lengths``, the length it is planned as: the largest of its class.

    Up to ``classes`` lengths are planned as they are. Of more, frequent ones get narrow classes:
    each class holds about the same sum of square roots of counts, which keeps rounding low.
    """
    if len(lengths) <= classes:
        return lengths
    weight = np.cumsum(np.sqrt(counts))
    label = np.minimum(classes - 1, (weight - np.sqrt(counts) / 2) * classes / weight[-1]).astype(np.int64)
    return lengths[np.searchsorted(label, label, "right") - 1]


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 5e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns (count of each size, times used) that cover ``demand`` exactly with few bins of ``room``.

    ``sizes`` ascend and are at most ``room``. The linear program starts from bins of one size
    each. Its dual prices go into a knapsack, whose best pattern enters the basis. The worth of that
    pattern also bounds how few bins any plan needs; rounds end within a share ``gap`` of the best
    bound, or after 40 for each size, since every basis is a valid plan. Whole multiples of the
    patterns are kept, and the few items left over are placed largest first.
    """
    n = len(sizes)
    fit = room // sizes
    basis, inverse = np.diag(fit.astype(float)), np.diag(1.0 / fit)
    amount, bound = inverse @ demand, 0.0
    for _ in range(40 * n):
        prices = inverse.sum(axis=0)
        pattern = _best_pattern(prices, sizes, room)
        bound = max(bound, amount.sum() / max(1.0, prices @ pattern))
        if amount.sum() <= (1 + gap) * bound:
            break
        change = inverse @ pattern
        can = change > 1e-9
        steps = np.where(can, np.maximum(amount, 0) / np.where(can, change, 1), np.inf)
        out = int(steps.argmin())
        amount = amount - steps[out] * change
        amount[out] = steps[out]
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    times = np.floor(np.maximum(amount, 0) + 1e-6).astype(np.int64)
    left = demand - (basis @ times).astype(np.int64)
    for j in range(n):  # rounding errors may have taken one too many
        while (left < 0).any() and times[j] and (basis[left < 0, j] > 0).any():
            times[j] -= 1
            left = left + basis[:, j].astype(np.int64)
    patterns = [(basis[:, j].astype(np.int64), int(times[j])) for j in range(n) if times[j]]
    while left.any():
        pattern, space = np.zeros(n, np.int64), room
        for j in range(n - 1, -1, -1):
            take = min(int(left[j]), space // int(sizes[j]))
            pattern[j] += take
            space -= take * int(sizes[j])
        again = int((left[pattern > 0] // pattern[pattern > 0]).min())
        patterns.append((pattern, again))
        left = left - again * pattern
    return patterns


def pack(pieces: DataFrame, capacity: int = 2048, classes: int = 128) -> DataFrame:
    """Give each piece (``item``, ``start``, ``length`` from 1 to ``capacity``) a ``sequence`` and an ``offset`` in it.

    No sequence holds more than ``capacity`` ids and offsets leave no gap. The plan knows up to
    ``classes`` lengths as they are; with more, some are rounded up to the next, which leaves a little
    empty. The driver sees the histogram and the patterns, bounded by ``capacity`` and ``classes``;
    pieces are ranked and placed by tasks. Other columns stay, but for any named ``sequence`` or
    ``offset``, which are replaced. An empty table gives an empty result.
    """
    keep = [c for c in pieces.columns if c not in ("sequence", "offset")]
    pieces = written(pieces.select(*[F.col(f"`{c}`") for c in keep]), "pieces")
    found = sorted((r["length"], r["n"]) for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect())
    lengths, counts = np.array(found, np.int64).reshape(-1, 2).T
    planned = length_classes(lengths, counts, classes)
    sizes, own = np.unique(planned, return_inverse=True)
    demand = np.bincount(own, counts, len(sizes)).astype(np.int64)
    places, sequence, used = [], 0, np.zeros(len(sizes), np.int64)
    for pattern, times in cutting_patterns(sizes, demand, capacity):
        for i in np.flatnonzero(pattern).tolist():
            many = int(pattern[i]) * times
            places.append((int(sizes[i]), int(used[i]), int(used[i]) + many, sequence, times))
            used[i] += many
        sequence += times
    spark = pieces.sparkSession
    plan = spark.createDataFrame(places, "_class bigint, _from bigint, _to bigint, _sequence bigint, _times bigint")
    rounded = spark.createDataFrame(list(zip(lengths.tolist(), planned.tolist())), "length bigint, _class bigint")
    sized = pieces.join(F.broadcast(rounded), "length")
    ranked = gapless_rank(sized, "_class", [F.col("item"), F.col("start")], ["item", "start"], int(counts.sum()), rank="_rank")
    placed = ranked.join(F.broadcast(plan), "_class").where("_rank >= _from and _rank < _to")
    placed = placed.withColumn("sequence", F.col("_sequence") + (F.col("_rank") - F.col("_from")) % F.col("_times"))
    before = Window.partitionBy("sequence").orderBy(F.desc("length"), "item", "start", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return placed.select(*[F.col(f"`{c}`") for c in keep], "sequence", "offset")


def ranks_file(folder: str | None = None) -> str:
    """The byte-level BPE rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
