"""Frequent phrases of a corpus, and those whose words belong together.

Phrases are counted by fingerprints. Prefix sums of a polynomial over the words' hashes give the
fingerprint of every run of words by one subtraction (Rabin-Karp). A shuffle adds up counts by
fingerprint, with a pointer to one document that holds the phrase; only phrases that turn out frequent
are then read from their documents. The sum of a second hash over all occurrences shows whether any of
them was another phrase with the same fingerprint; such phrases are counted again by their text.

A phrase is only as frequent as its parts, so longer ones are counted where the shorter ones inside
them are frequent. Tasks know those from a bitmap of fixed size, which may let others pass but loses none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written
from ledgerlens.llm.textbytes import hashed_words, mix, text_blocks

#: Bytes that end a piece of text; no phrase reaches over one.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD = re.compile(rb"[^ \t.,;:!?\n\x0b\x0c\r]+")
#: Bits of the bitmap of frequent phrases (16 MB).
BITMAP = 27
#: Bits of the second hash. Its sum over 2**40 occurrences stays below 2**63.
MARK = np.uint64((1 << 22) - 1)
#: Parts in which the phrases of a group are ranked first.
PARTS = 32
#: Phrases that a task gathers before it adds them up.
GATHERED = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_table() -> np.ndarray:
    """Words are runs of anything but blanks and breaks, A-Z lower-cased; a zero byte counts as a letter."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0] = 0xFF  # a byte that UTF-8 never has
    table[list(b" \t" + BREAKS)] = 0
    return table


_TABLE = _byte_table()
_BREAK = np.isin(np.arange(256), list(BREAKS))


class Words:
    """The words of consecutive texts, and the fingerprints of all phrases in them."""

    def __init__(self, bounds: np.ndarray, data: np.ndarray, groups: np.ndarray, bits: int):
        self.bounds, self.data, self.groups, self.bits = bounds, data, groups, bits
        first, self.starts, self.rows = hashed_words(data, bounds, _TABLE)
        second, _, _ = hashed_words(data, bounds, _TABLE * np.uint8(7))  # other bytes, so another hash
        breaks = np.append(0, np.cumsum(_BREAK[data]))
        self.piece = breaks[self.starts] + self.rows  # rises with every break and every text
        powers = np.ones(len(first) + 1, np.uint64)
        powers[1:] = _BASE
        self.sums = [np.append(np.uint64(0), np.cumsum(h * np.cumprod(powers)[:-1])) for h in (first, second)]
        powers[1:] = _UNBASE
        self.back = np.cumprod(powers)

    def at(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin."""
        last = len(self.starts) - size + 1
        return np.flatnonzero(self.piece[:last] == self.piece[size - 1 :]) if last > 0 else np.zeros(0, np.int64)

    def hashes(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the phrases of ``size`` words at ``at``, and their second hashes."""
        salt = self.groups[self.rows[at]] + np.uint64(size)
        first, second = (mix((s[at + size] - s[at]) * self.back[at] + salt) for s in self.sums)
        return first >> np.uint64(64 - self.bits), second & MARK

    def text(self, at: int, size: int) -> bytes:
        """The phrase of ``size`` words at ``at``, with single spaces."""
        end = self.starts[at + size] if at + size < len(self.starts) else len(self.data)
        end = min(int(end), int(self.bounds[self.rows[at] + 1]))
        return b" ".join(_WORD.findall(self.data[self.starts[at] : end].tobytes().lower())[:size])


def _word_blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.RecordBatch, int, Words]]:
    for batch in batches:
        groups = batch.column("salt").to_numpy().view(np.uint64)
        for first, bounds, data in text_blocks(batch.column("text")):
            yield batch, first, Words(bounds, data, groups[first : first + len(bounds) - 1], bits)


def _numbers(prints: np.ndarray, bits: int) -> np.ndarray:
    """Places of fingerprints in the bitmap."""
    return prints >> np.uint64(max(0, bits - BITMAP))


def _passes(bitmap: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    number = _numbers(prints, bits)
    return (bitmap[(number >> np.uint64(6)).astype(np.int64)] >> (number & np.uint64(63))) & np.uint64(1) != 0


def _bitmap(prints: DataFrame, bits: int) -> np.ndarray:
    """A bit for each fingerprint (``print``), by its highest bits. At most 2**BITMAP bits reach the driver."""
    number = F.shiftrightunsigned("print", max(0, bits - BITMAP))
    cells = prints.groupBy(F.shiftright(number, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {max(0, bits - BITMAP)}) & 63 as int))")).alias("set"))
    found = cells.toArrow()
    bitmap = np.zeros(1 << (BITMAP - 6), np.uint64)
    bitmap[found.column("cell").to_numpy()] = found.column("set").to_numpy().view(np.uint64)
    return bitmap


def _added_up(parts: list[np.ndarray]) -> np.ndarray:
    """Rows of (fingerprint, count, sum of second hashes, pointer), one for each fingerprint."""
    rows = np.concatenate(parts, axis=1)
    order = np.argsort(rows[0], kind="stable")
    rows = rows[:, order]
    new = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])) if rows.shape[1] else np.zeros(0, np.int64)
    if not len(new):
        return rows
    return np.stack([rows[0, new], np.add.reduceat(rows[1], new), np.add.reduceat(rows[2], new), np.minimum.reduceat(rows[3], new)])


def _counted(docs: DataFrame, size: int, frequent, bits: int) -> DataFrame:
    """``print``, ``count``, ``marks`` and ``pointer`` for phrases of ``size`` words that ``frequent``, a bitmap, doesn't rule out.

    With single words come phrases of no words, which count all words of their group.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def batch_of(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["print", "count", "marks", "pointer"])

        for batch, first, words in _word_blocks(batches, bits):
            pointers = batch.column("pointer").to_numpy()[first:]
            at = words.at(size)
            if frequent is not None and len(at):
                shorter = words.at(size - 1)
                kept = np.zeros(len(words.starts) + 1, bool)
                kept[shorter] = _passes(frequent.value, words.hashes(shorter, size - 1)[0], bits)
                at = at[kept[at] & kept[at + 1]]
            prints, marks = words.hashes(at, size)
            parts.append(np.stack([prints.view(np.int64), np.ones(len(at), np.int64), marks.view(np.int64), pointers[words.rows[at]]]))
            if size == 1 and len(at):
                heads = np.flatnonzero(np.append(True, words.rows[1:] != words.rows[:-1]))
                prints, marks = words.hashes(heads, 0)
                number = np.diff(np.append(heads, len(at)))
                parts.append(np.stack([prints.view(np.int64), number, marks.view(np.int64) * number, pointers[words.rows[heads]]]))
            held += parts[-1].shape[1] + len(at)
            if held > GATHERED:
                parts = [_added_up(parts)]
                held = parts[0].shape[1]
                if held > GATHERED // 2:
                    yield batch_of(parts[0])
                    parts, held = [], 0
        if parts:
            yield batch_of(_added_up(parts))

    found = docs.select("text", "salt", "pointer").mapInArrow(count, "print bigint, count bigint, marks bigint, pointer bigint")
    return found.groupBy("print").agg(F.sum("count").alias("count"), F.sum("marks").alias("marks"), F.min("pointer").alias("pointer"))


def _spelled(docs: DataFrame, prints: DataFrame, longest: int, bits: int) -> DataFrame:
    """``group``, ``phrase``, ``words`` and ``mark`` (second hash) for each of ``prints`` (``print``, ``pointer``), read from its document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, words in _word_blocks(batches, bits):
            groups = batch.column("group")
            wanted = batch.column("prints").slice(first, len(words.bounds) - 1).flatten().to_numpy()
            wanted = np.unique(wanted).view(np.uint64)
            wanted.sort()
            found = []
            for size in range(longest + 1):
                at = words.at(size) if size else np.arange(len(words.starts))
                prints, marks = words.hashes(at, size)
                place = np.minimum(np.searchsorted(wanted, prints), len(wanted) - 1)
                hits = np.flatnonzero(wanted[place] == prints)
                _, one = np.unique(prints[hits], return_index=True)
                for i in hits[one].tolist():
                    start = int(at[i])
                    found.append((int(prints[i].view(np.int64)), groups[first + int(words.rows[start])].as_py(), words.text(start, size).decode(), size, int(marks[i])))
            columns = list(zip(*found)) if found else [()] * 5
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["print", "group", "phrase", "words", "mark"])

    lists = prints.groupBy("pointer").agg(F.collect_list("print").alias("prints"))
    rows = docs.join(lists, "pointer").select("text", "salt", "group", "prints")
    return rows.mapInArrow(read, "print bigint, group string, phrase string, words int, mark bigint").dropDuplicates(["print"])


def _recounted(docs: DataFrame, prints: DataFrame, longest: int, bits: int) -> DataFrame:
    """``group``, ``phrase``, ``words`` and ``count`` of all phrases with one of the fingerprints ``prints``, told apart by their text."""
    wanted = docs.sparkSession.sparkContext.broadcast(_bitmap(prints, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, words in _word_blocks(batches, bits):
            tally, groups = Counter(), batch.column("group")
            for size in range(1, longest + 1):
                at = words.at(size)
                hashes = words.hashes(at, size)[0]
                for i in np.flatnonzero(_passes(wanted.value, hashes, bits)).tolist():
                    start = int(at[i])
                    tally[int(hashes[i].view(np.int64)), groups[first + int(words.rows[start])].as_py(), words.text(start, size).decode(), size] += 1
            columns = list(zip(*((*key, n) for key, n in tally.items()))) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["print", "group", "phrase", "words", "count"])

    found = docs.select("text", "salt", "group").mapInArrow(count, "print bigint, group string, phrase string, words int, count bigint")
    found = found.groupBy("print", "group", "phrase", "words").agg(F.sum("count").alias("count"))
    return found.join(prints.select("print"), "print", "left_semi").drop("print")


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, bits: int = 64) -> DataFrame:
    """Exact counts of the phrases of up to ``longest`` words that occur at least ``least`` times in their group.

    ``docs`` has ``item`` (any integer), ``text`` and ``group`` (a string, never null). A-Z count as
    lower case; words are separated by spaces and tabs, and phrases end at punctuation and line breaks.
    Returns ``group``, ``phrase`` (words joined by a space), ``words`` and ``count``; the phrase of no
    words has the number of all words of the group. Null and empty texts have no words, repeated rows
    count each time, and other columns are ignored. ``bits`` is the length of fingerprints.
    """
    spark = docs.sparkSession
    docs = docs.select(
        "text", "group", F.xxhash64("group").alias("salt"), F.coalesce(F.col("item").cast("long"), F.xxhash64("text")).alias("pointer")
    ).where(F.octet_length("text") > 0)
    levels, frequent = [], None
    for size in range(1, longest + 1):
        levels.append(written(_counted(docs, size, frequent, bits).where(F.col("count") >= least), "phrase-counts"))
        if size < longest:
            frequent = spark.sparkContext.broadcast(_bitmap(levels[-1], bits))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    spelled = written(counts.join(_spelled(docs, counts, longest, bits), "print"), "phrases")
    pure = F.col("marks") == F.col("mark") * F.col("count")
    mixed = spelled.where(~pure | F.col("mark").isNull()).select("print")
    result = spelled.where(pure).select("group", "phrase", "words", "count")
    if mixed.isEmpty():
        return result
    return result.union(_recounted(docs, mixed, longest, bits).where(F.col("count") >= least).select("group", "phrase", "words", "count"))


def best_phrases(docs: DataFrame, top: int, longest: int = 3, least: int = 10, inside: float = 0.5, bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each group whose words occur together most often for how common they are.

    ``docs``, ``longest`` and ``least`` are as for ``frequent_phrases``. A phrase of count a is cut after
    each of its words; with l and r the counts of the two parts, the lowest a * a / (l * r), in
    millionths and rounded down, is its score. Phrases that occur for a share of ``inside`` or more
    within one longer frequent phrase are left out. Ties go to the more frequent phrase, then by text.

    Returns ``group``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the group) and ``score``.
    """
    counts = written(frequent_phrases(docs, longest, least, bits), "phrases")
    several = counts.where("words > 1").select("group", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("w"), "words")
    cuts = several.select("group", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    joined = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    parts = cuts.select("group", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    number = lambda name: counts.select("group", F.col("phrase").alias(name), F.col("count").alias(name[0]))
    parts = parts.join(number("first").withColumnRenamed("f", "l"), ["group", "first"]).join(number("rest"), ["group", "rest"])
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    lowest = parts.withColumn("score", score).groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array(joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1)))
    longer = several.where("words > 2").select("group", "a", inner.alias("phrase")).groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["group", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("a") * inside, F.lit(True)))

    # The best of each part of a group are found first, so the final ranking sees PARTS * top rows of it.
    first = lambda df, *by: df.withColumn("rank", F.row_number().over(Window.partitionBy("group", *by).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    ranked = first(first(kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))), "part"))
    totals = counts.where("words = 0").select("group", F.col("count").alias("n"))
    return ranked.join(totals, "group").select("group", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
