"""Remove lines that many documents repeat, with an index that documents can enter and leave.

The index has two parts. An exact table holds a row for each line and document, so that inserting
and deleting documents are both exact. Cuckoo filters, one for each shard of the line keys, hold
the lines that are repeated often enough to be dropped. They are small, admit deletions, and
spare all other lines the join with the exact table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ledgerlens.llm.storage import with_fields, written
from ledgerlens.llm.textbytes import mix, raw_texts

_BLANKS = b" \t\n\x0b\x0c\r"


class CuckooFilter:
    """Membership of 128-bit keys by 16-bit fingerprints: no false negatives, few false positives.

    A fingerprint lies in one of two buckets of four places. If an insertion finds no place the
    filter becomes ``full`` and answers yes to everything, which costs time but no correctness.
    """

    PLACES = 4
    ROOM = 0.7  # share of places that a new filter fills

    def __init__(self, keys_expected: int = 0, data: bytes | None = None):
        if data is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys_expected) / self.PLACES / self.ROOM))))
            self.cells = np.zeros(buckets * self.PLACES, np.uint16)
        else:
            self.cells = np.frombuffer(data, np.uint16).copy()
        self.full = not len(self.cells)

    def to_bytes(self) -> bytes:
        return b"" if self.full else self.cells.tobytes()

    def _places(self, keys: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, bucket, other bucket) of each key."""
        halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        prints = (halves[:, 1] >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        buckets = np.uint64(len(self.cells) // self.PLACES - 1)
        first = halves[:, 0] & buckets
        return prints, first.astype(np.int64), (first ^ (mix(prints.astype(np.uint64)) & buckets)).astype(np.int64)

    def contains(self, keys: Iterable[bytes]) -> np.ndarray:
        keys = list(keys)
        if self.full or not keys:
            return np.full(len(keys), self.full)
        prints, first, second = self._places(keys)
        cells = self.cells.reshape(-1, self.PLACES)
        return ((cells[first] == prints[:, None]) | (cells[second] == prints[:, None])).any(axis=1)

    def insert(self, keys: Iterable[bytes]) -> None:
        keys = list(keys)
        if self.full or not keys:
            return
        cells, last = self.cells.tolist(), len(self.cells) // self.PLACES - 1
        for print_, first, second in zip(*(x.tolist() for x in self._places(keys))):
            bucket = first
            for kick in range(500):
                for b in {bucket, second} if not kick else {bucket}:
                    start = b * self.PLACES
                    for at in range(start, start + self.PLACES):
                        if not cells[at]:
                            cells[at] = print_
                            break
                    else:
                        continue
                    break
                else:  # move one that is there to its other bucket
                    at = bucket * self.PLACES + kick % self.PLACES
                    print_, cells[at] = cells[at], print_
                    bucket ^= int(mix(np.array([print_], np.uint64))[0]) & last
                    continue
                break
            else:
                self.full = True
                return
        self.cells = np.array(cells, np.uint16)

    def delete(self, keys: Iterable[bytes]) -> None:
        """Take out keys that were inserted before."""
        keys = list(keys)
        if self.full or not keys:
            return
        for print_, *buckets in zip(*(x.tolist() for x in self._places(keys))):
            for b in buckets:
                start = b * self.PLACES
                there = np.flatnonzero(self.cells[start : start + self.PLACES] == print_)
                if len(there):
                    self.cells[start + there[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """``references`` (``key``, ``item``): the documents of each line. ``repeated`` (``key``, ``items``,
    ``keeper``): lines of at least ``min_items`` documents and the document that keeps them.
    ``filters`` (``shard``, ``filter``): those lines' keys as cuckoo filters."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    min_items: int
    min_length: int


def line_key(line: bytes, min_length: int) -> bytes | None:
    """Digest of a line stripped of blanks at its ends, A-Z lower-cased; null below ``min_length`` characters."""
    line = line.strip(_BLANKS)
    if len(line) < min_length or len(line) < 4 * min_length and len(line.decode("utf-8", "replace")) < min_length:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def line_references(docs: DataFrame, min_length: int) -> DataFrame:
    """``key``, ``item`` for each different line of at least ``min_length`` characters of each row."""

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, source = [], []
            for row, text in enumerate(raw_texts(batch.column("text"))):
                mine = {line_key(line, min_length) for line in text.as_py().split(b"\n")} - {None}
                keys += mine
                source += [row] * len(mine)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column("item").take(pa.array(source, pa.int64()))], names=["key", "item"])

    return docs.where(F.col("item").isNotNull()).select("item", "text").mapInArrow(refer, "key binary, item bigint")


def _repeated(references: DataFrame, min_items: int) -> DataFrame:
    counts = references.groupBy("key").agg(F.count(F.lit(1)).alias("items"), F.max("item").alias("keeper"))
    return counts.where(F.col("items") >= min_items)


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def build_index(docs: DataFrame, min_items: int = 3, min_length: int = 20, keys_per_shard: int = 200_000) -> LineIndex:
    """Index the lines of ``docs`` (``item``, ``text``). Shards are as many as the repeated lines call for."""
    # Grouping by line and document first spreads a line that is everywhere over all tasks.
    references = written(line_references(docs, min_length).distinct(), "line-references")
    repeated = written(_repeated(references, min_items), "repeated-lines")
    shards = max(16, -(-repeated.count() // keys_per_shard))
    return LineIndex(references, repeated, _updated_filters(None, repeated, None, shards), shards, min_items, min_length)


def update_index(index: LineIndex, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> LineIndex:
    """The index after the documents ``deleted`` (``item``) left and ``inserted`` (``item``, ``text``) came.

    Lines whose count reaches the limit enter the filters and those that fall below it leave them,
    so inserting documents and deleting them again restores every answer.
    """
    references = index.references
    if deleted is not None:
        references = references.join(deleted.select("item").distinct(), "item", "left_anti").select("key", "item")
    if inserted is not None:
        references = references.union(line_references(inserted, index.min_length)).distinct()
    references = written(references, "line-references")
    repeated = written(_repeated(references, index.min_items), "repeated-lines")
    came = repeated.join(index.repeated, "key", "left_anti")
    went = index.repeated.join(repeated, "key", "left_anti")
    filters = _updated_filters(index.filters, came, went, index.shards)
    return LineIndex(references, repeated, filters, index.shards, index.min_items, index.min_length)


def _updated_filters(filters: DataFrame | None, came: DataFrame, went: DataFrame | None, shards: int) -> DataFrame:
    changes = came.select(_shard(shards).alias("shard"), "key", F.lit(True).alias("came"))
    if went is not None:
        changes = changes.union(went.select(_shard(shards), "key", F.lit(False)))

    def change(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        kept = CuckooFilter(data=old["filter"].iloc[0]) if len(old) else CuckooFilter(2 * len(rows))
        kept.delete(rows.loc[~rows["came"].astype(bool), "key"])
        kept.insert(rows.loc[rows["came"].astype(bool), "key"])
        shard = old["shard"].iloc[0] if len(old) else rows["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "filter": [kept.to_bytes()]})

    spark = came.sparkSession
    before = filters if filters is not None else spark.range(0).select(F.col("id").cast("int").alias("shard"), F.lit("").cast("binary").alias("filter"))
    made = before.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, "shard int, filter binary")
    return written(made, "line-filters")


def possibly_repeated(references: DataFrame, index: LineIndex, spread: int = 64) -> DataFrame:
    """The ``references`` (``key``, ``item``) whose key the filters hold, and few others.

    Each shard's filter travels ahead of its lines in sorted partitions, in ``spread`` copies so
    that a line found everywhere doesn't fill one task.
    """
    lines = references.select(
        _shard(index.shards).alias("shard"), F.pmod(F.xxhash64("item"), F.lit(spread)).cast("int").alias("part"), F.lit(1).alias("turn"), "key", "item"
    )
    heads = index.filters.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"), F.lit(0).alias("turn"), F.col("filter").alias("key"), F.lit(None).cast("long").alias("item")
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current = None, None
        for batch in batches:
            shards, turns = (batch.column(c).to_numpy() for c in ("shard", "turn"))
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (turns[1:] != turns[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shards)]):
                if start == end:
                    continue
                keys = batch.column("key").slice(start, end - start)
                if turns[start] == 0:
                    shard, current = shards[start], CuckooFilter(data=keys[0].as_py())
                elif shards[start] == shard:
                    hit = pa.array(current.contains(keys.to_pylist()))
                    yield pa.RecordBatch.from_arrays([keys.filter(hit), batch.column("item").slice(start, end - start).filter(hit)], names=["key", "item"])

    return heads.union(lines).repartition("shard", "part").sortWithinPartitions("shard", "part", "turn").drop("part").select("shard", "turn", "key", "item").mapInArrow(probe, "key binary, item bigint")


def drop_repeated_lines(docs: DataFrame, index: LineIndex, references: DataFrame | None = None, item: str = "item") -> DataFrame:
    """``docs`` (an id named by ``item``, ``text`` and any other columns) without lines that other documents keep.

    A line goes if the index has it in at least ``min_items`` documents, unless this document is
    its keeper, the largest item that holds it; blanks at a line's ends and the case of A-Z make no
    difference. Adds ``lines`` (before) and ``dropped``. Null and empty texts are one empty line.
    Rows without an item keep all lines; rows that repeat an item are one document to the index
    and are all treated alike. ``references`` may name the documents' lines where the index has
    just read them. A column of ``docs`` named ``lines`` or ``dropped`` is replaced.
    """
    if references is None:
        references = line_references(docs.select(F.col(f"`{item}`").alias("item"), "text"), index.min_length)
    doomed = (
        possibly_repeated(references, index)
        .join(index.repeated.select("key", "keeper"), "key")
        .where("item != keeper")
        .groupBy("item")
        .agg(F.collect_set("key").alias("_doomed"))
    )
    min_length = index.min_length
    other = [c for c in docs.columns if c not in ("text", "lines", "dropped")]
    rest = docs.select(F.col(f"`{item}`").alias("item"), "text", F.struct(*[F.col(f"`{c}`") for c in other]).alias("_rest"))
    schema = with_fields(rest.select("_rest").schema, text=StringType(), lines=LongType(), dropped=LongType())

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, gone in zip(raw_texts(batch.column("text")), batch.column("_doomed")):
                text = text.as_py()
                lines.append(text.count(b"\n") + 1)
                dropped.append(0)
                if gone.is_valid:
                    gone = set(gone.as_py())
                    kept = [line for line in text.split(b"\n") if line_key(line, min_length) not in gone]
                    dropped[-1] = lines[-1] - len(kept)
                    text = b"\n".join(kept)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_rest"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                names=["_rest", "text", "lines", "dropped"],
            )

    # One kind of join at every size, so that its cost can be foreseen.
    cleaned = rest.join(doomed.hint("merge"), "item", "left").select("_rest", "text", "_doomed").mapInArrow(drop, schema)
    return cleaned.select(*[F.col(f"_rest.`{c}`") if c != "text" else F.col("text") for c in docs.columns if c not in ("lines", "dropped")], "lines", "dropped")
