"""Exact top-k search by integer inner product, through histograms of all scores.

Every query meets every candidate, in blocks of thousands. No score is stored or sorted: each
pass counts scores in ever finer bins until the k-th highest score of every query is known, and
a last pass returns the rows that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written
from ledgerlens.llm.vectors import packed, unpack, usable

#: Bins of one pass; each pass narrows the range of a query's k-th score by this factor.
BINS = 2048
#: Scores are held within this, so that differences of two fit 64 bits.
LARGEST = float(1 << 61)


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer-valued vectors, exact while they fit 64 bits."""
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if bound < 2.0**53:
        return (queries @ rows.T).astype(np.int64)
    if bound < LARGEST:
        return queries.astype(np.int64) @ rows.astype(np.int64).T
    return np.clip(queries @ rows.T, -LARGEST, LARGEST).astype(np.int64)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, candidate ids, scores, lowest, width) of each pair of blocks; a row's own id is no candidate."""
    for batch in batches:
        for row in batch.to_pylist():
            if row["q_width"] != row["width"]:
                continue
            queries, wanted = unpack(row["q_ids"], row["q_data"], row["q_width"] + 3)
            ids, rows = unpack(row["ids"], row["data"], row["width"])
            high, low, width = wanted[:, -3:].astype(np.int64).T
            vectors, lowest = wanted[:, :-3], (high << 32) + low
            for at in range(0, len(queries), 256):
                part = slice(at, at + 256)
                yield queries[part], ids, _scores(vectors[part], rows), lowest[part], width[part]


def _count(k: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, ids, scores, lowest, width in _meetings(batches):
            n = len(queries)
            bins = (scores - lowest[:, None]) // width[:, None]
            inside = (bins >= 0) & (queries[:, None] != ids[None, :])
            bins = np.minimum(bins, BINS) + np.arange(n)[:, None] * (BINS + 1)
            counts = np.bincount(bins[inside], minlength=n * (BINS + 1)).reshape(n, BINS + 1)
            # The k-th score overall is no lower than the k-th here: lower bins can't hold it.
            higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, step = np.nonzero((counts > 0) & (higher < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[query]), pa.array(step.astype(np.int32)), pa.array(counts[query, step])], names=["item", "bin", "n"]
            )

    return count


def _select(k: int):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, ids, scores, lowest, _ in _meetings(batches):
            query, row = np.nonzero((scores >= lowest[:, None]) & (queries[:, None] != ids[None, :]))
            value = scores[query, row]
            order = np.lexsort((ids[row], -value, query))
            query, row, value = query[order], row[order], value[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = place < k  # of equal scores no more than k can be wanted from one block
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[query[best]]), pa.array(ids[row[best]]), pa.array(value[best])], names=["query_id", "item", "score"]
            )

    return select


def top_k(queries: DataFrame, candidates: DataFrame, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` highest-scoring candidates of each query: ``query_id``, ``rank`` from 1, ``item``, ``score``.

    Both tables have ``item`` and ``vector``. Components x count as floor(``scale`` * x); a score
    is the inner product of these integers. Ties go to the smaller item, and a query never finds
    its own item. Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do pairs of different length. A query item that repeats is searched once, with its
    smallest vector; candidate rows that repeat an item are candidates each. Scores beyond 2^61
    count as 2^61. Fewer than ``k`` candidates are all returned; empty tables give no rows.
    """
    whole = lambda df: usable(df).select("item", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    rows = written(packed(whole(candidates)), "vector-blocks")
    asked = whole(queries).groupBy("item").agg(F.min("vector").alias("vector"))
    size = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x * x)
    longest = candidates.transform(whole).agg(F.max(size("vector"))).first()[0] or 0.0
    reach = F.least(F.ceil(F.sqrt(size("vector") * F.lit(longest))) + 1, F.lit(LARGEST)).cast("long")
    state = asked.select("item", "vector", (-reach).alias("lowest"), F.ceil((2 * reach + 1) / BINS).cast("long").alias("width"))
    state = written(state, "query-state")
    while (state.agg(F.max("width")).first()[0] or 0) > 0:
        counts = _met(state, rows).mapInArrow(_count(k), "item bigint, bin int, n bigint").groupBy("item", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("item").orderBy(F.desc("bin"))
        found = (
            counts.select("item", "bin", F.sum("n").over(down).alias("reached"))
            .where(F.col("reached") >= k)
            .groupBy("item")
            .agg(F.max("bin").alias("bin"))
        )
        # The bin of the k-th score is the next range; with fewer than k scores the lowest bound stays.
        lowest = F.col("lowest") + F.coalesce("bin", F.lit(0)) * F.col("width")
        width = F.when(F.col("width") > 1, F.ceil(F.col("width") / BINS)).otherwise(0)
        state = written(
            state.join(found, "item", "left").select("item", "vector", lowest.alias("lowest"), width.cast("long").alias("width")), "query-state"
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "item")
    return (
        _met(state, rows)
        .mapInArrow(_select(k), "query_id bigint, item bigint, score bigint")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "item", "score")
    )


def _met(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Each block of queries, with the bounds of their k-th score as two more components, beside each block of rows."""
    # The lowest score in two parts, each exact as a double.
    bounds = F.array(*[c.cast("double") for c in (F.shiftright("lowest", 32), F.col("lowest").bitwiseAND(F.lit((1 << 32) - 1)), F.greatest("width", F.lit(1)))])
    asked = packed(state.select("item", F.concat("vector", bounds).alias("vector")))
    asked = asked.select(F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), (F.col("width") - 3).alias("q_width"))
    return rows.crossJoin(asked)
