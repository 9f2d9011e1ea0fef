"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Codes come from rotations fitted so that the signs of the rotated components lose little. An
index block keeps the codes cut into substrings, with a directory of each substring's values. By
the pigeonhole principle a code within a Hamming radius r of a query has a substring within
r / (number of substrings), so the directories retrieve every such code, and the original vectors
decide the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written
from ledgerlens.llm.vectors import packed, unpack, usable


@dataclass(frozen=True)
class CodeModel:
    """Rotations to binary codes. ``scale`` is the longest vector: shorter ones get one more
    component that makes all lengths equal, so that nearness by angle is nearness by inner product."""

    rotation: np.ndarray
    scale: float
    radius: int

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes (rows x substrings of 16 bits)."""
        length = np.linalg.norm(vectors, axis=1)
        if query:
            vectors, rest = vectors / np.maximum(length, 1e-300)[:, None], np.zeros(len(vectors))
        else:
            vectors = vectors / self.scale
            rest = np.sqrt(np.clip(1 - (length / self.scale) ** 2, 0, None))
        signs = np.column_stack([vectors, rest]) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint16)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distances between the rows of two code tables."""
    total = np.zeros((len(a), len(b)), np.uint16)
    for j in range(a.shape[1]):
        total += np.bitwise_count(a[:, j, None] ^ b[None, :, j])
    return total


def fit_codes(sample: np.ndarray, scale: float, k: int, bits: int = 128, keep: float = 0.98, seed: int = 7, turns: int = 30) -> CodeModel:
    """Learn rotations from ``sample`` by iterative quantisation, and the radius that holds a
    share ``keep`` of the true ``k`` nearest neighbours within it.

    The neighbours of a denser table lie closer, so the radius learned from a sample is on the
    safe side for the whole.
    """
    random = np.random.default_rng(seed)
    length = np.linalg.norm(sample, axis=1) / scale
    full = np.column_stack([sample / scale, np.sqrt(np.clip(1 - length**2, 0, None))])
    width = full.shape[1]
    parts = []
    for _ in range(-(-bits // width)):
        rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(full.T @ np.sign(full @ rotation))
            rotation = left @ right
        parts.append(rotation)
    model = CodeModel(np.column_stack(parts)[:, :bits], scale, bits)
    some = random.permutation(len(sample))[:256]
    products = sample[some] @ sample.T
    products[np.arange(len(some)), some] = -np.inf
    near = np.argsort(-products, axis=1)[:, : min(k, len(sample) - 1)]
    apart = distances(model.codes(sample[some], True), model.codes(sample))
    if near.size:
        radius = int(np.quantile(np.take_along_axis(apart, near, axis=1), keep))
        model = CodeModel(model.rotation, scale, radius)
    return model


def directories(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each substring its distinct values, at most 2^16 however many codes there are, and each code's place among them."""
    return [np.unique(codes[:, j], return_inverse=True) for j in range(codes.shape[1])]


def within(codes: np.ndarray, index: list[tuple[np.ndarray, np.ndarray]], asked: np.ndarray, radius: int) -> np.ndarray:
    """Which codes (columns) lie within ``radius`` of each query's (rows), found through the directories."""
    parts = codes.shape[1]
    found = np.zeros((len(asked), len(codes)), bool)
    for j, (values, place) in enumerate(index):
        hit = np.bitwise_count(asked[:, j, None] ^ values[None, :]) <= radius // parts
        found |= hit[:, place]
    query, row = np.nonzero(found)
    apart = np.bitwise_count(asked[query] ^ codes[row]).sum(axis=1)
    found[query[apart > radius], row[apart > radius]] = False
    return found


def nearest(queries: DataFrame, candidates: DataFrame, k: int, bits: int = 128, sample: int = 8192) -> DataFrame:
    """About the ``k`` candidates with the largest inner product for each query: ``query_id``,
    ``rank`` from 1, ``item``, ``score`` (the exact product in double precision).

    Both tables have ``item`` and ``vector``. Codes are fitted on at most ``sample`` vectors, those
    with the smallest hashes; every row is indexed. Where a block holds fewer than ``k`` codes
    within the radius, the query's radius grows there until it holds ``k``, so a query finds ``k``
    neighbours whenever there are that many. Ties go to the smaller item and a query never finds
    its own. Vectors that are null, empty, zero or hold a null or non-finite component take no
    part, nor do those whose length differs from most. A query item that repeats is searched once,
    with its smallest vector; candidate rows that repeat an item are candidates each. Empty
    tables give no rows.
    """
    real = lambda df: usable(df).where(F.exists("vector", lambda x: x != 0)).select("item", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    rows = written(packed(real(candidates)), "vector-blocks")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    scale = real(candidates).agg(F.max(length)).first()[0]
    drawn = real(candidates).orderBy(F.xxhash64("item"), "item").limit(sample).select("vector").toArrow().column(0).to_pylist()
    asked = packed(real(queries).groupBy("item").agg(F.min("vector").alias("vector")))
    widths = np.array([len(v) for v in drawn])
    width = int(np.bincount(widths).argmax()) if len(drawn) else 1
    vectors = np.array([v for v in drawn if len(v) == width], float).reshape(-1, width)
    model = fit_codes(vectors, scale or 1.0, k, bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != width or row["q_width"] != width:
                    continue
                ids, data = unpack(row["ids"], row["data"], width)
                wanted, query_data = unpack(row["q_ids"], row["q_data"], width)
                codes = model.codes(data)
                index = directories(codes)
                for at in range(0, len(wanted), 256):
                    part, query_vectors = wanted[at : at + 256], query_data[at : at + 256]
                    query_codes = model.codes(query_vectors, True)
                    own = part[:, None] == ids[None, :]
                    found = within(codes, index, query_codes, model.radius) & ~own
                    few = np.flatnonzero(found.sum(axis=1) < min(k, len(ids)))
                    if len(few):
                        apart = distances(query_codes[few], codes).astype(np.int64) + own[few] * (bits + 1)
                        enough = np.partition(apart, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                        found[few] = (apart <= enough[:, None]) & ~own[few]
                    query, place = np.nonzero(found)
                    score = np.einsum("ij,ij->i", query_vectors[query], data[place])
                    order = np.lexsort((ids[place], -score, query))
                    query, place, score = query[order], place[order], score[order]
                    best = np.arange(len(query)) - np.searchsorted(query, query) < k
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[query[best]]), pa.array(ids[place[best]]), pa.array(score[best])], names=["query_id", "item", "score"]
                    )

    met = rows.crossJoin(asked.select(F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), F.col("width").alias("q_width")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "item")
    return (
        met.mapInArrow(search, "query_id bigint, item bigint, score double")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "item", "score")
    )
