"""Vectors packed into blocks, so that one row of a table carries thousands of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in one block at most.
BLOCK_ROWS = 4096
BLOCK_SCHEMA = "ids binary, data binary, width int"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (``item``, ``vector``) that can be compared: an item, and only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("item").isNotNull() & (F.size("vector") > 0) & finite)


def packed(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``item`` bigint, ``vector`` array of numbers) as rows of up to BLOCK_ROWS vectors of one width."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, data = (np.concatenate(x) for x in zip(*waiting.pop(width)))
            return pa.RecordBatch.from_pydict(
                {"ids": pa.array([ids.tobytes()], pa.binary()), "data": pa.array([data.tobytes()], pa.binary()), "width": pa.array([width], pa.int32())}
            )

        for batch in batches:
            items = batch.column("item").to_numpy(zero_copy_only=False)
            widths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                mine = np.flatnonzero(widths == width)
                data = batch.column("vector").take(pa.array(mine)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
                for at in range(0, len(mine), BLOCK_ROWS):
                    part = waiting.setdefault(width, [])
                    if sum(len(x[0]) for x in part) + len(mine[at : at + BLOCK_ROWS]) > BLOCK_ROWS:
                        yield block(width)
                        part = waiting.setdefault(width, [])
                    part.append((items[mine[at : at + BLOCK_ROWS]], data[at : at + BLOCK_ROWS]))
        for width in list(waiting):
            yield block(width)

    return vectors.select("item", "vector").mapInArrow(pack, BLOCK_SCHEMA)


def unpack(ids: bytes, data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(data, float).reshape(-1, width)
