"""Join helpers for skewed keys.

One account or one customer can own a large share of all transactions. A plain shuffle join
sends every row of such a key to one task. ``salted_join`` finds the heavy keys from a sample,
spreads their rows over several salt buckets by a hash of the row, and copies only those keys'
rows of the unique-keyed side into each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(
    df: DataFrame, key: str, share: float = 0.01, sample_rows: int = 1_000_000, min_rows: int = 30, seed: int = 17
) -> list:
    """Keys holding at least ``share`` of the rows of ``df``, estimated from a seeded sample.

    ``df`` should be a scanned table (counting it reads no columns). About ``sample_rows``
    rows are sampled whatever the table size, so the estimate costs the same on a thousand
    rows as on a trillion. A key must also reach ``min_rows`` sampled rows, so sampling noise
    on small inputs does not mark ordinary keys. At most ``1 / share`` keys can qualify, so the
    list is small by construction and safe to hold on the driver and ship to every task.
    """
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sample = df.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed)
    expected = total * fraction
    limit = int(1 / share) + 1
    rows = (
        sample.groupBy(key).count()
        .where(F.col("count") >= F.lit(max(float(min_rows), share * expected)))
        .orderBy(F.desc("count"))
        .limit(limit)
        .collect()
    )
    return [r[0] for r in rows]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
    hot: Sequence | None = None,
    buckets: int = 32,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` (unique on ``key``) without one task per heavy key.

    Rows of ``big`` whose key is in ``hot`` get a salt from a hash of ``spread_by`` (so a
    re-executed task assigns the same salt); each hot key's row of ``small`` is repeated once
    per salt. Other keys join as usual with salt 0. Null keys never match, so they are spread by
    the same hash.
    """
    is_hot = F.col(key).isin(list(hot)) if hot else F.lit(False)
    salted_big = big.withColumn(
        "_salt",
        F.when(is_hot | F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))).otherwise(F.lit(0)).cast("long"),
    )
    salted_small = small.withColumn(
        "_salt",
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).otherwise(
                F.array(F.lit(0).cast("long"))
            )
        ),
    )
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def first_available(df: DataFrame, candidates: Sequence[str], alias: str, dtype: str = "string") -> F.Column:
    """The first of ``candidates`` that ``df`` has, named ``alias``; a typed null if none is present.

    Extracts from different systems spell optional columns differently (``name``,
    ``customer_name``, ``full_name``); the first spelling found wins.
    """
    present = {c.lower(): c for c in df.columns}
    for name in candidates:
        if name.lower() in present:
            return F.col(f"`{present[name.lower()]}`").cast(dtype).alias(alias)
    return F.lit(None).cast(dtype).alias(alias)
