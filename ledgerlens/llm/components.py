"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written


def connected(links: DataFrame) -> DataFrame:
    """Per item of ``links`` (``a``, ``b``): ``item`` and ``group``, the smallest item it is linked to by any path.

    Alternates two steps until the links stop changing: every item hands its larger neighbours to
    its smallest one, then its smaller neighbours. Long chains shrink by halves, and the links
    end as stars around the smallest items. Each round is stored, with one row for each link.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = written(edges, "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Larger neighbours go to the smallest neighbour.
        large = edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v"))
        large = written(large.distinct(), "edges-large")
        # Smaller neighbours do too, and so does the item itself.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = written(small.select("e.u", "e.v").where("u != v").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("item"), F.col("v").alias("group")).union(
        edges.select(F.col("v").alias("item"), F.col("v").alias("group")).distinct()
    )
