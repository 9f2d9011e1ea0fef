"""Mix sources to target weights by systematic sampling of whole documents.

Every document of a source is expected equally often: the source's target over its size. Going through
a source in a fixed order, the expected copies are summed up from one random start, and a document is
emitted once for each whole number that its share of the sum crosses. So each document comes within one
copy of its expectation, and so does every stretch of the order. Documents are in order of their size,
hence large and small ones are drawn alike and the words taken stay within one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranking import gapless_rank
from ledgerlens.llm.storage import written

#: Expected copies are summed as whole multiples of 2**-FRACTION, which is exact for 2**37 documents a source.
FRACTION = 24


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``: ``share`` times all sizes, dealt out by weight.

    No target exceeds ``most`` times its source's size; what lies above is dealt out again by weight
    among the others, until none is above. Weights are above 0. If ``share`` exceeds ``most``, every
    source gets its limit. Each turn sums up the sources on the cluster and brings two numbers to the driver.
    """
    per_weight, full, limit = 0.0, -1, F.col("size") * F.lit(float(most))
    whole = (sources.agg(F.sum("size")).first()[0] or 0) * share
    while True:
        above = F.lit(full >= 0) & (F.lit(per_weight) * F.col("weight") >= limit)
        taken, weights, stopped = sources.agg(F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if stopped == full or not weights:
            break
        per_weight, full = max(0.0, whole - (taken or 0.0)) / weights, stopped
    return sources.withColumn("target", F.least(limit, F.lit(per_weight) * F.col("weight")) if weights else limit)


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often a mix takes each document of ``docs`` (``item``, ``source``, ``size``).

    ``weights`` has the ``weight`` of every ``source``; ``share`` and ``most`` are as for
    ``source_targets``. Returns ``docs`` with ``source_size``, ``target`` and ``copies``, at most
    ``most`` rounded up. A null source is a source of its own, repeated rows are drawn separately,
    documents of size 0 are drawn like others, and the same input and ``seed`` give the same mix.
    """
    docs = written(docs.select("item", "source", F.col("size").cast("long").alias("size")), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    named = weights.select(F.col("source").alias("_source"), "weight")
    sources = sources.join(named, F.col("source").eqNullSafe(F.col("_source")), "left")
    sources = written(sources.select("source", F.col("source_size").alias("size"), "weight", "_rows"), "sources")
    sources = source_targets(sources, share, most).withColumnRenamed("size", "source_size")
    rows = sources.agg(F.sum("_rows")).first()[0] or 0

    # Size classes 1/16 of a power of two wide keep documents in order of size, while every class is ranked by itself.
    power = F.floor(F.log2(F.col("size") + 1)).cast("int")
    sized = power * 16 + F.floor((F.col("size") + 1) / F.pow(F.lit(2.0), power) * 16 - 16).cast("int")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    ranked = gapless_rank(docs.withColumn("_source", key), "_source", [F.col("item"), F.lit(seed)], ["size", "item"], rows, "_rank", sized)

    one = 1 << FRACTION
    step = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size")) * one), F.lit(0)).cast("long")
    start = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(one))
    passed = lambda rank: F.shiftright(step * rank + start, FRACTION)
    facts = sources.select(key.alias("_source"), "source_size", "target")
    drawn = ranked.join(facts, "_source").withColumn("copies", passed(F.col("_rank") + 1) - passed(F.col("_rank")))
    return drawn.select("item", "source", "size", "source_size", "target", "copies")
