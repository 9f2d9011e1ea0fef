"""Prepare a document corpus for training: drop poor documents, repeated lines and near copies, then pack.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a DataFrame,
which ``run`` stores before the next step reads it. All but the last return the columns of
``docs``, so steps can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.line_dedup import build_index, drop_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack, ranks_file, token_pieces
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.storage import table, written


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("item"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject. Rows without a ``doc_id`` are scored like others."""
    model = queries.quality_model(spark, folder, _texts(docs))
    return score_quality(docs, model).where(F.col("score") >= queries.GOOD_FROM).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that at least three of them hold; the largest ``doc_id`` keeps a line."""
    texts = _texts(docs)
    index = build_index(texts)
    # The other columns travel as one, so none is taken for a count of lines.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    cleaned = drop_repeated_lines(docs.select("doc_id", "text", row), index, index.references, item="doc_id")
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest ``doc_id``, of each group of near copies.

    Rows without a ``doc_id`` stay. Rows that repeat a ``doc_id`` are one document to the comparison and stay or go together.
    """
    copies = near_duplicate_groups(_texts(docs)).where("item != group").select(F.col("item").alias("doc_id"))
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in sequences of 2,048 tokens.

    ``ids`` are 32-bit little-endian; the pieces of a ``sequence_id``, joined by ``offset``, are the sequence.
    """
    pieces = token_pieces(_texts(docs), ranks_file(), queries.END_ID).withColumn("piece", F.monotonically_increasing_id())
    pieces = written(pieces, "token-pieces")
    # Places are found without the ids, which are moved once, at the end.
    placed = pack(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece")
    return placed.select(
        F.col("item").alias("doc_id"), "start", "length", F.col("item_tokens").alias("doc_tokens"), F.col("sequence").alias("sequence_id"), "offset", "ids"
    )


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", drop_lines),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the result of the last."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
