"""Corpus jobs over a data folder: each applies one operator to a whole table.

Every job has the form ``job(spark, folder)`` and returns a DataFrame. Documents are
``documents`` (``doc_id``, ``text``), vectors ``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hamming_index import nearest
from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.llm.line_dedup import build_index, drop_repeated_lines
from ledgerlens.llm.lm_score import score_texts
from ledgerlens.llm.manifest import manifest, row_digest
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack, ranks_file, token_pieces
from ledgerlens.llm.phrases import best_phrases
from ledgerlens.llm.quality import score_quality, train_quality
from ledgerlens.llm.ranking import ordered_positions
from ledgerlens.llm.sharding import balanced_shards
from ledgerlens.llm.storage import table
from ledgerlens.llm.subword_codec import encode
from ledgerlens.llm.subwords import load_vocabulary
from ledgerlens.llm.top_k import top_k

#: Score from which a document counts as good.
GOOD_FROM = 0.3
#: The id that ends each document in packed sequences.
END_ID = 1


def fold(item: Column, parts: int) -> Column:
    """A stable part from 0 to ``parts`` - 1 for each id, by the CRC-32 of its decimal text."""
    return F.crc32(item.cast("string").cast("binary")) % parts


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select(F.col("doc_id").alias("item"), "text")


def quality_model(spark: SparkSession, folder: str, docs: DataFrame):
    """The quality model for ``docs`` (``item``, ``text``), from their labels outside fold 0 of 5."""
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("item"), F.col("quality").alias("label"))
    labels = labels.where(fold(F.col("item"), 5) != 0).dropDuplicates(["item"])
    return train_quality(docs, labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from 0 to 1; fold 0 of 5 is held out of training."""
    docs = _texts(spark, folder)
    scored = score_quality(docs, quality_model(spark, folder, docs), keep=["item"]).select("row.item", "score")
    return scored.select(
        F.col("item").alias("doc_id"), (fold(F.col("item"), 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, named by its smallest ``doc_id``."""
    groups = near_duplicate_groups(_texts(spark, folder))
    return groups.select(F.col("item").alias("doc_id"), F.col("group").alias("group_id"), (F.col("item") == F.col("group")).alias("kept"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document: places of three plain phrases, and the labels of all rules."""
    base = F.filter("found", lambda d: d["base"])
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    starts = F.transform(base, lambda d: d["first_word"])
    return scan_licenses(_texts(spark, folder)).select(
        F.col("item").alias("doc_id"), F.col("words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), names(base).alias("base_labels"), names(F.col("found")).alias("labels"), "score", "found",
    )


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "embeddings").select(F.col("vec_id").alias("item"), F.col("embedding").alias("vector"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors with the highest integer inner product for every hundredth one, exactly."""
    vectors = _vectors(spark, folder)
    return top_k(vectors.where(F.col("item") % 100 == 0), vectors, 10).withColumnRenamed("item", "vec_id")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that at least three hold, as digests; the largest ``doc_id`` keeps a line."""
    docs = _texts(spark, folder)
    index = build_index(docs)
    kept = drop_repeated_lines(docs, index, index.references)
    return kept.select(F.col("item").alias("doc_id"), F.col("lines").alias("n_lines"), F.col("dropped").alias("n_dropped"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """A shard for every document, with copies together and row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    items = table(spark, folder, "documents").select(
        F.col("doc_id").alias("item"), F.xxhash64(text).alias("hub"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return balanced_shards(items, shards).select(
        F.col("item").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors by inner product for every twentieth one, through binary codes."""
    vectors = _vectors(spark, folder)
    return nearest(vectors.where(F.col("item") % 20 == 0), vectors, 20).withColumnRenamed("item", "vec_id")


def _subword_model(tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def subword_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as subword pieces, and whether decoding them restores its text."""
    coded = encode(_texts(spark, folder), _subword_model(tokenizers))
    return coded.select(F.col("item").alias("doc_id"), F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens: where each piece lies."""
    pieces = token_pieces(_texts(spark, folder), ranks_file(tokenizers), END_ID)
    packed = pack(pieces.select("item", "start", "length", F.crc32("ids").alias("ids_crc32"), "item_tokens"))
    return packed.select(F.col("item").alias("doc_id"), "start", "length", "ids_crc32", F.col("item_tokens").alias("doc_tokens"), F.col("sequence").alias("sequence_id"), "offset")


def text_probabilities(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log-probability of every document under a word and a subword model; fold 2 of 7 is held out."""
    vocab = load_vocabulary(_subword_model(tokenizers))
    docs = _texts(spark, folder).withColumn("train", fold(F.col("item"), 7) != 2)
    return score_texts(docs, vocab).select(
        F.col("item").alias("doc_id"), (~F.col("train")).alias("held_out"), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), "train_tokens", "base_score", "score"
    )


#: Weights that the sources of a mix get in turn.
MIX_WEIGHTS = (5.0, 2.0, 1.0)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix takes from every document: 1.5 times the corpus, with sources weighted 5, 2, 1 in turn."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("item"), "source", words.alias("size"))
    named = docs.select("source").distinct().select("source", F.lit("all").alias("all"), F.isnotnull("source").alias("named"))
    # Null comes last: named sources are numbered first.
    turns = ordered_positions(named.withColumn("last", ~F.col("named")), "all", ["last", "source"])
    weight = F.element_at(F.array(*map(F.lit, MIX_WEIGHTS)), (F.col("position") % len(MIX_WEIGHTS) + 1).cast("int"))
    return mix_sources(docs, turns.select("source", weight.alias("weight")), 1.5).select(
        F.col("item").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of 2 or 3 words in each language that occur most often for how common their parts are."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("item"), "text", F.coalesce("lang", F.lit("und")).alias("group"))
    return best_phrases(docs, 2000).withColumnRenamed("group", "lang")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents, a tree per language, and whether each row still matches it.

    Every seventh row or so, by the CRC-32 of its id, is checked as if its length had been raised by 1;
    it must no longer match. Rows without a length stay as they are.
    """
    docs = table(spark, folder, "documents")
    digest = lambda length: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))
    altered = (fold(F.col("doc_id"), 7) == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select(
        F.col("doc_id").alias("item"), F.col("lang").alias("part"), digest(F.col("n_chars")).alias("leaf"),
        F.when(altered, digest(F.col("n_chars").cast("decimal(20,0)") + 1)).alias("changed"),
    )
    return manifest(leaves).select(
        F.col("item").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified")
    )
