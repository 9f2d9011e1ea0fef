"""Language-model scores from a subword lattice.

A text's probability is the sum over all ways to cut its words into pieces of an existing
vocabulary, each piece drawn independently, and of then ending. Piece probabilities start from the
vocabulary's scores and are fitted to the training texts. Every distinct word of the corpus is
scored once; texts then add up their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlens.llm.storage import with_fields, written
from ledgerlens.llm.subwords import Lattice, Vocabulary, lattice
from ledgerlens.llm.textbytes import raw_texts

#: The end of a text, counted as a token; no word is empty.
END = b""
#: Words whose counts a task gathers before it passes them on.
GATHERED = 200_000


def text_words(text: bytes) -> list[bytes]:
    """Words between ASCII blanks, A-Z lower-cased."""
    return text.lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``count`` and ``train_count`` over all texts of ``docs`` (``text``, ``train``), ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = Counter(), Counter()  # held out, training

        def gathered() -> pa.RecordBatch:
            words = [[*t] for t in tallies]
            numbers = [np.fromiter(t.values(), np.int64, len(t)) for t in tallies]
            train = np.concatenate([np.zeros_like(numbers[0]), numbers[1]])
            for t in tallies:
                t.clear()
            return pa.RecordBatch.from_arrays([pa.array(words[0] + words[1], pa.binary()), pa.array(np.concatenate(numbers)), pa.array(train)], names=["word", "count", "train_count"])

        for batch in batches:
            for text, train in zip(raw_texts(batch.column("text")), batch.column("train")):
                tally = tallies[bool(train.as_py())]
                tally.update(text_words(text.as_py()))
                tally[END] += 1
                if sum(map(len, tallies)) > GATHERED:
                    yield gathered()
        yield gathered()

    counted = docs.select("text", "train").mapInArrow(count, "word binary, count bigint, train_count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"), F.sum("train_count").alias("train_count"))


def starting_weights(vocab: Vocabulary) -> np.ndarray:
    """Log-probabilities of the pieces by the vocabulary's scores.

    Scores of a unigram vocabulary are log-probabilities. Those of a merge vocabulary are ranks
    below zero; their pieces get the probabilities of Zipf's law.
    """
    scores = vocab.scores
    ranked = scores.min() < -1000
    raw = -np.log(np.maximum(-scores, 0) + 10) if ranked else scores.astype(float)
    raw = np.where([bool(p) for p in vocab.pieces], raw, -np.inf)
    raw[vocab.byte_ids] = raw[np.isfinite(raw)].min()
    return raw - np.log(np.exp(raw).sum())


def _edge_weights(net: Lattice, weights: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    values = np.append(weights, 0.0)[net.piece]
    bare = np.flatnonzero(net.piece < 0)
    if len(bare):  # a character without a piece is spelt by its bytes
        sums = np.append(0, np.cumsum(weights[vocab.byte_ids][net.data]))
        values[bare] = sums[net.end[bare]] - sums[net.start[bare]]
    return values


def _gather(total: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """total[at] = log of the sum of exp(values) for each place; ``at`` is sorted."""
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    top = np.maximum.reduceat(values, new)
    spread = np.exp(values - np.repeat(top, np.diff(np.append(new, len(at)))))
    total[at[new]] = top + np.log(np.add.reduceat(spread, new))


def forward(net: Lattice, values: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all paths from a word's start to each position."""
    total = np.full(len(net.data) + 1, -np.inf)
    total[net.first] = 0
    for a, b in zip(net.steps.tolist(), net.steps[1:].tolist()):
        _gather(total, net.end[a:b], total[net.start[a:b]] + values[a:b])
    return total


def expected_pieces(words: list[bytes], counts: np.ndarray, weights: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """How often each piece is expected in ``words``, each seen ``counts`` times."""
    net = lattice([b" " + w for w in words], vocab)
    values = _edge_weights(net, weights, vocab)
    ahead = forward(net, values)
    behind = np.full(len(net.data) + 1, -np.inf)
    behind[net.last] = 0
    # Backwards over the start positions: edges sorted by how far from the word's end they start.
    word = np.searchsorted(net.first, net.start, "right") - 1
    to_end = net.last[word] - net.start
    order = np.lexsort((net.start, to_end))
    cuts = np.flatnonzero(np.append(True, np.diff(to_end[order]) != 0)).tolist() + [len(order)]
    for a, b in zip(cuts, cuts[1:]):
        some = order[a:b]
        _gather(behind, net.start[some], behind[net.end[some]] + values[some])
    share = np.exp(ahead[net.start] + values + behind[net.end] - ahead[net.last][word]) * counts[word]
    covered = net.piece >= 0
    result = np.bincount(net.piece[covered], share[covered], len(weights))
    for edge in np.flatnonzero(~covered).tolist():
        np.add.at(result, vocab.byte_ids[net.data[net.start[edge] : net.end[edge]]], share[edge])
    return result


def fit_weights(words: DataFrame, vocab: Vocabulary, rounds: int = 2) -> tuple[np.ndarray, float]:
    """(log-probability of each piece, log-probability of the end) after ``rounds`` of
    expectation-maximisation over all training words. Tasks sum what they expect for each piece,
    so the driver gets one number for each piece of the vocabulary."""
    weights = starting_weights(vocab)
    usable = np.isfinite(weights)
    ends = words.where(F.length("word") == 0).agg(F.sum("train_count")).first()[0] or 0
    seen = words.where((F.col("train_count") > 0) & (F.length("word") > 0)).select("word", "train_count")
    total = 0.0
    for _ in range(rounds):
        now = weights

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(now))
            for batch in batches:
                expected += expected_pieces(batch.column("word").to_pylist(), batch.column("train_count").to_numpy(), now, vocab)
            some = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(expected[some])], names=["piece", "n"])

        found = seen.mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(weights))
        counts[found["piece"].to_numpy()] = found["n"].to_numpy()
        total = counts.sum()
        weights = np.where(usable, np.log((counts + 0.1) / (total + 0.1 * usable.sum())), -np.inf)
    stop = (ends + 1) / (total + ends + 2)
    return weights + np.log1p(-stop), float(np.log(stop))


def score_words(words: DataFrame, vocab: Vocabulary, weights: np.ndarray, end: float) -> DataFrame:
    """``words`` with ``log10``: the log-probability of each word over all of its segmentations."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            net = lattice([b" " + w for w in texts], vocab)
            total = forward(net, _edge_weights(net, weights, vocab))[net.last]
            total[[i for i, w in enumerate(texts) if w == END]] = end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total / np.log(10))], names=[*batch.schema.names, "log10"])

    return words.mapInArrow(score, with_fields(words.schema, log10=DoubleType()))


def _frequent(words: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most ``most`` words exceed, found from a histogram of counts."""
    step = F.floor(F.log2("count") * 4)
    sizes = sorted(((r["step"], r["n"]) for r in words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    kept, limit = 0, None
    for value, n in sizes:
        kept += n
        if kept > most:
            break
        limit = value
    return words.where(step >= limit) if limit is not None else words.limit(0)


def score_texts(docs: DataFrame, vocab: Vocabulary, rounds: int = 2, frequent: int = 200_000) -> DataFrame:
    """Score each row of ``docs`` (``item``, ``text``, ``train``) under a model of its training rows.

    Returns ``item``, ``train``, ``tokens`` (words and one end), ``known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word unigram) and ``score`` (subword
    lattice), both log10 of the whole text's probability. Null and empty texts are an end alone.
    Repeated rows are scored each; a null ``train`` counts as held out. With no training rows the
    scores are those of the vocabulary as it came.

    Up to ``frequent`` of the most frequent words go to every task with their scores; all other
    words meet theirs in a join.
    """
    docs = docs.select("item", "text", F.coalesce("train", F.lit(False)).alias("train"))
    words = written(word_counts(docs), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("train_count"), F.lit(0)), F.count_if(F.col("train_count") > 0)).first()
    weights, end = fit_weights(words, vocab, rounds)
    base = F.log10((F.col("train_count") + 1) / F.lit(float(total + distinct + 1)))
    scored = score_words(words, vocab, weights, end).select("word", "count", (F.col("train_count") > 0).alias("known"), base.alias("base"), "log10")
    scored = written(scored, "word-scores")
    top = docs.sparkSession.sparkContext.broadcast(_frequent(scored, frequent).drop("count").toArrow())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = top.value
        place = {word: i for i, word in enumerate(table["word"].to_pylist())}
        values = np.array([np.append(table[c].cast(pa.float64()).to_numpy(), 0.0) for c in ("known", "base", "log10")])
        for batch in batches:
            sums, tokens, rare, ends = [], [], [], [0]
            for text in raw_texts(batch.column("text")):
                mine = text_words(text.as_py()) + [END]
                at = np.fromiter((place.get(w, -1) for w in mine), np.int64, len(mine))
                sums.append(values[:, at].sum(axis=1))
                tokens.append(len(mine))
                rare += [mine[i] for i in np.flatnonzero(at < 0).tolist()]
                ends.append(len(rare))
            sums = np.array(sums).reshape(-1, 3).T
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), batch.column("train"), pa.array(tokens, pa.int64()), *map(pa.array, sums), others],
                names=["item", "train", "tokens", "known", "base", "log10", "rare"],
            )

    shape = "item bigint, train boolean, tokens bigint, known double, base double, log10 double, rare array<binary>"
    partly = written(docs.mapInArrow(add_up, shape).withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    rest = (
        partly.select("row", F.explode("rare").alias("word"))
        .groupBy("word", "row").agg(F.count(F.lit(1)).alias("times"))
        .join(scored, "word")
        .groupBy("row")
        .agg(*[F.sum(F.col("times") * F.col(c).cast("double")).alias(f"more_{c}") for c in ("known", "base", "log10")])
    )
    both = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0))
    return partly.join(rest, "row", "left").select(
        "item", "train", "tokens", both("known").cast("long").alias("known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("log10").alias("score"),
    )
