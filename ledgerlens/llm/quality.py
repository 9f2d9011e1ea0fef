"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from its own bytes; a gated attention
layer, learned from document labels alone, weighs the passages; and the weighted sum of their
codes is scored. A document with one spoilt part can so be told from one that is spoilt throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlens.llm.storage import with_fields
from ledgerlens.llm.textbytes import hashed_words, plain_words, text_blocks

#: Bytes of text in a passage.
PASSAGE_BYTES = 512
#: Kinds of bytes; a passage is described by how often each kind follows each.
BYTE_KINDS = (b"\n", b" \t\r", b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?",
              b"'\"-", b"#$%&*@", b"<>{}[]()", b"/\\|=+_~^`")
_KINDS = 16
FEATURES = _KINDS * _KINDS + 4


def _kind_table() -> np.ndarray:
    table = np.full(256, 13, np.uint8)
    for kind, letters in enumerate(BYTE_KINDS):
        table[list(letters)] = kind
    table[0x80:0xC0] = 14
    table[0xC0:] = 15
    return table


_KIND_OF_BYTE = _kind_table()


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first passage of each text and their end, features of each passage). An empty text has one passage."""
    sizes = np.maximum(1, -(-np.diff(bounds) // PASSAGE_BYTES))
    first = np.append(0, np.cumsum(sizes))
    features = np.zeros((first[-1], FEATURES), np.float32)
    if not len(data):
        return first, features
    kinds = np.take(_KIND_OF_BYTE, data)
    pairs = kinds[:-1] * np.uint8(_KINDS) + kinds[1:]
    begins = np.repeat(bounds[:-1] - first[:-1] * PASSAGE_BYTES, sizes) + np.arange(first[-1]) * PASSAGE_BYTES
    ends = np.minimum(begins + PASSAGE_BYTES, np.repeat(bounds[1:], sizes))
    for passage, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist())):
        if end > begin + 1:
            features[passage, : _KINDS * _KINDS] = np.bincount(pairs[begin : end - 1], minlength=_KINDS * _KINDS)
    lengths = np.maximum(ends - begins, 1)
    features = np.sqrt(features / lengths[:, None].astype(np.float32))
    # Repetition: the share of words equal to the one, two or three before; and words for each byte.
    words, starts, rows = hashed_words(data, bounds, plain_words())
    if len(words):
        place = first[rows] + (starts - bounds[rows]) // PASSAGE_BYTES
        total = np.maximum(np.bincount(place, minlength=len(features)), 1)
        for back in (1, 2, 3):
            same = np.flatnonzero((words[back:] == words[:-back]) & (rows[back:] == rows[:-back])) + back
            features[:, FEATURES - 5 + back] = np.bincount(place[same], minlength=len(features)) / total
        features[:, FEATURES - 1] = total / lengths * 4
    return first, features


@dataclass(frozen=True)
class QualityModel:
    """Weights of the encoder, of the two halves of the attention gate, and of the final score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, first: np.ndarray, features: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (features - self.mean) / self.spread
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        left, right = np.tanh(code @ w["left"]), 1 / (1 + np.exp(-(code @ w["right"])))
        raw = (left * right) @ w["attend"]
        start = first[:-1]
        bag = np.repeat(np.arange(len(start)), np.diff(first))
        share = np.exp(raw - np.maximum.reduceat(raw, start)[bag])
        share /= np.add.reduceat(share, start)[bag]
        document = np.add.reduceat(share[:, None] * code, start)
        score = 1 / (1 + np.exp(-np.clip(document @ w["score"] + w["score_bias"], -30, 30)))
        return {"x": x, "code": code, "left": left, "right": right, "share": share, "bag": bag, "document": document, "score": score}

    def scores(self, first: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        return self._forward(first, features)["score"].astype(float)


def fit_quality(bags: list[np.ndarray], labels: np.ndarray, size: int = 24, epochs: int = 20, batch: int = 128, rate: float = 0.004, seed: int = 3) -> QualityModel:
    """Train on ``bags`` (the passage features of each document) and their 0/1 ``labels`` with Adam."""
    random = np.random.default_rng(seed)
    together = np.concatenate(bags)
    mean, spread = together.mean(axis=0), together.std(axis=0) + 0.02
    shapes = {"encode": (FEATURES, size), "encode_bias": (size,), "left": (size, size), "right": (size, size), "attend": (size,), "score": (size,), "score_bias": (1,)}
    weights = {k: (random.normal(size=s) / np.sqrt(s[0]) * (not k.endswith("bias"))).astype(np.float32) for k, s in shapes.items()}
    model = QualityModel(mean, spread, weights)
    moment = {k: np.zeros((2, *v.shape), np.float32) for k, v in weights.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            first = np.append(0, np.cumsum([len(bags[i]) for i in some]))
            f = model._forward(first, np.concatenate([bags[i] for i in some]))
            w, bag, code, share = weights, f["bag"], f["code"], f["share"]
            error = ((f["score"] - labels[some]) / len(some)).astype(np.float32)
            to_document = error[:, None] * w["score"]
            to_share = (to_document[bag] * code).sum(axis=1)
            to_raw = share * (to_share - np.add.reduceat(share * to_share, first[:-1])[bag])
            gate = to_raw[:, None] * w["attend"]
            to_left, to_right = gate * f["right"] * (1 - f["left"] ** 2), gate * f["left"] * f["right"] * (1 - f["right"])
            to_code = (share[:, None] * to_document[bag] + to_left @ w["left"].T + to_right @ w["right"].T) * (1 - code**2)
            slopes = {
                "encode": f["x"].T @ to_code, "encode_bias": to_code.sum(axis=0), "left": code.T @ to_left, "right": code.T @ to_right,
                "attend": (f["left"] * f["right"]).T @ to_raw, "score": f["document"].T @ error, "score_bias": error.sum(keepdims=True),
            }
            step += 1
            for k, slope in slopes.items():
                slope = slope + (1e-4 * w[k] if not k.endswith("bias") else 0)
                moment[k][0] += 0.1 * (slope - moment[k][0])
                moment[k][1] += 0.01 * (slope**2 - moment[k][1])
                fall = rate * (1 - epoch / epochs)
                w[k] -= (fall * (moment[k][0] / (1 - 0.9**step)) / (np.sqrt(moment[k][1] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> QualityModel | None:
    """Fit on the documents of at most ``most`` rows of ``labels``, those with the smallest hashes.

    ``docs`` has ``item`` and ``text``, ``labels`` has ``item`` and ``label``. Labels other than 0
    and 1 and rows with a null item are left out. Null where no labelled document is left.
    """
    drawn = labels.where(F.col("label").isin(0, 1) & F.col("item").isNotNull()).orderBy(F.xxhash64("item"), "item", "label").limit(most).select("item", "label")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, bounds, data in text_blocks(batch.column("text")):
                first, features = passages(data, bounds)
                coded = [features[a:b].astype(np.float16).tobytes() for a, b in zip(first, first[1:])]
                some = batch.slice(start, len(coded))
                yield pa.RecordBatch.from_arrays([some.column("item"), some.column("label"), pa.array(coded, pa.binary())], names=["item", "label", "coded"])

    labelled = docs.select("item", "text").join(F.broadcast(drawn), "item").select("item", F.col("label").cast("int").alias("label"), "text")
    rows = labelled.mapInArrow(encode, "item bigint, label int, coded binary").toArrow().sort_by("item")
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(c.as_py(), np.float16).reshape(-1, FEATURES).astype(np.float32) for c in rows["coded"]]
    return fit_quality(bags, rows["label"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``score`` (0 to 1, higher for better) of the ``text`` of each row of ``docs``.

    Returns ``row``, a struct of the columns ``keep`` (by default all), and ``score``. Whole texts
    are scored, whatever their length. Null and empty texts are one empty passage and all get the
    same score; repeated rows give repeated results. Without a model every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, bounds, data in text_blocks(batch.column("_text")):
                n = len(bounds) - 1
                scores = model.scores(*passages(data, bounds)) if model else np.full(n, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(start, n), pa.array(scores)], names=["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), F.col("text").alias("_text"))
    return rows.mapInArrow(score, with_fields(rows.select("row").schema, score=DoubleType()))
