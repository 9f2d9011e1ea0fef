"""Texts as subword pieces and back, with a SentencePiece model's own vocabulary.

A text's pieces are those of its most probable segmentation. No piece reaches over the end of a word,
so every distinct word is segmented once and short words are remembered; the memory is bounded by
bytes, since only words of up to ``SHORT`` bytes are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from ledgerlens.llm.lm_score import starting_weights
from ledgerlens.llm.memo import Memo
from ledgerlens.llm.storage import with_fields
from ledgerlens.llm.subwords import Vocabulary, best_segmentations, lattice, load_vocabulary
from ledgerlens.llm.textbytes import raw_texts

#: A word with the spaces before it.
_CHUNK = re.compile(rb" *[^ ]+| +")
#: Longest word, in bytes, whose segmentation is remembered.
SHORT = 48
#: Words remembered in each of two generations, some 20 MB.
REMEMBERED = 100_000


def log_scored(vocab: Vocabulary) -> Vocabulary:
    """``vocab`` with log-probabilities as scores, also where the model file has only ranks."""
    weights = starting_weights(vocab)
    return replace(vocab, scores=np.where(np.isfinite(weights), weights, weights[np.isfinite(weights)].min()))


def loose_parts(word: bytes, vocab: Vocabulary) -> list[bytes]:
    """``word`` cut wherever no piece reaches across, so that the parts can be segmented side by side."""
    net = lattice([word], vocab)
    across = np.zeros(len(word) + 2, np.int64)
    np.add.at(across, net.start + 1, 1)
    np.add.at(across, net.end, -1)
    cuts = [0, *(np.flatnonzero(np.cumsum(across)[1 : len(word)] == 0) + 1).tolist(), len(word)]
    return [word[a:b] for a, b in zip(cuts, cuts[1:])]


class Coder:
    """Encodes and decodes texts by one vocabulary."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.known = Memo(lambda words: best_segmentations(words, vocab), REMEMBERED)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Piece ids (32-bit little-endian) of each text, with a space put before it; empty texts have none."""
        chunks = [_CHUNK.findall(b" " + text) if text else [] for text in texts]
        long = {word for text in chunks for word in text if len(word) > SHORT}
        if not long:
            return self.known.joined(chunks)
        parts = {word: loose_parts(word, self.vocab) for word in long}
        tangled = list({part for cut in parts.values() for part in cut if len(part) > SHORT})
        segmented = dict(zip(tangled, best_segmentations(tangled, self.vocab)))
        result = []
        for text in chunks:
            flat = [part for word in text for part in parts.get(word, (word,))]
            short = iter(self.known.joined([[part] for part in flat if len(part) <= SHORT]))
            result.append(b"".join(segmented[part] if len(part) > SHORT else next(short) for part in flat))
        return result

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a list of piece ids spells, without the space before the text."""
        return b"".join(map(self.vocab.pieces.__getitem__, ids.tolist())).removeprefix(b" ")


@lru_cache(maxsize=1)
def coder(path: str) -> Coder:
    """The coder of the model file ``path``, kept by a worker between tasks."""
    return Coder(log_scored(load_vocabulary(path)))


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``item``, ``ids`` and ``restored`` for ``docs`` (``item``, ``text``).

    ``ids`` are the pieces of the whole text's most probable segmentation by the SentencePiece model
    file ``path``, which must exist where tasks run. ``restored`` tells whether they spell the text
    again; they always should, since characters that no piece covers become byte pieces. Null and
    empty texts have no pieces. Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = coder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = raw_texts(part.column("text")).to_pylist()
                coded = [np.frombuffer(ids, "<i4") for ids in known.encode(texts)]
                ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded)))
                restored = pa.array([known.decode(c) == t for c, t in zip(coded, texts)])
                yield pa.RecordBatch.from_arrays([part.column("item"), ids, restored], names=["item", "ids", "restored"])

    item = docs.schema["item"].dataType.simpleString()
    return docs.select("item", "text").mapInArrow(run, f"item {item}, ids array<int>, restored boolean")


def decode(coded: DataFrame, path: str) -> DataFrame:
    """``coded`` (with ``ids``) plus ``decoded``, the text that the pieces spell. Null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = coder(path)
        for batch in batches:
            texts = [known.decode(i.values.to_numpy()).decode("utf-8", "replace") if i.is_valid else "" for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    other = coded.drop("decoded")
    return other.mapInArrow(run, with_fields(other.schema, decoded=StringType()))
