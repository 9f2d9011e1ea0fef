"""Subword pieces of an existing vocabulary, and the best segmentation of words into them.

Pieces lie in a double-array trie. Work is done for many words at once: all positions walk the
trie together, which gives the lattice of pieces as arrays, and one pass over the positions then
finds the best path (Viterbi). ``lm_score`` adds up all paths instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

@dataclass(frozen=True)
class Vocabulary:
    """Pieces with a space for the white-space mark, their scores, and the trie that finds them.

    ``base`` and ``check`` hold the trie: the child of node s for byte c is base[s] + c if check
    there is s. ``piece`` is the id of the piece that ends in a node, or -1. ``byte_ids`` are the
    pieces that stand for single bytes where no piece covers a character.
    """

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file; its normal pieces enter the trie."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces, byte_ids, listed = [b""] * size, np.zeros(256, np.int32), {}
    for i in range(size):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
            pieces[i] = bytes([int(text[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = text.replace("▁", " ").encode()
            listed[pieces[i]] = i
    return vocabulary(pieces, np.array([model.get_score(i) for i in range(size)]), byte_ids, listed)


def vocabulary(pieces: list[bytes], scores: np.ndarray, byte_ids: np.ndarray, listed: dict[bytes, int]) -> Vocabulary:
    """Build the double array over the ``listed`` pieces, breadth first."""
    root: dict = {}
    for text, number in listed.items():
        node = root
        for byte in text:
            node = node.setdefault(byte, {})
        node[-1] = number
    base, check, piece = [1], [0], [-1]
    queue, free, roomy = [(0, root)], 257, 257  # lower cells can't be reached by every letter
    for state, node in queue:
        piece[state] = node.pop(-1, -1)
        if not node:
            continue
        letters = sorted(node)
        while free < len(check) and check[free] >= 0:
            free += 1
        # A single letter takes the first free cell; several look where cells are still mostly free.
        start = (free if len(letters) == 1 else roomy) - letters[0]
        tried = 0
        while any(start + c < len(check) and check[start + c] >= 0 for c in letters):
            start += 1
            tried += 1
        if tried > 64:
            roomy = start
        grow = start + letters[-1] + 1 - len(check)
        if grow > 0:
            base += [0] * grow
            check += [-1] * grow
            piece += [-1] * grow
        base[state] = start
        for c in letters:
            check[start + c] = state
            queue.append((start + c, node[c]))
    pad = [0] * 256, [-1] * 256  # so that no lookup leaves the arrays
    check[0] = -1
    return Vocabulary(pieces, scores, byte_ids, *(np.array(a, np.int32) for a in (base + pad[0], check + pad[1], piece + pad[1])))


@dataclass(frozen=True)
class Lattice:
    """Pieces over a list of words laid end to end with a byte between: edge e leads from ``start[e]``
    to ``end[e]`` by ``piece[e]`` (-1: a character that no piece covers). Edges are in order of their end
    within the word and then of the end; ``steps`` cuts them where that distance changes."""

    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray


def lattice(words: list[bytes], vocab: Vocabulary) -> Lattice:
    data = np.frombuffer(b"\x00".join(words) + b"\x00", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(lengths + 1) - 1
    first = last - lengths
    limit = np.repeat(last, lengths + 1)
    opens = np.flatnonzero((data & 0xC0 != 0x80) & (np.arange(len(data)) < limit))
    position, node, source = opens, np.zeros(len(opens), np.int32), opens
    starts, ends, pieces = [], [], []
    while len(position):
        following = vocab.base[node] + data[position]
        fits = np.flatnonzero((vocab.check[following] == node) & (position < limit[source]))
        node, position, source = following[fits], position[fits] + 1, source[fits]
        hit = np.flatnonzero(vocab.piece[node] >= 0)
        starts.append(source[hit])
        ends.append(position[hit])
        pieces.append(vocab.piece[node[hit]])
    # Characters without a piece of their own.
    after = np.minimum(np.append(opens[1:], len(data)), limit[opens])
    alone = np.zeros(len(data) + 1, bool)
    for start, end in zip(starts, ends):
        alone[start[after[np.searchsorted(opens, start)] == end]] = True
    bare = np.flatnonzero(~alone[opens])
    start = np.concatenate([*starts, opens[bare]])
    end = np.concatenate([*ends, after[bare]])
    piece = np.concatenate([*pieces, np.full(len(bare), -1, np.int32)])
    reach = end - np.repeat(first, lengths + 1)[start]
    order = np.lexsort((start, end, reach))
    reach = reach[order]
    steps = np.append(np.flatnonzero(np.append(True, reach[1:] != reach[:-1])) if len(reach) else [], len(reach)).astype(np.int64)
    return Lattice(data, first, last, start[order], end[order], piece[order], steps)


def best_segmentations(words: list[bytes], vocab: Vocabulary) -> list[bytes]:
    """The piece ids (32-bit little-endian) of each word's segmentation with the highest total score.

    An uncovered character scores 10 less than the worst piece and is given as its bytes. Of
    equal segmentations the one with the shorter last piece wins.
    """
    net = lattice(words, vocab)
    scores = np.append(vocab.scores, vocab.scores.min() - 10)[net.piece]
    best = np.full(len(net.data) + 1, -np.inf)
    best[net.first] = 0
    back = np.zeros(len(net.data) + 1, np.int64)
    for a, b in zip(net.steps.tolist(), net.steps[1:].tolist()):
        reached, end = best[net.start[a:b]] + scores[a:b], net.end[a:b]
        np.maximum.at(best, end, reached)
        won = np.flatnonzero(reached == best[end])
        back[end[won]] = won + a
    at, word, found, owners = net.last, np.arange(len(words)), [], []
    while True:
        going = np.flatnonzero(at > net.first[word])
        if not len(going):
            break
        word = word[going]
        edge = back[at[going]]
        found.append(edge)
        owners.append(word)
        at = net.start[edge]
    if not found:
        return [b""] * len(words)
    edges, owner = np.concatenate(found[::-1]), np.concatenate(owners[::-1])
    edges = edges[np.argsort(owner, kind="stable")]
    ids = net.piece[edges].astype("<i4")
    cuts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(words))))
    flat = ids.tobytes()
    result = [flat[4 * a : 4 * b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
    for w in np.unique(np.searchsorted(cuts, np.flatnonzero(ids < 0), "right") - 1).tolist():
        parts = [
            vocab.byte_ids[net.data[net.start[e] : net.end[e]]] if net.piece[e] < 0 else net.piece[e : e + 1] for e in edges[cuts[w] : cuts[w + 1]]
        ]
        result[w] = np.concatenate(parts).astype("<i4").tobytes()
    return result
