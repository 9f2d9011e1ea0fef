"""Plain single-process versions of the corpus jobs, to compare small results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def fold(item: int, parts: int) -> int:
    return zlib.crc32(str(item).encode()) % parts


def phrases(text: str | None) -> tuple:
    """(words, places, first, last, labels) of the three plain license phrases."""
    wanted = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    words = WORD.findall(lower(text or ""))
    found = [(i, label) for i in range(len(words)) for phrase, label in wanted.items() if tuple(words[i : i + len(phrase)]) == phrase]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def kept_lines(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """(lines, dropped lines, kept text) by document."""
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for item, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(item)
    result = {}
    for item, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders.get(key(line), ())) < 3 or max(holders[key(line)]) == item]
        result[item] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return result


def usable(vector) -> bool:
    return vector is not None and len(vector) > 0 and all(x is not None and math.isfinite(x) for x in vector)


def best_products(vectors: list[tuple[int, list | None]], queries, k: int, scale: int | None) -> dict[int, list[tuple]]:
    """For each query id the k best (item, score); integer scores with ``scale``."""
    change = (lambda v: [math.floor(x * scale) for x in v]) if scale else (lambda v: v)
    rows = [(i, change(v)) for i, v in vectors if usable(v) and (scale or any(v))]
    result = {}
    for query, q in rows:
        if queries(query):
            scored = [(sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query]
            result[query] = [(i, s) for s, i in sorted(scored, key=lambda x: (-x[0], x[1]))[:k]]
    return result


def word_model(docs: dict[int, str | None]) -> dict[int, tuple]:
    """(tokens, known, training tokens, base score) by document; fold 2 of 7 is held out."""
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t or "")) + [None] for i, t in docs.items()}
    counts = Counter(w for i, words in tokens.items() if fold(i, 7) != 2 for w in words)
    total = sum(counts.values())
    score = lambda w: math.log10((counts[w] + 1) / (total + len(counts) + 1))
    return {i: (len(words), sum(counts[w] > 0 for w in words), total, sum(map(score, words))) for i, words in tokens.items()}


def shingles(text: str | None, size: int = 5) -> Counter:
    words = WORD.findall(lower(text or ""))
    return Counter(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else Counter()


def similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / max(1, (a | b).total()) if a or b else 1.0


def groups(docs: dict[int, str | None], threshold: float = 0.8) -> dict[int, int]:
    """Smallest document of each one's group of near copies, by comparing all pairs."""
    bags = {i: shingles(t) for i, t in docs.items()}
    leader = {i: i for i in docs}

    def find(i: int) -> int:
        while leader[i] != i:
            i = leader[i]
        return i

    order = sorted(docs)
    for n, a in enumerate(order):
        for b in order[n + 1 :]:
            small, large = sorted((bags[a].total(), bags[b].total()))
            if small >= threshold * large and find(a) != find(b) and similarity(bags[a], bags[b]) >= threshold:
                leader[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in docs}


def mix_targets(sizes: dict[str | None, int], weights: tuple = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """What each source of a mix is to give: dealt out by weight, with the excess over its limit dealt out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[t] for t in open_) for s in names}
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def collocations(docs: list[tuple[str | None, str | None]], top: int = 2000, least: int = 10) -> set[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) of the best phrases of 2 and 3 words in (lang, text) rows."""
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        count = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                count.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, count in counts.items():
        total = sum(n for words, n in count.items() if len(words) == 1)
        frequent = {words: n for words, n in count.items() if len(words) > 1 and n >= least}
        inside = {part for words, n in frequent.items() for part in (words[:-1], words[1:]) if len(part) > 1 and 100 * n >= 50 * count[part]}
        ranked = []
        for words, a in frequent.items():
            if words not in inside:
                score, k = min((10**6 * a * a // (count[words[:k]] * count[words[k:]]), k) for k in range(1, len(words)))
                ranked.append((-score, -a, " ".join(words).encode(), count[words[:k]], count[words[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return found


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def manifest(leaves: dict[str | None, list[tuple[str, str]]]) -> dict[str, tuple]:
    """leaf: (subroot, root, digest of its siblings, folded root), for (leaf, digest to fold from) in order by part."""

    def levels(nodes: list[str]) -> list[list[str]]:
        found = [nodes]
        while len(found[-1]) > 1:
            found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
        return found

    parts = sorted(leaves, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: levels([leaf for leaf, _ in leaves[p]]) for p in parts}
    top = levels([trees[p][-1][0] for p in parts])
    found = {}
    for number, part in enumerate(parts):
        for at, (leaf, node) in enumerate(leaves[part]):
            siblings = []
            for tree, i in ((trees[part], at), (top, number)):
                for nodes in tree[:-1]:
                    run = nodes[i - i % 2 : i - i % 2 + 2]
                    siblings += run[: i % 2] + run[i % 2 + 1 :]
                    run[i % 2] = node
                    node, i = digest(*run), i // 2
            found[leaf] = (trees[part][-1][0], top[-1][0], digest(*siblings), node)
    return found
