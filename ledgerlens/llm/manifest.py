"""Merkle manifest of a dataset: one root digest, and for every row the means to check it alone.

Rows are leaves of a tree per part of the dataset (a language, say), and the parts' roots are leaves
of one tree above. A parent is the SHA-256 of its children's digests, as hex text, one after another.
Each parent retains the state its hash had before each child. To see what the root becomes when one
leaf changes, folding copies the state before that leaf, adds the new digest and the siblings to its
right, and goes on with the parent: siblings to the left are never hashed again.

Trees are built in blocks of a few levels, each within one task, so neither a tree nor a level is ever
in one place.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranking import ordered_positions
from ledgerlens.llm.storage import written

#: Most nodes on the lowest level of a block, which one task handles.
BLOCK_NODES = 1024


def row_digest(*values: Column) -> Column:
    """SHA-256 over values, each as its UTF-8 length, a colon and its text, or ``-`` for null, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


class Block:
    """The lower ``levels`` levels over consecutive nodes, with the hash states that parents retain."""

    def __init__(self, digests: list[str], levels: int, fanout: int):
        self.fanout, self.levels, self.states = fanout, [digests], []
        for _ in range(levels):
            below, parents, before = self.levels[-1], [], []
            for first in range(0, len(below), fanout):
                state = sha256()
                for child in below[first : first + fanout]:
                    before.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.states.append(before)
            self.levels.append(parents)

    def siblings(self, at: int) -> tuple[list[str], list[str]]:
        """On each level, the digests to the left and to the right of node ``at``'s ancestor, in one text each."""
        left, right = [], []
        for nodes in self.levels[:-1]:
            first = at - at % self.fanout
            left.append("".join(nodes[first:at]))
            right.append("".join(nodes[at + 1 : first + self.fanout]))
            at //= self.fanout
        return left, right

    def folded(self, at: int, digest: str) -> str:
        """The block's top node if node ``at`` had ``digest``."""
        for nodes, states in zip(self.levels, self.states):
            state = states[at].copy()
            state.update(digest.encode())
            for right in nodes[at + 1 : at - at % self.fanout + self.fanout]:
                state.update(right.encode())
            digest = state.hexdigest()
            at //= self.fanout
        return digest


def _levels(total: int, fanout: int, span: int) -> int:
    """Levels of a block of ``span`` nodes in a tree that has ``total`` nodes on the block's lowest level."""
    levels = 0
    while total > 1 and span > 1:
        total, span, levels = -(-total // fanout), span // fanout, levels + 1
    return levels


def _grown(nodes: DataFrame, fanout: int, span: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks' nodes from the leaves upwards, and the root of each ``tree`` (``tree``, ``digest``).

    ``nodes`` has ``tree``, ``position`` from 0, ``total`` (nodes in the tree) and ``digest``.
    """
    def top(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("position")
        total = int(part["total"].iloc[0])
        block = Block(part["digest"].tolist(), _levels(total, fanout, span), fanout)
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "total": [-(-total // span)], "digest": block.levels[-1]})

    steps = []
    most = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        nodes = nodes.withColumn("block", F.floor(F.col("position") / span).cast("long"))
        steps.append(nodes)
        parents = nodes.select("tree", "block", "position", "total", "digest").groupBy("tree", "block")
        nodes = written(parents.applyInPandas(top, "tree string, position bigint, total bigint, digest string"), "tree-nodes")
        if most <= span:
            return steps, nodes.select("tree", "digest")
        most = -(-most // span)


_PATH = "subroot string, root string, lefts array<string>, rights array<string>"


def _paths(steps: list[DataFrame], above: DataFrame, fanout: int, span: int) -> DataFrame:
    """Siblings of every node of the lowest of ``steps`` up to the root: ``tree``, ``position`` and the columns of ``above``.

    ``above`` has the siblings of each tree's own root (``tree``, ``position`` 0).
    """

    def down(part: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        part, top = part.sort_values("position"), top.iloc[0]
        block = Block(part["digest"].tolist(), _levels(int(part["total"].iloc[0]), fanout, span), fanout)
        found = [block.siblings(at) for at in range(len(part))]
        return pd.DataFrame({
            "tree": part["tree"], "position": part["position"], "subroot": top["subroot"], "root": top["root"],
            "lefts": [[*left, *top["lefts"]] for left, _ in found], "rights": [[*right, *top["rights"]] for _, right in found],
        })

    for nodes in reversed(steps):
        lower = nodes.select("tree", "block", "position", "total", "digest").groupBy("tree", "block")
        above = written(lower.cogroup(above.groupBy("tree", "position")).applyInPandas(down, f"tree string, position bigint, {_PATH}"), "tree-paths")
    return above


def manifest(leaves: DataFrame, fanout: int = 2, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Root, proof and folded root for every leaf of a dataset.

    ``leaves`` has ``item`` (orders the leaves of a part; ties go by digest), ``part`` (null is a part
    of its own and comes first), ``leaf`` (hex digest) and ``changed`` (the digest to fold from, null
    for ``leaf``). Every ``fanout`` consecutive nodes share a parent, the last ones also when they are
    fewer; a lone node is the root.

    Returns ``item``, ``leaf``, ``subroot`` (of the part), ``root``, ``proof`` (digest of the leaf's
    siblings, level by level up to the root, left to right) and ``folded`` (the root that follows from
    ``changed``). Repeated rows are leaves of their own, other columns are ignored, and an empty table
    gives an empty manifest.
    """
    span = fanout
    while span * fanout <= block_nodes:
        span *= fanout
    part = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))  # sorts null first and matches in joins
    placed = ordered_positions(leaves.select("item", part.alias("tree"), F.col("leaf").alias("digest"), "changed"), "tree", ["item", "digest"])
    steps, subroots = _grown(placed, fanout, span)
    parts = ordered_positions(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest"), "tree", ["part"])
    top_steps, root = _grown(parts, fanout, span)
    nothing = F.array().cast("array<string>")
    start = root.select("tree", F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), F.col("digest").alias("root"), nothing.alias("lefts"), nothing.alias("rights"))
    above = _paths(top_steps, start, fanout, span).join(parts.select("position", "part", "digest"), "position")
    above = above.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "lefts", "rights")
    if len(steps) > 1:
        above = _paths(steps[1:], above, fanout, span)

    def proven(part: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        part, top = part.sort_values("position"), top.iloc[0]
        block = Block(part["digest"].tolist(), _levels(int(part["total"].iloc[0]), fanout, span), fanout)
        higher = [(sha256(left.encode()), right.encode()) for left, right in zip(top["lefts"], top["rights"])]
        rest = "".join(left + right for left, right in zip(top["lefts"], top["rights"])).encode()

        def root_from(at: int, digest: str) -> str:
            def next_up(digest: str, parent: tuple) -> str:
                state = parent[0].copy()
                state.update(digest.encode())
                state.update(parent[1])
                return state.hexdigest()

            return reduce(next_up, higher, block.folded(at, digest))

        def proof(at: int) -> str:
            return sha256("".join(left + right for left, right in zip(*block.siblings(at))).encode() + rest).hexdigest()

        start = part["changed"].where(part["changed"].notna(), part["digest"])
        return pd.DataFrame({
            "item": part["item"], "leaf": part["digest"], "subroot": top["subroot"], "root": top["root"],
            "proof": [proof(at) for at in range(len(part))], "folded": [root_from(at, digest) for at, digest in enumerate(start)],
        })

    item = leaves.select("item").schema["item"].dataType.simpleString()
    lowest = steps[0].select("tree", "block", "position", "total", "digest", "item", "changed").groupBy("tree", "block")
    return lowest.cogroup(above.groupBy("tree", "position")).applyInPandas(proven, f"item {item}, leaf string, subroot string, root string, proof string, folded string")
