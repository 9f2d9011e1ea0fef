"""Corpus jobs as they are called, over a folder with odd rows, against plain versions."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.manifest import manifest
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.phrases import best_phrases, frequent_phrases
from tests.llm import brute_force as plain


def rows() -> list[tuple]:
    """Made-up documents: null, empty and long texts, copies, null languages, sources and lengths."""
    random = np.random.default_rng(3)
    words = [*"a the of in on at by to".split(), "né", "Été", "\x00x", "New York", "new  york\tcity", "la la la", "漢字", "p.m.", "x\ny", "a\x0bb", "so,"]
    texts = [" ".join(random.choice(words, random.integers(1, 60))) for _ in range(150)]
    texts += [None, "", " \t\n", "word", *texts[:20], " ".join(random.choice(words, 8000))]
    pick = lambda values: values[random.integers(0, len(values))]
    return [(i * 3, t, pick(["en", "de", "", None, "é"]), pick(["b", "a", None, "Z", "é"]), pick([len(t or ""), None])) for i, t in enumerate(texts)]


ROWS = rows()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder with all rows and one with an empty table."""
    found = []
    for data in (ROWS, []):
        folder = str(tmp_path_factory.mktemp("corpus"))
        spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
        found.append(folder)
    return found


def test_mix_comes_near_its_targets(spark, folders):
    found = {r["doc_id"]: r for r in queries.mixed_sources(spark, folders[0]).collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in ROWS}
    by_source: dict = {}
    for i, _, _, source, _ in ROWS:
        by_source.setdefault(source, []).append(i)
    expected = plain.mix_targets({s: sum(sizes[i] for i in ids) for s, ids in by_source.items()})
    assert found.keys() == sizes.keys()
    for source, ids in by_source.items():
        largest = max(sizes[i] for i in ids)
        assert abs(sum(found[i]["taken"] for i in ids) - expected[source]) <= largest
        for r in (found[i] for i in ids):
            assert r["size"] == sizes[r["doc_id"]] and r["source_size"] == sum(sizes[i] for i in ids)
            assert np.isclose(r["target"], expected[source]) and r["taken"] in (0, r["size"], 2 * r["size"])
    assert {r["doc_id"]: r for r in queries.mixed_sources(spark, folders[0]).collect()} == found
    assert queries.mixed_sources(spark, folders[1]).count() == 0


def test_copies_follow_the_rate_of_their_source(spark):
    docs = spark.createDataFrame([(i, "s" if i < 900 else "t", 1 + i % 7) for i in range(1000)] + [(5, "u", 0), (None, "u", 0)], "item bigint, source string, size bigint")
    weights = spark.createDataFrame([("s", 1.0), ("t", 9.0), ("u", 1.0)], "source string, weight double")
    found = mix_sources(docs, weights, 0.5, 1.5).collect()
    copies = {s: [r["copies"] for r in found if r["source"] == s] for s in "stu"}
    assert [len(copies[s]) for s in "stu"] == [900, 100, 2]
    total = sum(r["size"] for r in found)
    limit = 1.5 * sum(r["size"] for r in found if r["source"] == "t")
    rate = (total / 2 - limit) / sum(r["size"] for r in found if r["source"] == "s")
    assert set(copies["t"]) == {1, 2} and sum(copies["t"]) in (149, 150, 151)
    assert set(copies["s"]) == {0, 1} and abs(sum(copies["s"]) - 900 * rate) <= 1


def test_best_phrases_equal_plain_counts(spark, folders):
    expected = plain.collocations([(lang, text) for _, text, lang, *_ in ROWS])
    assert len(expected) > 100
    assert {tuple(r) for r in queries.collocations(spark, folders[0]).collect()} == expected
    assert queries.collocations(spark, folders[1]).count() == 0


def test_phrases_with_equal_fingerprints_are_told_apart(spark):
    docs = spark.createDataFrame([(i, text, lang or "und") for i, text, lang, *_ in ROWS] + [(None, "an odd row", "und")], "item bigint, text string, `group` string")
    count = lambda bits: {tuple(r) for r in frequent_phrases(docs, least=3, bits=bits).where("words > 0").collect()}
    assert count(11) == count(64)  # 2,048 fingerprints for several thousand phrases
    shorter = {tuple(r)[:3] for r in best_phrases(docs, 3, longest=2).collect()}
    assert max(rank for _, rank, _ in shorter) == 3 and all(phrase.count(" ") == 1 for *_, phrase in shorter)


def test_manifest_proves_every_row(spark, folders):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, length: plain.digest(*map(field, (i, source, lang, length, text)))
    leaves: dict = {}
    for i, text, lang, source, length in ROWS:
        altered = length is not None and zlib.crc32(str(i).encode()) % 7 == 0
        leaves.setdefault(lang, []).append((leaf(i, text, lang, source, length), leaf(i, text, lang, source, length + 1 if altered else length)))
    expected = plain.manifest(leaves)
    found = queries.dataset_manifest(spark, folders[0]).collect()
    assert {r["leaf"]: (r["subroot"], r["root"], r["proof_sha256"], r["folded_root"]) for r in found} == expected
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found) and 0 < sum(not r["verified"] for r in found) < 60
    assert queries.dataset_manifest(spark, folders[1]).count() == 0


def test_manifest_does_not_depend_on_its_blocks(spark):
    table = spark.createDataFrame([(i // 2, "p" if i < 90 else None, plain.digest(str(i))) for i in range(97)], "item int, part string, leaf string")
    leaves = table.selectExpr("*", "if(item = 3, leaf, null) changed", "'made up' root")
    blocks = [sorted(tuple(r) for r in manifest(leaves, block_nodes=n).collect()) for n in (4, 1024)]
    assert blocks[0] == blocks[1] and all(r[3] == r[5] for r in blocks[0])
    wide = manifest(leaves, fanout=5, block_nodes=5).collect()
    assert len(wide) == 97 and all(r["folded"] == r["root"] for r in wide)
