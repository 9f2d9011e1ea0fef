"""Corpus operators against plain versions, on small rows that hold odd cases."""

from __future__ import annotations

import os
import re
from itertools import product

import numpy as np
import pytest

import corpus_pipeline
from ledgerlens.llm import lm_score, queries, subword_codec, subwords
from ledgerlens.llm.components import connected
from ledgerlens.llm.hamming_index import nearest
from ledgerlens.llm.licenses import detect, license_rules, scan_licenses
from ledgerlens.llm.line_dedup import CuckooFilter, build_index, drop_repeated_lines, update_index
from ledgerlens.llm.near_duplicates import BAND_ROWS, BANDS, bag_minhash, linkable_pairs, near_duplicate_groups
from ledgerlens.llm.packing import cutting_patterns, pack, ranks_file, token_pieces
from ledgerlens.llm.quality import score_quality, train_quality
from ledgerlens.llm.sharding import balanced_shards, exchanges, propagate_shards
from ledgerlens.llm.top_k import top_k
from tests.llm import brute_force as plain

SUBWORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def documents() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared lines, license lines, null, empty and long ones."""
    random = np.random.default_rng(5)
    word = lambda: "".join(random.choice(list("aeioulnrst"), random.integers(1, 9)))
    base = [" ".join(word() for _ in range(60)) for _ in range(8)]
    shared = "This very line stands in several documents."
    texts = [*base, base[0], base[0].upper(), base[1] + " one more word", base[2].replace(" ", "  ", 3), None, "", " \n\t", "word"]
    texts += [f"{base[i]}\n  {shared.upper()} \n{word()} 漢字 é" for i in range(3, 7)]
    texts += ["Released under CC BY 4.0, all rights reserved.\nGNU General Public License", " ".join(word() for _ in range(20_000)), "x" * 5000, "a  b \n  c"]
    return dict(enumerate(texts))


DOCS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "made up", f"extra {i}") for i, t in DOCS.items()]
    return spark.createDataFrame(rows, "item bigint, text string, score string, `key` string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_copies_equal_comparing_all_pairs(docs, nothing):
    found = {r["item"]: r["group"] for r in near_duplicate_groups(docs).collect()}
    assert found == plain.groups(DOCS)
    assert near_duplicate_groups(nothing).count() == 0
    repeated = docs.union(docs.where("item < 3"))
    assert {r["item"]: r["group"] for r in near_duplicate_groups(repeated).collect()} == found


def edited_copies() -> dict[int, str]:
    """Made-up copies of one text with 0 to 8 words replaced, left out or cut off at the end; every fifth is copied from the last."""
    random = np.random.default_rng(11)
    base, texts = [f"w{n}" for n in random.integers(0, 400, 150)], []
    for i in range(160):
        words = list(texts[-1] if i % 5 == 4 else base)
        for _ in range(random.integers(0, 2 if i % 5 == 4 else 9)):
            at = random.integers(0, len(words))
            words[at : at + 1] = [[], [f"new{random.integers(0, 10**9)}"]][random.integers(0, 2)]
        texts.append(words[: len(words) - 25 * (i % 7 == 3)])
    return {i: " ".join(words) for i, words in enumerate(texts)}


def test_links_inside_a_large_group_of_edited_copies(spark):
    texts = edited_copies()
    docs = spark.createDataFrame(list(texts.items()), "item bigint, text string")
    assert {r["item"]: r["group"] for r in near_duplicate_groups(docs).collect()} == plain.groups(texts)
    counts = {i: plain.shingles(t) for i, t in texts.items()}
    linked = {(a, b) for a in texts for b in texts if a < b and plain.similarity(counts[a], counts[b]) >= 0.8}
    nodes = spark.createDataFrame([(i, i, i % 2 == 0) for i in texts], "node bigint, group bigint, outside boolean")
    found = {tuple(r) for r in linkable_pairs(docs.union(docs.where("item < 5")), nodes, 0.8, 5).collect()}
    assert {(a, b) for a, b in linked if a % 2 == 0 or b % 2 == 0} <= found


def test_signatures_agree_as_often_as_weighted_similarity():
    size = BANDS * BAND_ROWS
    shared = np.arange(1, 301, dtype=np.uint64) << np.uint64(20)
    weights = np.stack([np.where(np.arange(300) < 60, 9, 2), np.full(300, 2)])
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    agree = []
    for turn in range(40):
        signed = bag_minhash(np.repeat([0, 1], 300), np.tile(shared + np.uint64(turn), 2), weights.ravel(), 2, size)
        agree.append((signed[0] == signed[1]).mean())
    assert abs(np.mean(agree) - expected) < 0.03


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["item"]: r["group"] for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_license_phrases_and_labels(docs, nothing):
    assert len(license_rules()) > 200
    for r in scan_licenses(docs).collect():
        base = [d for d in r["found"] if d["base"]]
        places = [d["first_word"] for d in base]
        labels = ",".join(sorted({d["label"] for d in base}))
        assert (r["words"], len(base), min(places, default=None), max(places, default=None), labels) == plain.phrases(DOCS[r["item"]])
        assert (r["score"] > 0) == bool(r["found"])
    assert scan_licenses(nothing).count() == 0


#: Notices as projects write them, and the label each must get.
NOTICES = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa",
    "Licensed to the Apache Software Foundation (ASF) under one or more\n * contributor license agreements.": "apache-2.0",
    "Redistributions of source code must retain the above copyright notice": "bsd-2-clause",
    "# SPDX-License-Identifier: Ruby": "ruby",
    "It is distributed under the Artistic License.": "artistic",
    "This library is free software; you can redistribute it and/or modify it under the same terms as Perl itself.": "perl",
    "See https://creativecommons.org/licenses/by-sa/4.0/ for details": "cc-by-sa",
    "No part of this book may be reproduced in any form.": "proprietary",
    "The Software shall be used for Good, not Evil.": "json",
    "Distributed under the Boost Software License, Version 1.0.": "bsl-1.0",
}
#: Prose that uses the same words without licensing anything.
PROSE = [
    "Ruby license plates are rare", "this book may be reproduced freely", "The show was covered under the artistic direction of a friend",
    "She drew it in the public domain debate", "He got his driving license. PHP came later.", "an elastic license to improvise",
    "The open software license fee was high", "Vim license keys do not exist",
]


def test_license_notices_and_plain_prose(spark):
    texts = [*NOTICES, *PROSE]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "item bigint, text string")).collect()
    found = {texts[r["item"]]: {d["label"] for d in r["found"]} for r in rows}
    assert {t: found[t] for t in PROSE} == {t: set() for t in PROSE}
    assert [t for t, label in NOTICES.items() if label not in found[t]] == []


def test_license_rules_match_their_own_keyword():
    # A rule whose pattern can match without its keyword would be skipped by the prefilter.
    for rule in license_rules():
        assert rule.keyword in re.sub(r"\[(.)[^\]]*\]", r"\1", rule.pattern), rule


def test_license_headings_keep_their_version():
    rules = [(i, r, re.compile(f" {r.pattern} ")) for i, r in enumerate(license_rules())]
    labels = lambda text: {r.label for _, _, r in detect(text.encode().split(), rules) if not r.always}
    assert labels("apache license version 2 0 january 2004") == {"apache-2.0"}
    assert labels("gnu general public license version 3 29 june 2007") == {"gpl-3.0"}
    assert labels("mozilla public license version 2 0") == {"mpl-2.0"}
    assert labels("the apache license") == {"apache"} and labels("apache 2 0 needs no license") == set()


def vectors() -> list[tuple[int, list | None]]:
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=6).round(2).tolist()) for i in range(90)]
    rows += [(90 + i, rows[0][1]) for i in range(15)]  # ties
    return rows + [(200, None), (201, [float("nan")] * 6), (202, [None] * 6), (203, [0.0] * 6), (204, [])]


def test_top_k_is_exact_with_ties(spark):
    table = spark.createDataFrame(vectors(), "item bigint, vector array<double>")
    found: dict[int, list] = {}
    for r in top_k(table.where("item % 10 = 0"), table, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["item"], r["score"]))
    assert found == plain.best_products(vectors(), lambda q: q % 10 == 0, 5, 1024)
    assert top_k(table.limit(0), table, 5).count() == 0 and top_k(table, table.limit(0), 5).count() == 0
    assert top_k(table.where("item = 1"), table.where("item < 3"), 5).count() == 2


def test_nearest_vectors_are_mostly_the_true_ones(spark):
    table = spark.createDataFrame(vectors(), "item bigint, vector array<double>")
    expected = plain.best_products(vectors(), lambda q: q % 10 == 0, 5, None)
    found: dict[int, set] = {}
    for r in nearest(table.where("item % 10 = 0"), table, 5).collect():
        found.setdefault(r["query_id"], set()).add(round(r["score"], 9))
    assert found.keys() == expected.keys()
    hits = [round(s, 9) in found[q] for q, best in expected.items() for _, s in best]
    assert np.mean(hits) >= 0.9
    assert nearest(table.limit(0), table.limit(0), 5).count() == 0


def test_repeated_lines_go_and_come_back(spark, docs, nothing):
    index = build_index(docs)
    rows = drop_repeated_lines(docs, index).collect()
    assert {r["item"]: (r["lines"], r["dropped"], r["text"]) for r in rows} == plain.kept_lines(DOCS)
    assert all(r["key"] == f"extra {r['item']}" for r in rows)
    # Without two of the documents the line is rare enough; with them again it is not.
    gone = docs.where("item in (16, 17)")
    smaller = update_index(index, deleted=gone)
    left = {i: t for i, t in DOCS.items() if i not in (16, 17)}
    kept = lambda index, table: {r["item"]: (r["lines"], r["dropped"], r["text"]) for r in drop_repeated_lines(table, index).collect()}
    assert kept(smaller, docs.where("item not in (16, 17)")) == plain.kept_lines(left)
    assert kept(update_index(smaller, inserted=gone), docs) == plain.kept_lines(DOCS)
    assert drop_repeated_lines(nothing, build_index(nothing)).count() == 0


def test_cuckoo_filter_keeps_what_is_in_it():
    keys = [np.random.default_rng(i).bytes(16) for i in range(3000)]
    kept = CuckooFilter(len(keys))
    kept.insert(keys)
    assert kept.contains(keys).all() and not kept.full
    kept.delete(keys[:1000])
    assert kept.contains(keys[1000:]).all() and kept.contains(keys[:1000]).mean() < 0.02
    assert CuckooFilter(data=kept.to_bytes()).contains(keys[1000:]).all()


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, i // 2 if i < 100 else None) for i in range(203)] + [(1000 + i, 777) for i in range(120)] + [(5, 2)]
    table = spark.createDataFrame(rows, "item bigint, hub bigint")
    found = balanced_shards(table, 8).collect()
    counts = np.bincount([r["shard"] for r in found], minlength=8)
    assert len(found) == len(rows) and counts.max() - counts.min() <= 1
    for shard in range(8):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(counts[shard]))
    split = sum(len({r["shard"] for r in found if r["hub"] == hub}) > 1 for hub in range(50))
    assert split <= 5
    large = np.sort(np.bincount([r["shard"] for r in found if r["hub"] == 777], minlength=8))
    assert large[-4:].sum() >= 0.7 * large.sum()  # an even spread would have half
    assert balanced_shards(table.limit(0), 8).count() == 0


def split_hubs(rows: list) -> int:
    places: dict[int, set] = {}
    for r in rows:
        places.setdefault(r["hub"], set()).add(r["shard"])
    return sum(len(p) > 1 for p in places.values())


def test_copies_meet_when_most_rows_have_one(spark):
    pairs = spark.createDataFrame([(i, i // 2 if i < 2160 else i) for i in range(2400)], "item bigint, hub bigint")
    assert split_hubs(balanced_shards(pairs, 24).collect()) <= 10


def test_copies_meet_when_no_place_is_free(spark):
    pairs = spark.createDataFrame([(i, i // 2) for i in range(960)], "item bigint, hub bigint")
    assert split_hubs(balanced_shards(pairs, 24).collect()) == 0
    # Items of two hubs each keep rounds going: triples along a ring, in shards that are all full.
    ring = spark.createDataFrame([(i, (i + k) % 240 // 3 + 1000 * k) for i in range(240) for k in (0, 1)], "item bigint, hub bigint")
    placed = propagate_shards(ring, [60] * 4).collect()
    assert sorted(r["item"] for r in placed) == list(range(240))
    assert np.bincount([r["shard"] for r in placed], minlength=4).max() <= 66


def test_label_propagation_gathers_copies(spark):
    # As in a corpus: a quarter of the rows have copies, in groups of two to forty.
    hubs = [h for h in range(100) for _ in range(2 + h % 39)]
    links = spark.createDataFrame(list(enumerate(hubs)), "item bigint, hub bigint")
    progress: list[int] = []
    placed = propagate_shards(links, [4 * len(hubs) // 24] * 24, progress).collect()
    assert progress[0] > 500 and progress[-1] == 0 and len(progress) > 1
    assert split_hubs(placed) == 0 and len(placed) == len(hubs)


def test_shards_replace_columns_of_the_same_name(spark):
    table = spark.createDataFrame([(i, i // 2, "mine", 7.5) for i in range(40)], "item bigint, hub bigint, shard string, `a.b` double")
    found = balanced_shards(table, 4)
    assert sorted(found.columns) == ["a.b", "hub", "item", "shard", "slot"] and {r["shard"] for r in found.collect()} == {0, 1, 2, 3}


def test_exchanges_use_places_that_others_vacate():
    wishes = np.array([[0, 5, 0], [0, 0, 4], [3, 0, 0]])
    assert exchanges(wishes, np.zeros(3, int)).tolist() == [[0, 3, 0], [0, 0, 3], [3, 0, 0]]
    assert exchanges(wishes, np.array([0, 2, 1])).tolist() == [[0, 5, 0], [0, 0, 4], [3, 0, 0]]


def test_best_segmentation_and_likelihood_equal_enumeration():
    listed = {b" a": 0, b"b": 1, b"ab": 2, b" ab": 3, b"a": 4, b" ": 5, b"ba": 6}
    scores = -np.array([1.5, 2.0, 2.5, 4.0, 1.0, 3.0, 2.25] + [6.0] * 256)
    pieces = [*listed, *(bytes([i]) for i in range(256))]
    vocab = subwords.vocabulary(pieces, scores, np.arange(7, 263, dtype=np.int32), listed)
    words = [b" " + "".join(w).encode() for n in (1, 2, 4) for w in product("abé", repeat=n)]

    def ways(text: str) -> list[list[int]]:
        if not text:
            return [[]]
        found = [[i, *rest] for piece, i in listed.items() if text.encode().startswith(piece) for rest in ways(text[len(piece.decode()) :])]
        if text[0].encode() not in listed:
            found += [[7 + b for b in text[0].encode()] + rest for rest in ways(text[1:])]
        return found

    net = subwords.lattice(words, vocab)
    total = lm_score.forward(net, lm_score._edge_weights(net, scores, vocab))[net.last]
    for word, ids, likely in zip(words, subwords.best_segmentations(words, vocab), total):
        every = ways(word.decode())
        assert np.isclose(likely, np.log(sum(np.exp(scores[w].sum()) for w in every)))
        bytes_cost = lambda way: sum(scores[i] if i < 7 else -8.0 for i in way)  # 2 bytes a character, 16 below zero in all
        assert np.isclose(bytes_cost(np.frombuffer(ids, "<i4")), max(map(bytes_cost, every)))


def test_subwords_restore_every_text(docs, nothing):
    rows = subword_codec.decode(subword_codec.encode(docs, SUBWORDS), SUBWORDS).collect()
    assert len(rows) == len(DOCS) and all(r["restored"] and r["decoded"] == (DOCS[r["item"]] or "") for r in rows)
    assert subword_codec.encode(nothing, SUBWORDS).count() == 0


def test_common_words_are_single_pieces_and_long_words_are_cut():
    coder = subword_codec.coder(SUBWORDS)
    pieces = lambda text: [coder.vocab.pieces[i] for i in np.frombuffer(coder.encode([text.encode()])[0], "<i4")]
    assert pieces("the people of the world") == [b" the", b" people", b" of", b" the", b" world"]
    # A long text without spaces, here made up, is segmented as if it had not been cut.
    long = "漢字かな混じり文internationalization" * 40 + "é" * 30
    whole = subwords.best_segmentations([b" " + long.encode()], coder.vocab)[0]
    score = lambda ids: coder.vocab.scores[np.frombuffer(ids, "<i4")].sum()
    coded = coder.encode([long.encode(), b"", b"a"])
    assert np.isclose(score(coded[0]), score(whole)) and coder.decode(np.frombuffer(coded[0], "<i4")) == long.encode()
    assert coded[1] == b"" and len(subword_codec.loose_parts(long.encode(), coder.vocab)) > 100


def test_packed_pieces_hold_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(ranks_file().replace(".tiktoken", ".json"))
    expected = {i: [*coder.encode(t or "", add_special_tokens=False).ids, 1] for i, t in DOCS.items()}
    rows = pack(token_pieces(docs, ranks_file(), 1, 64), 64, 32).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["item"], r["start"])):
        found.setdefault(r["item"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert found == expected
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence"], 0)
        ends[r["sequence"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and sum(ends.values()) > 0.9 * 64 * len(ends)
    assert pack(token_pieces(nothing, ranks_file(), 1)).count() == 0


def test_added_tokens_keep_their_ids(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(ranks_file().replace(".tiktoken", ".json"))
    end = "<|endoftext|>"
    # Made-up texts around the token: alone, inside words, next to white space, repeated and cut short.
    texts = [end, f"one{end}two", f"one  {end}  two\n", f"{end}{end} \n{end}", f"a\u00a0 {end}\u3000b", "<|endoftext|", f" {end.upper()} <{end}>"]
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "item bigint, text string"), ranks_file(), 1).collect()
    found = {r["item"]: np.frombuffer(r["ids"], "<u4").tolist() for r in rows}
    assert found == {i: [*coder.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


@pytest.mark.parametrize("kind", ["short", "mixed"])
def test_pieces_leave_little_room(spark, kind):
    lengths = [9] * 20_000 if kind == "short" else np.random.default_rng(5).integers(1, 900, 20_000).tolist()
    table = spark.createDataFrame([(i, 0, n, "mine") for i, n in enumerate(lengths)], "item bigint, start bigint, length bigint, sequence string")
    packed = pack(table)
    assert packed.columns == ["item", "start", "length", "sequence", "offset"]
    used = packed.groupBy("sequence").agg({"length": "sum", "offset": "max"}).collect()
    assert sum(r["sum(length)"] for r in used) == sum(lengths) and max(r["sum(length)"] for r in used) <= 2048
    assert sum(lengths) > 0.95 * 2048 * len(used)


def test_cutting_patterns_come_near_the_bound():
    sizes, demand = np.array([3, 5, 8, 13, 21, 34]), np.array([900, 700, 800, 400, 500, 300])
    patterns = cutting_patterns(sizes, demand, 40)
    assert (sum(p * n for p, n in patterns) == demand).all() and all(p @ sizes <= 40 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.08 * (sizes @ demand) / 40


def test_text_scores(spark, docs, nothing):
    vocab = subwords.load_vocabulary(SUBWORDS)
    table = docs.select("item", "text", (queries.fold(docs["item"], 7) != 2).alias("train"))
    rows = lm_score.score_texts(table, vocab, frequent=50).collect()
    expected = plain.word_model(DOCS)
    for r in rows:
        tokens, known, total, base = expected[r["item"]]
        assert (r["tokens"], r["known"], r["train_tokens"]) == (tokens, known, total)
        assert np.isclose(r["base_score"], base) and r["score"] < 0
    assert len(rows) == len(DOCS)
    assert lm_score.score_texts(nothing.selectExpr("item", "text", "true as train"), vocab).count() == 0


def test_quality_is_learned_from_labels(spark, nothing):
    random = np.random.default_rng(1)
    text = lambda good: " ".join("".join(random.choice(list("aeinrst"), 5)) + ("" if good else "$$$") for _ in range(80))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(240)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "item bigint, text string, label int")
    model = train_quality(table, table.where("item % 5 != 0"))
    scored = score_quality(table, model).collect()
    held = [r for r in scored if r["row"]["item"] % 5 == 0 and r["row"]["label"] is not None]
    assert np.mean([(r["score"] >= 0.5) == (r["row"]["label"] == 1) for r in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 242
    assert score_quality(nothing, None).count() == 0


def test_pipeline_stages_keep_columns(spark, tmp_path):
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in DOCS.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(12)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert name == "packing" or found.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_a_worker_remembers_a_bounded_number_of_words():
    from ledgerlens.llm.packing import ranks_file, word_tokens

    encode, known = word_tokens(ranks_file())
    for at in range(0, 450_000, 1000):  # words made up for the test
        words = [b"w%d" % n for n in range(at, at + 1000)]
        ids = known.joined([[word] for word in words])
    assert ids[-1] == encode("w449999")
    assert len(known.young) + len(known.old) <= 400_000
    word_tokens.cache_clear()


def test_long_texts_are_encoded_at_once():
    from tokenizers import Tokenizer

    from ledgerlens.llm.packing import ranks_file, token_ids, word_tokens

    word_tokens.cache_clear()
    coder = Tokenizer.from_file(ranks_file().replace(".tiktoken", ".json"))
    # Made-up texts: many different words, white space of all kinds, and short ones that repeat.
    texts = [" ".join(f"w{n}" for n in range(5000)), "a \n\n  b\u00a0 \tc\u3000\u3000d  \r\n" * 9, "", "ok", "ok", "<|endoftext|> so"]
    found = token_ids([text.encode() for text in texts], ranks_file())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [coder.encode(t, add_special_tokens=False).ids for t in texts]
    assert word_tokens(ranks_file())[1].young.keys() == {b"", b"ok", b"<|endoftext|> so"}
    word_tokens.cache_clear()
