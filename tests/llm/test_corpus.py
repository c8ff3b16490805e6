"""Corpus operators against brute force, round trips and held-out text, on rows made up here."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recoup.llm import (
    chat,
    jobs,
    language_model,
    licenses,
    mixing,
    near_copies,
    neighbours,
    packing,
    personal,
    quality,
    repeats,
)

SCHEMA = "doc_id long, text string, source string, doc string"  # a column whose name could clash


def _text(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice("ab cd ef gh ij kl mn op qr st uv wx yz é ñandú".split()) + str(draw.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    texts = [_text(draw, n) for n in (300, 120, 80, 60, 49, 50, 8, 3, 1)]
    passage = _text(draw, 70)
    near = texts[0].split()
    near[150] = "changed"
    texts += [texts[0], " ".join(near), texts[1] + "\n" + passage, passage + " " + texts[2], "", " \t\n", None, texts[3].upper()]
    texts += ["long " + _text(draw, 20_000), "again and again " * 60]
    made = [(i * 3, text, f"s{i % 3}" if i % 5 else None, "x") for i, text in enumerate(texts)]
    return [*made, made[2], (None, texts[0], "s1", None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return (text or "").encode().split()


def test_quality_measures_match_plain_counts(documents, rows):
    found = quality.rule_ledger(documents).select("doc.doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = _words(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count, inside = Counter(windows), set()
        for at, window in enumerate(windows):
            if count[window] > 1:
                inside.update(range(at, at + 8))
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        expected[doc_id, len(words), len(b"".join(words).decode()), len(lines) - len(set(lines)), len(inside)] += 1
    assert Counter(map(tuple, found)) == expected


def test_menus_fail_by_their_symbols_and_prose_passes(spark):
    # Invented menus and prose.
    words = "home about news shop cart help login terms press jobs blog forum".split()
    menus = [" | ".join(words * 2), " > ".join(f"{a} {b}" for a in words for b in words[:2])]
    prose = "We paid $20 for lunch & walked home along the river, where nobody else had been since the rain began in the morning"
    table = spark.createDataFrame(list(enumerate([*menus, prose, None])), "doc_id long, text string")
    ledger = quality.rule_ledger(table).orderBy("doc.doc_id")
    bit = 1 << list(quality.RULES).index("symbols")
    assert [bool(row.failed_rules & bit) for row in ledger.collect()] == [True, True, False, False]
    assert [row.doc_id for row in ledger.filter(quality.passes("1")).select("doc.doc_id").collect()] == [2]


def test_ablation_counts_what_only_one_rule_rejects(documents):
    ledger = quality.rule_ledger(documents)
    rules = {row.rule: row for row in quality.rule_ablation(ledger, "1").collect()}
    without = ledger.filter(F.col("failed_rules") == 1).count()
    assert rules["few_words"].only_this == without > 0


def test_mix_reaches_its_targets(documents):
    plan = mixing.mix_plan(documents)
    sources = plan.groupBy("doc.source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert sum(row.target for row in sources) == pytest.approx(1.5 * sum(row["size"] for row in sources))
    for row in sources:
        assert abs(row.taken - row.target) <= 1 and row.target <= 2 * row["size"]
    assert plan.filter("taken > 2 * size").isEmpty()
    taken = plan.agg(F.sum("taken")).first()[0]
    assert mixing.mixed_documents(plan).agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken


def test_a_mix_orders_only_texts_near_the_target(documents):
    """Texts must not be moved to find out that they are taken whole or not at all."""
    plan = mixing.mix_plan(documents)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 1 and plan.split("Union")[1].count("Window") == 1


def test_a_mix_leaves_texts_in_place_however_many_there_are(spark):
    table = spark.range(6_000).selectExpr("id as doc_id", "concat('some words ', id) as text", "concat('s', id % 3) as source")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "20000")
    try:
        plan = mixing.mix_plan(table)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2


def test_the_mixed_corpus_has_only_whole_documents(spark):
    texts = [(i, f"title {i}\n\n" + "a  line\n" * (5 + i), f"s{i % 3}") for i in range(30)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    plan = mixing.mix_plan(table)
    assert not plan.filter("taken % size != 0").isEmpty()
    mixed = corpus_pipeline.mix_sources(spark, table, "")
    assert {tuple(row) for row in mixed.collect()} <= set(texts)
    given = {row.source: row.n for row in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    for row in plan.groupBy("doc.source").agg(F.first("target").alias("target"), F.max("size").alias("longest")).collect():
        assert abs(given[row.source] - row.target) <= row.longest / 2 + 1


def test_branching_replies_give_ranked_conversations_that_read_back(spark):
    # An invented tree: 1 -> 2 -> 4 and 1 -> 3, the second branch scored higher.
    control = "</s>[INST] a\\b [/INST]"
    messages = spark.createDataFrame(
        [(7, 1, None, "user", "hi", 0.0), (7, 2, 1, "assistant", "no", 0.1), (7, 4, 2, "user", None, 0.1), (7, 3, 1, "assistant", control, 0.9)],
        "tree long, node long, parent long, role string, text string, score double",
    )
    found = chat.format_paths(messages, branches=2).withColumn("turns", chat.read_turns(F.col("formatted")))
    best, second = found.withColumn("loss", chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))).orderBy("branch").collect()
    assert [tuple(turn) for turn in best.turns] == [("user", "hi"), ("assistant", control)] and best.loss == control
    assert [turn.text for turn in second.turns] == ["hi", "no", ""] and second.loss == "no"


def test_replies_in_a_circle_lead_to_no_conversation(spark):
    # Invented messages: 1 and 2 answer each other, 3 answers 2; 5 answers 4 and is there twice.
    replies = [(1, 2), (2, 1), (3, 2), (4, None), (5, 4), (5, 4), (None, 4)]
    made = [(1, node, parent, "user", f"text {node}", None) for node, parent in replies]
    table = spark.createDataFrame([*made, (None, 4, None, "user", "?", 1.0)], "tree long, node long, parent long, role string, text string, score double")
    found = chat.format_paths(table, branches=9).select("leaf", chat.read_turns(F.col("formatted"))["text"].alias("texts")).collect()
    assert [tuple(row) for row in found] == [(5, ["text 4", "text 5"])]
    assert chat.format_paths(table.filter("node < 3")).isEmpty() and chat.format_paths(table.limit(0)).isEmpty()


def test_long_branching_replies_are_ranked_by_mean_score(spark):
    draw = random.Random(6)
    parents = {0: None} | {node: max(0, node - draw.choice((1, 1, 1, 2, 5))) for node in range(1, 60)}
    scores = {node: draw.randrange(8) / 8 for node in parents}
    expected = []
    for leaf in set(parents) - set(parents.values()):
        path = [leaf]
        while parents[path[-1]] is not None:
            path.append(parents[path[-1]])
        expected.append((-sum(scores[node] for node in path) / len(path), leaf, path[::-1]))
    table = spark.createDataFrame([(1, n, p, "user", str(n), scores[n]) for n, p in parents.items()], "tree long, node long, parent long, role string, text string, score double")
    found = chat.format_paths(table, branches=4).orderBy("branch").select(chat.read_turns(F.col("formatted"))["text"].alias("texts")).collect()
    assert [[int(text) for text in row.texts] for row in found] == [path for _, _, path in sorted(expected)[:4]]


def test_repeated_passages_match_brute_force(documents, rows, monkeypatch):
    first: dict = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        for at in range(len(words) - 49 if doc_id is not None else 0):
            window = tuple(words[at : at + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, cut = _words(text), set()
        for at in range(len(words) - 49 if doc_id is not None else 0):
            if first[tuple(words[at : at + 50])] < doc_id:
                cut.update(range(at, at + 50))
        expected[doc_id, len(words), len(cut), b" ".join(w for i, w in enumerate(words) if i not in cut).decode()] += 1
    for hot, size in ((20_000, 16 << 20), (1, 20_000)):  # also with every phrase treated as frequent, in small shards
        monkeypatch.setattr(repeats, "_HOT_PHRASE", hot)
        monkeypatch.setattr(repeats, "_SHARD_BYTES", size)
        assert Counter(map(tuple, repeats.without_repeats(documents).collect())) == expected


@pytest.mark.parametrize(("block", "tried"), [(2000, (4, 64)), (3, (1,))])
def test_near_copies_match_brute_force(spark, monkeypatch, block, tried):
    draw = random.Random(8)
    texts = [None, "", "one two"]
    for size in (9, 14, 40, 90, 260):
        base = _text(draw, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = f"new{draw.random()}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = _words(text)
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    monkeypatch.setattr(near_copies, "_BLOCK", block)
    monkeypatch.setattr(near_copies, "_TRIED", tried)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copies.with_first_of_group(table).select("doc.doc_id", "n_shingles", "first").orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == [(i, len(sets[i]), root[i]) for i in range(len(texts))]
    assert near_copies.without_near_copies(table).count() == len(set(root))


def test_near_copies_at_another_shingle_length_and_similarity(spark):
    draw = random.Random(9)
    texts = []
    for size in (8, 9, 14, 40, 90, 260):  # eight words have four shingles, one more word makes five
        base = _text(draw, size)
        texts += [base, f"{base} more"]
        for edits in (1, 2, 4, 5, 6, 8):
            copy = base.split()
            for _ in range(edits):
                copy[draw.randrange(size)] = f"new{draw.random()}"
            texts.append(" ".join(copy))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, table, "")
    assert root[1] == 0 and sorted(row.doc_id for row in kept.collect()) == sorted(set(root))


@pytest.mark.parametrize("similar", [80, 85])
def test_sketches_never_part_similar_sets(similar):
    likeness, draw = near_copies.Likeness(5, similar), np.random.default_rng(similar)
    for size in (*range(likeness.least, 40), 99, 400, 3000, 20_000):
        one = np.unique(draw.integers(0, 1 << 62, size, np.uint64))
        # As many elements replaced and added as similar sets allow.
        change = size * (100 - similar) // (100 + similar)
        other = np.concatenate((one[change:], draw.integers(0, 1 << 62, change, np.uint64)))
        size_change = len(np.setxor1d(one, other))
        assert likeness.holds(len(one), len(other), size_change)
        places = [set(near_copies.size_classes(len(x), likeness)) for x in (one, other)]
        a, b = (near_copies.sketch(x, max(places[0] & places[1]), likeness) for x in (one, other))
        assert near_copies.disagreements(np.stack([a, b]), b).tolist() == [np.count_nonzero(a != b), 0]
        assert np.count_nonzero(a != b) <= size_change
        assert set(near_copies.signatures(one, 0, likeness)) & set(near_copies.signatures(other, 0, likeness))


def test_similar_heavy_sets_share_more_signatures_than_they_leave_out():
    likeness, draw = near_copies.Likeness(5, 80), np.random.default_rng(3)
    for size in (50, 99, 400, 3000):
        one = np.unique(draw.integers(0, 1 << 62, size, np.uint64))
        other = np.concatenate((one[size // 9 :], draw.integers(0, 1 << 62, size // 9, np.uint64)))
        shared = set(near_copies.signatures(one, 0, likeness)) & set(near_copies.signatures(other, 0, likeness))
        place = max(set(near_copies.size_classes(len(one), likeness)) & set(near_copies.size_classes(len(other), likeness)))
        assert len([s for s in shared if s & near_copies._PLACE == place]) > likeness.spare[place] > 0


def test_light_sets_meet_in_subsets_when_there_are_many():
    assert near_copies.light_classes({0: 10}) <= near_copies.light_classes({i: 10**9 for i in range(20)})


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card number is a published test number.
    text = "é a@b.com_x@y.org 1.2.3.4.5 300.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-9999 @x.y"
    found = personal.personal_data(spark.createDataFrame([(1, text), (2, None), (3, "clean text 12")], "doc_id long, text string"), redact=True)
    one, two, three = found.orderBy("doc.doc_id").collect()
    assert [(span.kind, text[span.start : span.end]) for span in one.base][:3] == [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4")]
    assert {span.kind for span in one.base} >= {"phone"} and "[EMAIL]" in one.doc.text and "a@b.com" not in one.doc.text
    assert two.doc.text is None and three.doc.text == "clean text 12" and not two.spans and not three.spans


def test_labelers_that_agree_are_trusted():
    votes = np.array([[1, 1, 1], [-1, -1, 1], [1, 1, -1], [-1, -1, -1]])
    labels = personal.learn_labels(votes, np.array([40.0, 40, 40, 40]))
    assert labels[0] > 0.9 and labels[2] > 0.5 > labels[1] and labels[3] < 0.1


def test_license_notices_by_their_wording(spark):
    texts = ["Some words.\nLicensed under CC BY-NC 4.0.\nMore", "Licensed under CC BY 4.0.", "a license to cook", None]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc.doc_id").collect()
    assert [[n.license for n in row.notices] for row in found] == [["CC-BY-NC-4.0"], ["CC-BY-4.0"], [], []]


def test_license_texts_headers_and_changed_wordings():
    permission = licenses.NOTICES["MIT"][2].replace("documentation files", "documents").replace(" of this", "\n * of this")
    header = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public\n"
        "# License as published by the Free Software Foundation; either version 3\n# of the License, or (at your option) any later version."
    )
    cases = {
        permission: ["MIT"],
        header: ["GPL-3.0-or-later"],
        licenses.NOTICES["BSD-3-Clause"][1]: ["BSD-3-Clause"],
        licenses.NOTICES["BSD-2-Clause"][1] + " This software is provided as is.": ["BSD-2-Clause"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode": ["MIT", "Apache-2.0"],
        "Distributed under the\nMIT License.": ["MIT"],
        "Licensed under the Other License.": [],
        "This work is licensed under the GNU General Public License, version 4.": [],
    }
    scanner = licenses.LicenceScanner()
    assert {text: [n["license"] for n in scanner.scan(text)] for text in cases} == cases


def test_common_names_of_licenses():
    cases = {
        "Shared under the Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 International License": "CC-BY-SA-3.0",
        "Photos are licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "License: https://creativecommons.org/licenses/by-nc/4.0/": "CC-BY-NC-4.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "Licensed under the EUPL, Version 1.2": "EUPL-1.2",
        "licensed under the Eclipse Public License, version 2.0": "EPL-2.0",
        "This tool is licensed under GPLv3.": "GPL-3.0-only",
        "It is licensed under the GPL-3.0 or later": "GPL-3.0-or-later",
        "The code is MIT licensed.": "MIT",
        "Released under the BSD 3-Clause License": "BSD-3-Clause",
        "Licensed under the GNU General Public License v3.0": "GPL-3.0-only",
        "MIT researchers licensed the patent to a firm.": None,
        "Drivers need a license with an attribution of points.": None,
    }
    scanner = licenses.LicenceScanner()
    assert {text: next((n["license"] for n in scanner.scan(text)), None) for text in cases} == cases


def test_wording_is_compared_in_order_of_compression_only(monkeypatch):
    tried = []
    place = licenses.Template.place
    monkeypatch.setattr(licenses.Template, "place", lambda self, *where: tried.append(self.name) or place(self, *where))
    assert [n["license"] for n in licenses.LicenceScanner().scan(licenses.NOTICES["ISC"][1])] == ["ISC"]
    assert tried[0] == "ISC" and len(tried) <= 3


def test_every_license_notice_of_a_line_is_found():
    scanner = licenses.LicenceScanner()
    two = "Licensed under the MIT License. Licensed under CC BY 4.0."
    assert [two[n["start"] : n["end"]] for n in scanner.scan(two)] == ["Licensed under the MIT License", "Licensed under CC BY 4.0"]
    late = "a license " + "word " * 16 + "Released into the public domain under CC0 1.0."
    assert [n["license"] for n in scanner.scan(late)] == ["CC0-1.0"]


def test_packed_pieces_restore_every_document(documents, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.packed_sequences(documents, path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sum(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text, *_ in rows)
    assert sum(len(piece.ids) // 4 for piece in pieces) == expected
    longest = max(rows, key=lambda row: len(row[1] or ""))
    own = sorted((piece.start, bytes(piece.ids)) for piece in pieces if piece.doc_id == longest[0])
    ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
    assert ids == [*tokenizer.encode(longest[1], add_special_tokens=False).ids, 0]
    sequences: dict = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, len(piece.ids) // 4))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


@pytest.mark.parametrize("plain", [False, True])
def test_names_of_special_tokens_in_texts(plain):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    texts = ["one  <|endoftext|> two", "<|endoftext|>", "a <|endoftext|>b  ", "no name <|end"]
    found = packing.TokenIds(path, plain).encode(texts)
    assert [ids.tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 16))
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [math.nan] * 16), (603, vectors[5].tolist()), (None, [1.0] * 16)]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    everything = np.vstack([vectors, vectors[5]])
    hits = 0
    for query in range(0, 600, 20):
        scores = everything @ vectors[query]
        scores[query] = -np.inf
        best = {int(i) if i < 600 else 603 for i in np.argsort(-scores)[:20]}
        hits += len(best & {row.vec_id for row in found if row.query_id == query})
    assert hits / (30 * 20) >= 0.9 and len(found) == 600
    assert neighbours.nearest(table.filter("vec_id < 5"), F.col("vec_id") == 0).count() == 4


def test_model_beats_word_counts_on_held_out_texts(spark):
    draw = random.Random(1)
    tongues = [[f"{a}{b}" for a in "klmnp" for b in ends] for ends in (("en", "er"), ("os", "as"))]
    texts = [(i, " ".join(draw.choices(tongues[i % 2], k=80))) for i in range(600)]
    found = language_model.score_texts(spark.createDataFrame([*texts, (601, None)], "doc_id long, text string").coalesce(1)).collect()
    train = [(i, text.split()) for i, text in [*texts, (601, "")] if zlib.crc32(str(i).encode()) % 5 != 1]
    assert {row.train_tokens for row in found} == {sum(len(words) + 1 for _, words in train)}
    held = [row for row in found if row.held_out]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)


def test_texts_are_scored_when_all_are_held_out(spark):
    held = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 == 1]
    found = language_model.score_texts(spark.createDataFrame([(i, "two words") for i in held], "doc_id long, text string"))
    assert [tuple(row) for row in found.orderBy("doc_id").collect()] == [(i, True, 3, 0, 0, 0.0, 0.0) for i in held]


def test_empty_tables_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    for job in (
        jobs.document_quality, jobs.source_mix, jobs.document_personal_data, jobs.document_licenses, jobs.packed_documents,
        jobs.repeated_passages, jobs.near_copies_of_documents, jobs.nearest_embeddings, jobs.document_likelihood,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
