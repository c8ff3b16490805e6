"""Token alignment against a plain version, on texts made up here."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from recoup.llm import alignment

TEXTS = [
    "The unbelievable café, naïve and 12345 words.",
    "The unbelievable café again  and\n\nagain",
    "日本語のテキスト 🙂🙂 the end",
    "a literal ▁ is read as a space",
    "plain </s> and <|endoftext|> stay text",
    " leading and trailing ", "\t", None, "", "x",
    "=" * 300 + "ÿ" * 40,
]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _plain(texts):
    """Both encodings cut at common ends, one text at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = alignment.tokenizer_files()
    tokenizer, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    tables = alignment.byte_level_tokens(tokenizer), alignment.piece_tokens(model)
    links, told = [], []
    for text in texts:
        ids = (tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if any(b"".join(tokens[i] for i in side) != f" {text}".encode() for tokens, side in zip(tables, ids)):
            ids = [], []
        ends = []
        for tokens, side in zip(tables, ids):
            at, here = 0, []
            for i in side:
                at += len(tokens[i])
                here.append(at)
            ends.append(here)
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, at in zip(side, here) if last < at <= end] for side, here in zip(ids, ends)])
            last = end
        links.append(Counter((a, b) for group in groups for a in group[0] for b in group[1]))
        body = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        told.append((len(ids[0]), len(ids[1]), len(groups), links[-1].total(), hashlib.sha256(body.encode()).hexdigest() if body else ""))
    held = Counter(pair for here in links for pair in here)
    most: dict = {}
    for (a, _), count in held.items():
        most[a] = max(count, most.get(a, 0))
    for here, row in zip(links, told):
        best = sum(n for pair, n in here.items() if held[pair] == most[pair[0]])
        yield (*row[:4], best, sum(n * held[pair] for pair, n in here.items()), row[4])


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_alignment_equals_a_plain_version(spark, broadcast):
    texts = [*TEXTS, TEXTS[0]]
    table = spark.createDataFrame([(i % 11, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = alignment.align_tokenizers(table, *alignment.tokenizer_files())[0].select(*COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert Counter(map(tuple, found)) == Counter((i % 11, *row) for i, row in enumerate(_plain(texts)))
    assert any(row.n_links > row.n_a for row in found) and sum(not row.n_a for row in found) == 3


@pytest.mark.parametrize("most", [1, 60])
def test_links_of_rare_pairs_count_like_those_of_frequent_ones(spark, monkeypatch, most):
    monkeypatch.setattr(alignment, "_FREQUENT", most)
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = alignment.align_tokenizers(table, *alignment.tokenizer_files())[0].select(*COLUMNS).collect()
    assert Counter(map(tuple, found)) == Counter((i, *row) for i, row in enumerate(_plain(TEXTS)))


def test_pieces_are_encoded_as_whole_texts_are():
    """Cutting texts at single spaces changes no id, whatever stands beside them."""
    aligner = alignment.Aligner(*alignment.tokenizer_files())
    texts = [f"a{left} {right}b" for left in ("", " ", "\n", "'", "é", "1", "​", "ﬁ") for right in ("", " ", "'s", "\t", ".", "1", "日")]
    ids = zip(*(side.to_pylist() for side in aligner.ids(texts)))
    for text, (a, b) in zip(texts, ids):
        if a or b:
            assert a == aligner.tokenizer.encode(f" {text}", add_special_tokens=False).ids and b == aligner.model.encode(text), text


def test_no_documents_give_no_rows(spark):
    told, pairs = alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *alignment.tokenizer_files())
    assert told.columns == COLUMNS[:7] + ["groups_sha256"] and told.count() == pairs.count() == 0
