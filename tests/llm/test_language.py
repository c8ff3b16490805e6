"""Language identification on held-out texts made up here."""

from __future__ import annotations

import random

import numpy as np

from recoup.llm import jobs, language

ENDINGS = {"xa": ["ation", "ing", "the", "wh"], "xb": ["ción", "os", "que", "ñ"], "xc": ["ово", "ий", "на", "щ"]}  # invented languages


def _text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(ENDINGS[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, _text(draw, lang, draw.choice([3, 20, 200])), lang) for i in range(600) for lang in [draw.choice(sorted(ENDINGS))]]
    odd = [(1000, None, "xa"), (1001, "", "xb"), (1002, "12 34 ...", "xc"), (1003, _text(draw, "xb", 50_000), None), (None, rows[0][1], "xb"), rows[5]]
    spark.createDataFrame([(*row, 1.0) for row in rows + odd], "doc_id long, text string, lang string, score double").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= row.score <= 1 for row in found)
    truth, told = {row[0]: row[2] for row in rows}, {row.doc_id: row for row in found}
    held = [row for row in found if row.held_out and row.doc_id in truth]
    assert len(held) > 60 and np.mean([row.lang_pred == truth[row.doc_id] for row in held]) > 0.97
    assert [told[i].lang_pred for i in (1000, 1001, 1002, 1003, None)] == ["und"] * 3 + ["xb", rows[0][2]]


def test_presence_not_frequency_decides():
    once, often = language.grams("Être là"), language.grams("être, LÀ. être\n\nlà 99")
    assert once.sum() < often.sum() and not (once & ~often).any()
    assert language.grams("12 . 3") is None and language.grams("") is None


def test_without_labels_all_are_unknown(spark):
    table = spark.createDataFrame([(1, "some text", None), (2, "99", "xa")], "doc_id long, text string, lang string")
    model = language.learn_languages(table)
    assert model is None
    assert {row.lang_pred for row in language.identify_languages(table, model).collect()} == {"und"}
    assert language.identify_languages(table.limit(0), model).count() == 0
