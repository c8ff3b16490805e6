"""Corpus jobs: each takes (spark, tables_dir), reads the text tables there and
returns one row per document, query, piece or conversation.

Long results (texts, token ids) are given as digests, so that two runs can be
compared; the operators behind the jobs return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup.llm import (
    alignment,
    chat,
    language,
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


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements, failure bits and verdict of every document."""
    ledger = quality.rule_ledger(_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("1").alias("kept"),
        "n_lines", "n_exclamations", "failed_rules",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes."""
    plan = mixing.mix_plan(_table(spark, tables_dir, "documents"))
    return plan.select("doc.doc_id", "size", "source_size", "target", "taken")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and report what reads back from the text."""
    formatted = chat.format_paths(chat.linear_messages(turns))
    read = formatted.select(
        F.col("tree.conv_id").alias("conv_id"),
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _told(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with counts of the exact kinds."""
    found = personal.personal_data(_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc.doc_id", *map(count, personal.BASE_KINDS), F.sha2(_told("base"), 256).alias("base_sha256"), _told("spans").alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document that has any, one row each."""
    found = licenses.license_notices(_table(spark, tables_dir, "documents"))
    return found.select("doc.doc_id", F.inline("notices"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.packed_sequences(_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start",
        F.expr("cast(length(ids) / 4 as long)").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "window", "step_id",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    left = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest document id that each document is a near copy of, directly or through others."""
    found = near_copies.with_first_of_group(_table(spark, tables_dir, "documents"), columns=("doc_id",))
    return found.select("doc.doc_id", "n_shingles", F.col("first").alias("component_id"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under word counts and under the trained model."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every document.

    ``folder`` holds their files and defaults to the one TOKENIZER_DIR names."""
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"), *alignment.tokenizer_files(folder))[0]


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    model = language.learn_languages(documents.filter(~language.is_held_out()))
    found = language.identify_languages(documents, model, columns=("doc_id",))
    return found.select("doc.doc_id", language.is_held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")
