"""How likely texts are under a language model trained on the corpus itself.

The model is log-bilinear: the vectors of the two words before, weighted by place,
add up to a prediction that is compared with the vector of every symbol. Symbols are
the most frequent words, the end of a text, and classes of the other words by their
ending; within a class, words share its probability by their counts. Each task
trains on its own texts by noise-contrastive estimation, and the tasks' parameters
are averaged, so all training texts take part. Scores are normalised over all symbols.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.llm.columns import word_count
from recoup.llm.store import written

END = ""  # no word is empty
CLASSES = 64
SYMBOLS = 256
WIDTH = 24
_BATCH = 4096
_NOISE = 64
_FREQUENT = 1 << 18  # words whose counts every task holds; the others are joined
_HELD_WORDS = 300_000
_CHUNK = 1024


def held_out(key: Column) -> Column:
    """A fifth of the documents, by checksum of their id; those without an id train."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def told(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(text.lower().split())
            counts[b""] += 1
            if len(counts) > _HELD_WORDS:
                yield told(counts)
                counts.clear()
    yield told(counts)


class Symbols(dict):
    """Symbol of each word: 0 for the end, then listed words, then classes."""

    def __init__(self, listed: list[str]):
        super().__init__({word.encode(): place for place, word in enumerate([END, *listed])})
        self.first_class = SYMBOLS - CLASSES

    def __missing__(self, word: bytes) -> int:
        symbol = self.first_class + zlib.crc32(word[-2:]) % CLASSES
        if len(self) < _HELD_WORDS:
            self[word] = symbol
        return symbol


def _streams(texts: list[bytes], symbols: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, the one and two before each, and text lengths."""
    lists = [[*map(symbols.__getitem__, text.lower().split()), 0] for text in texts]
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    now = np.fromiter((s for one in lists for s in one), np.uint8, int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    before = np.roll(now, 1)
    before[starts] = 0
    earlier = np.roll(before, 1)
    earlier[starts] = 0
    return now, before, earlier, lengths


def _added(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of rows by place."""
    order = np.argsort(places, kind="stable")
    sorted_places = places[order]
    first = np.flatnonzero(np.concatenate(([True], sorted_places[1:] != sorted_places[:-1])))
    total = np.zeros((SYMBOLS, rows.shape[1]), np.float32)
    total[sorted_places[first]] = np.add.reduceat(rows[order], first)
    return total


class Model:
    """Parameters: context vectors, their weights by place, target vectors, biases."""

    def __init__(self, share: np.ndarray):
        draw = np.random.default_rng(3)
        self.noise_log = np.log(share * _NOISE).astype(np.float32)
        self.share = share
        self.parts = [
            draw.normal(0, 0.1, (SYMBOLS, WIDTH)).astype(np.float32),
            np.ones((2, WIDTH), np.float32),
            draw.normal(0, 0.1, (SYMBOLS, WIDTH)).astype(np.float32),
            np.log(share).astype(np.float32)[:, None],
        ]
        self.seen = [np.full_like(part, 1e-3) for part in self.parts]

    def vector(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts])

    def load(self, vector: np.ndarray) -> Model:
        ends = np.cumsum([part.size for part in self.parts])[:-1]
        self.parts = [v.reshape(p.shape).astype(np.float32) for v, p in zip(np.split(vector, ends), self.parts, strict=True)]
        return self

    def learn(self, now: np.ndarray, before: np.ndarray, earlier: np.ndarray, draw: np.random.Generator, rate: float) -> None:
        """One step of noise-contrastive estimation with noise shared by the batch."""
        context, weights, target, bias = self.parts
        a, b, true = context[before], context[earlier], target[now]
        guess = a * weights[0] + b * weights[1]
        noise = draw.choice(SYMBOLS, _NOISE, p=self.share)
        fit = (guess * true).sum(1) + bias[now, 0] - self.noise_log[now]
        misfit = guess @ target[noise].T + bias[noise, 0] - self.noise_log[noise]
        up = (1 / (1 + np.exp(np.clip(fit, -30, 30))))[:, None]
        down = -1 / (1 + np.exp(-np.clip(misfit, -30, 30)))
        to_guess = up * true + down @ target[noise]
        to_target = _added(now, np.hstack([up * guess, up]))
        np.add.at(to_target, noise, np.hstack([down.T @ guess, down.sum(0)[:, None]]))
        slopes = [
            _added(before, to_guess * weights[0]) + _added(earlier, to_guess * weights[1]),
            np.stack([(to_guess * a).sum(0), (to_guess * b).sum(0)]),
            to_target[:, :-1],
            to_target[:, -1:],
        ]
        for part, seen, slope in zip(self.parts, self.seen, slopes, strict=True):
            slope /= len(now)
            seen += slope * slope
            part += rate * slope / np.sqrt(seen)

    def log_table(self) -> np.ndarray:
        """log10 probability of every symbol after every two symbols."""
        context, weights, target, bias = self.parts
        table = np.empty((SYMBOLS, SYMBOLS, SYMBOLS), np.float32)
        for earlier in range(SYMBOLS):
            logits = (context * weights[0] + context[earlier] * weights[1]) @ target.T + bias[:, 0]
            logits -= logits.max(1, keepdims=True)
            table[earlier] = (logits - np.log(np.exp(logits).sum(1, keepdims=True))) / np.log(10)
        return table


def _trained(listed: list[str], share: np.ndarray, rate: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, model, draw, tokens = Symbols(listed), Model(share), np.random.default_rng(11), 0
        for batch in batches:
            if batch.num_rows:
                now, before, earlier, _ = _streams(batch.column(0).to_pylist(), symbols)
                tokens += len(now)
                for at in range(0, len(now), _BATCH):
                    part = slice(at, at + _BATCH)
                    model.learn(now[part], before[part], earlier[part], draw, rate)
        values = model.vector() * tokens
        chunks = [values[at : at + _CHUNK].astype(float).tolist() for at in range(0, len(values), _CHUNK)]
        if tokens:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(chunks)), pa.int32()), pa.array([tokens] * len(chunks), pa.int64()), pa.array(chunks, pa.list_(pa.float64()))],
                ["chunk", "tokens", "values"],
            )

    return task


def _averaged(group: pa.Table) -> pa.Table:
    total = np.sum([np.array(values) for values in group["values"].to_pylist()], axis=0)
    mean = total / sum(group["tokens"].to_pylist())
    return pa.table({"chunk": group["chunk"][:1], "values": pa.array([mean.tolist()], pa.list_(pa.float64()))})


_SCORED = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<string>"
)


def _scored(listed: list[str], share: np.ndarray, parameters: np.ndarray, frequent, masses: np.ndarray):
    """A function scoring texts, all but the counts of rare words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, counts = Symbols(listed), frequent.value
        table = Model(share).load(parameters).log_table()
        inside = np.zeros(SYMBOLS)
        inside[-CLASSES:] = np.log10(masses)
        end = counts[b""]
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(2).to_pylist()
            now, before, earlier, lengths = _streams(texts, symbols)
            each = table[earlier, before, now] - inside[now]
            starts = np.cumsum(lengths) - lengths
            model = np.add.reduceat(each.astype(float), starts)
            known, base, rare = [], [], []
            for place, text in enumerate(texts):
                words = text.lower().split()
                found = [*map(counts.get, words)]
                unlisted = [word.decode() for word, value in zip(words, found, strict=True) if value is None]
                values = np.array([value for value in found if value is not None] + [end])
                logs = values[:, 0] if len(values) else np.zeros(1)
                known.append(len(words) + 1 - len(unlisted))
                base.append(float(logs.sum()))
                model[place] += float(values[:, 1].sum())
                rare.append(unlisted)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths), pa.array(known, pa.int64()), pa.array(base), pa.array(model), pa.array(rare, pa.list_(pa.string()))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"],
            )

    return task


def score_texts(documents: DataFrame, text: str = "text", key: str = "doc_id", rate: float = 0.2) -> DataFrame:
    """Train on four fifths of the documents and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens met in training), ``train_tokens``, ``base_score`` (log10 probability under
    smoothed word counts) and ``score`` (under the model). Words are lower-cased (A-Z).
    Null texts are empty and have only their end. Repeated rows count and are scored
    each. Without training texts all words are the one unknown word, so both scores are 0.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(key).cast("long").alias("doc_id"), held_out(F.col(key)).alias("held_out"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    )
    training = texts.filter(~F.col("held_out")).select("text")
    counts = written(training.mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    if not totals[0]:
        none, sure = F.lit(0).cast("long"), F.lit(0.0)
        return texts.select(
            "doc_id", "held_out",
            (word_count(F.col("text").cast("string")) + 1).alias("n_tokens"),
            none.alias("n_known"), none.alias("train_tokens"), sure.alias("base_score"), sure.alias("score"),
        )

    # The most frequent words, down to the count at which they would become too many.
    step = F.floor(F.log2("n") * 16).cast("int")
    least, many = 1 << 62, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        many += row["count"]
        if many > _FREQUENT:
            break
        least = row.step
    top = sorted(counts.filter(step >= least).collect(), key=lambda row: (-row.n, row.word))
    listed = [row.word for row in top if row.word != END][: SYMBOLS - CLASSES - 1]
    ending = F.substring(F.col("word").cast("binary"), -2, 2)
    others = counts.filter(~F.col("word").isin([END, *listed]))
    by_class = others.groupBy((F.crc32(ending) % CLASSES).alias("class")).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect()
    masses = np.full(CLASSES, 0.5)  # room for words not met in training
    for row in by_class:
        masses[row["class"]] += row["mass"]
    named = {row.word: row.n for row in top[: 2 * SYMBOLS]}
    weight = np.full(SYMBOLS, 1e-6)
    weight[: len(listed) + 1] = [named.get(word) or counts.filter(F.col("word") == word).first().n for word in [END, *listed]]
    weight[-CLASSES:] = masses
    share = weight / weight.sum()

    chunks = training.mapInArrow(_trained(listed, share, rate), "chunk int, tokens long, values array<double>")
    mean = chunks.groupBy("chunk").applyInArrow(_averaged, "chunk int, values array<double>").collect()
    parameters = np.concatenate([row["values"] for row in sorted(mean, key=lambda row: row.chunk)])

    # Per word: its part of the base score, and its part within its class.
    own = {END, *listed}
    logs = {row.word.encode(): (np.log10(row.n + 0.5), 0.0 if row.word in own else np.log10(row.n + 0.5)) for row in top}
    logs.setdefault(b"", (np.log10(weight[0] + 0.5), 0.0))
    frequent = spark.sparkContext.broadcast(logs)
    scored = written(
        texts.mapInArrow(_scored(listed, share, parameters, frequent, masses), _SCORED).withColumn("row", F.monotonically_increasing_id()),
        "scored-texts",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"), F.count("n").alias("more"))
    )
    each = float(np.log10(totals[0] + 0.5 * (totals[1] + 1)))
    rest = F.coalesce("rest", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(totals[0]).cast("long").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + rest).alias("score"),
    )
