"""Language of texts by a string kernel over letter n-grams.

Two texts are alike when they have the same n-grams of one to four letters (blended
spectrum); how often doesn't matter. A text is compared with a fixed set of landmark
texts only (Nyström), and one ridge regression per language turns these similarities
into scores. Both are products of matrices over many texts at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoup.llm.store import written

GRAM = 4  # letters in the longest n-gram; a gap between words counts as one
LANDMARKS = 128
FIT_TEXTS = 4096  # labelled texts to learn from, dealt evenly to the languages
RIDGE = 1e-3
UNKNOWN = "und"
_SLOTS = 18  # bits of the hash that stands for an n-gram
_TOGETHER = 256  # texts scored in one product


@cache
def _letters() -> np.ndarray:
    """The lower-case form of each letter by code point, 0 for anything else."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def grams(text: str) -> np.ndarray | None:
    """Which n-grams a text has, one flag for each hash value; None without letters."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    if not letters.any():
        return None
    letters = np.concatenate(([0], letters, [0])).astype(np.uint64)
    letters = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
    there = np.zeros(1 << _SLOTS, bool)
    held = np.zeros(len(letters), np.uint64)
    for size in range(GRAM):
        held = (held[: len(letters) - size] + letters[size:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        there[held >> np.uint64(64 - _SLOTS)] = True
        held = (held ^ (held >> np.uint64(29)))[:-1]
    return there


@dataclass
class Model:
    """Landmarks as packed flags, and the weight of each landmark for each language."""

    landmarks: np.ndarray
    languages: list[str]
    weights: np.ndarray

    def __post_init__(self):
        there = np.unpackbits(self.landmarks, axis=1).astype(bool)
        self.columns = np.flatnonzero(there.any(axis=0))
        sizes = np.maximum(there.sum(axis=1), 1)
        self.there = np.ascontiguousarray(there[:, self.columns].T, np.float32) / np.sqrt(sizes, dtype=np.float32)
        self.by_gram = self.there @ self.weights.astype(np.float32)

    def __getstate__(self):
        return self.landmarks, self.languages, self.weights

    def __setstate__(self, state):
        self.landmarks, self.languages, self.weights = state
        self.__post_init__()

    def _shared(self, texts: list[np.ndarray], with_what: np.ndarray) -> np.ndarray:
        sizes = np.array([np.count_nonzero(there) for there in texts])
        return np.stack([there[self.columns] for there in texts]).astype(np.float32) @ with_what / np.sqrt(sizes)[:, None]

    def kernel(self, texts: list[np.ndarray]) -> np.ndarray:
        """Similarity of each text to each landmark: shared n-grams, by the roots of both counts."""
        return self._shared(texts, self.there)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Similarities times weights. The product of landmarks and weights is taken beforehand."""
        return self._shared(texts, self.by_gram)


def fitted(landmarks: np.ndarray, kernel: np.ndarray, labels: list[str]) -> Model:
    """Ridge regressions, one language against the rest, on similarities to landmarks."""
    languages = sorted(set(labels))
    among = Model(landmarks, languages, np.zeros((len(landmarks), len(languages)))).kernel(list(np.unpackbits(landmarks, axis=1).astype(bool))).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    wanted = np.array(labels)[:, None] == np.array(languages)
    rows = 1 / wanted.sum(axis=0)[wanted.argmax(axis=1)]  # each language weighs the same
    inner = (features * rows[:, None]).T @ features
    weights = whiten @ np.linalg.solve(inner + RIDGE * np.eye(len(inner)), (features * rows[:, None]).T @ wanted)
    return Model(landmarks, languages, weights)


def _flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language and packed n-gram flags of each text that has letters."""
    for batch in batches:
        found = [(lang, grams(text)) for lang, text in zip(*(column.to_pylist() for column in batch.columns))]
        found = [(lang, np.packbits(there).tobytes()) for lang, there in found if there is not None]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in ((0, pa.string()), (1, pa.binary()))], ["lang", "flags"])


def _similarities(landmarks: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(landmarks, [], np.zeros((len(landmarks), 0)))
        for batch in batches:
            flags = batch.column(1).to_pylist()
            for first in range(0, len(flags), _TOGETHER):
                there = [np.unpackbits(np.frombuffer(value, np.uint8)).astype(bool) for value in flags[first : first + _TOGETHER]]
                rows = pa.array(model.kernel(there).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(there)), rows], ["lang", "near"])

    return task


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model | None:
    """A model from labelled texts; None if there are none with letters.

    It learns from about FIT_TEXTS texts at most, the same number of each language where
    there are enough, chosen at random but alike in every run. The driver receives their
    similarities to LANDMARKS of them, not the texts."""
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), (F.pmod(F.xxhash64(text), F.lit(1 << 30)) / (1 << 30)).alias("draw")
    )
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(value) for name, count in counts.items() for value in (name, FIT_TEXTS / len(counts) / count)])
    chosen = rows.filter(F.col("draw") < shares[F.col("lang")]).dropDuplicates(["lang", "text"])
    flags = written(chosen.select("lang", "text").mapInArrow(_flags, "lang string, flags binary"), "language-samples")
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("flags")))
    first = flags.withColumn("at", order).orderBy("at", "lang").limit(max(LANDMARKS, len(counts))).collect()
    if not first:
        return None
    landmarks = np.stack([np.frombuffer(row["flags"], np.uint8) for row in first])
    near = flags.mapInArrow(_similarities(landmarks), "lang string, near array<double>").collect()
    near.sort()
    return fitted(landmarks, np.array([row["near"] for row in near]), [row["lang"] for row in near])


def _predicted(model: Model | None):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names: list = [UNKNOWN] * len(texts)
            scores = np.zeros(len(texts))
            for first in range(0, len(texts) if model else 0, _TOGETHER):
                flags = [grams(text or "") for text in texts[first : first + _TOGETHER]]
                lettered = [place for place, there in enumerate(flags) if there is not None]
                if lettered:
                    found = model.scores([flags[place] for place in lettered])
                    for place, best, score in zip(lettered, found.argmax(axis=1), found.max(axis=1)):
                        names[first + place], scores[first + place] = model.languages[best], min(max(score, 0.0), 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["doc", "lang_pred", "score"])

    return task


def identify_languages(documents: DataFrame, model: Model | None, text: str = "text", columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """The language of each row's text: ``doc`` (the row's ``columns``), ``lang_pred`` and its
    ``score`` from 0 to 1. Whole texts are read. Null texts and those without a letter are
    'und' with score 0, as are all without a model. An empty table gives no rows."""
    rows = documents.select(F.struct(*columns).alias("doc"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_predicted(model), schema)


def is_held_out(key: str = "doc_id") -> Column:
    """A fifth of the rows, by their id, that nothing is learned from; rows without id too."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))
