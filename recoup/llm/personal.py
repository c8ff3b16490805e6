"""Personal data in texts, found by weakly supervised labelers.

Four kinds (email, ip, card, phone) follow exact formats and are always kept.
Looser candidates (written-out addresses, national phone numbers, people with
their titles) are judged by labelers that vote for, against, or abstain: format
checks, a gazetteer, and words and characters around the candidate. An
expectation-maximisation over all vote patterns of the corpus estimates how far
each labeler can be trusted, and a logistic classifier trained on its labels
decides which candidates become spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("written_email", "national_phone", "person")
KINDS = BASE_KINDS + EXTRA_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Titles that announce a person, and given names common in the corpus languages.
TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
GIVEN_NAMES = frozenset(
    "Anna Carlos Carmen Claire David Elena Emma Hans James Jean John José Juan Julia Karl Laura Lucas Luis Maria "
    "Marie Mary Michael Paul Peter Pierre Robert Sarah Sophie Thomas William".split()
)
MAIL_ENDINGS = frozenset("com org net edu gov de fr es io info".split())

_LOOSE = {
    "written_email": re.compile(
        r"[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]+(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[A-Za-z0-9-]+)+"
    ),
    "national_phone": re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9])"),
    "person": re.compile(r"(?:%s) [^\W\d_]+(?: [^\W\d_]+)?" % "|".join(map(re.escape, TITLES))),
}
_CUES_FOR = re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|call|phone|tel|mobile|fax|name|dear|signed)\b")
_CUES_AGAINST = re.compile(r"(?i)\b(?:version|invoice|isbn|order|part|serial|chapter|section|page|ref)\b")
_NEAR = 40


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of exact format; matches that fail their check are dropped."""
    found = [Span(start, 0, end) for start, end in _emails(text)]
    found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _votes(text: str, span: Span) -> tuple[int, ...]:
    """One vote per labeler: 1 for, -1 against, 0 abstains."""
    kind, value = KINDS[span.kind], text[span.start : span.end]
    before, after = text[max(0, span.start - _NEAR) : span.start], text[span.end : span.end + 1]
    words = re.findall(r"[^\W\d_]+", value)
    if kind == "person":
        formed = all(word[0].isupper() and word[1:].islower() for word in words[1:] if word)
        listed = any(word in GIVEN_NAMES for word in words)
    elif kind in ("email", "written_email"):
        formed = bool(words) and 2 <= len(words[-1]) <= 6
        listed = bool(words) and words[-1].lower() in MAIL_ENDINGS
    else:
        formed = len(set(re.findall(r"[0-9]", value))) > 2
        listed = False
    return (
        1 if formed else -1,
        1 if listed else 0,
        1 if _CUES_FOR.search(before) else 0,
        -1 if _CUES_AGAINST.search(before) else 0,
        -1 if (before[-1:].isalnum() or after.isalnum()) else 1,
    )


def candidates(text: str, base: list[Span]) -> list[tuple[Span, tuple[int, ...]]]:
    """Loose candidates outside the exact spans, with their votes."""
    found = []
    if "at" in text and ("(" in text or "[" in text):
        found += [Span(m.start(), 4, m.end()) for m in _LOOSE["written_email"].finditer(text)]
    found += [Span(m.start(), 5, m.end()) for m in _LOOSE["national_phone"].finditer(text)]
    if any(title + " " in text for title in TITLES):
        found += [Span(m.start(), 6, m.end()) for m in _LOOSE["person"].finditer(text)]
    free = [s for s in found if not any(b.start < s.end and s.start < b.end for b in base)]
    return [(span, _votes(text, span)) for span in free]


def _pattern(kind: int, votes: tuple[int, ...]) -> str:
    return f"{kind}:" + "".join("-0+"[v + 1] for v in votes)


def learn_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-
    maximisation over the labelers' reliabilities. Each labeler starts out, and is
    held by a small prior, at 80 % right."""
    sure, share = np.full(votes.shape[1], 0.8), 0.5
    cast = votes != 0
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + (votes * np.log(sure / (1 - sure))).sum(1)
        true = 1 / (1 + np.exp(-odds))
        right = np.where(votes > 0, true[:, None], 1 - true[:, None]) * cast * counts[:, None]
        sure = np.clip((right.sum(0) + 8) / ((cast * counts[:, None]).sum(0) + 10), 0.5, 0.99)
        share = np.clip((true @ counts + 5) / (counts.sum() + 10), 0.01, 0.99)
    return true


def train_classifier(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic classifier on soft labels, by damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (counts * (labels - guess)) - weights
        bend = (features * (counts * guess * (1 - guess))[:, None]).T @ features + np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _features(kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return np.hstack([np.eye(len(KINDS))[kinds], votes > 0, votes < 0]).astype(float)


def train_span_classifier(documents: DataFrame, text: str = "text", threshold: float = 0.9) -> frozenset[str]:
    """Learn from all texts which vote patterns mark personal data.

    Spark counts the patterns; there are at most 7 kinds times 3**5 of them, however
    large the corpus. Exact spans take part as examples."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value:
                    base = base_spans(value)
                    seen.update(_pattern(span.kind, _votes(value, span)) for span in base)
                    seen.update(_pattern(span.kind, votes) for span, votes in candidates(value, base))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["pattern", "n"]
        )

    rows = (
        documents.select(F.col(text).alias("text"))
        .mapInArrow(task, "pattern string, n long")
        .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    )
    if not rows:
        return frozenset()
    kinds = np.array([int(row.pattern.split(":")[0]) for row in rows])
    votes = np.array([["-0+".index(v) - 1 for v in row.pattern.split(":")[1]] for row in rows])
    counts = np.array([row.n for row in rows], float)
    features = _features(kinds, votes)
    weights = train_classifier(features, learn_labels(votes, counts), counts)
    return frozenset(
        row.pattern for row, p in zip(rows, 1 / (1 + np.exp(-features @ weights)), strict=True) if p >= threshold
    )


def _all_spans(text: str, accepted: frozenset[str]) -> tuple[list[Span], list[Span]]:
    base = base_spans(text)
    more = [span for span, votes in candidates(text, base) if _pattern(span.kind, votes) in accepted]
    return base, sorted(base + more)


def _redact(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"[{KINDS[span.kind].upper()}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def personal_data(documents: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``doc`` (the row as it came; with ``redact``, spans in its text are
    replaced by their kind in brackets), ``base`` and ``spans``: arrays of kind,
    start and end in characters, by start. Null texts have no spans and stay null.
    Repeated rows are each treated for themselves; an empty table gives no rows.
    """
    accepted = train_span_classifier(documents, text)
    one = DataType.fromDDL("array<struct<kind:string,start:int,end:int>>")
    rows = documents.select(F.struct("*").alias("doc"))
    schema = StructType(rows.schema.fields.copy()).add("text", "string").add("base", one).add("spans", one)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, base, spans = batch.column(0).field(text).to_pylist(), [], []
            for place, value in enumerate(texts):
                exact, found = _all_spans(value or "", accepted)
                base.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in exact])
                spans.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in found])
                texts[place] = (_redact(value, found) if found else value) if redact else None
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(base, span_type), pa.array(spans, span_type)],
                ["doc", "text", "base", "spans"],
            )

    found = rows.mapInArrow(task, schema)
    doc = F.col("doc").withField(text, F.col("text")) if redact else F.col("doc")
    return found.select(doc.alias("doc"), "base", "spans")
