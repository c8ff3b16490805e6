"""Long passages that repeat across documents, removed where they come again.

Every window of 50 words has one anchor: its phrase of eight words with the lowest
fingerprint. Equal windows have equal anchors, so only anchors that recur in
several documents matter. They are confirmed as phrases, dealt to shards of
documents by where they occur, and compiled per shard into an Aho-Corasick
automaton that every document of the shard streams through. Windows around the
occurrences are compared by fingerprint to tell which came first. Where a phrase is
frequent, shards tell each window once, however many of their documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.llm.words import window_hashes, word_hashes

WINDOW = 50
PHRASE = 8
_SHARD_BYTES = 16 << 20
_HOT_PHRASE = 20_000  # documents; of more frequent phrases, a shard tells each window once


def _sliding(values: np.ndarray, width: int, best: np.ufunc, least: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` values in a row."""
    count = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, least, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:count], ahead[width - 1 : width - 1 + count])


def _anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all phrases, and the anchor of each window."""
    phrases = window_hashes(hashes, PHRASE, seed=2)
    return phrases, _sliding(phrases, WINDOW - PHRASE + 1, np.minimum, np.iinfo(np.uint64).max)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each document, with their words."""
    for batch in batches:
        anchors, texts, docs, shards = [], [], [], []
        for doc, text, shard in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            words = text.split()
            if len(words) < WINDOW:
                continue
            phrases, chosen = _anchors(word_hashes(words))
            found = np.unique(chosen)
            order = np.argsort(phrases, kind="stable")
            places = order[np.searchsorted(phrases, found, sorter=order)]
            anchors.append(found)
            texts += [b" ".join(words[at : at + PHRASE]) for at in places.tolist()]
            docs.append(np.full(len(found), doc))
            shards.append(np.full(len(found), shard, np.int32))
        if anchors:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(anchors).view(np.int64)),
                    pa.array(texts, pa.binary()),
                    pa.array(np.concatenate(docs)),
                    pa.array(np.concatenate(shards)),
                ],
                ["anchor", "phrase", "doc_id", "shard"],
            )


_RUNS = pa.schema(
    [
        ("bucket", pa.int32()), ("shard", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
        ("anchor", pa.int64()), ("first", pa.int32()), ("windows", pa.list_(pa.int64())),
    ]
)
_RUNS_DDL = "bucket int, shard int, doc_id long, text_key long, anchor long, first int, windows array<long>"
_WHOLE_SHARD = -1  # as ``first``: told for all documents of the shard, of which doc_id is the smallest


def _once_each(anchors: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places of the smallest document of each window."""
    order = np.lexsort((docs, anchors, windows))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(windows[order]) != 0) | (np.diff(anchors[order]) != 0)
    return order[new]


def _locate(shards: int):
    """A function that finds all recurring phrases in the documents of a shard and
    returns the windows around them, in runs that share an anchor."""

    def task(documents: pa.Table, phrases: pa.Table) -> pa.Table:
        import ahocorasick

        if not documents.num_rows or not phrases.num_rows:
            return _RUNS.empty_table()
        automaton = ahocorasick.Automaton()
        for anchor, phrase in zip(phrases["anchor"].to_pylist(), phrases["phrase"].to_pylist(), strict=True):
            automaton.add_word(f" {phrase.decode()} ", anchor)
        automaton.make_automaton()
        shard = phrases["shard"][0].as_py()
        frequent = np.unique(phrases["anchor"].to_numpy()[phrases["n"].to_numpy() > _HOT_PHRASE])
        columns: list[list] = [[] for _ in range(5)]  # document, text key, anchor, first window, number of windows
        listed: list[np.ndarray] = []
        common: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for doc, key, text in zip(
            documents["doc_id"].to_pylist(), documents["text_key"].to_pylist(), documents["text"].to_pylist(), strict=True
        ):
            words = text.split() if doc is not None else []
            if len(words) < WINDOW:
                continue
            line = f" {b' '.join(words).decode()} "
            found = list(automaton.iter(line))
            if not found:
                continue
            # Only windows between the first and the last occurrence can hold one.
            first, last = (line.count(" ", 0, end) - PHRASE for end in (found[0][0], found[-1][0]))
            offset = max(0, first - WINDOW + PHRASE)
            hashes = word_hashes(words[offset : last + WINDOW])
            chosen = _anchors(hashes)[1].view(np.int64)
            there = {anchor for _, anchor in found}
            recurs = np.isin(chosen, np.fromiter(there, np.int64, len(there)))
            if not recurs.any():
                continue
            windows = window_hashes(hashes, WINDOW).view(np.int64)
            if len(frequent):
                often = recurs & np.isin(chosen, frequent)
                common.append((chosen[often], windows[often], np.full(np.count_nonzero(often), doc)))
                recurs &= ~often
            begins = np.ones(len(chosen), bool)
            begins[1:] = (chosen[1:] != chosen[:-1]) | (recurs[1:] != recurs[:-1])
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(chosen))
            keep = recurs[starts]
            starts, ends = starts[keep], ends[keep]
            for column, values in zip(
                columns, (np.full(len(starts), doc), np.full(len(starts), key), chosen[starts], starts + offset, ends - starts), strict=True
            ):
                column.append(values)
            listed.append(windows[recurs])
        dealt = list(columns[2])
        if common:
            anchors, windows, docs = map(np.concatenate, zip(*common, strict=True))
            once = _once_each(anchors, windows, docs)
            several = np.zeros(len(once), np.int64)
            same = np.full(len(once), _WHOLE_SHARD)
            for column, values in zip(columns, (docs[once], several, anchors[once], same, several + 1), strict=True):
                column.append(values)
            listed.append(windows[once])
            dealt.append(windows[once])
        if not listed:
            return _RUNS.empty_table()
        docs, keys, anchors, firsts, lengths = map(np.concatenate, columns)
        buckets = np.concatenate(dealt).view(np.uint64) % np.uint64(shards)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        return pa.Table.from_arrays(
            [
                pa.array(buckets.astype(np.int32)), pa.array(np.full(len(docs), shard, np.int32)), pa.array(docs), pa.array(keys),
                pa.array(anchors), pa.array(firsts.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(listed))),
            ],
            schema=_RUNS,
        )

    return task


# A part has the words from start to stop. Of windows told once for a whole shard, it has
# the fingerprint and anchor instead, and the smallest document of all as doc_id.
_PARTS = pa.schema(
    [
        ("shard", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()),
        ("window", pa.int64()), ("anchor", pa.int64()),
    ]
)
_PARTS_DDL = "shard int, doc_id long, text_key long, start int, stop int, window long, anchor long"


def _repeated(runs: pa.Table) -> pa.Table:
    """Parts of documents made of windows that start in a document with a smaller id."""
    runs = runs.combine_chunks()
    lists = runs["windows"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(lengths)), lengths)
    windows = lists.flatten().to_numpy()
    docs = runs["doc_id"].to_numpy()[row]
    anchors = runs["anchor"].to_numpy()[row]
    begins = runs["first"].to_numpy()[row]
    order = np.lexsort((docs, anchors, windows))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(windows[order]) != 0) | (np.diff(anchors[order]) != 0)
    firsts = np.empty(len(order), np.int64)
    firsts[order] = docs[order][new][np.cumsum(new) - 1]
    shared = begins == _WHOLE_SHARD
    again = (docs > firsts) & ~shared
    # Neighbouring windows of a run join into one part.
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + begins
    own, at = row[again], at[again]
    starts = np.ones(len(own), bool)
    starts[1:] = (np.diff(own) != 0) | (np.diff(at) != 1)
    begin = np.flatnonzero(starts)
    end = np.append(begin[1:], len(own)) - 1 if len(own) else begin
    taken = runs.select(["shard", "doc_id", "text_key"]).take(pa.array(own[begin]))
    none = pa.nulls(len(begin), pa.int64())
    parts = pa.Table.from_arrays(
        [*taken.columns, pa.array(at[begin].astype(np.int32)), pa.array((at[end] + WINDOW).astype(np.int32)), none, none], schema=_PARTS
    )
    here = runs["shard"].to_numpy()[row[shared]]
    none = pa.nulls(len(here), pa.int32())
    told = [pa.array(here), pa.array(firsts[shared]), pa.nulls(len(here), pa.int64()), none, none, pa.array(windows[shared]), pa.array(anchors[shared])]
    return pa.concat_tables([parts, pa.Table.from_arrays(told, schema=_PARTS)])


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
_KEPT_DDL = "doc_id long, n_words long, n_removed long, kept string"


def _shared_cuts(words: list[bytes], doc: int, known: np.ndarray, anchors: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int]]:
    """The words of a document covered by ``known`` (sorted) windows of earlier documents."""
    hashes = word_hashes(words)
    windows = window_hashes(hashes, WINDOW).view(np.int64)
    place = np.minimum(np.searchsorted(known, windows), len(known) - 1)
    again = (known[place] == windows) & (firsts[place] < doc)
    if not again.any():
        return []
    at = np.flatnonzero(again & (anchors[place] == _anchors(hashes)[1].view(np.int64)))
    ends = np.flatnonzero(np.diff(at, append=np.iinfo(np.int64).max) > 1)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    return list(zip(at[starts].tolist(), (at[ends] + WINDOW).tolist(), strict=True))


def _cut(documents: pa.Table, parts: pa.Table) -> pa.Table:
    """The documents of a shard without their repeated parts."""
    cuts: dict[tuple, list[tuple[int, int]]] = {}
    shared = parts.filter(pc.is_valid(parts["window"])).sort_by("window")
    own = parts.filter(pc.is_null(parts["window"]))
    for doc, key, start, stop in zip(*(own[name].to_pylist() for name in ("doc_id", "text_key", "start", "stop")), strict=True):
        cuts.setdefault((doc, key), []).append((start, stop))
    known, anchors, firsts = (shared[name].to_numpy() for name in ("window", "anchor", "doc_id"))
    rows: tuple[list, ...] = ([], [], [], [])
    for doc, key, text in zip(
        documents["doc_id"].to_pylist(), documents["text_key"].to_pylist(), documents["text"].to_pylist(), strict=True
    ):
        words = text.split()
        kept, done = [], 0
        found = cuts.get((doc, key), [])
        if len(known) and doc is not None and len(words) >= WINDOW:
            found = found + _shared_cuts(words, doc, known, anchors, firsts)
        for start, stop in sorted(found):
            kept += words[done:start]
            done = max(done, stop)
        kept += words[done:]
        for column, value in zip(rows, (doc, len(words), len(words) - len(kept), b" ".join(kept).decode()), strict=True):
            column.append(value)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(rows, _KEPT, strict=True)], schema=_KEPT)


def without_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove every word inside a 50-word passage that also starts in a document with
    a smaller id. What repeats is judged on the texts as they came.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by one space. Null texts have no words. Documents without an id are
    neither cut nor compared; rows that share an id don't count as smaller than each
    other. An empty table gives no rows.
    """
    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // _SHARD_BYTES + 1
    text_key = F.xxhash64("text")
    dealt = texts.withColumn("text_key", text_key).withColumn("shard", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(shards)).cast("int"))

    phrases = (
        dealt.filter("doc_id is not null").select("doc_id", "text", "shard")
        .mapInArrow(_phrases, "anchor long, phrase binary, doc_id long, shard int")
        .groupBy("anchor", "phrase")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"), F.collect_set("shard").alias("shards"))
        .filter("low < high")
        .select("anchor", "phrase", "n", F.explode("shards").alias("shard"))
    )
    by_shard = dealt.groupBy("shard")
    runs = by_shard.cogroup(phrases.groupBy("shard")).applyInArrow(_locate(shards), _RUNS_DDL)
    parts = runs.groupBy("bucket").applyInArrow(_repeated, _PARTS_DDL)
    return by_shard.cogroup(parts.groupBy("shard")).applyInArrow(_cut, _KEPT_DDL)
