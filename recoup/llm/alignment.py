"""How two tokenizers cut the same texts, and which of their tokens go together.

Where tokens of both tokenizers end at the same byte, the text is cut into groups.
Every token of one side is linked with every token of the other side of its group.
How many documents hold a pair of ids linked tells which ids stand for each other.

Tasks work on Arrow columns: ids are flattened with the index of their document, byte
lengths are summed up over all texts of a slice, and marks on the bytes where one side's
tokens end find the common ends. Pairs are counted per batch and the partial counts merged by Spark.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.llm.store import written

_SLICE_CHARS = 1_000_000  # texts aligned at a time
_CACHED_PIECES = 600_000
_TOGETHER = 500
_FREQUENT = 250_000  # the most id pairs that every task holds
_ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<struct<a: int, b: int, n: long>>"
)


def byte_level_tokens(tokenizer) -> list[bytes]:
    """Bytes of each entry of a byte-level vocabulary, which writes every byte as one
    character: visible ones as themselves, the others as the characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(byte): byte for byte in visible}
    byte_of |= {chr(256 + at): byte for at, byte in enumerate(sorted(set(range(256)) - set(visible)))}
    tokens = [b""] * tokenizer.get_vocab_size()
    for entry, place in tokenizer.get_vocab().items():
        tokens[place] = bytes(byte_of[letter] for letter in entry)
    return tokens


def piece_tokens(model) -> list[bytes]:
    """Bytes of each piece of a sentencepiece model; U+2581 stands for a space."""
    return [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(place) else piece.replace("▁", " ").encode()
        for place, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]


class _Places(dict):
    """Numbers pieces in the order they are met."""

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self)
        return place


class _Side:
    """Ids of pieces of text on one side, in the order the pieces were met."""

    def __init__(self):
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, pieces: int, found: list[tuple[list[int], np.ndarray, list[int]]]) -> None:
        """Adds so many pieces. Each entry of ``found`` has places of some, up to which id each goes, and their ids."""
        starts, lengths, held = np.zeros(pieces, np.int64), np.zeros(pieces, np.int64), len(self.ids)
        for places, ends, ids in found:
            before = np.concatenate(([0], ends[:-1]))
            starts[places], lengths[places] = held + before, ends - before
            held += len(ids)
        self.starts, self.lengths = np.concatenate((self.starts, starts)), np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, *[np.array(ids, np.int32) for _, _, ids in found]))

    def of(self, places: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Ids of texts whose pieces stand in a row in ``places``, each text's up to its end."""
        starts, lengths = self.starts[places], self.lengths[places]
        last = np.concatenate(([0], np.cumsum(lengths)))
        flat = self.ids[np.repeat(starts - last[:-1], lengths) + np.arange(last[-1])]
        return pa.ListArray.from_arrays(pa.array(last[np.concatenate(([0], ends))].astype(np.int32)), pa.array(flat))


class Aligner:
    """Aligns texts as cut by a byte-level BPE file (side a) and a sentencepiece model (side b).

    Neither joins a visible character with a single space after it, so texts are cut
    there and each distinct piece is encoded once.
    """

    _cut = re.compile(r"(?<=\S) (?=\S)")
    _odd = re.compile(r"^\s|\s\s|\s$")

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(byte_level)
        self.tokenizer.encode_special_tokens = True
        self.model = SentencePieceProcessor(model_file=pieces)
        self.tokens = byte_level_tokens(self.tokenizer), piece_tokens(self.model)
        self.lengths = [pa.array([len(token) for token in side], pa.int64()) for side in self.tokens]
        # How an id is written: inside its side of a group, and at that side's end.
        told = [f"{place}{end}" for side, last in zip(self.tokens, "|;") for place in range(len(side)) for end in (",", last)]
        self.written = pa.array(told, pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.sides = _Side(), _Side()
        self.exact = np.empty(0, bool)  # whether both sides give back the piece byte for byte

    def _encoded(self, side: int, texts: list[str]) -> list[list[int]]:
        if side:
            return self.model.encode(texts, num_threads=1)
        return [found.ids for found in self.tokenizer.encode_batch_fast([f" {text}" for text in texts], add_special_tokens=False)]

    def _learn(self, fresh: list[str]) -> None:
        """Encodes new pieces, many in one text. The byte lengths of the tokens tell where each piece ends."""
        sizes = np.fromiter((len(piece.encode()) + 1 for piece in fresh), np.int64, len(fresh))
        exact = np.ones(len(fresh), bool)
        plain = [place for place, piece in enumerate(fresh) if piece and piece == piece.strip()]
        groups = [plain[first : first + _TOGETHER] for first in range(0, len(plain), _TOGETHER)]
        together = [" ".join([fresh[place] for place in group]) for group in groups]
        alone = sorted(set(range(len(fresh))).difference(plain))
        for side, (tokens, lengths) in enumerate(zip(self.tokens, self.lengths)):
            found, rest, lengths = [], list(alone), lengths.to_numpy()
            for group, text, ids in zip(groups, together, self._encoded(side, together)):
                if b"".join(map(tokens.__getitem__, ids)) == f" {text}".encode():
                    found.append((group, np.searchsorted(np.cumsum(lengths[ids]), np.cumsum(sizes[group]), "right"), ids))
                else:
                    rest += group
            for place, ids in zip(rest, self._encoded(side, [fresh[place] for place in rest])):
                found.append(([place], np.array([len(ids)]), ids))
                exact[place] &= b"".join(map(tokens.__getitem__, ids)) == f" {fresh[place]}".encode()
            self.sides[side].add(len(fresh), found)
        self.exact = np.concatenate((self.exact, exact))

    def ids(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """Ids of both sides as list arrays; empty where a side doesn't give back the text."""
        if len(self.places) > _CACHED_PIECES:
            self._forget()
        cut = [(self._cut.split(text) if self._odd.search(text) else text.split(" ")) if text else [] for text in texts]
        known, counts = len(self.places), np.fromiter(map(len, cut), np.int64, len(cut))
        places = np.fromiter(map(self.places.__getitem__, itertools.chain.from_iterable(cut)), np.int64, int(counts.sum()))
        if len(self.places) > known:
            self._learn(list(itertools.islice(self.places, known, None)))
        document = np.repeat(np.arange(len(cut)), counts)
        whole = np.bincount(document, ~self.exact[places], len(cut)) == 0
        ends = np.cumsum(np.where(whole, counts, 0))
        return tuple(side.of(places[whole[document]], ends) for side in self.sides)

    def align(self, texts: list[str | None]) -> pa.Table:
        """Counts, digest and links of each text, by the columns after ``doc_id``."""
        ids = self.ids(texts)
        a, b = (side.flatten().to_numpy() for side in ids)
        # Both sides give back the same texts, so bytes are counted over all of them.
        last = [np.cumsum(lengths.to_numpy()[side]) for side, lengths in zip((a, b), self.lengths)]
        ends = self._common(*last)
        document = pc.list_parent_indices(ids[0]).to_numpy()[ends[0] - 1]
        sizes = [np.diff(side, prepend=0) for side in ends]
        groups = [np.repeat(np.arange(len(side)), side) for side in sizes]
        n_groups = np.bincount(document, minlength=len(texts))
        n_links = np.bincount(document, sizes[0] * sizes[1], len(texts)).astype(np.int64)
        counts = [np.diff(side.offsets.to_numpy()).astype(np.int64) for side in ids]
        return pa.table({
            "n_a": counts[0], "n_b": counts[1], "n_groups": n_groups, "n_links": n_links,
            "groups_sha256": self._digests(a, b, ends, groups, counts[0] + counts[1]),
            "links": self._links(document, a, b, sizes, groups, len(texts)),
        })

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens each side has up to each byte where tokens of both end."""
        found = []
        for own, other in ((a, b), (b, a)):
            marks = np.zeros(int(other[-1]) + 1 if len(other) else 1, bool)
            marks[other] = True
            found.append(np.flatnonzero(marks[own]) + 1)
        return tuple(found)

    def _digests(self, a: np.ndarray, b: np.ndarray, ends, groups, tokens: np.ndarray) -> list[str]:
        """Digest of each text's groups, written as ``a1,a2|b1;a3|b2``."""
        order = np.empty(len(a) + len(b), np.int64)
        in_a, in_b = np.arange(len(a)), np.arange(len(b))
        before = np.concatenate(([0], ends[1]))
        order[in_a + before[groups[0]]] = 2 * a.astype(np.int64) + (in_a + 1 == ends[0][groups[0]])
        order[in_b + ends[0][groups[1]]] = 2 * (len(self.tokens[0]) + b.astype(np.int64)) + (in_b + 1 == ends[1][groups[1]])
        told = self.written.take(pa.array(order))
        _, starts, letters = told.buffers()
        cuts = np.frombuffer(starts, np.int64)[np.concatenate(([0], np.cumsum(tokens)))].tolist()
        letters = memoryview(letters or b"")
        return [hashlib.sha256(letters[first : end - 1]).hexdigest() if end > first else "" for first, end in zip(cuts, cuts[1:])]

    @staticmethod
    def _links(document: np.ndarray, a: np.ndarray, b: np.ndarray, sizes, groups, texts: int) -> pa.Array:
        """Distinct id pairs of each text with their number of links. Groups of one token
        on both sides are pairs as they are. In others equal ids are counted first, so a
        long stretch without common ends costs its distinct ids, not its pairs of tokens."""
        single = (sizes[0] == 1) & (sizes[1] == 1)
        alone = [side[single[group]] for side, group in zip((a, b), groups)]
        pairs = [pa.table({"document": document[single], "a": alone[0], "b": alone[1], "n": np.ones(single.sum(), np.int64)})]
        if not single.all():
            rest = [
                pa.table({"group": group[~single[group]], name: side[~single[group]]})
                .group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).sort_by("group")
                for name, side, group in zip("ab", (a, b), groups)
            ]
            # Each id of one side meets all of the other side's ids of its group.
            group, other = (side["group"].to_numpy() for side in rest)
            first = np.searchsorted(other, group)
            meets = np.searchsorted(other, group, "right") - first
            one = np.repeat(np.arange(len(group)), meets)
            two = np.arange(len(one)) + np.repeat(first - np.cumsum(meets) + meets, meets)
            n = rest[0]["count_all"].to_numpy()[one] * rest[1]["count_all"].to_numpy()[two]
            pairs.append(pa.table({"document": document[group[one]], "a": rest[0]["a"].to_numpy()[one], "b": rest[1]["b"].to_numpy()[two], "n": n}))
        found = pa.concat_tables(pairs).group_by(["document", "a", "b"], use_threads=False).aggregate([("n", "sum")]).sort_by("document")
        offsets = np.searchsorted(found["document"].to_numpy(), np.arange(texts + 1)).astype(np.int32)
        columns = [found[name].combine_chunks() for name in ("a", "b", "n_sum")]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["a", "b", "n"]))


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of bounded total length (one text at least)."""
    first = held = 0
    for place, text in enumerate(texts):
        if held and held + len(text or "") > _SLICE_CHARS:
            yield first, place
            first, held = place, 0
        held += len(text or "")
    if texts:
        yield first, len(texts)


def _aligned(byte_level: str, pieces: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(byte_level, pieces), TaskContext.get().partitionId() << 36
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for first, end in _slices(texts):
                found = aligner.align(texts[first:end])
                rows = pa.array(np.arange(row, row + end - first))
                row += end - first
                table = found.add_column(0, "doc_id", keys.slice(first, end - first)).add_column(0, "row", rows)
                yield from table.combine_chunks().to_batches()

    return task


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each batch each id pair is linked."""
    for batch in batches:
        links = pc.list_flatten(batch.column(0))
        pairs = pa.table({"a": pc.struct_field(links, "a"), "b": pc.struct_field(links, "b")})
        yield from pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["a", "b", "n"]).combine_chunks().to_batches()


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Aligns the tokens of two tokenizers in every text.

    Returns one row per document (``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum``, ``groups_sha256``) and the id pairs (``a``, ``b``, ``count``: the
    documents that hold them linked, ``best``: whether no pair of that ``a`` has more).
    ``n_best`` counts links of best pairs, ``count_sum`` adds up the counts of all links.
    Null and empty texts, and those that a tokenizer doesn't give back byte for byte,
    have zeros and an empty digest. Repeated rows are documents of their own; an empty
    table gives no rows. Strings of special tokens are plain text.
    """
    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = written(texts.mapInArrow(_aligned(byte_level, pieces), _ALIGNED), "aligned-texts")
    partial = rows.select("links").mapInArrow(_pair_counts, "a int, b int, n long")
    counts = partial.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    pairs = written(counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "id-pairs")
    # Few pairs make up most links. Those with at least this share of all counts can't be
    # more than _FREQUENT, whatever the corpus, so only links of rare pairs are moved.
    least = (pairs.agg(F.sum("count")).first()[0] or 0) / _FREQUENT
    frequent, rare = F.broadcast(pairs.filter(F.col("count") >= least)), pairs.filter(F.col("count") < least)
    links = rows.select("row", F.inline("links"))
    counted = links.join(frequent, ["a", "b"]).unionByName(
        links.join(frequent, ["a", "b"], "left_anti").join(rare.hint("merge"), ["a", "b"])
    )
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    told = rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )
    return told, pairs


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The two vocabularies in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
