"""Packing tokenised documents into training sequences of several lengths.

Documents are routed by length to context sizes (tiers). Each tier's windows
start with its longest piece; gaps in long windows are filled from the pieces at
hand, shorter tiers included, and the last gap by cutting a piece. Windows are
dealt to step groups of one window length and an equal number of tokens.
Packing happens inside the tasks that tokenise, so no text or token is shuffled.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

END_OF_DOCUMENT = 0
TIERS = (1024, 512, 256)
STEP_TOKENS = 16 * 1024
_POOL_TOKENS = 2_000_000
_CACHED_PIECES = 400_000
_TOGETHER = 500

_PIECES = (
    "doc_id long, start long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step_id long"
)


class TokenIds:
    """Token ids of whole texts, encoding each distinct piece of text once.

    The byte-level splitter never joins what stands before a space with a space
    that a visible character follows, so a text can be cut there and the pieces
    encoded each for itself.
    """

    _cut = re.compile(r" (?=\S)")
    _odd = re.compile(r" (?!\S)")
    _space = re.compile(r"\s")

    def __init__(self, path: str, plain_special: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_special
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values() if token.special]
        self.special = () if plain_special else tuple(special)
        # A space at a token's start is written as this letter in byte-level vocabularies.
        spaced = [place for token, place in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[spaced] = True
        self._clear()

    def _clear(self) -> None:
        class Places(dict):
            def __missing__(self, piece):
                self[piece] = place = len(self)
                return place

        self.places = Places()
        self.ids = np.empty(0, np.uint32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def _learn(self) -> None:
        """Encode the pieces that were met for the first time. Those without white space
        are encoded many at a time; each begins with the token that holds its space."""
        known = len(self.starts)
        fresh = list(itertools.islice(self.places, known, None))
        if not fresh:
            return
        plain = [i for i, piece in enumerate(fresh) if isinstance(piece, str) and not self._space.search(piece)]
        rest = set(range(len(fresh))).difference(plain)
        starts, lengths = np.zeros((2, len(fresh)), np.int64)
        found, at = [self.ids], len(self.ids)
        groups = [plain[i : i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        texts = [" " + " ".join([fresh[i] for i in group]) for group in groups]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, np.uint32)
            first = np.flatnonzero(self.spaced[ids])
            if len(first) != len(group):
                rest.update(group)
                continue
            starts[group], lengths[group] = at + first, np.diff(first, append=len(ids))
            found.append(ids)
            at += len(ids)
        others = sorted(rest)
        # A text's first piece is kept as a tuple: no space stands before it.
        texts = [fresh[i][0] if isinstance(fresh[i], tuple) else " " + fresh[i] for i in others]
        for i, encoding in zip(others, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, np.uint32)
            starts[i], lengths[i] = at, len(ids)
            found.append(ids)
            at += len(ids)
        self.ids = np.concatenate(found)
        self.starts = np.concatenate((self.starts, starts))
        self.lengths = np.concatenate((self.lengths, lengths))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.places) > _CACHED_PIECES:
            self._clear()
        places = []
        for text in texts:
            pieces = self._cut.split(text) if self._odd.search(text) else text.split(" ")
            pieces[0] = (pieces[0],)
            if any(token in text for token in self.special):  # changes how the space before it is split
                pieces = [(text,)]
            places.append(np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces)))
        self._learn()
        result = []
        for at in places:
            starts, lengths = self.starts[at], self.lengths[at]
            before = np.cumsum(lengths) - lengths
            result.append(self.ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())])
        return result


class _Shelf:
    """Pieces by length, with the longest one that fits a gap found at once."""

    def __init__(self):
        self.by_length: dict[int, list[tuple[int, int]]] = {}
        self.lengths = 0  # bit n is set if pieces of n tokens are there

    def put(self, doc: int, start: int, length: int) -> None:
        self.by_length.setdefault(length, []).append((doc, start))
        self.lengths |= 1 << length

    def take(self, length: int) -> tuple[int, int, int]:
        pieces = self.by_length[length]
        doc, start = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        return doc, start, length

    def longest(self, most: int) -> int:
        """The greatest length up to ``most``, or 0."""
        return max(0, (self.lengths & ((1 << (most + 1)) - 1)).bit_length() - 1)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows for documents of these token counts: each has its size and its
    pieces (document, start, length). Every window is full, but for one at most."""
    longest = tiers[0]
    windows, shelf = [], _Shelf()
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        windows += [(longest, [(doc, start, longest)]) for start in range(0, whole, longest)]
        if length > whole:
            shelf.put(doc, whole, length - whole)
    left = sum(n * len(pieces) for n, pieces in shelf.by_length.items())
    for place, size in enumerate(tiers):
        shorter = tiers[place + 1] if place + 1 < len(tiers) else 0
        while left >= size and shelf.longest(size) > shorter:
            windows.append((size, _fill(shelf, size)))
            left -= size
    # What is left goes to windows of falling powers of two; the last is padded.
    size = longest
    while left:
        size = min(size, 1 << (left.bit_length() - 1))
        take = size if size >= 16 else left
        windows.append((size if size >= 16 else longest, _fill(shelf, take)))
        left -= take
    return windows


def _fill(shelf: _Shelf, gap: int) -> list[tuple[int, int, int]]:
    pieces = []
    while gap:
        fits = shelf.longest(gap)
        if fits:
            doc, start, length = shelf.take(fits)
        else:  # cut a piece that is longer than the gap
            doc, start, length = shelf.take(shelf.lengths.bit_length() - 1)
            shelf.put(doc, start + gap, length - gap)
            length = gap
        pieces.append((doc, start, length))
        gap -= length
    return pieces


def packed_sequences(
    documents: DataFrame,
    tokenizer: str,
    text: str = "text",
    key: str = "doc_id",
    tiers: tuple[int, ...] = TIERS,
    plain_special: bool = False,
) -> DataFrame:
    """Pieces of documents with their place in a sequence.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``,
    ``window`` (the sequence's length with padding) and ``step_id``. Each document
    ends with token 0, so null and empty texts give that one token. Repeated rows
    and rows without an id are packed like any other; an empty table gives no rows.
    ``tokenizer`` is the path of a byte-level BPE file. Where a text holds the name of
    a special token, it gives that token, or plain text with ``plain_special``.
    """
    largest = tiers[0]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(tokenizer, plain_special)
        first = TaskContext.get().partitionId() << 36
        sequence, room = 0, {}
        next_step = 0

        def flush(keys: list, docs: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence, next_step
            rows: tuple[list, ...] = ([], [], [], [], [], [], [], [])
            for size, pieces in pack([len(ids) for ids in docs], tiers):
                if room.get(size, (0, 0))[1] < size:
                    room[size] = (next_step, STEP_TOKENS)
                    next_step += 1
                step, left = room[size]
                room[size] = (step, left - size)
                offset = 0
                for doc, start, length in pieces:
                    values = (
                        keys[doc], start, docs[doc][start : start + length].tobytes(), len(docs[doc]),
                        first + sequence, offset, size, first + step,
                    )
                    for column, value in zip(rows, values, strict=True):
                        column.append(value)
                    offset += length
                sequence += 1
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_id"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names)

        keys: list = []
        docs: list[np.ndarray] = []
        held = 0
        for batch in batches:
            texts = [value or "" for value in batch.column(1).to_pylist()]
            keys += batch.column(0).to_pylist()
            for ids in encoder.encode(texts):
                docs.append(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                held += len(ids) + 1
            if held >= _POOL_TOKENS:
                yield flush(keys, docs)
                keys, docs, held = [], [], 0
        if docs:
            yield flush(keys, docs)

    assert all(size & (size - 1) == 0 for size in tiers) and largest == max(tiers)
    return documents.selectExpr(f"cast(`{key}` as long) as doc_id", f"`{text}` as text").mapInArrow(task, _PIECES)
