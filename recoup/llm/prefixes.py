"""The tree of conversation beginnings: which conversations start with the same turns.

Conversations are sorted by their turns. All that share a beginning then stand in a
row, and the number of turns that neighbours share (LCP) tells how far the row goes:
a beginning of d turns reaches as long as the smallest LCP stays at d or more. A sparse
table gives the smallest LCP of any stretch at once, so each beginning finds the left
and right end of its members by binary search of its own, without a stack.

Rows are sorted into ranges, one task each. What a beginning has in a range is
additive: members, children, leaves and repeated words. Only the beginnings that the
first or last conversation of a range shares with the next range go on there; their
parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.llm.columns import word_count
from recoup.llm.store import written

_NODE = (
    "start long, parent_start long, depth long, open boolean, parent_open boolean, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, range long, ends string"
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the minimum of each 2**k values in a row, by where they begin."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(np.minimum(last[:-half], last[half:]))
    return levels


def lowest(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of the values from ``first`` to ``last``, both included."""
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    found = np.empty(len(first), levels[0].dtype)
    for k, values in enumerate(levels):
        here = level == k
        found[here] = np.minimum(values[first[here]], values[last[here] + 1 - (1 << k)])
    return found


def members(levels: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with ``row``. ``levels`` is the sparse
    table of the turns that each row shares with the row before it."""
    left, right, rows = row.copy(), row.copy(), len(levels[0])
    for k in reversed(range(len(levels))):
        step, values = 1 << k, levels[k]
        at = left - step + 1
        left = np.where((at > 0) & (values[np.maximum(at, 0)] >= depth), left - step, left)
        at = right + 1
        fits = right + step < rows
        right = np.where(fits & (values[np.where(fits, at, 0)] >= depth), right + step, right)
    return left, right


def shared_turns(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before; 0 for the first."""
    lengths = np.diff(starts)
    both = np.minimum(lengths[1:], lengths[:-1])
    ends = np.cumsum(both)
    within = np.arange(int(both.sum())) - np.repeat(ends - both, both)
    differs = flat[np.repeat(starts[:-2], both) + within] != flat[np.repeat(starts[1:-1], both) + within]
    # The first difference at or after each pair's beginning, or the pair's end.
    places = np.append(np.flatnonzero(differs), len(differs))
    first = places[np.searchsorted(places, ends - both)]
    return np.concatenate(([0], np.minimum(first - (ends - both), both)))


def range_nodes(rows: pa.Table, number: int, borders: np.ndarray) -> pa.Table:
    """The beginnings found in one sorted range. ``borders`` has the turns that the first
    and the last conversation of each range share with the one before them in that list
    of firsts and lasts; -1 at the list's beginning and end."""
    before, after = int(borders[2 * number]), int(borders[2 * number + 2])
    conv = rows["conv_id"].to_numpy()
    length, count = pc.list_value_length(rows["turns"]).to_numpy().astype(np.int64), len(conv)
    flat, starts = pc.list_flatten(rows["turns"]).to_numpy(), np.concatenate(([0], np.cumsum(length)))
    shared = shared_turns(flat, starts)
    levels = sparse_table(shared)

    # Every beginning of a conversation that the one before doesn't have is a candidate.
    # The first row also stands for those that began in earlier ranges.
    own = np.where(np.arange(count) > 0, shared, -1)
    each = length - own
    first_node = np.cumsum(each) - each
    row = np.repeat(np.arange(count), each)
    depth = np.arange(len(row)) - first_node[row] + own[row] + 1
    left, right = members(levels, row, depth)
    above, _ = members(levels, row, depth - 1)
    parent = np.where(depth > 0, first_node[above] + depth - 2 - own[above], -1)

    earlier = (left == 0) & (depth <= before)
    later = (right == count - 1) & (depth <= after)
    is_open = earlier | later
    begun = np.flatnonzero(~earlier & (depth > 0))
    children = np.bincount(parent[begun], minlength=len(row))
    leaf = np.concatenate(([0], np.cumsum(np.append(shared[1:], after) < length)))

    # Words of the first k turns of each row, for turns known by their place.
    words = np.concatenate(([0], np.cumsum(pc.list_flatten(rows["words"]).to_numpy())))
    met = shared.copy()
    met[0] = max(before, 0)
    repeated = np.concatenate(([0], np.cumsum(words[starts[:-1] + met] - words[starts[:-1]])))
    above_words = words[starts[row] + np.maximum(depth - 1, 0)] - words[starts[row]]
    first_again = np.where(earlier, left, left + 1)  # the first member with turns that were there already
    saved = repeated[right + 1] - repeated[first_again] - (right + 1 - first_again) * above_words

    # Conversations that end with a beginning are equal and stand at the left end of its members.
    ends: list = [_NO_ENDS] * len(row)
    told: list = [None] * len(row)
    fresh = np.flatnonzero((np.arange(count) == 0) | (shared < length))
    for place, last in zip(fresh.tolist(), np.append(fresh[1:], count).tolist()):
        node = int(first_node[place] + each[place] - 1)
        body = ",".join(map(str, conv[place:last].tolist()))
        if is_open[node]:
            told[node] = body
        else:
            ends[node] = hashlib.sha256(body.encode()).hexdigest()

    # Where open beginnings started, by the same search over the ranges' borders.
    start = np.full(len(row), number)
    start[earlier] = members(sparse_table(borders), np.full(earlier.sum(), 2 * number), depth[earlier])[0] // 2
    smallest = lowest(sparse_table(conv), left, right)
    top = parent < 0
    return pa.table({
        "start": start, "parent_start": pa.array(start[parent], mask=top), "depth": depth, "open": is_open,
        "parent_open": is_open[parent] & ~top, "conv_id": smallest, "parent_conv_id": pa.array(smallest[parent], mask=top),
        "n_convs": right - left + 1, "n_children": children, "n_leaves": leaf[right + 1] - leaf[left], "saved_tokens": saved,
        "ends_sha256": pa.array(ends, pa.string()), "range": np.full(len(row), number), "ends": pa.array(told, pa.string()),
    })


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids told for each beginning, in order, however many there are."""
    held, digest = None, None
    for batch in batches:
        done: list = []
        for start, depth, part in zip(*(column.to_pylist() for column in batch.columns)):
            if (start, depth) == held:
                digest.update(b",")
            else:
                if held:
                    done.append((*held, digest.hexdigest()))
                held, digest = (start, depth), hashlib.sha256()
            digest.update(part.encode())
        yield _told(done)
    if held:
        yield _told([(*held, digest.hexdigest())])


def _told(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    types = pa.int64(), pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["start", "depth", "ends_sha256"])


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each with a 64-bit
    fingerprint of role and text and the text's words. Nulls count as empty texts; a null
    turn number comes first; rows without conversation are left out."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    each = F.struct(F.col("turn"), F.xxhash64(role, text).alias("hash"), word_count(text).alias("words"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), each.alias("each"))
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("each")).alias("each"))
    return lists.select("conv_id", F.transform("each", lambda turn: F.struct(turn["hash"], turn["words"])).alias("turns"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the given conversations (``conv_id``, ``turns`` as by
    ``turn_lists``), from the empty one on.

    Per beginning: ``conv_id`` (its smallest member), ``depth`` in turns, ``parent_conv_id``
    (null for the empty one), members ``n_convs``, ``n_children``, ``n_leaves`` below it or
    itself, ``saved_tokens`` (words that its members and those below it would not have to
    repeat), and ``ends_sha256`` of the ids of conversations that have no further turn.
    No conversations give no rows. Repeated ``conv_id`` count as members of their own.
    A range is held in memory as fingerprints; ids that end at one beginning are digested
    in a stream, so equal conversations may be any share of all.
    """
    keys = conversations.select("conv_id", F.col("turns.hash").alias("turns"), F.col("turns.words").alias("words"))
    # Equal conversations are also spread by their ids.
    sorted_keys = keys.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    rows = written(sorted_keys.withColumn("place", F.monotonically_increasing_id()), "sorted-conversations")
    rows = rows.withColumn("range", F.shiftright("place", 33))
    numbers, borders = _borders(rows)

    def nodes(found: pa.Table) -> pa.Table:
        return range_nodes(found.sort_by("place"), numbers[found["range"][0].as_py()], borders)

    found = written(rows.groupBy("range").applyInArrow(nodes, _NODE), "beginnings")
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    parts = found.filter("open").groupBy("start", "depth").agg(
        F.max("parent_start").alias("parent_start"), F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in figures]
    )
    told = found.filter("open and ends is not null").repartition("start", "depth").sortWithinPartitions("start", "depth", "range")
    digests = told.select("start", "depth", "ends").mapInArrow(_digests, "start long, depth long, ends_sha256 string")
    whole = written(parts.join(digests, ["start", "depth"], "left").fillna(_NO_ENDS, "ends_sha256"), "beginnings-of-several-ranges")

    columns = ("conv_id", "depth", "parent_conv_id", *figures, "ends_sha256")
    parents = whole.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    below = found.filter("not open and parent_open").select("parent_start", *whole.drop("start", "parent_start").columns)
    below = below.unionByName(whole.drop("start")).join(parents, ["parent_start", "depth"], "left")
    return found.filter("not open and not parent_open").select(*columns).unionByName(below.select(*columns))


def _borders(rows: DataFrame) -> tuple[dict[int, int], np.ndarray]:
    """The ranges' numbers and, for the first and last conversation of each range, the
    turns shared with the one before in that list; -1 at the beginning and at the end."""
    ends = rows.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).orderBy("range")
    numbers: dict[int, int] = {}
    borders, before = [], None
    for row in ends.toLocalIterator():  # two conversations a range
        numbers[row["range"]] = len(numbers)
        for turns in (row["first"], row["last"]):
            if before is None:
                borders.append(-1)
            else:
                differs = (at for at, (a, b) in enumerate(zip(before, turns)) if a != b)
                borders.append(next(differs, min(len(before), len(turns))))
            before = turns
    return numbers, np.array([*borders, -1], np.int64)
