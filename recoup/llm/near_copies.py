"""Near copies of documents: an exact Jaccard join on shingles of a few words.

Sets are joined by signatures that every pair above the threshold must share.
Two sets whose symmetric difference has at most d elements, dealt by hash into
d + g buckets, agree on at least g buckets. Light sets enumerate all subsets of
two agreeing buckets (g = 2): few, large and selective. For heavy sets these are
too many, so their single buckets become keys of inverted lists, which are scanned. Texts of
one kind have some buckets in common without being alike, and such lists grow with the
corpus. So heavy sets agree on g > 1 buckets, and each leaves out its g - 1 most common
ones. The boundary between light and heavy is where the estimated costs cross.

Lists are not expanded into pairs. Each list has a hub, its best-connected set, and the
neighbours of a hub are compared with one another in blocks. They are compared by
sketches: 8 bits of the sum of each of some buckets. Each element in which two sets
differ changes one bucket at most, so sets whose sketches disagree too often can't be
similar. Only for pairs that this leaves open are the shingles themselves fetched.

A large group needs few links to hang together. Each set first tries the hub and the
few sets nearest to it; what is linked by then, directly or through others, is not tried
again. The last round tries all that is left, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoup.llm.columns import WHITE_SPACE
from recoup.llm.components import components
from recoup.llm.store import written
from recoup.llm.words import mixed, window_hashes, word_hashes

SHINGLE = 4
SIMILAR = 85  # percent
_SPARE = 4  # heavy sets have one more bucket for so many in which similar ones may differ
_BLOCK = 2000  # neighbours of a hub on either side of a comparison
_TRIED = (4, 64)  # nearest sets that each set tries in the first rounds
_PLACE = 127  # bits of a signature that tell its size class


class Likeness:
    """When two texts are near copies: words in a shingle, and the least Jaccard
    similarity of their shingle sets in percent."""

    def __init__(self, shingle: int = SHINGLE, similar: int = SIMILAR):
        self.shingle, self.similar = shingle, similar
        # Sets of n and n + 1 elements are at most n / (n + 1) similar; smaller sets link only if equal.
        self.least = -(-similar // (100 - similar))

    @cached_property
    def classes(self) -> np.ndarray:
        """Borders of the size classes; both sets of a pair use the larger one's class."""
        borders = [self.least]
        while borders[-1] < 1 << 40:
            borders.append(borders[-1] * 27 // 20 + 1)
        return np.array(borders)

    @cached_property
    def difference(self) -> np.ndarray:
        """The most elements in which a pair may differ, if its larger set is of the class."""
        return 2 * (self.classes[1:] - 1) * (100 - self.similar) // (100 + self.similar)

    @cached_property
    def spare(self) -> np.ndarray:
        """Buckets, by class, in which heavy sets agree beyond the one that they must share."""
        return self.difference // _SPARE

    def holds(self, size_a, size_b, difference):
        """Whether sets of these sizes that differ in so many elements are similar."""
        return difference * (100 + self.similar) <= (size_a + size_b) * (100 - self.similar)

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Sorted fingerprints of the distinct shingles of a text."""
        words = text.lower().split()
        return np.unique(window_hashes(word_hashes(words), min(self.shingle, len(words)))) if words else np.empty(0, np.uint64)


def _set_key(shingles: np.ndarray) -> int:
    """One fingerprint for the whole set."""
    return int(mixed(mixed(shingles + np.uint64(7)).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def light_classes(sets_by_class: dict[int, int], chance: float = 0.1, likeness: Likeness | None = None) -> int:
    """Number of size classes, from the smallest, for which subsets cost less.

    Subsets cost one row each. Single buckets cost fewer rows, but each also meets
    unrelated sets that agree on it; ``chance`` is the estimated probability that two
    unrelated sets agree on one shingle.
    """
    likeness = likeness or Likeness()
    light = 0
    for place, difference in enumerate(likeness.difference.tolist()):
        subsets = (difference + 2) * (difference + 1) // 2
        shared = likeness.classes[place] / (difference + 1)
        lists = (difference + 1) * (1 + sets_by_class.get(place, 0) * chance**shared)
        if subsets > lists:
            break
        light = place + 1
    return light


def size_classes(size: int, likeness: Likeness) -> Iterator[int]:
    """The size classes in which a set of this size can have similar ones."""
    if size >= likeness.least:
        own = int(np.searchsorted(likeness.classes, size, "right")) - 1
        yield own
        for place in range(own + 1, len(likeness.difference)):
            if size * 100 < likeness.similar * likeness.classes[place]:
                break  # no set of this class or a larger one is similar
            yield place


def signatures(shingles: np.ndarray, light: int, likeness: Likeness) -> np.ndarray:
    """What a set shares at least once with every set similar to it. The lowest bits
    tell the size class."""
    found = [np.empty(0, np.uint64)]
    for place in size_classes(len(shingles), likeness):
        needed = int(likeness.difference[place]) + (2 if place < light else 1 + int(likeness.spare[place]))
        buckets = needed + needed // 25
        sums = np.zeros(buckets, np.uint64)
        np.add.at(sums, (shingles % np.uint64(buckets)).astype(np.int64), mixed(shingles))
        each = mixed(sums + mixed(np.arange(buckets, dtype=np.uint64) + np.uint64(place << 32)))
        # Enough buckets agree even among those with shingles, if there are ``needed`` of
        # them. Only sets with fewer, on both sides of a pair, must meet in empty ones.
        if np.count_nonzero(sums) >= needed:
            each = each[sums != 0]
        if place < light:
            a, b = np.triu_indices(len(each), 1)
            each = mixed(each[a] + np.uint64(3) * each[b])
        found.append(each & ~np.uint64(_PLACE) | np.uint64(place))
    return np.concatenate(found).view(np.int64)


def sketch(shingles: np.ndarray, place: int, likeness: Likeness) -> np.ndarray:
    """A byte for each of twice as many buckets as similar sets of the class may differ in,
    filled up to whole 8-byte words."""
    buckets = (2 * int(likeness.difference[place]) + 15) // 8 * 8
    values = mixed(shingles)
    sums = np.bincount((values % np.uint64(buckets)).astype(np.int64), (values >> np.uint64(56)).astype(np.float64), buckets)
    return sums.astype(np.int64).astype(np.uint8)


def _described(likeness: Likeness):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [likeness.shingle_set(text) for text in batch.column(1).to_pylist()]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            keys = pa.array([_set_key(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, keys], ["text_key", "n_shingles", "set_key"])

    return task


def _signed(light: int, likeness: Likeness):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # equal sets of one task are sent on once
        for batch in batches:
            keys, rows = [], []
            for text in batch.column(0).to_pylist():
                shingles = likeness.shingle_set(text)
                key = _set_key(shingles)
                if key not in seen:
                    seen.add(key)
                    found = signatures(shingles, light, likeness)
                    rows.append(found)
                    keys.append(np.full(len(found), key))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), pa.array(np.concatenate(keys))], ["signature", "set_key"])

    return task


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and set, those whose signature has several sets."""
    names = ["signature", "set_key"]
    held, told = None, False  # the row before, and whether it was passed on
    for batch in batches:
        signature, key = (column.to_numpy() for column in batch.columns)
        if held:
            signature, key = np.append(held[0], signature), np.append(held[1], key)
        new = np.ones(len(key), bool)
        new[1:] = (np.diff(signature) != 0) | (np.diff(key) != 0)
        signature, key = signature[new], key[new]
        same = signature[1:] == signature[:-1]
        keep = np.zeros(len(key), bool)
        keep[1:] = same
        keep[:-1] |= same
        keep[0] &= not told
        if len(key) > 1 or not held:
            told = bool(keep[-1])
        held = (signature[-1], key[-1])
        yield pa.RecordBatch.from_arrays([pa.array(signature[keep]), pa.array(key[keep])], names)


def _sets(likeness: Likeness):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [likeness.shingle_set(text).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["set_key", "shingles"])

    return task


def _sketches(likeness: Likeness):
    """The sketches of each text's set, one for each size class."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                shingles = likeness.shingle_set(text)
                rows += [(key, place, len(shingles), sketch(shingles, place, likeness).tobytes()) for place in size_classes(len(shingles), likeness)]
            columns = list(zip(*rows)) or [()] * 4
            types = pa.int64(), pa.int32(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["set_key", "place", "n", "sketch"])

    return task


def _similar(likeness: Likeness) -> Callable[..., Column]:
    """Whether two sorted sets of shingles are similar."""

    @F.pandas_udf("boolean")
    def told(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for one, other in zip(a, b):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            both = np.sort(np.concatenate((one, other)), kind="stable")
            found.append(likeness.holds(len(one), len(other), len(both) - 2 * np.count_nonzero(both[1:] == both[:-1])))
        return pd.Series(found, dtype=bool)

    return told


def disagreements(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    """In how many bytes each sketch differs from one. The eight lanes of a word are
    counted at a time, each up to 255."""
    found = np.zeros(len(sketches), np.int64)
    for first in range(0, sketches.shape[1], 8 * 255):
        differ = sketches[:, first : first + 8 * 255] != one[first : first + 8 * 255]
        lanes = differ.view(np.uint64).sum(axis=1)
        found += lanes.view(np.uint8).reshape(-1, 8).sum(axis=1, dtype=np.int64)
    return found


def _open_pairs(group: pa.Table, most: int | None, likeness: Likeness) -> pa.Table:
    """Pairs of sets that may be similar and aren't linked: for each set to the left, the hub
    and the ``most`` nearest to the right by their sketches, or all. Two sets that are on both
    sides meet once. ``more`` tells whether there were others."""
    left, right = (group[side].to_numpy() for side in ("left", "right"))
    group = group.take(pa.array(np.argsort(np.where(right, np.where(left, 1, 2), 0), kind="stable")))
    lefts, only_left = int(left.sum()), int((~right).sum())
    keys, roots, n, hub = (group[name].to_numpy() for name in ("set_key", "root", "n", "hub"))
    sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(keys), -1)
    found = [tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.float64, bool))]
    for at in range(lefts):
        first = max(at + 1, only_left)
        differ = disagreements(sketches[first:], sketches[at])
        near = np.flatnonzero(likeness.holds(n[at], n[first:], differ) & (roots[first:] != roots[at]))
        if not len(near):
            continue
        more = most is not None and len(near) > most
        if more:
            closest = near[np.argsort(differ[near], kind="stable")[:most]]
            near = np.union1d(closest, near[keys[first + near] == hub[at]])
        found.append((np.full(len(near), keys[at]), keys[first + near], differ[near] / (n[at] + n[first + near]), np.full(len(near), more)))
    a, b, apart, more = (np.concatenate(side) for side in zip(*found))
    place = np.full(len(a), group["place"][0].as_py(), np.int32)
    return pa.table({"hub": np.full(len(a), hub[0]), "place": place, "a": a, "b": b, "apart": apart, "more": more})


def _compared(most: int | None, likeness: Likeness):
    def task(group: pa.Table) -> pa.Table:
        return _open_pairs(group, most, likeness)

    return task


def _maybe_in(rows: DataFrame, key: str) -> Column:
    """A condition that holds for all keys of ``rows`` and few others, from a bitmap of
    one megabyte whatever the number of rows. It spares most texts a shuffle."""
    spot = F.pmod(F.col(key), F.lit(1 << 23)) + 1
    bits = rows.groupBy(F.bitmap_bucket_number(spot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    bitmap = {row.bucket: np.frombuffer(row.bits, np.uint8) for row in bits.collect()}
    blank = np.zeros(4096, np.uint8)
    table = np.concatenate([bitmap.get(bucket, blank) for bucket in range(1, 257)])

    @F.pandas_udf("boolean")
    def there(keys: pd.Series) -> pd.Series:
        place = keys.to_numpy() % (1 << 23)
        return pd.Series(table[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1)

    return there(F.col(key))


def near_copy_groups(
    documents: DataFrame, text: str = "text", columns: tuple[str | Column, ...] = ("*",), shingle: int = SHINGLE, similar: int = SIMILAR
) -> DataFrame:
    """The group of near copies of each row of ``documents``: ``doc`` (the row's
    ``columns``), ``n_shingles`` and ``group``, equal for rows linked directly or through
    others. Two texts link when their sets of lower-case shingles of ``shingle`` words have
    a Jaccard similarity of ``similar`` percent or more. Shorter texts have one shingle of all their
    words. Null and blank texts have none, and each such row is alone: its group is
    null. An empty table gives no rows.
    """
    likeness = Likeness(shingle, similar)
    told = documents.select(
        F.struct(*columns).alias("doc"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    ).withColumn("text_key", F.xxhash64("text"))
    described = told.select("text_key", "text").mapInArrow(_described(likeness), "text_key long, n_shingles long, set_key long")
    # One row per distinct text; copies are counted before they are moved.
    texts = written(described.groupBy("text_key").agg(F.first("n_shingles").alias("n_shingles"), F.first("set_key").alias("set_key")), "texts")
    sizes = texts.groupBy(F.floor(F.log2(F.greatest("n_shingles", F.lit(1)))).alias("octave")).count().collect()
    by_class: dict[int, int] = {}
    for octave, count in sizes:
        place = int(np.searchsorted(likeness.classes, 1 << octave, "right")) - 1
        by_class[max(0, place)] = by_class.get(max(0, place), 0) + count
    light = light_classes(by_class, likeness=likeness)
    signed = told.select("text").mapInArrow(_signed(light, likeness), "signature long, set_key long")
    shared = written(
        signed.repartition("signature").sortWithinPartitions("signature", "set_key").mapInArrow(_shared, "signature long, set_key long"),
        "signatures",
    )

    # Similar heavy sets share more signatures than each leaves out here, so they still share
    # one: in an order common to all sets, the first of those that they share.
    spare = F.array(*[F.lit(0 if at < light else int(most)) for at, most in enumerate(likeness.spare)])
    counts = shared.groupBy("signature").agg(F.count("*").alias("n"))
    place = F.col("signature").bitwiseAND(_PLACE).cast("int")
    common = Window.partitionBy("set_key", place).orderBy(F.desc("n"), "signature")
    ranked = shared.join(counts, "signature").withColumn("rank", F.row_number().over(common))
    shared = written(ranked.filter(F.col("rank") > F.get(spare, place)).select("signature", "set_key"), "rare-signatures")

    # The hub of a signature is the set that meets most others under all of its own.
    counts = shared.groupBy("signature").agg(F.count("*").alias("n"))
    degrees = shared.join(counts, "signature").groupBy("set_key").agg(F.sum("n").alias("degree"))
    hubs = shared.join(degrees, "set_key").groupBy("signature").agg(F.max(F.struct("degree", "set_key"))["set_key"].alias("hub"))
    place = F.col("signature").bitwiseAND(_PLACE).cast("int").alias("place")
    pairs = written(shared.join(hubs, "signature").filter("set_key != hub").select("set_key", "hub", place).distinct(), "hub-pairs")

    members = written(pairs.unionByName(pairs.select(F.col("hub").alias("set_key"), "hub", "place").distinct()), "hub-members")

    def bodies(keys: DataFrame) -> DataFrame:
        """One text for each of the given sets."""
        chosen = written(texts.join(keys, "set_key").groupBy("set_key").agg(F.min("text_key").alias("text_key")), "chosen-texts")
        found = told.select("text_key", "text").filter(_maybe_in(chosen, "text_key")).join(chosen, "text_key")
        return found.dropDuplicates(["text_key"]).select("set_key", "text")

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose shingles are alike enough."""
        keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        sets = written(bodies(keys).mapInArrow(_sets(likeness), "set_key long, shingles binary"), "shingle-sets")
        one, other = (sets.select(F.col("set_key").alias(side), F.col("shingles").alias(f"{side}_shingles")) for side in "ab")
        return pairs.join(one, "a").join(other, "b").filter(_similar(likeness)("a_shingles", "b_shingles")).select("a", "b")

    sketches = bodies(members.select("set_key").distinct()).mapInArrow(_sketches(likeness), "set_key long, place int, n long, sketch binary")
    sketches = written(sketches, "sketches")
    every = "transform(sequence(0, blocks - 1), at -> {})"
    cells = F.expr(f"explode(array_union({every.format('struct(block as i, at as j)')}, {every.format('struct(at as i, block as j)')}))")
    todo = members.withColumns({"left": F.col("set_key") != F.col("hub"), "root": F.col("set_key")})
    links = None
    for most in (*_TRIED, None):
        blocks = todo.groupBy("hub", "place").agg((F.floor(F.count("*") / _BLOCK) + 1).alias("blocks"))
        sides = todo.join(blocks, ["hub", "place"]).withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks")).withColumn("cell", cells)
        own, meets = F.col("cell.i") == F.col("block"), F.col("cell.j") == F.col("block")
        sides = sides.select("hub", "place", "cell.i", "cell.j", "set_key", "root", (F.col("left") & own).alias("left"), meets.alias("right"))
        compared = sides.filter("left or right").join(sketches, ["set_key", "place"]).groupBy("hub", "place", "i", "j")
        tried = written(compared.applyInArrow(_compared(most, likeness), "hub long, place int, a long, b long, apart double, more boolean"), "open-pairs")
        if most is not None:
            # A set has many hubs; over all of them, too, it tries only the nearest sets.
            nearest = F.row_number().over(Window.partitionBy("a").orderBy("apart", "b"))
            once = tried.groupBy("a", "b").agg(F.min("apart").alias("apart")).withColumn("nearest", nearest)
            tried = written(tried.join(once.select("a", "b", "nearest"), ["a", "b"]).withColumn("more", F.col("more") | (F.col("nearest") > most)), "tried-pairs")
        nearby = tried if most is None else tried.filter(F.col("nearest") <= most)
        found = similar(nearby.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = written(found if links is None else links.unionByName(found), "links")
        more = tried.filter("more").select("hub", "place", F.col("a").alias("set_key"), F.lit(True).alias("left")).distinct()
        if most is None or more.isEmpty():
            break
        roots = components(links).withColumnRenamed("node", "set_key")
        todo = members.join(more.select("hub", "place").distinct(), ["hub", "place"], "left_semi").join(more, ["hub", "place", "set_key"], "left")
        todo = todo.join(roots, "set_key", "left").withColumns({"left": F.coalesce("left", F.lit(False)), "root": F.coalesce("root", "set_key")})
    groups = components(links).select(F.col("node").alias("set_key"), "root")
    named = texts.join(groups, "set_key", "left").select(
        "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key")).alias("group")
    )
    return told.select("doc", "text_key").join(named, "text_key").select("doc", "n_shingles", "group")


def with_first_of_group(
    documents: DataFrame, text: str = "text", key: str = "doc_id", columns: tuple[str, ...] = ("*",)
) -> DataFrame:
    """``near_copy_groups`` with ``first``, the smallest id in each row's group; rows
    without a group have their own id."""
    rows = near_copy_groups(documents, text, columns).withColumn("id", F.col("doc")[key])
    firsts = rows.filter("group is not null").groupBy("group").agg(F.min("id").alias("first"))
    return rows.join(firsts, "group", "left").select("doc", "n_shingles", "group", F.coalesce("first", "id").alias("first"))


def without_near_copies(
    documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE, similar: int = SIMILAR
) -> DataFrame:
    """One row of each group: that with the smallest id, of several such any one with
    the smallest text fingerprint. Rows without words are kept. Groups choose by ids and
    fingerprints alone, so that only then, and once, whole rows are moved."""
    own = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), F.xxhash64(text).alias("print"))
    rows = near_copy_groups(documents, text, (own.alias("own"),), shingle, similar)
    chosen = rows.filter("group is not null").groupBy("group").agg(F.min("doc.own").alias("own"))
    chosen = written(chosen.select("own.id", "own.print"), "chosen-rows")
    alone = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE)) == ""
    told = documents.filter(~alone).select(F.struct("*").alias("doc"), F.xxhash64(text).alias("print"))
    kept = told.join(chosen, "print").filter(F.col("doc")[key].eqNullSafe(F.col("id"))).dropDuplicates(["print"])
    return documents.filter(alone).unionByName(kept.select("doc.*"))
