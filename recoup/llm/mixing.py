"""Mixing sources to target weights, without leaving Spark's own functions.

Every document gets a hash as its random place in its source. The hash range is
cut into equal ranges, which hold about equally many documents. Sums per range
give each range its start. Only the range in which a source reaches its target needs a
running sum, which gives each document there its exact place in words. No task ever
sorts a whole source, and texts outside these few ranges are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoup.llm.columns import word_count, words
from recoup.llm.store import written

RANGE_BITS = 12  # 4,096 ranges per source


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeat: float) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. None gives more than ``repeat`` times its size;
    what it can't give goes to the others by weight. There is one row per source,
    so the windows over all of them stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(by_name)
    sources = sizes.select(
        "source",
        "source_size",
        turn.alias("turn"),
        F.get(listed, (turn - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * repeat).alias("most"),
    )
    # Sources reach their limit in this order. The level (words per unit of weight)
    # is the first one at which the next source stays within its limit.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    given = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - given) / F.sum("weight").over(from_here)
    levels = sources.withColumn("level", level)
    limit = F.col("most") / F.col("weight")
    reached = F.when(F.col("level") <= limit, F.struct(limit.alias("limit"), "turn", "level"))
    return levels.withColumn("level", F.min(reached).over(everything)["level"]).select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def mix_plan(
    documents: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    repeat: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``doc`` (the row as it came), ``size`` in words, ``source_size``,
    ``target`` and ``taken``: whole passes over the source first, then documents
    in random order up to the target, the last one in part. A source gives its
    target to the word. Null and empty texts have size 0 and give nothing; null
    sources form a source of their own; repeated rows count each. The order
    depends only on the rows and the seed, so reruns agree.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)
    rows = documents.select(
        F.struct("*").alias("doc"),
        F.col(source).alias("source"),
        place.alias("place"),
        F.shiftright(place, 63 - RANGE_BITS).alias("range"),
    )
    size = word_count(F.col("doc")[text])
    ranges = written(rows.groupBy("source", "range").agg(F.sum(size).alias("range_size")), "source-ranges")
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, repeat
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("source").alias("of"),
        F.col("range").alias("at"),
        "range_size",
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"),
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source").withColumn("passes", passes)
    starts = starts.withColumn("rest", budget - F.col("passes") * F.col("source_size") - F.col("start"))
    last = F.when((F.col("rest") > 0) & (F.col("rest") <= F.col("range_size")), F.struct("at", "rest"))
    ends = starts.groupBy("of", "source_size", "target", "passes").agg(F.max(last).alias("last"))
    # One row per source, written so that the planner knows that it is small and leaves the texts where they are.
    ends = written(
        ends.select("of", "source_size", "target", "passes", F.coalesce("last.at", F.lit(-1)).alias("last"), "last.rest"), "source-ends"
    )
    placed = rows.join(ends, F.col("source").eqNullSafe(F.col("of"))).withColumn("size", size)
    within = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("size").over(within), F.lit(0))
    ordered = placed.filter("range = last").withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - ahead)))
    others = placed.filter("range != last").withColumn("part", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(0))
    taken = (F.col("passes") * F.col("size") + F.col("part")).alias("taken")
    return others.unionByName(ordered).select("doc", "size", "source_size", "target", taken)


def _leading_words(text: Column, count: Column) -> Column:
    return F.array_join(F.slice(words(text), 1, count.cast("int")), " ")


def mixed_documents(plan: DataFrame, text: str = "text", whole: bool = False) -> DataFrame:
    """The mix itself: each document as often as taken. A document taken in part
    (one per source at most) keeps its leading words, joined by spaces. With ``whole``
    no text is cut: that document is taken or left, whichever is nearer to the target."""
    size, taken = F.col("size"), F.col("taken")
    passes = F.try_divide(taken, size)
    counted = plan.withColumn("copies", (F.round(passes) if whole else F.ceil(passes)).cast("int")).filter("copies > 0")
    copy = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    if whole:
        return copy.select("doc.*")
    left = F.least(size, taken - (F.col("copy") - 1) * size)
    doc = F.when(left == size, F.col("doc")).otherwise(
        F.col("doc").withField(text, _leading_words(F.col("doc")[text], left))
    )
    return copy.select(doc.alias("doc")).select("doc.*")
