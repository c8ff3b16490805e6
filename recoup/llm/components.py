"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.llm.store import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach: ``node``, ``root``.

    ``links`` has ``a`` and ``b``. Each round, every node takes the smallest root in
    reach and then that root's own root, so chains shrink by more than half and the
    number of rounds grows with the logarithm of their length. Nulls are ignored.
    """
    links = links.filter("a is not null and b is not null and a != b")
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        # A root tells its nodes' smallest neighbouring root to the node it points to.
        near = both.join(roots.withColumnRenamed("node", "b"), "b").select("a", F.col("root").alias("near"))
        least = near.groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        offers = roots.join(least, "node").select("node", "root", "near")
        hooks = offers.groupBy(F.col("root").alias("node")).agg(F.min("near").alias("hook"))
        nearer = offers.select("node", F.least("root", "near").alias("root")).join(hooks, "node", "left")
        nearer = nearer.select("node", F.least("root", "hook").alias("root"))
        above = nearer.select(F.col("node").alias("root"), F.col("root").alias("top"))
        following = written(
            nearer.join(above, "root", "left").select("node", F.least("root", "top").alias("root")), "roots"
        )
        changed = following.join(roots.withColumnRenamed("root", "was"), "node").filter("root != was")
        if changed.isEmpty():
            return following
        roots = following
