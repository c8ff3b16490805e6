"""Helpers shared by operators: side-table joins, persisted intermediates and write layout."""

from __future__ import annotations

from pyspark.sql import DataFrame

def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small derived table used by several outputs.

    The table is cached while a reliable checkpoint writes it to the session's
    shared checkpoint folder, so it is computed once; afterwards it is read from
    the checkpoint files and survives the loss of any executor. Without a
    checkpoint folder (a bare local session) it stays cached.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        return df.persist()
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a derived side table (vendor attributes, plan years, snapshot choices).

    No broadcast hint is given on purpose: adaptive execution measures the side
    table's shuffle output at runtime and turns the join into a broadcast only
    when that measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    Beyond it the join stays a sort-merge join, which the skew-join rule can
    split when one key of ``big`` is hot. Checking the size this way costs no
    extra job, unlike counting the side table first.
    """
    return big.join(small, on, how)


def spread_by(df: DataFrame, keys) -> DataFrame:
    """Lays rows out for a write partitioned by ``keys``.

    The rebalance hint hash-partitions by the keys and lets adaptive execution
    size the result: small partitions are merged, so a small table is written
    as few files, and a key holding a large share of the rows (a hot vendor) is
    split over several tasks instead of one.
    """
    return df.hint("rebalance", *keys)
