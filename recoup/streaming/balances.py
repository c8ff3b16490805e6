"""Open balances of claims, carried from one delivery of refunds to the next.

Refunds post for months after an audit. Each delivery is netted against what the
deliveries before it left open, and stores for every claim it reaches the balance
before, what it took and what is pending. Only claims that its refunds can reach are
read and walked; all others keep their balance.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup import config
from recoup.operators import refunds
from recoup.streaming import commits

BALANCES = "refund_balances"
_KEY = ["vendor_id", "receipt_key"]
_STORED = "vendor_id string, receipt_key string, open_before double, taken_before double, taken double, pending double"
_INVOICE, _RECEIPT = ["link_vendor", "link_invoice"], ["link_vendor", "link_store", "link_receipt"]


def _reached(claims: DataFrame, keyed_refunds: DataFrame) -> DataFrame:
    """Claims that some refund can reach, with the sum of uncleared refunds on them.
    Refunds are added up by key first, so none is paired with every claim of its invoice."""
    amount = F.when(~F.col("cleared"), F.abs("grsinvamt")).otherwise(0.0)
    found = claims
    for kind, keys in ((config.INVOICE_REFUND, _INVOICE), (config.RECEIPT_REFUND, _RECEIPT)):
        sums = keyed_refunds.filter(F.col("kind") == kind).groupBy(*keys).agg(F.sum(amount).alias(kind))
        found = found.join(sums, keys, "left")
    kinds = (config.INVOICE_REFUND, config.RECEIPT_REFUND)
    pending = sum((F.coalesce(kind, F.lit(0.0)) for kind in kinds), F.lit(0.0))
    return found.filter(F.coalesce(*kinds).isNotNull()).withColumn("pending", pending).drop(*kinds)


def _earlier(claims: DataFrame, root: str, delivery: str) -> DataFrame | None:
    """What each claim gave to the deliveries that came before this one."""
    spark = claims.sparkSession
    valid: dict[str, str] = {}  # by first appearance
    for row in commits.read_log(spark, root).collect():
        valid[row.item] = row.version
    items = list(valid)
    before = [valid[item] for item in (items[: items.index(delivery)] if delivery in items else items)]
    if not before:
        return None
    stored = spark.read.schema(f"{_STORED}, version string").parquet(os.path.join(root, BALANCES))
    return stored.filter(F.col("version").isin(before)).groupBy(*_KEY).agg(F.sum("taken").alias("taken_before"))


def deliver_refunds(claims: DataFrame, refund_rows: DataFrame, root: str, delivery: str, tolerance: float = config.REFUND_TOLERANCE) -> DataFrame:
    """Nets one delivery of classified refunds against the open balances under ``root``.

    Returns one row for each claim that a refund of the delivery reduces or is pending
    on: ``open_before``, ``taken_before`` (by earlier deliveries), ``taken`` and ``pending``,
    unrounded. The delivery written again starts from the same balances and replaces its
    earlier version; deliveries after it must then be written again, too."""
    keyed = refunds.claim_link_keys(claims).withColumn("group_key", refunds.claim_group())
    keyed_refunds = refunds.refund_keys(refund_rows)
    reached = _reached(keyed, keyed_refunds)
    earlier = _earlier(claims, root, delivery)
    reached = reached.withColumn("taken_before", F.lit(0.0)) if earlier is None else reached.join(earlier, _KEY, "left").fillna(0.0, "taken_before")
    opened = reached.withColumn("open_before", F.col("variance") - F.col("taken_before"))
    takes = refunds.refund_takes(opened.withColumn("variance", F.col("open_before")), keyed_refunds.filter("cleared"), tolerance)
    taken = takes.groupBy(*_KEY).agg(F.sum("take").alias("taken"))
    rows = opened.join(taken, _KEY, "left").fillna(0.0, "taken").filter("taken > 0 or pending > 0")
    version = commits.new_version()
    columns = [name.split()[0] for name in _STORED.split(", ")]
    rows.select(*columns).write.parquet(os.path.join(root, BALANCES, f"version={version}"))
    commits.commit(claims.sparkSession, root, {delivery: version})
    return claims.sparkSession.read.schema(_STORED).parquet(os.path.join(root, BALANCES, f"version={version}"))


def settled(threshold: float = config.CLAIM_THRESHOLD, tolerance: float = config.REFUND_TOLERANCE):
    """Whether refunds took something and left no more than the claim threshold."""
    left = F.round(F.col("open_before") - F.col("taken"), 2)
    return (F.col("taken_before") + F.col("taken") > tolerance) & (left <= threshold)
