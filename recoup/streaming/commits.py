"""A log that names the valid version of each stored item.

An item (a delivery, a quarter, a file) is written to a fresh folder every time. One
row in the log then makes it valid, in place of the version before. A stop before that
row leaves the old version valid, and readers that looked up versions earlier go on
with the files they know. One writer at a time adds to a log.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from recoup.sources.ledger_io import _exists

LOG = "commits"
_SCHEMA = "number long, item string, version string, source string"


def new_version() -> str:
    return f"v-{uuid.uuid4().hex}"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All commits under ``root``, in order: one row for each version that ever was valid."""
    path = os.path.join(root, LOG)
    if not _exists(spark, path):
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(path).orderBy("number")


def commit(spark: SparkSession, root: str, versions: dict[str, str], source: str | dict[str, str] = "") -> None:
    """Makes new versions of items valid, all at once. ``source`` tells where they came
    from, for all of them or by item."""
    if not versions:
        return
    last = read_log(spark, root).agg({"number": "max"}).first()[0]
    number = 0 if last is None else last + 1
    rows = [(number, item, version, source if isinstance(source, str) else source[item]) for item, version in versions.items()]
    # One file appears under its name in one step, so a commit is whole or not there.
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, LOG))


def valid_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The valid version of each item. The log has one short row for each item and delivery."""
    return {row.item: row.version for row in read_log(spark, root).collect()}


def committed_items(spark: SparkSession, root: str, source: str) -> set[str]:
    """Items that ``source`` has delivered already."""
    return {row.item for row in read_log(spark, root).filter(f"source = '{source}'").collect()}
