"""Invoice archives loaded as they arrive, each once, with an inventory kept current.

Archives come as a stream. Each batch is decoded into the lake's folders of its own
tax IDs, and the inventory is computed again for these tax IDs only. A batch that was
stopped is run again under its number and replaces what it had written, so no archive
is lost or doubled. Archives of one request add up, in whatever order they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoup.functions import is_blank, tax_id
from recoup.operators.common import spread_by
from recoup.operators.quality import lake_inventory
from recoup.sources.lake import UNREADABLE, read_archives
from recoup.sources.ledger_io import _exists
from recoup.streaming import commits

LAKE, LOADED, PROGRESS, INVENTORY = "lake", "loaded_archives", "progress", "inventory"
_LOADED = "path string, batch long"
_INVENTORY = (
    "tax_id string, issuer string, years array<int>, year_count int, lines bigint, invoices bigint, first_issue string, last_issue string"
)


def load_arrivals(archives: DataFrame, root: str) -> None:
    """Loads all archives that a stream (``path``, ``content``) has now and that were not
    loaded before. ``root`` keeps the lake together with the stream's progress; calling
    again goes on with what arrived since, also after a stop."""

    def load(batch: DataFrame, number: int) -> None:
        load_batch(batch, number, root)

    query = archives.writeStream.foreachBatch(load).option("checkpointLocation", os.path.join(root, PROGRESS)).trigger(availableNow=True)
    query.start().awaitTermination()


def load_batch(batch: DataFrame, number: int, root: str) -> None:
    """Loads one batch; run again with the same number it replaces itself."""
    spark = batch.sparkSession
    loaded = os.path.join(root, LOADED)
    fresh = batch.select("path", "content")
    if _exists(spark, loaded):
        known = spark.read.schema(_LOADED).parquet(loaded).filter(F.col("batch") != number)
        fresh = fresh.join(known, "path", "left_anti")
    # Contents are moved between executors only if some archive came twice in this batch.
    if not fresh.groupBy("path").count().filter("count > 1").isEmpty():
        fresh = fresh.dropDuplicates(["path"])
    rows = read_archives(fresh).withColumns({"tax_id": tax_id("rfc"), "batch": F.lit(number).cast("long")})
    spread_by(rows, ["tax_id"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("tax_id", "batch").parquet(
        os.path.join(root, LAKE)
    )
    _update_inventory(spark, root, number, rows.schema)
    listed = fresh.select("path").withColumn("batch", F.lit(number).cast("long"))
    listed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(loaded)


def _update_inventory(spark: SparkSession, root: str, number: int, schema: T.StructType) -> None:
    """Computes the inventory again for the tax IDs of one batch and keeps all others."""
    lake = spark.read.schema(schema).parquet(os.path.join(root, LAKE))
    touched = lake.filter(F.col("batch") == number).select("tax_id").distinct()
    lines = readable(lake).join(touched, "tax_id", "left_semi")
    stated = lines.withColumns({name: F.when(~is_blank(name), F.col(name)) for name in ("emisor", "fecha_emision")})
    current = lake_inventory(stated.drop("tax_id"))
    kept = inventory(spark, root).join(touched, "tax_id", "left_anti")
    version = commits.new_version()
    kept.unionByName(current).write.parquet(os.path.join(root, INVENTORY, f"version={version}"))
    commits.commit(spark, root, {INVENTORY: version})


def readable(lake: DataFrame) -> DataFrame:
    """The lake without the rows that stand for unreadable archives."""
    return lake.filter(F.coalesce(F.col("problem") != UNREADABLE, F.lit(True)))


def unreadable_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives that arrived but could not be read."""
    rows = spark.read.parquet(os.path.join(root, LAKE))
    return rows.filter(F.col("problem") == UNREADABLE).select("path", "request_id", "rfc", "batch")


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """The current inventory, one row per tax ID with invoice lines of a known year."""
    version = commits.valid_versions(spark, root).get(INVENTORY)
    if version is None:
        return spark.createDataFrame([], _INVENTORY)
    return spark.read.schema(_INVENTORY).parquet(os.path.join(root, INVENTORY, f"version={version}"))
