"""Incremental audit work: period-by-period audits, resumable runs and
append-only histories.

Receipt figures are sums, maxima and minima, so partial totals written once can
be merged later into exactly the one-pass result. Totals are stored by delivery:
a new delivery of lines adds to a stored audit, and one delivered again replaces
its earlier version whole once a commit names the new one. A large ledger is
matched and audited year by year; a stopped run resumes by skipping the years
already committed. Histories are Parquet tables that only grow; each append
carries the run time, a running number and the run's origin.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoup import config
from recoup.functions import quarter_label
from recoup.operators import audit, matching
from recoup.operators.common import spread_by
from recoup.sources.ledger_io import _exists
from recoup.streaming import commits

RECEIPT_PARTIALS = "receipt_partials"
VENDOR_PARTIALS = "vendor_partials"
MATCHED_LEDGER = "matched_ledger"
DELIVERED_LINES = "delivered_lines"
FINDINGS = "findings"


def quarter_period() -> Column:
    """Receipt quarter of each line; lines without receipt date by order date."""
    return F.coalesce(quarter_label(F.coalesce("rcvdt", "podt")), F.lit("undated"))


def year_period() -> Column:
    """Receipt year of each line; lines without receipt date by order date."""
    return F.coalesce(F.year(F.coalesce("rcvdt", "podt")).cast("string"), F.lit("undated"))


def write_partials(lines: DataFrame, root: str, delivery: str, source: str = "") -> None:
    """Audits one delivery of ledger lines and stores its receipt and vendor totals.

    Totals of several deliveries add up, also within a receipt. A delivery written
    again replaces its earlier version whole, receipts that it no longer has included.
    Until the commit at the end the earlier version stays valid."""
    version = commits.new_version()
    parts = audit.receipt_partials(audit.audit_lines(lines))
    for name, key in ((RECEIPT_PARTIALS, "receipts"), (VENDOR_PARTIALS, "vendors")):
        parts[key].write.parquet(os.path.join(root, name, f"version={version}"))
    commits.commit(lines.sparkSession, root, {delivery: version}, source)


def read_partials(lines: DataFrame, root: str, versions) -> dict:
    """Stored receipt and vendor totals of the given versions; only their folders are
    read. ``lines`` only gives the ledger's columns."""
    parts = audit.receipt_partials(audit.audit_lines(lines))
    found = {}
    for name, key in ((RECEIPT_PARTIALS, "receipts"), (VENDOR_PARTIALS, "vendors")):
        schema = T.StructType([*parts[key].schema.fields, T.StructField("version", T.StringType())])
        stored = lines.sparkSession.read.schema(schema).parquet(os.path.join(root, name))
        found[key] = stored.filter(F.col("version").isin(sorted(versions)))
    return found


def merged_receipts(lines: DataFrame, root: str) -> DataFrame:
    """Receipt totals from the valid version of every delivery under ``root``, equal to
    auditing all deliveries in one pass. ``lines`` only gives the ledger's columns."""
    parts = read_partials(lines, root, commits.valid_versions(lines.sparkSession, root).values())
    merged = audit.merge_receipt_partials(parts["receipts"], parts["vendors"])
    return audit.finish_receipts(merged["receipts"], merged["vendors"])


def deliver_quarters(lines: DataFrame, root: str, source: str, most: int | None = None) -> None:
    """Delivers ledger lines quarter by quarter, oldest first, each committed on its own.

    The lines are laid out by quarter once, so each quarter reads only its own. Quarters
    that ``source`` has committed already are skipped: after a stop the next call goes on
    at the first quarter not committed. ``most`` ends the call after so many quarters."""
    spark = lines.sparkSession
    staged = os.path.join(root, DELIVERED_LINES, f"source={source}")
    if not _exists(spark, os.path.join(staged, "_SUCCESS")):
        columns = [name for name in lines.columns if name in audit.RECEIPT_INPUTS]
        by_quarter = lines.select(*columns).withColumn("period", quarter_period())
        spread_by(by_quarter, ["period"]).write.mode("overwrite").partitionBy("period").parquet(staged)
    stored = spark.read.schema(T.StructType([*lines.schema.fields, T.StructField("period", T.StringType())])).parquet(staged)
    done = commits.committed_items(spark, root, source)
    waiting = sorted({row.period for row in stored.select("period").distinct().collect()} - done)
    for period in waiting[:most]:
        write_partials(stored.filter(F.col("period") == period).drop("period"), root, period, source)


def changed_receipts(lines: DataFrame, root: str, before: dict, after: dict, tolerance: float = config.REFUND_TOLERANCE) -> DataFrame:
    """Receipts whose due or paid amount moved by more than the tolerance between two
    states of a stored audit, or that only one state has.

    ``before`` and ``after`` name the valid version of each delivery, as by
    ``valid_versions``. Totals are merged again only for receipts of deliveries whose
    version changed, and for vendors whose source of paid amounts changed with them."""
    replaced = set(before.values()) ^ set(after.values())
    states = [read_partials(lines, root, versions.values()) for versions in (before, after)]
    vendors = [state["vendors"].groupBy("vendor_id").agg(F.max("vendor_has_receipt_paid").alias(side)) for state, side in zip(states, ("was", "is"))]
    switched = vendors[0].join(vendors[1], "vendor_id").filter("was != is").select("vendor_id")
    moved = read_partials(lines, root, replaced)["receipts"].select("vendor_id", "receipt_key")
    others = states[0]["receipts"].select("vendor_id", "receipt_key").join(switched, "vendor_id", "left_semi")
    touched = moved.unionByName(others).distinct()
    sides = []
    for state, side in zip(states, ("before", "after")):
        merged = audit.merge_receipt_partials(state["receipts"].join(touched, ["vendor_id", "receipt_key"], "left_semi"), state["vendors"])
        totals = audit.finish_receipts(merged["receipts"], merged["vendors"])
        sides.append(totals.select("vendor_id", "receipt_key", *[F.col(name).alias(f"{name}_{side}") for name in ("due", "paid", "variance")]))
    both = sides[0].join(sides[1], ["vendor_id", "receipt_key"], "full")
    still = [F.abs(F.col(f"{name}_after") - F.col(f"{name}_before")) <= tolerance for name in ("due", "paid")]
    names = [f"{name}_{side}" for name in ("due", "paid", "variance") for side in ("before", "after")]
    return both.filter(~F.coalesce(still[0] & still[1], F.lit(False))).select("vendor_id", "receipt_key", *names)


def index_by_period(lines: DataFrame, index: DataFrame, taxes: DataFrame) -> DataFrame:
    """The entries of the invoice index that lines of each year look for, with ``period``.
    Together they are hardly more than the ledger's own keys, however many years it has."""
    keyed = matching.ledger_with_tax_ids(lines.withColumn("period", year_period()), taxes)
    keys = F.array_compact(F.array(*[matching.index_key(key, tier) for tier, key in matching.TIERS]))
    return index.join(keyed.select("period", F.explode(keys).alias("key")).distinct(), "key")


def audit_by_period(lines: DataFrame, index: DataFrame, taxes: DataFrame, root: str, periods=None) -> None:
    """Matches and audits a large ledger year by year, each year committed on its own.

    Per year the matched lines and the receipt totals are written under ``root``;
    years already committed there are skipped, so a stopped run goes on where it
    stopped. ``periods`` limits the run to some years. ``index`` is the invoice
    index as by ``index_by_period`` and ``taxes`` the vendors' tax IDs, the same for every year."""
    spark = lines.sparkSession
    staged = lines.withColumn("period", year_period())
    done = commits.valid_versions(spark, root)
    for row in staged.select("period").distinct().orderBy("period").collect():
        if row.period in done or (periods is not None and row.period not in periods):
            continue
        part = staged.filter(F.col("period") == row.period)
        sought = index.filter(F.col("period") == row.period)
        matched = matching.fill_blanks(matching.match_invoices(matching.ledger_with_tax_ids(part, taxes), sought))
        path = os.path.join(root, MATCHED_LEDGER, f"period={row.period}")
        matched.select(*lines.columns).write.mode("overwrite").parquet(path)
        write_partials(spark.read.schema(lines.schema).parquet(path), root, row.period)


def matched_ledger(lines: DataFrame, root: str) -> DataFrame:
    """The matched lines of every year audited under ``root``."""
    return lines.sparkSession.read.schema(lines.schema).parquet(os.path.join(root, MATCHED_LEDGER)).select(*lines.columns)


def append_rows(rows: DataFrame, path: str) -> DataFrame:
    """Appends rows to a history table and returns the whole history."""
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def match_history_append(history_path: str, metrics: DataFrame, run_ts, origin: str) -> DataFrame:
    """Appends a run's match metrics with its time, origin and a number one above the
    last run's; returns the current view: one row per vendor, from its latest run, in
    numeric vendor order. Of runs with equal times, the one appended later counts."""
    spark = metrics.sparkSession
    number = -1
    if _exists(spark, history_path):
        number = spark.read.parquet(history_path).agg(F.max("run_number")).first()[0]
    rows = metrics.withColumns(
        {"run_ts": F.lit(run_ts).cast("timestamp"), "origin": F.lit(origin), "run_number": F.lit((-1 if number is None else number) + 1).cast("long")}
    )
    history = append_rows(rows, history_path)
    latest = history.groupBy("vendor_id").agg(F.max(F.struct("run_ts", "run_number"))["run_number"].alias("run_number"))
    current = history.join(latest, ["vendor_id", "run_number"])
    numeric = F.when(F.col("vendor_id").rlike(r"^[0-9]+$"), F.col("vendor_id").cast("decimal(38,0)"))
    return current.orderBy(numeric.asc_nulls_last(), F.col("vendor_id"))


def refresh_findings(catalog: DataFrame, delivered: DataFrame, cache_root: str) -> DataFrame:
    """Findings rows of every delivered file in ``catalog`` (``path``, ``fingerprint``), each
    with its file's fingerprint.

    Only rows of files that are new or whose fingerprint changed are read from
    ``delivered``; the filter names these files, so the scan can skip the others. They are
    kept under ``cache_root``, where the files read before are taken from. The catalog has
    one short row for each delivered file."""
    spark = catalog.sparkSession
    wanted = {row.path: row.fingerprint for row in catalog.select("path", "fingerprint").collect()}
    kept = {row.item: row for row in commits.read_log(spark, cache_root).collect()}
    changed = {path: print_ for path, print_ in wanted.items() if path not in kept or kept[path].source != print_}
    if changed:
        version = commits.new_version()
        fresh = delivered.filter(F.col("path").isin(sorted(changed)))
        fresh.write.parquet(os.path.join(cache_root, FINDINGS, f"version={version}"))
        commits.commit(spark, cache_root, dict.fromkeys(changed, version), changed)
    valid = commits.valid_versions(spark, cache_root)
    schema = T.StructType([*delivered.schema.fields, T.StructField("version", T.StringType())])
    if not wanted:
        return spark.createDataFrame([], schema).drop("version").withColumn("fingerprint", F.lit(""))
    current = spark.createDataFrame([(path, valid[path], print_) for path, print_ in wanted.items()], "path string, version string, fingerprint string")
    rows = spark.read.schema(schema).parquet(os.path.join(cache_root, FINDINGS)).filter(F.col("version").isin(sorted({valid[path] for path in wanted})))
    return rows.join(current, ["path", "version"]).select(*delivered.columns, "fingerprint")
