"""End-to-end audit runs: each reads the input tables under ``root``, writes its
deliverables under a fresh folder of the session's shared checkpoint root and
returns its main table as read back from what it wrote.

Deliverables are Parquet tables partitioned by vendor, so one vendor's
package can be handed over on its own; a rerun of a job writes a new folder
and never touches another run's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup import config
from recoup.operators import audit, matching, quality, reports
from recoup.operators.common import join_small, materialize, spread_by
from recoup.operators.ledger import vendor_id, with_receipt_keys, year_scope
from recoup.operators.scope import plan_years, resolved_tax_ids, wanted_pairs
from recoup.plans.audit_chain import claim_table, claims_chain
from recoup.plans.matching_jobs import rollup_metrics
from recoup.plans.report_jobs import summary_as_history
from recoup.sources import lake as lake_io
from recoup.sources import ledger_io
from recoup.sources.edited import as_ledger, conform_ledger, parts_without_header, read_edited_parts
from recoup.sources.tables import (
    ARCHIVES,
    AUDIT_PLAN,
    DELIVERED,
    EDITED_PARTS,
    FINDINGS_HISTORY,
    INVOICES,
    PAYMENTS,
    PURCHASES,
    PURCHASES_RECENT,
    RUN_CATALOG,
    VENDOR_TAX_IDS,
    new_run_dir,
    read_table,
    table_path,
)
from recoup.streaming import arrivals, commits, incremental


def _write(df: DataFrame, path: str, by=("vendor_id",)) -> DataFrame:
    """Writes a table partitioned by ``by`` (not partitioned when empty) and
    reads it back with its own schema, so partition values keep their text
    form. Reading back cuts the lineage: later outputs start from the written
    files, not from recomputing (or re-running after a lost executor) the plan
    that made them."""
    if by:
        spread_by(df, by).write.mode("overwrite").partitionBy(*by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _write_by_vendor(df: DataFrame, path: str) -> DataFrame:
    """Writes one audit table with rows sorted by vendor inside each file.

    The tables of a package are small next to the ledger (one row per claim,
    refund or vendor, and the lines of claimed receipts), so they are not split
    into a folder per vendor, which would write hundreds of tiny files per
    table. Parquet keeps min and max of vendor_id per row group, so reading one
    vendor's package with a filter on vendor_id skips the other vendors' rows.
    """
    return _write(df.sortWithinPartitions("vendor_id"), path, by=())


def write_package(result, out_root: str, metrics: DataFrame | None = None) -> DataFrame:
    """Writes the four audit tables (totals, claims, refund log, detail) and the
    match metrics; returns the claims as written."""
    surviving = claim_table(result.surviving)
    _write_by_vendor(result.totals, os.path.join(out_root, "totals"))
    _write_by_vendor(result.log, os.path.join(out_root, "refund_log"))
    _write_by_vendor(result.detail, os.path.join(out_root, "detail"))
    if metrics is not None:
        _write_by_vendor(metrics, os.path.join(out_root, "match_metrics"))
    return _write_by_vendor(surviving, os.path.join(out_root, "claims"))


def gate_vendors(lines: DataFrame, invoices: DataFrame, plan: DataFrame,
                 taxes: DataFrame, minimum: float = config.MIN_INVOICE_COVERAGE) -> DataFrame:
    """Vendors due for matching: matched when the lake has candidate lines for
    them; else passed when at least ``minimum`` of their lines already carry a
    nonzero invoice cost, else rejected (they go to a rejects table and the
    other vendors continue). ``taxes`` are the vendors' tax IDs. An invoice line is
    a candidate when a due vendor of its own tax ID has its barcode and invoice.

    Line-level work is two aggregations (candidate invoice lines per tax ID,
    lines and coverage per vendor); everything after joins per-vendor rows."""
    due = wanted_pairs(plan).select(F.col("prov").cast("string").alias("vendor_id")).distinct()
    due_lines = lines.withColumn("vendor_id", vendor_id()).join(due, "vendor_id", "left_semi")
    per_tax = matching.candidates_per_tax_id(
        matching.chosen_invoice_lines(invoices), matching.ledger_with_tax_ids(due_lines, taxes)
    )
    per_vendor = due_lines.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(quality.invoice_cost_present().cast("double")).alias("coverage"),
    )
    out = per_vendor.join(taxes, "vendor_id", "left").join(per_tax, "tax_id", "left").withColumn(
        "candidate_lines", F.coalesce("candidate_lines", F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("candidate_lines") > 0, F.lit("match"))
        .when(F.col("coverage") >= minimum, F.lit("pass"))
        .otherwise(F.lit("reject"))
    )
    return out.select(
        "vendor_id",
        "tax_id",
        F.col("lines").cast("bigint"),
        (F.rint(F.col("coverage") * 1e4) / 1e4).alias("coverage"),
        "candidate_lines",
        status.alias("status"),
    )


def coverage_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or reject vendors due for matching that have no candidate invoice lines."""
    lines = read_table(spark, root, PURCHASES)
    return gate_vendors(
        lines, read_table(spark, root, INVOICES), read_table(spark, root, AUDIT_PLAN), matching.resolved_tax_ids(lines)
    )


# First year whose quarters the newer purchase database delivers again.
CORRECTED_FROM = 2025
# Audit files generated from this day on count as newly arrived in the report of changes.
LATEST_FILES_FROM = "2026-03-01"
LEDGER_MATCH_OUTPUT = ("match_tier", "cells_filled")


def scoped_match(lines: DataFrame, invoices: DataFrame, match_pairs: DataFrame, taxes: DataFrame) -> DataFrame:
    """Matches only lines of the (vendor, year) pairs chosen for matching; other
    lines pass through untouched, with no tax ID, no match tier and no cells
    filled. One pass over the ledger: the scope flag blanks the match keys of
    lines out of scope instead of splitting the ledger and putting it back."""
    keyed = lines.withColumns({"vendor_id": vendor_id(), "_year": F.year("rcvdt")})
    pairs = match_pairs.select("vendor_id", F.col("year").alias("_year"), F.lit(True).alias("_in_scope")).distinct()
    keyed = join_small(keyed, pairs, ["vendor_id", "_year"], "left").withColumn(
        "_in_scope", F.coalesce(F.col("_in_scope"), F.lit(False))
    )
    matched = matching.fill_blanks(
        matching.match_ledger(keyed, invoices, taxes, scope="_in_scope"), scope="_in_scope"
    )
    return matched.select(*lines.columns, "vendor_id", "tax_id", *LEDGER_MATCH_OUTPUT)


def full_audit(lines: DataFrame, invoices: DataFrame, payments: DataFrame, plan: DataFrame,
               tax_ids: DataFrame | None, out_root: str, settings: config.AuditSettings | None = None) -> dict:
    """The whole audit for all vendors in one plan: scope the plan years, gate
    coverage, match the years due for matching, audit, net refunds and claim."""
    settings = settings or config.AuditSettings()
    scoped = year_scope(lines, plan_years(plan))
    fallback = None
    if tax_ids is not None:
        fallback = resolved_tax_ids(tax_ids).select(F.col("prov").cast("string").alias("vendor_id"), "tax_id")
    taxes = matching.resolved_tax_ids(lines, fallback)
    gate = materialize(gate_vendors(scoped, invoices, plan, taxes, settings.min_invoice_coverage))
    rejected = gate.filter(F.col("status") == "reject").select("vendor_id")
    kept = scoped.withColumn("_vendor", vendor_id()).join(
        rejected.withColumnRenamed("vendor_id", "_vendor"), "_vendor", "left_anti"
    ).drop("_vendor")
    match_pairs = wanted_pairs(plan).select(F.col("prov").cast("string").alias("vendor_id"), F.col("anio").alias("year"))
    # The matched ledger feeds the metrics and every audit output; it is written
    # once under the run folder and read back, so matching runs once.
    matched = _write(scoped_match(kept, invoices, match_pairs, taxes), os.path.join(out_root, "ledger"), by=())
    metrics = matching.match_metrics(matched.filter(F.col("tax_id").isNotNull()))
    ledger_cols = [c for c in lines.columns]
    result = claims_chain(matched.select(*ledger_cols), payments, settings)
    claims = write_package(result, out_root, metrics)
    _write(gate.filter(F.col("status") == "reject"), os.path.join(out_root, "rejected_vendors"))
    return {"claims": claims, "result": result, "metrics": metrics, "gate": gate}


def vendor_audit_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole audit for all vendors: match invoices, audit lines, net refunds,
    select claims; writes totals, claims, refund log and detail."""
    out = full_audit(
        read_table(spark, root, PURCHASES),
        read_table(spark, root, INVOICES),
        read_table(spark, root, PAYMENTS),
        read_table(spark, root, AUDIT_PLAN),
        read_table(spark, root, VENDOR_TAX_IDS),
        new_run_dir(spark, "vendor_audit_run"),
    )
    return out["claims"]


def invoice_match_run(spark: SparkSession, root: str) -> DataFrame:
    """Matches every ledger line, fills blank invoice fields, derives amounts, writes
    the matched ledger and the match metrics per vendor and returns the metrics.
    ``due_lines`` counts the lines of years the plan wants matched."""
    out_root = new_run_dir(spark, "invoice_match_run")
    lines = read_table(spark, root, PURCHASES)
    matched = matching.fill_blanks(matching.match_ledger(lines, read_table(spark, root, INVOICES)))
    written = _write(
        matched.select(*lines.columns, "vendor_id", "tax_id", *LEDGER_MATCH_OUTPUT), os.path.join(out_root, "ledger"), by=()
    )
    due = wanted_pairs(read_table(spark, root, AUDIT_PLAN)).select(
        F.col("prov").cast("string").alias("vendor_id"), F.col("anio").alias("year")
    ).distinct()
    per_year = written.groupBy("vendor_id", F.year("rcvdt").alias("year")).agg(F.count(F.lit(1)).alias("lines"))
    due_lines = per_year.join(due, ["vendor_id", "year"]).groupBy("vendor_id").agg(F.sum("lines").alias("due_lines"))
    metrics = matching.match_metrics(written).join(due_lines, "vendor_id", "left").fillna(0, "due_lines")
    return _write_by_vendor(metrics, os.path.join(out_root, "match_metrics"))


def claims_validation_run(spark: SparkSession, root: str) -> DataFrame:
    """From the audited ledger: select overpaid receipts, net refunds, drop settled
    claims and write claims, refund log and detail; returns the claims."""
    result = claims_chain(read_table(spark, root, PURCHASES), read_table(spark, root, PAYMENTS))
    return write_package(result, new_run_dir(spark, "claims_validation_run"))


def reaudit(edited: DataFrame) -> DataFrame:
    """Recomputes the audited values and the receipt and invoice totals of an
    edited ledger without matching again. Edited inputs count, payments included, as
    they stay as they are; only audited columns are overwritten, so running it
    twice changes nothing."""
    derived = ("has_invoice", "audited_cost", "audited_vat_rate", "audited_excise_rate", "audited_amount",
               "receipt_due", "receipt_paid", "receipt_variance", "invoice_due", "invoice_paid", "invoice_variance",
               "vendor_id", "receipt_key", "store_receipt", "invoice_key")
    base = edited.drop(*[c for c in derived if c in edited.columns])
    audited = audit.audit_lines(base)
    stamped = audit.stamp_totals(audited, audit.receipt_totals(audited), audit.invoice_totals(audited))
    return stamped.select(*base.columns, *[c for c in derived if c not in base.columns])


def ledger_reaudit(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed audited values and receipt and invoice totals of the ledger."""
    return reaudit(conform_ledger(read_table(spark, root, PURCHASES))).select(
        "line_seq", "vendor_id", "receipt_key", "invoice_key", "audited_cost", "audited_amount",
        "receipt_due", "receipt_paid", "receipt_variance", "invoice_due", "invoice_paid", "invoice_variance",
    )


def edited_ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reads the ledger parts that auditors edited as one ledger, audits it again and writes
    it; parts without header are listed apart. Returns each line with its receipt's totals."""
    out_root = new_run_dir(spark, "edited_ledger")
    records = _write(read_edited_parts(read_table(spark, root, EDITED_PARTS)), os.path.join(out_root, "records"), by=())
    parts_without_header(records).write.parquet(os.path.join(out_root, "parts_without_header"))
    audited = audit.audit_lines(as_ledger(records))
    totals = audit.receipt_variance(audited).drop("lines")
    written = _write(with_receipt_keys(audited).join(totals, ["vendor_id", "receipt_key"], "left"), os.path.join(out_root, "ledger"), by=())
    return written.select("path", "line_no", "vendor_id", "receipt_key", "audited_cost", "audited_amount", "due", "paid", "variance")


def matched_audit(spark: SparkSession, root: str):
    """The audit of the whole ledger, every line matched to its invoice first. The matched
    ledger is kept with the columns that claims and their detail are made from."""
    lines = read_table(spark, root, PURCHASES)
    filled = matching.fill_blanks(matching.match_ledger(lines, read_table(spark, root, INVOICES)))
    ledger = _write(filled.select(*audit.CLAIM_INPUTS), os.path.join(new_run_dir(spark, "matched_audit"), "ledger"), by=())
    return claims_chain(ledger, read_table(spark, root, PAYMENTS))


def period_chunked_audit_resume(spark: SparkSession, root: str) -> DataFrame:
    """Matches and audits the ledger year by year, stops after the first half of the
    years and resumes, then claims from the merged totals; the result equals the
    audit in one pass."""
    lines = read_table(spark, root, PURCHASES)
    out_root = new_run_dir(spark, "period_chunked_audit")
    taxes = matching.resolved_tax_ids(lines)
    index = incremental.index_by_period(lines, matching.chosen_index(read_table(spark, root, INVOICES)), taxes)
    index = _write(index, os.path.join(out_root, "index"), by=("period",))
    years = sorted(row[0] for row in lines.select(incremental.year_period()).distinct().collect())
    incremental.audit_by_period(lines, index, taxes, out_root, periods=years[: len(years) // 2])
    incremental.audit_by_period(lines, index, taxes, out_root)
    receipts = materialize(incremental.merged_receipts(lines, out_root))
    ledger = incremental.matched_ledger(lines, out_root)
    return claim_table(claims_chain(ledger, read_table(spark, root, PAYMENTS), receipts=receipts).surviving)


def claims_against_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Claims of a whole new audit beside those delivered before, receipt by receipt."""
    current = matched_audit(spark, root).surviving.select("vendor_id", "receipt_key", "adjusted_variance")
    delivered = reports.authoritative_claims(read_table(spark, root, DELIVERED), read_table(spark, root, RUN_CATALOG))
    return reports.claims_compared(reports.findings_detail(delivered), current)


def incremental_period_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stores the audit of all quarters but the latest, then adds the latest quarter's
    lines by merging totals; returns the receipt totals, equal to re-auditing the
    whole ledger."""
    lines = read_table(spark, root, PURCHASES)
    out_root = new_run_dir(spark, "incremental_period_audit")
    day = F.coalesce("rcvdt", "podt")
    latest = F.lit(lines.agg(F.max(F.trunc(day, "quarter"))).first()[0])
    newest = F.coalesce(day >= latest, F.lit(False))
    incremental.write_partials(lines.filter(~newest), out_root, "stored")
    incremental.write_partials(lines.filter(newest), out_root, "latest")
    receipts = incremental.merged_receipts(lines, out_root)
    return receipts.select("vendor_id", "receipt_key", "lines", "due", "paid", "variance")


def quarterly_audit_correction(spark: SparkSession, root: str) -> DataFrame:
    """Stores the audit of the ledger quarter by quarter, then replaces every quarter from
    2025 on by its lines in the newer database; returns the receipts that changed."""
    lines, recent = read_table(spark, root, PURCHASES), read_table(spark, root, PURCHASES_RECENT)
    out_root = new_run_dir(spark, "quarterly_audit")
    incremental.deliver_quarters(lines, out_root, "ledger")
    before = commits.valid_versions(spark, out_root)
    corrected = incremental.quarter_period() >= F.lit(f"{CORRECTED_FROM}-T1")
    incremental.deliver_quarters(recent.select(*lines.columns).filter(corrected), out_root, "recent")
    # A quarter that the newer database doesn't have at all has no lines any more.
    gone = {period for period in before if period >= f"{CORRECTED_FROM}-T1"} - commits.committed_items(spark, out_root, "recent")
    for period in sorted(gone):
        incremental.write_partials(recent.select(*lines.columns).limit(0), out_root, period, "recent")
    return incremental.changed_receipts(lines, out_root, before, commits.valid_versions(spark, out_root))


def ledger_extract(spark: SparkSession, root: str) -> DataFrame:
    """Conforms the ledger, parses its dates and writes it split by vendor and
    quarter with the pending invoice-data list; returns the written lines."""
    out_root = new_run_dir(spark, "ledger_extract")
    written = ledger_io.write_extract(read_table(spark, root, PURCHASES), out_root, resume=True)
    return written.select(
        "line_seq", "vendor_id", "period", "receipt_date", "invoice_date", "pay_date", "missing_invoice_data"
    )


def ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarterly extract, then merges each vendor's quarters into one
    table per year with the short delivery column list."""
    out_root = new_run_dir(spark, "ledger_compaction")
    extract = ledger_io.write_extract(read_table(spark, root, PURCHASES), out_root)
    return ledger_io.compact_extract(extract, out_root, by_year=True)


def invoice_lake_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the downloaded invoice lines into a lake partitioned by tax ID, year
    and request; returns the lake as read back."""
    lines = read_table(spark, root, INVOICES)
    lake_root = os.path.join(new_run_dir(spark, "invoice_lake"), "lake")
    lake_io.write_lake(lines, lake_root)
    schema = lake_io.conform_invoice_lines(lines).schema
    lake = lake_io.read_lake(spark, lake_root, schema)
    return lake.select(
        "tax_id", "year", "request_id", "zip_name", "csv_name", "series", "number", "barcode",
        "valor_unitario", "uuid",
    )


def archive_lake_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the downloaded ZIP archives into a lake partitioned by tax ID, year and
    request, damaged ones listed apart; returns the lake as read back."""
    lake = lake_io.load_archives(read_table(spark, root, ARCHIVES), new_run_dir(spark, "archive_lake"))
    return lake.select(
        "tax_id", "year", "request_id", "csv_name", "series", "number", "barcode", "valor_unitario", "uuid", "problem"
    )


def archive_arrival_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Loads the downloaded archives as a stream, each once, and returns the inventory
    per tax ID kept along with them."""
    path = table_path(root, ARCHIVES)
    # As a pattern, the path may name a folder of files or one file; a stream takes only folders otherwise.
    archives = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    out_root = new_run_dir(spark, "archive_arrivals")
    arrivals.load_arrivals(archives, out_root)
    return arrivals.inventory(spark, out_root)


def extract_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """All records of all downloaded archives in one table, whatever columns each file has,
    written with a summary of its members."""
    out_root = new_run_dir(spark, "extract_consolidation")
    records = _write(lake_io.read_extracts(read_table(spark, root, ARCHIVES)), os.path.join(out_root, "records"), by=())
    lake_io.extract_summary(records).write.parquet(os.path.join(out_root, "members"))
    return records.filter("not is_header").drop("is_header")


def archive_invoice_match(spark: SparkSession, root: str) -> DataFrame:
    """Matches the ledger against the lake that the downloaded archives were loaded
    into: each line with its tier, invoiced unit cost and invoice ID."""
    lake = lake_io.load_archives(read_table(spark, root, ARCHIVES), new_run_dir(spark, "archive_match"))
    return matching.matched_values(
        matching.match_ledger(read_table(spark, root, PURCHASES), lake_io.as_invoice_lines(lake))
    )


def sync_targets_of_plan(plan: DataFrame, tax_ids: DataFrame) -> DataFrame:
    """(tax ID, year) targets: plan rows to download and run whose vendor has a tax ID."""
    return wanted_pairs(plan).join(resolved_tax_ids(tax_ids), "prov").select(
        "tax_id", F.col("anio").alias("year")
    ).distinct()


def target_subset_sync(spark: SparkSession, root: str) -> DataFrame:
    """Copies the chosen download of each target tax ID and year to an empty
    destination; reports copied, skipped and missing pairs."""
    dest = new_run_dir(spark, "target_subset")
    targets = sync_targets_of_plan(read_table(spark, root, AUDIT_PLAN), read_table(spark, root, VENDOR_TAX_IDS))
    return lake_io.sync_targets(read_table(spark, root, INVOICES), targets, dest)


def _latest_run_time(catalog: DataFrame):
    return catalog.agg(F.max("generated_at")).first()[0]


def findings_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the differences report from delivered files through the refresh
    cache, and appends changed vendors to a copy of the findings history.
    Returns the vendor summary."""
    out_root = new_run_dir(spark, "findings_refresh")
    catalog = read_table(spark, root, RUN_CATALOG)
    rows = incremental.refresh_findings(catalog, read_table(spark, root, DELIVERED), os.path.join(out_root, "cache"))
    detail = reports.findings_detail(reports.authoritative_claims(rows.drop("fingerprint"), catalog))
    summary = reports.vendor_summary(detail, catalog)
    written = _write(summary.withColumn("vendor_key", F.coalesce("vendor_id", F.lit(""))),
                     os.path.join(out_root, "summary"), by=())
    history_path = os.path.join(out_root, "findings_history")
    read_table(spark, root, FINDINGS_HISTORY).write.mode("overwrite").parquet(history_path)
    history = spark.read.parquet(history_path)
    changes = reports.history_changes(history, summary_as_history(summary), _latest_run_time(catalog))
    incremental.append_rows(materialize(changes), history_path)
    return written.drop("vendor_key")


def findings_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Builds the differences report twice, before and after the latest audit files arrived.
    The second one reads only files that the first didn't. Returns the vendors whose
    figures moved, as appended to a copy of the findings history."""
    out_root = new_run_dir(spark, "findings_changes")
    catalog, delivered = read_table(spark, root, RUN_CATALOG), read_table(spark, root, DELIVERED)
    known = catalog.filter(F.col("generated_at") < F.lit(LATEST_FILES_FROM).cast("timestamp"))
    states = []
    for files in (known, catalog):
        chosen = files.join(reports.authoritative_runs(files).select("path"), "path", "left_semi")
        rows = incremental.refresh_findings(chosen, delivered, os.path.join(out_root, "cache"))
        states.append(materialize(reports.report_figures(files, rows.drop("fingerprint"))))
    changes = _write(reports.report_changes(*states, known), os.path.join(out_root, "changes"), by=())
    history = os.path.join(out_root, "findings_history")
    read_table(spark, root, FINDINGS_HISTORY).write.parquet(history)
    incremental.append_rows(reports.changes_as_history(changes, catalog, _latest_run_time(catalog)), history)
    return changes


def exception_report_build(spark: SparkSession, root: str) -> DataFrame:
    """Builds the exception report from one delivered file per vendor and block:
    writes the per-vendor summary with its TOTAL row and the per-receipt detail;
    returns the summary."""
    out_root = new_run_dir(spark, "exception_report")
    blocks = reports.dedupe_blocks(read_table(spark, root, RUN_CATALOG)).select("path")
    rows = reports.findings_read(read_table(spark, root, DELIVERED).join(blocks, "path", "left_semi"))
    summary = reports.exception_summary(rows)
    detail = reports.exception_detail(rows)
    detail.write.mode("overwrite").parquet(os.path.join(out_root, "detail"))
    summary.write.mode("overwrite").parquet(os.path.join(out_root, "summary"))
    return spark.read.parquet(os.path.join(out_root, "summary"))


def match_history_append(spark: SparkSession, root: str) -> DataFrame:
    """Appends this run's per-vendor match metrics (with origin) to the match
    history and returns the current view, the latest run per vendor."""
    out_root = new_run_dir(spark, "match_history")
    lines = read_table(spark, root, PURCHASES)
    filled = matching.fill_blanks(matching.match_ledger(lines, read_table(spark, root, INVOICES)))
    per_year = matching.match_metrics(filled.withColumn("year", F.year("rcvdt")), by=("vendor_id", "year"))
    metrics = rollup_metrics(per_year)
    run_ts = _latest_run_time(read_table(spark, root, RUN_CATALOG))
    return incremental.match_history_append(os.path.join(out_root, "history"), metrics, run_ts, "invoice_match")

