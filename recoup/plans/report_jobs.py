"""Findings, history and exception report jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup.functions import parse_number, receipt_key, round_even
from recoup.operators import reports
from recoup.sources.tables import DELIVERED, FINDINGS_HISTORY, PURCHASES, RUN_CATALOG, read_table


def _delivered(spark, root):
    return read_table(spark, root, DELIVERED)


def _catalog(spark, root):
    return read_table(spark, root, RUN_CATALOG)


def authoritative_runs(spark: SparkSession, root: str) -> DataFrame:
    """Delivered runs that count per vendor folder."""
    return reports.authoritative_runs(_catalog(spark, root))


def findings_read(spark: SparkSession, root: str) -> DataFrame:
    """Delivered claim rows with a vendor and a numeric variance."""
    return reports.findings_read(_delivered(spark, root)).select(
        "path", "vendor_folder", "period", "proveedor", "folio", "variance"
    )


def findings_detail(spark: SparkSession, root: str) -> DataFrame:
    """Delivered claims with year, quarter, claimable amount and reason."""
    return reports.findings_detail(_delivered(spark, root)).select(
        "path", "folio", F.col("year").cast("int"), F.col("quarter").cast("int"), "claimable", "reason"
    )


def refund_totals_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered run: refunds applied and first and last refund date."""
    return reports.refund_totals(_delivered(spark, root))


def _authoritative_detail(spark, root):
    chosen = reports.authoritative_claims(_delivered(spark, root), _catalog(spark, root))
    return reports.findings_detail(chosen)


def findings_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Claims and claimable amount per vendor, year, quarter and reason."""
    out = reports.findings_by_period(_authoritative_detail(spark, root))
    return out.select(
        "proveedor", F.col("year").cast("int"), F.col("quarter").cast("int"), "reason", "claims", "claimable"
    )


def vendor_findings_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per audited vendor, ordered by claimable amount."""
    return reports.vendor_summary(_authoritative_detail(spark, root), _catalog(spark, root))


def summary_as_history(summary: DataFrame) -> DataFrame:
    """A vendor summary in the shape of the findings history. The vendor is the number
    its folder starts with, so vendors whose claims fell to zero are there too."""
    number = F.regexp_extract("vendor_folder", "^[0-9]+", 0)
    return summary.select(
        F.when(number != "", number).otherwise(F.col("vendor_id")).alias("proveedor"),
        F.col("vendor_name").alias("nombre"),
        F.col("receipts").alias("recibos"),
        F.col("claimable").alias("monto_reclamable"),
        F.col("compensated").alias("monto_compensado"),
        F.col("detected").alias("monto_detectado"),
        F.col("run_path").alias("archivo"),
    ).filter(F.col("proveedor").isNotNull())


def findings_history_append(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows the findings history gains: vendors that are new or moved by
    0.01 or more. The run time is the latest generation time in the catalog."""
    catalog = _catalog(spark, root)
    summary = summary_as_history(vendor_findings_summary(spark, root))
    run_ts = catalog.agg(F.max("generated_at")).first()[0]
    return reports.history_changes(read_table(spark, root, FINDINGS_HISTORY), summary, run_ts)


def findings_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor in the history: first and latest claimable amount, change, revisions."""
    return reports.findings_drift(read_table(spark, root, FINDINGS_HISTORY))


def delivered_block_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One delivered file per vendor folder and period block."""
    return reports.dedupe_blocks(_catalog(spark, root))


def exception_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: gross variance, distinct invoices, orders and receipts, with a TOTAL row."""
    return reports.exception_summary(reports.findings_read(_delivered(spark, root)))


def exception_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, receipt and store: orders and invoices as text, variance and rows."""
    return reports.exception_detail(reports.findings_read(_delivered(spark, root)))


def vendor_period_span(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's delivered block years as one 'min-max' span."""
    return reports.period_span(_catalog(spark, root))


def reviewed_list(delivered: DataFrame) -> DataFrame:
    """Distinct reviewed receipts (folio, receipt date)."""
    return delivered.select("folio", "fec_recibo").distinct()


def reviewed_detail(lines: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Ledger lines behind a reviewed claim list, matched on receipt key and
    receipt date, since receipt numbers get reused. Lines whose key matches but
    whose date does not are left out and counted as collisions per folio."""
    keyed = lines.select("line_seq", receipt_key("strnbr", "rcvnbr").alias("folio"), "rcvdt")
    folios = reviewed.select("folio").distinct()
    candidates = keyed.join(folios, "folio", "left_semi")
    on_date = [candidates.folio == reviewed.folio, candidates.rcvdt == reviewed.fec_recibo]
    matched = candidates.join(reviewed, on_date, "left_semi")
    left_out = candidates.join(reviewed, on_date, "left_anti")
    collisions = left_out.groupBy("folio").agg(F.count(F.lit(1)).alias("collisions"))
    quarter = F.concat(F.year("rcvdt").cast("string"), F.lit("-T"), F.quarter("rcvdt").cast("string"))
    return matched.join(collisions, "folio", "left").select(
        "line_seq",
        "folio",
        "rcvdt",
        quarter.alias("quarter"),
        F.coalesce("collisions", F.lit(0)).cast("bigint").alias("collisions"),
    )


def reviewed_claim_detail(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines behind the delivered (reviewed) claim list."""
    detail = reviewed_detail(read_table(spark, root, PURCHASES), reviewed_list(_delivered(spark, root)))
    return detail.select("line_seq", "folio", "quarter", "collisions")


def yearly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt year: reviewed receipts, detail lines, receipts without detail,
    adjusted variance and quarters present."""
    delivered = _delivered(spark, root)
    value = F.coalesce(F.col("diferencia_ajustada"), parse_number("diferencia"), F.lit(0.0))
    receipts = delivered.groupBy("folio", "fec_recibo").agg(F.max(value).alias("variance"))
    detail = reviewed_detail(read_table(spark, root, PURCHASES), reviewed_list(delivered))
    per_receipt = detail.groupBy("folio", F.col("rcvdt").alias("fec_recibo")).agg(F.count(F.lit(1)).alias("lines"))
    joined = receipts.join(per_receipt, ["folio", "fec_recibo"], "left")
    out = joined.groupBy(F.year("fec_recibo").alias("year")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum(F.coalesce("lines", F.lit(0))).alias("detail_lines"),
        F.count_if(F.col("lines").isNull()).alias("receipts_without_detail"),
        F.sum("variance").alias("adjusted_variance"),
        F.array_sort(F.collect_set(F.concat(F.lit("T"), F.quarter("fec_recibo").cast("string")))).alias("quarters"),
    )
    return out.select(
        F.col("year").cast("int"),
        F.col("receipts").cast("bigint"),
        F.col("detail_lines").cast("bigint"),
        F.col("receipts_without_detail").cast("bigint"),
        round_even(F.col("adjusted_variance"), 2).alias("adjusted_variance"),
        "quarters",
    )
