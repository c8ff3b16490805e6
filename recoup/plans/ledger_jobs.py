"""Ledger jobs: each reads the input tables under ``root`` and returns one table.

Every function takes ``(spark, root)`` where ``root`` is the folder holding
the input tables (one Parquet dataset per table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup import config
from recoup.operators import audit, ledger
from recoup.operators.scope import plan_years
from recoup.sources.tables import AUDIT_PLAN, PURCHASES, PURCHASES_RECENT, read_purchases, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PURCHASES)


def audit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger line audited at the lower of system and invoiced cost."""
    return audit.audit_lines(_lines(spark, root)).select("line_seq", *audit.AUDIT_COLUMNS)


def receipt_variance(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and receipt: audited amount due, amount paid and variance."""
    return audit.receipt_variance(audit.audit_lines(_lines(spark, root)))


def invoice_variance(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, store and invoice: audited amount due, amount paid and variance."""
    return audit.invoice_variance(audit.audit_lines(_lines(spark, root)))


def legacy_control_columns(spark: SparkSession, root: str) -> DataFrame:
    """Legacy control figures beside each line; they never feed claims."""
    return audit.control_columns(_lines(spark, root)).select(
        "line_seq",
        "qty_gap",
        "discount_pct",
        "system_unit_cost",
        "best_cost",
        "best_amount",
        "cost_gap",
        "piece_cost",
        "group_amount",
    )


def undated_year_imputation(spark: SparkSession, root: str) -> DataFrame:
    """A year for every line, undated ones from their receipt, invoice or neighbours."""
    return ledger.impute_year(_lines(spark, root))


def claim_selection(spark: SparkSession, root: str) -> DataFrame:
    """Receipts to claim per vendor, by auditor labels or by variance above 1."""
    receipts = audit.receipt_totals(audit.audit_lines(_lines(spark, root)))
    return audit.select_claims(receipts).select("vendor_id", "receipt_key", "variance", "rule")


def claims_by_receipt(spark: SparkSession, root: str) -> DataFrame:
    """One claim row per selected receipt, from its first line."""
    receipts = audit.receipt_totals(audit.audit_lines(_lines(spark, root)))
    return audit.claims_by_receipt(audit.select_claims(receipts))


def tax_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose copied VAT or excise differs from the tax backed out of the total."""
    return audit.tax_cross_check(_lines(spark, root))


def vendor_purchase_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines per vendor."""
    return ledger.vendor_volumes(_lines(spark, root)).select("vendor_id", F.col("lines").cast("bigint"))


def code_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned code columns of every ledger line."""
    return ledger.code_normalization(_lines(spark, root))


def ledger_date_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Text date columns of the ledger as dates, with the columns that failed."""
    return ledger.ledger_dates(_lines(spark, root))


def receipt_keys(spark: SparkSession, root: str) -> DataFrame:
    """Receipt key, store+receipt and invoice group key of every line."""
    return ledger.receipt_keys(_lines(spark, root))


def ledger_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """Barcode, strong and weak invoice match keys of each ledger line."""
    return ledger.ledger_match_keys(_lines(spark, root))


def receipt_quarter_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Receipt quarter of each line, clipped to the audit range."""
    return ledger.receipt_quarters(_lines(spark, root), config.AUDIT_START, config.AUDIT_END)


def vendor_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's audit period label from the receipt years in its ledger."""
    return ledger.period_labels(_lines(spark, root), "2020-01-01", "2026-01-01")


def pending_invoice_data(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines still lacking any electronic-invoice field."""
    return ledger.pending_invoice_data(_lines(spark, root))


def vendor_tax_id_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's tax ID from its own ledger lines."""
    return ledger.vendor_tax_ids(_lines(spark, root))


def year_scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines inside the years the plan asks to audit for their vendor."""
    years = plan_years(read_table(spark, root, AUDIT_PLAN))
    return ledger.year_scope(_lines(spark, root), years).select("line_seq")


# The receipt years each purchase database is trusted for, and the days audits ask for.
TRUSTED_YEARS = {PURCHASES: (2020, 2024), PURCHASES_RECENT: (2025, 2026)}
AUDITED_DAYS = ("2020-01-01", "2026-03-31")


def purchase_source_union(spark: SparkSession, root: str) -> DataFrame:
    """The purchase ledger of two databases as one, each only for its trusted years."""
    sources = [(name, read_table(spark, root, name), *years) for name, years in TRUSTED_YEARS.items()]
    return read_purchases(sources, *AUDITED_DAYS).select(
        "source", "line_seq", "vndnbr", "strnbr", "rcvnbr", "rcvdt", "can_rec", "ctouni", "paynetamt", "tot_pagado_ne"
    )
