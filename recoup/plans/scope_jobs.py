"""Audit scope and download-planning jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoup.operators import quality, scope
from recoup.plans.matching_jobs import coverage_uplift
from recoup.sources.tables import (
    AUDIT_PLAN,
    DOWNLOAD_LOG,
    DOWNLOAD_REQUESTS,
    INVOICES,
    PLAN_VOLUMES,
    RUN_CATALOG,
    VENDOR_PRIORITY,
    VENDOR_TAX_IDS,
    new_run_dir,
    read_table,
)


def _with_side_table(main: DataFrame, side: DataFrame, job: str, side_name: str) -> DataFrame:
    """Writes ``side`` as its own table under a fresh run folder of ``job`` and
    returns ``main``; both derive from the same inputs."""
    side.write.mode("overwrite").parquet(f"{new_run_dir(main.sparkSession, job)}/{side_name}")
    return main


def _plan_inputs(spark, root):
    return (
        read_table(spark, root, AUDIT_PLAN),
        read_table(spark, root, VENDOR_TAX_IDS),
        read_table(spark, root, INVOICES),
    )


def plan_conform(spark: SparkSession, root: str) -> DataFrame:
    """Plan rows with a vendor, each action reduced to its verb."""
    return scope.conform_plan(read_table(spark, root, AUDIT_PLAN))


def download_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, the plan years the invoice lake lacks, by priority; the
    vendors due for download without a tax ID are written as a table apart."""
    out = scope.download_backlog(*_plan_inputs(spark, root), read_table(spark, root, VENDOR_PRIORITY))
    return _with_side_table(out["backlog"], out["no_tax_id"], "download_backlog", "vendors_without_tax_id")


def vendors_without_tax_id(spark: SparkSession, root: str) -> DataFrame:
    """Vendors due for download that have no tax ID."""
    out = scope.download_backlog(*_plan_inputs(spark, root), read_table(spark, root, VENDOR_PRIORITY))
    return out["no_tax_id"]


def coverage_status(spark: SparkSession, root: str) -> DataFrame:
    """Each wanted vendor-year downloaded, pending or without tax ID; the count
    of pending pairs per year is written as a table apart."""
    status = scope.coverage_status(*_plan_inputs(spark, root))
    return _with_side_table(status, scope.pending_by_year(status), "coverage_status", "pending_by_year")


def pending_pairs_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Pending download pairs per year."""
    return scope.pending_by_year(scope.coverage_status(*_plan_inputs(spark, root)))


def backlog_by_tax_id(spark: SparkSession, root: str) -> DataFrame:
    """The download backlog merged per shared tax ID."""
    return scope.backlog_by_tax_id(*_plan_inputs(spark, root))


def preflight_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Vendors due for matching with no tax ID or missing lake years."""
    return scope.preflight_gaps(*_plan_inputs(spark, root))


def target_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Tax ID and year pairs marked for download, available or missing."""
    return scope.target_pairs(*_plan_inputs(spark, root))


def year_spec_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Download request rows expanded to one row per tax ID and year; rejected
    rows are written with their reason as a table apart."""
    out = scope.expand_year_specs(read_table(spark, root, DOWNLOAD_REQUESTS))
    return _with_side_table(out["years"], out["rejected"], "year_spec_expansion", "rejected")


def rejected_year_specs(spark: SparkSession, root: str) -> DataFrame:
    """Download request rows rejected by the year-spec rules, with the reason."""
    return scope.expand_year_specs(read_table(spark, root, DOWNLOAD_REQUESTS))["rejected"]


def download_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per download batch: successes, empty results, failures, time and rows."""
    return quality.download_batch_summary(read_table(spark, root, DOWNLOAD_LOG))


def download_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals across download batches."""
    return quality.download_totals(read_table(spark, root, DOWNLOAD_LOG))


def audit_scope(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: years to audit and to match, label, range, volume, priority, delivered."""
    delivered = scope.delivered_vendors(read_table(spark, root, RUN_CATALOG))
    return scope.audit_scope(read_table(spark, root, AUDIT_PLAN), read_table(spark, root, VENDOR_PRIORITY), delivered)


def pending_audit_scope(spark: SparkSession, root: str) -> DataFrame:
    """Vendors still to audit, delivered ones removed, by priority."""
    delivered = scope.delivered_vendors(read_table(spark, root, RUN_CATALOG))
    plan_scope = scope.audit_scope(read_table(spark, root, AUDIT_PLAN), read_table(spark, root, VENDOR_PRIORITY))
    return scope.pending_scope(plan_scope, delivered, order="priority")


def plan_with_uplift(spark: SparkSession, root: str) -> DataFrame:
    """The plan with after-match invoice coverage over the counts it was drawn up with."""
    return scope.plan_with_uplift(
        read_table(spark, root, AUDIT_PLAN), coverage_uplift(spark, root), read_table(spark, root, PLAN_VOLUMES)
    )
