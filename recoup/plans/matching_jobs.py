"""Invoice lake and matching jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup.operators import matching, quality
from recoup.sources.tables import INVOICES, PURCHASES, new_run_dir, read_table


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INVOICES)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PURCHASES)


def invoice_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """Barcode, strong and weak match keys of every downloaded invoice line."""
    return matching.invoice_match_keys(_invoices(spark, root))


def snapshot_selection(spark: SparkSession, root: str) -> DataFrame:
    """One download request per tax ID and year."""
    return matching.snapshot_selection(_invoices(spark, root))


def primary_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Best single download per tax ID, the years it misses, the requests it makes redundant."""
    return matching.primary_snapshot(_invoices(spark, root))


def candidate_invoice_pruning(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines that could match some ledger line."""
    pruned = matching.prune_candidates(_invoices(spark, root), _lines(spark, root))
    return pruned.select("rfc", "request_id", "serie", "folio", "no_identificacion", "valor_unitario", "uuid")


def _matched(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_ledger(_lines(spark, root), _invoices(spark, root))


def invoice_line_match(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger line matched to one unambiguous invoice line, strong key first."""
    return matching.matched_values(_matched(spark, root))


def match_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor after matching: invoice rows unusable because they conflict, and
    lines whose VAT or excise disagrees with the invoice total."""
    chosen = matching.with_invoice_keys(matching.chosen_invoice_lines(_invoices(spark, root)))
    return matching.quality_flags(matching.fill_blanks(_matched(spark, root)), matching.conflicting_rows(chosen))


def ambiguous_invoice_keys(spark: SparkSession, root: str) -> DataFrame:
    """Invoice keys discarded as ambiguous, per tier and tax ID."""
    chosen = matching.with_invoice_keys(matching.chosen_invoice_lines(_invoices(spark, root)))
    return matching.ambiguous_keys(chosen)


def invoice_blank_fill(spark: SparkSession, root: str) -> DataFrame:
    """Matched invoice values copied into blank ledger fields, with derived amounts."""
    return matching.fill_blanks(_matched(spark, root)).select(
        "line_seq",
        "canfac_edi",
        "factem_edi",
        "ctonto_edi",
        "ctobto_edi",
        "impart_edi",
        "poriva_edi",
        "prieps_edi",
        "uuid",
        "cells_filled",
    )


def vendor_match_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: lines, matches per tier, unmatched lines, match rate and cells filled."""
    return matching.match_metrics(matching.fill_blanks(_matched(spark, root)))


def match_metrics_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Period (receipt year) match metrics added up to the vendor, rates from sums."""
    filled = matching.fill_blanks(_matched(spark, root)).withColumn("year", F.year("rcvdt"))
    per_year = matching.match_metrics(filled, by=("vendor_id", "year"))
    return rollup_metrics(per_year)


def rollup_metrics(per_period: DataFrame) -> DataFrame:
    """Adds period metrics up to the vendor, listing the years; the match rate is
    recomputed from the sums, never averaged."""
    agg = per_period.groupBy("vendor_id").agg(
        F.array_sort(F.collect_set("year")).alias("years"),
        F.sum("lines").alias("lines"),
        F.sum("strong_matches").alias("strong_matches"),
        F.sum("weak_matches").alias("weak_matches"),
        F.sum("unmatched").alias("unmatched"),
        F.sum("cells_filled").alias("cells_filled"),
    )
    matched = F.col("strong_matches") + F.col("weak_matches")
    return agg.select(
        "vendor_id",
        F.array_join(F.col("years").cast("array<string>"), ", ").alias("years"),
        F.col("lines").cast("bigint"),
        F.col("strong_matches").cast("bigint"),
        F.col("weak_matches").cast("bigint"),
        F.col("unmatched").cast("bigint"),
        F.when(F.col("lines") > 0, F.rint(matched / F.col("lines") * 1e4) / 1e4).otherwise(F.lit(0.0)).alias(
            "match_rate"
        ),
        F.col("cells_filled").cast("bigint"),
    )


def coverage_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and year: share of lines with a nonzero invoice cost before and
    after matching, the gain and the lines gained."""
    lines = quality.coverage_population(_lines(spark, root)).withColumn("_cost_before", quality.invoice_cost_present())
    filled = matching.fill_blanks(matching.match_ledger(lines, _invoices(spark, root)))
    return uplift_table(filled, _invoices(spark, root))


def uplift_table(filled: DataFrame, invoices: DataFrame) -> DataFrame:
    before = F.col("_cost_before")
    staged = filled.withColumn("year", F.year("rcvdt"))
    agg = staged.groupBy("vendor_id", "tax_id", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(before).alias("lines_with_cost_before"),
        F.count_if(quality.invoice_cost_present()).alias("lines_with_cost_after"),
    )
    has_lake = quality.lake_coverage(invoices).select("tax_id", "year", F.lit(True).alias("has_invoices"))
    out = agg.join(has_lake, ["tax_id", "year"], "left")
    share_before = F.col("lines_with_cost_before") / F.col("lines")
    share_after = F.col("lines_with_cost_after") / F.col("lines")
    return out.select(
        "vendor_id",
        F.col("year").cast("int"),
        F.col("lines").cast("bigint"),
        F.col("lines_with_cost_before").cast("bigint"),
        F.col("lines_with_cost_after").cast("bigint"),
        (F.rint(share_before * 1e4) / 1e4).alias("share_before"),
        (F.rint(share_after * 1e4) / 1e4).alias("share_after"),
        (F.rint((share_after - share_before) * 1e4) / 1e4).alias("gain"),
        (F.col("lines_with_cost_after") - F.col("lines_with_cost_before")).cast("bigint").alias("lines_gained"),
        F.coalesce("has_invoices", F.lit(False)).alias("has_invoices"),
    )


def line_tax_hypotheses(spark: SparkSession, root: str) -> DataFrame:
    """Which tax formula invoice lines follow."""
    return quality.line_tax_hypotheses(_invoices(spark, root))


def invoice_tax_hypotheses(spark: SparkSession, root: str) -> DataFrame:
    """Per class of invoice, how often 16% backed out of the total explains the VAT."""
    return quality.invoice_tax_hypotheses(_invoices(spark, root))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the invoice lake per tax ID after the snapshot choice."""
    return quality.lake_inventory(_invoices(spark, root))


def extract_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns per downloaded archive member; the one-row totals of
    rows, members and archives are written as a table apart."""
    manifest = quality.extract_manifest(_invoices(spark, root))
    totals_path = f"{new_run_dir(spark, 'extract_manifest')}/totals"
    quality.extract_totals(manifest).write.mode("overwrite").parquet(totals_path)
    return manifest


def lake_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Years of invoice data present per tax ID."""
    return quality.lake_coverage(_invoices(spark, root))


def extract_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows, archive members and archives of the downloaded extract."""
    return quality.extract_totals(quality.extract_manifest(_invoices(spark, root)))
