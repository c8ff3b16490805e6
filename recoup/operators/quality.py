"""Coverage, data-quality and lake inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoup import config
from recoup.functions import is_blank, parse_number, round_even, tax_id, trim_ws
from recoup.operators.matching import chosen_invoice_lines, lake_year

LINEAGE_COLUMNS = ("rfc", "year", "request_id", "zip_name", "csv_name")
# Lineage columns the extract itself adds to each member's data columns.
EXTRACT_LINEAGE_COUNT = 3


def line_tax_hypotheses(invoices: DataFrame, tolerance: float = config.TAX_TOLERANCE) -> DataFrame:
    """Which tax formula invoice lines follow: declared amount, base times rate,
    or tax backed out of the total. VAT at 16%, excise at 8%."""
    n = {c: parse_number(c) for c in ("tasa_iva", "iva", "tasa_ieps", "ieps", "importe_impuesto", "base", "total")}
    tol = F.lit(tolerance)
    rows = []
    for tax, rate, rate_col, amount_col, declared in (
        ("vat", 0.16, "tasa_iva", "iva", True),
        ("excise", 0.08, "tasa_ieps", "ieps", False),
    ):
        r = F.lit(rate)
        amount = n[amount_col]
        on_rate = n[rate_col] == r
        within_declared = (F.abs(n["importe_impuesto"] - amount) <= tol) if declared else F.lit(False)
        within_base = F.abs(n["base"] * r - amount) <= tol
        within_total = F.abs(n["total"] / (F.lit(1.0) + r) * r - amount) <= tol
        rows.append(
            invoices.agg(
                F.count_if(on_rate).alias("lines"),
                F.count_if(on_rate & within_declared).alias("within_declared"),
                F.count_if(on_rate & within_base).alias("within_base"),
                F.count_if(on_rate & within_total).alias("within_total"),
            ).select(F.lit(tax).alias("tax"), "*")
        )
    out = rows[0].unionByName(rows[1])
    return out.select("tax", *[F.col(c).cast("bigint") for c in ("lines", "within_declared", "within_base", "within_total")])


def invoice_tax_hypotheses(invoices: DataFrame, tolerance: float = config.TAX_TOLERANCE) -> DataFrame:
    """Per class of invoice (one VAT rate or mixed), how often the total backed
    out at 16% explains the summed VAT."""
    uuid = F.upper(trim_ws("uuid"))
    per_invoice = (
        invoices.filter(~is_blank("uuid"))
        .select(uuid.alias("uuid"), parse_number("total").alias("total"), parse_number("iva").alias("iva"),
                parse_number("tasa_iva").alias("rate"))
        .groupBy("uuid")
        .agg(F.max("total").alias("total"), F.sum("iva").alias("vat"), F.count_distinct("rate").alias("rates"))
        .filter(F.col("vat") > 0)
    )
    err = F.col("total") / F.lit(1.16) * F.lit(0.16) - F.col("vat")
    # Invoices without any parseable rate belong to neither class; an invoice
    # whose total does not parse counts as not explained.
    cls = F.when(F.col("rates") == 1, F.lit("single")).when(F.col("rates") > 1, F.lit("mixed"))
    fits = F.coalesce(F.abs(err) <= F.lit(tolerance), F.lit(False))
    return (
        per_invoice.withColumn("class", cls)
        .filter(F.col("class").isNotNull())
        .groupBy("class")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.avg(fits.cast("double")).alias("fit_share"),
            F.avg(err).alias("mean_error"),
        )
        .select(
            "class",
            F.col("invoices").cast("bigint"),
            round_even(F.col("fit_share"), 4).alias("fit_share"),
            round_even(F.col("mean_error"), 4).alias("mean_error"),
        )
    )


def lake_inventory(invoices: DataFrame) -> DataFrame:
    """Per tax ID after the snapshot choice: issuer, years, lines, exact distinct
    invoices and first and last issue date, by lines descending."""
    chosen = chosen_invoice_lines(invoices)
    uuid = F.when(~is_blank("uuid"), F.col("uuid"))
    out = chosen.groupBy("tax_id").agg(
        F.max("emisor").alias("issuer"),
        F.array_sort(F.collect_set("lake_year")).alias("years"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(uuid).alias("invoices"),
        F.min("fecha_emision").alias("first_issue"),
        F.max("fecha_emision").alias("last_issue"),
    )
    return out.select(
        "tax_id",
        "issuer",
        F.col("years").cast("array<int>").alias("years"),
        F.size("years").cast("int").alias("year_count"),
        F.col("lines").cast("bigint"),
        F.col("invoices").cast("bigint"),
        "first_issue",
        "last_issue",
    ).orderBy(F.col("lines").desc(), F.col("tax_id"))


def extract_manifest(invoices: DataFrame) -> DataFrame:
    """Rows and columns per archive member of an extract."""
    data_columns = len([c for c in invoices.columns if c not in LINEAGE_COLUMNS])
    year = F.regexp_extract("csv_name", r"(20[0-9]{2})", 1)
    return (
        invoices.groupBy("zip_name", "csv_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "zip_name",
            "csv_name",
            F.when(year != "", year.cast("int")).alias("year"),
            F.col("rows").cast("bigint"),
            F.lit(data_columns + EXTRACT_LINEAGE_COUNT).cast("int").alias("columns"),
        )
    )


def extract_totals(manifest: DataFrame) -> DataFrame:
    """One row: total rows, members and archives of an extract."""
    return manifest.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.count_distinct("zip_name").cast("bigint").alias("archives"),
    )


def _seconds():
    return parse_number("elapsed_seconds")


def _rows():
    r = trim_ws("parquet_rows")
    return F.when(r.rlike(r"^[0-9]+$"), r.cast("bigint"))


def _position():
    p = trim_ws("batch_position")
    return F.when(p.rlike(r"^-?[0-9]+$"), p.cast("bigint"))


def download_batch_summary(log: DataFrame) -> DataFrame:
    """Per download batch: successes, empty results, failures and the tax IDs of
    the last two failures, total and mean seconds, rows."""
    status = F.col("status")
    failed = log.filter(status == config.STATUS_FAILED).select("batch_file", _position().alias("pos"), "rfc")
    w = Window.partitionBy("batch_file").orderBy(F.col("pos").desc_nulls_last())
    last_two = (
        failed.withColumn("n", F.row_number().over(w))
        .filter(F.col("n") <= 2)
        .groupBy("batch_file")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("n").alias("n"), "rfc"))).alias("last"))
        .select("batch_file", F.reverse(F.transform("last", lambda x: x.getField("rfc"))).alias("last_failed"))
    )
    summary = log.groupBy("batch_file").agg(
        F.count_if(status.isin(*config.STATUS_OK)).alias("ok"),
        F.count_if(status == config.STATUS_EMPTY).alias("empty"),
        F.count_if(status == config.STATUS_FAILED).alias("failed"),
        F.sum(_seconds()).alias("total_seconds"),
        F.avg(_seconds()).alias("mean_seconds"),
        F.sum(_rows()).alias("rows"),
    )
    out = summary.join(last_two, "batch_file", "left")
    return out.select(
        "batch_file",
        F.col("ok").cast("bigint"),
        F.col("empty").cast("bigint"),
        F.col("failed").cast("bigint"),
        F.coalesce("last_failed", F.array().cast("array<string>")).alias("last_failed"),
        round_even(F.col("total_seconds"), 1).alias("total_seconds"),
        round_even(F.col("mean_seconds"), 1).alias("mean_seconds"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def download_totals(log: DataFrame) -> DataFrame:
    """Totals across download batches; each tax ID's last success counts once.

    One aggregation per tax ID (its attempts, status counts, seconds and its
    last success by batch file and position) feeds one global aggregation, so
    the log is shuffled once by tax ID and never gathered whole."""
    status = F.col("status")
    is_ok = status.isin(*config.STATUS_OK)
    last_ok = F.when(
        is_ok, F.struct(F.col("batch_file"), _position().alias("pos"), _seconds().alias("sec"), _rows().alias("rows"))
    )
    per_tax = log.groupBy("rfc").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_ok).alias("ok"),
        F.count_if(status == config.STATUS_EMPTY).alias("empty"),
        F.count_if(status == config.STATUS_FAILED).alias("failed"),
        F.sum(_seconds()).alias("seconds"),
        F.max(last_ok).alias("last"),
    )
    return per_tax.agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum("empty").cast("bigint").alias("empty"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("seconds").cast("double").alias("total_seconds"),
        F.count("last").cast("bigint").alias("tax_ids"),
        round_even(F.avg("last.sec"), 1).alias("mean_seconds"),
        F.coalesce(F.sum("last.rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def lake_coverage(invoices: DataFrame) -> DataFrame:
    """(tax ID, year) pairs with at least one row in any request."""
    return (
        invoices.select(tax_id("rfc").alias("tax_id"), lake_year().alias("year"))
        .filter(F.col("year").isNotNull())
        .distinct()
    )


def invoice_cost_present():
    """Coverage counts a line only when its invoice cost is nonzero."""
    return F.coalesce(F.col("ctonto_edi"), F.lit(0.0)) != 0


def coverage_population(lines: DataFrame) -> DataFrame:
    """Lines that count for coverage: dated, and not of the excluded movement types
    (a null type is kept)."""
    excluded = F.coalesce(F.col("cod_tipo_mvto").isin(*config.EXCLUDED_MOVEMENT_TYPES), F.lit(False))
    return lines.filter(F.col("rcvdt").isNotNull() & ~excluded)
