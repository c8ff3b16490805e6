"""Whole-ledger normalisation jobs: codes, keys, dates, periods and vendor facts.

All take the raw purchase ledger (one row per ``line_seq``) and are built
from built-in expressions. Vendor-level facts are aggregates (partial
aggregation on the map side), never windows over a whole vendor, because one
vendor may hold a third of all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoup import config
from recoup.functions import (
    barcode_key,
    clean_code,
    invoice_key,
    is_blank,
    ledger_strong_key,
    ledger_weak_key,
    parse_text_date,
    quarter_label,
    receipt_key,
    store_receipt,
    tax_id,
    trim_ws,
    valid_pay_date,
)


def vendor_id():
    """Vendor code as the audit groups it: trimmed, without a trailing '.0'."""
    return clean_code("vndnbr")


def code_normalization(lines: DataFrame) -> DataFrame:
    """Cleaned vendor, store, receipt, order and barcode codes of every line."""
    return lines.select(
        "line_seq",
        clean_code("vndnbr").alias("vendor_id"),
        clean_code("strnbr").alias("store_id"),
        clean_code("rcvnbr").alias("receipt_no"),
        clean_code("ponbr").alias("order_no"),
        clean_code("codbarra").alias("barcode"),
    )


def with_receipt_keys(lines: DataFrame, prefix: str = config.RECEIPT_KEY_PREFIX) -> DataFrame:
    """Adds vendor_id, receipt_key, store_receipt and invoice_key to each line."""
    return lines.withColumns(
        {
            "vendor_id": vendor_id(),
            "receipt_key": receipt_key("strnbr", "rcvnbr", prefix),
            "store_receipt": store_receipt("strnbr", "rcvnbr"),
            "invoice_key": invoice_key("vndnbr", "strnbr", "invnbr"),
        }
    )


def receipt_keys(lines: DataFrame, prefix: str = config.RECEIPT_KEY_PREFIX) -> DataFrame:
    return with_receipt_keys(lines, prefix).select("line_seq", "receipt_key", "store_receipt", "invoice_key")


def with_match_keys(lines: DataFrame) -> DataFrame:
    """Adds the barcode, strong and weak invoice match keys of each line."""
    return lines.withColumns(
        {
            "barcode_key": barcode_key("codbarra"),
            "strong_key": ledger_strong_key("invnbr"),
            "weak_key": ledger_weak_key("invnbr"),
        }
    )


def ledger_match_keys(lines: DataFrame) -> DataFrame:
    return with_match_keys(lines).select("line_seq", "barcode_key", "strong_key", "weak_key")


def ledger_dates(lines: DataFrame) -> DataFrame:
    """Parsed text dates, with the names of columns whose text did not parse."""
    parsed = {c: parse_text_date(c) for c in ("invdt", "paychkdt", "paychkdt_ne")}
    failed = [F.when(~is_blank(c) & parsed[c].isNull(), F.lit(c)) for c in ("invdt", "paychkdt", "paychkdt_ne")]
    return lines.select(
        "line_seq",
        parsed["invdt"].alias("invoice_date"),
        valid_pay_date(parsed["paychkdt"]).alias("pay_date"),
        valid_pay_date(parsed["paychkdt_ne"]).alias("paid_invoice_pay_date"),
        F.filter(F.array(*failed), lambda x: x.isNotNull()).alias("unparsed"),
    )


def receipt_quarters(lines: DataFrame, start: str = config.AUDIT_START, end: str = config.AUDIT_END) -> DataFrame:
    """Receipt quarter of each line with its bounds clipped to [start, end]."""
    start_d = F.lit(start).cast("date")
    end_d = F.lit(end).cast("date")
    d = F.col("rcvdt")
    inside = d.isNotNull() & (d >= start_d) & (d <= end_d)
    q_start = F.trunc(d, "quarter")
    q_end = F.date_sub(F.add_months(q_start, 3), 1)
    return lines.select(
        "line_seq",
        F.when(inside, quarter_label(d)).alias("quarter"),
        F.when(inside, F.greatest(q_start, start_d)).alias("bucket_start"),
        F.when(inside, F.least(q_end, end_d)).alias("bucket_end"),
    )


def vendor_volumes(lines: DataFrame) -> DataFrame:
    """Ledger lines per vendor, to size audit work."""
    return lines.groupBy(vendor_id().alias("vendor_id")).agg(F.count(F.lit(1)).alias("lines"))


def vendor_tax_ids(lines: DataFrame) -> DataFrame:
    """Each vendor's tax ID: the cnpj of its first line (by line_seq) that has one,
    trimmed and upper-cased; '' when none has.

    Lines are combined per vendor and tax ID before they are shuffled, so only a
    few rows per vendor leave each task."""
    found = F.when(~is_blank("cnpj"), tax_id("cnpj"))
    firsts = lines.groupBy(vendor_id().alias("vendor_id"), found.alias("tax_id")).agg(F.min("line_seq").alias("first"))
    first = F.when(F.col("tax_id").isNotNull(), F.col("first"))
    return firsts.groupBy("vendor_id").agg(F.coalesce(F.min_by("tax_id", first), F.lit("")).alias("tax_id"))


def _years_label(years):
    n = F.size(years)
    first = F.element_at(years, 1)
    last = F.element_at(years, -1)
    return (
        F.when(n == 1, first.cast("string"))
        .when((n > 1) & (last - first + 1 == n), F.concat(first.cast("string"), F.lit("-"), last.cast("string")))
        .when(n > 1, F.array_join(years, ", "))
    )


def requested_range_label(start: str, end: str) -> str:
    """Label of a requested range; an end on 1 January belongs to the year before."""
    s = dt.date.fromisoformat(start)
    e = dt.date.fromisoformat(end)
    last = e.year - 1 if (e.month, e.day) == (1, 1) else e.year
    return str(s.year) if last <= s.year else f"{s.year}-{last}"


def period_labels(lines: DataFrame, start: str = "2020-01-01", end: str = "2026-01-01") -> DataFrame:
    """Per vendor, the receipt years present and a label such as '2025',
    '2020-2025' or '2020, 2022, 2025'; vendors without dates get the requested range."""
    years = F.array_sort(F.collect_set(F.year("rcvdt")))
    return (
        lines.groupBy(vendor_id().alias("vendor_id"))
        .agg(years.alias("years"))
        .select(
            "vendor_id",
            F.coalesce(_years_label(F.col("years")), F.lit(requested_range_label(start, end))).alias("label"),
            F.col("years").cast("array<int>").alias("years"),
        )
    )


def missing_invoice_fields(prefix: str = "") -> list:
    """One boolean per EDI field that is missing (null; uuid also when blank)."""
    flags = [F.col(prefix + c).isNull() for c in config.EDI_NUMERIC_COLUMNS]
    flags.append(is_blank(prefix + "uuid"))
    return flags


def pending_invoice_data(lines: DataFrame, keep=()) -> DataFrame:
    """Lines still lacking any electronic-invoice field, for auditors to complete.
    ``keep`` names further columns to keep."""
    flags = missing_invoice_fields()
    count = sum((f.cast("int") for f in flags[1:]), flags[0].cast("int"))
    return (
        lines.select("line_seq", "vndnbr", "strnbr", "rcvnbr", "invnbr", "codbarra", count.alias("missing_count"), *keep)
        .filter(F.col("missing_count") > 0)
    )


def impute_year(lines: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """A year for every line, for output placement.

    Own receipt year; else the first dated line (by line_seq) of the same
    vendor and store+receipt group; else of the same vendor and invoice; else
    the nearest earlier line of the vendor with a year after these steps; else
    the nearest later one.

    The neighbour fill runs in blocks of ``block_size`` consecutive line_seq
    values: a window inside each (vendor, block) finds neighbours within the
    block, and a carry computed on one summary row per (vendor, block) supplies
    the nearest year from earlier or later blocks. No window ever spans a whole
    vendor.
    """
    base = lines.select(
        "line_seq",
        vendor_id().alias("vendor_id"),
        store_receipt("strnbr", "rcvnbr").alias("store_receipt"),
        clean_code("rcvnbr").alias("receipt_no"),
        clean_code("invnbr").alias("invoice_no"),
        F.year("rcvdt").alias("own_year"),
    )
    dated = base.filter(F.col("own_year").isNotNull())
    first_dated = F.min(F.struct("line_seq", "own_year")).getField("own_year")
    by_receipt = (
        dated.filter(F.col("receipt_no") != "")
        .groupBy("vendor_id", "store_receipt")
        .agg(first_dated.alias("receipt_year"))
    )
    by_invoice = (
        dated.filter(F.col("invoice_no") != "")
        .groupBy("vendor_id", "invoice_no")
        .agg(first_dated.alias("invoice_year"))
    )
    # Lines without a number look for their own line_seq and find nothing, so they spread over all tasks.
    has_receipt, has_invoice = F.col("receipt_no") != "", F.col("invoice_no") != ""
    own = F.col("line_seq").cast("string")
    undated = base.filter(F.col("own_year").isNull()).select(
        "line_seq",
        "vendor_id",
        has_receipt.alias("has_receipt"),
        has_invoice.alias("has_invoice"),
        F.when(has_receipt, F.col("store_receipt")).otherwise(own).alias("store_receipt"),
        F.when(has_invoice, F.col("invoice_no")).otherwise(own).alias("invoice_no"),
    )
    undated = (
        undated.join(by_receipt, ["vendor_id", "store_receipt"], "left")
        .join(by_invoice, ["vendor_id", "invoice_no"], "left")
        .select(
            "line_seq",
            "vendor_id",
            F.when(F.col("has_receipt"), F.col("receipt_year")).alias("receipt_year"),
            F.when(F.col("has_invoice"), F.col("invoice_year")).alias("invoice_year"),
        )
        .select(
            "line_seq",
            "vendor_id",
            F.coalesce("receipt_year", "invoice_year").alias("step_year"),
        )
    )
    steps = dated.select("line_seq", "vendor_id", F.col("own_year").alias("step_year")).unionByName(undated)
    steps = steps.withColumn("block", F.floor(F.col("line_seq") / F.lit(block_size)).cast("bigint"))

    in_block = Window.partitionBy("vendor_id", "block").orderBy("line_seq")
    prev_in_block = F.last("step_year", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    next_in_block = F.first("step_year", ignorenulls=True).over(in_block.rowsBetween(1, Window.unboundedFollowing))

    summary = (
        steps.filter(F.col("step_year").isNotNull())
        .groupBy("vendor_id", "block")
        .agg(
            F.max(F.struct("line_seq", "step_year")).getField("step_year").alias("last_year"),
            F.min(F.struct("line_seq", "step_year")).getField("step_year").alias("first_year"),
        )
    )
    blocks = steps.select("vendor_id", "block").distinct()
    carry_all = _carry_for_all_blocks(blocks, summary)

    filled = steps.select(
        "line_seq",
        "vendor_id",
        "block",
        "step_year",
        prev_in_block.alias("prev_in_block"),
        next_in_block.alias("next_in_block"),
    )
    out = filled.join(carry_all, ["vendor_id", "block"], "left")
    year = F.coalesce("step_year", "prev_in_block", "carry_prev", "next_in_block", "carry_next")
    return out.select("line_seq", year.cast("int").alias("year"))


def _carry_for_all_blocks(blocks: DataFrame, summary: DataFrame) -> DataFrame:
    """Nearest earlier and later year outside each block, for every block of a vendor.

    Blocks without any year are ranked among the summary rows, so the window runs
    over one small row per (vendor, block), never over lines.
    """
    keyed = blocks.join(summary, ["vendor_id", "block"], "left")
    across = Window.partitionBy("vendor_id").orderBy("block")
    return keyed.select(
        "vendor_id",
        "block",
        F.last("last_year", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("carry_prev"),
        F.first("first_year", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("carry_next"),
    )


def year_scope(lines: DataFrame, plan_years: DataFrame) -> DataFrame:
    """Lines whose receipt year is among their vendor's plan years.

    ``plan_years`` has (vendor_id, year). Vendors absent from it keep all their
    lines; undated lines of a scoped vendor drop out.
    """
    from recoup.operators.common import join_small

    pairs = plan_years.select("vendor_id", F.col("year").cast("int").alias("year"), F.lit(True).alias("in_scope")).distinct()
    scoped = plan_years.select("vendor_id").distinct().withColumn("scoped", F.lit(True))
    keyed = lines.withColumns({"vendor_id": vendor_id(), "year": F.year("rcvdt")})
    keyed = join_small(keyed, pairs, ["vendor_id", "year"], "left")
    keyed = join_small(keyed, scoped, ["vendor_id"], "left")
    keep = F.col("scoped").isNull() | F.col("in_scope").isNotNull()
    return keyed.filter(keep).select(*lines.columns)


def ledger_trim_label():
    """Auditor label trimmed and lower-cased; null becomes ''."""
    return F.lower(F.coalesce(trim_ws("concepto"), F.lit("")))
