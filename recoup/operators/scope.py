"""Audit scope tables: which vendor-years need invoice data or auditing.

These tables say what is pending; they schedule nothing. The plan, priority
and tax-ID tables are small fixed-size inputs; the invoice lake enters only
as its distinct (tax ID, year) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup import config
from recoup.functions import is_blank, round_even, tax_id, trim_ws
from recoup.operators.quality import lake_coverage


def plan_verb():
    """The plan action without the year glued to it."""
    return trim_ws(F.regexp_replace(F.coalesce(F.col("accion"), F.lit("")), r"[0-9]", ""))


def conform_plan(plan: DataFrame) -> DataFrame:
    """Plan rows with a vendor, each action reduced to its verb."""
    return plan.filter(F.col("prov").isNotNull()).select(
        F.col("prov").cast("bigint").alias("prov"),
        F.col("anio").cast("int").alias("anio"),
        plan_verb().alias("verb"),
        F.col("reg_compras").cast("bigint").alias("reg_compras"),
        F.col("reg_edi").cast("bigint").alias("reg_edi"),
        F.col("pct").cast("double").alias("pct"),
    )


def plan_years(plan: DataFrame) -> DataFrame:
    """(vendor_id, year) the plan asks to audit (with or without matching)."""
    conformed = conform_plan(plan)
    return (
        conformed.filter(F.col("verb").isin(config.VERB_DOWNLOAD_AND_RUN, config.VERB_RUN))
        .select(F.col("prov").cast("string").alias("vendor_id"), F.col("anio").alias("year"))
        .distinct()
    )


def wanted_pairs(plan: DataFrame) -> DataFrame:
    """(prov, anio) the plan marks for download and run with matching."""
    return (
        conform_plan(plan)
        .filter(F.col("verb") == config.VERB_DOWNLOAD_AND_RUN)
        .select("prov", "anio")
        .distinct()
    )


def resolved_tax_ids(tax_ids: DataFrame) -> DataFrame:
    """One tax ID per vendor: the smallest non-blank one, trimmed and upper-cased."""
    return (
        tax_ids.filter(~is_blank("rfc") & F.col("prov").isNotNull())
        .select(F.col("prov").cast("bigint").alias("prov"), tax_id("rfc").alias("tax_id"))
        .groupBy("prov")
        .agg(F.min("tax_id").alias("tax_id"))
    )


def present_pairs(invoices: DataFrame) -> DataFrame:
    return lake_coverage(invoices).select("tax_id", F.col("year").alias("anio"), F.lit(True).alias("present"))


def pair_status(plan: DataFrame, tax_ids: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each wanted (prov, anio) with its tax ID and whether the lake has it."""
    wanted = wanted_pairs(plan).join(resolved_tax_ids(tax_ids), "prov", "left")
    joined = wanted.join(present_pairs(invoices), ["tax_id", "anio"], "left")
    status = (
        F.when(F.col("tax_id").isNull(), F.lit("no_tax_id"))
        .when(F.col("present"), F.lit("downloaded"))
        .otherwise(F.lit("pending"))
    )
    return joined.select("prov", "anio", "tax_id", status.alias("pair_status"))


def coverage_status(plan: DataFrame, tax_ids: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each wanted vendor-year downloaded, pending or without tax ID; each vendor
    complete, partial or empty."""
    pairs = pair_status(plan, tax_ids, invoices)
    per_vendor = pairs.groupBy("prov").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pair_status") == "downloaded").alias("done"),
    )
    vendor_status = (
        F.when(F.col("done") == F.col("n"), F.lit("complete"))
        .when(F.col("done") == 0, F.lit("empty"))
        .otherwise(F.lit("partial"))
    )
    return pairs.join(per_vendor, "prov").select("prov", "anio", "pair_status", vendor_status.alias("vendor_status"))


def pending_by_year(status: DataFrame) -> DataFrame:
    """Pending pairs per year."""
    return (
        status.filter(F.col("pair_status") == "pending")
        .groupBy("anio")
        .agg(F.count(F.lit(1)).cast("bigint").alias("pending"))
    )


def download_backlog(plan: DataFrame, tax_ids: DataFrame, invoices: DataFrame, priority: DataFrame) -> dict:
    """Years to download per vendor, by priority then vendor; vendors without a
    tax ID in a table apart."""
    pairs = pair_status(plan, tax_ids, invoices)
    prio = priority.groupBy(F.col("proveedor").cast("bigint").alias("prov")).agg(F.min("prioridad").alias("prioridad"))
    missing = (
        pairs.filter(F.col("pair_status") == "pending")
        .groupBy("prov", "tax_id")
        .agg(F.array_sort(F.collect_set("anio")).alias("missing_years"))
        .join(prio, "prov", "left")
        .select(
            "prov",
            "tax_id",
            F.col("missing_years").cast("array<int>"),
            F.coalesce("prioridad", F.lit(config.DEFAULT_PRIORITY)).cast("int").alias("priority"),
        )
        .orderBy("priority", "prov")
    )
    no_tax = (
        pairs.filter(F.col("pair_status") == "no_tax_id")
        .groupBy("prov")
        .agg(F.array_sort(F.collect_set("anio")).cast("array<int>").alias("years"))
    )
    return {"backlog": missing, "no_tax_id": no_tax}


def backlog_by_tax_id(plan: DataFrame, tax_ids: DataFrame, invoices: DataFrame) -> DataFrame:
    """Pending years of vendors sharing a tax ID merged into one row."""
    pending = pair_status(plan, tax_ids, invoices).filter(F.col("pair_status") == "pending")
    return pending.groupBy("tax_id").agg(
        F.array_sort(F.collect_set("anio")).cast("array<int>").alias("years"),
        F.min("prov").cast("bigint").alias("first_vendor"),
        F.array_sort(F.collect_set("prov")).cast("array<bigint>").alias("vendors"),
    )


def preflight_gaps(plan: DataFrame, tax_ids: DataFrame, invoices: DataFrame) -> DataFrame:
    """Vendors due for matching whose tax ID is unknown or whose years are missing."""
    pairs = pair_status(plan, tax_ids, invoices).filter(F.col("pair_status") != "downloaded")
    return pairs.groupBy("prov").agg(
        F.max(F.col("pair_status") == "no_tax_id").alias("no_tax"),
        F.array_sort(F.collect_set("anio")).cast("array<int>").alias("missing_years"),
    ).select(
        "prov",
        F.when(F.col("no_tax"), F.lit("no_tax_id")).otherwise(F.lit("missing_years")).alias("problem"),
        "missing_years",
    )


def target_pairs(plan: DataFrame, tax_ids: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct (tax ID, year) marked for download, available or missing in the lake."""
    wanted = wanted_pairs(plan).join(resolved_tax_ids(tax_ids), "prov", "inner")
    pairs = wanted.select("tax_id", F.col("anio").alias("year")).distinct()
    present = present_pairs(invoices).select("tax_id", F.col("anio").alias("year"), "present")
    return pairs.join(present, ["tax_id", "year"], "left").select(
        "tax_id", F.col("year").cast("int"), F.coalesce("present", F.lit(False)).alias("available")
    )


YEAR_RANGE = r"^([0-9]+)\s*-\s*([0-9]+)$"


def expand_year_specs(requests: DataFrame) -> dict:
    """Download request rows with year specs ('2020-2025' or '2021 2023') as one
    row per (tax ID, year), plus a table of rejected rows with their reason.
    A tax ID asking for 2025 also gets 2026."""
    spec = trim_ws("fechas")
    tid = tax_id("rfc")
    staged = requests.filter(~(is_blank("rfc") & is_blank("fechas"))).select(
        F.col("rfc"), F.col("fechas"), tid.alias("tax_id"), spec.alias("spec")
    )
    is_range = F.col("spec").rlike(YEAR_RANGE)
    # Numbers of any length: those too long for an int become null, which is out of range.
    lo = F.regexp_extract("spec", YEAR_RANGE, 1).try_cast("int")
    hi = F.regexp_extract("spec", YEAR_RANGE, 2).try_cast("int")
    tokens = F.filter(F.split(F.coalesce(F.col("spec"), F.lit("")), r"[\s,]+"), lambda t: t != "")
    staged = staged.withColumns(
        {
            "is_range": is_range,
            "lo": F.when(is_range, lo),
            "hi": F.when(is_range, hi),
            "tokens": F.when(~is_range, tokens),
        }
    )
    in_range = F.coalesce(
        F.col("lo").between(config.FIRST_REQUEST_YEAR, config.LAST_REQUEST_YEAR)
        & F.col("hi").between(config.FIRST_REQUEST_YEAR, config.LAST_REQUEST_YEAR),
        F.lit(False),
    )
    listed = F.transform("tokens", lambda t: F.when(t.rlike(r"^[0-9]{4}$"), t.cast("int")))
    staged = staged.withColumn(
        "years",
        F.when(
            F.col("is_range") & in_range & (F.col("lo") <= F.col("hi")),
            F.sequence(F.col("lo"), F.col("hi")),
        ).when(~F.col("is_range"), listed),
    )
    bad_year = F.exists(
        F.coalesce(F.col("years"), F.array().cast("array<int>")),
        lambda y: y.isNull() | (y < config.FIRST_REQUEST_YEAR) | (y > config.LAST_REQUEST_YEAR),
    ) | (F.col("is_range") & ~in_range)
    reason = (
        F.when(F.col("tax_id").isNull() | (F.col("tax_id") == ""), F.lit("blank_tax_id"))
        .when(F.col("is_range") & (F.col("lo") > F.col("hi")), F.lit("reversed_range"))
        .when(bad_year, F.lit("year_out_of_range"))
    )
    staged = staged.withColumn("reason", reason)
    rejected = staged.filter(F.col("reason").isNotNull()).select("rfc", "fechas", "reason")
    accepted = staged.filter(F.col("reason").isNull()).select("tax_id", F.explode("years").alias("year"))
    with_next = accepted.unionByName(
        accepted.filter(F.col("year") == 2025).select("tax_id", F.lit(2026).alias("year"))
    )
    return {"years": with_next.select("tax_id", F.col("year").cast("int")).distinct(), "rejected": rejected}


def audit_scope(plan: DataFrame, priority: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Per vendor: years to audit and to match, label, gaps, partial-match flag,
    date range, volume, lowest coverage, priority and delivered flag.

    A final year of 2025 or 2026 ends on 2026-03-31 so that late receipts of 2025
    fall inside the range; any other ends with its last day."""
    conformed = conform_plan(plan).filter(F.col("verb").isin(config.VERB_DOWNLOAD_AND_RUN, config.VERB_RUN))
    prio = priority.groupBy(F.col("proveedor").cast("bigint").alias("prov")).agg(F.min("prioridad").alias("prioridad"))
    per_vendor = conformed.groupBy("prov").agg(
        F.array_sort(F.collect_set("anio")).alias("audit_years"),
        F.array_sort(F.collect_set(F.when(F.col("verb") == config.VERB_DOWNLOAD_AND_RUN, F.col("anio")))).alias(
            "match_years"
        ),
        F.sum("reg_compras").alias("lines"),
        F.min("pct").alias("min_coverage"),
    )
    first = F.array_min("audit_years")
    last = F.array_max("audit_years")
    n = F.size("audit_years")
    label = (
        F.when(n == 1, first.cast("string"))
        .when(last - first + 1 == n, F.concat(first.cast("string"), F.lit("-"), last.cast("string")))
        .otherwise(F.array_join("audit_years", ", "))
    )
    end = F.when(last.isin(2025, 2026), F.lit("2026-03-31")).otherwise(F.concat(last.cast("string"), F.lit("-12-31")))
    out = per_vendor.join(prio, "prov", "left").select(
        "prov",
        F.col("audit_years").cast("array<int>"),
        F.col("match_years").cast("array<int>"),
        label.alias("label"),
        (last - first + 1 != n).alias("has_gaps"),
        ((F.size("match_years") > 0) & (F.size("match_years") < n)).alias("partial_match"),
        F.concat(first.cast("string"), F.lit("-01-01")).cast("date").alias("start_date"),
        end.cast("date").alias("end_date"),
        F.col("lines").cast("bigint"),
        "min_coverage",
        F.coalesce("prioridad", F.lit(config.DEFAULT_PRIORITY)).cast("int").alias("priority"),
    )
    if delivered is not None:
        out = out.join(delivered.select("prov", F.lit(True).alias("delivered")).distinct(), "prov", "left")
        out = out.withColumn("delivered", F.coalesce("delivered", F.lit(False)))
    return out


def delivered_vendors(catalog: DataFrame) -> DataFrame:
    """Vendors with a delivered audit file, from the numeric prefix of the folder."""
    from recoup.operators.reports import authoritative_runs

    runs = authoritative_runs(catalog)
    prov = F.regexp_extract("vendor_folder", r"^([0-9]+)", 1)
    return runs.filter(prov != "").select(prov.cast("bigint").alias("prov")).distinct()


def pending_scope(scope: DataFrame, delivered: DataFrame, order: str = "priority", offset: int = 0,
                  limit: int | None = None) -> DataFrame:
    """Vendors still to audit, delivered ones removed before paging, ordered by
    priority or by size (lines, largest first)."""
    remaining = scope.join(delivered.select("prov"), "prov", "left_anti")
    if order == "size":
        ordered = remaining.orderBy(F.col("lines").desc_nulls_last(), "prov")
    else:
        ordered = remaining.orderBy("priority", "prov")
    if offset:
        ordered = ordered.offset(offset)
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered


def plan_with_uplift(plan: DataFrame, uplift: DataFrame, volumes: DataFrame) -> DataFrame:
    """The plan with after-match invoice coverage, over the line counts it was drawn up with.

    ``volumes`` has these counts (prov, anio, reg_compras, reg_edi; rows of one
    vendor-year add up) and ``uplift`` has vendor_id, year, lines_with_cost_after
    and has_invoices. Only vendors whose tax ID has data in the invoice lake are
    measured: their plan years take the lines with invoice cost after matching,
    their share of the counted lines, the gain in share and the lines gained.
    Lines that arrived after the count can lift a share above 1. Other pairs,
    and those never counted, keep their current coverage, gain 0 and are marked
    pending."""
    counted = (
        volumes.groupBy(F.col("prov").cast("bigint").alias("prov"), F.col("anio").cast("int").alias("anio"))
        .agg(F.sum("reg_compras").alias("reg_compras"), F.sum("reg_edi").alias("reg_edi"))
        .filter("reg_compras > 0")
    )
    ready = uplift.groupBy("vendor_id").agg(F.max("has_invoices").alias("ready")).filter("ready")
    after_match = uplift.join(ready, "vendor_id", "left_semi").select(
        F.col("vendor_id").alias("prov_text"),
        F.col("year").alias("anio"),
        F.col("lines_with_cost_after").alias("measured_after"),
    )
    joined = (
        conform_plan(plan)
        .select("prov", "anio", "verb", "pct", F.col("prov").cast("string").alias("prov_text"))
        .join(counted, ["prov", "anio"], "left")
        .join(after_match, ["prov_text", "anio"], "left")
    )
    measured = F.col("measured_after").isNotNull() & F.col("reg_compras").isNotNull()
    before = F.coalesce(F.try_divide("reg_edi", "reg_compras"), "pct")
    after = F.when(measured, F.try_divide("measured_after", "reg_compras")).otherwise(before)
    return joined.select(
        "prov",
        "anio",
        "verb",
        "reg_compras",
        "reg_edi",
        F.when(measured, F.col("measured_after")).otherwise(F.col("reg_edi")).cast("bigint").alias("edi_after"),
        round_even(before, 6).alias("pct_before"),
        round_even(after, 6).alias("pct_after"),
        round_even(F.when(measured, after - before).otherwise(F.lit(0.0)), 6).alias("gain"),
        F.when(measured, F.col("measured_after") - F.coalesce("reg_edi", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "lines_gained"
        ),
        F.when(measured, F.lit("measured")).otherwise(F.lit("pending")).alias("uplift_status"),
    )
