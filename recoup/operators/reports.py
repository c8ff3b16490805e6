"""Findings reports over delivered audit files, their history and exceptions.

Delivered claim rows carry the file they came from (``path``); the vendor
folder, the period block and the kind of run are read from that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup import config
from recoup.functions import clean_code, is_blank, parse_number, round_even, trim_ws


def file_name(path="path"):
    return F.regexp_extract(F.col(path), r"([^/]+)$", 1)


def parent_folder(path="path"):
    return F.regexp_extract(F.col(path), r"([^/]+)/[^/]+$", 1)


def is_lock_file(path="path"):
    return file_name(path).startswith("~$")


def vendor_folder(path="path"):
    """Folder after 'validaciones/'; for re-runs, the file name without the
    deliverable prefix and extension."""
    name = file_name(path)
    rerun = parent_folder(path) == config.RERUN_FOLDER
    from_rerun = F.regexp_extract(name, r"^" + config.DELIVERABLE_PREFIX + r"(.+)\.xlsx$", 1)
    from_path = F.regexp_extract(F.col(path), r"validaciones/([^/]+)/", 1)
    return F.when(rerun, from_rerun).otherwise(from_path)


def period_of(path="path", folder="vendor_folder"):
    """Text after '<vendor folder>_' in the file name without '.xlsx', else 'complete'."""
    stem = F.regexp_replace(file_name(path), r"\.xlsx$", "")
    marker = F.concat(F.col(folder), F.lit("_"))
    at = F.position(marker, stem)
    after = F.substring(stem, at + F.length(marker), F.length(stem))
    return F.when((F.col(folder) != "") & (at > 0), after).otherwise(F.lit("complete"))


def with_run_parts(df: DataFrame) -> DataFrame:
    """Adds vendor_folder and period read from the path."""
    return df.withColumn("vendor_folder", vendor_folder()).withColumn("period", period_of())


def run_kinds(catalog: DataFrame) -> DataFrame:
    """Kind of each delivered file: 'rerun', 'complete' or 'partial'; others left out."""
    name = file_name()
    folder = parent_folder()
    rerun = (folder == config.RERUN_FOLDER) & name.rlike(r"^" + config.DELIVERABLE_PREFIX + r".+\.xlsx$")
    rerun_folder = F.regexp_extract(name, r"^" + config.DELIVERABLE_PREFIX + r"(.+)\.xlsx$", 1)
    complete_name = F.concat(F.lit(config.DELIVERABLE_PREFIX), folder, F.lit(".xlsx"))
    partial_prefix = F.concat(F.lit(config.DELIVERABLE_PREFIX), folder, F.lit("_"))
    partial = name.startswith(partial_prefix) & name.endswith(".xlsx")
    kind = (
        F.when(rerun, F.lit("rerun"))
        .when(name == complete_name, F.lit("complete"))
        .when(partial, F.lit("partial"))
    )
    return (
        catalog.filter(~is_lock_file())
        .select("path", F.when(rerun, rerun_folder).otherwise(folder).alias("vendor_folder"), kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
    )


def authoritative_runs(catalog: DataFrame) -> DataFrame:
    """Runs that count per vendor folder: a re-run wins, else the complete run,
    else all partial runs, so amounts are never counted twice."""
    kinds = run_kinds(catalog)
    rank = F.when(F.col("kind") == "rerun", 1).when(F.col("kind") == "complete", 2).otherwise(3)
    ranked = kinds.withColumn("rank", rank)
    best = ranked.groupBy("vendor_folder").agg(F.min("rank").alias("rank"))
    return ranked.join(best, ["vendor_folder", "rank"]).select("vendor_folder", "path", "kind")


def findings_read(claims: DataFrame) -> DataFrame:
    """Delivered claim rows with a vendor and a numeric variance, with vendor
    folder and period from the path."""
    variance = parse_number("diferencia")
    return (
        with_run_parts(claims)
        .withColumn("variance", variance)
        .filter(F.col("variance").isNotNull() & ~is_blank("proveedor"))
    )


def _has_adjustments(claims: DataFrame) -> DataFrame:
    return claims.groupBy("path").agg(
        F.max(F.col("diferencia_ajustada").isNotNull().cast("int")).alias("run_adjusted")
    )


def findings_detail(claims: DataFrame) -> DataFrame:
    """Each delivered claim with year, quarter, claimable amount and reason.

    A run with any adjusted variance is read by its adjusted variance; older
    runs by the gross one. The auditor's note is the reason unless blank or a
    spreadsheet error; otherwise a cost difference, partly compensated when
    more than the tolerance was applied."""
    adjusted = _has_adjustments(claims)
    out = claims.join(adjusted, "path", "left")
    claimable = F.when(F.col("run_adjusted") == 1, F.col("diferencia_ajustada")).otherwise(
        F.coalesce(parse_number("diferencia"), F.lit(0.0))
    )
    note = trim_ws("observaciones_auditor")
    use_note = note.isNotNull() & (note != "") & ~note.startswith("#")
    fallback = F.when(
        F.col("ajuste_aplicado") < -config.REFUND_TOLERANCE, F.lit(config.REASON_PARTLY_COMPENSATED)
    ).otherwise(F.lit(config.REASON_COST_DIFFERENCE))
    return out.withColumns(
        {
            "year": F.year("fec_recibo"),
            "quarter": F.quarter("fec_recibo"),
            "claimable": claimable,
            "reason": F.when(use_note, note).otherwise(fallback),
        }
    )


def refund_totals(claims: DataFrame) -> DataFrame:
    """Per delivered run: total refunds applied and first and last refund date."""
    applied = F.col("ajuste_aplicado")
    runs = claims.groupBy("path").agg(
        F.max((applied.isNotNull() & (applied != 0)).cast("int")).alias("has_refund"),
        F.sum(F.abs(applied)).alias("applied"),
        F.min("fecha_primer_ajuste").alias("first_refund"),
        F.max("fecha_ultimo_ajuste").alias("last_refund"),
    )
    return runs.filter(F.col("has_refund") == 1).select(
        "path", round_even(F.col("applied"), 2).alias("applied"), "first_refund", "last_refund"
    )


def authoritative_claims(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Delivered claim rows of the runs that count."""
    runs = authoritative_runs(catalog).select("path")
    return claims.join(runs, "path", "left_semi")


def claims_compared(delivered: DataFrame, current: DataFrame) -> DataFrame:
    """Delivered claims (with their claimable amount) beside current ones (vendor_id,
    receipt_key, adjusted_variance): both amounts, the change, and whether the claim
    is new, gone, changed or the same. A delivered claim of 0 is still a claim."""
    keys = ["vendor_id", "receipt_key"]
    before = delivered.groupBy(clean_code("proveedor").alias("vendor_id"), trim_ws("folio").alias("receipt_key")).agg(
        F.sum(F.coalesce("claimable", F.lit(0.0))).alias("delivered")
    )
    now = current.groupBy(*keys).agg(F.sum("adjusted_variance").alias("current"))
    change = round_even(F.coalesce("current", F.lit(0.0)) - F.coalesce("delivered", F.lit(0.0)), 2)
    status = (
        F.when(F.col("delivered").isNull(), "new")
        .when(F.col("current").isNull(), "gone")
        .when(F.col("change") == 0, "same")
        .otherwise("changed")
    )
    both = before.join(now, keys, "full").withColumn("change", change)
    return both.select(*keys, "delivered", "current", "change", status.alias("status"))


def report_figures(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Per vendor folder, over the files that count: ``receipts`` (delivered rows, repeats
    included), ``claimable`` and ``compensated`` amounts and the list of ``files``."""
    runs = authoritative_runs(catalog).join(catalog.select("path", "compensated_amount"), "path")
    per_file = findings_detail(rows).groupBy("path").agg(F.count(F.lit(1)).alias("receipts"), F.sum("claimable").alias("claimable"))
    return runs.join(per_file, "path", "left").groupBy("vendor_folder").agg(
        F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"),
        *[F.round(F.coalesce(F.sum(name), F.lit(0.0)), 2).alias(to) for name, to in (("claimable", "claimable"), ("compensated_amount", "compensated"))],
        F.collect_list("path").alias("files"),
    )


def report_changes(before: DataFrame, after: DataFrame, known: DataFrame) -> DataFrame:
    """Vendor folders that only the later report has, or whose figures differ. ``known`` has
    the paths that the earlier report could choose from."""
    figures = ("receipts", "claimable", "compensated")
    fresh = after.select("vendor_folder", F.explode("files").alias("path")).join(known.select("path"), "path", "left_anti")
    counts = fresh.groupBy("vendor_folder").agg(F.count(F.lit(1)).alias("new_files"))
    old = before.select("vendor_folder", *[F.col(name).alias(f"{name}_before") for name in figures])
    both = after.withColumnsRenamed({name: f"{name}_after" for name in figures}).join(old, "vendor_folder", "left").join(counts, "vendor_folder", "left")
    same = [F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in figures]
    return both.filter(~(same[0] & same[1] & same[2])).select(
        "vendor_folder", F.when(F.col("receipts_before").isNull(), "new").otherwise("changed").alias("status"),
        *[f"{name}_{side}" for name in figures for side in ("before", "after")], F.coalesce("new_files", F.lit(0)).cast("bigint").alias("new_files"),
    )


def changes_as_history(changes: DataFrame, catalog: DataFrame, run_ts) -> DataFrame:
    """Changed vendors as entries of the findings history. The vendor is the number that
    its folder starts with, or the folder's name without one."""
    runs = authoritative_runs(catalog).join(catalog.select("path", "vendor_name"), "path")
    named = runs.groupBy("vendor_folder").agg(F.max("vendor_name").alias("nombre"), F.max("path").alias("archivo"))
    number = F.regexp_extract("vendor_folder", "^[0-9]+", 0)
    return changes.join(named, "vendor_folder").select(
        F.lit(run_ts).cast("timestamp").alias("fecha"), F.when(number != "", number).otherwise(F.col("vendor_folder")).alias("proveedor"), "nombre",
        F.col("receipts_after").alias("recibos"), F.col("claimable_after").alias("monto_reclamable"), F.col("compensated_after").alias("monto_compensado"),
        F.round(F.col("claimable_after") + F.col("compensated_after"), 2).alias("monto_detectado"), "archivo",
    )


def findings_by_period(detail: DataFrame) -> DataFrame:
    """Count and claimable amount per vendor, year, quarter and reason."""
    return detail.groupBy("proveedor", "year", "quarter", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        round_even(F.sum("claimable"), 2).alias("claimable"),
    )


def vendor_summary(detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for every audited vendor folder: span, years, receipts, paid,
    due, claimable, compensated, detected, the reason with most money and the
    file of the run (the last by name, if several count), ordered by claimable. Vendors with no claims are 'fully compensated' when
    refunds were applied, else 'no differences'."""
    runs = authoritative_runs(catalog).join(
        catalog.select("path", "vendor_name", "compensated_amount", "first_refund_date", "last_refund_date"), "path"
    )
    per_vendor_runs = runs.groupBy("vendor_folder").agg(
        F.max("vendor_name").alias("vendor_name"),
        F.sum(F.coalesce("compensated_amount", F.lit(0.0))).alias("compensated"),
        F.min("first_refund_date").alias("first_refund"),
        F.max("last_refund_date").alias("last_refund"),
        F.max("path").alias("run_path"),
    )
    d = with_run_parts(detail)
    per_vendor = d.groupBy("vendor_folder").agg(
        F.min("fec_recibo").alias("first_receipt"),
        F.max("fec_recibo").alias("last_receipt"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.count_distinct("folio").alias("receipts"),
        F.sum("total_pagado").alias("paid"),
        F.sum("debio_pagar").alias("due"),
        F.sum("claimable").alias("claimable"),
        F.max("proveedor").alias("vendor_id"),
    )
    reasons = (
        d.groupBy("vendor_folder", "reason")
        .agg(F.sum("claimable").alias("amount"))
        .groupBy("vendor_folder")
        .agg(F.max(F.struct(F.col("amount"), F.col("reason"))).alias("top"))
    )
    out = per_vendor_runs.join(per_vendor, "vendor_folder", "left").join(reasons, "vendor_folder", "left")
    claimable = F.coalesce(F.col("claimable"), F.lit(0.0))
    reason = (
        F.when(F.col("top").isNotNull(), F.col("top.reason"))
        .when(F.col("compensated") > 0, F.lit(config.REASON_FULLY_COMPENSATED))
        .otherwise(F.lit(config.REASON_NO_DIFFERENCES))
    )
    return out.select(
        "vendor_folder",
        "vendor_id",
        "vendor_name",
        F.coalesce("first_receipt", "first_refund").alias("span_start"),
        F.coalesce("last_receipt", "last_refund").alias("span_end"),
        F.coalesce(F.col("years"), F.array().cast("array<int>")).alias("years"),
        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        round_even(F.coalesce("paid", F.lit(0.0)), 2).alias("paid"),
        round_even(F.coalesce("due", F.lit(0.0)), 2).alias("due"),
        round_even(claimable, 2).alias("claimable"),
        round_even(F.col("compensated"), 2).alias("compensated"),
        round_even(claimable + F.col("compensated"), 2).alias("detected"),
        reason.alias("main_reason"),
        "run_path",
    ).orderBy(F.col("claimable").desc(), F.col("vendor_folder"))


def latest_history(history: DataFrame) -> DataFrame:
    """Latest entry per vendor of the findings history."""
    latest = history.groupBy("proveedor").agg(
        F.max(
            F.struct(
                F.col("fecha"),
                F.col("monto_reclamable"),
                F.col("recibos"),
                F.col("monto_compensado"),
            )
        ).alias("last")
    )
    return latest.select(
        "proveedor",
        F.col("last.recibos").alias("last_receipts"),
        F.col("last.monto_reclamable").alias("last_claimable"),
        F.col("last.monto_compensado").alias("last_compensated"),
    )


def history_changes(history: DataFrame, summary: DataFrame, run_ts, tolerance: float = config.HISTORY_TOLERANCE) -> DataFrame:
    """Summary rows to append: vendors that are new, or whose receipts, claimable
    or compensated amount moved by the tolerance or more since their latest entry.
    ``summary`` has proveedor, nombre, recibos, monto_reclamable, monto_compensado,
    monto_detectado and archivo."""
    last = latest_history(history)
    joined = summary.join(last, "proveedor", "left")
    figures = (("recibos", "last_receipts"), ("monto_reclamable", "last_claimable"), ("monto_compensado", "last_compensated"))
    moved = F.col("last_receipts").isNull()
    for now, before in figures:
        # A figure that one side lacks is a change, too.
        moved |= F.coalesce(F.abs(F.col(now) - F.col(before)) >= tolerance - 1e-9, F.col(now).isNull() != F.col(before).isNull())
    return joined.filter(moved).select(
        F.lit(run_ts).cast("timestamp").alias("fecha"),
        "proveedor",
        "nombre",
        F.col("recibos").cast("bigint"),
        F.col("monto_reclamable").cast("double"),
        F.col("monto_compensado").cast("double"),
        F.col("monto_detectado").cast("double"),
        "archivo",
    )


def findings_drift(history: DataFrame) -> DataFrame:
    """Per vendor: first recorded claimable amount, latest amount, change since
    first and number of distinct entries."""
    entries = history.distinct()
    per_vendor = entries.groupBy("proveedor").agg(
        F.min(F.struct("fecha", "monto_reclamable")).alias("first"),
        F.max(F.struct("fecha", "monto_reclamable")).alias("last"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return per_vendor.select(
        "proveedor",
        F.col("first.monto_reclamable").alias("first_amount"),
        F.col("last.monto_reclamable").alias("latest_amount"),
        round_even(F.col("last.monto_reclamable") - F.col("first.monto_reclamable"), 2).alias("change"),
        F.col("revisions").cast("bigint"),
    )


def dedupe_blocks(catalog: DataFrame) -> DataFrame:
    """One delivered file per vendor folder and period: the smallest lower-cased name."""
    runs = with_run_parts(catalog.filter(~is_lock_file()))
    best = runs.groupBy("vendor_folder", "period").agg(
        F.min(F.struct(F.lower(file_name()).alias("name"), F.col("path"))).alias("best")
    )
    return best.select("vendor_folder", "period", F.col("best.path").alias("path"))


def period_span(catalog: DataFrame) -> DataFrame:
    """A vendor's delivered block years collapsed to 'min-max' (gaps hidden)."""
    runs = catalog.filter(~is_lock_file()).withColumn("vendor_folder", vendor_folder())
    name = file_name()
    at = F.position(F.col("vendor_folder"), name)
    after = F.when(
        (F.col("vendor_folder") != "") & (at > 0),
        F.substring(name, at + F.length("vendor_folder"), F.length(name)),
    ).otherwise(name)
    years = F.regexp_extract_all(after, F.lit(r"(?<![0-9])(20[0-9]{2})(?![0-9])"), F.lit(1))
    exploded = runs.select("vendor_folder", F.explode(years).alias("y")).select(
        "vendor_folder", F.col("y").cast("int").alias("y")
    )
    spans = exploded.groupBy("vendor_folder").agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    return spans.select(
        "vendor_folder",
        F.when(F.col("lo") == F.col("hi"), F.col("lo").cast("string"))
        .otherwise(F.concat(F.col("lo").cast("string"), F.lit("-"), F.col("hi").cast("string")))
        .alias("span"),
    )


def exception_summary(rows: DataFrame) -> DataFrame:
    """Per vendor: gross variance, distinct invoices, orders (blank counts as a
    value) and receipts, plus a TOTAL row summing the vendor rows."""
    per_vendor = rows.groupBy("proveedor").agg(
        round_even(F.sum("variance"), 2).alias("variance"),
        F.count_distinct("factura").alias("invoices"),
        F.count_distinct(F.coalesce(F.col("pedido"), F.lit(""))).alias("orders"),
        F.count_distinct("folio").alias("receipts"),
    )
    per_vendor = per_vendor.select(
        "proveedor",
        "variance",
        F.col("invoices").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.col("receipts").cast("bigint"),
    )
    total = per_vendor.agg(
        F.lit("TOTAL").alias("proveedor"),
        round_even(F.sum("variance"), 2).alias("variance"),
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("receipts").cast("bigint").alias("receipts"),
    )
    return per_vendor.unionByName(total)


def exception_detail(rows: DataFrame) -> DataFrame:
    """Per vendor, receipt and store: sorted distinct orders and invoices as text,
    gross variance and row count."""
    def joined(c):
        v = trim_ws(c)
        return F.array_join(F.array_sort(F.collect_set(F.when(v != "", F.col(c)))), ", ")

    return rows.groupBy("proveedor", "nota_entrada", "tienda_cedis").agg(
        joined("pedido").alias("orders"),
        joined("factura").alias("invoices"),
        round_even(F.sum("variance"), 2).alias("variance"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
