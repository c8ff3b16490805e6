"""Audit calculations: line audit, receipt and invoice totals, claim selection.

Receipt- and invoice-level figures are grouped aggregates (sums, maxima and
``min(struct)`` picks), which Spark combines on the map side before the
shuffle; no window spans a receipt, a vendor or the whole ledger. A receipt
with no receipt number gathers all such lines of a store, so a window there
would put a hot group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup import config
from recoup.functions import (
    as_cents4,
    clean_code,
    is_blank,
    nz,
    round_even,
    safe_div,
    store_receipt,
    trim_ws,
)
from recoup.operators.ledger import ledger_trim_label, with_receipt_keys

# Ledger columns that receipt totals are made from.
RECEIPT_INPUTS = (
    "line_seq", "vndnbr", "strnbr", "rcvnbr", "po_org", "ponbr", "podt", "rcvdt", "invnbr", "invnbr_ne",
    "can_rec", "ctouni", "iva_t007s", "ieps_t007s", "ctonto_edi", "prieps_edi", "poriva_edi", "uuid",
    "paynetamt", "tot_pagado_ne", "paychkdt_ne", "paychknbr_ne", "concepto",
)
# All ledger columns that claims and their detail are made from.
CLAIM_INPUTS = RECEIPT_INPUTS + (
    "nombre_division", "po_groupdescrip", "grupoarticulo", "cltstyle", "codbarra", "itmdesc", "fact_empaq",
)
AUDIT_COLUMNS = ("has_invoice", "audited_cost", "audited_vat_rate", "audited_excise_rate", "audited_amount")


def audit_lines(lines: DataFrame) -> DataFrame:
    """Audit each line at the lower of system and invoiced cost.

    ``has_invoice`` when the line carries a uuid or an invoice cost. The
    invoiced cost wins only when it is above 0 and below the system cost; the
    invoice tax rates apply whenever the line has an invoice, even when 0.
    Cost and amount round to 4 places and rates to 6, half to even.
    """
    has_invoice = ~is_blank("uuid") | F.col("ctonto_edi").isNotNull()
    inv_cost = nz("ctonto_edi")
    sys_cost = nz("ctouni")
    cost = F.when(has_invoice & (inv_cost > 0) & (inv_cost < sys_cost), inv_cost).otherwise(sys_cost)
    vat = F.when(has_invoice, nz("poriva_edi")).otherwise(nz("iva_t007s"))
    excise = F.when(has_invoice, nz("prieps_edi")).otherwise(nz("ieps_t007s"))
    staged = lines.withColumns(
        {
            "has_invoice": has_invoice,
            "audited_cost": round_even(cost, 4),
            "audited_vat_rate": round_even(vat, 6),
            "audited_excise_rate": round_even(excise, 6),
        }
    )
    amount = (
        F.col("audited_cost")
        * nz("can_rec")
        * (F.lit(1.0) + F.col("audited_vat_rate"))
        * (F.lit(1.0) + F.col("audited_excise_rate"))
    )
    return staged.withColumn("audited_amount", round_even(amount, 4))


def _first_line_fields():
    """The line a claim takes its order, dates, invoice and store from: first by
    order date, receipt date and invoice, nulls last, then by line_seq.

    The struct carries the raw values; they are cleaned only for the winning
    line of each claimed receipt, not for every line that competes."""
    return F.struct(
        F.col("podt").isNull().alias("k1"),
        F.col("podt").alias("k2"),
        F.col("rcvdt").isNull().alias("k3"),
        F.col("rcvdt").alias("k4"),
        F.col("invnbr").isNull().alias("k5"),
        F.col("invnbr").alias("k6"),
        F.col("line_seq").alias("k7"),
        F.col("strnbr").alias("strnbr"),
        F.col("po_org").alias("po_org"),
        F.col("ponbr").alias("ponbr"),
        F.col("rcvnbr").alias("rcvnbr"),
        F.col("invnbr_ne").alias("invnbr_ne"),
        F.col("paychkdt_ne").alias("paychkdt_ne"),
        F.col("paychknbr_ne").alias("paychknbr_ne"),
    )


def receipt_partials(audited: DataFrame, prefix: str = config.RECEIPT_KEY_PREFIX, extra=()) -> dict:
    """Combinable per-receipt and per-vendor aggregates of audited lines.

    Every column is a sum, maximum or minimum, so partials of disjoint slices of
    the ledger (``extra`` grouping columns such as a period) merge into the
    whole-ledger figures with the same functions.
    """
    keyed = with_receipt_keys(audited, prefix)
    label = ledger_trim_label()
    has_receipt = ~is_blank("rcvnbr")
    per_receipt = keyed.groupBy("vendor_id", "receipt_key", *extra).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(as_cents4("audited_amount")).alias("due_exact"),
        F.max(nz("tot_pagado_ne")).alias("paid_receipt_source"),
        F.max(nz("paynetamt")).alias("paid_net_source"),
        F.max(has_receipt.cast("int")).alias("has_receipt_no"),
        F.max((has_receipt & (label == config.LABEL_COST_DIFFERENCE)).cast("int")).alias("cost_label"),
        # Only lines with a receipt number can start a claim, so only they compete.
        F.min(F.when(has_receipt, _first_line_fields())).alias("first_line"),
    )
    # Vendor decisions come from a narrow scan aggregated per vendor; the map-side
    # combine leaves one row per vendor and task, so this branch barely shuffles.
    per_vendor = keyed.groupBy("vendor_id", *extra).agg(
        F.max(F.col("tot_pagado_ne").isNotNull().cast("int")).alias("vendor_has_receipt_paid"),
        F.max(label.isin(*config.AUDIT_LABELS).cast("int")).alias("label_driven"),
    )
    return {"receipts": per_receipt, "vendors": per_vendor}


RECEIPT_MERGE = {
    "lines": F.sum,
    "due_exact": F.sum,
    "paid_receipt_source": F.max,
    "paid_net_source": F.max,
    "has_receipt_no": F.max,
    "cost_label": F.max,
    "first_line": F.min,
}
VENDOR_MERGE = {"vendor_has_receipt_paid": F.max, "label_driven": F.max}


def merge_receipt_partials(receipts: DataFrame, vendors: DataFrame) -> dict:
    """Merges partials of several slices: sums add, maxima and minima combine."""
    r = receipts.groupBy("vendor_id", "receipt_key").agg(*[f(c).alias(c) for c, f in RECEIPT_MERGE.items()])
    v = vendors.groupBy("vendor_id").agg(*[f(c).alias(c) for c, f in VENDOR_MERGE.items()])
    return {"receipts": r, "vendors": v}


def finish_receipts(receipts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Due, paid and variance per receipt from merged partials."""
    out = receipts.join(vendors, "vendor_id", "left")
    paid = F.when(F.col("vendor_has_receipt_paid") == 1, F.col("paid_receipt_source")).otherwise(F.col("paid_net_source"))
    due = round_even(F.col("due_exact").cast("double"), 4)
    return out.select(
        "vendor_id",
        "receipt_key",
        F.col("lines").cast("bigint").alias("lines"),
        due.alias("due"),
        round_even(paid, 4).alias("paid"),
        (F.col("has_receipt_no") == 1).alias("has_receipt_no"),
        (F.col("cost_label") == 1).alias("cost_label"),
        (F.col("label_driven") == 1).alias("label_driven"),
        "first_line",
    ).withColumn("variance", round_even(F.col("paid") - F.col("due"), 4))


def receipt_totals(audited: DataFrame, prefix: str = config.RECEIPT_KEY_PREFIX) -> DataFrame:
    """Due, paid and variance per (vendor, receipt), with what claim selection needs.

    due sums the audited amounts; paid is the maximum of the vendor's paid
    source over the receipt's lines (the payment repeats on each line). The
    source is decided per vendor: ``tot_pagado_ne`` when any line of the vendor
    has it, else ``paynetamt``. Both candidates are aggregated per receipt and the
    vendor decision is joined onto the receipt table, so lines are shuffled once.
    """
    parts = receipt_partials(audited, prefix)
    return finish_receipts(parts["receipts"], parts["vendors"])


def receipt_variance(audited: DataFrame) -> DataFrame:
    return receipt_totals(audited).select("vendor_id", "receipt_key", "lines", "due", "paid", "variance")


def invoice_totals(audited: DataFrame) -> DataFrame:
    """Due, paid and variance per vendor + store + invoice; null parts still group.
    The paid source is ``tot_pagado_inv`` for vendors that have it on any line."""
    keyed = with_receipt_keys(audited)
    per_invoice = keyed.groupBy("vendor_id", "invoice_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(as_cents4("audited_amount")).alias("due_exact"),
        F.max(nz("tot_pagado_inv")).alias("paid_invoice_source"),
        F.max(nz("paynetamt")).alias("paid_net_source"),
    )
    vendor_flags = keyed.groupBy("vendor_id").agg(
        F.max(F.col("tot_pagado_inv").isNotNull().cast("int")).alias("vendor_has_invoice_paid")
    )
    out = per_invoice.join(vendor_flags, "vendor_id", "left")
    paid = F.when(F.col("vendor_has_invoice_paid") == 1, F.col("paid_invoice_source")).otherwise(F.col("paid_net_source"))
    return out.select(
        "vendor_id",
        "invoice_key",
        "lines",
        round_even(F.col("due_exact").cast("double"), 4).alias("due"),
        round_even(paid, 4).alias("paid"),
    ).withColumn("variance", round_even(F.col("paid") - F.col("due"), 4))


def invoice_variance(audited: DataFrame) -> DataFrame:
    return invoice_totals(audited).select("invoice_key", "lines", "due", "paid", "variance")


def stamp_totals(audited: DataFrame, receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Receipt and invoice totals written back on every line (the delivered ledger
    carries them). Joins on the aggregated tables; adaptive execution splits a
    hot receipt key of the line side."""
    keyed = with_receipt_keys(audited)
    r = receipts.select(
        "vendor_id",
        "receipt_key",
        F.col("due").alias("receipt_due"),
        F.col("paid").alias("receipt_paid"),
        F.col("variance").alias("receipt_variance"),
    )
    i = invoices.select(
        "vendor_id",
        "invoice_key",
        F.col("due").alias("invoice_due"),
        F.col("paid").alias("invoice_paid"),
        F.col("variance").alias("invoice_variance"),
    )
    return keyed.join(r, ["vendor_id", "receipt_key"], "left").join(i, ["vendor_id", "invoice_key"], "left")


def control_columns(lines: DataFrame) -> DataFrame:
    """Legacy control figures shown beside each line; they never feed claims.
    Null numbers count as 0 and division by 0 gives 0."""
    pack = nz("fact_empaq")
    gross = nz("poitmgrscst")
    net = nz("poitmnetcst")
    inv_cost = nz("ctonto_edi")
    qty = nz("can_rec")
    discount = F.when(gross != 0, F.lit(100.0) - F.lit(100.0) * net / gross).otherwise(F.lit(0.0))
    staged = lines.withColumns(
        {
            "vendor_id": clean_code("vndnbr"),
            "store_receipt": store_receipt("strnbr", "rcvnbr"),
            "qty_gap": nz("canfac_edi") * pack - qty,
            "discount_pct": discount,
        }
    )
    staged = staged.withColumn(
        "system_unit_cost", safe_div(gross, pack) * (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0))
    )
    staged = staged.withColumn(
        "best_cost",
        F.when((inv_cost > 0) & (inv_cost < F.col("system_unit_cost")), inv_cost).otherwise(F.col("system_unit_cost")),
    )
    staged = staged.withColumns(
        {
            "best_amount": F.col("best_cost") * qty * F.lit(1.16),
            "cost_gap": inv_cost - F.col("best_cost"),
            "piece_cost": safe_div(inv_cost, pack),
        }
    )
    groups = staged.groupBy("vendor_id", "store_receipt").agg(F.sum("best_amount").alias("group_amount"))
    return staged.join(groups, ["vendor_id", "store_receipt"], "left")


def select_claims(receipts: DataFrame, threshold: float = config.CLAIM_THRESHOLD) -> DataFrame:
    """Receipts to claim.

    A vendor with any auditor label among the audit labels is label-driven: its
    receipts with a 'dif costos' line are claimed. Other vendors claim receipts
    whose variance is strictly above the threshold. Lines without a receipt
    number never form a claimed receipt.
    """
    by_label = F.col("label_driven") & F.col("cost_label")
    by_threshold = ~F.col("label_driven") & (F.col("variance") > F.lit(threshold))
    return receipts.filter(F.col("has_receipt_no") & (by_label | by_threshold)).withColumn(
        "rule", F.when(F.col("label_driven"), F.lit("label")).otherwise(F.lit("threshold"))
    )


def claims_by_receipt(selected: DataFrame, default_business_unit: str = "SIN NEGOCIO") -> DataFrame:
    """One claim row per selected receipt, from its first line. The invoice is
    the paid invoice when present, else the ordered one."""
    first = F.col("first_line")
    unit = F.when(~is_blank(first.getField("po_org")), first.getField("po_org")).otherwise(
        F.lit(default_business_unit)
    )
    invoice = F.when(~is_blank(first.getField("invnbr_ne")), first.getField("invnbr_ne")).otherwise(
        first.getField("k6")
    )
    return selected.select(
        "vendor_id",
        "receipt_key",
        clean_code(first.getField("strnbr")).alias("store_id"),
        unit.alias("business_unit"),
        first.getField("k2").alias("order_date"),
        clean_code(first.getField("ponbr")).alias("order_no"),
        first.getField("k4").alias("receipt_date"),
        clean_code(first.getField("rcvnbr")).alias("receipt_no"),
        invoice.alias("invoice_no"),
        "paid",
        "due",
        "variance",
        "rule",
        F.lit("").alias("auditor_note"),
        first.getField("paychkdt_ne").alias("pay_date_text"),
        clean_code(first.getField("paychknbr_ne")).alias("pay_document"),
    )


DETAIL_COLUMNS = (
    "vendor_id",
    "receipt_key",
    "line_seq",
    "order_no",
    "order_date",
    "receipt_no",
    "receipt_date",
    "invoice_no",
    "store_id",
    "division",
    "category",
    "category_group",
    "material",
    "barcode",
    "description",
    "pack_factor",
    "qty_received",
    "system_cost",
    "audited_cost",
    "inv_excise_rate",
    "audited_excise_rate",
    "inv_vat_rate",
    "audited_vat_rate",
    "audited_amount",
)


def claim_detail(audited: DataFrame, claims: DataFrame) -> DataFrame:
    """All ledger lines of the claimed receipts: system, invoiced and audited values.
    No claims give no detail."""
    keyed = with_receipt_keys(audited)
    wanted = claims.select("vendor_id", "receipt_key").distinct()
    lines = keyed.join(wanted, ["vendor_id", "receipt_key"], "left_semi")
    invoice = F.when(~is_blank("invnbr_ne"), F.col("invnbr_ne")).otherwise(F.col("invnbr"))
    return lines.select(
        "vendor_id",
        "receipt_key",
        "line_seq",
        clean_code("ponbr").alias("order_no"),
        F.col("podt").alias("order_date"),
        clean_code("rcvnbr").alias("receipt_no"),
        F.col("rcvdt").alias("receipt_date"),
        invoice.alias("invoice_no"),
        clean_code("strnbr").alias("store_id"),
        F.col("nombre_division").alias("division"),
        F.col("po_groupdescrip").alias("category"),
        F.col("grupoarticulo").alias("category_group"),
        clean_code("cltstyle").alias("material"),
        clean_code("codbarra").alias("barcode"),
        F.col("itmdesc").alias("description"),
        nz("fact_empaq").alias("pack_factor"),
        nz("can_rec").alias("qty_received"),
        nz("ctouni").alias("system_cost"),
        "audited_cost",
        nz("prieps_edi").alias("inv_excise_rate"),
        "audited_excise_rate",
        nz("poriva_edi").alias("inv_vat_rate"),
        "audited_vat_rate",
        "audited_amount",
    )


def control_tax(rate: str):
    """The tax at a rate column, backed out of the invoice total."""
    r = nz(rate)
    return F.when(r > 0, nz("totfactura") / (F.lit(1.0) + r) * r).otherwise(F.lit(0.0))


def tax_disagrees(amount: str, rate: str, tolerance: float = config.TAX_TOLERANCE):
    """Whether a copied tax amount is further than the tolerance from the one backed out."""
    return F.abs(nz(amount) - control_tax(rate)) > tolerance


def tax_cross_check(lines: DataFrame, tolerance: float = config.TAX_TOLERANCE) -> DataFrame:
    """Flags copied VAT or excise amounts that differ from the tax backed out of
    the invoice total by more than the tolerance. Nothing is corrected."""
    return lines.select(
        "line_seq",
        control_tax("poriva_edi").alias("control_vat"),
        tax_disagrees("impiva_edi", "poriva_edi", tolerance).alias("vat_flag"),
        control_tax("prieps_edi").alias("control_excise"),
        tax_disagrees("imieps_edi", "prieps_edi", tolerance).alias("excise_flag"),
    )


def claim_totals(claims: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor: sum of adjusted variance of surviving claims (0 without claims),
    with due, gross variance and pending refund subtotals."""
    per_vendor = claims.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("adjusted_variance").alias("claimed"),
        F.sum("due").alias("due"),
        F.sum("variance").alias("gross_variance"),
        F.sum("pending_amount").alias("pending_refunds"),
    )
    out = vendors.select("vendor_id").distinct().join(per_vendor, "vendor_id", "left")
    return out.select(
        "vendor_id",
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        round_even(F.coalesce("claimed", F.lit(0.0)), 2).alias("claimed"),
        round_even(F.coalesce("due", F.lit(0.0)), 2).alias("due"),
        round_even(F.coalesce("gross_variance", F.lit(0.0)), 2).alias("gross_variance"),
        round_even(F.coalesce("pending_refunds", F.lit(0.0)), 2).alias("pending_refunds"),
    )

