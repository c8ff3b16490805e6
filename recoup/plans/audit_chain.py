"""The audit chain as one DataFrame plan: audit, select, net refunds, claim.

``claims_chain`` is the heart of every audit run: it audits each ledger line,
totals receipts, selects the receipts to claim, applies the supplier refunds
already made and keeps the claims still open, with their detail and
per-vendor totals. Nothing is collected; every output is a lazy DataFrame
derived from the same audited ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup import config
from recoup.operators import audit, refunds
from recoup.operators.common import materialize
from recoup.operators.ledger import vendor_id


@dataclass
class ClaimsResult:
    audited: DataFrame
    receipts: DataFrame
    selected: DataFrame
    claims: DataFrame
    allocated: DataFrame
    surviving: DataFrame
    log: DataFrame
    detail: DataFrame
    totals: DataFrame


def claims_chain(lines: DataFrame, payments: DataFrame, settings: config.AuditSettings | None = None,
                 audited: DataFrame | None = None, receipts: DataFrame | None = None) -> ClaimsResult:
    """Select overpaid receipts, net refunds already made and drop settled claims.
    ``receipts`` may carry receipt totals merged from period partials."""
    settings = settings or config.AuditSettings()
    audited = audited if audited is not None else audit.audit_lines(lines)
    if receipts is None:
        receipts = audit.receipt_totals(audited, settings.receipt_key_prefix)
    selected = audit.select_claims(receipts, settings.claim_threshold)
    # Claims are one row per claimed receipt, a small fraction of the ledger; they
    # feed allocation, detail and totals, so they are materialized once.
    claims = materialize(audit.claims_by_receipt(selected, settings.default_business_unit))
    refund_rows = refunds.classify_refunds(payments)
    allocation = refunds.allocate(claims, refund_rows, settings.refund_tolerance)
    allocated = allocation["claims"]
    surviving = refunds.drop_settled(allocated, settings.claim_threshold, settings.refund_tolerance)
    detail = audit.claim_detail(audited, surviving)
    vendors = lines.select(vendor_id().alias("vendor_id"))
    totals = audit.claim_totals(surviving, vendors)
    return ClaimsResult(
        audited=audited,
        receipts=receipts,
        selected=selected,
        claims=claims,
        allocated=allocated,
        surviving=surviving,
        log=allocation["log"],
        detail=detail,
        totals=totals,
    )


CLAIM_COLUMNS = (
    "vendor_id",
    "receipt_key",
    "store_id",
    "business_unit",
    "order_date",
    "order_no",
    "receipt_date",
    "receipt_no",
    "invoice_no",
    "paid",
    "due",
    "variance",
    "auditor_note",
    "pay_date_text",
    "pay_document",
    "refund_kinds",
    "applied",
    "adjusted_variance",
    "pending_flag",
    "pending_count",
    "pending_amount",
)


def claim_table(allocated: DataFrame) -> DataFrame:
    """The delivered claim shape (gross figures plus the refund columns)."""
    return allocated.select(*CLAIM_COLUMNS)

