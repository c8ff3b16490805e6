"""Column expressions shared by the audit jobs (codes, keys, numbers, dates)."""

from recoup.functions.codes import (
    alnum_key,
    barcode_key,
    blank_to_null,
    clean_code,
    col_of,
    digits_key,
    invoice_key,
    invoice_strong_key,
    invoice_weak_key,
    is_blank,
    ledger_strong_key,
    ledger_weak_key,
    nonblank_or_null,
    receipt_key,
    refund_code,
    store_receipt,
    strip_leading_zeros,
    tax_id,
    trim_ws,
)
from recoup.functions.dates import month_label, parse_text_date, quarter_label, valid_pay_date
from recoup.functions.numbers import as_cents4, nz, parse_number, round_even, safe_div

__all__ = [
    "alnum_key",
    "as_cents4",
    "barcode_key",
    "blank_to_null",
    "clean_code",
    "col_of",
    "digits_key",
    "invoice_key",
    "invoice_strong_key",
    "invoice_weak_key",
    "is_blank",
    "ledger_strong_key",
    "ledger_weak_key",
    "month_label",
    "nonblank_or_null",
    "nz",
    "parse_number",
    "parse_text_date",
    "quarter_label",
    "receipt_key",
    "refund_code",
    "round_even",
    "safe_div",
    "store_receipt",
    "strip_leading_zeros",
    "tax_id",
    "trim_ws",
    "valid_pay_date",
]
