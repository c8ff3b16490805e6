"""Column expressions that clean codes and build the audit's keys.

Codes arrive as numbers, floats (``1234.0``), zero-padded or space-padded text.
Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recoup import config


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped around codes: the characters of the regex class \s.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_ws(c) -> Column:
    """Remove surrounding white space, tabs included (``trim`` keeps tabs).
    ``btrim`` with an explicit character set avoids a regex on every value."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True for null or text that is empty after trimming."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == "")


def blank_to_null(c) -> Column:
    c = trim_ws(col_of(c))
    return F.when(c != "", c)


def clean_code(c) -> Column:
    """Trimmed code; ``123.0`` becomes ``123``; null becomes ''. The regex runs
    only on values ending in '.0'."""
    trimmed = trim_ws(col_of(c))
    cleaned = F.when(trimmed.endswith(".0"), F.regexp_replace(trimmed, r"^(-?\d+)\.0$", "$1")).otherwise(trimmed)
    return F.coalesce(cleaned, F.lit(""))


def strip_leading_zeros(c) -> Column:
    """Leading zeros removed, unless the code is all zeros."""
    c = col_of(c)
    stripped = F.regexp_replace(c, r"^0+", "")
    return F.when(stripped == "", c).otherwise(stripped)


def refund_code(c) -> Column:
    """Code form used to link refunds: cleaned and without leading zeros."""
    return strip_leading_zeros(clean_code(c))


def tax_id(c) -> Column:
    """Tax ID trimmed and upper-cased; null stays null."""
    return F.upper(trim_ws(col_of(c)))


def right_padded(c, width: int) -> Column:
    """Last ``width`` characters of the text left-padded with zeros to ``width``."""
    padded = F.concat(F.lit("0" * width), col_of(c))
    return F.substring(padded, -width, width)


def receipt_key(store, receipt, prefix: str = config.RECEIPT_KEY_PREFIX) -> Column:
    """Receipt key: prefix + last 4 of the store + last 8 of the receipt."""
    return F.concat(
        F.lit(prefix),
        right_padded(clean_code(store), 4),
        right_padded(clean_code(receipt), 8),
    )


def store_receipt(store, receipt) -> Column:
    """Cleaned store followed directly by the cleaned receipt."""
    return F.concat(clean_code(store), clean_code(receipt))


def invoice_key(vendor, store, invoice) -> Column:
    """Invoice group key: cleaned vendor, store and invoice joined by '|'."""
    return F.concat_ws("|", clean_code(vendor), clean_code(store), clean_code(invoice))


def digits_key(c) -> Column:
    """Only the digits, without leading zeros; '' when there are none."""
    digits = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), r"[^0-9]", "")
    return F.ltrim(digits, F.lit("0"))


def alnum_key(c) -> Column:
    """Upper-case letters A-Z and digits only."""
    return F.regexp_replace(F.upper(F.coalesce(col_of(c), F.lit(""))), r"[^A-Z0-9]", "")


def barcode_key(c) -> Column:
    """Barcode digits without leading zeros; scientific notation gives ''."""
    cleaned = clean_code(c)
    return F.when(cleaned.rlike(r"[0-9][eE]"), F.lit("")).otherwise(digits_key(cleaned))


def ledger_strong_key(invoice) -> Column:
    return alnum_key(clean_code(invoice))


def ledger_weak_key(invoice) -> Column:
    return digits_key(clean_code(invoice))


def invoice_strong_key(series, number) -> Column:
    return alnum_key(F.concat(F.coalesce(col_of(series), F.lit("")), F.coalesce(col_of(number), F.lit(""))))


def invoice_weak_key(number) -> Column:
    return digits_key(number)


def nonblank_or_null(c) -> Column:
    """A key part, or null when blank so that it never joins."""
    c = col_of(c)
    return F.when(c != "", c)
