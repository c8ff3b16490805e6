"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recoup.functions.codes import col_of, trim_ws

# Plain decimal numbers: optional sign, digits with an optional fraction, optional exponent.
# Rejects 'nan', 'inf' and Java suffixes such as '1.5d' that a bare cast would accept.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c) -> Column:
    """Text to double; blank or unparseable gives null."""
    text = trim_ws(col_of(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def nz(c) -> Column:
    """Null counts as 0."""
    return F.coalesce(col_of(c).cast("double"), F.lit(0.0))


def round_even(c, places: int) -> Column:
    """Round half to even at ``places`` decimals (scale, rint, unscale)."""
    scale = float(10**places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def as_cents4(c) -> Column:
    """Exact decimal form of a value already rounded to 4 places, for order-free sums."""
    return col_of(c).cast("decimal(24,4)")


def safe_div(num, den) -> Column:
    """num / den, or 0 when den is 0 or null."""
    den = col_of(den)
    return F.when(den != 0, col_of(num) / den).otherwise(F.lit(0.0))
