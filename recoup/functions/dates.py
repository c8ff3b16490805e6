"""Date parsing and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recoup import config
from recoup.functions.codes import col_of, trim_ws


def parse_text_date(c) -> Column:
    """Text date: a whole number above 20000 is a spreadsheet serial (days after
    1899-12-30); otherwise ISO ``YYYY-MM-DD`` or ``DD/MM/YYYY``; else null."""
    text = trim_ws(col_of(c))
    serial = F.when(text.rlike(r"^[0-9]{1,9}$"), text.cast("int"))
    return (
        F.when(serial > 20000, F.date_add(F.lit(config.SERIAL_DATE_EPOCH).cast("date"), serial))
        .when(serial.isNotNull(), F.lit(None).cast("date"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "d/M/yyyy"))
    )


def valid_pay_date(d) -> Column:
    """Payment dates in or before 1900 are placeholders and become null."""
    d = col_of(d)
    return F.when(F.year(d) > 1900, d)


def quarter_label(d) -> Column:
    """'<year>-T<quarter>' of a date; null for a null date."""
    d = col_of(d)
    return F.when(d.isNotNull(), F.concat(F.year(d).cast("string"), F.lit("-T"), F.quarter(d).cast("string")))


def month_label(d) -> Column:
    d = col_of(d)
    return F.date_format(d, "yyyy-MM")
