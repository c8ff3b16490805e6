"""Column expressions over whole texts, all built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it
    inside a lambda. (Plain references are inlined there and computed per element.)"""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, _GAP))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")
