"""Shared column expressions on raw text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII characters that separate words: space and tab to carriage return.
SEPARATORS = " \t\n\x0b\f\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A plain column that a lambda mentions may be computed again for each element
    of the array; a lambda's own variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN)
    return F.filter(parts, lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    bare = F.btrim(text, F.lit(SEPARATORS))
    count = F.size(F.split(bare, SEPARATOR_RUN)).cast("long")
    return F.when(bare.isNull() | (bare == ""), F.lit(0).cast("long")).otherwise(count)
