"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(c: Column) -> Column:
    """Round to 2 decimals with ties to even on the binary double.

    ``rint(x * 100) / 100`` is what NumPy's ``round(2)`` does, so 0.125 gives
    0.12, 1.015 gives 1.01 and 0.545 gives 0.55.  Spark's ``round`` (half up)
    and ``bround`` (half even on the decimal value) both differ on such inputs.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def purchase_day(ts: Column) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(ts)


def as_integer(c: Column) -> Column:
    """Cast a float-coded id such as ``30.0`` to a long; null stays null."""
    return c.cast("double").cast("long")


def segment_slug(name: Column) -> Column:
    """File-safe slug of a segment label.

    Drops every ``, City of``, turns each space and hyphen into ``_`` and lower
    cases the rest; accented letters are kept.
    """
    no_city = F.regexp_replace(name, ", City of", "")
    return F.lower(F.regexp_replace(no_city, "[ -]", "_"))


def model_name(name: Column) -> Column:
    """Name under which a segment's model is catalogued."""
    return F.concat(F.lit("model_"), segment_slug(name))


def presence_flag(c: Column) -> Column:
    """1 when a (net) quantity is at least 1, else 0."""
    return F.when(c >= 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def clean_code(c: Column) -> Column:
    """An uploaded product code trimmed of white space and upper-cased."""
    return F.upper(F.trim(c))


def ratio(threshold: float | str | Fraction) -> Fraction:
    """A decimal threshold as an exact fraction (``0.2`` -> 1/5)."""
    if isinstance(threshold, Fraction):
        return threshold
    return Fraction(str(threshold))


def at_least(count: Column, threshold: float | str | Fraction, total: Column) -> Column:
    """``count >= threshold * total`` compared exactly on integers.

    Thresholds are decimals such as 0.2; comparing ``count * den >= num *
    total`` avoids the floating-point ceiling that makes 7 of 100 fail 0.07.
    """
    q = ratio(threshold)
    return count.cast("long") * F.lit(q.denominator) >= total.cast("long") * F.lit(q.numerator)


def min_count(threshold: float | str | Fraction, total: Column) -> Column:
    """Smallest integer count meeting ``threshold`` of ``total`` (exact ceiling)."""
    q = ratio(threshold)
    num = total.cast("long") * F.lit(q.numerator)
    return F.floor((num + F.lit(q.denominator - 1)) / F.lit(q.denominator)).cast("long")


def sorted_array(c: Column) -> Column:
    """Array sorted ascending with duplicates removed."""
    return F.array_sort(F.array_distinct(c))


def json_array_text(c: Column) -> Column:
    """A string array as JSON text with non-ASCII characters kept."""
    return F.to_json(c)
