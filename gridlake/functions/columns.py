"""Scalar rules as ``Column`` builders.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  Thousands separators, currency signs and words do not convert.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A date written yyyy/MM/dd with two-digit month and day.
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_nonzero_label(columns: Sequence[str], default: str = "unknown") -> Column:
    """Name of the first column whose value is neither 0 nor NULL, else ``default``.

    Negative values count as present.  A project holding several technologies
    is labelled by the first one only.  Built as one SQL CASE expression.
    """
    branches = " ".join(f"WHEN `{c}` <> 0 THEN '{c}'" for c in columns)
    return F.expr(f"CASE {branches} ELSE '{default}' END")


def first_nonzero_value(columns: Sequence[str]) -> Column:
    """Value (as double) of the first column that is neither 0 nor NULL, else NULL."""
    branches = " ".join(f"WHEN `{c}` <> 0 THEN CAST(`{c}` AS DOUBLE)" for c in columns)
    return F.expr(f"CASE {branches} END")


def composite_circuit_id(circuit: str | Column, section: str | Column) -> Column:
    """``<circuit>_<section>``; ``<circuit>_`` when the section is NULL, NULL when the circuit is."""
    return F.concat(
        _col(circuit).cast("string"), F.lit("_"), F.coalesce(_col(section).cast("string"), F.lit(""))
    )


def is_slash_date_prefix(c: str | Column) -> Column:
    """Whether the first 10 characters are a real yyyy/MM/dd date."""
    return parse_date_prefix(c).isNotNull()


def parse_date_prefix(c: str | Column) -> Column:
    """The date in the first 10 characters read as yyyy/MM/dd, else NULL.

    Month and day must have two digits and the date must exist; anything else
    (``n/a``, dash form, 2024/02/30) gives NULL rather than an error.
    """
    prefix = F.substring(_col(c), 1, 10)
    return F.when(
        prefix.rlike(SLASH_DATE_PATTERN), F.try_to_date(prefix, "yyyy/MM/dd")
    )


def is_plain_decimal(c: str | Column) -> Column:
    """Whether the trimmed text is a plain decimal number."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text that is a plain decimal number as double, anything else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def default_status(c: str | Column, default: str = "Planned") -> Column:
    """NULL status becomes ``default``; empty text stays as it is."""
    return F.coalesce(_col(c), F.lit(default))


def total_charges(a: str | Column, b: str | Column) -> Column:
    """Row-wise ``a + b``, either one alone when the other is NULL, NULL when both are."""
    a, b = _col(a), _col(b)
    return F.coalesce(a + b, a, b)


def year_from_period(period: str | Column) -> Column:
    """Year of a ``YYYY-MM`` period as text ('2025')."""
    return F.split_part(_col(period), F.lit("-"), F.lit(1))


def month_from_period(period: str | Column) -> Column:
    """Month of a ``YYYY-MM`` period as text without leading zero ('9', '10')."""
    return F.split_part(_col(period), F.lit("-"), F.lit(2)).cast("int").cast("string")


def period_index(period: str | Column) -> Column:
    """Months since year 0 of a ``YYYY-MM`` period, for month arithmetic."""
    year = F.split_part(_col(period), F.lit("-"), F.lit(1)).cast("int")
    month = F.split_part(_col(period), F.lit("-"), F.lit(2)).cast("int")
    return year * 12 + month - 1


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Sort order 'smallest by these columns, in this order, NULLs last'."""
    return [F.col(c).asc_nulls_last() for c in columns]


def circuit_reference(c: str | Column, cut_at_underscore: bool) -> Column:
    """A resource's circuit reference: trimmed, optionally cut before the first '_'."""
    text = F.trim(_col(c))
    if cut_at_underscore:
        text = F.substring_index(text, "_", 1)
    return text


# Scale of the exact decimal sums below: values are summed with 9 decimals.
EXACT_SUM_TYPE = "decimal(38,9)"


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column computed over exact decimals, as double.

    Floating-point sums depend on the order rows are added, which changes with
    partitioning; summing decimals makes a rerun give bit-identical results.
    If a value, or the sum, is too large for them (or not finite), the whole
    sum is a plain double one instead, so no value is ever left out.
    """
    value = _col(c).cast("double")
    exact = value.try_cast(EXACT_SUM_TYPE)
    return F.when(F.count(exact) == F.count(value), F.coalesce(F.try_sum(exact).cast("double"), F.sum(value))).otherwise(F.sum(value))


def exact_avg(c: str | Column) -> Column:
    """Mean of the non-NULL values, from ``exact_sum`` and the count (NULL over no value)."""
    return exact_sum(c) / F.count(_col(c))
