"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def clean_value(value: str | Column) -> Column:
    """The reading with NaN turned into null.

    Spark's min, max, avg and stddev return NaN as soon as one input is NaN,
    while the statistics must skip it like a missing value.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_usable_value(value: str | Column) -> Column:
    """True when the reading is neither null nor NaN."""
    c = F.col(value) if isinstance(value, str) else value
    return c.isNotNull() & ~F.isnan(c)


def hash_bucket(key: str | Column, salt: str, modulo: int) -> Column:
    """A repeatable bucket of the key in [0, modulo).

    The first 8 hex digits of md5('<salt>:<key>') read as an unsigned number,
    modulo `modulo`. It depends only on the key, never on partitioning, row
    order or the run, so every row of one patient lands in the same bucket.
    """
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c.cast("string")))
    as_number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(as_number, F.lit(modulo)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_where(condition: Column) -> Column:
    """Number of rows in the group for which `condition` is true."""
    return F.count(F.when(condition, F.lit(1)))
