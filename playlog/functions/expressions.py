"""Scalar column expressions used across operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def epoch_micros(ts: str | Column = "ts") -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (bigint)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def micros_between(start: Column, end: Column) -> Column:
    """Exact ``end - start`` in microseconds (bigint)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """``round(numerator / denominator, digits)`` of whole numbers, half away from zero.

    Rounds once, by whole-number division: a decimal quotient would already be
    rounded to its own scale. The denominator must be positive.
    """
    n, d = numerator.cast("decimal(30,0)"), denominator.cast("decimal(20,0)")
    half_up = F.call_function("div", F.abs(n) * F.lit(2 * 10**digits) + d, d * F.lit(2))
    return F.signum(n) * half_up / F.lit(10.0**digits)


def _whole_micros(seconds: Column) -> Column:
    return F.round(seconds.cast("decimal(38,6)") * F.lit(MICROS_PER_SECOND), 0)


def hours_from_seconds(total_seconds: Column) -> Column:
    """``round(total_seconds / 3600, 2)``, half away from zero."""
    return rounded_ratio(_whole_micros(total_seconds), F.lit(60 * MICROS_PER_MINUTE), 2)


def minutes_from_seconds(total_seconds: Column) -> Column:
    """``round(total_seconds / 60, 1)``, half away from zero."""
    return rounded_ratio(_whole_micros(total_seconds), F.lit(MICROS_PER_MINUTE), 1)


def exact_seconds(value: Column) -> Column:
    """A seconds value as ``decimal(38, 6)`` so that sums are exact and order-free."""
    return value.cast("decimal(38,6)")




def strip_prefix(column: str, prefix: str) -> Column:
    """Remove one leading literal ``prefix``; NULL stays NULL."""
    pattern = "^" + _regex_escape(prefix)
    return F.regexp_replace(F.col(column), pattern, "")


def _regex_escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def latest_non_null(value: str, order_micros: str = "_us") -> Column:
    """Aggregate: the value of the newest row where ``value`` is not NULL.

    Among rows sharing the newest time the greatest value wins. Works as a
    partial aggregate, so a hot group is combined map-side before any shuffle.
    Use :func:`merge_latest` to combine partial results.
    """
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order_micros).alias("t"), F.col(value).alias("v"))))


def merge_latest(partial: str) -> Column:
    """Combine partial :func:`latest_non_null` results."""
    return F.max(F.col(partial))
