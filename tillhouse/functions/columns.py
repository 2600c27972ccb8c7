"""Column expressions shared by the pipeline.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: the whole string is Unicode white space (space, tab, no-break
# space and the rest of the Unicode White_Space set); matches the empty string.
_BLANK = r"(?U)^\s*$"

# A decimal number written as text, such as 12.50, -3, .5 or 1e3.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer written as text.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only Unicode white space."""
    c = col_of(c)
    return c.isNull() | c.rlike(_BLANK)


def is_decimal_text(c: Column | str) -> Column:
    return col_of(c).rlike(_DECIMAL_TEXT)


def is_integer_text(c: Column | str) -> Column:
    return col_of(c).rlike(_INTEGER_TEXT)


def non_negative(c: Column | str) -> Column:
    """``c >= 0`` under IEEE rules: NaN is not >= 0 (Spark orders NaN above all numbers)."""
    c = col_of(c)
    return (c >= 0) & ~F.isnan(c)


def negative(c: Column | str) -> Column:
    """``c < 0``; NaN is never negative (Spark already orders NaN above 0)."""
    return col_of(c) < 0


def money_sum(c: Column | str, scale: int = 2) -> Column:
    """Sum of non-NULL amounts, exact in units of 10**-scale, as a double.

    Each amount is rounded to the unit and summed as a decimal, so the total
    does not depend on row order or partitioning. A NaN amount makes the sum
    NaN. NULL when the group has no non-NULL amount.
    """
    c = col_of(c)
    exact = F.sum(F.when(~F.isnan(c), c).cast(f"decimal(18,{scale})"))
    return F.when(F.max(F.isnan(c)), F.lit(float("nan"))).otherwise(exact.cast("double"))


def money_sum_decimal(c: Column | str, scale: int = 2) -> Column:
    """Exact decimal sum of non-NULL, non-NaN amounts (for further exact arithmetic)."""
    c = col_of(c)
    return F.sum(F.when(~F.isnan(c), c).cast(f"decimal(18,{scale})"))


def version_key(customer_id: Column | str, valid_from: Column | str) -> Column:
    """Stable non-negative 60-bit key of a (customer_id, valid_from) pair.

    The first 15 hex digits of md5("<customer_id>:<epoch microseconds>"):
    the same pair always gives the same key, -1 is never produced, and the
    value can be recomputed by any engine with md5.
    """
    text = F.concat(col_of(customer_id), F.lit(":"), F.unix_micros(col_of(valid_from)).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL and unequal to any value."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def greatest_first(cols: Sequence[str | Column]) -> list[Column]:
    """Sort order 'greatest first, NULL lowest' for each column (NaN counts highest)."""
    return [F.desc_nulls_last(c) if isinstance(c, str) else c.desc_nulls_last() for c in cols]


def is_one_of(c: Column | str, values: Sequence) -> Column:
    """True where ``c`` equals one of the values, of which None matches NULL; never NULL itself."""
    c = col_of(c)
    found = F.coalesce(c.isin([v for v in values if v is not None]), F.lit(False))
    return found | c.isNull() if any(v is None for v in values) else found
