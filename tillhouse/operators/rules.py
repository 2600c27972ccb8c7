"""Split rows into clean and quarantined by ordered validity rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_REJECTION = "UNKNOWN_REJECTION"


def first_reason(reasons: Sequence[tuple[str, Column]], default: str = UNKNOWN_REJECTION) -> Column:
    """The label of the first rule whose condition is true, else ``default``.

    A condition that evaluates to NULL does not fire.
    """
    expr = None
    for label, condition in reasons:
        cond = F.coalesce(condition, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_clean(valid: Column) -> Column:
    """A row is clean only when its validity predicate is true (NULL is not)."""
    return F.coalesce(valid, F.lit(False))


def clean_rows(df: DataFrame, valid: Column) -> DataFrame:
    """Rows whose validity predicate is true. A filter already drops NULL, so the
    bare predicate is used: its conjuncts (IS NOT NULL tests, comparisons) are
    pushed into the scan."""
    return df.where(valid)


def quarantined_rows(
    df: DataFrame,
    valid: Column,
    reasons: Sequence[tuple[str, Column]],
    reason_column: str = "rejection_reason",
) -> DataFrame:
    """Exactly the rows ``clean_rows`` rejects, each with its first reason."""
    return df.where(~is_clean(valid)).withColumn(reason_column, first_reason(reasons))


def split_by_rules(
    df: DataFrame,
    valid: Column,
    reasons: Sequence[tuple[str, Column]],
    reason_column: str = "rejection_reason",
) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: complementary row sets of ``df``.

    Each side is a filter over the same input, so both push their predicates
    into the scan and no intermediate copy is materialized.
    """
    return clean_rows(df, valid), quarantined_rows(df, valid, reasons, reason_column)
