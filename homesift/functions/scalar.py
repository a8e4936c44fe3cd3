"""Scalar column expressions: recodes, flags, casts, unit changes and derived features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode_values(col: Column, mapping: Mapping, default_as_text: bool = True) -> Column:
    """Map listed values to labels; other values pass through as text (or null)."""
    expr = None
    for value, label in mapping.items():
        expr = (F.when(col == F.lit(value), F.lit(label)) if expr is None
                else expr.when(col == F.lit(value), F.lit(label)))
    other = col.cast("string") if default_as_text else F.lit(None).cast("string")
    return other if expr is None else expr.otherwise(other)


def number_as_text(col: Column) -> Column:
    """Text of a number as Python prints it: whole doubles keep their '.0'."""
    return col.cast("string")


def flag_to_int(col: Column, true_text: str = "Y", false_text: str = "0") -> Column:
    """Exactly ``true_text`` gives 1, exactly ``false_text`` gives 0, anything else null."""
    return (F.when(col == F.lit(true_text), F.lit(1))
            .when(col == F.lit(false_text), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def truncate_to_int(col: Column) -> Column:
    """Cast toward zero."""
    return col.cast("long").cast("int")


def cast_to_label(col: Column) -> Column:
    """Integer text of a number: 1.0 gives '1'."""
    return col.cast("long").cast("string")


def rescale(col: Column, divisor: float) -> Column:
    return col / F.lit(float(divisor))


def age_at(year: int, built: Column) -> Column:
    return (F.lit(year) - truncate_to_int(built)).cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Quotient, null when the divisor is zero or null (ANSI ``/`` would raise)."""
    return F.try_divide(numerator, denominator)
