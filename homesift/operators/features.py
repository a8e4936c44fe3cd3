"""Feature transforms: min-max scaling fitted on train, one-hot indicators, polynomial terms.

Fits return small models (one range per column, one level list per label); transforms are
single projections with the fitted values as literals, so scoring any sample is one pass.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MinMaxModel:
    """Per-column ``(min, max)`` of the fitting rows; ``x -> (x - min) / divisor``."""

    ranges: dict[str, tuple[float | None, float | None]]

    def divisor(self, column: str) -> float | None:
        lo, hi = self.ranges[column]
        if lo is None:
            return None
        return 1.0 if hi == lo else hi - lo

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale every fitted column; no clipping, nulls stay null, other columns pass."""
        exprs = {}
        for column, (lo, _) in self.ranges.items():
            if lo is None:
                exprs[column] = F.lit(None).cast("double")
            else:
                exprs[column] = (F.col(column).cast("double") - F.lit(lo)) / F.lit(self.divisor(column))
        return df.withColumns(exprs)

    def ranges_frame(self, spark) -> DataFrame:
        rows = [(c, lo, hi, self.divisor(c)) for c, (lo, hi) in self.ranges.items()]
        return spark.createDataFrame(rows, "column string, min double, max double, divisor double")


def fit_minmax(train: DataFrame, columns: Sequence[str]) -> MinMaxModel:
    """Min and max of each column's non-null values, from one aggregation."""
    row = train.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)],
    ).first()
    return MinMaxModel({c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)})


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[str]], drop_first: bool = True) -> DataFrame:
    """Append ``<col>_<level>`` integer indicators for each label column.

    ``levels`` are the full level lists; the first in sorted order is dropped when
    ``drop_first``. A null or unknown label gives 0 in every indicator of its column.
    """
    exprs = {}
    for column, values in levels.items():
        kept = sorted(values)[1:] if drop_first else sorted(values)
        for level in kept:
            exprs[f"{column}_{level}"] = F.coalesce(
                (F.col(column) == F.lit(level)).cast("int"), F.lit(0)
            )
    return df.withColumns(exprs)


def monomials(names: Sequence[str], degree: int) -> list[tuple[int, ...]]:
    """Index tuples of every monomial up to ``degree``, constant first, in degree then
    lexicographic order: (), (0,), (1,), ..., (0, 0), (0, 1), ..."""
    out: list[tuple[int, ...]] = [()]
    for d in range(1, degree + 1):
        out.extend(itertools.combinations_with_replacement(range(len(names)), d))
    return out


def term_name(names: Sequence[str], combo: tuple[int, ...]) -> str:
    """'1' for the constant; factors in column order, repeats written as powers."""
    if not combo:
        return "1"
    parts = []
    for index, group in itertools.groupby(combo):
        power = len(list(group))
        parts.append(names[index] if power == 1 else f"{names[index]}^{power}")
    return " ".join(parts)


def polynomial_terms(df: DataFrame, columns: Sequence[str], degree: int, keep: Sequence[str]) -> DataFrame:
    """One row per input row and monomial: the ``keep`` columns, ``term`` and ``value``.

    A term is a name and the places of its factors in an array of the row's values, where place 0 holds 1. So
    the code that Spark generates does not grow with the number of terms, and the expansion is never shuffled.
    """
    places = [f"__factor{i}" for i in range(degree)]
    terms = [
        F.struct(F.lit(term_name(columns, combo)).alias("term"),
                 *[F.lit(combo[i] + 1 if i < len(combo) else 0).alias(place) for i, place in enumerate(places)])
        for combo in monomials(columns, degree)
    ]
    values = df.select(*keep, F.array(F.lit(1.0), *[F.col(c).cast("double") for c in columns]).alias("__values"))
    value: Column = F.lit(1.0)
    for place in places:
        value = value * F.get("__values", F.col(place))
    return values.select(*keep, "__values", F.inline(F.array(*terms))).select(*keep, "term", value.alias("value"))
