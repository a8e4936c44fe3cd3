"""Least squares on ordinary numeric columns, for any number of rows.

Each task reduces its rows to a triangular factor (QR), a matrix as wide as there are terms, and factors
are stacked and reduced again until few are left. The last one stands for the whole table: every fit on some of
the terms, its residuals and its error on other rows follow from it. Unlike sums of products this keeps
full precision when columns are large or nearly dependent, as powers of features are.

Columns are first shifted and scaled by their mean and spread, which changes no fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.functions.special import regularized_beta
from homesift.operators.features import monomials, term_name
from homesift.operators.regression import design

# A term counts as a combination of earlier ones if this share of its length, or less, is left without them.
DEPENDENT = 1e-9
# Factors that are sent to the Spark driver at most, before they are reduced once more in tasks.
FEW_FACTORS = 64


@dataclass
class Scaling:
    """Mean and spread of each feature over the rows that a model is fitted to."""

    features: list[str]
    mean: np.ndarray
    spread: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.spread


@dataclass
class Factor:
    """Triangular factor of a table's terms and target (its last column), with the number of rows."""

    r: np.ndarray
    n: int

    def independent(self, n_terms: int | None = None) -> list[int]:
        """Terms that are no linear combination of earlier ones."""
        kept, basis = [], np.zeros((len(self.r), 0))
        for j in range(self.r.shape[1] - 1 if n_terms is None else n_terms):
            column = self.r[:, j]
            left = column - basis @ (basis.T @ column)
            left -= basis @ (basis.T @ left)
            if np.linalg.norm(left) > DEPENDENT * np.linalg.norm(column):
                kept.append(j)
                basis = np.column_stack([basis, left / np.linalg.norm(left)])
        return kept

    def solve(self, kept: Sequence[int]) -> np.ndarray:
        return np.linalg.lstsq(self.r[:, kept], self.r[:, -1], rcond=None)[0]

    def squared_error(self, kept: Sequence[int], coefficients: np.ndarray) -> float:
        """Sum of squared residuals of the table's rows for given coefficients."""
        return float(((self.r[:, -1] - self.r[:, kept] @ coefficients) ** 2).sum())


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """One aggregation; a constant feature is only shifted."""
    row = df.agg(*[f(F.col(c).cast("double")) for c in features for f in (F.avg, F.stddev_pop)]).first()
    values = np.array([math.nan if v is None else v for v in row], dtype=float).reshape(-1, 2)
    # The spread of a constant may come out as a rounding error of its mean.
    constant = ~(values[:, 1] > 1e-14 * np.abs(values[:, 0]))
    return Scaling(list(features), values[:, 0], np.where(constant, 1.0, values[:, 1]))


def _reduced(blocks: Iterator[tuple[str | None, np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
    """One factor per group from all blocks of a task; only factors are kept in memory."""
    factors: dict[str | None, tuple[np.ndarray, int]] = {}
    for group, block, n in blocks:
        before, n_before = factors.get(group, (block[:0], 0))
        factors[group] = np.linalg.qr(np.concatenate([before, block]), mode="r"), n_before + n
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(list(factors), pa.string()), "n": pa.array([n for _, n in factors.values()], pa.int64()),
        "factor": pa.array([r.tobytes() for r, _ in factors.values()], pa.binary())})


def factors(df: DataFrame, scaling: Scaling, target: str, degree: int = 1, by: str | None = None) -> dict[str | None, Factor]:
    """The factor of each group of rows, for all monomials of the scaled features up to ``degree``.

    Rows with a null in a feature or the target are left out. ``by`` must have few values.
    """
    columns = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate([*scaling.features, target])]
    part = F.col(by).cast("string") if by else F.lit(None).cast("string")
    rows = df.select(part.alias("part"), *columns).dropna(subset=[f"x{i}" for i in range(len(columns))])
    width, n_columns = len(monomials(scaling.features, degree)) + 1, len(columns)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks():
            for batch in batches:
                values = np.column_stack([batch.column(i + 1).to_numpy() for i in range(n_columns)])
                parts = np.array(batch.column(0).to_pylist(), dtype=object)
                for group in set(parts):
                    own = values[parts == group]
                    yield group, np.column_stack([design(scaling.apply(own[:, :-1]), degree), own[:, -1]]), len(own)

        return _reduced(blocks())

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduced((r["part"], np.frombuffer(r["factor"]).reshape(-1, width), r["n"]) for b in batches for r in b.to_pylist())

    schema = "part string, n long, factor binary"
    found = rows.mapInArrow(reduce_rows, schema)
    n_tasks = rows.rdd.getNumPartitions()
    while n_tasks > FEW_FACTORS:
        n_tasks = math.isqrt(n_tasks)
        found = found.repartition(n_tasks).mapInArrow(reduce_factors, schema)
    last = list(reduce_factors(iter([pa.RecordBatch.from_pylist([r.asDict() for r in found.collect()], pa.schema(
        [("part", pa.string()), ("n", pa.int64()), ("factor", pa.binary())]))])))[0].to_pylist()
    return {r["part"]: Factor(np.frombuffer(r["factor"]).reshape(-1, width), r["n"]) for r in last}


@dataclass
class PolynomialModel:
    """A fitted sum of monomials of scaled features."""

    scaling: Scaling
    terms: list[tuple[int, ...]]
    coefficients: np.ndarray

    def names(self) -> list[str]:
        return [term_name(self.scaling.features, t) for t in self.terms]

    def predict(self) -> Column:
        """The prediction; null where a feature is null."""
        scaled = [(F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))
                  for c, m, s in zip(self.scaling.features, self.scaling.mean, self.scaling.spread, strict=True)]
        total = sum((c * F.lit(0.0) for c in scaled), F.lit(0.0))
        for term, coefficient in zip(self.terms, self.coefficients, strict=True):
            value = F.lit(float(coefficient))
            for i in term:
                value = value * scaled[i]
            total = total + value
        return total


def fit_polynomial(df: DataFrame, features: Sequence[str], target: str, degree: int = 1) -> PolynomialModel:
    """Unpenalized least squares on all monomials of numeric features up to ``degree``.

    A monomial that is a linear combination of earlier ones is left out.
    """
    complete = df.dropna(subset=[*features, target])
    scaling = fit_scaling(complete, features)
    found = factors(complete, scaling, target, degree)
    if not found:
        raise ValueError(f"no row has {target} and all of {list(features)}")
    kept = found[None].independent()
    terms = monomials(scaling.features, degree)
    return PolynomialModel(scaling, [terms[j] for j in kept], found[None].solve(kept))


def regression_table(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """The joint linear fit with standard errors and t-tests: one row per term, the intercept first.

    ``beta`` is the coefficient in standard deviations of term and target. A term that is a linear
    combination of earlier ones has only nulls. Errors and tests are null without residual degrees of freedom. Rows
    with a null in a used column are left out; with no row left, every term has only nulls.
    """
    complete = df.dropna(subset=[*features, target])
    scaling = fit_scaling(complete, [*features, target])
    spread_y, scaling = scaling.spread[-1], Scaling(list(features), scaling.mean[:-1], scaling.spread[:-1])
    found = factors(complete, scaling, target)
    rows = [(name, *[None] * 4) for name in ["intercept", *features]]
    degrees = None
    if found:
        factor = found[None]
        kept = factor.independent()
        scaled = factor.solve(kept)
        degrees = factor.n - len(kept)
        # From coefficients of scaled columns to those of the original ones.
        back = np.eye(len(features) + 1)
        back[0, 1:] = -scaling.mean / scaling.spread
        back[range(1, len(back)), range(1, len(back))] = 1 / scaling.spread
        back = back[np.ix_(kept, kept)]
        inverse = back @ np.linalg.pinv(factor.r[:, kept])
        errors = np.sqrt((inverse**2).sum(axis=1) * factor.squared_error(kept, scaled) / degrees) if degrees else [None] * len(kept)
        for j, b, z, e in zip(kept, back @ scaled, scaled, errors, strict=True):
            rows[j] = (rows[j][0], float(b), None if e is None else float(e), None if j == 0 else float(z / spread_y), degrees)
    table = df.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, beta double, degrees long")
    t = F.try_divide("coefficient", "std_error")
    p = regularized_beta(F.col("degrees") / (F.col("degrees") + F.col("t_stat") * F.col("t_stat")), F.col("degrees") / 2, F.lit(0.5))
    return table.withColumn("t_stat", t).withColumn("p_value", p).select(
        "term", "coefficient", "std_error", "t_stat", "p_value", (F.col("p_value") < 0.05).alias("reject"), "beta")
