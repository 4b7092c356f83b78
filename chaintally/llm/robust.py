"""Distributed minimum covariance determinant (MCD) estimation per cohort, without sampling.

The MCD estimate is the mean and covariance of the half of a cohort with the smallest covariance
determinant, so it remains robust when nearly half of the rows are outliers. It is computed with
concentration steps (Rousseeuw and Van Driessen, 1999), starting from the coordinate-wise median:
select the half closest to the current estimate, then refit.

Each step is one aggregation. Rows are bucketed by distance into narrow shells, moments are summed
per shell, and the closest half is derived from a cohort's few hundred shells. No task needs to hold
all of a cohort's rows.

Features are integers, so sums are exact and results do not depend on partitioning. ``UNIT`` is the
minimum meaningful standard deviation. Its square is added to every variance as regularisation,
which keeps the covariance invertible when most rows are identical.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, lit, log2, median

from chaintally.llm.joins import MaterializedLookup
from chaintally.operators.frames import union_all

UNIT = 32
# A cohort has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 0.01
_SHELLS_PER_DOUBLING = 32
_MODEL_SCHEMA = "cohort long, centre array<double>, precision array<double>, log_det double, settled boolean"


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of chi-square / ``dof``."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the squared distance that encloses the given fraction of a normal population."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _consistency_factor(support_fraction: float, dof: int) -> float:
    """Return the ratio of a normal population's covariance to that of its central fraction."""
    if support_fraction >= 1:
        return 1.0
    cutoff = (chi_square_quantile(support_fraction, dof) / (dof + 2)) ** (1 / 3)
    return support_fraction / _wilson_hilferty_distribution(dof + 2).cdf(cutoff)


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def squared_distance(feature_columns: Sequence[str]) -> Column:
    """Return each row's squared Mahalanobis distance, given its ``centre`` and ``precision``."""
    deviations = [
        f"({name} - centre[{index}])" for index, name in enumerate(feature_columns)
    ]
    terms = [
        f"{1 if row == column else 2} * precision[{index}] * {deviations[row]} * {deviations[column]}"
        for index, (row, column) in enumerate(
            _upper_triangle_indices(len(feature_columns))
        )
    ]
    return F.abs(expr(" + ".join(terms)))


def _refit(shells: pa.Table) -> pa.Table:
    """Refit a cohort's model on its closest half, giving the boundary shell a fractional weight."""
    shells = shells.sort_by("shell")
    counts = shells["count"].to_numpy()
    sums, products = (
        np.array(shells[name].to_pylist(), float) for name in ("sums", "products")
    )
    n_rows, dimensions = counts.sum(), sums.shape[1]
    support_size = min(n_rows, (n_rows + dimensions + 1) // 2)
    weights = (
        np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
        / support_size
    )

    centre = weights @ sums
    upper_indices = np.triu_indices(dimensions)
    moments = np.empty((dimensions, dimensions))
    moments[upper_indices] = moments.T[upper_indices] = weights @ products
    corrected_covariance = _consistency_factor(support_size / n_rows, dimensions) * (
        moments - np.outer(centre, centre)
    )
    covariance = corrected_covariance + UNIT**2 * np.eye(dimensions)
    log_det = float(np.linalg.slogdet(covariance)[1])
    model = {
        "cohort": shells["cohort"][0].as_py(),
        "centre": centre,
        "precision": np.linalg.inv(covariance)[upper_indices],
        "log_det": log_det,
        "settled": log_det > shells["log_det"][0].as_py() - TOLERANCE,
    }
    return pa.Table.from_pylist([model])


def _run_concentration_step(
    points: DataFrame, feature_columns: Sequence[str], models: MaterializedLookup
) -> DataFrame:
    """Run one concentration step for the cohorts that have not converged."""
    distance_bucket = floor(
        log2(1 + squared_distance(feature_columns)) * _SHELLS_PER_DOUBLING
    )
    products = [
        f"sum({feature_columns[i]} * {feature_columns[j]})"
        for i, j in _upper_triangle_indices(len(feature_columns))
    ]
    return (
        models.join(points, ["cohort"])
        .filter(~col("settled"))
        .groupBy("cohort", "log_det", distance_bucket.alias("shell"))
        .agg(
            count("*").alias("count"),
            array(*map(F.sum, feature_columns)).alias("sums"),
            array(*map(expr, products)).alias("products"),
        )
        .groupBy("cohort")
        .applyInArrow(_refit, _MODEL_SCHEMA)
    )


def fit_mcd(
    points: DataFrame, feature_columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Estimate ``centre`` and ``precision`` for each ``cohort`` with at least ``min_rows`` points.

    ``points`` is scanned once per step. Its ``cohort`` and ``feature_columns`` must be non-null
    longs, with a few thousand distinct values per feature. ``precision`` is the upper triangle of
    the inverse covariance in row-major order. Iteration always terminates, because each step
    reduces the determinant by at least a fixed factor and regularisation bounds it from below.
    """
    initial_precision = [
        (row == column) / UNIT**2
        for row, column in _upper_triangle_indices(len(feature_columns))
    ]
    models = MaterializedLookup(
        points.groupBy("cohort")
        .agg(
            count("*").alias("size"),
            array(*map(median, feature_columns)).alias("centre"),
        )
        .filter(col("size") >= min_rows)
        .select("cohort", "centre", lit(initial_precision).alias("precision"))
        .withColumns({"log_det": lit(math.inf), "settled": lit(False)})
    )
    model_history = [models.table]
    while not models.table.filter(~col("settled")).isEmpty():
        models = MaterializedLookup(
            _run_concentration_step(points, feature_columns, models)
        )
        model_history.append(models.table)
    return (
        union_all(model_history)
        .filter("settled")
        .select("cohort", "centre", "precision")
    )
