"""Single-pass least squares regression and principal component analysis for a small number of columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.tables import create_local_df

COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The count, means, ranges and population covariance of the rows that contain no nulls."""

    count: int
    mean: np.ndarray
    range: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments in one aggregation, collecting a single row to the driver."""
        is_complete = F.array_size(F.array_compact(F.array(*columns))) == len(columns)
        points_df = df.select(
            *(F.when(is_complete, F.col(name)).alias(name) for name in columns)
        )
        count, *arrays = points_df.agg(
            F.count(columns[0]),
            F.array(*(F.avg(name) for name in columns)),
            F.array(*(F.max(name) - F.min(name) for name in columns)),
            F.array(
                *(
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(columns, 2)
                )
            ),
        ).first()
        mean, ranges, upper_triangle = (
            np.nan_to_num(np.array(values, float)) for values in arrays
        )
        covariance = np.zeros((len(columns), len(columns)))
        row_indices, col_indices = np.triu_indices(len(columns))
        covariance[row_indices, col_indices] = covariance[col_indices, row_indices] = (
            upper_triangle
        )
        # Zero out constant columns: merging partial aggregates leaves their variance slightly above zero.
        return cls(count, mean, ranges, covariance * np.outer(ranges > 0, ranges > 0))


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Fit a linear model and return one row: ``row_count``, ``intercept``, a coefficient per feature, and ``rmse``.

    If the features are constant or collinear, there is no unique solution and every column except
    ``row_count`` is null.
    """
    moments = Moments.of(df, [*features, target])
    output_columns = ["intercept", *features, "rmse"]
    solution = _solve_normal_equations(moments) or [None] * len(output_columns)
    schema = ", ".join(
        ["row_count bigint", *(f"{name} double" for name in output_columns)]
    )
    return create_local_df(df.sparkSession, [(moments.count, *solution)], schema)


def _solve_normal_equations(moments: Moments) -> list[float] | None:
    feature_cov = moments.covariance[:-1, :-1]
    target_cov = moments.covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if moments.count <= len(stddevs) or not stddevs.all():
        return None
    correlation = feature_cov / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_TOLERANCE:
        return None
    coefficients = np.linalg.solve(correlation, target_cov / stddevs) / stddevs
    intercept = moments.mean[-1] - coefficients @ moments.mean[:-1]
    residual_variance = max(moments.covariance[-1, -1] - coefficients @ target_cov, 0.0)
    return [intercept, *coefficients, np.sqrt(residual_variance)]


def compute_principal_components(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run PCA on the min-max scaled measures and return ``(component_no, measure, loading, variance_share)``.

    Scaling is applied to the covariance matrix to avoid a second pass. Each component's sign is chosen so
    that its largest-magnitude loading is positive. The result is empty if all rows are identical.
    """
    moments = Moments.of(df, measures)
    scale = np.where(moments.range > 0, moments.range, 1.0)
    variances, eigenvectors = np.linalg.eigh(
        moments.covariance / np.outer(scale, scale)
    )
    variances = variances.clip(min=0)
    rows = []
    if moments.range.any():
        for component_no, (variance, eigenvector) in enumerate(
            zip(variances[::-1], eigenvectors.T[::-1]), 1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            variance_share = variance / variances.sum()
            rows += [
                (component_no, name, loading, variance_share)
                for name, loading in zip(measures, loadings)
            ]
    schema = "component_no int, measure string, loading double, variance_share double"
    return create_local_df(df.sparkSession, rows, schema)
