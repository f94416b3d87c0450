"""Ordinary least squares regression for any number of groups in a single aggregation pass.

A fit needs only the count, means and covariances of its columns. Spark merges those across tasks in
a numerically stable way, and the normal equations are then solved with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from tollgauge.functions.statistics import correlation_p_value, has_variance

# A feature is treated as collinear if the preceding features explain all but this fraction of its variance.
COLLINEARITY_TOLERANCE = 1e-10


def fit_simple_regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """Regress `y` on `x` over the rows where both are non-null, and return one row of fit statistics.

    All statistics are null if `x` is constant. If only `y` is constant, `slope` and `std_err` are 0
    and `correlation` and `p_value` are null.
    """
    moments = df.agg(
        regr_count(y, x).alias("points"),
        regr_avgx(y, x).alias("mean_x"),
        regr_avgy(y, x).alias("mean_y"),
        regr_sxx(y, x).alias("sxx"),
        regr_syy(y, x).alias("syy"),
        regr_sxy(y, x).alias("sxy"),
    )
    count, mean_x, mean_y, sxx, syy, sxy = map(col, moments.columns)
    x_varies = has_variance(try_divide(sxx, count), mean_x)
    y_varies = has_variance(try_divide(syy, count), mean_y)
    pearson_r = greatest(lit(-1.0), least(lit(1.0), sxy / sqrt(sxx * syy)))
    fit = moments.withColumns(
        {
            "correlation": when(x_varies & y_varies, pearson_r),
            "slope": when(x_varies & y_varies, sxy / sxx).when(x_varies, 0.0),
        }
    )
    correlation = col("correlation")
    slope = col("slope")
    slope_variance = try_divide(
        (1 - correlation * correlation) * syy, sxx * (count - 2)
    )
    return fit.select(
        count,
        correlation,
        slope,
        (mean_y - slope * mean_x).alias("intercept"),
        when(y_varies, sqrt(slope_variance)).when(x_varies, 0.0).alias("std_err"),
        correlation_p_value(correlation, count).alias("p_value"),
    )


def _apply_gauss_jordan_step(
    matrix: Column, pivot: int, is_valid_pivot: Column
) -> Column:
    """Apply one step of Gauss-Jordan elimination, or zero the pivot row if the pivot is invalid."""
    pivot_row = transform(
        matrix[pivot],
        lambda entry: when(is_valid_pivot, entry / matrix[pivot][pivot]).otherwise(0.0),
    )

    def reduce_row(row: Column, index: Column) -> Column:
        reduced_row = zip_with(
            row, pivot_row, lambda entry, pivot_entry: entry - row[pivot] * pivot_entry
        )
        return when(index == pivot, pivot_row).otherwise(reduced_row)

    return transform(matrix, reduce_row)


def fit_least_squares(
    groups: GroupedData, features: Sequence[str], target: str
) -> DataFrame:
    """Fit a linear regression of `target` on `features` per group. None of these columns may contain nulls.

    Returns the grouping keys plus `points`, `mean_<column>`, `intercept`, `coef_<feature>`, `r_squared`
    (null for a constant target) and `is_unique`. If the solution is not unique, constant or collinear
    features get a coefficient of 0, which does not affect the fitted values.
    """
    columns = [*features, target]
    # Sort each pair so Spark reuses the same aggregates for both halves of the symmetric matrix.
    covariance_matrix = array(
        *(array(*(covar_pop(*sorted((a, b))) for b in columns)) for a in columns)
    )
    moments = groups.agg(
        F.count("*").alias("points"),
        *(avg(name).alias(f"mean_{name}") for name in columns),
        covariance_matrix.alias("covariances"),
    )
    mean = {name: col(f"mean_{name}") for name in columns}
    variance = {
        name: col("covariances")[index][index] for index, name in enumerate(columns)
    }

    system = col("system")
    solved = moments.withColumns({"system": col("covariances"), "is_unique": lit(True)})
    for index, name in enumerate(features):
        is_valid_pivot = has_variance(variance[name], mean[name]) & (
            system[index][index] > COLLINEARITY_TOLERANCE * variance[name]
        )
        updates = {
            "system": _apply_gauss_jordan_step(system, index, is_valid_pivot),
            "is_unique": col("is_unique") & is_valid_pivot,
        }
        solved = solved.withColumns(updates)

    # The target column of the matrix now holds the coefficients, followed by the residual variance.
    *coefficients, residual_variance = (
        system[index][len(features)] for index in range(len(columns))
    )
    slopes = dict(zip(features, coefficients))
    results = {
        "intercept": mean[target]
        - sum(slope * mean[name] for name, slope in slopes.items()),
        **{f"coef_{name}": slope for name, slope in slopes.items()},
        "r_squared": when(
            has_variance(variance[target], mean[target]),
            1 - residual_variance / variance[target],
        ),
    }
    return solved.withColumns(results).drop("covariances", "system")
