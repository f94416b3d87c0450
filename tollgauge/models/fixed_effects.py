"""Estimate the toll's effect on speed, controlling for route and day fixed effects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import sum_over_partition
from tollgauge.functions.clock import DAY, time_bucket_of
from tollgauge.operators.populations import (
    filter_comparison_years,
    with_zone_flags,
    filter_plausible_trips,
)
from tollgauge.operators.relational import join_aggregate
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.schemas import ROUTE_COLUMNS
from tollgauge.workspace import materialize

CELLS_PER_TASK = 100_000
SOLVER_TOLERANCE = 1e-9

# The effect is not identified if the fixed effects explain all but this fraction of the treatment variation.
IDENTIFIABILITY_TOLERANCE = 1e-9


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for a positive semi-definite operator whose diagonal is close to `preconditioner`."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / preconditioner
    error = residual @ direction
    threshold = SOLVER_TOLERANCE**2 * max(error, 1.0)
    for _ in range(10 * len(rhs) + 1):
        if error <= threshold:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution += step * direction
        residual -= step * product
        previous_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + error / previous_error * direction
    raise ArithmeticError("The day effects did not converge")


def _demean_by_route(column: str) -> Column:
    """Subtract the route's trip-weighted mean from `column`."""
    return col(column) - sum_over_partition(
        col(column) * col("trips"), *ROUTE_COLUMNS
    ) / sum_over_partition("trips", *ROUTE_COLUMNS)


def _collect_daily_sums(cells: DataFrame, **exprs: str) -> dict[str, np.ndarray]:
    """Collect the daily sum of each SQL expression, sorted by day. The driver receives only one row per day."""
    sums = cells.groupBy("day").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items())
    )
    table = sums.toArrow().sort_by("day")
    return {name: table[name].to_numpy() for name in table.column_names}


def _fit(cells: DataFrame) -> dict[str, float | None]:
    """Regress `outcome` on `treatment`, both already demeaned by route, with day fixed effects."""
    daily_sums = _collect_daily_sums(
        cells,
        trips="trips",
        routes="route_share",
        diagonal="trips * (1 - route_share)",
        treatment="trips * treatment",
        outcome="trips * outcome",
        square="trips * treatment * treatment",
        product="trips * treatment * outcome",
    )

    def apply_normal_matrix(vector: np.ndarray) -> np.ndarray:
        per_day = cells.sparkSession.createDataFrame(
            pa.table({"day": daily_sums["day"], "shift": vector})
        )
        demeaned = join_aggregate(cells, per_day, ["day"], rows=len(vector)).withColumn(
            "shift", _demean_by_route("shift")
        )
        return _collect_daily_sums(demeaned, shift="trips * shift")["shift"]

    preconditioner = np.where(daily_sums["diagonal"] > 0, daily_sums["diagonal"], 1.0)
    day_effects = _conjugate_gradients(
        apply_normal_matrix, daily_sums["treatment"], preconditioner
    )
    variation = daily_sums["square"].sum() - day_effects @ daily_sums["treatment"]
    covariation = daily_sums["product"].sum() - day_effects @ daily_sums["outcome"]
    is_identified = variation > IDENTIFIABILITY_TOLERANCE * max(
        daily_sums["square"].sum(), 1.0
    )
    return {
        "trips": int(daily_sums["trips"].sum()),
        "routes": round(daily_sums["routes"].sum()),
        "days": len(daily_sums["day"]),
        "effect": float(covariation / variation) if is_identified else None,
    }


def toll_speed_effect(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row with the least-squares `effect` of the toll on log speed, given route and day fixed effects.

    A trip is treated if it ended in the zone after the toll began. Trips are aggregated to one cell per
    route and day. Demeaning by route removes the route fixed effects exactly. By the
    Frisch-Waugh-Lovell theorem, it remains to partial the day effects out of the treatment, which
    the conjugate gradient solver does with one pass over the cells per iteration.
    """
    plausible_trips = with_zone_flags(
        filter_plausible_trips(
            filter_comparison_years(trips, config).dropna(subset=ROUTE_COLUMNS), config
        ),
        zone,
    )
    cells = plausible_trips.groupBy(
        *ROUTE_COLUMNS, time_bucket_of("pickup_time", DAY).alias("day")
    ).agg(
        F.expr("count(*) AS trips"),
        F.expr("avg(ln(speed_mph)) AS outcome"),
        avg((rules.after_toll(config) & rules.ends_in_zone()).cast("int")).alias(
            "treatment"
        ),
    )
    cells = materialize(cells)
    # Partition by route and cache to avoid reshuffling the cells on every solver iteration.
    demeaned = cells.repartition(
        cells.count() // CELLS_PER_TASK + 1, *ROUTE_COLUMNS
    ).withColumns(
        {
            "outcome": _demean_by_route("outcome"),
            "treatment": _demean_by_route("treatment"),
            "route_share": col("trips") / sum_over_partition("trips", *ROUTE_COLUMNS),
        }
    )
    demeaned.persist()
    try:
        fit = _fit(demeaned)
    finally:
        demeaned.unpersist()
    schema = pa.schema(
        {
            "trips": pa.int64(),
            "routes": pa.int64(),
            "days": pa.int64(),
            "effect": pa.float64(),
        }
    )
    result = trips.sparkSession.createDataFrame(pa.Table.from_pylist([fit], schema))
    return result.withColumn("pct_gain", F.expr("100 * expm1(effect)"))
