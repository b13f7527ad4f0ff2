"""Estimate each station's temperature bias relative to its neighbours.

A station's hourly median temperature is modelled as a baseline, shared by its 1-degree grid cell in that hour,
plus the station's bias. The fit minimises the squared errors plus the squared biases. Eliminating the baselines
gives the linear system (I + C) bias = C y, where C subtracts each cell-hour's mean and sums the result by
station. The conjugate gradient solver uses only aggregations, so a dense cell is never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull

from skyledger.functions.columns import alias_columns
from skyledger.functions.geo import grid_cell_id
from skyledger.functions.measures import finite_or_null
from skyledger.operators.skew import lookup_join, estimate_size_bytes
from skyledger.operators.stations import Register
from skyledger.operators.trends import compute_hourly_medians
from skyledger.runtime import materialize

_STATION_COLUMNS = ("city", "cell", "hours", "cell_cities")


def estimate_bias(
    readings: DataFrame,
    registry: Register,
    tolerance_c: float = 0.005,
    max_iterations: int = 500,
) -> DataFrame:
    """Return `hours`, `cell_cities` (cities in the same cell) and `bias_c` for each station with a grid cell.

    The matrix has rows that sum to 1 and no positive off-diagonal entries, so the largest absolute residual
    bounds the error of every bias. The stopping criterion therefore guarantees accuracy within `tolerance_c`.
    Raises `RuntimeError` if the solver does not converge within `max_iterations`.
    """
    medians = compute_hourly_medians(readings)
    medians_with_cell = registry.attach(
        medians, grid_cell_id().alias("cell"), how="inner", spread_by=()
    )
    solver = _CellSolverOps(
        materialize(
            medians_with_cell.filter(
                isnotnull("cell") & finite_or_null("y").isNotNull()
            )
        )
    )

    state = materialize(solver.first_state())
    prev_norm_sq = None
    for _ in range(max_iterations):
        max_residual, norm_sq = state.selectExpr(
            "max(abs(residual))", "sum(residual * residual / (hours + 1))"
        ).first()
        if max_residual is None or max_residual <= tolerance_c:
            return state.select("city", "hours", "cell_cities", "bias_c")
        search_state = materialize(
            solver.next_direction(
                state, norm_sq / prev_norm_sq if prev_norm_sq else 0.0
            )
        )
        step_size = (
            norm_sq / search_state.selectExpr("sum(direction * effect)").first()[0]
        )
        state = search_state.withColumns(
            {
                "bias_c": col("bias_c") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("effect"),
            }
        ).drop("effect")
        prev_norm_sq = norm_sq
    raise RuntimeError(f"The biases did not converge in {max_iterations} steps")


class _CellSolverOps:
    """Conjugate gradient operations on `city_hours`, which has one `y` per `city`, `cell` and `hour`."""

    def __init__(self, city_hours: DataFrame) -> None:
        self.city_hours = city_hours
        # Upper bound on the size of any per-cell or per-cell-hour aggregate.
        self.summary_bytes = estimate_size_bytes(
            city_hours.groupBy("cell", "hour").count()
        )

    def _with_summary(self, df: DataFrame, keys: list[str], agg_expr: str) -> DataFrame:
        summary = df.groupBy(*keys).agg(expr(agg_expr))
        return lookup_join(
            df, summary, keys, spread_by=["city"], lookup_bytes=self.summary_bytes
        )

    def first_state(self) -> DataFrame:
        """Return the initial state: all biases are 0, so the residual is C y."""
        with_baseline = self._with_summary(
            self.city_hours, ["cell", "hour"], "avg(y) AS base"
        )
        stations = with_baseline.groupBy("city", "cell").agg(
            *alias_columns(hours=count("*"), residual=expr("sum(y - base)"))
        )
        with_counts = self._with_summary(stations, ["cell"], "count(*) AS cell_cities")
        return with_counts.selectExpr(
            *_STATION_COLUMNS, "0D AS bias_c", "residual", "0D AS direction"
        )

    def next_direction(self, state: DataFrame, beta: float) -> DataFrame:
        """Compute the next search `direction` and add `effect`, the matrix-vector product (I + C) direction.

        Residuals are preconditioned with the matrix's approximate diagonal. A cell's biases must sum to 0, so its
        mean is subtracted. This removes the slowest-converging error and more than halves the iteration count.
        """
        with_direction = self._with_summary(
            state, ["cell"], "avg(residual / (hours + 1)) AS drift"
        ).withColumn(
            "direction",
            expr("residual / (hours + 1) - drift") + beta * col("direction"),
        )
        hourly_directions = self.city_hours.select("city", "hour").join(
            with_direction, "city"
        )
        with_baseline = self._with_summary(
            hourly_directions, ["cell", "hour"], "avg(direction) AS base"
        )
        per_station = with_baseline.groupBy(*state.columns).agg(
            expr("sum(direction - base) AS effect")
        )
        return per_station.withColumn("effect", expr("effect + direction"))
