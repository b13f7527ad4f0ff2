"""Serve dashboard data from a store: panel tables, CSV exports and per-city status."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from skyledger.config import ALERT_PANEL_WINDOW, DEFAULT_HISTORY_HOURS
from skyledger.functions.times import with_event_time
from skyledger.operators import alert_log, history, panels, views
from skyledger.operators.current import is_stale, with_row_counts
from skyledger.runtime import cached, run_concurrently
from skyledger.schemas import ENRICHED_READING_SCHEMA
from skyledger.sources.csv_export import export_csv
from skyledger.sources.store import Store, Table, hours_since
from skyledger.sources.tables import ALERTS, CURRENT, HISTORY

_MAX_READ_ATTEMPTS = 3
# Panels whose row counts are reported by a refresh, mapped to their output column names.
_PANEL_ROW_COUNT_COLUMNS = {
    "alert_panel": "alert_panel_rows",
    "temperature_series": "series_points",
    "wind_ranking": "wind_bars",
    "map_points": "map_markers",
}


@dataclass(frozen=True)
class Controls:
    """User-selected filters: hours of history, a comma-separated city list and two cities to compare."""

    hours: int = DEFAULT_HISTORY_HOURS
    cities_text: str | None = None
    city_a: str | None = None
    city_b: str | None = None


DEFAULT_FILTERS = Controls()


def _filter_history(
    history_df: DataFrame, now: datetime, filters: Controls
) -> DataFrame:
    return history.filter_recent(
        history_df, now, filters.hours, views.split_city_filter(filters.cities_text)
    )


def _read_history_window(store: Store, now: datetime, filters: Controls) -> DataFrame:
    return store.read(HISTORY, hours_since(history.window_start(now, filters.hours)))


def _read_recent_alerts(store: Store, now: datetime) -> DataFrame:
    return store.read(ALERTS, hours_since(now - ALERT_PANEL_WINDOW))


def refresh_dashboard(
    store: Store,
    output_store: Store,
    now: datetime,
    filters: Controls = DEFAULT_FILTERS,
) -> DataFrame:
    """Run `write_panels` on a store's tables, retrying if the consumer replaces a file during the read."""

    def refresh_once() -> DataFrame:
        input_dfs = (
            store.read(CURRENT),
            store.read(HISTORY),
            _read_history_window(store, now, filters),
        )
        return write_panels(
            output_store, *input_dfs, _read_recent_alerts(store, now), now, filters
        )

    for _ in range(_MAX_READ_ATTEMPTS - 1):
        version = store.last_commit().version
        try:
            return refresh_once()
        except Exception:
            if store.last_commit().version == version:
                raise
    return refresh_once()


def write_panels(
    output_store: Store,
    current_df: DataFrame,
    full_history_df: DataFrame,
    recent_history_df: DataFrame,
    alerts_df: DataFrame,
    now: datetime,
    filters: Controls = DEFAULT_FILTERS,
) -> DataFrame:
    """Write one table per panel to `output_store` in a single commit, and return headline KPIs and panel row counts.

    `full_history_df` is only counted. Charts use `recent_history_df`, which must cover the selected time window.
    """
    filtered_df = _filter_history(recent_history_df, now, filters).select(
        "city", "seq", "event_time", "temperature_c"
    )
    with cached(current_df), cached(filtered_df), output_store.transaction(
        "dashboard"
    ) as transaction:
        city_pair = views.resolve_city_pair(current_df, filters.city_a, filters.city_b)
        builders = {
            "headline": lambda: panels.compute_headline_kpis(
                current_df, full_history_df
            ),
            "condition_cards": lambda: panels.build_condition_cards(current_df),
            "alert_panel": lambda: alert_log.active_alerts(alerts_df, now).orderBy(
                "city"
            ),
            "temperature_series": lambda: panels.build_temperature_series(filtered_df),
            "wind_ranking": lambda: panels.rank_by_wind_speed(current_df),
            "map_points": lambda: panels.build_map_points(current_df),
            "city_comparison": lambda: views.compare_pair(current_df, city_pair),
            "comparison_history": lambda: views.get_pair_history(
                filtered_df, city_pair
            ),
        }

        def write_panel(name: str, build: Callable[[], DataFrame]) -> Table:
            panel_df = build()
            transaction.replace(
                table := Table(name, dict(panel_df.dtypes), is_snapshot=True), panel_df
            )
            return table

        tables = run_concurrently(
            output_store.spark,
            *(partial(write_panel, *panel) for panel in builders.items()),
        )
    tables_by_name = {table.name: table for table in tables}
    tagged_dfs = (
        output_store.read(tables_by_name[panel]).select(lit(panel).alias("panel"))
        for panel in _PANEL_ROW_COUNT_COLUMNS
    )
    count_exprs = (
        count_if(col("panel") == panel).alias(column)
        for panel, column in _PANEL_ROW_COUNT_COLUMNS.items()
    )
    row_counts = reduce(DataFrame.union, tagged_dfs).agg(struct(*count_exprs)).scalar()
    return (
        output_store.read(tables_by_name["headline"])
        .withColumn("sizes", row_counts)
        .select("*", "sizes.*")
        .drop("sizes")
    )


def get_city_status(store: Store, now: datetime) -> DataFrame:
    """Return each city's current conditions, history row count, active alert level and staleness flag."""
    current_df = with_event_time(store.read(CURRENT)).withColumn(
        "is_stale", is_stale(now).eqNullSafe(True)
    )
    active_alerts_df = alert_log.active_alerts(_read_recent_alerts(store, now), now)
    alert_levels_df = active_alerts_df.selectExpr(
        "city", "alert_level AS active_alert_level"
    )
    return with_row_counts(current_df, history_rows=store.read(HISTORY)).join(
        alert_levels_df, "city", "left"
    )


def export_current(store: Store, output_dir: str, now: datetime) -> str | None:
    """Export the current table as CSV, sorted by city. Return the output path, or None if the table is empty."""
    return export_csv(
        store.read(CURRENT).select(*ENRICHED_READING_SCHEMA),
        ["city"],
        output_dir,
        CURRENT.name,
        now,
    )


def export_history(
    store: Store, output_dir: str, now: datetime, filters: Controls = DEFAULT_FILTERS
) -> str | None:
    """Export filtered history as CSV, sorted by time. Return the output path, or None if no rows match."""
    history_df = history.as_window_rows(
        _filter_history(_read_history_window(store, now, filters), now, filters)
    )
    return export_csv(history_df, ["parsed_time", "seq"], output_dir, HISTORY.name, now)
