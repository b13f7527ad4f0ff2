"""Check that sketch-based estimates are within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from skyledger.plans import analytics
from skyledger.plans import sql_terms as sql
from tests.compare import collect_rows, run_sql


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(sorted_values: list[float], estimates: dict[float, float]) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        num_below = bisect_left(sorted_values, estimate)
        num_at_or_below = bisect_right(sorted_values, estimate)
        assert num_below < num_at_or_below
        assert (
            num_below <= (quantile + 0.002) * len(sorted_values) + 1
            and num_at_or_below >= (quantile - 0.002) * len(sorted_values) - 1
        )


def test_approx_measure_percentiles(spark, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT country, measure, list(amount ORDER BY amount)
            FROM (SELECT country, unnest([t, w, p]) AS amount,
                      unnest(['temperature_c', 'wind_speed_kmh', 'precipitation_mm']) AS measure FROM {sql.with_assessment()})
            WHERE amount IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    exact_by_group = {
        (country, measure): values for country, measure, values in exact_rows
    }
    for country, measure, count, *estimates in collect_rows(
        analytics.approx_measure_percentiles(spark, data_dir)
    ):
        values = exact_by_group.pop((country, measure))
        assert count == len(values)
        assert_quantiles(values, dict(zip((0.05, 0.5, 0.95, 0.99), estimates)))
    assert not exact_by_group


def test_approx_delivery_delay(spark, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT date_trunc('hour', {sql.utc("arrived_at")}),
                list_sort(list((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6))
            FROM {sql.ACCEPTED} WHERE event_time IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    exact_by_hour = dict(exact_rows)
    for hour, count, slow_count, *estimates in collect_rows(
        analytics.approx_delivery_delay(spark, data_dir)
    ):
        delays = exact_by_hour.pop(hour)
        assert (count, slow_count) == (
            len(delays),
            sum(delay > 600 for delay in delays),
        )
        assert_quantiles(delays, dict(zip((0.5, 0.95, 0.99), estimates)))
    assert not exact_by_hour


def test_approx_reporting_cities(spark, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT grain, date_trunc(grain, event_time), count(*), count(DISTINCT city),
                count(DISTINCT city) FILTER (alert_level != 'normal')
            FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {sql.TIMED_READINGS}) GROUP BY ALL""",
        data_dir,
    )
    exact_by_period = {(grain, start): counts for grain, start, *counts in exact_rows}
    for grain, start, reading_count, *estimates in collect_rows(
        analytics.approx_reporting_cities(spark, data_dir)
    ):
        exact_reading_count, *exact_city_counts = exact_by_period.pop((grain, start))
        assert reading_count == exact_reading_count
        for estimate, count in zip(estimates, exact_city_counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)
    assert not exact_by_period
