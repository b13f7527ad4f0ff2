from __future__ import annotations

import pytest
from skyledger.jobs.catch_up import adopt, run_backfill
from skyledger.operators.current import latest_per_city
from skyledger.sources.tables import CURRENT, HISTORY
from tests.builders import (
    NOW,
    collect_column,
    make_observations,
    make_reading,
    make_stored_tables,
)


def test_adopt_rejects_store_with_existing_readings(spark, store, register):
    store.load({CURRENT: make_observations(spark, [make_reading()])})
    with pytest.raises(ValueError, match="can't adopt"):
        adopt(store, *make_stored_tables(spark), register)


def test_latest_per_city_deduplicates_redelivered_readings(spark, any_size):
    readings_df = make_observations(
        spark, [make_reading("A"), make_reading("A"), make_reading("B")]
    )
    assert collect_column(latest_per_city(readings_df.union(readings_df)), "seq") == [
        2,
        3,
    ]
