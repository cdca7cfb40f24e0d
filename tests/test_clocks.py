"""Tests for clock reset detection when there are too many ID blocks to broadcast."""

from datetime import timedelta

from rimeway.operators.lookup import BROADCAST_BYTES_CONFIG_KEY
from rimeway.plans.quality.clocks import find_reset_clocks
from tests.builders import at, create_conditions_df, make_reading
from tests.comparison import assert_same_rows
from tests.shuffles import collect_shuffles


def test_shuffles_full_rows_only_for_suspect_timestamps(spark, configure):
    configure(BROADCAST_BYTES_CONFIG_KEY, 0)
    days = [at("2017-01-02") + timedelta(days=n) for n in range(20)]
    valid_rows = [make_reading(days[n // 100], record_id=n) for n in range(2000)]
    # Each shares its ID with a valid reading; only the valid one contributes to the time estimate.
    invalid_rows = [
        make_reading("2000-01-01", record_id=150),
        make_reading(None, record_id=720),
    ]
    isolated_rows = [
        make_reading("2000-01-01", record_id=5000),
        make_reading(None, record_id=6000),
    ]
    conditions_df = create_conditions_df(
        spark, valid_rows + invalid_rows + isolated_rows
    )

    shuffles = collect_shuffles(spark, lambda: find_reset_clocks(conditions_df))
    assert (
        sum(shuffle.rows for shuffle in shuffles if "station_name" in shuffle.columns)
        <= 4
    )
    assert_same_rows(
        find_reset_clocks(conditions_df),
        [(*invalid_rows[0], days[1]), (*invalid_rows[1], days[7])],
    )
