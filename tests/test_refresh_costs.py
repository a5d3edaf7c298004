"""Test that a refresh scans the segments it writes only once, using synthetic pings."""

from datetime import datetime, timedelta

from fleetpace.queries.daily import refresh_late_days
from fleetpace.sources.partitioned import PartitionedTable
from tests.builders import (
    NEW_YEARS_EVE_WEATHER,
    with_read_counter,
    distance_metres,
    make_ping,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables

MORNING = datetime(2022, 12, 31, 10)
LATE = datetime(2023, 1, 3)
STEP_KM = distance_metres(52.2, 52.3, 21.0, 21.0) / 1000


def test_line_totals_avoid_extra_scan_and_preserve_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    def make_track(vehicle, line, steps):
        return [
            make_ping(vehicle, MORNING + timedelta(minutes=n), 52.2 + n / 10, line=line)
            for n in range(steps + 1)
        ]

    previous_day_pings = [make_ping("1", MORNING - timedelta(days=1))]
    on_time_pings = [
        *make_track(None, None, 1) * 2,
        *make_track("2", "None", 2),
        make_ping("3", MORNING, None, line="", ping_time="noon"),
    ]
    late_pings = [
        make_ping("2", MORNING + timedelta(hours=1), 52.5, line="18", landed_at=LATE)
    ]
    write_tables(
        tmp_path,
        {
            "pings": previous_day_pings + on_time_pings + late_pings,
            "weather_hours": NEW_YEARS_EVE_WEATHER,
        },
    )
    original_read = PartitionedTable.read
    read_counters = []

    def counting_read(table, partitions=None):
        df = original_read(table, partitions)
        if table.path.endswith("segments/main"):
            df, counter = with_read_counter(df)
            read_counters.append(counter)
        return df

    monkeypatch.setattr(PartitionedTable, "read", counting_read)
    assert_same_rows(
        refresh_late_days(spark, str(tmp_path)),
        [
            ("20221230", "180", False, 1, 1, None, None),
            ("20221231", None, True, 4, 4, STEP_KM, STEP_KM),
            ("20221231", "None", True, 3, 3, 2 * STEP_KM, 2 * STEP_KM),
            ("20221231", "", True, 1, 1, None, None),
            ("20221231", "18", True, 0, 1, None, STEP_KM),
        ],
    )
    assert [counter.value for counter in read_counters] == [
        len(previous_day_pings + on_time_pings),
        len(on_time_pings + late_pings),
    ]
