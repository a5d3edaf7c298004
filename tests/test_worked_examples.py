"""Edge-case tests for named queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest

from fleetpace.functions.geo import METRES_PER_DEGREE
from fleetpace.layouts import LINE_STATS
from fleetpace.queries import fleet, intake, reports, statistics, store, weather
from tests.builders import make_ping
from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables

MONDAY = date(2023, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query over the given tables, leaving all other tables empty."""

    def run_query(query, **tables):
        write_tables(tmp_path, tables)
        return query(spark, str(tmp_path))

    return run_query


def at(hours=0, seconds=0):
    return datetime(2023, 1, 2) + timedelta(hours=hours, seconds=seconds)


def offset_latitude(metres):
    return 52.0 + metres / METRES_PER_DEGREE


def make_northbound_track(vehicle, hour, kmph, minutes=1, **overrides):
    """Build pings for one-minute legs heading due north that all end within the same clock hour."""
    return [
        make_ping(
            vehicle,
            at(hour, 60 * n - 1),
            offset_latitude(kmph * n * 1000 / 60),
            **overrides,
        )
        for n in range(minutes + 1)
    ]


def make_weather_reading(hour, **measures):
    return {"obs_date": at(hour).date(), "obs_hour": hour % 24, **measures}


def make_vehicle_report(line, vehicle, km, hours, day="20221226", coco=1.0):
    return (day, line, vehicle, "1", coco, km, hours, None)


def cells(table, row_key, values, minute=0):
    return [
        (table, row_key, name, value, at(0, 60 * minute))
        for name, value in values.items()
    ]


def test_rain_delay_sums_hourly_delays(run):
    # Hour 8 has a 30-minute delay and hour 22 has none. Hour 3 has no dry baseline because the bus was stationary.
    speeds = {8: 5, 32: 10, 22: 30, 46: 30, 3: 20, 27: 0}
    pings = [
        row
        for hour, kmph in speeds.items()
        for row in make_northbound_track(str(hour), hour, kmph, minutes=60)
    ]
    readings = [make_weather_reading(hour, prcp=float(hour < 24)) for hour in speeds]
    assert_same_rows(
        run(weather.rain_delay_by_line, pings=pings, weather_hours=readings),
        [("180", 35.0, 2.0, 1.5, 0.5)],
    )


def test_rain_effect_weights_comparable_hours_equally(run):
    pings = (
        make_northbound_track("1", 8, 6, 50)
        + make_northbound_track("2", 32, 12)
        + make_northbound_track("3", 9, 18)
        + make_northbound_track("4", 33, 20)
    )
    pings += make_northbound_track("only wet", 10, 90) + make_northbound_track(
        "no reading", 56, 90
    )
    readings = [
        make_weather_reading(8, prcp=0.1),
        make_weather_reading(8, prcp=0.0),
        make_weather_reading(9, prcp=2.0),
        make_weather_reading(10, prcp=2.0),
        make_weather_reading(56),
    ]
    readings += [make_weather_reading(32, prcp=0.0), make_weather_reading(33, prcp=0.0)]
    result = run(weather.rain_effect_by_line, pings=pings, weather_hours=readings)
    assert_same_rows(result, [("180", 2, 12.0, 16.0, 0.75)])


def test_correlation_requires_three_hours_and_nonzero_variance(run):
    pings = (
        make_northbound_track("1", 1, 10)
        + make_northbound_track("2", 2, 20)
        + make_northbound_track("3", 3, 30)
    )
    readings = [
        make_weather_reading(1, prcp=4.0, wspd=1.0, temp_c=5.0, coco=1.0),
        make_weather_reading(2, prcp=2.0, wspd=3.0, temp_c=5.0, coco=2.0),
        make_weather_reading(3, prcp=0.0, wspd=2.0, temp_c=5.0),
    ]
    result = run(
        weather.weather_speed_correlation, pings=pings, weather_hours=readings
    ).drop("line")
    assert_same_rows(
        result,
        [("prcp", 3, -1.0), ("wspd", 3, 0.5), ("temp_c", 3, None), ("coco", 2, None)],
    )


def test_speed_grid_splits_cell_at_weather_band_boundaries(run):
    speeds = [
        ("1", 1, 6),
        ("2", 1, 12),
        ("1", 2, 6),
        ("1", 3, 18),
        ("1", 4, 3),
        ("1", 5, 60),
    ]
    readings = [
        make_weather_reading(hour, coco=coco)
        for hour, coco in [(1, 2.0), (2, 2.1), (3, 5.0), (4, 1.0), (4, 5.1)]
    ]
    result = run(
        weather.speed_grid,
        pings=[row for leg in speeds for row in make_northbound_track(*leg)],
        weather_hours=readings,
    )
    expected = [
        (10400, "best", 2, 2, 9.0),
        (10400, "average", 2, 1, 12.0),
        (10400, "worst", 1, 1, 3.0),
    ]
    assert_same_rows(result.drop("cell_x"), [*expected, (10401, "unknown", 1, 1, 60.0)])


def test_counts_only_headways_from_one_second_to_one_hour(run):
    crossings = enumerate([0, 0, 1, 3601, 7202])
    pings = [
        make_ping(str(n), at(1, end - offset_s), lat)
        for n, end in crossings
        for offset_s, lat in [(60, 52.009), (0, 52.011)]
    ]
    assert_same_rows(
        run(fleet.line_headways, pings=pings),
        [("180", MONDAY, 2, 1800.5, 12_960_001 / 7202)],
    )


def test_peak_fleet_breaks_ties_by_earliest_quarter_hour(run):
    fixes = [("1", 0), ("1", 899), ("2", 900), ("3", 1799), ("1", 1800), ("4", 1801)]
    result = run(
        fleet.peak_fleet_by_line,
        pings=[make_ping(vehicle, at(7, seconds)) for vehicle, seconds in fixes],
    )
    assert_same_rows(result, [(MONDAY, "180", 4, 3, 2, at(7, 900))])


def test_odometer_attributes_leg_to_its_end_date(run):
    pings = (
        make_northbound_track("1", 0, 30, 2)
        + make_northbound_track("1", 9, 60, line="18")
        + make_northbound_track("1", 80, 30, line=None)
    )
    expected = [
        ("1", MONDAY, 2.0, 2.0, 2, None),
        ("1", date(2023, 1, 5), 0.5, 2.5, 0, 2),
    ]
    assert_same_rows(run(fleet.vehicle_odometer, pings=pings), expected)


def test_standstill_sites_merge_diagonally_adjacent_cells(run):
    def make_stationary_pings(vehicle, y, x, num_legs):
        return [
            make_ping(
                vehicle, at(1, 60 * n), (104000.5 + y) / 2000, (42000.5 + x) / 2000
            )
            for n in range(num_legs + 1)
        ]

    def make_moving_pings(vehicles, y):
        leg = [(at(2), (104009.5 + y) / 2000), (at(2, 60), (104000.5 + y) / 2000)]
        return [
            make_ping(f"{y} {vehicle}", time, lat, 21.00025)
            for vehicle in vehicles
            for time, lat in leg
        ]

    pings = (
        make_stationary_pings("1", 0, 1, 3)
        + make_stationary_pings("2", 1, 0, 4)
        + make_stationary_pings("too short", 2, 0, 2)
    )
    pings += make_stationary_pings("half", 20, 0, 3) + make_moving_pings("abc", 20)
    pings += make_stationary_pings("outnumbered", 40, 0, 3) + make_moving_pings(
        "abcd", 40
    )
    assert_same_rows(
        run(fleet.standstill_sites, pings=pings),
        [(104000, 42001, 2, 420, 2), (104020, 42000, 1, 180, 1)],
    )


def test_resampling_excludes_leg_start(run):
    fixes = [(0, 0), (120, 1200), (150, 1200), (451, 1500), (481, 1800)]
    result = run(
        fleet.resample_tracks,
        pings=[
            make_ping("1", at(1, seconds), offset_latitude(metres))
            for seconds, metres in fixes
        ],
    )
    expected = [
        (at(1, 60), offset_latitude(600), 10.0),
        (at(1, 120), offset_latitude(1200), 10.0),
        (at(1, 480), offset_latitude(1790), 10.0),
    ]
    assert_same_rows(result.select("minute_at", "lat", "speed_mps"), expected)


def test_reporting_gap_must_exceed_five_minutes_within_one_date(run):
    pings = [
        make_ping("1", at(23)),
        make_ping("1", at(23, 300), 52.0),
        make_ping("1", at(23, 601), offset_latitude(40), line="18"),
    ]
    result = run(fleet.reporting_gaps, pings=[*pings, make_ping("1", at(24))])
    assert_same_rows(result, [("1", at(23, 300), at(23, 601), 301, 40.0, "180", "18")])


def test_fills_weather_gaps_of_six_hours_but_not_seven(run):
    readings = [(0, 0.0, 7.0), (6, 3.0, None), (13, 10.0, None)]
    rows = [
        {"station": "1", "observed_at": at(h), "temp_c": t, "coco": coco, "prcp": 1.0}
        for h, t, coco in readings
    ]
    series = (
        run(weather.fill_weather_gaps, station_observations=rows)
        .orderBy("observed_at")
        .collect()
    )
    assert [row.temp_c for row in series] == [
        0.0,
        0.5,
        1.0,
        1.5,
        2.0,
        2.5,
        3.0,
        *[None] * 6,
        10.0,
    ]
    assert [row.coco for row in series] == [7.0] * 4 + [None] * 10
    assert [n for n, row in enumerate(series) if row.observed or row.prcp] == [0, 6, 13]


def test_feed_health_includes_hours_without_responses(run):
    # Synthetic responses; the last three are deliberately malformed.
    payloads = [
        '{"result":[{"a":1,"a":2},null,3,{}]}',
        '{"result":[]}',
        '{"Result":[{}]}',
        "[]",
        '{"result":[',
        None,
    ]
    responses = [(n, at(6, 3599), payload) for n, payload in enumerate(payloads)] + [
        (9, at(8), payloads[0])
    ]
    expected = [
        (at(6), 6, 3, 1, 1, 1, 2),
        (at(7), 0, 0, 0, 0, 0, 0),
        (at(8), 1, 0, 0, 0, 1, 2),
    ]
    result = run(intake.feed_health_by_hour, feed_responses=responses)
    assert_same_rows(result, expected)
    assert (
        result.sparkSession.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    )


def test_ping_quality_counts_each_fault(run):
    valid_ping = make_ping("1", at(8), 54.0, 19.0, landed_at=at(24, 599))
    pings = [
        valid_ping,
        make_ping("1", at(9), 54.001, landed_at=at(24, 600)),
        make_ping("2", at(9), None, brigade=""),
    ]
    pings += [
        make_ping(None, at(9), ping_time="2023-01-02 9:00:00"),
        make_ping("2", at(9), ping_time="2023-01-01 23:59:59"),
    ]
    result = run(
        intake.ping_quality_by_day,
        pings=pings,
        drifted_pings=[{**valid_ping, "lon": {"member1": 19}}],
    )
    assert_same_rows(result, [("20230102", 6, 1, 2, 1, 1, 1, 1, 1, 2, 1)])


def test_weather_coverage_uses_year_from_service_day(run):
    pings = [
        make_ping("1", at(8)),
        make_ping("1", at(8, 3599)),
        make_ping("1", at(9)),
        make_ping("1", at(9), ping_time="never"),
    ]
    pings.append(make_ping("1", at(9), ping_time="2004-01-02 10:30:00"))
    result = run(
        weather.weather_coverage,
        pings=pings,
        weather_hours=[
            make_weather_reading(8),
            make_weather_reading(8),
            make_weather_reading(10),
        ],
    )
    expected = [
        (at(8), 2, 2, 4, "repeated"),
        (at(9), 1, 0, 0, "missing"),
        (None, 1, 0, 0, "missing"),
    ]
    assert_same_rows(
        result.drop("service_day"),
        [*expected, (datetime(2004, 1, 2, 10), 1, 1, 1, "single")],
    )


def test_store_audit_reports_every_issue_per_record(run):
    def make_record(line):
        return dict.fromkeys(LINE_STATS.cell_names(), "None") | {
            "id:Date": "1",
            "id:Lines": line,
        }

    dump = cells("line_stats", "1_a", make_record("outdated")) + cells(
        "line_stats", "1_a", {"id:Lines": "a"}, minute=1
    )
    dump += cells("line_stats", "1_b", make_record("B") | {"id:Rain": "1"}) + cells(
        "line_stats", "1_c", {"id:Date": "2"}
    )
    expected = [
        ("1_b", "key_mismatch"),
        ("1_b", "unexpected_cell"),
        ("k", "unknown_table"),
    ]
    expected += [("1_c", f"missing_{family}") for family in ("id", "meta", "stats")]
    result = run(
        store.store_audit, stored_cells=dump + cells("other", "k", {"a:b": "c"})
    )
    assert_same_rows(result.drop("store_table"), expected)


def test_reconciliation_tolerates_one_metre_difference_in_line_totals(run):
    dump = []
    for index, (line, km) in enumerate(
        [("a", "1.0"), ("a", "4e-04"), ("a", "nan"), ("b", "1.0"), ("None", "2")]
    ):
        dump += cells(
            "veh_stats",
            str(index),
            {"id:Date": "1", "id:Lines": line, "stats:TotalDist_km": km},
        )
    for line, km in [("a", "1.0013"), ("b", "1.0011"), ("c", "None")]:
        dump += cells(
            "line_stats",
            line,
            {"id:Date": "1", "id:Lines": line, "stats:TotalDistLine_km": km},
        )
    expected = [("a", 3, 1, 1.0004, 1.0013, "ok"), ("b", 1, 1, 1.0, 1.0011, "differs")]
    expected += [
        ("None", 1, 0, 2.0, 0.0, "no_line"),
        ("c", 0, 1, 0.0, 0.0, "no_vehicles"),
    ]
    assert_same_rows(
        run(store.store_reconciliation, stored_cells=dump).drop("service_day"), expected
    )


def test_rollup_starts_weeks_on_monday_and_computes_speed_from_totals(run):
    rows = [
        make_vehicle_report(None, "1", 30.0, 1.0, "20221225", nan),
        make_vehicle_report("18", "1", 10.0, 0.0),
        make_vehicle_report("18", "2", inf, 1.0),
    ]
    first_week = date(2022, 12, 19)
    second_week = date(2022, 12, 26)
    expected = [("all", None, None, None, 2, 40.0, 1.0, 40.0)]
    weeks = [
        (first_week, None, "unknown", 30.0, 1.0, 30.0),
        (second_week, "18", "best", 10.0, 0.0, None),
    ]
    for week, line, band, *totals in weeks:
        groups = [
            ("week_line_band", week, line, band),
            ("week_line", week, line, None),
            ("week", week, None, None),
        ]
        expected += [(*group, 1, *totals) for group in groups]
    assert_same_rows(run(reports.distance_rollup, vehicle_reports=rows), expected)


def test_slowdown_requires_three_baseline_days_in_preceding_week(run):
    speeds = [(1, 9.0), (1, 11.0), (2, 8.0), (3, 4.0), (4, 0.0), (8, 6.7), (10, 1.0)]
    result = run(
        reports.line_speed_trend,
        line_reports=[(f"202212{day:02}", "18", mps) for day, mps in speeds],
    )
    expected = [
        ("20221201", 10.0, 0, None, False),
        ("20221202", 8.0, 1, 10.0, False),
        ("20221203", 4.0, 2, 9.0, False),
    ]
    expected += [("20221208", 6.7, 3, 8.0, True), ("20221210", 1.0, 2, 5.35, False)]
    assert_same_rows(result.drop("line"), expected)


def test_slowest_vehicles_break_ties_lexicographically_by_vehicle_number(run):
    rows = [
        make_vehicle_report("18", "9", 10.0, 1.0),
        make_vehicle_report("18", "10", 5.0, 1.5),
        make_vehicle_report("18", "10", 15.0000001, 0.5),
    ]
    rows += [
        make_vehicle_report("18", "3", 20.0, 1.0),
        make_vehicle_report("18", "4", 30.0, 1.0),
        make_vehicle_report("18", "parked", 0.0, 5.0),
    ]
    expected = [
        (1, "10", 2.0, 10.0, 16.0),
        (2, "9", 1.0, 10.0, 16.0),
        (3, "3", 1.0, 20.0, 16.0),
    ]
    assert_same_rows(
        run(reports.slowest_vehicles_per_line, vehicle_reports=rows).drop("line"),
        expected,
    )


def test_busy_cell_threshold_is_three_per_thousand_pings(run):
    counts = {52.201: 995, 52.301: 3, 52.401: 2, 0.0: 50}
    pings = [
        make_ping(None, at(), lat, 21.001)
        for lat, count in counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        run(fleet.approx_busiest_cells, pings=pings),
        [(10440, 4200, 995, 1000), (10460, 4200, 3, 1000)],
    )


def test_inflation_separates_gps_jumps_from_reporting_gaps(run):
    fixes = [(0, 0), (100, 2999), (200, 6000), (500, 7000), (900, 10_000)]
    result = run(
        statistics.line_stats_inflation,
        pings=[
            make_ping("1", at(8, s), offset_latitude(metres)) for s, metres in fixes
        ],
    )
    assert_same_rows(
        result.drop("service_day", "line"), [(10.0, 3.001, 0.25, 1 / 9, 0.3001, 4 / 9)]
    )


def test_weather_revisions_are_measured_against_latest_extract(run):
    extracts = [(-20, 1.0, 0.0, 2.0), (30, 3.5, 0.1, 6.0), (54, 4.0, 0.2, 8.0)]
    rows = [
        make_weather_reading(8, extracted_at=at(h), temp_c=temp, prcp=prcp, coco=coco)
        for h, temp, prcp, coco in extracts
    ]
    result = run(weather.weather_revisions, weather_extracts=rows * 2)
    assert_same_rows(result, [(-1, 1, 3.0, 1, 1), (1, 1, 0.5, 0, 0)])
