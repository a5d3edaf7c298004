"""Test models against reference calculations, on held-out days, and for data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.functions.clock import RUSH_HOURS
from fleetpace.models import (
    arrivals,
    line_profiles,
    line_recognition,
    regression,
    slow_legs,
    speed_forecast,
)
from fleetpace.operators.tracks import build_track_fixes, track_legs
from fleetpace.queries import predictions
from fleetpace.queries.predictions import TRAIN_BEFORE
from fleetpace.sources.tables import load_table
from tests.builders import make_df, make_ping
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    run_sql_with_shared_definitions,
)


def make_track(vehicle, start, minutes, step=0.002, lon=21.0, **overrides):
    return [
        make_ping(
            vehicle, start + timedelta(minutes=n), 52.0 + step * n, lon, **overrides
        )
        for n in range(minutes)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_regression_matches_numpy_least_squares(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    training_sql = """
        SELECT 3.6 * mps, 1, prcp, wspd, temp_c, hour(t) IN (7, 8, 15, 16, 17)
        FROM legs_in_weather WHERE prcp + wspd + temp_c IS NOT NULL
    """
    legs = np.array(
        run_sql_with_shared_definitions(training_sql, data_dir), dtype=float
    )
    coefficients = np.linalg.lstsq(legs[:, 1:], legs[:, 0])[0].tolist()
    expected = [
        (term, value, len(legs)) for term, value in zip(regression.TERMS, coefficients)
    ]
    assert_same_rows(predictions.speed_weather_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    "wspd",
    [lambda hour: 0.1, lambda hour: 0.3 * hour + 1, lambda hour: None],
    ids=["constant", "collinear", "absent"],
)
def test_rank_deficient_regression_returns_null_coefficients(spark, wspd):
    weather_rows = [
        {
            "obs_date": date(2023, 1, 1),
            "obs_hour": h,
            "temp_c": h,
            "prcp": h * h % 7,
            "wspd": wspd(h),
        }
        for h in range(24)
    ]
    legs = track_legs(
        make_df(
            spark, make_track("1", datetime(2023, 1, 1, 3), 600), schemas.PINGS_SCHEMA
        )
    )
    fit = regression.fit_speed_regression(
        legs, make_df(spark, weather_rows, schemas.WEATHER_HOURS_SCHEMA)
    )
    assert collect_rows(fit) == [
        (term, None, 599 if wspd(0) else 0) for term in regression.TERMS
    ]


def test_forecast_beats_mean_baseline_on_held_out_days(spark, sample_dir):
    hourly_speed_sql = """
        SELECT line, date_trunc('hour', t), 3.6 * sum(metres) / sum(secs)
        FROM legs WHERE line IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
    """
    examples = run_sql_with_shared_definitions(hourly_speed_sql, sample_dir)
    forecast = collect_rows(predictions.forecast_line_speed(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in forecast],
        [row for row in examples if row[1] >= TRAIN_BEFORE],
    )

    train_mean = np.mean([speed for _, hour, speed in examples if hour < TRAIN_BEFORE])
    actual, predicted = np.array([row[2:] for row in forecast]).T
    assert np.abs(predicted - actual).mean() < 0.7 * np.abs(train_mean - actual).mean()


def test_forecast_recovers_synthetic_line_rush_hour_and_rain_effects(spark):
    pings = [
        make_ping(None, datetime(2023, 1, 1)),
        make_ping("odd", datetime(2023, 1, 1), ping_time="", lat=None),
    ]
    weather = []
    for hour in (datetime(2022, 12, 31) + timedelta(hours=n) for n in range(72)):
        is_raining = (hour.day + hour.hour) % 3 == 0
        weather += [
            {"obs_date": hour.date(), "obs_hour": hour.hour, "prcp": amount}
            for amount in (float(is_raining), None)
        ]
        for line, base_kmph in {"slow": 16, "fast": 30, None: 5}.items():
            kmph = base_kmph - 4 * is_raining - 5 * (hour.hour in RUSH_HOURS)
            pings += make_track(
                f"on {line}", hour, 12, step=kmph / 60 / 111.195, line=line
            )

    legs = track_legs(make_df(spark, pings + pings[:50], schemas.PINGS_SCHEMA))
    forecast = speed_forecast.forecast_line_speed(
        legs, make_df(spark, weather, schemas.WEATHER_HOURS_SCHEMA), TRAIN_BEFORE
    )
    actual, predicted = zip(
        *collect_rows(forecast.select("actual_kmph", "predicted_kmph"))
    )
    assert len(actual) == 48
    assert predicted == pytest.approx(actual, abs=1)


def test_forecast_does_not_leak_future_speeds(spark, odd_dir):
    legs = track_legs(load_table(spark, odd_dir, "pings"))
    weather = load_table(spark, odd_dir, "weather_hours")
    faster_legs = legs.withColumn(
        "delta_dist_m",
        F.expr("delta_dist_m + IF(track_date >= DATE '2023-01-02', 500, 0)"),
    )
    assert_same_rows(
        *(
            speed_forecast.forecast_line_speed(df, weather, TRAIN_BEFORE).drop(
                "actual_kmph"
            )
            for df in (legs, faster_legs)
        )
    )


def test_slow_leg_probabilities_beat_training_base_rate(spark, sample_dir):
    legs = run_sql_with_shared_definitions(
        "SELECT vehicle_number, t, mps < 3 FROM legs", sample_dir
    )
    predicted = collect_rows(predictions.predict_slow_legs(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in predicted], [leg for leg in legs if leg[1] >= TRAIN_BEFORE]
    )

    base_rate = np.mean([is_slow for _, time, is_slow in legs if time < TRAIN_BEFORE])
    is_slow, probability = np.array([row[2:] for row in predicted]).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - is_slow) ** 2) < 0.85 * np.mean(
        (base_rate - is_slow) ** 2
    )


def test_synthetic_bottleneck_is_predicted_from_location_alone(spark):
    pings = [
        make_ping(None, datetime(2023, 1, 1)),
        make_ping("odd", datetime(2023, 1, 1), lat=91.0),
    ]
    for vehicle in range(60):
        start, first_stop = datetime(2023, 1, 1 + vehicle % 2, 9), vehicle % 7
        lats = [52.001 + 0.005 * stop for stop in range(first_stop, 12)] + [
            52.0576,
            52.063,
        ]
        pings += [
            make_ping(str(vehicle), start + timedelta(minutes=n), lat, line=None)
            for n, lat in enumerate(lats)
        ]

    weather = make_df(spark, [{}], schemas.WEATHER_HOURS_SCHEMA)
    predicted = slow_legs.predict_slow_legs(
        make_df(spark, pings * 2, schemas.PINGS_SCHEMA), weather, TRAIN_BEFORE
    ).collect()
    assert sum(leg.slow for leg in predicted) == 30
    assert all(leg.slow == (leg.probability > 0.5) for leg in predicted)


def test_slow_leg_probability_does_not_depend_on_leg_end(spark, odd_dir):
    start = datetime(2023, 1, 2, 6, 55)
    diverging_pings = make_track("stands", start, 5) + [
        make_ping("stands", start + timedelta(seconds=270), 52.008)
    ]
    diverging_pings += make_track("speeds", start, 5) + [
        make_ping("speeds", start + timedelta(seconds=500), 52.04)
    ]
    pings = load_table(spark, odd_dir, "pings").unionByName(
        make_df(spark, diverging_pings, schemas.PINGS_SCHEMA)
    )
    predicted = slow_legs.predict_slow_legs(
        pings, load_table(spark, odd_dir, "weather_hours"), TRAIN_BEFORE
    )
    fast_leg, stationary_leg = (
        predicted.filter("vehicle_number IN ('stands', 'speeds')")
        .orderBy(F.desc("end_time"))
        .take(2)
    )
    assert (stationary_leg.slow, fast_leg.slow) == (True, False)
    assert stationary_leg.probability == fast_leg.probability


@pytest.mark.parametrize(
    "history",
    [[], make_track("1", datetime(2023, 1, 1, 8), 15, step=0)],
    ids=["no history", "one outcome"],
)
def test_models_handle_empty_or_single_class_training_data(spark, history):
    pings = make_df(
        spark,
        history + make_track("1", datetime(2023, 1, 3, 8), 30, line="new"),
        schemas.PINGS_SCHEMA,
    )
    weather = make_df(spark, [], schemas.WEATHER_HOURS_SCHEMA)
    assert (
        speed_forecast.forecast_line_speed(track_legs(pings), weather, TRAIN_BEFORE)
        .filter("predicted_kmph < 99")
        .count()
        == 1
    )
    assert (
        slow_legs.predict_slow_legs(pings, weather, TRAIN_BEFORE)
        .filter("probability BETWEEN 0 AND 1")
        .count()
        == 29
    )
    assert collect_rows(
        line_recognition.recognise_lines(build_track_fixes(pings), TRAIN_BEFORE.date())
    ) == [("1", date(2023, 1, 3), "new", None)]


def test_each_line_is_assigned_to_nearest_centroid(spark, sample_dir):
    speed_template = "sum(metres) FILTER (hour(t) BETWEEN {0}) / sum(secs) FILTER (hour(t) BETWEEN {0})"
    ratio_template = f"coalesce({speed_template} / (sum(metres) / sum(secs)), 1)"
    profiles_sql = f"""
        SELECT line, {ratio_template.format("6 AND 9")}, {ratio_template.format("14 AND 17")}
        FROM legs WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 100 AND sum(metres) > 0
    """
    clustered = collect_rows(predictions.cluster_line_profiles(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in clustered],
        run_sql_with_shared_definitions(profiles_sql, sample_dir),
    )

    points = np.array([row[1:3] for row in clustered])
    cluster_ids = np.array([row[3] for row in clustered])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == cluster_ids
    ).all()


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_profiles_get_separate_clusters(spark, distinct):
    rows = [(f"copy {n}", 1.0, 1.0) for n in range(200)] + [
        (f"rare {n}", 1.0 + n / 1000, 1.0) for n in range(1, distinct)
    ]
    clustered = line_profiles.cluster_profiles(
        make_df(
            spark, rows, "line string, morning_ratio double, afternoon_ratio double"
        )
    )
    assert_same_rows(
        clustered.groupBy("cluster_no").count(),
        [(0, 200)] + [(n, 1) for n in range(1, distinct)],
    )


def test_empty_cluster_is_reseeded_at_farthest_profile(spark):
    ratios = [(1.0, 1.0), (1.0, 1.2), (3.0, 1.0), (9.0, 1.0)]
    profiles = make_df(spark, ratios, "morning_ratio double, afternoon_ratio double")
    centroids = line_profiles.refine_centroids(
        profiles, [(1.0, 1.0), (1.0, 1.0), (-50.0, 0.0)], clusters=3
    )
    assert_same_rows(centroids, [(1.0, 1.1), (3.0, 1.0), (9.0, 1.0)])


def test_arrival_predictions_beat_median_baseline(spark, sample_dir):
    actual, predicted = np.array(
        [
            row[3:]
            for row in collect_rows(predictions.predict_arrivals(spark, sample_dir))
        ]
    ).T
    assert (actual > 0).all() and (predicted >= 0).all()
    assert (
        np.abs(actual - predicted).mean()
        < 0.4 * np.abs(actual - np.median(actual)).mean()
    )


@pytest.mark.parametrize("training_days", [0, 1])
def test_arrival_prediction_does_not_leak_future_delays(spark, training_days):
    def make_trip(vehicle, start, steps):
        lats = np.cumsum([0] * 5 + steps + [0] * 4) * 0.003 + 52
        return [
            make_ping(vehicle, start + timedelta(minutes=n), lat)
            for n, lat in enumerate(lats.tolist())
        ]

    pings = make_trip("earlier", TRAIN_BEFORE - timedelta(hours=12), [1] * 8)[
        : 17 * training_days
    ]
    pings += make_trip("prompt", TRAIN_BEFORE, [1] * 8) + make_trip(
        "held up", TRAIN_BEFORE, [1] * 4 + [0.25] * 8 + [1] * 2
    )
    weather = make_df(spark, [], schemas.WEATHER_HOURS_SCHEMA)
    result = sorted(
        collect_rows(
            arrivals.predict_arrivals(
                make_df(spark, pings, schemas.PINGS_SCHEMA), weather, TRAIN_BEFORE
            )
        )
    )
    delayed, on_time = result[:13], result[13:]
    assert [row[3] for row in result] == [*range(780, 0, -60), *range(420, 0, -60)]
    assert [row[4] for row in delayed[:4]] == pytest.approx(
        [row[4] for row in on_time[:4]]
    )


def test_line_recognition_accuracy_on_held_out_days(spark, sample_dir):
    tracks = run_sql_with_shared_definitions(
        "SELECT vehicle_number, t::DATE, line FROM fixes GROUP BY ALL HAVING count(*) >= 20",
        sample_dir,
    )
    recognised = collect_rows(predictions.infer_line_from_track(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in recognised],
        [track for track in tracks if track[1] >= TRAIN_BEFORE.date()],
    )

    train_line_counts = Counter(
        line for _, day, line in tracks if day < TRAIN_BEFORE.date() and line
    )
    assert {predicted for *_, predicted in recognised} <= set(train_line_counts)
    assert (
        np.mean([line == predicted for *_, line, predicted in recognised if line]) > 0.9
    )


def test_line_recognition_does_not_leak_target_label(spark):
    train_start = datetime(2023, 1, 1, 8)
    test_start = datetime(2023, 1, 2, 8)
    pings = (
        make_track("1", train_start, 20, line="west")
        + make_track("2", train_start, 20, line="west")
        + make_track("3", train_start, 20, lon=21.1, line="east")
    )
    pings += make_track("1", test_start, 20, lon=21.1, line="west") + make_track(
        "2", test_start, 20, lon=21.1, line=None
    )
    pings += make_track("3", test_start, 20, lon=22.0, line="east") + make_track(
        "4", test_start, 19, line="west"
    )
    recognised = line_recognition.recognise_lines(
        build_track_fixes(make_df(spark, pings, schemas.PINGS_SCHEMA)),
        TRAIN_BEFORE.date(),
    )
    assert_same_rows(
        recognised.select("vehicle_number", "predicted_line"),
        [("1", "east"), ("2", "east"), ("3", "west")],
    )
