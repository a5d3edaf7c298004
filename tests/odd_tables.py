"""Generate small versions of all input tables with many ties, boundary values, hot keys and malformed records.

All data is synthetic, including the malformed timestamps and corrupted payloads.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fleetpace import schemas
from fleetpace.layouts import LAYOUTS
from fleetpace.operators.feed import FEED_FIELD_NAMES
from tests.builders import make_arrow_table, make_ping

EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "180 ",
    "n01",
    "None",
    "1_2",
    "Ż5",
    "￮",
    "\U0001f68c",
    'a,"b"',
    "two\nlines",
    "\\",
    "#",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2022-02-30 10:00:00",
    "2022-12-31 24:00:00",
    "2022-12-31 23:59:60",
    "2022-12-31T23:50:00",
    "2022-12-31 23:50",
    "2022-12-31 23:50:00.5",
    "2022-12-31 23:50:0Z",
    " 2022-12-31 23:50:00",
    "2022-12-31 23:50:00\n",
    "２０２２-12-31 23:50:00",
    "1969-12-31 23:59:30",
    "1970-01-01 00:00:30",
    "2020-02-29 23:30:00",
    "2021-12-31 23:30:00",
    "2022-03-27 01:59:50",
    "2022-03-27 02:00:10",
    "2022-03-27 03:00:00",
    "2022-10-30 02:30:00",
    "2022-10-30 03:00:00",
    "2042-08-15 01:27:54",
]
EDGE_CASE_POSITIONS = [
    (None, 21.0),
    (52.2, None),
    (None, None),
    (0.0, 0.0),
    (91.0, 181.0),
    (51.0, 19.0),
    (54.0, 23.0),
    (52.5, 21.0),
]
EDGE_CASE_NUMBERS = [None, 0.0, math.nan, math.inf, -math.inf, -3.0, 4e-05, 2.5e7]
STEP_SECONDS = [60] * 14 + [0, 1, 20, 20, 45, 299, 300, 301]

# Drives start shortly before these times so that they span midnight and the scheduled job runs.
DRIVE_STARTS = [
    datetime(2022, 12, 31),
    datetime(2022, 12, 31, 8),
    datetime(2023, 1, 1),
    datetime(2023, 1, 2),
]


def _maybe_inject_edge_case(
    rng: random.Random, probability: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_track(
    rng: random.Random, vehicle: str | None, start: datetime
) -> list[dict]:
    time, lat, lon = start - timedelta(minutes=rng.randrange(5, 30)), 52.2, 21.0
    labels = {
        "line": rng.choice(["180", "180", "18", f"own {vehicle}"]),
        "brigade": rng.choice(["1", "01"]),
    }
    north, east, rows = 0, 0, []
    for _ in range(45):
        step_s = _maybe_inject_edge_case(
            rng, 0.02, [1800, 1801], rng.choice(STEP_SECONDS)
        )
        if rng.random() < 0.2:
            north, east = rng.choice(
                [
                    (0, 0),
                    (0, 0),
                    (0, 0),
                    (1, 0),
                    (-1, 0),
                    (0, 1),
                    (0, -1),
                    (1, 0.3),
                    (-0.7, -1),
                ]
            )
        if rng.random() < 0.02:
            labels["brigade"] = rng.choice(["1", "2", None, ""])
        time += timedelta(seconds=step_s)
        lat, lon = (
            round(coord + direction * step_s * rng.uniform(1e-5, 4e-5), 6)
            for coord, direction in ((lat, north), (lon, east))
        )
        row = make_ping(
            vehicle,
            time,
            *_maybe_inject_edge_case(rng, 0.04, EDGE_CASE_POSITIONS, (lat, lon)),
            **labels,
        )
        row["ping_time"] = _maybe_inject_edge_case(
            rng, 0.05, EDGE_CASE_TIMESTAMPS, row["ping_time"]
        )
        row["line"] = _maybe_inject_edge_case(rng, 0.04, EDGE_CASE_LABELS, row["line"])
        row["landed_at"] = time + timedelta(
            seconds=_maybe_inject_edge_case(
                rng, 0.15, [-1, 0, 400, 600, 600.000001, 4000, 200_000], 20
            )
        )
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(
                {
                    **row,
                    **rng.choice(
                        [{}, {"line": None}, {"brigade": "0"}, {"lat": 52.19}]
                    ),
                }
            )
    return rows


def _generate_pings(rng: random.Random) -> list[dict]:
    vehicles = [
        "1000",
        "1001",
        "1002",
        "1003",
        "01000",
        "",
        "Ż1",
        "\U0001f68c",
        "￮",
        None,
    ]
    rows = [
        row
        for vehicle in vehicles
        for start in DRIVE_STARTS
        for row in _generate_track(rng, vehicle, start)
    ]
    # Add a bus parked with its tracker on for over two days, and one that keeps resending the same report.
    parked_at = datetime(2022, 12, 30, 23)
    rows += [
        make_ping(
            "parked",
            parked_at + timedelta(seconds=300 * step),
            52.3,
            21.1,
            line="depot",
        )
        for step in range(610)
    ]
    stuck_ping = make_ping("stuck", datetime(2022, 12, 31, 23, 55), line="18")
    rows += [
        {
            **stuck_ping,
            "landed_at": stuck_ping["landed_at"] + timedelta(hours=12 * (i % 6)),
        }
        for i in range(900)
    ]
    rows += [
        make_ping(
            "1000", datetime(2023, 1, 3, 9), landed_at=datetime(2023, 1, 4, 0, 10)
        )
    ]
    rng.shuffle(rows)
    return rows


def _apply_schema_drift(row: dict, rng: random.Random) -> dict:
    lon = row["lon"]
    lon_union = (
        {"member1": int(lon)}
        if lon is not None and lon.is_integer()
        else {"member0": lon}
    )
    return {
        **row,
        "lon": _maybe_inject_edge_case(
            rng,
            0.1,
            [None, {}, {"member0": 21.01, "member1": 22}, {"member1": 16777217}],
            lon_union,
        ),
    }


def _generate_responses(rng: random.Random, pings: list[dict]) -> list[tuple]:
    def make_feed_item(row: dict) -> object:
        fields = {
            name: _maybe_inject_edge_case(
                rng, 0.05, [7, "52.2", True, [1], {"a": 1}], row[column]
            )
            for column, name in FEED_FIELD_NAMES.items()
        }
        return _maybe_inject_edge_case(
            rng,
            0.1,
            [None, 3, json.dumps(fields), [fields], {}, {"lines": "18", "Lon": 21}],
            fields,
        )

    valid = [
        json.dumps(
            {"result": [make_feed_item(row) for row in rng.sample(pings, 12)]},
            ensure_ascii=ensure_ascii,
        )
        for ensure_ascii in [True, False] * 10
    ]
    payloads = (
        valid
        + valid[:3]
        + [
            None,
            "",
            "null",
            "[]",
            "<html></html>",
            valid[0][:-1],
            valid[0] + " x",
            valid[0] + valid[1],
        ]
    )
    payloads += [
        f"{valid[0]},{valid[1]}",
        f"[{valid[0]}]",
        f" {valid[0]}\n",
        valid[0].replace("result", "Result"),
        "{'result': []}",
    ]
    payloads += [
        '{"result": []}',
        '{"result": null}',
        '{"result": "[]"}',
        '{"result": {}}',
        '{"result": [{"Lat": 5e1, "Lat": 50}]}',
    ]
    start = datetime(2023, 1, 4, 18)
    return [
        (response_id, start + timedelta(minutes=rng.randrange(3000)), payload)
        for response_id, payload in enumerate(payloads)
    ]


def _generate_readings(rng: random.Random) -> dict:
    values = {name: round(rng.uniform(-5, 25), 1) for name in schemas.WEATHER_MEASURES}
    values |= {
        "prcp": rng.choice([0.0, 0.0, 0.3, 2.0]),
        "coco": rng.choice([1.0, 2.0, 2.5, 5.0, 7.0]),
    }
    values["wind"] = _maybe_inject_edge_case(
        rng, 0.2, ["", " low", 'a,"b"', "two\nlines"], rng.choice(["low", "high"])
    )
    return {
        name: _maybe_inject_edge_case(rng, 0.2, [None], value)
        for name, value in values.items()
    }


def _hourly_range(start: datetime, count: int) -> list[datetime]:
    return [start + timedelta(hours=hour) for hour in range(count)]


def _generate_weather_hours(rng: random.Random) -> list[dict]:
    times = (
        _hourly_range(datetime(2022, 12, 30, 20), 80)
        + _hourly_range(datetime(2022, 3, 26, 22), 6)
        + _hourly_range(datetime(2022, 10, 29, 22), 6)
    )
    rows = [
        {"obs_date": time.date(), "obs_hour": time.hour, **_generate_readings(rng)}
        for time in times
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return (
        rows
        + rows[:9]
        + [
            {**rows[0], **invalid_key}
            for invalid_key in (
                {"obs_date": None},
                {"obs_hour": None},
                {"obs_hour": 24},
            )
        ]
        + [{}]
    )


def _generate_observations(rng: random.Random) -> list[dict]:
    station_spans = {
        "12375": (datetime(2022, 12, 27, 20), 220),
        "12375 ": (datetime(2022, 11, 1), 2100),
        "": (datetime(2099, 1, 1), 2),
    }
    return [
        {"station": station, "observed_at": time, **_generate_readings(rng)}
        for station, span in station_spans.items()
        for time in _hourly_range(*span)
        if rng.random() < 0.55
    ]


def _generate_vehicle_reports(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(["20221218", "20221225", "20221226", "20221226"]),
            _maybe_inject_edge_case(
                rng, 0.3, EDGE_CASE_LABELS, rng.choice(["18", "180"])
            ),
            _maybe_inject_edge_case(
                rng, 0.1, EDGE_CASE_LABELS, str(rng.randrange(1000, 1006))
            ),
            _maybe_inject_edge_case(rng, 0.1, EDGE_CASE_LABELS, "1"),
            _maybe_inject_edge_case(
                rng, 0.2, EDGE_CASE_NUMBERS, rng.choice([2.0, 2.5, 5.0, 7.0])
            ),
            *(
                _maybe_inject_edge_case(
                    rng, 0.15, EDGE_CASE_NUMBERS[:-1], rng.expovariate(0.05)
                )
                for _ in range(3)
            ),
        )
        for _ in range(500)
    ]
    return rows + rows[:20] + [("20221201", "18", "1000", "1", 1.0, 5.0, 1.0, 5.0)] * 2


def _generate_line_reports(rng: random.Random) -> list[tuple]:
    rows = [
        (
            f"202212{rng.randrange(10, 28)}",
            _maybe_inject_edge_case(rng, 0.3, EDGE_CASE_LABELS, "18"),
            _maybe_inject_edge_case(rng, 0.2, EDGE_CASE_NUMBERS, rng.uniform(2, 6)),
        )
        for _ in range(150)
    ]
    return rows + [("20221130", "18", speed) for speed in (0.0, 0.0, 0.0, 100.0)]


def _generate_stored_cells(rng: random.Random) -> list[tuple]:
    versions = {}
    for _ in range(260):
        layout = rng.choice(list(LAYOUTS.values()))
        ids = {
            "Date": rng.choice(["20221225", "20221231", "20221231"]),
            "Lines": rng.choice(["18", "180", "N01", "n01", "None", 'a,"b"']),
            "VehicleNumber": str(rng.randrange(1000, 1004)),
            "Brigade": rng.choice(["1", "1", "", "Ż5"]),
            "coco": rng.choice(["2.0", "7.0", "None", "nan"]),
            "Wind": "low",
            "Rain": rng.choice(["0", "1", "2"]),
        }
        table = _maybe_inject_edge_case(rng, 0.04, ["old stats/2021", ""], layout.name)
        row_key = _maybe_inject_edge_case(
            rng,
            0.08,
            ["", "x", "2022", f"20221231x{rng.random()}"],
            "_".join(ids[name] for name in layout.key),
        )
        extra_cells = _maybe_inject_edge_case(
            rng,
            0.1,
            [
                ["stats:Lines"],
                ["id:lines"],
                ["loose"],
                ["meta:row_key"],
                ["a:b:c"],
                ["id:Rain "],
            ],
            [],
        )
        for cell_name in [
            name for name in layout.cell_names() if rng.random() < 0.96
        ] + extra_cells:
            for _ in range(rng.choice([1, 1, 3])):
                measure = _maybe_inject_edge_case(
                    rng,
                    0.3,
                    ["None", "nan", "inf", "", "4e-05", "1e999", "5d", "two\nlines"],
                    "12.5",
                )
                written_at = datetime(2023, 1, 1) + timedelta(
                    microseconds=rng.randrange(50)
                )
                versions[table, row_key, cell_name, written_at] = ids.get(
                    cell_name.removeprefix("id:"), measure
                )
    return [
        (table, row_key, name, value, written_at)
        for (table, row_key, name, written_at), value in versions.items()
    ]


def write_tables(output_dir: Path, tables: dict[str, list]) -> None:
    """Write every input table to ``output_dir`` as Parquet; any missing from ``tables`` is written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    pings = _generate_pings(rng)
    extract_times = [datetime(2023, 1, 2, 6), datetime(2023, 1, 2, 6, 0, 0, 1)]
    tables = {
        "pings": pings,
        "drifted_pings": [
            _apply_schema_drift(row, rng) for row in rng.sample(pings, 200)
        ],
        "feed_responses": _generate_responses(rng, pings),
        "station_observations": _generate_observations(rng),
        "weather_hours": _generate_weather_hours(rng),
        "weather_extracts": [
            {**row, "extracted_at": time}
            for time in extract_times
            for row in _generate_weather_hours(rng)
        ],
        "vehicle_reports": _generate_vehicle_reports(rng),
        "line_reports": _generate_line_reports(rng),
        "stored_cells": _generate_stored_cells(rng),
        "roadworks_pings": rng.sample(pings, 50) + _generate_pings(rng)[:300],
    }
    write_tables(output_dir, tables)
