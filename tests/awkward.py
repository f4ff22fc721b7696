"""A small synthetic monitoring network covering every edge case the jobs must handle.

All names, readings and malformed response bodies here are invented for the tests.
"""

import datetime as dt
import json
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from hazemill.functions.times import DAY, HOUR
from hazemill.schemas import POLLUTANTS, READING, SOURCES
from tests.rows import (
    make_arrow_table,
    body,
    to_epoch_seconds,
    to_utc_datetime,
    make_raw_row,
    make_reading,
)

POSITIONS = {
    "Harbour": (51.5, -0.001),
    "HARBOUR": (51.5, -0.001),
    "Harbour ": (51.5, -0.001),
    "Mill_Lane_12-14": (51.52, 0.03),
    'Old "Quay", Upper\\': (51.47, -0.05),
    "Åsen/ö=1%": (51.6, 0.2),
    "Mesh": (51.55, 0.0),
    "Date Line East": (-5.0, 179.99),
    "Date Line West": (-5.01, -179.98),
    "On The Line": (-5.02, 180.0),
    "Pole": (90.0, 0.0),
    "Near Pole": (89.95, 120.0),
    "": (89.93, -60.0),
}
DATE_RANGES = (("2023-02-26", 11), ("2024-02-25", 13))
EDGE_CASE_VALUES = (None, 0.0, -0.0, -9999.0, math.nan, math.inf, -math.inf)
EDGE_CASE_AQI = (
    None,
    "",
    " 3",
    "04",
    "+5",
    "2.0",
    "n/a",
    "0",
    "9",
    "-1",
    "\t2",
    "99999999999999999999",
)
EDGE_CASE_TIMES = (
    None,
    "",
    "None",
    "0",
    "-5",
    "1709000000.0",
    "1709000000000",
    "2024-03-01",
    "-62135596800",
    "٣",
)
EDGE_CASE_COORDINATES = (
    None,
    "",
    "None",
    "12,5",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    " 7.5 ",
    "1e-05",
    ".5",
    "400",
)


def write_source(source_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each source table to `source_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SOURCES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def _make_hours() -> list[int]:
    return [
        to_epoch_seconds(start) + hour * HOUR
        for start, days in DATE_RANGES
        for hour in range(24 * days)
    ]


def _make_valid_readings(rng: random.Random) -> list[dict]:
    rows = []
    for name, (latitude, longitude) in {**POSITIONS, "Unlisted": (10.0, 10.0)}.items():
        baseline = rng.uniform(8, 30)
        for time in _make_hours():
            if rng.random() < 0.04:
                continue
            regional_factor = 1 + 0.7 * math.sin(
                time / (1.3 * DAY) + round(latitude / 20)
            )
            for grid_index in range(3 if name == "Mesh" else 1):
                values = {
                    p: round(baseline * regional_factor * rng.lognormvariate(0, 0.3), 2)
                    for p in POLLUTANTS
                }
                if name == "Pole":
                    values |= {"nh3": 0.1, "so2": None, "no": 0.0}
                if time % (5 * DAY) < 8 * HOUR:
                    values["o3"] = 41.5
                rows.append(
                    make_raw_row(
                        location=name,
                        ingest_seq=(
                            time // DAY + rng.choices((1, 5, 375), (30, 1, 1))[0]
                        )
                        * DAY,
                        lon=str(longitude + 0.02 * grid_index),
                        lat=str(latitude),
                        aqi=str(min(5, 1 + int(values["pm2_5"] // 9))),
                        time=str(time),
                        **values,
                    )
                )
    return rows


def _make_raw_readings(rng: random.Random) -> list[dict]:
    rows = _make_valid_readings(rng)
    for row in rng.sample(rows, 300):
        row[rng.choice(POLLUTANTS[:-1])] = rng.choice((*EDGE_CASE_VALUES, 900.0))
    for row in rng.sample(rows, 100):
        row["aqi"] = rng.choice(EDGE_CASE_AQI)
    rows[100]["co"] = 1e12

    def make_duplicates(count: int, **overrides: Sequence) -> list[dict]:
        return [
            row | {name: rng.choice(values) for name, values in overrides.items()}
            for row in rng.sample(rows, count)
        ]

    later_loads = [
        to_epoch_seconds(day)
        for day in (
            "2023-12-31",
            "2024-01-01",
            "2024-03-05",
            "2024-03-06",
            "2024-03-10",
        )
    ]
    return [
        *rows,
        *make_duplicates(200),
        *[rows[7]] * 500,
        *make_duplicates(150, ingest_seq=later_loads),
        *make_duplicates(
            300, ingest_seq=later_loads, pm2_5=(None, 3.0, 77.0), aqi=("2", "02", "5")
        ),
        *make_duplicates(150, no=(None, 1.0, 999.0, math.nan), pm10=(1.0, 2.0)),
        *make_duplicates(60, aqi=EDGE_CASE_AQI),
        *make_duplicates(60, time=EDGE_CASE_TIMES, ingest_seq=later_loads),
        *make_duplicates(40, lon=EDGE_CASE_COORDINATES),
        *make_duplicates(40, lat=EDGE_CASE_COORDINATES),
        *[
            row | {"time": f" {int(row['time']) + 1800}"}
            for row in rng.sample(rows, 50)
        ],
        make_raw_row(
            location="Unlisted",
            time=str(to_epoch_seconds("2026-01-01")),
            ingest_seq=to_epoch_seconds("2024-03-10"),
        ),
        make_raw_row(
            location="Keyless", lon=None, ingest_seq=to_epoch_seconds("2024-03-01")
        ),
        make_raw_row(
            location="Timeless", time="soon", ingest_seq=to_epoch_seconds("2024-03-07")
        ),
    ]


def _make_sites() -> list[dict]:
    valid_sites = [(name, *position) for name, position in POSITIONS.items()]
    edge_case_sites = [
        ("Harbour", 91.0, 0.0),
        ("Two Places", 1.0, 1.0),
        ("Two Places", 2.0, 2.0),
        ("Nowhere", math.nan, 1.0),
        ("Nowhere", None, None),
        ("New", 51.51, 0.0),
        ("New", 51.51, -0.0),
        ("Line\nBreak", 3.0, 3.0),
        ("Timeless", 4.0, 4.0),
        (None, 51.5, 0.0),
        (None, None, None),
    ]
    return [
        dict(zip(SOURCES["sites"], row, strict=True))
        for row in (*valid_sites, *valid_sites[:2], *edge_case_sites)
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    rows = []
    for name in (*POSITIONS, "Unlisted", "New"):
        for day in range(6):
            start = (
                to_epoch_seconds("2024-03-04")
                + day * DAY
                + rng.choice((0, 0, 0, -HOUR, HOUR, 3 * DAY))
            )
            end = to_epoch_seconds("2024-03-05") + day * DAY
            latitude, longitude = POSITIONS.get(name, (10, 10.0))
            for attempt in range(rng.choice((1, 1, 2, 3))):
                readings = [
                    make_reading(time, co=rng.randrange(400))
                    for time in range(start, end, 6 * HOUR)
                ]
                valid_body = body(readings, lon=longitude, lat=latitude)
                schema_drift_body = json.dumps(
                    {
                        "note": None,
                        **json.loads(body([make_reading(start, pm1=2) | {"Dt": 1}])),
                    },
                    indent=2,
                )
                edge_case_bodies = (
                    None,
                    "",
                    valid_body[:-5],
                    "[]",
                    "{}",
                    '{"list":[]}',
                    body([make_reading(start, no="1")]),
                    body([7]),
                )
                rows.append(
                    {
                        "response_id": len(rows),
                        "request_id": len(rows) - attempt,
                        "location": name,
                        "range_start": start - attempt,
                        "range_end": end,
                        "fetched_at": to_utc_datetime(
                            end + rng.choice((0, 299, 300, 900))
                        ),
                        "http_status": rng.choice((*[200] * 8, 304, 429, 500, None)),
                        "body": rng.choice(
                            (
                                *[valid_body] * 14,
                                schema_drift_body,
                                schema_drift_body,
                                *edge_case_bodies,
                            )
                        ),
                    }
                )
    return rows


def _make_cursors(rng: random.Random) -> list[dict]:
    values = (
        None,
        0,
        *[to_epoch_seconds(f"2024-03-0{day}") for day in (4, 4, 5, 5, 6, 7)],
    )
    return [
        {
            "location": name,
            "last_ingested_at": rng.choice(values),
            "updated_at": to_utc_datetime(rng.randrange(3)),
        }
        for name in (*POSITIONS, "Unlisted")
        for _ in range(4)
    ]


def _make_landing_files(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    file_names = [
        f"pollution_data_{site}_100-200.parquet"
        for site in (*POSITIONS, "Only Landed", "Line\nBreak")
    ]
    file_names += [
        "Pollution_data_Harbour_1-2.parquet",
        "pollution_data_Harbour_1-2.parquet.tmp",
        "pollution_data_Harbour_1-2.parquet\n",
        f"pollution_data_Harbour_1-{'9' * 19}.parquet",
        "pollution_data_Harbour_007-000.parquet",
        "notes.txt",
    ]

    def sample_readings(index: int) -> list[dict] | None:
        rows = [
            {name: row[name] for name in READING}
            for row in rng.sample(raw_rows, 20 * (index % 4))
        ]
        return None if index % 5 == 1 else rows

    return [
        {
            "file_name": name,
            "uploaded_at": to_utc_datetime(0),
            "readings": sample_readings(index),
        }
        for index, name in enumerate(file_names)
    ]


def _make_weather_reports(rng: random.Random) -> list[dict]:
    rows = []
    for name in list(POSITIONS)[1:]:
        for time in _make_hours()[::3]:
            for _ in range(rng.choice((0, 1, 1, 1, 2))):
                offset = dt.timedelta(
                    microseconds=rng.choice((0, 0, 0, 1, -1, 500_000, 600_000_000))
                )
                wind = {
                    "speed": rng.choice(
                        (
                            None,
                            -1.0,
                            0.0,
                            0.49,
                            0.5,
                            math.nan,
                            *[rng.uniform(0, 9)] * 20,
                        )
                    ),
                    "deg": rng.choice(
                        (None, 0, 22, 23, 338, 360, 999, -5, *[rng.randrange(360)] * 8)
                    ),
                }
                rows.append(
                    {
                        "report_id": len(rows),
                        "location": name,
                        "observed_at": (
                            to_utc_datetime(time) + offset
                            if rng.random() > 0.02
                            else None
                        ),
                        "temp_c": (
                            5.0
                            if name == "Pole"
                            else rng.choice((None, *[rng.uniform(-5, 20)] * 20))
                        ),
                        "humidity_pct": rng.randrange(30, 100),
                        "wind": wind if rng.random() > 0.03 else None,
                        "rain_mm": rng.choice((None, 0.0, 0.0, 2.5)),
                    }
                )
    return rows + rng.sample(rows, 50)


def _make_alert_limits() -> list[dict]:
    limits = [
        ("pm2_5", 1, 50.0, "warn"),
        ("pm2_5", 1, 50.0, None),
        ("no2", 1, 60.0, "error"),
        ("o3", 8, 41.5, "warn"),
        ("pm10", 24, 30.0, "warn"),
        ("co", 3, -1.0, "warn"),
        ("so2", 100, 20.0, "warn"),
        ("nh3", 1, None, "warn"),
        ("nh3", 1, math.nan, "warn"),
        ("no", 0, 1.0, "warn"),
        ("no", None, 1.0, "warn"),
        ("NO2", 1, 1.0, "warn"),
        (None, 1, 1.0, "warn"),
    ]
    return [
        dict(zip(SOURCES["alert_limits"], (limit_id, *row), strict=True))
        for limit_id, row in enumerate(limits)
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = _make_raw_readings(rng)
    rng.shuffle(raw_rows)
    return {
        "raw_readings": raw_rows,
        "sites": _make_sites(),
        "api_responses": _make_responses(rng),
        "ingest_cursors": _make_cursors(rng),
        "landing_files": _make_landing_files(rng, raw_rows),
        "weather_reports": _make_weather_reports(rng),
        "alert_limits": _make_alert_limits(),
    }
