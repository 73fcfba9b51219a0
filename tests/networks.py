"""A small synthetic station network that combines all the data quality edge cases."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import count

from isotherm.schema import DAILY_MEASURES, DAY, HOUR, HOURLY_MEASURES

NAN = float("nan")

# (start, number of hours) spans of each station's hourly readings. They cross a leap day, a DST transition,
# and the jobs' start-date cutoffs.
_STATION_TIME_SPANS = {
    "0000MAST": [(datetime(2023, 2, 20, 7), 600), (datetime(2024, 2, 20), 700)],
    "0000WEST": [(datetime(2022, 5, 24, 20), 120), (datetime(2024, 2, 22, 3), 600)],
    "0000EAST": [(datetime(2024, 2, 18, 13), 650)],
    "000NORTH": [(datetime(2024, 2, 21), 600)],
    "00CLOSED": [(datetime(2014, 12, 31, 20), 30), (datetime(2017, 12, 31, 10), 70)],
    "0UNLISTD": [(datetime(2024, 2, 19), 700)],
    "000STUCK": [(datetime(2024, 3, 1), 100)],
    "00ONEROW": [(datetime(2024, 3, 1, 4, 30), 1)],
}


def make_edge_case_network() -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(7)
    hourly = _make_archive(rng, _make_hourly_times(rng), "obs_time", HOURLY_MEASURES)
    station_dates = [
        (station_id, date(2022, 12, 1) + offset * DAY)
        for station_id, n_days in (
            ("0000MAST", 480),
            ("0000WEST", 90),
            ("000STUCK", 40),
            ("ONLYDAYS", 1),
        )
        for offset in range(n_days)
        if n_days == 1 or rng.random() > 0.05
    ]
    daily = _make_archive(rng, station_dates, "obs_date", DAILY_MEASURES)
    return {
        "stations": _make_stations(),
        "sites": _make_sites(),
        "hourly_readings": hourly,
        "daily_readings": daily,
        "hourly_refetches": _make_refetches(rng, hourly),
        "station_files": _make_csv_files(),
        "temp_forecasts": _make_temp_forecasts(rng, hourly),
        "rain_forecasts": _make_rain_forecasts(rng, daily),
    }


def _make_stations() -> list[dict]:
    fields = (
        "station_id",
        "station_name",
        "lat",
        "lon",
        "is_main",
        "west_id",
        "east_id",
        "north_id",
        "south_id",
    )
    rows = [
        (
            "0000MAST",
            "Mast (Tower)",
            51.0,
            17.0,
            True,
            "0000WEST",
            "0000EAST",
            "000NORTH",
            "0UNLISTD",
        ),
        (
            "0000WEST",
            "Żółw",
            51.0,
            16.0,
            True,
            "0000MAST",
            "0000MAST",
            None,
            "00CLOSED",
        ),
        (
            "0000EAST",
            "ŻÓŁW",
            51.0,
            18.0,
            True,
            "00SILENT",
            "0000MAST",
            "000NORTH",
            None,
        ),
        ("000NORTH", None, 90.0, 0.0, True),
        ("00SILENT", "Silent ", 90.0, 120.0, True, "0000MAST"),
        ("00CLOSED", "Closed", -10.0, 179.9, False),
        ("000STUCK", "Stuck", -10.0, -179.8, False, "0000MAST"),
        ("00ONEROW", "One Row", NAN, 3.0, False),
        ("ONLYDAYS", "Only Days", 51.0, 17.0, False),
    ]
    return [dict(zip(fields, row)) for row in rows]


def _make_sites() -> list[dict]:
    coordinates = [
        (51.0, 17.0),
        (51.0, 17.0),
        (-10.0, -180.0),
        (89.9, -60.0),
        (-90.0, 0.0),
        (None, 1.0),
        (NAN, NAN),
    ]
    return [
        {"site_id": site_id, "lat": lat, "lon": lon}
        for site_id, (lat, lon) in enumerate(coordinates)
    ]


def _make_hourly_times(rng: random.Random) -> list[tuple[str, datetime]]:
    station_times = []
    for station_id, spans in _STATION_TIME_SPANS.items():
        for start, n_hours in spans:
            for offset in range(n_hours):
                if n_hours == 1 or (rng.random() > 0.04 and not 300 <= offset < 355):
                    station_times.append((station_id, start + offset * HOUR))
                if station_id == "0000MAST" and rng.random() < 0.3:
                    station_times.append(
                        (
                            station_id,
                            start
                            + offset * HOUR
                            + timedelta(seconds=rng.randrange(1, 3600)),
                        )
                    )
    return station_times


def _make_measures(rng: random.Random, measures: tuple[str, ...]) -> dict:
    values = {measure: round(rng.uniform(-5, 95), 1) for measure in measures}
    return values | {
        "prcp": rng.choice([0.0] * 9 + [0.3]),
        "cldc": float(rng.randrange(9)),
    }


def _make_archive(
    rng: random.Random,
    station_times: list[tuple],
    time_col: str,
    measures: tuple[str, ...],
) -> list[dict]:
    """Generate readings with runs of missing values, exact duplicates and out-of-order conflicting versions."""
    rows = []
    outage_remaining = dict.fromkeys(measures, 2)
    for station_id, obs_time in station_times:
        values = _make_measures(rng, measures)
        for measure in measures:
            outage_remaining[measure] = (
                rng.choice([1, 2, 3, 4, 7])
                if rng.random() < 0.01
                else max(outage_remaining[measure] - 1, 0)
            )
            if outage_remaining[measure]:
                values[measure] = rng.choice([None, NAN])
        if station_id == "000STUCK":
            values |= {"temp": 4.2, "pres": None, "snwd": NAN}
        rows.append(
            {"station_id": station_id, time_col: obs_time, **values, "tsun": None}
        )
        if rng.random() < 0.05:
            rows.append(
                {
                    "station_id": station_id,
                    time_col: obs_time,
                    **_make_measures(rng, measures),
                }
            )
    rng.shuffle(rows)
    sequenced_rows = [{"seq": seq, **row} for seq, row in enumerate(rows)]
    return sequenced_rows + rng.sample(sequenced_rows, len(sequenced_rows) // 20)


def _make_refetches(rng: random.Random, hourly: list[dict]) -> list[dict]:
    rows = [
        {
            "refetch_id": refetch_id,
            "station_id": reading["station_id"],
            "obs_time": reading["obs_time"] + rng.choice([0, 0, 5000]) * HOUR,
            "fetched_at": datetime(2025, 1, rng.choice([1, 2])),
            **_make_measures(rng, HOURLY_MEASURES),
            "temp": rng.choice([1.5, None, NAN]),
        }
        for refetch_id, reading in enumerate(rng.choices(hourly[:40], k=150))
    ]
    return rows + rows[:5]


def _make_csv_files() -> list[dict]:
    # These files are intentionally malformed.
    csv_by_file_name = {
        "mast (tower).csv": (
            "temp,time,dwpt,temp,prcp\r\n"
            " 3.1 ,2024-03-10 02:30:00,1,9,1e-1\r\n"
            "\r\n"
            "n/a,2024-03-10 02:30:00,1,9,inf\n"
            "temp,time,dwpt,temp,prcp\n"
            "1,2023-02-29 00:00:00,1,1,1\n"
            "1,2024-03-10 24:00:00,1,1,1\n"
            "1,2024-3-10 04:00:00,1,1,1\n"
            "1,2024-03-10 05:00:00,1,1\n"
            "1,2024-03-10 06:00:00,1,1,1,1\n"
            " \n"
            "4.0 °,2024-03-10 07:00:00,,,1e999\n"
            "-.5,2024-03-10 08:00:00,,,+2."
        ),
        "żółw.csv": "time,rhum\n2024-01-01 00:00:00,80\n",
        "closed.csv": "",
        "stuck.csv": "time,temp\n\n",
        "one row.csv": "temp,pres\n1,2\n",
        "silent.csv": "time,temp\n2024-01-01 00:00:00,1\n",
    }
    return [
        {"file_name": name, "csv_text": text} for name, text in csv_by_file_name.items()
    ]


def _make_temp_forecasts(rng: random.Random, hourly: list[dict]) -> list[dict]:
    forecast_ids = count()
    rows = [
        {
            "forecast_id": next(forecast_ids),
            "model": model,
            "station_id": reading["station_id"],
            "obs_time": reading["obs_time"],
            "issued_at": reading["obs_time"] - rng.choice([3, 9]) * HOUR,
            "prediction": (
                4.0 if model == "flat" else rng.choice([None, NAN, *range(30)])
            ),
        }
        for reading in hourly
        for model in ("alpha", "Alpha", "flat")
        if rng.random() < 0.1 or reading["station_id"] == "00ONEROW"
    ]
    return rows + rows[:20]


def _make_rain_forecasts(rng: random.Random, daily: list[dict]) -> list[dict]:
    forecast_ids = count()
    rows = [
        {
            "forecast_id": next(forecast_ids),
            "model": model,
            "station_id": reading["station_id"],
            "obs_date": reading["obs_date"],
            "probability": rng.choice(
                [None, NAN, 0.0, 0.07, 0.29, 0.5, 0.58, 1.0, rng.random()]
            ),
        }
        for reading in daily
        for model in ("alpha", "beta")
    ]
    return rows + rows[:20]
