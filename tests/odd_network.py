"""Edge-case tables for a small station network. All rows, including the corrupted lines, are synthetic test data."""

import math
import random
from datetime import timedelta

from helioframe.schema import HEADERS, IRRADIANCE_COLUMNS, MEASURE_COLUMNS
from tests.support import (
    HEADER_LINE,
    make_bronze_lines,
    to_datetime,
    csv_line,
    make_bronze_file,
    reading,
)

NAN, INFINITY = math.nan, math.inf


def build_edge_case_tables():
    lines, files = _build_exports()
    stations = [(1, 1, 30), (2, 1, 30), (3, 1, 60), (4, 2, 30), (7, 3, 10), (50, 3, 5)]
    stations += [(5, 2, 0), (6, 2, None), (8, 3, -5)]
    return {
        "solar_readings": _build_feed(),
        "bronze_lines": lines,
        "bronze_files": files,
        "solar_stations": [
            dict(zip(("station_id", "site_id", "interval_minutes"), row))
            for row in stations
        ],
        "solar_sites": [
            {"site_id": site, "climate_zone": zone}
            for site, zone in ((1, " Arid "), (2, "ARID"), (3, " "), (4, None))
        ],
        "run_log": _build_run_log(),
    }


def generate_weather_series(station_id, site_id, start, days, step_minutes, seed=0):
    """Generate valid, physically consistent readings with a diurnal cycle and cloud cover that varies by day."""
    rows = []
    rng = random.Random(f"{seed} {station_id} {start}")
    for step in range(days * 1440 // step_minutes):
        timestamp = to_datetime(start) + timedelta(minutes=step * step_minutes)
        clearness = random.Random(f"{site_id} {timestamp.date()}").uniform(
            0.1, 0.9
        ) + rng.uniform(-0.1, 0.1)
        zenith = round(
            85
            + 55
            * math.cos(2 * math.pi * (timestamp.hour + timestamp.minute / 60) / 24),
            2,
        )
        cos_zenith = max(math.cos(math.radians(zenith)), 0)
        dni = round(900 * clearness**2) if cos_zenith else 0
        dhi = round(cos_zenith * rng.uniform(80, 160))
        temperature = round(8 + 12 * cos_zenith + rng.gauss(0, 3), 1)
        humidity = round(min(95 - 60 * clearness + rng.gauss(0, 4), 100))
        rows.append(
            reading(
                timestamp,
                station_id=station_id,
                site_id=site_id,
                received_at=timestamp
                + timedelta(minutes=rng.choice([1, 2, 60, 61, 50_000])),
                temperature=temperature,
                clearsky_dhi=round(100 * cos_zenith),
                clearsky_dni=900 if cos_zenith else 0,
                clearsky_ghi=round(1000 * cos_zenith),
                dew_point=round(
                    temperature + 15 * math.log(humidity / 100) + rng.gauss(0, 0.1), 1
                ),
                dhi=dhi,
                dni=dni,
                ghi=round((dhi + dni * cos_zenith) * rng.gauss(1, 0.01)),
                relative_humidity=humidity,
                solar_zenith_angle=zenith,
                surface_albedo=rng.choice([0.12, 0.2, 0.25]),
                pressure=round(rng.gauss(1000, 6)),
                wind_speed=round(rng.uniform(0, 6), 1),
            )
        )
    return rows


def _build_feed():
    rng = random.Random(7)
    rows = []

    # Three co-located stations, with readings spanning DST transitions and month and year boundaries.
    for station, step in ((1, 30), (2, 30), (3, 60)):
        for start, days in (
            ("2017-03-24", 3),
            ("2018-03-23", 10),
            ("2018-12-29", 6),
            ("2019-10-26", 2),
        ):
            rows += generate_weather_series(station, 1, start, days, step)
    for row in rows:
        row.update(
            {
                column: None
                for column in MEASURE_COLUMNS
                if rng.random() < (0.003 if column in IRRADIANCE_COLUMNS else 0.05)
            }
        )
        if rng.random() < 0.01:
            row.update(
                rng.choice(
                    [
                        {"ghi": 1600},
                        {"temperature": 85},
                        {"wind_speed": -1},
                        {"dni": -9999},
                    ]
                )
            )

    # A site that reports NaN, infinities, negative zero and constant pressure.
    for station in (4, 5, 6):
        for row in generate_weather_series(station, 2, "2018-06-29", 3, 30):
            for column in ("ghi", "temperature", "clearsky_ghi", "wind_speed"):
                if rng.random() < 0.02:
                    row[column] = rng.choice([NAN, INFINITY, -INFINITY, -0.0])
            rows.append(row | {"pressure": 0.87, "surface_albedo": None})

    # Nine days of continuous daylight with a stuck thermometer, and a wind sensor stuck for exactly six hours.
    for step in range(9 * 24):
        wind_speed = (
            0.0
            if 10 <= step <= 16
            else NAN if 30 <= step <= 40 else 3.0 if 50 <= step <= 55 else step
        )
        timestamp = to_datetime("2019-06-26") + timedelta(
            hours=step, minutes=step // 200
        )
        humidity = None if step % 9 < 3 else 30
        rows.append(
            reading(
                timestamp,
                station_id=7,
                site_id=3,
                wind_speed=wind_speed,
                relative_humidity=humidity,
            )
        )

    # Boundary dates, leap days, a station and site missing from the dimension tables, and a station in two sites.
    for timestamp in (
        "0001-01-01 05:00",
        "1582-10-10 12:00",
        "2000-02-29 12:00",
        "9999-12-31 19:59",
    ):
        rows.append(
            reading(timestamp, station_id=7, site_id=3, received_at="2019-07-01")
        )
    rows += [
        reading(f"2018-05-01 {hour:02}:15", station_id=99, site_id=99 - hour % 2 * 95)
        for hour in range(24)
    ]

    invalid_overrides = [
        {"obs_year": year} for year in (0, -1, 10_000, 999_999, 2**31 - 1, None)
    ]
    invalid_overrides += [
        {"obs_month": 13},
        {"obs_month": 4, "obs_day": 31},
        {"obs_hour": 24},
        {"obs_minute": 60},
    ]
    invalid_overrides += [
        {"obs_year": year, "obs_month": 2, "obs_day": 29} for year in (1900, 2018)
    ]
    invalid_overrides += [
        {"ghi": None, "dni": -1},
        {"dhi": -0.5},
        {"obs_day": None, "obs_hour": 24},
    ]
    rows += [reading("2018-08-01 12:00", **fields) for fields in invalid_overrides]

    # Add corrections (late-arriving, same-timestamp, unchanged and invalid), then duplicates, including 600 of one row.
    for row in rng.sample(rows, 120):
        correction = rng.choice([{"ghi": 555}, {"temperature": None}, {}, {"ghi": -1}])
        received_at = row["received_at"] + timedelta(days=rng.choice([0, 0, 1, 400]))
        rows.append(
            row
            | correction
            | {"reading_id": row["reading_id"] + 10**9, "received_at": received_at}
        )
    rows += rng.sample(rows, 80) + [rows[20]] * 600
    rng.shuffle(rows)
    return rows


def _build_exports():
    noon = "2018-03-25 12:00"
    valid_lines = [
        csv_line(
            to_datetime("2018-03-24 22:00") + timedelta(minutes=30 * step),
            ghi=step * 20,
        )
        for step in range(30)
    ]
    malformed_values = [
        "n/a",
        "7°",
        "72F",
        "1d",
        "0x10",
        "1.2.3",
        "--",
        "1e",
        ".",
        " ",
        "Infinity",
        "nan",
        "+Inf",
        "\t5",
        "٣",
    ]
    numeric_edge_cases = [
        "NaN",
        "Inf",
        "-Inf",
        " 12.5 ",
        "1e2",
        "+.5",
        "5.",
        "-0",
        '"7"',
        '""',
        '"1,5"',
    ]
    corrupted_lines = [
        *(
            csv_line(noon, temperature=value)
            for value in malformed_values + numeric_edge_cases
        ),
        *(
            csv_line("2018-07-01 12:00", ghi=value)
            for value in malformed_values + numeric_edge_cases
        ),
        *(
            csv_line(noon, minute=value)
            for value in ("+5", "05", " 5", "5.0", "1e1", "-", "2147483648", None, 60)
        ),
        *(
            csv_line(noon, filler=value)
            for value in (
                '"a, ""b"""',
                " padded ",
                "back\\slash",
                'in"side',
                "µ" * 9000,
            )
        ),
        csv_line(noon, filler='"' + "word, " * 2000 + '"'),
        csv_line(noon, year=999_999),
        csv_line("0001-01-01 00:00"),
        "#" + csv_line(noon),
        csv_line(noon) + ",surplus,cells",
        csv_line(noon) + "," * 21_000,
        csv_line(noon).rsplit(",", 6)[0],
        "2018,3,25",
        HEADER_LINE,
        ",,,",
        "",
        "   ",
        "\t",
    ]
    swapped_header = (
        HEADER_LINE.replace("DHI", "_").replace("GHI", "DHI").replace("_", "GHI")
    )
    lines_by_file = {
        1: [HEADER_LINE, *valid_lines],
        2: [HEADER_LINE, *valid_lines],
        3: [HEADER_LINE, *valid_lines],
        4: [HEADER_LINE, *reversed(valid_lines)],
        5: ["\ufeff" + HEADER_LINE + "Unnamed: 18", *corrupted_lines],
        6: [swapped_header, *valid_lines],
        7: [
            ",".join(reversed(text.split(",")))
            for text in (HEADER_LINE.upper().replace(" ", "_"), *valid_lines)
        ],
        8: ["\ufeff" + ",".join(f'"{name}"' for name in HEADERS), *valid_lines],
        9: [
            HEADER_LINE.replace("Clearsky GHI", "ghi").replace("Pressure", " Pressure")
            + ",Note",
            *valid_lines,
        ],
        10: ["  ", *valid_lines],
        11: [HEADER_LINE],
        12: valid_lines,
        13: ["," * 25 + text for text in (HEADER_LINE, *valid_lines)],
        90: [HEADER_LINE, *valid_lines],
    }
    lines = [
        line
        for file_id, texts in lines_by_file.items()
        for line in make_bronze_lines(file_id, texts)
    ]
    lines += make_bronze_lines(14, valid_lines, first_line=2)
    random.Random(7).shuffle(lines)

    # File 1 duplicates file 2, file 3 is from another station, 20 and 21 are empty, and 90 is not in bronze_files.
    files = [
        make_bronze_file(1, 1, "2019-06-01"),
        make_bronze_file(2, 1, "2018-04-01"),
        make_bronze_file(3, 2, "2019-06-01"),
    ]
    files += [
        make_bronze_file(file_id, 1, "2018-05-01")
        for file_id in (*range(4, 15), 20, 21)
    ]
    return lines, files


def _build_run_log():
    runs = [
        (1, "baseline", 1000, 3.0, 1.0),
        (1, "optimized", 1000, 1.25, 0.25),
        (2, "bronze", 1000, 1.0, 1.0),
        (2, "silver", 1000, 0.0, 0.0),
        (2, "silver", None, 0.0, 0.0),
        (2, "silver", 5, 0.00001, 0.00002),
        (3, "optimized", 0, 0.0, 0.0),
        (4, "baseline", 9 * 10**18, 8.0, 1.0),
        (4, "baseline", 9 * 10**18, 5.0, 1.0),
        (4, "baseline", None, None, 1.0),
        (4, "optimized", -1, 1.00005, 2.0),
        (4, "Optimized ", 10, 2.0, None),
        (5, "bronze", 0, 0.0, 0.0),
        (5, "silver", 10, 1.0, 1.0),
        (6, "bronze", 100, NAN, 1.0),
        (6, "silver", 100, 1.0, INFINITY),
    ]
    columns = (
        "comparison_id",
        "variant_name",
        "rows_processed",
        "load_time_s",
        "processing_time_s",
    )
    return [
        dict(
            zip(columns, run),
            run_id=run_id,
            is_baseline=run[1] in ("baseline", "bronze"),
            started_at=to_datetime("2018-01-01"),
        )
        for run_id, run in enumerate(runs)
    ]
