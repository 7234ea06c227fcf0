"""Small synthetic input tables for tests. All basins, readings and malformed strings are made up."""

import json
import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INF, NAN

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_DATE = pa.date32()
_TIMESTAMP = pa.timestamp("us")

SCHEMAS = {
    "basins": {"basin_id": _TEXT, "name": _TEXT, "lat": _DOUBLE, "lon": _DOUBLE},
    "catchments": {
        "basin_id": _TEXT,
        "drainage_area_sqmi": _DOUBLE,
        "slope_pct": _DOUBLE,
        "soil_class": _TEXT,
    },
    "gauge_readings": {
        "seq": _LONG,
        "basin_id": _TEXT,
        "datetime": _TEXT,
        "p00060_mean": _TEXT,
        "received_at": _TIMESTAMP,
    },
    "weather_payloads": {
        "payload_id": _LONG,
        "basin_id": _TEXT,
        "payload": _TEXT,
        "received_at": _TIMESTAMP,
    },
    "gauge_files": {"file_id": _LONG, "basin_id": _TEXT, "content": _TEXT},
    "basin_days": {
        "basin_id": _TEXT,
        "date": _DATE,
        "streamflow_cfs": _DOUBLE,
        "precip_in": _DOUBLE,
        "air_temp_c": _DOUBLE,
    },
    "forecast_models": {"model_id": _LONG, "model_name": _TEXT},
    "forecast_pairs": {
        "pair_id": _LONG,
        "model_id": _LONG,
        "basin_id": _TEXT,
        "date": _DATE,
        "observed_cfs": _DOUBLE,
        "simulated_cfs": _DOUBLE,
    },
    "run_requests": {
        "request_id": _LONG,
        "sites": pa.list_(_TEXT),
        "start_date": _TEXT,
        "end_date": _TEXT,
        "test_fraction": _DOUBLE,
    },
}

RECEIVED_AT = datetime(2024, 1, 1)


def table(name: str, rows) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def make_dataframe(spark, name: str, rows):
    return spark.createDataFrame(table(name, rows))


def append_tables(data_dir, **rows_by_table) -> str:
    """Append one Parquet file to each of the named tables in `data_dir`."""
    for name, rows in rows_by_table.items():
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(table(name, rows), path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_catalog_rows(*basins: str) -> list[tuple]:
    return [(basin, f"River {basin}", 40.0, -75.5) for basin in basins]


def make_reading(seq: int, basin: str, day: date | str | None, value) -> tuple:
    return (
        seq,
        basin,
        *(None if x is None else str(x) for x in (day, value)),
        RECEIVED_AT,
    )


def make_payload_json(precip_mm: dict, temp_c: dict) -> str:
    series = {"PRECTOTCORR": precip_mm, "T2M": temp_c}
    parameters = {
        name: {f"{d:%Y%m%d}": v for d, v in days.items()}
        for name, days in series.items()
    }
    return json.dumps({"properties": {"parameter": parameters}})


def payload(payload_id: int, basin: str, precip_mm: dict, temp_c: dict) -> tuple:
    return (payload_id, basin, make_payload_json(precip_mm, temp_c), RECEIVED_AT)


def make_basin_rows(
    basin: str, num_days: int, start_date: date = date(2022, 1, 1), gain: float = 40.0
) -> list[tuple]:
    """Generate complete panel rows whose flow depends on the previous two days' precipitation."""
    rng = random.Random(basin)
    precip = [
        round(rng.random(), 2) if rng.random() < 0.5 else 0.0
        for _ in range(num_days + 2)
    ]
    return [
        (
            basin,
            start_date + timedelta(days=n),
            round(100 + gain * (precip[n + 1] + precip[n] / 2) + rng.random(), 2),
            precip[n + 2],
            round(rng.uniform(-5, 25), 1),
        )
        for n in range(num_days)
    ]


def to_raw_feeds(panel_rows) -> dict[str, list]:
    """Build the raw feeds and basin catalog that produce these panel rows when ingested."""
    basins = sorted({row[0] for row in panel_rows})
    payloads = []
    for payload_id, basin in enumerate(basins):
        basin_rows = [row for row in panel_rows if row[0] == basin]
        precip = {r[1]: r[3] * 25.4 for r in basin_rows}
        temp = {r[1]: r[4] for r in basin_rows}
        payloads.append(payload(payload_id, basin, precip, temp))
    return {
        "basins": make_catalog_rows(*basins),
        "gauge_readings": [
            make_reading(seq, *row[:3]) for seq, row in enumerate(panel_rows)
        ],
        "weather_payloads": payloads,
    }


def make_dirty_tables(seed: int = 0) -> dict[str, list]:
    """Generate all nine tables with far more data quality issues than any real feed."""
    rng = random.Random(seed)
    basins = ["001", "01", "1", "all", "", " 01", "é7", "Z9"]
    names = [None, "", " padded ", 'with "quotes", a\nbreak', "Süd", "twin", "twin"]
    areas = [None, NAN, 0.0, 99.9, 100.0, 1000.0, INF]
    soils = [None, "", " Clay ", "clay", "SAND", " ", "unknown"]
    coordinates = [
        (40.0, -75.0),
        (None, 1.5),
        (NAN, 2.0),
        (0.0, -0.125),
        *[(38.9498, -77.1276)] * 3,
    ]
    tables = {
        "basins": [
            (b, name, *lat_lon) for b, name, lat_lon in zip(basins, names, coordinates)
        ],
        "catchments": [
            (b, area, None, soil) for b, area, soil in zip(basins, areas, soils)
        ],
        "gauge_readings": _make_dirty_readings(rng, basins),
        "weather_payloads": _make_dirty_payloads(rng, basins),
        "gauge_files": _make_dirty_files(rng, basins),
        "basin_days": _make_dirty_panel(rng, basins),
        "forecast_models": [(1, " β "), (2, None), (9, "unused")],
        "forecast_pairs": _make_dirty_pairs(rng, basins),
        "run_requests": _make_dirty_requests(rng, basins),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_period_boundary_dates(rng) -> list[date]:
    """Generate dates spanning the start and end of the study period, with gaps of varying length."""
    days = []
    for day in (date(2014, 12, 20), date(2023, 10, 1)):
        for _ in range(70):
            day += timedelta(days=1 if rng.random() < 0.9 else rng.randint(2, 10))
            days.append(day)
    return days


def _random_date_string(rng, day: date) -> str | None:
    valid = [f"{day}", f" {day} ", f"{day}T23:00:00-05:00", f"{day} 00:00:00+09:00"]
    invalid = [None, "", "n/a", "2023-02-30", f"{day}Z", f"{day:%Y%m%d}", "0000-01-01"]
    return rng.choice(valid if rng.random() < 0.95 else invalid)


def _random_value_string(rng) -> str | None:
    edge_cases = [
        None,
        "",
        "Ice",
        "NaN",
        "1,230",
        "1e999",
        "7d",
        "-999",
        "0",
        "-0.0",
        " 1.5e2 ",
        "+.5",
    ]
    return (
        str(rng.randint(1, 500) / 4) if rng.random() < 0.8 else rng.choice(edge_cases)
    )


def _make_dirty_readings(rng, basins) -> list[tuple]:
    rows = []
    for basin in basins:
        for day in _make_period_boundary_dates(rng):
            for _ in range(rng.choice([1, 1, 1, 4])):
                delay = timedelta(hours=rng.randint(-30, 90))
                received_at = datetime(day.year, day.month, day.day) + delay
                rows.append(
                    (
                        basin,
                        _random_date_string(rng, day),
                        _random_value_string(rng),
                        received_at,
                    )
                )
    rows += [
        ("iced", "2020-01-01", "Ice", RECEIVED_AT),
        ("iced", "2020-01-09", None, RECEIVED_AT),
    ]
    rows += [
        ("undated", None, "5", RECEIVED_AT),
        ("01", "1970-01-01", "5", RECEIVED_AT),
    ]
    return [
        (seq, *row)
        for seq, row in zip(rng.sample(range(-500, 50_000), len(rows)), rows)
    ]


def _make_dirty_payloads(rng, basins) -> list[tuple]:
    def random_series(days):
        return {
            d: rng.choice([None, -999.0, 0, *[rng.randint(1, 99) / 4] * 7])
            for d in days
        }

    payloads = []
    for basin in basins[1:]:
        for _ in range(2):
            precip, temp = (
                random_series(_make_period_boundary_dates(rng)) for _ in range(2)
            )
            payloads.append(
                (basin, make_payload_json(precip, {} if basin == "1" else temp))
            )
    sample = payloads[0][1]
    malformed = [
        None,
        "",
        "<html>",
        "{}",
        sample[:-1],
        sample + "]",
        make_payload_json({}, {}),
    ]
    malformed += [
        sample.replace('"201501', '"201513'),
        sample.replace("-999.0", '"-999.0"'),
    ]
    payloads += [(rng.choice(basins), text) for text in malformed]
    return [
        (i * 3, basin, text, RECEIVED_AT) for i, (basin, text) in enumerate(payloads)
    ]


def _make_dirty_files(rng, basins) -> list[tuple]:
    layouts = [
        "datetime:day 00060_Mean_cd:flag 00060_Mean:value",
        "date:flag Date:day X_00060_00003:value 00060_Max:flag",
        "note:blank jour:clean other:clean 00060_max:flag 00060_MEAN:value",
        "index:day 00060:value index:flag 00060:flag",
        "jour:day 00060:value",
        "dateTime:day 00010_Mean:value",
    ]
    contents = [None, "", "\n\r\n", "datetime\t00060\r\n"]
    for layout in layouts * 3:
        columns = [column.split(":") for column in layout.split()]
        lines = ["", "\t".join(header for header, _ in columns)]
        for day in _make_period_boundary_dates(rng):
            cells = {
                "day": _random_date_string(rng, day),
                "value": _random_value_string(rng),
                "flag": "A",
            }
            cells.update(clean=str(day), blank="")
            fields = [cells[kind] or "" for _, kind in columns] + ["surplus"]
            lines.append(
                "\t".join(fields[: rng.choice([0, 1, *[len(columns)] * 9, 9])])
            )
        contents.append(rng.choice(["\n", "\r\n"]).join(lines))
    return [
        (file_id, rng.choice(basins[:4]), text) for file_id, text in enumerate(contents)
    ]


def _make_dirty_panel(rng, basins) -> list[tuple]:
    def maybe_corrupt(value):
        return rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.004 else value

    rows = []
    for basin, num_days in zip(basins, [260, 240, 200, 150, 120, 32, 31, 1]):
        for _, day, *measures in make_basin_rows(
            basin, num_days, date(2023, 1, 1), gain=num_days - 400
        ):
            if num_days < 40 or rng.random() < 0.97:
                rows += [(basin, day, *map(maybe_corrupt, measures))] * rng.choice(
                    [1, 1, 3]
                )
    rows += [
        (b, day, 0.1, precip, temp)
        for b, day, _, precip, temp in make_basin_rows("constant", 700)
    ]
    rows += [(b, day, 0.0, 0.0, None) for b, day, *_ in make_basin_rows("dry", 50)]
    rows += [
        (b, day, NAN, precip, temp)
        for b, day, _, precip, temp in make_basin_rows("silent", 50)
    ]
    return rows + make_basin_rows("late", 45, date(2024, 2, 1))


def _make_dirty_pairs(rng, basins) -> list[tuple]:
    def random_flow():
        edge_case = rng.choice([None, NAN, INF, -INF, -3.5, 0.0, 1e6])
        return edge_case if rng.random() < 0.1 else rng.randint(1, 40) / 2

    start_date = date(2021, 11, 15)
    rows = [
        (
            model_id,
            basin,
            start_date + timedelta(days=rng.randint(0, 80)),
            random_flow(),
            random_flow(),
        )
        for model_id in (1, 2, 3)
        for basin in basins
        for _ in range(400 if (model_id, basin) == (1, "01") else 50)
    ]
    degenerate_cases = {
        "single": [(1.0, 3.0)],
        "no finite pair": [(NAN, 1.0), (2.0, None)],
        "constant and exact": [(0.1, 0.1)] * 7,
        "constant": [(0.1, 0.3), (0.1, 0.2), (0.1, 0.1)],
        "flat forecast": [(1.0, 0.7), (2.0, 0.7), (4.0, 0.7)],
        "zero mean": [(0.1, 1.0), (0.7, 2.0), (-0.1, 3.0), (-0.7, 5.0)],
        "perfect": [(1.0, 1.0), (2.0, 2.0)],
        "perfect too": [(1.0, 1.0), (5.0, 5.0), (INF, 2.0)],
    }
    for i, (basin, pairs) in enumerate(degenerate_cases.items()):
        for model_id in (2, 10 + i):
            rows += [
                (model_id, basin, start_date + timedelta(n), *pair)
                for n, pair in enumerate(pairs)
            ]
    rows += [(30, "tidal", start_date, -2.0, 1.0), (30, "tidal", start_date, -1.0, 1.0)]
    return [(pair_id, *row) for pair_id, row in enumerate(rows)]


def _make_dirty_requests(rng, basins) -> list[tuple]:
    start_dates = [
        None,
        "2014-12-25",
        "2015-01-17",
        "2015-02-03",
        "2023-10-20",
        "0001-01-01",
    ]
    end_dates = [None, "2015-02-03", "2015-02-20", "2023-11-11", "9999-12-31"]
    rows = [
        (
            rng.choices([*basins, None], k=2),
            rng.choice(start_dates),
            rng.choice(end_dates),
            None,
        )
        for _ in range(60)
    ]
    rows += [
        (sites, None, None, 0.5) for sites in ([], [None], ["iced"], ["nowhere", "01"])
    ]
    rows += [(["01"], None, None, fraction) for fraction in (0.0, 1.0, NAN, -0.2)]
    rows += [
        (["01"], start, None, None)
        for start in ("", "2020-1-1", " 2020-01-01", "2020-02-30")
    ]
    return [(request_id, *row) for request_id, row in enumerate(rows)]
