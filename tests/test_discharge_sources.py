"""Tests for column resolution in the gauge feed, exports and landed files."""

import json

import pytest
from pyspark.sql.functions import lit

from gaugecast.operators.days import deduplicate_discharge
from gaugecast.plans.ingest import load_landed_panel
from gaugecast.sources.discharge import parse_readings
from gaugecast.sources.exports import parse_export_readings, resolve_layouts
from tests.helpers import day, collect_by_key, collect_tuples
from tests.synthetic import (
    make_catalog_rows,
    append_tables,
    make_dataframe,
    make_payload_json,
    make_reading,
)


def feed(spark, **fields):
    fields = {"basin_id": "01", "seq": 1, **fields}
    return spark.range(1).select(
        *(lit(value).alias(name) for name, value in fields.items())
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"date": "x", "datetime": "2020-01-01", "00060_Max": "9", "00060_Mean": "5"},
        {
            "date": "x",
            "Date": "2020-01-01",
            "00060_Mean_cd": "9",
            "X_00060": "5",
            "Y_00060": "9",
        },
        {"index": "2020-01-01", "00060_weir.2 MEAN": "5", "00060_Mean": "9"},
        {"received_at": day(9), "measured": day(1), "checked": day(9), "00060": 5.0},
    ],
)
def test_resolves_columns_by_name(spark, fields):
    assert collect_tuples(parse_readings(feed(spark, **fields))) == [
        ("01", 1, day(1), 5.0)
    ]


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({"day": "2020-01-01", "received_at": day(1), "00060": "5"}, "holds a date"),
        ({"date": "2020-01-01", "00060_cd": "A", "00010_Mean": "5"}, "holds discharge"),
    ],
)
def test_missing_column_fails_fast(spark, fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_readings(feed(spark, **fields))


def test_deduplication_keeps_first_reading_even_if_null(spark):
    rows = [
        make_reading(9, "01", day(1), 7),
        make_reading(2, "01", day(1), "Ice"),
        make_reading(1, "01", "?", 3),
    ]
    daily_df = deduplicate_discharge(
        parse_readings(make_dataframe(spark, "gauge_readings", rows))
    )
    assert collect_tuples(daily_df) == [("01", day(1), 2, None, 2)]


LAYOUTS = {
    None: (None, None, 0, "empty"),
    "\r\n\n": (None, None, 0, "empty"),
    "date\t00060\r\n": ("date", "00060", 0, "empty"),
    "\ndate\tDate\t00060_Max\t00060_mean\r\n\r\nx\n": ("Date", "00060_mean", 1, "ok"),
    "DATE\t00060\nsoon\t1": (None, "00060", 1, "no_date_column"),
    "a\tb\tc\t00060\n\t2020-01-01\t2020-01-01\n\tx\t\n ": ("c", "00060", 3, "ok"),
    "a\ta\t00060\nx\t2020-01-01\t1": (None, "00060", 1, "no_date_column"),
    "index\t00060_Mean_cd\n1\tA": ("index", None, 1, "no_value_column"),
}


def test_resolves_layout_per_export(spark):
    files_df = make_dataframe(
        spark, "gauge_files", [(n, "01", text) for n, text in enumerate(LAYOUTS)]
    )
    layouts_by_file = collect_by_key(resolve_layouts(files_df), "file_id")
    assert {text: layouts_by_file[n][2:6] for n, text in enumerate(LAYOUTS)} == LAYOUTS


def test_deduplication_keeps_first_line_of_earliest_export(spark):
    files = [
        (10, "01", "00060\tdate\n3\t2020-01-01\n4\t2020-01-02\n5\t2020-01-03\tsurplus"),
        (
            9,
            "01",
            "Date\t00060\r\nn/a\t0\r\n2020-01-01\t1\r\n2020-01-01\t2\r\n2020-01-02",
        ),
    ]
    daily_df = deduplicate_discharge(
        parse_export_readings(
            resolve_layouts(make_dataframe(spark, "gauge_files", files))
        )
    )
    expected = [(day(1), 1), (day(2), None), (day(3), 5)]
    assert collect_tuples(daily_df.select("date", "streamflow_cfs")) == expected


@pytest.fixture
def landing(tmp_path):
    for name in ("discharge", "weather"):
        (tmp_path / name).mkdir()
    weather_json = make_payload_json({day(1): 25.4, day(2): 0}, {day(1): 3})
    # The second line is a synthetic truncated record.
    lines = [
        json.dumps({"payload_id": 1, "basin_id": "007", "payload": weather_json}),
        '{"payload_i',
    ]
    (tmp_path / "weather" / "a.json").write_text("\n".join(lines))
    append_tables(tmp_path, basins=make_catalog_rows("007"))
    return tmp_path


def test_parses_landed_csv_with_embedded_quotes_commas_and_newlines(spark, landing):
    header = "remark,00060_Mean,basin_id,Date,seq\n"
    (landing / "discharge" / "a.csv").write_text(
        header + '"a, ""b""\nc\\",5,007,2020-01-01,9\n'
    )
    (landing / "discharge" / "b.csv").write_text(
        header + ",6,007,2020-01-01,10\n" + ',"1,230",007,2020-01-02,11\n'
    )
    panel_df = load_landed_panel(spark, landing, landing_dir=landing)
    assert collect_tuples(panel_df) == [
        ("007", day(1), 5, 1, 3),
        ("007", day(2), 5, 0, 3),
    ]


def test_rejects_landed_files_without_discharge_column(spark, landing):
    (landing / "discharge" / "a.csv").write_text(
        "seq,basin_id,date\n1,007,2020-01-01\n"
    )
    with pytest.raises(ValueError, match="holds discharge"):
        load_landed_panel(spark, landing, landing_dir=landing)


def test_rejects_landed_files_with_mismatched_headers(spark, landing):
    (landing / "discharge" / "a.csv").write_text(
        "seq,basin_id,date,00060\n1,007,2020-01-01,5\n"
    )
    (landing / "discharge" / "b.csv").write_text(
        "seq,basin_id,00060,date\n2,007,5,2020-01-02\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_landed_panel(spark, landing, landing_dir=landing)
