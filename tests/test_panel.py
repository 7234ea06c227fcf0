"""Tests for loading the daily panel, both directly and from run requests."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from gaugecast.operators.panel import clean_panel
from gaugecast.plans.ingest import (
    ingest_discharge,
    ingest_gauge_files,
    load_daily_panel,
)
from gaugecast.plans.requests import load_requested_panels, weather_request_manifest
from gaugecast.scope import Period
from tests.helpers import NAN, collect_column, day, collect_tuples
from tests.synthetic import (
    RECEIVED_AT,
    to_raw_feeds,
    make_catalog_rows,
    append_tables,
    payload,
    make_reading,
    make_basin_rows,
)


def read_output_rows(spark, output_dir, table_name):
    return collect_tuples(spark.read.parquet(str(output_dir / table_name)))


def test_interpolates_temperature_over_days_present_in_both_sources(spark, tmp_path):
    append_tables(
        tmp_path,
        basins=make_catalog_rows("01"),
        gauge_readings=[make_reading(n, "01", day(n), n) for n in range(1, 6)],
        weather_payloads=[
            payload(1, "01", {day(2): -999}, {day(1): 0, day(5): 8, day(6): 99})
        ],
    )
    assert collect_tuples(load_daily_panel(spark, tmp_path)) == [
        ("01", day(1), 1, 0, 0),
        ("01", day(2), 2, 0, 4),
        ("01", day(5), 5, 0, 8),
    ]


def test_interpolates_discharge_using_days_without_weather(spark, tmp_path):
    append_tables(
        tmp_path,
        basins=make_catalog_rows("01"),
        gauge_readings=[
            make_reading(1, "01", day(1), 10),
            make_reading(2, "01", day(5), 50),
        ],
        weather_payloads=[payload(1, "01", {day(0): 0, day(2): 0, day(6): 0}, {})],
    )
    assert collect_tuples(load_daily_panel(spark, tmp_path)) == [
        ("01", day(2), 20, 0, None)
    ]


def test_reports_invalid_sites_and_rejected_payloads(spark, tmp_path):
    append_tables(
        tmp_path,
        basins=make_catalog_rows("good", "silent", "unasked"),
        gauge_readings=[
            make_reading(n, b, day(1), 5) for n, b in enumerate(["good", "stray"])
        ],
        weather_payloads=[
            payload(1, "good", {day(1): 0}, {}),
            (2, "good", "{", RECEIVED_AT),
        ],
    )
    sites = ["good", "good", "silent", "stray", "nowhere"]
    assert (
        load_daily_panel(spark, tmp_path, sites=sites, output_dir=tmp_path).count() == 1
    )
    assert read_output_rows(spark, tmp_path, "site_problems") == [
        ("nowhere", False, False),
        ("silent", True, False),
        ("stray", False, True),
    ]
    assert read_output_rows(spark, tmp_path, "rejected_payloads") == [
        (2, "good", "unreadable", "{")
    ]


@pytest.mark.parametrize("sites", [[], "01", [1]])
def test_rejects_invalid_site_list(spark, awkward_dir, sites):
    with pytest.raises(ValueError, match="(?i)site"):
        load_daily_panel(spark, awkward_dir, sites=sites)


def test_rejects_period_with_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period(day(2), day(1))


def test_panel_output_is_sorted_and_overwritten_on_rerun(spark, tmp_path, as_if_large):
    rows = [row for n in range(12) for row in make_basin_rows(f"{n:03d}", 20)]
    data_dir = append_tables(tmp_path / "data", **to_raw_feeds(rows))
    output_dir = tmp_path / "new" / "out"
    load_daily_panel(spark, data_dir, output_dir=output_dir)
    files = sorted((output_dir / "panel").glob("*.parquet"))
    written_keys = [
        (r["basin_id"], r["date"]) for f in files for r in pq.read_table(f).to_pylist()
    ]
    assert len(files) > 1
    assert written_keys == [row[:2] for row in rows]

    (output_dir / "panel" / "part-left-by-a-crash.parquet").write_text("half a file")
    (output_dir / "notes.txt").write_text("not an output")
    week = Period(date(2022, 1, 1), date(2022, 1, 7))
    assert (
        load_daily_panel(
            spark, data_dir, sites=["003"], period=week, output_dir=output_dir
        ).count()
        == 7
    )
    assert (output_dir / "notes.txt").exists()


def test_gap_filling_ignores_days_outside_period(spark, tmp_path):
    values = [10, "Ice", 30]
    append_tables(
        tmp_path,
        gauge_readings=[make_reading(n, "01", day(n), v) for n, v in enumerate(values)],
    )
    discharge_df = ingest_discharge(spark, tmp_path, period=Period(day(1), day(9)))
    assert collect_column(discharge_df, "streamflow_cfs") == [30, 30]


def test_skips_and_reports_unusable_gauge_files(spark, tmp_path):
    append_tables(
        tmp_path, gauge_files=[(1, "007", "date\t00060\n2020-01-01\t5"), (2, "007", "")]
    )
    discharge_df = ingest_gauge_files(spark, tmp_path, output_dir=tmp_path)
    assert collect_tuples(discharge_df) == [("007", day(1), 5, False)]
    assert read_output_rows(spark, tmp_path, "unusable_files") == [
        (2, "007", None, None, 0, "empty")
    ]


@pytest.fixture
def requested(tmp_path):
    append_tables(
        tmp_path,
        basins=[*make_catalog_rows("01"), ("02", None, NAN, 1.0)],
        gauge_readings=[
            make_reading(n, "01", day(n), v) for n, v in enumerate([10, "Ice", 30], 1)
        ],
        weather_payloads=[payload(1, "01", {day(n): 0 for n in range(9)}, {})],
        run_requests=[
            (1, ["01", None, "01"], None, None, None),
            (2, ["01"], "2020-01-02", None, 0.5),
            (3, ["02", "1"], None, "2017-01-01", NAN),
        ],
    )
    return tmp_path


def test_fills_gaps_within_each_request_period(spark, requested):
    panels = load_requested_panels(spark, requested, output_dir=requested)
    flows = collect_tuples(panels.select("request_id", "streamflow_cfs"))
    assert flows == [(1, 10), (1, 20), (1, 30), (2, 30), (2, 30)]
    reasons = ["bad_period", "bad_test_fraction", "unknown_sites"]
    assert read_output_rows(spark, requested, "rejected_requests") == [(3, reasons)]


def test_manifest_builds_query_strings_and_reports_unlocated_sites(spark, requested):
    manifest = weather_request_manifest(spark, requested, output_dir=requested)
    assert collect_column(manifest, "query_string", ["request_id"])[1] == (
        "parameters=PRECTOTCORR%2CT2M&community=AG&longitude=-75.5&latitude=40.0"
        "&start=20200102&end=20231231&format=JSON"
    )
    unlocated = read_output_rows(spark, requested, "unlocated_sites")
    assert unlocated == [(3, "02", "no_coordinates"), (3, "1", "unknown")]


def test_clean_panel_parses_string_dates(spark):
    schema = "basin_id string, date string, streamflow_cfs int, precip_in float, air_temp_c double"
    rows = [("01", "2020-01-01", 5, NAN, 1.0)] * 2 + [(None, "2020-01-01", 5, 0.0, 1.0)]
    assert collect_tuples(clean_panel(spark.createDataFrame(rows, schema))) == [
        ("01", day(1), 5, None, 1)
    ]
    with pytest.raises(Exception, match="unreadable date soon"):
        clean_panel(
            spark.createDataFrame([("01", "soon", 5, 0.0, 1.0)], schema)
        ).collect()
