"""Tests for streaming jobs with multiple micro-batches, out-of-order data and restarts."""

import os
import time
from datetime import date

import pytest
from pyspark.sql.functions import col

from gaugecast.models.boosting import BoostingSettings, Forecaster
from gaugecast.operators.features import featurize, select_inference_rows
from gaugecast.plans import inputs, sql, streams
from gaugecast.sources.tables import stream_table
from gaugecast.streaming.feeds import stream_discharge
from gaugecast.streaming.runner import STATE_STORE_DEFAULTS, StreamRunner
from tests.helpers import (
    assert_same_rows,
    day,
    partitions_read,
    run_sql,
    stopped_after_upsert,
    collect_tuples,
)
from tests.synthetic import (
    RECEIVED_AT,
    make_dirty_tables,
    make_catalog_rows,
    append_tables,
    payload,
    make_reading,
    make_basin_rows,
)

FEEDS = ("gauge_readings", "weather_payloads", "basin_days", "forecast_pairs")


def write_backdated_files(data_dir, **rows_by_table):
    """Write files with year-old modification times to simulate a copy that preserves timestamps."""
    existing_files = set(data_dir.glob("*.parquet/*"))
    one_year_ago = time.time() - 365 * 24 * 3600
    append_tables(data_dir, **rows_by_table)
    for path in set(data_dir.glob("*.parquet/*")) - existing_files:
        os.utime(path, (one_year_ago, one_year_ago))


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_discharge_days,
        streams.stream_weather_upsert,
        streams.stream_flow_weather_join,
        streams.stream_feed_lateness,
        streams.stream_forecast_scores,
        streams.stream_basin_state,
    ],
)
def test_restart_and_backdated_files_do_not_drop_or_duplicate_rows(
    spark, tmp_path, job
):
    tables = make_dirty_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    append_tables(
        data_dir,
        basins=tables["basins"],
        **{name: tables[name][0::2] for name in FEEDS}
    )
    job(spark, data_dir, output_dir=output_dir)
    append_tables(data_dir, **{name: tables[name][1::4] for name in FEEDS})
    with stopped_after_upsert():
        job(spark, data_dir, output_dir=output_dir)
    write_backdated_files(data_dir, **{name: tables[name][3::4] for name in FEEDS})
    assert_same_rows(
        job(spark, data_dir, output_dir=output_dir),
        run_sql(data_dir, sql.load_statement(job.__name__)),
    )
    assert not spark.streams.active
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in output_dir.glob("*/*/part=*")
    } == {1}


def test_only_late_data_triggers_reads_of_historical_partitions(spark, tmp_path):
    basin1_rows = make_basin_rows("01", 450)
    basin2_rows = make_basin_rows("02", 50)
    batches = [
        (basin1_rows[:5] + basin1_rows[6:400], []),
        (basin1_rows[400:402] + basin2_rows[:40], []),
        # A duplicate day is looked up in its year's partition; a late day needs the basin's full history.
        ([basin1_rows[401], basin2_rows[40]], ["2023"]),
        ([basin1_rows[5], *basin2_rows[41:]], ["2022", "2023"]),
        (basin1_rows[402:], []),
    ]
    for rows, expected_years in batches:
        append_tables(tmp_path, basin_days=rows)
        with partitions_read("basin_state_days") as partitions:
            state_df = streams.stream_basin_state(
                spark, tmp_path, output_dir=tmp_path / "out"
            )
        assert_same_rows(
            state_df, run_sql(tmp_path, sql.load_statement("stream_basin_state"))
        )
        assert sorted(partition[:4] for partition in partitions) == expected_years


def test_flow_weather_join_inserts_updates_and_deletes_row(spark, tmp_path):
    def append_and_run(**rows_by_table):
        append_tables(tmp_path, **rows_by_table)
        joined_df = streams.stream_flow_weather_join(
            spark, tmp_path, output_dir=tmp_path / "out"
        )
        return [row[2:] for row in collect_tuples(joined_df)]

    append_tables(tmp_path, basins=make_catalog_rows("01"), weather_payloads=[])
    assert append_and_run(gauge_readings=[make_reading(5, "01", day(1), 10)]) == []
    assert append_and_run(weather_payloads=[payload(5, "01", {}, {day(1): 3})]) == [
        (10, 0, 3)
    ]
    assert append_and_run(weather_payloads=[payload(6, "01", {day(1): 25.4}, {})]) == [
        (10, 1, None)
    ]
    assert append_and_run(gauge_readings=[make_reading(4, "01", day(1), "Ice")]) == []


def test_invalid_payloads_are_quarantined_once(spark, tmp_path):
    for payload_id in (1, 2):
        append_tables(
            tmp_path, weather_payloads=[(payload_id, "01", "{}", RECEIVED_AT)]
        )
        assert streams.stream_weather_upsert(
            spark, tmp_path, output_dir=tmp_path / "out"
        ).isEmpty()
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "rejected_payloads"))
    assert collect_tuples(quarantine_df) == [
        (n, "01", "missing_parameter", "{}") for n in (1, 2)
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    for seq in (2, 1):
        append_tables(tmp_path, gauge_readings=[make_reading(seq, "01", day(1), seq)])
    readings_df = stream_table(spark, tmp_path, "gauge_readings", files_per_batch=1)
    stream = stream_discharge(
        StreamRunner(spark, interval="100 milliseconds"), readings_df
    )
    try:
        deadline = time.monotonic() + 120
        while stream.table.version != 1 and time.monotonic() < deadline:
            time.sleep(0.2)
        assert stream.queries[0].isActive
        assert collect_tuples(stream.table.read()) == [("01", day(1), 1, 1, 2)]
    finally:
        stream.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_late_data_updates_and_deletes_forecasts_without_retraining(spark, tmp_path):
    first_day = date(2022, 5, 1)
    output_dir = tmp_path / "out"
    options = {
        "first_day": first_day,
        "settings": BoostingSettings(trees=2),
        "output_dir": output_dir,
    }

    def compute_batch_forecasts(model):
        df = select_inference_rows(featurize(inputs.panel(spark, tmp_path)))
        df = model.predict(df.filter(col("date") >= first_day))
        return df.select("basin_id", "date", "streamflow_cfs", "pred")

    basin1_rows = make_basin_rows("01", 200)
    basin2_rows = make_basin_rows("02", 200)
    append_tables(
        tmp_path,
        basin_days=basin1_rows[:100]
        + basin1_rows[119:150]
        + basin1_rows[151:180]
        + basin2_rows[:160],
    )
    initial_df = streams.stream_next_day_forecasts(spark, tmp_path, **options)
    model = Forecaster.load(output_dir / "model")
    assert_same_rows(initial_df, compute_batch_forecasts(model))

    null_flow_row = (*basin1_rows[150][:2], None, 0.0, 0.0)
    write_backdated_files(
        tmp_path,
        basin_days=[
            *basin1_rows[90:119],
            null_flow_row,
            *basin1_rows[180:],
            *basin2_rows[160:],
        ],
    )
    with stopped_after_upsert():
        streams.stream_next_day_forecasts(spark, tmp_path, **options)
    updated_df = streams.stream_next_day_forecasts(spark, tmp_path, **options)
    assert_same_rows(updated_df, compute_batch_forecasts(model))
    assert collect_tuples(updated_df.groupBy("basin_id").count()) == [
        ("01", 80 - 31),
        ("02", 80),
    ]
