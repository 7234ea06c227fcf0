"""Tests that larger inputs increase task count rather than task size, without changing results."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from gaugecast import session
from gaugecast.operators.days import deduplicate_weather
from gaugecast.operators.panel import build_sorted_panel
from gaugecast.plans import inputs, quality, sql, stages
from gaugecast.scope import STUDY_PERIOD
from gaugecast.sources.landing import write_landing_readings, read_landed_readings
from gaugecast.sources.tables import read_table
from gaugecast.sources.weather import weather_and_rejects
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def many_tasks(spark, awkward_dir, monkeypatch):
    """Lower the bytes per task so every sample input counts as large; return the minimum task count."""
    min_tasks = spark.sparkContext.defaultParallelism + 9
    input_sizes = [
        sum(
            file.stat().st_size
            for file in Path(awkward_dir, f"{name}.parquet").iterdir()
        )
        for name in ("gauge_readings", "gauge_files", "weather_payloads")
    ]
    monkeypatch.setattr(session, "STORED_BYTES_PER_TASK", min(input_sizes) // min_tasks)
    return min_tasks


@pytest.fixture
def shuffle_widths(capsys):
    def get_shuffle_partition_counts(df):
        df.explain()
        plan = capsys.readouterr().out
        return [
            int(n)
            for n in re.findall(r"(?:hash|range)partitioning\(.*?, (\d+)\)", plan)
        ]

    return get_shuffle_partition_counts


def test_as_of_lookup_partitions_scale_with_input_size(
    spark, awkward_dir, many_tasks, shuffle_widths
):
    as_of_df = quality.point_in_time_discharge(spark, awkward_dir)
    partition_counts = shuffle_widths(as_of_df)
    assert len(partition_counts) == 2 and min(partition_counts) >= many_tasks
    assert_same_rows(
        as_of_df, run_sql(awkward_dir, sql.load_statement("point_in_time_discharge"))
    )


def test_landing_files_respect_row_limit_and_preserve_all_readings(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "gauge_readings")
    max_rows_per_file = raw_df.count() // (3 * spark.sparkContext.defaultParallelism)
    write_landing_readings(raw_df, tmp_path, rows_per_file=max_rows_per_file)
    landed_df = read_landed_readings(spark, tmp_path)
    file_names = landed_df.withColumn("file", input_file_name()).toPandas().file
    assert file_names.value_counts().max() <= max_rows_per_file
    assert_same_rows(landed_df.select("seq"), raw_df.select("seq"))


def test_sorted_panel_partitions_scale_with_input_size(
    spark, awkward_dir, many_tasks, shuffle_widths
):
    panel_df = build_sorted_panel(
        inputs.load_source_days(spark, awkward_dir, None, STUDY_PERIOD)
    )
    assert min(shuffle_widths(panel_df)) >= many_tasks
    assert_same_rows(
        panel_df, run_sql(awkward_dir, sql.load_statement("load_daily_panel"))
    )


def test_stacked_discharge_partitions_scale_with_input_size(
    spark, awkward_dir, many_tasks, shuffle_widths
):
    stacked_df = stages.stacked_discharge(spark, awkward_dir)
    partition_counts = shuffle_widths(stacked_df)
    assert len(partition_counts) == 4 and min(partition_counts) >= many_tasks
    assert_same_rows(
        stacked_df, run_sql(awkward_dir, sql.load_statement("stacked_discharge"))
    )


def test_source_coverage_partitions_scale_with_input_size(
    spark, awkward_dir, many_tasks, shuffle_widths
):
    coverage_df = quality.source_coverage(spark, awkward_dir)
    _, *daily_partition_counts = shuffle_widths(coverage_df)
    assert (
        len(daily_partition_counts) == 3 and min(daily_partition_counts) >= many_tasks
    )
    assert_same_rows(
        coverage_df, run_sql(awkward_dir, sql.load_statement("source_coverage"))
    )


def test_cached_weather_partitions_scale_with_input_size(
    spark, awkward_dir, many_tasks, shuffle_widths
):
    with weather_and_rejects(inputs.load_payloads(spark, awkward_dir)) as (
        weather_df,
        _,
    ):
        daily_df = deduplicate_weather(weather_df).drop("versions")
        (partition_count,) = shuffle_widths(daily_df)
        assert partition_count >= many_tasks
        assert_same_rows(
            daily_df, run_sql(awkward_dir, sql.load_statement("ingest_weather"))
        )
