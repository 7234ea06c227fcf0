"""Tests for the command-line interface."""

import inspect
import os
import re
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from gaugecast import cli
from gaugecast.operators.features import FeatureSpec
from gaugecast.scope import Period
from tests.helpers import read_json_records
from tests.synthetic import to_raw_feeds, append_tables, make_basin_rows


def options(line):
    return cli.parse_command([*line.split(), "--data-dir", "tables"]).options


def test_parses_flags_into_typed_options():
    parsed = options(
        "full_evaluation --start 2020-01-01 --sites 007 01 --fold-count each --trees 9"
    )
    assert parsed["period"] == Period(date(2020, 1, 1), date(2023, 12, 31))
    assert (parsed["sites"], parsed["fold_count"]) == (("007", "01"), None)
    assert parsed["settings"].trees == 9
    assert options("make_features --lags 1 60 --horizon 7")["spec"] == FeatureSpec(
        (1, 60), 7
    )


@pytest.mark.parametrize(
    "line",
    [
        "no_such_job",
        "load_landed_panel",
        "ingest_discharge --end soon",
        "ingest_discharge --end 1999-12-31",
        "train_and_save_model --test-fraction 1",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        options(line)


def test_training_command_writes_and_prints_metrics(spark, tmp_path, capsys):
    append_tables(
        tmp_path,
        **to_raw_feeds(make_basin_rows("01", 100) + make_basin_rows("02", 100))
    )
    line = "train_and_save_model --end 2022-03-12 --sites 01 --test-fraction 0.25 --trees 1"
    cli.main(
        [
            *line.split(),
            "--data-dir",
            str(tmp_path),
            "--output-dir",
            str(tmp_path / "out"),
        ]
    )
    (record,) = read_json_records(tmp_path / "out" / "metrics")
    assert (record["train_rows"], record["test_rows"]) == (30, 10)
    assert record["test_end"] in capsys.readouterr().out


def test_query_output_is_written_under_query_name(spark, awkward_dir, tmp_path):
    cli.main(
        ["feature_counts", "--data-dir", awkward_dir, "--output-dir", str(tmp_path)]
    )
    assert (
        spark.read.parquet(str(tmp_path / "feature_counts")).first().feature_count == 30
    )
