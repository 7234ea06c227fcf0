"""Tests for the five forecast metrics on regular and degenerate series."""

import numpy as np
import pytest

from gaugecast.functions.skill import METRICS
from gaugecast.operators.pooling import compare_pooled_and_basin_nse
from gaugecast.operators.scoring import score, score_trailing_days
from gaugecast.plans.reports import run_summary_report
from gaugecast.plans.scores import score_forecasts, scores_by_basin
from tests.helpers import (
    INF,
    NAN,
    collect_column,
    day,
    read_json_records,
    collect_by_key,
    nse,
    collect_tuples,
)
from tests.synthetic import make_catalog_rows, append_tables, make_dataframe

_ = None

# Each case holds observed values, simulated values, and the expected NSE, KGE, RMSE, MAE and R squared.
CASES = {
    "perfect": ([1, 2, 3], [1, 2, 3], [1, 1, 0, 0, 1]),
    "offset": ([1, 2, 3], [2, 3, 4], [-0.5, 0.5, 1, 1, -0.5]),
    "non-finite": ([1, 2, 3, NAN, 5, _], [2, 3, 4, 1, INF, 1], [-0.5, 0.5, 1, 1, -0.5]),
    "doubled": ([1, 2, 3], [2, 4, 6], [-6, -0.414214, 2.160247, 2, -6]),
    "constant forecast": ([1, 2, 3], [2, 2, 2], [0, _, 0.816497, 0.666667, 0]),
    "constant river": ([2, 2, 2], [1, 2, 3], [_, _, 0.816497, 0.666667, 0]),
    "constant and matched": ([0.1] * 99, [0.1] * 99, [_, _, 0, 0, 1]),
    "zero mean": (
        [0.1, 0.7, -0.1, -0.7] * 9,
        [0.1, 0.7, -0.1, -0.7] * 9,
        [1, _, 0, 0, 1],
    ),
    "one pair": ([1], [3], [_, _, 2, 2, _]),
    "no pair": ([NAN], [3], [_, _, _, _, _]),
}


def make_series_rows(basin_id, observed, simulated):
    return [
        (n, 1, basin_id, day(n), obs, sim)
        for n, (obs, sim) in enumerate(zip(observed, simulated))
    ]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        row
        for name, (obs, sim, _) in CASES.items()
        for row in make_series_rows(name, obs, sim)
    ]
    return collect_by_key(
        score(make_dataframe(spark, "forecast_pairs", rows).repartition(7), "basin_id"),
        "basin_id",
    )


@pytest.mark.parametrize("name", CASES)
def test_metrics(scores, name):
    observed, _, expected = CASES[name]
    assert [scores[name][metric] for metric in METRICS] == pytest.approx(
        expected, abs=1e-6
    )
    assert scores[name].n == len(observed)


def test_nse_is_numerically_stable_for_large_flows_with_low_variance(spark):
    rng = np.random.default_rng(0)
    observed = 1e6 + rng.normal(0, 0.01, 80)
    simulated = observed + rng.normal(0, 0.005, 80)
    rows = make_series_rows("a", observed[:40], simulated[:40]) + make_series_rows(
        "b", observed[40:], simulated[40:]
    )
    pairs_df = make_dataframe(spark, "forecast_pairs", rows)
    trailing_nse = collect_column(
        score_trailing_days(pairs_df), "nse", ["basin_id", "date"]
    )[-1]
    assert trailing_nse == pytest.approx(nse(observed[-30:], simulated[-30:]), abs=1e-9)
    pooled_nse = compare_pooled_and_basin_nse(pairs_df).first().pooled_nse
    assert pooled_nse == pytest.approx(nse(observed, simulated), abs=1e-7)


@pytest.fixture
def log(tmp_path):
    pairs = make_series_rows("007", [1], [3])
    append_tables(
        tmp_path,
        forecast_pairs=pairs,
        basins=make_catalog_rows("other"),
        forecast_models=[],
    )
    return tmp_path


def test_metric_records_keep_null_fields_and_are_overwritten_on_rerun(spark, log):
    for _ in range(2):
        score_forecasts(spark, log, output_dir=log)
    metrics = dict(zip(METRICS, CASES["one pair"][2]))
    assert read_json_records(log / "model_scores") == [
        {"model_id": 1, "n": 1, "n_finite": 1, **metrics}
    ]


def test_summary_report_nests_period_and_metrics(spark, log):
    run_summary_report(spark, log, output_dir=log)
    (record,) = [
        r for r in read_json_records(log / "run_summary") if r["scope"] == "per_basin"
    ]
    assert record["basin_id"] == "007"
    assert record["period"] == {"start": "2019-12-31", "end": "2019-12-31"}
    assert record["metrics"] == dict(zip(METRICS, CASES["one pair"][2]))


def test_reports_scored_basins_missing_from_catalog(spark, log):
    scores_by_basin(spark, log, output_dir=log)
    assert collect_tuples(spark.read.parquet(str(log / "uncatalogued_basins"))) == [
        ("007",)
    ]
