"""Tests comparing sketch-based and bootstrap estimates with exact results."""

from itertools import product

import numpy as np
import pytest

from gaugecast.operators.bootstrap import draw_counts, bootstrap_nse_intervals
from gaugecast.plans import sql
from gaugecast.plans.quality import approx_feed_coverage
from gaugecast.plans.scores import approx_flow_quantiles, bootstrap_skill_intervals
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    NAN,
    assert_same_rows,
    day,
    collect_by_key,
    nse,
    run_sql,
    session_settings,
    collect_tuples,
)
from tests.synthetic import make_dirty_tables, append_tables, make_dataframe

EXACT_COVERAGE_SQL = """
SELECT coalesce(year_label, 'all') AS year_label, count(*) AS readings,
    count(DISTINCT basin_id) AS basin_count, count(DISTINCT (basin_id, date)) AS basin_day_count
FROM (SELECT *, strftime(date, '%Y') AS year_label FROM $readings WHERE date IS NOT NULL)
GROUP BY ROLLUP (year_label)
"""


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, sample_tables):
    return awkward_dir if request.param == "awkward" else sample_tables / "sf0.1"


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    estimates = collect_by_key(approx_feed_coverage(spark, data_dir), "year_label")
    exact_rows = run_sql(
        data_dir, sql.expand_references(EXACT_COVERAGE_SQL)
    ).to_pylist()
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["year_label"]]
        assert estimate.readings == expected["readings"]
        for name in ("basin_count", "basin_day_count"):
            assert abs(estimate[name] - expected[name]) <= max(2, 0.05 * expected[name])


def test_duplicate_readings_do_not_change_coverage_estimates(spark, tmp_path):
    readings = make_dirty_tables()["gauge_readings"]
    estimates = []
    for batch in (readings, [(seq + 10**6, *rest) for seq, *rest in readings[::-2]]):
        append_tables(tmp_path, gauge_readings=batch)
        estimates.append(
            collect_tuples(approx_feed_coverage(spark, tmp_path).drop("readings"))
        )
    assert estimates[0] == estimates[1]


def test_quantile_rank_error_is_within_one_permille(spark, data_dir):
    pairs_pdf = run_sql(data_dir, sql.load_statement("finite_pairs")).to_pandas()
    pairs_pdf["abs_error_cfs"] = (pairs_pdf.s - pairs_pdf.o).abs()
    estimates = collect_by_key(
        approx_flow_quantiles(spark, data_dir), "model_id", "permille"
    )
    assert len(estimates) == 6 * pairs_pdf.model_id.nunique()
    for (model_id, permille), row in estimates.items():
        model_pdf = pairs_pdf[pairs_pdf.model_id == model_id]
        assert row.n_finite == len(model_pdf)
        for name in ("observed_cfs", "simulated_cfs", "abs_error_cfs"):
            assert (model_pdf[name] < row[name]).sum() <= (permille + 1) / 1000 * len(
                model_pdf
            ) + 1
            assert (model_pdf[name] <= row[name]).sum() >= (permille - 1) / 1000 * len(
                model_pdf
            ) - 1


@pytest.mark.parametrize(("total", "chunk"), [(1, 4), (4, 4), (5, 4), (23, 3)])
def test_chunked_draws_form_a_multinomial_sample(total, chunk):
    offsets = range(0, total, chunk)
    counts = np.hstack(
        [draw_counts(offset, chunk, total, 20_000, seed=1) for offset in offsets]
    )
    assert (counts.sum(axis=1) == total).all()
    np.testing.assert_allclose(counts.mean(axis=0), np.ones(total), atol=0.03)
    np.testing.assert_allclose(
        np.cov(counts.T), (np.eye(total) - 1 / total).squeeze(), atol=0.05
    )


@pytest.mark.parametrize("chunk_basins", [2, 4096])
def test_intervals_match_exhaustive_resampling(spark, as_if_large, chunk_basins):
    rng = np.random.default_rng(2)
    basins = [np.array([[3.0, 4.0]] * 3)]
    for size in (2, 5, 9, 14):
        observed = rng.uniform(0, 10 * size, size)
        basins.append(np.c_[observed, observed + rng.normal(0, 8, size)])
    rows = [
        (0, 1, str(b), day(1), o, s) for b, pairs in enumerate(basins) for o, s in pairs
    ]
    rows += [(0, 1, "unusable", day(1), NAN, 1.0), (0, 2, "constant", day(1), 1.0, 2.0)]

    pairs_df = make_dataframe(spark, "forecast_pairs", rows)
    (row,) = bootstrap_nse_intervals(pairs_df, chunk_basins=chunk_basins).collect()
    resamples = (np.vstack(sample) for sample in product(basins, repeat=len(basins)))
    exact_scores = [nse(*pairs.T) for pairs in resamples if np.ptp(pairs[:, 0]) > 0]
    assert (row.basin_count, row.nse) == pytest.approx((5, nse(*np.vstack(basins).T)))
    assert (
        np.percentile(exact_scores, 2) <= row.nse_low <= np.percentile(exact_scores, 8)
    )
    assert (
        np.percentile(exact_scores, 92)
        <= row.nse_high
        <= np.percentile(exact_scores, 98)
    )


def test_intervals_do_not_depend_on_partitioning(spark, awkward_dir):
    baseline = bootstrap_skill_intervals(spark, awkward_dir).toArrow()
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        assert_same_rows(bootstrap_skill_intervals(spark, awkward_dir), baseline, 1e-12)
    for row in baseline.to_pylist():
        if row["basin_count"] == 1:
            assert [row["nse_low"], row["nse_high"]] == pytest.approx([row["nse"]] * 2)
