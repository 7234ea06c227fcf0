"""Tests for the linear baseline, per-basin models and regime clustering."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gaugecast.models import linear
from gaugecast.models.per_basin import predict_per_basin
from gaugecast.models.regimes import CLUSTER_FEATURES, cluster_basins
from gaugecast.operators.features import build_feature_table
from gaugecast.operators.splits import split_by_time
from gaugecast.plans import sql
from gaugecast.plans.baselines import basin_regime_clusters, leave_one_basin_out_linear
from tests.helpers import assert_same_rows, collect_by_key, nse, run_sql, collect_tuples
from tests.synthetic import make_dataframe, make_basin_rows

INPUTS = ["streamflow_cfs", "precip_in", "antecedent_precip_index"]
TARGET = "target_streamflow_cfs"


@pytest.mark.parametrize("buckets", [2, 4096])
def test_linear_holdouts_match_separate_least_squares_fits(
    spark, awkward_dir, monkeypatch, buckets
):
    monkeypatch.setattr(linear, "_BUCKETS", buckets)
    pdf = (
        run_sql(awkward_dir, sql.load_statement("make_features"))
        .to_pandas()
        .assign(one=1.0)
    )
    fits = collect_by_key(leave_one_basin_out_linear(spark, awkward_dir), "basin_id")
    assert set(fits) == set(pdf.basin_id)
    for basin, fit in fits.items():
        holdout = pdf[pdf.basin_id == basin]
        train = pdf[pdf.basin_id != basin]
        weights = np.linalg.lstsq(train[["one", *INPUTS]], train[TARGET])[0]
        predicted = holdout[["one", *INPUTS]] @ weights
        error = predicted - holdout[TARGET]
        expected_metrics = (np.sqrt(np.mean(error**2)), error.abs().mean())
        assert fit[1:7] == pytest.approx((len(holdout), len(train), *weights), rel=1e-9)
        assert (fit.rmse, fit.mae) == pytest.approx(expected_metrics, rel=1e-9)
        if holdout[TARGET].nunique() > 1:
            assert fit.nse == pytest.approx(nse(holdout[TARGET], predicted), rel=1e-9)
        else:
            assert fit.nse is None


def collect_linear_holdout_scores(spark, **rows_by_basin):
    rows = [
        (basin, *map(float, row))
        for basin, basin_rows in rows_by_basin.items()
        for row in basin_rows
    ]
    features_df = spark.createDataFrame(rows, ["basin_id", *INPUTS, TARGET])
    return collect_by_key(linear.score_linear_holdouts(features_df), "basin_id")


def test_extreme_values_in_holdout_basin_do_not_affect_coefficients(spark):
    inputs = np.random.default_rng(0).random((30, 3))
    noiseless_rows = np.c_[inputs, 4 + inputs @ [1, 2, 3]]
    fits = collect_linear_holdout_scores(
        spark, plain=noiseless_rows, vast=noiseless_rows[:, ::-1] * 1e12
    )
    assert fits["vast"][3:7] == pytest.approx((4, 1, 2, 3), rel=1e-9)


def test_fit_is_numerically_stable_for_large_low_variance_flow(spark):
    inputs = np.random.default_rng(0).random((90, 3)) + [1e6, 0, 0]
    rows = np.c_[inputs, inputs @ [0.8, 2, 3]]
    fits = collect_linear_holdout_scores(
        spark, first=rows[:40], second=rows[40:70], third=rows[70:]
    )
    assert [fit[4:7] for fit in fits.values()] == [
        pytest.approx((0.8, 2, 3), abs=1e-8)
    ] * 3


def test_rank_deficient_fit_returns_nulls(spark):
    a, b, c = np.random.default_rng(0).random((3, 30))
    fits = collect_linear_holdout_scores(
        spark, collinear=np.c_[a, b, a + 3 * b, c], flat=np.c_[a, b * 0 + 0.1, b, c]
    )
    assert [fit[1:] for fit in fits.values()] == [(30, 30, *[None] * 7)] * 2
    assert collect_linear_holdout_scores(spark, alone=np.c_[a, b, c, c])["alone"][
        1:
    ] == (30, 0, *[None] * 7)


def test_per_basin_model_uses_only_its_own_training_rows(spark):
    panel = make_dataframe(
        spark, "basin_days", make_basin_rows("01", 150) + make_basin_rows("02", 150)
    )
    split = split_by_time(build_feature_table(panel))
    is_train_row = split.cut.includes_row() & (col("basin_id") == "01")
    corrupted_df = split.rows.withColumn(
        TARGET, when(is_train_row, col(TARGET)).otherwise(0.0)
    )
    before, after = (
        predict_per_basin(variant, 50).where("basin_id = '01'").select("date", "pred")
        for variant in (split, replace(split, rows=corrupted_df))
    )
    assert before.count() == 24
    assert_same_rows(before, after, 0)


def test_clusters_converge_and_are_numbered_by_lowest_basin_id(spark, sample_tables):
    data_dir = sample_tables / "sf0.1"
    assignments = basin_regime_clusters(spark, data_dir).orderBy("basin_id").toPandas()
    signatures = run_sql(data_dir, sql.load_statement("basin_signatures")).to_pandas()
    signatures = signatures.query("flow_days >= 365 and mean_cfs > 0").sort_values(
        "basin_id"
    )
    unscaled = np.c_[
        np.log1p(signatures.mean_cfs), signatures.flashiness, signatures.dry_share
    ]
    points = assignments[list(CLUSTER_FEATURES)].to_numpy()
    np.testing.assert_allclose(
        points, (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0), atol=1e-9
    )

    centroids = (
        assignments.groupby("cluster_id")[list(CLUSTER_FEATURES)].mean().to_numpy()
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert assignments.cluster_id.unique().tolist() == [0, 1, 2, 3]
    assert distances.argmin(axis=1).tolist() == assignments.cluster_id.tolist()
    np.testing.assert_allclose(assignments.distance, distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([], []), ([5.0, 5.0], [0, 0]), ([9.0, 5.0, 9.0, 7.0], [0, 1, 0, 2])],
)
def test_cluster_count_does_not_exceed_distinct_points(spark, sizes, expected):
    rows = [(str(n), 365, mean_cfs, 0.2, 0.0) for n, mean_cfs in enumerate(sizes)]
    rows += [("short", 364, 1.0, 0.2, 0.0), ("tidal", 999, -1.0, 0.2, 0.9)]
    schema = "basin_id string, flow_days long, mean_cfs double, flashiness double, dry_share double"
    clustered = collect_tuples(cluster_basins(spark.createDataFrame(rows, schema)))
    assert [row[2:] for row in clustered] == [
        (0, 0, cluster, 0) for cluster in expected
    ]
