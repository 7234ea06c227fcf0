"""Tests for the pooled model and its validation, using basins with precipitation-driven flow."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from gaugecast.models import attribution, intervals
from gaugecast.models.boosting import (
    DEFAULT_BOOSTING_SETTINGS,
    BoostingSettings,
    Forecaster,
)
from gaugecast.operators.features import feature_names, build_feature_table
from gaugecast.operators.splits import split_by_basin, split_by_time
from tests.helpers import NAN, nse, collect_tuples
from tests.synthetic import make_dataframe, make_basin_rows

# The synthetic basins are simple enough to fit with a few trees and a high learning rate.
SMALL_MODEL_SETTINGS = BoostingSettings(
    trees=4, learning_rate=0.4, max_depth=4, min_leaf_rows=5
)
BOOST_FROM_TODAY_SETTINGS = replace(SMALL_MODEL_SETTINGS, boost_from="today")


@pytest.fixture(scope="module")
def split(spark):
    rows = [row for basin in ("01", "02", "03") for row in make_basin_rows(basin, 231)]
    return split_by_time(build_feature_table(make_dataframe(spark, "basin_days", rows)))


def assert_skilful(predictions_df):
    pdf = predictions_df.toPandas()
    target = pdf.target_streamflow_cfs
    assert nse(target, pdf.pred) > max(0.9, nse(target, pdf.streamflow_cfs))
    return pdf


def corrupt_targets(df, condition):
    """Replace the target with an extreme outlier in rows matching `condition`."""
    target = when(condition, -1e9).otherwise(col("target_streamflow_cfs"))
    return df.withColumn("target_streamflow_cfs", target)


@pytest.mark.usefixtures("spark")
def test_default_hyperparameters():
    regressor = DEFAULT_BOOSTING_SETTINGS.regressor()
    assert (
        regressor.getMaxIter(),
        regressor.getStepSize(),
        regressor.getMaxDepth(),
    ) == (400, 0.03, 5)
    assert (regressor.getFeatureSubsetStrategy(), regressor.getSeed()) == ("0.9", 42)


def make_slowly_varying_basins(spark, **offsets):
    """Build a feature table in which flow varies far more between basins than from day to day."""
    rows = [
        (*r[:2], r[2] + offset, *r[3:])
        for b, offset in offsets.items()
        for r in make_basin_rows(b, 231)
    ]
    return build_feature_table(make_dataframe(spark, "basin_days", rows))


def test_boost_from_is_configured_not_inferred(spark):
    train_df = make_slowly_varying_basins(spark, small=0, large=1000)
    assert not Forecaster.fit(
        train_df, feature_names(train_df), SMALL_MODEL_SETTINGS
    ).starts_from_today
    assert Forecaster.fit(
        train_df, ["precip_in"], BOOST_FROM_TODAY_SETTINGS
    ).starts_from_today
    with pytest.raises(ValueError, match="start must be"):
        BoostingSettings(boost_from="yesterday")


def test_boost_from_today_extrapolates_beyond_training_targets(spark):
    train_df = make_slowly_varying_basins(spark, small=0, large=1000)
    model = Forecaster.fit(train_df, feature_names(train_df), BOOST_FROM_TODAY_SETTINGS)
    predictions_pdf = model.predict(
        make_slowly_varying_basins(spark, vast=50_000)
    ).toPandas()
    np.testing.assert_allclose(
        predictions_pdf.pred, predictions_pdf.target_streamflow_cfs, rtol=0.002
    )


def test_fit_rejects_empty_input(split):
    with pytest.raises(ValueError, match="no row"):
        Forecaster.fit(split.rows.limit(0), ["precip_in"])


def test_leaf_contributions_are_summed_across_trees_of_different_depths():
    nodes = pd.DataFrame(
        [
            (7.0, -1, NAN, -1, -1, True),
            (10.0, 0, 1.0, 2, 3, True),
            (4.0, -1, NAN, 0, 0, False),
            (13.0, 1, 5.0, 4, 5, False),
            (11.0, -1, NAN, 0, 0, False),
            (20.0, -1, NAN, 0, 0, False),
            (0.0, 1, 2.0, 7, 8, True),
            (-0.5, -1, NAN, 5, 5, False),
            (0.25, -1, NAN, 5, 5, False),
        ],
        columns=["value", "feature", "threshold", "left", "right", "is_root"],
    )
    contributions = attribution.compute_path_contributions(
        nodes, groups=np.array([0, 2])
    )
    effects = attribution.sum_leaf_contributions(
        nodes, contributions, np.array([[1.0, 2], [2, 5], [2, 6]])
    )
    assert effects.tolist() == [[-6, 0, -0.5, 0], [3, 0, -1.75, 0], [3, 0, 7.25, 0]]


def test_prediction_intervals_are_calibrated_per_regime(spark):
    # The error scale is 2 at 10 cfs and 20 at 190 cfs. No calibration row has both rain and low flow.
    regimes = [(10.0, 0.0, 0.1), (10.0, 0.0, 0.1), (190.0, 0.0, 0.2), (190.0, 1.0, 3.0)]
    rows = [
        (f, precip, f, f + n * step) for f, precip, step in regimes for n in range(11)
    ]
    calibration_df = spark.createDataFrame(
        rows, ["streamflow_cfs", "precip_in", "pred", "target_streamflow_cfs"]
    )
    cases = [(flow, precip, flow) for flow in (10.0, 190.0) for precip in (0.0, 1.0)]
    forecasts_df = spark.createDataFrame(cases, calibration_df.columns[:3])
    bounds = [
        row[3:]
        for row in collect_tuples(
            intervals.with_intervals(forecasts_df, calibration_df)
        )
    ]
    np.testing.assert_allclose(
        bounds, [(9.1, 10.9), (7.3, 12.7), (188.2, 191.8), (163, 217)]
    )
