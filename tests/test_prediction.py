"""Tests that batched tree inference matches MLlib's row-by-row predictions."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import col, lit, sin, when

from gaugecast.models.boosting import BOOST_FROM_OPTIONS, BoostingSettings, Forecaster
from tests.helpers import NAN, collect_column, day, session_settings

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(500, numPartitions=3).select(
        col("id").cast("string").alias("basin_id"),
        lit(day(1)).alias("date"),
        (col("id") % 17).alias("a"),
        (col("id") % 3 == 0).alias("b"),
        (col("id") % 17 * (col("id") % 3) + sin("id")).alias("y"),
    )


@pytest.fixture(scope="module", params=BOOST_FROM_OPTIONS)
def model(rows, request):
    settings = BoostingSettings(
        trees=3, learning_rate=0.3, max_depth=2, boost_from=request.param
    )
    return Forecaster.fit(rows, ["a", "b"], settings, "y", "a")


def test_batch_predictions_match_mllib(spark, rows, model, tmp_path, monkeypatch):
    model.save(tmp_path / "model")
    boundary_df = rows.withColumn("a", col("a") / 2)
    mllib_df = PipelineModel.load(str(tmp_path / "model")).transform(boundary_df)
    expected = collect_column(mllib_df, "_output", ["basin_id"])
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = collect_column(model.predict(boundary_df), "pred", ["basin_id"])
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


@pytest.mark.parametrize("value", [None, NAN])
def test_predict_raises_on_missing_value(rows, model, value):
    with pytest.raises(PythonException, match="missing value"):
        model.predict(
            rows.withColumn("a", when(col("a") > 0, 1.0).otherwise(value))
        ).collect()


def test_errors_by_tree_count_match_mllib_with_uneven_batches(
    spark, rows, model, monkeypatch
):
    baseline_stage, assembler, gbt_model, _ = model._pipeline.stages
    labeled_df = assembler.transform(baseline_stage.transform(rows)).selectExpr(
        "*", "y - _start AS _label"
    )
    expected = dict(
        enumerate(gbt_model.evaluateEachIteration(labeled_df, "squared"), start=1)
    )
    monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", None)
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert model.errors_by_tree_count(rows, "y") == pytest.approx(
            expected, rel=1e-12
        )
