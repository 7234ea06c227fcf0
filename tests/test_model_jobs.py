"""End-to-end tests of the model jobs' results and saved artifacts."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from gaugecast.models.boosting import BoostingSettings, Forecaster
from gaugecast.operators.features import featurize, select_inference_rows
from gaugecast.plans import forecasts
from tests.helpers import NAN, assert_same_rows, collect_by_key
from tests.synthetic import to_raw_feeds, append_tables, make_dataframe, make_basin_rows

TWO_TREE_SETTINGS = BoostingSettings(
    trees=2, learning_rate=0.4, max_depth=4, min_leaf_rows=5
)
PANEL_ROWS = (
    make_basin_rows("01", 231)
    + make_basin_rows("02", 231)
    + make_basin_rows("003", 231)
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    edge_case_rows = (
        PANEL_ROWS[:9]
        + make_basin_rows("short", 20)
        + [("003", date(2023, 1, 1), NAN, 0.0, 0.0)]
    )
    input_dir = tmp_path_factory.mktemp("rivers")
    return append_tables(
        input_dir,
        **to_raw_feeds(PANEL_ROWS),
        basin_days=PANEL_ROWS + edge_case_rows,
        catchments=[]
    )


def test_recursive_forecast_feeds_back_predictions_with_zero_precip(
    spark, data_dir, tmp_path
):
    forecast_df = forecasts.recursive_week_forecast(
        spark, data_dir, days=3, settings=TWO_TREE_SETTINGS, output_dir=tmp_path
    )
    predictions = collect_by_key(forecast_df, "basin_id", "lead_days")
    assert set(predictions) == {
        (basin, lead) for basin in ("01", "02") for lead in (1, 2, 3)
    }

    latest_rows = {row[0]: row for row in PANEL_ROWS}
    for (basin, lead), row in predictions.items():
        assert (
            row.issue_date
            == latest_rows[basin][1]
            == row.forecast_date - timedelta(days=lead)
        )
    simulated_rows = [
        (b, row.forecast_date, row.pred, 0.0, latest_rows[b][4])
        for (b, _), row in predictions.items()
    ]
    features_df = select_inference_rows(
        featurize(make_dataframe(spark, "basin_days", PANEL_ROWS + simulated_rows))
    )
    recomputed = collect_by_key(
        Forecaster.load(tmp_path / "model").predict(features_df), "basin_id", "date"
    )
    for (basin, _), row in predictions.items():
        expected = recomputed[basin, row.forecast_date - timedelta(days=1)]
        assert row[-3:] == pytest.approx(
            (expected.antecedent_precip_index, expected.streamflow_cfs, expected.pred)
        )

    next_day_df = forecasts.next_day_forecast(
        spark, data_dir, model_dir=tmp_path / "model"
    )
    first_lead_df = forecast_df.filter("lead_days = 1").withColumnRenamed(
        "input_flow_cfs", "streamflow_cfs"
    )
    assert_same_rows(next_day_df, first_lead_df.select(*next_day_df.columns), 0)
