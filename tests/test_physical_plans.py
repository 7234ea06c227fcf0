"""Tests for physical plan properties that affect scalability: shuffles, pruning and pushdown."""

import re

import pytest
from pyspark.sql.functions import udf

from gaugecast.cli import get_available_plans
from gaugecast.operators.panel import build_sorted_panel
from gaugecast.operators.splits import split_by_time
from gaugecast.plans import ingest, inputs
from gaugecast.scope import STUDY_PERIOD
from gaugecast.sinks.scratch import materialize
from gaugecast.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_if_large")

# Number of hash and range shuffles per plan, with broadcast joins disabled.
EXPECTED_SHUFFLES = {
    "discharge_first_per_day": 1,
    "discharge_gaps": 2,
    "point_in_time_discharge": 2,
    "repair_panel_weather": 2,
    "make_features": 2,
    "antecedent_index_series": 2,
    "feature_attrition": 2,
    "features_across_gaps": 2,
    "feature_profile": 3,
    "lag_correlations": 2,
    "persistence_by_horizon": 2,
    "basin_signatures": 3,
    "resolve_file_layouts": 0,
    "kge_components": 1,
    "scores_by_period": 1,
    "rolling_skill": 2,
    "skill_over_persistence": 2,
    "approx_flow_quantiles": 1,
}


@pytest.fixture
def explain(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_plan_text


def extract_shuffle_keys(plan):
    return re.findall(r"Arguments: (?:hash|range)partitioning\((.*), \d+\)", plan)


@pytest.mark.parametrize(("name", "count"), EXPECTED_SHUFFLES.items())
def test_plan_has_expected_shuffle_count_and_no_unscalable_operators(
    spark, awkward_dir, explain, name, count
):
    plan = explain(get_available_plans()[name](spark, awkward_dir))
    assert len(extract_shuffle_keys(plan)) == count
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


def test_raw_rows_are_aggregated_by_day_before_shuffling_by_basin(
    spark, awkward_dir, explain
):
    plan = explain(
        inputs.build_features_from_feeds(spark, awkward_dir, None, STUDY_PERIOD)
    )
    assert extract_shuffle_keys(plan) == ["basin_id, date", "basin_id", "basin_id"]
    assert "partial_min_by" in plan


def test_both_scans_push_down_site_filter_and_prune_unused_columns(
    spark, sample_tables, explain
):
    data_dir = sample_tables / "sf0.001"
    basin_ids_df = (
        inputs.load_source_days(spark, data_dir, None, STUDY_PERIOD)
        .select("basin_id")
        .distinct()
    )
    sites = sorted(site for (site,) in basin_ids_df.take(2))
    plan = explain(inputs.load_source_days(spark, data_dir, sites, STUDY_PERIOD))
    assert (
        len(
            re.findall(rf"PushedFilters: .*In\(basin_id, \[{','.join(sites)}\]\)", plan)
        )
        >= 2
    )
    assert not re.search("ReadSchema: .*(_cd|_max|received_at)", plan)


def test_filters_do_not_duplicate_parsing_expressions(spark, awkward_dir, explain):
    plan = explain(inputs.load_source_days(spark, awkward_dir, None, STUDY_PERIOD))
    assert not re.search("Condition : .*(from_json|RLIKE)", plan)


def test_unselected_features_are_pruned(spark, awkward_dir, explain):
    plan = explain(
        inputs.build_features_from_panel(spark, awkward_dir).select("basin_id", "date")
    )
    assert not re.search(r"lag\(|sum\(|POWER", plan)


def test_time_split_uses_predicate_pushdown_without_shuffle(
    spark, awkward_dir, explain
):
    plan = explain(split_by_time(inputs.panel(spark, awkward_dir)).test)
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date", plan)


def test_all_features_share_one_sort(spark, awkward_dir, explain):
    plan = explain(inputs.build_features_from_panel(spark, awkward_dir))
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.M)) == 1


def test_catalog_filter_adds_no_shuffle_to_sorted_panel(spark, awkward_dir, explain):
    source_days_df = materialize(
        inputs.load_source_days(spark, awkward_dir, None, STUDY_PERIOD)
    )
    plan = explain(
        build_sorted_panel(
            source_days_df, catalog=read_table(spark, awkward_dir, "basins")
        )
    )
    assert len(extract_shuffle_keys(plan)) == 1 and "Join" not in plan


@pytest.mark.parametrize(
    ("name", "module", "table"),
    [
        ("load_daily_panel", ingest, "gauge_readings"),
        ("chronological_split", inputs, "basin_days"),
    ],
)
def test_largest_table_is_scanned_once(
    spark, awkward_dir, monkeypatch, name, module, table
):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()

    def read_table_spy(spark, data_dir, name):
        df = read_table(spark, data_dir, name)
        return df.where(count_rows_udf()) if name == table else df

    monkeypatch.setattr(module, "read_table", read_table_spy)
    get_available_plans()[name](spark, awkward_dir).collect()
    assert rows_read.value == read_table(spark, awkward_dir, table).count()
