"""Tests for chronological train/test splits and basin holdout folds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gaugecast.operators import splits
from gaugecast.operators.features import build_feature_table
from gaugecast.plans.splits import (
    basin_holdout_folds,
    chronological_split,
    normalize_by_basin,
)
from tests.helpers import NAN, day, collect_tuples
from tests.synthetic import append_tables, make_dataframe, make_basin_rows

BASINS = ["9", "10", "é", "Z", "007"]
SORTED_KEYS = [(day(n), basin_id) for n in (1, 2, 30) for basin_id in sorted(BASINS)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(SORTED_KEYS[::-1], "date date, basin_id string")


@pytest.mark.parametrize(
    ("count", "fraction", "size"), [(10, 0.2, 8), (90, 0.3, 62), (10, 0.9, 1)]
)
def test_train_size_rounds_down_in_double_precision(count, fraction, size):
    assert splits.train_size(count, fraction) == size


@pytest.mark.parametrize("fraction", [0, 1, -0.1, NAN])
def test_rejects_fraction_outside_open_unit_interval(rows, fraction):
    with pytest.raises(ValueError, match="strictly between"):
        splits.split_by_time(rows, fraction)


@pytest.mark.parametrize("split", [splits.split_by_time, splits.number_by_time])
@pytest.mark.parametrize("count", [0, 1])
def test_split_raises_on_empty_test_set(rows, split, count):
    with pytest.raises(ValueError, match="no test row"):
        split(rows.limit(count))


@pytest.mark.parametrize("top_k_limit", [0, splits.MAX_TOP_K])
def test_cutoff_orders_by_date_then_basin_id_as_string(rows, monkeypatch, top_k_limit):
    monkeypatch.setattr(splits, "MAX_TOP_K", top_k_limit)
    date_index = splits.DateIndex(rows)
    for position in (1, 5, 6, 8, 15):
        cutoff = date_index.cut(position)
        assert (
            collect_tuples(rows.filter(cutoff.includes_row())) == SORTED_KEYS[:position]
        )


def test_row_numbering_and_cutoff_produce_same_split(rows, as_if_large):
    expected = [
        (*key, n, "train" if n <= 12 else "test")
        for n, key in enumerate(SORTED_KEYS, 1)
    ]
    numbered_df = splits.number_by_time(rows).with_side()
    assert (
        collect_tuples(numbered_df.select("date", "basin_id", "row_position", "side"))
        == expected
    )
    assert collect_tuples(splits.split_by_time(rows).test) == SORTED_KEYS[12:]


def test_split_sizes_and_boundary_for_four_basins_over_nine_years(spark):
    panel_rows = [
        row
        for basin_id in "abcd"
        for row in make_basin_rows(basin_id, 3287, date(2015, 1, 1))
    ]
    split = splits.split_by_time(
        build_feature_table(make_dataframe(spark, "basin_days", panel_rows))
    )
    assert (split.train_rows, split.test_rows) == (10_419, 2_605)
    assert collect_tuples(
        split.test.groupBy("basin_id").agg(F.count("*"), F.min("date"))
    ) == [
        *[(basin_id, 651, date(2022, 3, 20)) for basin_id in "abc"],
        ("d", 652, date(2022, 3, 19)),
    ]


@pytest.mark.parametrize(
    ("fold_count", "expected"),
    [(2, [0, 1, 0, 1, 0]), (9, [0, 1, 2, 3, 4]), (None, [0, 1, 2, 3, 4])],
)
def test_assigns_basins_to_folds_round_robin(rows, fold_count, expected):
    folds = splits.split_by_basin(rows, fold_count)
    assignments = collect_tuples(folds.rows.select("basin_id", "fold").distinct())
    assert assignments == list(zip(sorted(BASINS), expected))
    assert folds.count == max(expected) + 1
    assert folds.train(1).join(folds.test(1), "basin_id").isEmpty()
    assert folds.train(1).count() + folds.test(1).count() == len(SORTED_KEYS)


def test_holdout_requires_at_least_two_basins_and_two_folds(rows):
    with pytest.raises(ValueError, match="two basins"):
        splits.split_by_basin(rows.filter("basin_id = 'Z'"))
    with pytest.raises(ValueError, match="two folds"):
        splits.split_by_basin(rows, 1)


@pytest.fixture
def folder(tmp_path):
    append_tables(
        tmp_path, basin_days=make_basin_rows("01", 41) + make_basin_rows("02", 41)
    )
    return tmp_path


def test_writes_train_and_test_rows_with_all_columns(spark, folder):
    chronological_split(spark, folder, test_fraction=0.25, output_dir=folder)
    output_df = spark.read.parquet(str(folder / "split"))
    assert collect_tuples(output_df.groupBy("side").count()) == [
        ("test", 5),
        ("train", 15),
    ]
    assert len(output_df.drop("row_position", "side").columns) == 33


def test_writes_fold_rows_with_all_columns(spark, folder):
    basin_holdout_folds(spark, folder, output_dir=folder)
    output_df = spark.read.parquet(str(folder / "fold_rows"))
    assert collect_tuples(output_df.groupBy("basin_id", "fold").count()) == [
        ("01", 0, 10),
        ("02", 1, 10),
    ]
    assert len(output_df.drop("fold").columns) == 33


def test_saved_flow_statistics_use_only_training_rows(spark, folder):
    normalize_by_basin(spark, folder, output_dir=folder)
    saved_stats = collect_tuples(spark.read.parquet(str(folder / "flow_statistics")))
    assert saved_stats[0][:2] == (
        "01",
        pytest.approx(sum(r[2] for r in make_basin_rows("01", 41)[30:38]) / 8),
    )
