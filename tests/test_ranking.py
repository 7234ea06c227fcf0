"""Tests for ranks and quantiles of groups that span multiple partitions."""

import random

import numpy as np
import pytest

from gaugecast.operators.ranking import (
    exact_quantile,
    with_row_number,
    with_cumulative_weight,
)
from tests.helpers import collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {
        "hot": [float(rng.randint(-300, 300)) for _ in range(2000)],
        "copies": [7.0] * 500,
        "pair": [1.0, 2.0],
        "single": [-4.0],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (name, index, value)
        for name, group in groups.items()
        for index, value in enumerate(group)
    ]
    return spark.createDataFrame(rows, "name string, at int, value double")


def test_row_numbers_are_consecutive_within_each_group(values, groups):
    numbered_df = with_row_number(values, ["value", "at"], "position", ["name"])
    expected = [
        (name, position, index)
        for name, group in sorted(groups.items())
        for position, index in enumerate(
            np.argsort(group, kind="stable").tolist(), start=1
        )
    ]
    assert collect_tuples(numbered_df.select("name", "position", "at")) == expected


def test_row_numbers_are_global_without_group_keys(values):
    numbered_df = with_row_number(values, ["value", "name", "at"], "position")
    positions = [
        row[-1]
        for row in collect_tuples(numbered_df.select("value", "name", "at", "position"))
    ]
    assert positions == list(range(1, 2504))


def test_skewed_group_is_split_across_partitions(values):
    numbered_df = with_row_number(
        values.filter("name = 'hot'"), ["value", "at"], "position", ["name"]
    )
    assert len(numbered_df.inputFiles()) == 8


def test_rows_below_counts_smaller_values(values, groups):
    ranked_df = with_cumulative_weight(
        values.groupBy("name", "value").count(), "value", "count", ["name"]
    )
    for row in ranked_df.collect():
        group = groups[row["name"]]
        assert (row.rows_below, row.group_rows) == (
            sum(v < row.value for v in group),
            len(group),
        )


@pytest.mark.parametrize("probability", [0, 0.3337, 0.5, 0.995, 1])
def test_quantiles_match_numpy(values, groups, probability):
    quantiles = dict(
        exact_quantile(values, "value", probability, "q", ["name"]).collect()
    )
    assert quantiles == pytest.approx(
        {n: np.quantile(v, probability) for n, v in groups.items()}
    )


def test_empty_input_returns_no_row_numbers_and_null_quantile(values):
    assert with_row_number(values.limit(0), ["at"], "position").count() == 0
    assert collect_tuples(exact_quantile(values.limit(0), "value", 0.5, "q")) == [
        (None,)
    ]


def test_rejects_probability_greater_than_one(values):
    with pytest.raises(ValueError, match="probability"):
        exact_quantile(values, "value", 99.5, "q")
