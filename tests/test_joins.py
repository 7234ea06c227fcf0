"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from gaugecast.operators import joins
from tests.helpers import session_settings, collect_tuples

# Lower the AQE thresholds so that a partition of a few hundred kilobytes counts as skewed.
SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize(
    ("limit", "strategy"), [(3, "BroadcastHashJoin"), (2, "skew=true")]
)
def test_hot_key_uses_broadcast_or_skew_join(
    spark, as_if_large, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn("key", least("id", lit(3)))
    summaries_df = spark.range(1, 4).select(
        col("id").alias("key"), (-col("id")).alias("mark")
    )
    with session_settings(spark, SMALL_SKEW_LIMITS):
        joined_df = joins.join_summaries(skewed_df, summaries_df, ["key"])
        totals_df = joined_df.groupBy("key", "mark").agg(count("*"), F.max("id"))
        assert sorted(totals_df.collect()) == [
            (1, -1, 1, 1),
            (2, -2, 1, 2),
            (3, -3, 49_997, 49_999),
        ]
        totals_df.explain()
    assert strategy in capsys.readouterr().out


def test_flags_which_tables_contain_each_key(spark):
    presence_df = joins.flag_key_presence(
        ["id"], low=spark.range(2).union(spark.range(2)), high=spark.range(1, 3)
    )
    assert collect_tuples(presence_df) == [
        (0, True, False),
        (1, True, True),
        (2, False, True),
    ]
