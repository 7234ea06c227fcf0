"""Tests for histogram-based tree training: parity with MLlib and determinism across clusters."""

import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaugecast.models import boosting, growing
from gaugecast.models.binning import (
    BLOCK_ROWS,
    Block,
    compute_bin_edges,
    build_binned_blocks,
)
from gaugecast.models.boosting import (
    MAX_PARTITION_ROWS,
    DEFAULT_BOOSTING_SETTINGS,
    BoostingSettings,
    Forecaster,
)
from gaugecast.sinks.folders import mounted_path
from gaugecast.sinks.scratch import ensure_checkpoint_folder
from tests.helpers import NAN, day

FEATURES = ["a", "b", "c"]
SETTINGS = BoostingSettings(
    trees=10, learning_rate=0.1, max_depth=3, feature_fraction=1.0
)


def make_training_examples(spark, num_rows):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.integers(0, 20, (num_rows, 3)).astype(float), columns=FEATURES
    )
    pdf["y"] = pdf.a * pdf.b + 30 * np.sin(pdf.c) + rng.normal(size=num_rows)
    df = spark.createDataFrame(pdf.assign(basin_id=pdf.index.astype(str)))
    return df.withColumn("date", lit(day(1)))


def test_predictions_and_importances_match_mllib(spark):
    df = make_training_examples(spark, 2000)
    model = Forecaster.fit(df, FEATURES, replace(SETTINGS, rows_per_share=500), "y")
    regressor = SETTINGS.regressor().setParams(
        featuresCol="x", labelCol="y", predictionCol="mllib"
    )
    assembled_df = (
        VectorAssembler(inputCols=FEATURES, outputCol="x").transform(df).coalesce(1)
    )
    mllib_model = regressor.fit(assembled_df)
    predictions_pdf = model.predict(
        mllib_model.transform(assembled_df).drop("x")
    ).toPandas()
    np.testing.assert_allclose(predictions_pdf.pred, predictions_pdf.mllib, atol=1e-6)
    importances = list(model.gain_shares().values())
    np.testing.assert_allclose(
        importances, mllib_model.featureImportances.toArray(), atol=1e-9
    )


def test_partitions_blocks_and_caching_do_not_affect_trees(spark, monkeypatch):
    df = make_training_examples(spark, 2 * BLOCK_ROWS)
    settings = replace(SETTINGS, trees=4, max_depth=2)
    baseline_model = Forecaster.fit(
        df, FEATURES, replace(settings, rows_per_share=10**6), "y"
    )
    for name in ("_TREES_PER_CACHE", "_TREES_PER_CHECKPOINT", "_MAX_FAN_IN"):
        monkeypatch.setattr(growing, name, 2)
    partitioned_model = Forecaster.fit(df.repartition(7), FEATURES, settings, "y")
    pd.testing.assert_frame_equal(
        partitioned_model.nodes(spark), baseline_model.nodes(spark), check_exact=True
    )


def test_block_serializes_only_residuals_with_mounted_storage(spark, tmp_path):
    df = make_training_examples(spark, 12_000).select(*FEATURES, "y")
    edges = [np.arange(19) + 0.5] * 3
    (block,) = build_binned_blocks(
        df, edges, 1, mounted_path(spark, tmp_path.as_uri())
    ).collect()
    assert len(pickle.dumps(block)) < block.residuals.nbytes + 1000
    restored = np.vstack([block.bins(), block.residuals]).T
    assert sorted(map(tuple, restored)) == sorted(map(tuple, df.collect()))


def test_small_block_keeps_bins_in_memory(spark, tmp_path):
    df = make_training_examples(spark, 2000).select(*FEATURES, "y")
    edges = [np.arange(19) + 0.5] * 3
    (block,) = build_binned_blocks(df, edges, 1, str(tmp_path)).collect()
    assert block.bins().shape == (3, 2000) and not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("size", "sent"), [(2000, 2000), (76_500, 2**17), (153_000, 153_000)]
)
def test_result_is_padded_to_avoid_odd_number_of_full_segments(size, sent):
    block = Block(np.zeros((1, 1), np.uint8), np.zeros(1), ends_share=True)
    ((_, padding),) = growing._aggregate_partition(
        lambda blocks: [np.zeros(size, np.uint8)], [block]
    )
    assert size + len(padding) == sent


def test_bin_files_are_cleaned_up_and_do_not_affect_trees(spark, monkeypatch):
    df = make_training_examples(spark, 12_000)
    settings = replace(SETTINGS, max_depth=2)
    file_backed_model = Forecaster.fit(df, FEATURES, settings, "y")
    assert not list(
        Path(mounted_path(spark, ensure_checkpoint_folder(spark))).rglob("*.npy")
    )
    monkeypatch.setattr(boosting, "mounted_path", lambda spark, folder: None)
    cached_model = Forecaster.fit(df, FEATURES, settings, "y")
    pd.testing.assert_frame_equal(
        file_backed_model.nodes(spark), cached_model.nodes(spark), check_exact=True
    )


def test_incremental_root_histogram_matches_full_scan(spark, monkeypatch):
    original_next_root = growing._ResidualCache.next_root
    matches = []

    def checked_next_root(cache):
        root = original_next_root(cache)
        matches.append(np.array_equal(root, cache.histograms([()])[0]))
        return root

    monkeypatch.setattr(growing._ResidualCache, "next_root", checked_next_root)
    settings = replace(SETTINGS, max_depth=2, rows_per_share=500)
    Forecaster.fit(make_training_examples(spark, 2000), FEATURES, settings, "y")
    assert matches == [True] * settings.trees


def patch_before_each_pass(monkeypatch, callback):
    original_count = growing._ResidualCache._count

    def count_with_callback(cache, *args):
        callback(cache)
        return original_count(cache, *args)

    monkeypatch.setattr(growing._ResidualCache, "_count", count_with_callback)


def test_speculative_splits_reduce_passes_without_changing_trees(spark, monkeypatch):
    df = make_training_examples(spark, 2000)
    passes = []
    patch_before_each_pass(monkeypatch, passes.append)
    speculative_model = Forecaster.fit(df, FEATURES, SETTINGS, "y")
    assert len(passes) <= SETTINGS.trees * (SETTINGS.max_depth - 0.5)
    assert spark.sparkContext.getLocalProperty(growing._HISTOGRAM_REQUEST_KEY) is None
    monkeypatch.setattr(growing._ResidualCache, "foresee_split", lambda *args: None)
    baseline_model = Forecaster.fit(df, FEATURES, SETTINGS, "y")
    pd.testing.assert_frame_equal(
        speculative_model.nodes(spark), baseline_model.nodes(spark), check_exact=True
    )


def test_evicted_blocks_recover_from_retained_residual_checkpoints(spark, monkeypatch):
    df = make_training_examples(spark, 12_000)
    settings = replace(SETTINGS, max_depth=2)
    checkpoint_counts = []
    baseline_model = Forecaster.fit(df, FEATURES, settings, "y")

    def evict_blocks(cache):
        checkpoint_counts.append(len(list(Path(cache._folder).glob("*/*.npy"))))
        if cache._tree_count == settings.trees - 1:
            for blocks in cache._cached:
                blocks.unpersist(blocking=True)

    monkeypatch.setattr(growing, "_TREES_PER_CACHE", 1)
    monkeypatch.setattr(growing, "_TREES_PER_CHECKPOINT", 5)
    patch_before_each_pass(monkeypatch, evict_blocks)
    model = Forecaster.fit(df, FEATURES, settings, "y")
    assert max(checkpoint_counts[:-1]) == 2
    pd.testing.assert_frame_equal(
        model.nodes(spark), baseline_model.nodes(spark), check_exact=True
    )


@pytest.mark.parametrize("depth", [0, 1, 3])
def test_residuals_are_correct_when_trees_stop_splitting_early(spark, depth):
    df = make_training_examples(spark, 200).withColumn(
        "y", when(col("a") > 9, 8.0).otherwise(0.0)
    )
    model = Forecaster.fit(
        df, FEATURES, replace(SETTINGS, trees=20, max_depth=depth), "y"
    )
    pdf = model.predict(df).toPandas()
    np.testing.assert_allclose(pdf.pred, pdf.y if depth else pdf.y.mean(), atol=1e-9)


def test_partition_count_is_capped_at_cores_until_row_limit_is_exceeded():
    sizes = (100, 3_000_000, 30_000_000, 12 * MAX_PARTITION_ROWS + 1)
    assert [
        DEFAULT_BOOSTING_SETTINGS.share_count(num_rows, cores=12) for num_rows in sizes
    ] == [1, 12, 12, 24]


def test_frequent_value_occupies_one_bin(spark):
    precip = when(col("a") > 14, F.abs("y")).otherwise(0.0)
    (edges,) = compute_bin_edges(
        make_training_examples(spark, 2000).withColumn("rain", precip),
        ["rain"],
        2000,
        32,
    )
    assert len(edges) >= 30


@pytest.mark.parametrize(("name", "value"), [("a", None), ("b", NAN), ("y", None)])
def test_rejects_missing_values(spark, name, value):
    df = make_training_examples(spark, 50).withColumn(
        name, when(col("c") > 9, 1.0).otherwise(value)
    )
    with pytest.raises(ValueError, match="all features and a finite label"):
        Forecaster.fit(df, FEATURES, SETTINGS, "y")


def test_subsampling_excludes_each_feature_once_per_cycle():
    subsets = growing.sample_feature_subsets(30, 0.9, seed=42)
    for _ in range(3):
        sampled = np.array([next(subsets) for _ in range(10)])
        assert sampled.shape == (10, 27) and set(np.bincount(sampled.ravel())) == {9}
