"""Tests for incremental updates to stored panels and feature tables."""

import random
from itertools import count

import pytest

from gaugecast.incremental.features import IncrementalFeatureTable
from gaugecast.incremental.panel import IncrementalPanel
from gaugecast.operators.features import (
    NEXT_DAY_SPEC,
    WEEK_AHEAD_SPEC,
    build_feature_table,
)
from gaugecast.plans import sql
from gaugecast.plans.features import update_stored_features
from gaugecast.plans.ingest import update_stored_panel
from tests.helpers import (
    assert_same_rows,
    day,
    partitions_read,
    run_sql,
    stopped_after_upsert,
    collect_tuples,
)
from tests.synthetic import (
    to_raw_feeds,
    make_dirty_tables,
    make_catalog_rows,
    append_tables,
    make_dataframe,
    payload,
    make_reading,
    make_basin_rows,
)


def test_late_arriving_data_inserts_updates_and_deletes_days(spark, tmp_path):
    def ingest_batch(name, readings, payloads):
        feeds = {"gauge_readings": readings, "weather_payloads": payloads}
        batch_dir = append_tables(
            tmp_path / name, basins=make_catalog_rows("01", "02"), **feeds
        )
        panel = update_stored_panel(spark, batch_dir, output_dir=tmp_path / "store")
        return collect_tuples(
            panel.select("basin_id", "date", "streamflow_cfs", "change_type")
        )

    zero_precip = {day(n): 0 for n in (1, 2, 3, 20, 40)}
    initial = [
        (11, "01", 1, 10),
        (12, "01", 3, 30),
        (13, "01", 20, 5),
        (14, "02", 1, 7),
    ]
    late = [
        (1, "01", 3, 50),
        (2, "01", 20, "Ice"),
        (3, "01", 1, 10.0000001),
        (99, "01", 40, 8),
    ]
    initial, late = (
        [make_reading(seq, b, day(n), v) for seq, b, n, v in rows]
        for rows in (initial, late)
    )
    ingest_batch(
        "early",
        initial,
        [payload(1, "01", zero_precip, {}), payload(2, "02", zero_precip, {})],
    )
    refreshed = ingest_batch("late", late, [])
    assert refreshed == [
        ("01", day(1), 10.0000001, "unchanged"),
        ("01", day(2), pytest.approx(30), "updated"),
        ("01", day(3), 50, "updated"),
        ("01", day(40), 8, "inserted"),
        ("02", day(1), 7, "unchanged"),
    ]
    assert ingest_batch("again", late, []) == [
        (*row[:3], "unchanged") for row in refreshed
    ]


def test_panel_reflects_catalog_additions_and_removals(spark, tmp_path):
    feeds = to_raw_feeds(
        make_basin_rows("leaves", 3)
        + make_basin_rows("stays", 3)
        + make_basin_rows("joins", 3)
    )
    first_dir = append_tables(
        tmp_path / "first", **{**feeds, "basins": make_catalog_rows("leaves", "stays")}
    )
    empty_feeds = {"gauge_readings": [], "weather_payloads": []}
    second_dir = append_tables(
        tmp_path / "second", basins=make_catalog_rows("stays", "joins"), **empty_feeds
    )
    for batch_dir in (first_dir, second_dir):
        panel = update_stored_panel(spark, batch_dir, output_dir=tmp_path / "store")
    counts = collect_tuples(panel.groupBy("basin_id", "change_type").count())
    assert counts == [("joins", "inserted", 3), ("stays", "unchanged", 3)]


def test_incremental_panel_matches_full_load_after_interruptions(
    spark, awkward_dir, tmp_path
):
    tables = make_dirty_tables()
    store_dir = tmp_path / "store"
    for batch_id in range(2):
        feeds = {
            name: tables[name][batch_id::2]
            for name in ("gauge_readings", "weather_payloads")
        }
        batch_dir = append_tables(
            tmp_path / str(batch_id), basins=tables["basins"], **feeds
        )
        with stopped_after_upsert():
            update_stored_panel(spark, batch_dir, output_dir=store_dir)
        panel = update_stored_panel(spark, batch_dir, output_dir=store_dir)
    expected = run_sql(awkward_dir, sql.load_statement("load_daily_panel"))
    assert_same_rows(panel.drop("change_type"), expected)


def test_late_day_recomputes_filled_values_up_to_nearest_observations(spark, tmp_path):
    rng, seq_counter = random.Random(4), count(1)
    basins = [f"{i:03d}" for i in range(150)]

    def make_batch(sample_days, seq_sign):
        readings, payloads = [], []
        for basin in basins:
            for n in sample_days():
                flow, temp = (rng.choice([None, rng.randint(1, 99)]) for _ in range(2))
                readings.append(
                    make_reading(seq_sign * next(seq_counter), basin, day(n), flow)
                )
                payloads.append(payload(next(seq_counter), basin, {}, {day(n): temp}))
        return {"gauge_readings": readings, "weather_payloads": payloads}

    initial_batch = make_batch(lambda: rng.sample(range(40), 28), seq_sign=1)
    late_batch = make_batch(lambda: [rng.randint(-3, 43)], seq_sign=-1)
    full_load_dir = append_tables(
        tmp_path / "everything", basins=make_catalog_rows(*basins)
    )
    for batch_id, feeds in enumerate([initial_batch, late_batch]):
        append_tables(full_load_dir, **feeds)
        batch_dir = append_tables(
            tmp_path / str(batch_id), basins=make_catalog_rows(*basins), **feeds
        )
        panel = update_stored_panel(spark, batch_dir, output_dir=tmp_path / "store")
    expected = run_sql(full_load_dir, sql.load_statement("load_daily_panel"))
    assert_same_rows(panel.drop("change_type"), expected)
    assert panel.filter("change_type = 'updated'").count() > len(basins)


@pytest.mark.parametrize(
    "spec", [NEXT_DAY_SPEC, WEEK_AHEAD_SPEC], ids=["next day", "week ahead"]
)
def test_incremental_features_match_full_build_after_interruptions(
    spark, tmp_path, spec
):
    long_rows = make_basin_rows("long", 300)
    new_rows = make_basin_rows("young", 100)
    inactive_rows = make_basin_rows("resting", 90)
    long_rows[195] = (*long_rows[195][:3], None, None)
    batches = [
        long_rows[:200] + new_rows[:10] + inactive_rows,
        long_rows[190:201] * 2,
        long_rows[201:] + new_rows[10:],
    ]
    store_dir, added_count = tmp_path / "store", 0
    for batch_id, rows in enumerate(batches):
        batch_dir = append_tables(tmp_path / str(batch_id), basin_days=rows)
        if batch_id != 1:
            with stopped_after_upsert():
                update_stored_features(
                    spark, batch_dir, output_dir=store_dir, spec=spec
                )
        added_count += update_stored_features(
            spark, batch_dir, output_dir=store_dir, spec=spec
        ).count()

    assert update_stored_features(
        spark, batch_dir, output_dir=store_dir, spec=spec
    ).isEmpty()
    expected = build_feature_table(
        make_dataframe(spark, "basin_days", long_rows + new_rows + inactive_rows), spec
    ).toArrow()
    assert_same_rows(IncrementalFeatureTable(spark, store_dir, spec).read(), expected)
    assert added_count == expected.num_rows


def test_single_day_refresh_reads_only_surrounding_month_partitions(spark, tmp_path):
    def apply_batch(rows):
        feeds = to_raw_feeds(rows)
        table_names = ("gauge_readings", "weather_payloads", "basins")
        panel.apply(*(make_dataframe(spark, name, feeds[name]) for name in table_names))

    panel = IncrementalPanel(spark, tmp_path)
    year_rows = make_basin_rows("01", 365)
    apply_batch(year_rows[:165] + year_rows[166:])
    with partitions_read("source_days") as source_partitions, partitions_read(
        "stored_panel"
    ) as panel_partitions:
        apply_batch([year_rows[165]])
    assert source_partitions == panel_partitions == {"202205", "202206", "202207"}
    assert {path.name for path in tmp_path.glob("s*/*1-changes/part=*")} == {
        "part=202206"
    }
    assert_same_rows(
        panel.read().drop("change_type"), make_dataframe(spark, "basin_days", year_rows)
    )


def test_reports_late_days_but_not_duplicates(spark, tmp_path):
    feature_table = IncrementalFeatureTable(spark, tmp_path)
    days = make_basin_rows("01", 100)
    initial_rows = feature_table.append(
        make_dataframe(spark, "basin_days", days[:50] + days[55:90])
    ).toArrow()
    with pytest.warns(UserWarning, match="5 days came too late"):
        added_df = feature_table.append(make_dataframe(spark, "basin_days", days[40:]))
    assert collect_tuples(feature_table.late_days()) == days[50:55]
    assert added_df.count() == 10
    assert_same_rows(feature_table.read().exceptAll(added_df), initial_rows, 0)
