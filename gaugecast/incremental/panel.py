"""A persisted daily panel, updated incrementally from new, late-arriving and refetched data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    last_day,
    lit,
    struct,
    trunc,
    when,
)

from gaugecast.columns import BASIN, DATE, DAY_KEY, FLOW, MEASURES, PANEL_COLUMNS, TEMP
from gaugecast.operators.days import merge_sources
from gaugecast.operators.joins import split_by_bloom_filter
from gaugecast.operators.panel import build_panel
from gaugecast.scope import STUDY_PERIOD, Period
from gaugecast.session import ensure_min_partitions
from gaugecast.sinks.outputs import Outputs
from gaugecast.sinks.scratch import scratch_tables
from gaugecast.sinks.upserts import REMOVED, VERSION, KeyedTable, by_bucket, by_month
from gaugecast.sources.catalog import filter_catalogued, with_catalog_flag
from gaugecast.sources.discharge import parse_readings
from gaugecast.sources.weather import parse_payloads, explode_weather_days

CHANGE_TYPE = "change_type"

# Changes within this tolerance are still written but are not reported as updates.
CHANGE_TOLERANCE = 1e-6

_MONTH = "month"


class IncrementalPanel:
    """Daily panel for one period, equivalent to a full load of all batches applied so far.

    Each day's deduplicated source reading and weather are stored alongside the panel. A late
    reading can change nearby imputed values, so the date range affected by a batch is rebuilt from
    these source rows. A small index of each basin's months bounds that range, so only the relevant
    months are read. Earlier batches are never reparsed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        period: Period = STUDY_PERIOD,
    ) -> None:
        writer = Outputs(spark, output_dir)
        self._period = period
        self._sources = KeyedTable(
            spark, writer.path("source_days"), DAY_KEY, {DATE: by_month}
        )
        self._panel = KeyedTable(
            spark, writer.path("stored_panel"), DAY_KEY, {DATE: by_month}
        )
        self._index = KeyedTable(
            spark, writer.path("months"), (BASIN, _MONTH), {BASIN: by_bucket}
        )

    def apply(
        self, raw_readings: DataFrame, payloads: DataFrame, basins: DataFrame
    ) -> None:
        """Upsert a batch and sync the panel with basins added to or removed from the catalog.

        This is idempotent, so a batch can be safely retried after a failure at any point.
        """
        in_period = self._period.covers()
        incoming = merge_sources(
            parse_readings(raw_readings).filter(in_period),
            explode_weather_days(
                parse_payloads(ensure_min_partitions(payloads))
            ).filter(in_period),
        )
        with scratch_tables(basins.sparkSession) as store:
            if self._sources.version is not None:
                incoming = self._winners(store(incoming))
            month_index = store(self._months(self._sources.upsert(incoming), basins))
            months_to_read = _get_months_to_read(month_index)
            if self._panel.version is None:
                sources = filter_catalogued(
                    self._sources.read(near=months_to_read), basins
                )
                change_type = lit("inserted").alias(CHANGE_TYPE)
                self._panel.upsert(
                    build_panel(sources).select(*PANEL_COLUMNS, change_type)
                )
            else:
                months_to_read = store(months_to_read)
                sources = filter_catalogued(
                    _read_months(self._sources, months_to_read), basins
                )
                date_ranges = store(_get_affected_ranges(month_index, sources))
                existing = _filter_to_ranges(
                    _read_months(self._panel, months_to_read), date_ranges
                )
                self._panel.upsert(
                    _compute_upserts(
                        existing, build_panel(_filter_to_ranges(sources, date_ranges))
                    )
                )
            # Update the index last so that a retry after a failure detects the same changes.
            self._index.upsert(
                month_index.filter("oldest IS NOT NULL").drop("oldest", "newest")
            )

    def _winners(self, incoming: DataFrame) -> DataFrame:
        """Merge incoming rows with matching stored rows, where their month partition exists."""
        is_late = self._sources.has_partition()
        late_rows = incoming.filter(is_late)
        candidates, _ = split_by_bloom_filter(
            self._sources.read(near=late_rows), late_rows, DAY_KEY
        )
        existing = candidates.join(late_rows, list(DAY_KEY), "left_semi")
        return merge_sources(existing, late_rows).unionByName(incoming.filter(~is_late))

    def _months(self, incoming: DataFrame, basins: DataFrame) -> DataFrame:
        """Return the updated index with the `oldest` and `newest` changed date in each month.

        A month is `anchored` if it contains an interpolation anchor. If its basin was added to or
        removed from the catalog, the whole month is marked as changed.
        """
        join_keys = [BASIN, _MONTH]
        month = trunc(DATE, "month").alias(_MONTH)
        changed_months = (
            self._sources.read(near=incoming)
            .groupBy(BASIN, month)
            .agg(bool_or(_is_anchor()).alias("anchored"))
            .join(
                incoming.groupBy(BASIN, month).agg(*_min_max_aggs(DATE, DATE)),
                join_keys,
            )
        )
        if self._index.version is None:
            return with_catalog_flag(changed_months, basins)
        existing_index = self._index.read().select(
            *join_keys, struct("anchored", "in_catalog").alias("old")
        )
        catalog_changed = col("in_catalog") != col("old.in_catalog")
        return with_catalog_flag(
            changed_months.join(existing_index, join_keys, "full"), basins
        ).select(
            *join_keys,
            coalesce("anchored", "old.anchored").alias("anchored"),
            when(catalog_changed, col(_MONTH)).otherwise(col("oldest")).alias("oldest"),
            when(catalog_changed, last_day(_MONTH))
            .otherwise(col("newest"))
            .alias("newest"),
            "in_catalog",
        )

    def read(self) -> DataFrame:
        """Return the panel with each row's `change_type` from the most recent `apply`."""
        is_latest_version = col(VERSION) == self._panel.version
        change_type = when(is_latest_version, col(CHANGE_TYPE)).otherwise("unchanged")
        return self._panel.read(with_version=True).select(
            *PANEL_COLUMNS, change_type.alias(CHANGE_TYPE)
        )


def _is_anchor() -> Column:
    """Return whether a day has both discharge and temperature, so no interpolation crosses it."""
    return col(FLOW).isNotNull() & col(TEMP).isNotNull()


def _min_max_aggs(min_col: str, max_col: str) -> list[Column]:
    return [F.min(min_col).alias("oldest"), F.max(max_col).alias("newest")]


def _get_months_to_read(month_index: DataFrame) -> DataFrame:
    """Return a `date` per month in each basin's changed range, widened to the enclosing anchors."""
    basin_window = Window.partitionBy(BASIN)
    month = col(_MONTH)
    changed_month = when(col("oldest").isNotNull(), month)
    anchor_month = when(col("anchored"), month)
    change_bounds = {
        "first": F.min(changed_month).over(basin_window),
        "last": F.max(changed_month).over(basin_window),
    }
    anchor_bounds = {
        "first": F.max(when(month < col("first"), anchor_month)).over(basin_window),
        "last": F.min(when(month > col("last"), anchor_month)).over(basin_window),
    }
    return (
        month_index.withColumns(change_bounds)
        .filter(col("first").isNotNull())
        .withColumns(anchor_bounds)
        .filter(month.between(coalesce("first", month), coalesce("last", month)))
        .select(BASIN, month.alias(DATE))
    )


def _read_months(table: KeyedTable, months_to_read: DataFrame) -> DataFrame:
    """Read the requested months for each basin. May include Bloom filter false positives."""
    df = table.read(near=months_to_read).withColumn(_MONTH, trunc(DATE, "month"))
    candidates, _ = split_by_bloom_filter(
        df, months_to_read.withColumnRenamed(DATE, _MONTH), (BASIN, _MONTH)
    )
    return candidates.drop(_MONTH)


def _get_affected_ranges(month_index: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the anchors around each basin's changes as `first_day`/`last_day` (null if none)."""
    change_bounds = (
        month_index.filter("oldest IS NOT NULL")
        .groupBy(BASIN)
        .agg(*_min_max_aggs("oldest", "newest"))
    )
    day = col(DATE)
    return (
        change_bounds.join(sources.filter(_is_anchor()), BASIN, "left")
        .groupBy(BASIN)
        .agg(
            F.max(when(day < col("oldest"), day)).alias("first_day"),
            F.min(when(day > col("newest"), day)).alias("last_day"),
        )
    )


def _filter_to_ranges(df: DataFrame, date_ranges: DataFrame) -> DataFrame:
    in_range = col(DATE).between(
        coalesce("first_day", DATE), coalesce("last_day", DATE)
    )
    return df.join(date_ranges, BASIN).filter(in_range).select(*df.columns)


def _compute_upserts(existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Diff the existing and rebuilt rows, returning the inserts, updates and deletes to apply."""
    old, new = col("old"), col("new")

    def nest_measures(panel: DataFrame, name: str) -> DataFrame:
        return panel.select(*DAY_KEY, struct(*MEASURES).alias(name))

    def has_changed(measure: str) -> Column:
        before, after = old[measure], new[measure]
        return coalesce(
            F.abs(after - before) > CHANGE_TOLERANCE, ~before.eqNullSafe(after)
        )

    change_type = (
        when(old.isNull(), "inserted")
        .when(greatest(*map(has_changed, MEASURES)), "updated")
        .otherwise("unchanged")
    )
    return (
        nest_measures(existing, "old")
        .join(nest_measures(rebuilt, "new"), list(DAY_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *DAY_KEY,
            "new.*",
            change_type.alias(CHANGE_TYPE),
            new.isNull().alias(REMOVED),
        )
    )
