"""Recent history for each basin, persisted between runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, collect_list, inline, struct

from gaugecast.columns import BASIN, DATE, as_column
from gaugecast.operators.features import (
    NEXT_DAY_SPEC,
    FeatureSpec,
    extend_history,
    get_latest_rows,
)
from gaugecast.operators.wetness import with_wetness
from gaugecast.sinks.upserts import KeyedTable, by_bucket


class HistoryStore:
    """State store with about a month of rows per basin, used for the next run's lags and wetness.

    This keeps the cost of deriving features for new days independent of the total history length.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: FeatureSpec = NEXT_DAY_SPEC
    ) -> None:
        self._table = KeyedTable(spark, path, (BASIN,), {BASIN: by_bucket})
        self._spec = spec

    def is_empty(self) -> bool:
        """Return True if no history has been saved yet."""
        return self._table.version is None

    def last_dates(self) -> DataFrame:
        """Return the latest stored date for each basin as `last_date`."""
        return self._table.read().select(
            BASIN, array_max(f"days.{DATE}").alias("last_date")
        )

    def overtaken(self, panel: DataFrame) -> DataFrame:
        """Return the panel rows dated on or before their basin's latest stored date."""
        if self.is_empty():
            return panel.limit(0)
        joined = panel.join(self.last_dates(), BASIN)
        return joined.filter(col(DATE) <= col("last_date")).select(
            *map(as_column, panel.columns)
        )

    def without_repeats(self, panel: DataFrame, seen_table: KeyedTable) -> DataFrame:
        """Drop out-of-order rows already in `seen_table`, matching on all of its columns."""
        if self.is_empty():
            return panel
        existing = seen_table.read(near=self.overtaken(panel))
        join_key = struct(*map(as_column, existing.columns))
        return panel.join(
            existing.select(join_key.alias("_known")),
            join_key == col("_known"),
            "left_anti",
        )

    def extended_by(self, new_days: DataFrame) -> DataFrame:
        """Add wetness to cleaned panel rows and prepend the stored history of their basins."""
        if self.is_empty():
            return with_wetness(new_days, self._spec.decay)
        basin_history = self._table.read().join(
            new_days.select(BASIN).distinct(), BASIN, "left_semi"
        )
        return extend_history(
            basin_history.select(BASIN, inline("days")), new_days, self._spec
        )

    def save(self, history: DataFrame, version: int | None = None) -> None:
        """Overwrite the stored history of each basin in `history` with its latest rows."""
        day_struct = struct(
            *(as_column(name) for name in history.columns if name != BASIN)
        )
        recent = get_latest_rows(history, self._spec.lookback + self._spec.horizon)
        self._table.upsert(
            recent.groupBy(BASIN).agg(collect_list(day_struct).alias("days")), version
        )
