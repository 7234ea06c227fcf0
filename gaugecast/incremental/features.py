"""A persisted feature table that is updated incrementally as new panel rows arrive."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from gaugecast.columns import DATE, DAY_KEY
from gaugecast.incremental.history import HistoryStore
from gaugecast.operators.features import (
    NEXT_DAY_SPEC,
    FeatureSpec,
    derive_features,
    select_labelled_rows,
)
from gaugecast.operators.panel import clean_panel
from gaugecast.session import cached
from gaugecast.sinks.outputs import Outputs
from gaugecast.sinks.upserts import KeyedTable, by_month


class IncrementalFeatureTable:
    """Append-only feature table covering all days ingested so far.

    Each run reads only the new days and their basins' recent history. Stored rows are immutable,
    so a day that arrives out of order for its basin cannot be appended. It is recorded in
    `late_days`, which identifies the basins that need a rebuild to match a full load.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        spec: FeatureSpec = NEXT_DAY_SPEC,
    ) -> None:
        writer = Outputs(spark, output_dir)
        self._spec = spec
        self._features, self._taken, self._late = (
            KeyedTable(spark, writer.path(name), DAY_KEY, {DATE: by_month})
            for name in ("stored_features", "taken_days", "late_days")
        )
        self._history = HistoryStore(spark, writer.path("recent_history"), spec)

    def append(self, records: DataFrame) -> DataFrame:
        """Ingest daily panel records and return the newly added feature rows.

        The result includes earlier rows whose target has just become available. Reruns add no
        rows, and previously ingested days do not count as late. Late days trigger a warning.
        """
        with (
            cached(clean_panel(records)) as panel,
            cached(self._history.extended_by(panel)) as history,
        ):
            out_of_order = self._history.overtaken(panel)
            # Save the history last. If the job fails before then, the next run derives the same
            # rows and upserts them idempotently.
            new_features = self._features.upsert(
                select_labelled_rows(derive_features(history, self._spec))
            )
            late_rows = self._late.upsert(
                self._history.without_repeats(out_of_order, self._taken)
            )
            self._taken.upsert(
                panel.join(out_of_order, list(DAY_KEY), "left_anti").select(*DAY_KEY)
            )
            self._history.save(history)
        if late_count := late_rows.count():
            warnings.warn(
                f"{late_count} days came too late to be appended; see late_days"
            )
        return new_features

    def read(self) -> DataFrame:
        """Return all stored feature rows."""
        return self._features.read()

    def late_days(self) -> DataFrame:
        """Return the panel rows from all runs that arrived too late to be appended."""
        return self._late.read()
