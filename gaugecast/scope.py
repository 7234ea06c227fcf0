"""Date range and site filters that define the scope of a run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gaugecast.columns import BASIN, DATE

# Basin ids, or None for every site.
Sites = Sequence[str] | None


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )

    def covers(self, column: str = DATE) -> Column:
        """Return a predicate that is true when the date in `column` is within the period."""
        return col(column).between(lit(self.start), lit(self.end))


# Default date ranges: a long one for the full study and a shorter one for a standard training run.
STUDY_PERIOD = Period(date(2015, 1, 1), date(2023, 12, 31))
TRAINING_PERIOD = Period(date(2018, 1, 1), date(2023, 12, 31))
DEFAULT_TEST_FRACTION = 0.2


def distinct_sites(sites: Sequence[str]) -> list[str]:
    """Validate, deduplicate and sort site ids. Ids must be strings to preserve leading zeros."""
    if isinstance(sites, str) or not all(isinstance(site, str) for site in sites):
        raise ValueError("Sites must be given as a list of text ids")
    if not sites:
        raise ValueError("The site list is empty; pass None to take every site")
    return sorted(set(sites))


def filter_sites(df: DataFrame, sites: Sites) -> DataFrame:
    """Filter `df` to the given sites with a predicate that can be pushed down to the scan."""
    if sites is None:
        return df
    return df.filter(col(BASIN).isin(distinct_sites(sites)))
