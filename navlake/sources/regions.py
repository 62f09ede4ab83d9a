"""Table regions, defined by date and scheme hash bucket, that a write can selectively overwrite."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from navlake.functions.dates import is_in_dates

BUCKETS = 256
# Dates with more changed buckets than this are overwritten in full, to keep cell lists short.
_MOST_CELLS_PER_DATE = 32


def _cell_sql(date_column: str) -> str:
    return f"unix_date(`{date_column}`) * {BUCKETS} + pmod(hash(bigint(scheme_code)), {BUCKETS})"


def cell_of(date_column: str) -> Column:
    """Return each row's *cell*: an integer that encodes its date and its scheme's hash bucket."""
    return expr(_cell_sql(date_column))


def _cell_to_date(cell: int) -> date:
    return date(1970, 1, 1) + timedelta(days=cell // BUCKETS)


@dataclass(frozen=True)
class Region:
    """A subset of a table: all rows on ``whole_dates``, plus the rows in ``cells`` on other dates."""

    whole_dates: frozenset[date] = frozenset()
    cells: frozenset[int] = frozenset()

    @staticmethod
    def of(region_or_dates: Region | Collection[date]) -> Region:
        return (
            region_or_dates
            if isinstance(region_or_dates, Region)
            else Region(frozenset(region_or_dates))
        )

    @staticmethod
    def covering(cells: Collection[int]) -> Region:
        whole_dates = (
            day
            for day, count in Counter(map(_cell_to_date, cells)).items()
            if count > _MOST_CELLS_PER_DATE
        )
        return Region(frozenset(whole_dates)) | Region(cells=frozenset(cells))

    @property
    def dates(self) -> frozenset[date]:
        return self.whole_dates.union(map(_cell_to_date, self.cells))

    def holds(self, date_column: str) -> Column:
        """Return a predicate that matches the rows in this region."""
        date_filter = is_in_dates(date_column, self.whole_dates)
        cells_sql = ", ".join(map(str, sorted(self.cells)))
        return (
            date_filter | expr(f"{_cell_sql(date_column)} IN ({cells_sql})")
            if cells_sql
            else date_filter
        )

    def __or__(self, other: Region) -> Region:
        whole_dates = self.whole_dates | other.whole_dates
        return Region(
            whole_dates,
            frozenset(
                cell
                for cell in self.cells | other.cells
                if _cell_to_date(cell) not in whole_dates
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.whole_dates or self.cells)
