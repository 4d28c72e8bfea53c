"""The visits table, with partition pruning for lookups by visit date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.schemas import DATE, STRING, VISIT_PARTITION, TableSpec, struct_of
from dinemart.sources.storage import StoragePath
from dinemart.sources.tables import Table

# Index of (visit date, partition path) pairs for visits stored in another date's partition.
MISFILED_VISITS = TableSpec("misfiled_visits", struct_of(visit_date=DATE, part=STRING))

_CURRENT = "current"


class VisitTable(Table):
    """The visits table, with a small index that locates visits stored in the wrong date partition.

    The index is built with one table scan. Loads partition every visit by its date, so it stays valid; any other
    way of adding rows invalidates it, and it is rebuilt on next use.
    """

    def on_dates(self, dates: Sequence[date]) -> DataFrame:
        """Read the visits for ``dates``, including those stored in the wrong partition."""
        if not self.is_laid_out():
            return filter_by_visit_dates(self.read(), dates)
        misfiled = {
            row.part
            for row in filter_by_visit_dates(self._index(), dates)
            .select("part")
            .distinct()
            .collect()
        }
        expected = {
            "/".join(
                map("{}={}".format, VISIT_PARTITION, (day.year, day.month, day.day))
            )
            for day in dates
        }
        return filter_by_visit_dates(self.read_parts(expected | misfiled), dates)

    def append_filed(self, df: DataFrame) -> None:
        """Append visits whose partition columns were derived from their date, without invalidating the index."""
        super().append(df)

    def append(self, df: DataFrame) -> None:
        self.distrust_index()
        super().append(df)

    def create(self, df: DataFrame | None = None) -> None:
        self.distrust_index()
        super().create(df)

    def replace(self, df: DataFrame) -> None:
        self.distrust_index()
        super().replace(df)

    def distrust_index(self) -> None:
        """Invalidate the index so that it is rebuilt on next use. Call this after an external write to the table."""
        if self._index_state().exists():
            self._index_state().write_text()

    def _index(self) -> DataFrame:
        index = Table(self.spark, self.location, MISFILED_VISITS)
        state_file = self._index_state()
        if not (state_file.exists() and state_file.read_text() == _CURRENT):
            expected = F.array(
                F.year("visit_date"), F.month("visit_date"), F.dayofmonth("visit_date")
            )
            misfiled_df = self.read().filter(
                F.col("visit_date").isNotNull()
                & (F.array(*VISIT_PARTITION) != expected)
            )
            index.create(misfiled_df.select("visit_date", self.part()).distinct())
            state_file.write_text(_CURRENT)
        return index.read()

    def _index_state(self) -> StoragePath:
        return self.folder / f"../_{MISFILED_VISITS.name}_state"


def collect_visit_dates(visits: DataFrame) -> list[date]:
    """Return the distinct non-null visit dates. Collects one value per calendar day to the driver."""
    return [
        row.visit_date
        for row in visits.select("visit_date").dropna().distinct().collect()
    ]


def filter_by_visit_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the rows whose ``visit_date`` is in ``dates``. The predicate is pushed down to Parquet."""
    # Build a single SQL string, because ``isin`` makes several JVM calls per date.
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return df.filter(f"visit_date IN ({literals})") if dates else df.limit(0)
