"""An append-only table that compacts small loads into daily, monthly and yearly partitions."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    split,
    when,
)
from pyspark.sql.types import StructType

from martline.operators.sizing import row_salt
from martline.sinks.append import AppendTable
from martline.sinks.folders import Folder, partition_value

MAX_ROWS_PER_FILE = 5_000_000


class Period(NamedTuple):
    """A partition holding all rows for one day, month or year as of a given compaction."""

    compaction: int
    start: date
    grain: str

    @classmethod
    def parse(cls, name: str) -> "Period":
        compaction, start, grain = partition_value(name).split("_")
        return cls(int(compaction), date.fromisoformat(start), grain)

    @property
    def path(self) -> str:
        return f"compaction={self.compaction}/period={self.compaction}_{self.start}_{self.grain}"

    @property
    def last_day(self) -> date:
        months = {"day": 0, "month": 1, "year": 12}[self.grain]
        return (
            _month_start(self.start, months) - timedelta(days=1)
            if months
            else self.start
        )


class _CompactionCutoffs(NamedTuple):
    """Dates before ``years`` are compacted by year, other dates before ``months`` by month."""

    years: date
    months: date

    def period_of(self, day: date) -> tuple[date, str]:
        if day < self.years:
            return date(day.year, 1, 1), "year"
        return (day.replace(day=1), "month") if day < self.months else (day, "day")

    def label(self, day: Column) -> Column:
        grain = when(day < self.years, "year").when(day < self.months, "month")
        start = coalesce(call_function("trunc", day, grain), day)
        return concat_ws("_", start.cast("string"), grain.otherwise("day"))


class CompactingTable(AppendTable):
    """An ``AppendTable`` partitioned by the date column ``day`` and sorted by ``order``.

    A compaction writes its periods and the IDs of the compacted loads to a sibling directory,
    and commits both with a single rename, so readers always see each row exactly once.
    Superseded files are no longer read, but are left for a retention policy to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str,
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema, [day])
        self._compacted = Folder(spark, f"{path}_periods")
        self._day, self._order = day, order

    def append(self, df: DataFrame, load: str) -> None:
        if load not in self._absorbed(load):
            super().append(df, load)

    def loads(self, prefix: str = "") -> list[str]:
        return sorted(self._absorbed(prefix).union(super().loads(prefix)))

    def loose_loads(self) -> list[str]:
        """Return the loads that have not been compacted yet."""
        return sorted(set(super().loads()) - self._absorbed())

    def days_of(self, load: str) -> list[date]:
        partitions = self._folder.names(f"load={load}/*")
        return [date.fromisoformat(partition_value(name)) for name in partitions]

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        if loads is None and self._compacted.has():
            return self.read_with_periods(self.loose_loads())
        return super().read(loads)

    def read_with_periods(
        self, uncompacted_loads: Sequence[str], since: date = date.min
    ) -> DataFrame:
        """Read the given uncompacted loads and the periods ending on or after ``since``."""
        periods = [period for period in self.periods() if period.last_day >= since]
        df = super().read(uncompacted_loads)
        return df.union(self._read_periods(periods, self._schema)) if periods else df

    def read_by_period(self) -> DataFrame:
        """Read the compacted rows with the ``period_start`` and ``grain`` of their partition."""
        schema = StructType([*self._schema]).add("period", "string")
        parts = split("period", "_")
        columns = {"period_start": parts[1].cast("date"), "grain": parts[2]}
        return (
            self._read_periods(self.periods(), schema)
            .withColumns(columns)
            .drop("period")
        )

    def periods(self) -> list[Period]:
        """Return the periods that have not been superseded by a later compaction."""
        current = {}
        for period in sorted(self._written_periods(), reverse=True):
            month = period.start.replace(day=1)
            year = date(period.start.year, 1, 1)
            if not current.keys() & {period[1:], (month, "month"), (year, "year")}:
                current[period[1:]] = period
        return [current[key] for key in sorted(current)]

    def superseded(self) -> list[str]:
        """Return the paths of the loads and periods that compaction has superseded."""
        loads = self._absorbed().intersection(super().loads())
        periods = set(self._written_periods()) - set(self.periods())
        paths = [self._folder / f"load={load}" for load in loads]
        return sorted(paths + [self._compacted / period.path for period in periods])

    def compact(self, run_date: date) -> None:
        """Compact new loads into periods, and roll older periods up to a coarser grain.

        Each calendar year at least two years before ``run_date`` becomes one period, as does any
        other month at least three months before it. Unchanged periods are not rewritten.
        """
        existing = self.periods()
        loads = self.loose_loads()
        cutoffs = _compute_cutoffs(run_date, existing)
        pending = {
            cutoffs.period_of(day) for load in loads for day in self.days_of(load)
        }
        pending |= {cutoffs.period_of(old.start) for old in existing} - {
            old[1:] for old in existing
        }
        if not pending:
            return
        compaction_id = max((period.compaction for period in existing), default=0) + 1
        stale_periods = [
            period for period in existing if cutoffs.period_of(period.start) in pending
        ]
        df = super().read(loads).union(self._read_periods(stale_periods, self._schema))
        label = concat(lit(f"{compaction_id}_"), cutoffs.label(col(self._day)))
        sorted_df = (
            df.withColumns({"period": label, "salt": row_salt(self._order)})
            .repartitionByRange(*self._order, "salt")
            .drop("salt")
            .sortWithinPartitions("period", *self._order)
        )
        staging_dir = self._compacted.write_hidden(
            sorted_df, ["period"], MAX_ROWS_PER_FILE
        )
        for load in loads:
            self._compacted.make(f"{staging_dir}/_absorbed/{load}")
        self._compacted.rename(staging_dir, f"compaction={compaction_id}")

    def _absorbed(self, prefix: str = "") -> set[str]:
        return set(self._compacted.names(f"compaction=*/_absorbed/{prefix}*"))

    def _written_periods(self) -> list[Period]:
        return [
            Period.parse(name)
            for name in self._compacted.names("compaction=*/period=*")
        ]

    def _read_periods(self, periods: Sequence[Period], schema: StructType) -> DataFrame:
        return self._compacted.read([period.path for period in periods], schema)


def _compute_cutoffs(run_date: date, periods: Sequence[Period]) -> _CompactionCutoffs:
    """Compute the cutoffs so that an earlier run date never splits already compacted periods."""

    def exclusive_ends(grain: str) -> list[date]:
        return [
            period.last_day + timedelta(days=1)
            for period in periods
            if period.grain == grain
        ]

    year_cutoff = max([date(run_date.year - 1, 1, 1), *exclusive_ends("year")])
    return _CompactionCutoffs(
        year_cutoff, max([_month_start(run_date, -2), *exclusive_ends("month")])
    )


def _month_start(day: date, month_offset: int) -> date:
    year, month = divmod(12 * day.year + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
