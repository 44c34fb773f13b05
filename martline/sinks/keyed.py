"""Upserts and running totals on plain Parquet."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martline.operators.joins import prefilter_by_batch_keys
from martline.sinks.folders import Folder, partition_value

MergeFunction = Callable[[DataFrame], DataFrame]

FOLD_EVERY = 16


class _Part(NamedTuple):
    """A subdirectory that holds the merged changes of the loads numbered ``first`` to ``last``."""

    first: int
    last: int
    load: str

    @classmethod
    def parse(cls, name: str) -> "_Part":
        first, last, load = name.split("-", 2)
        return cls(int(first), int(last), load)

    @property
    def name(self) -> str:
        return f"{self.first:09d}-{self.last:09d}-{self.load}"

    def holds_only(self, load: str | None) -> bool:
        return self.load == load and self.first == self.last


def _active_parts(parts: Iterable[_Part]) -> list[_Part]:
    """Return the parts not superseded by one with a wider load range, oldest first."""
    active: list[_Part] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last)):
        if not active or part.last > active[-1].last:
            active.append(part)
    return active


def _next_part_number(parts: Sequence[_Part]) -> int:
    return max((part.last for part in parts), default=0) + 1


class KeyedTable:
    """A merge-on-read table with one row per key, updated idempotently by named loads.

    Rewriting a large table for every small batch would cost far more than the batch, so a
    load stores only its own changes and readers merge them with ``fold``. ``fold`` reduces
    rows of the table's schema to one per key, such as the latest row or the sum, and must
    give the same result however the rows are grouped into calls. Every ``FOLD_EVERY`` parts
    of the same tier are compacted into a larger one, so read and write amplification both
    grow only logarithmically with the number of loads.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, fold: MergeFunction
    ):
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._fold = fold
        self._written: set[_Part] = set()

    def merge(self, changes: DataFrame, load: str) -> None:
        """Merge ``changes`` into the table, unless ``load`` is already committed."""
        self.merge_folded(self._fold(changes), load)

    def merge_folded(self, changes: DataFrame, load: str) -> None:
        """Like ``merge``, but skip the shuffle. ``changes`` must already have one row per key."""
        if load not in self.loads():
            self._add_load(self._write(changes), load)

    def merge_each(self, changes: DataFrame, load_column: str) -> None:
        """Like ``merge_folded``, but for every load named in ``load_column``, in name order.

        The loads are written in a single pass and then committed one at a time.
        """
        df = changes.select(*self._schema.names, load_column)
        temp_dir = self._folder.write_hidden(df, [load_column])
        committed_loads = self.loads()
        for partition_dir in self._folder.names(f"{temp_dir}/*"):
            if partition_value(partition_dir) not in committed_loads:
                self._add_load(
                    f"{temp_dir}/{partition_dir}", partition_value(partition_dir)
                )
        self._folder.remove(temp_dir)

    def replace(self, df: DataFrame, load: str = "replacement") -> None:
        """Overwrite the table with ``df``. Readers see the previous data until the commit."""
        snapshot_part = _Part(1, _next_part_number(self._parts()), load)
        self._show(self._write(self._fold(df)), snapshot_part)

    def loads(self) -> set[str]:
        """Return the names of the committed loads."""
        return {part.load for part in self._parts()}

    def read(
        self,
        before: str | None = None,
        fold: MergeFunction | None = None,
        supplied: str | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to the load ``before`` if that is committed.

        Pass a custom ``fold`` to do additional work in the same shuffle. If it adds a load's
        ``changes`` itself, pass that load as ``supplied`` to skip it until it has been compacted.
        """
        parts = [
            part for part in self._parts_before(before) if not part.holds_only(supplied)
        ]
        return self._combined(self._scan(parts), parts, fold)

    def read_for(
        self,
        batch: DataFrame,
        key: str,
        before: str | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Like ``read``, but rows whose ``key`` value is not in ``batch`` may be filtered out.

        The ``where`` predicate is applied to stored changes before merging, so old files can be
        skipped.
        """
        parts = self._parts_before(before)
        return self._combined(
            prefilter_by_batch_keys(self._scan(parts).filter(where), batch, key), parts
        )

    def latest_of(self, load: str, key: Sequence[str]) -> DataFrame:
        """Return the latest row by ``msg_seq`` for each key changed by a committed load."""
        changes = self.changes(load)
        seq_filter = col("msg_seq") >= lit(changes.agg(F.min("msg_seq")).first()[0])
        candidates = self.read_for(changes, key[0], where=seq_filter)
        return candidates.join(changes.select(*key), list(key), "left_semi")

    def changes(self, load: str) -> DataFrame:
        """Return the changes from a single committed load, one row per key."""
        return self._scan([part for part in self._parts() if part.holds_only(load)])

    def discard_folded(self) -> None:
        """Delete superseded parts written by this instance once their retention has passed.

        Their load names are lost, so this is intended for streams, which only ever replay their
        latest batch. Parts are retained for ``FOLD_EVERY`` more loads so active readers can finish.
        """
        if len(self._written) <= FOLD_EVERY:
            return
        parts = self._parts()
        retention_cutoff = _next_part_number(parts) - FOLD_EVERY
        old_parts = {part for part in parts if part.last < retention_cutoff}
        for part in (old_parts & self._written).difference(_active_parts(old_parts)):
            self._folder.remove(part.name)
            self._written.remove(part)

    def _add_load(self, temp_dir: str, load: str) -> None:
        parts = self._parts()
        part_no = _next_part_number(parts)
        parts.append(_Part(part_no, part_no, load))
        self._show(temp_dir, parts[-1])

        span = 1
        while part_no % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        if span > 1:
            self._compact(
                [part for part in _active_parts(parts) if part.first > part_no - span]
            )

    def _compact(self, parts: list[_Part]) -> None:
        """Compact parts into one, skipping old ones far larger than the rest, such as backfills."""
        sizes = [self._folder.size(part.name) for part in parts]
        while len(parts) > 1 and sizes[0] > 2 * sum(sizes[1:]):
            parts, sizes = parts[1:], sizes[1:]
        if len(parts) > 1:
            temp_dir = self._write(self._fold(self._scan(parts)))
            self._show(temp_dir, parts[-1]._replace(first=parts[0].first))

    def _parts(self) -> list[_Part]:
        return [_Part.parse(name) for name in self._folder.names()]

    def _parts_before(self, load: str | None) -> list[_Part]:
        parts = self._parts()
        end = next(
            (part.last for part in parts if part.load == load), _next_part_number(parts)
        )
        return _active_parts(part for part in parts if part.last < end)

    def _combined(
        self, df: DataFrame, parts: Sequence[_Part], fold: MergeFunction | None = None
    ) -> DataFrame:
        if fold:
            return fold(df)
        return self._fold(df).selectExpr(*self._schema.names) if len(parts) > 1 else df

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self._folder.read([part.name for part in parts], self._schema)

    def _write(self, df: DataFrame) -> str:
        return self._folder.write_hidden(df.to(self._schema))

    def _show(self, temp_dir: str, part: _Part) -> None:
        self._folder.rename(temp_dir, part.name)
        self._written.add(part)
