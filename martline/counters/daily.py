"""Batch loads for a counter mart: incremental daily merges with a change log, or a full rebuild.

Each run first records the entries it processes, so that later runs do not double count them. That
record is treated as committed only once the run's change log, or its rebuilt mart, is written.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, row_number

from martline.counters.marts import ENTRY_ORDER, EXACT_SUM, CounterMart
from martline.operators.differences import find_mismatched_days
from martline.sinks.append import AppendTable
from martline.workspace import materialized

ENTRY_KEY = ["batch_day", *ENTRY_ORDER]


def change_log(spark: SparkSession, warehouse: str, mart: CounterMart) -> DataFrame:
    """Return the delta (``added``), resulting total and ``is_new`` flag per batch and counter."""
    log = _MartRuns(spark, warehouse, mart).log.read().drop(*ENTRY_ORDER)
    return log.withColumns(
        {name: log[name].try_cast("bigint") for name in ("added", "order_cnt")}
    )


def merge_by_day(entries: DataFrame, mart: CounterMart, warehouse: str) -> None:
    """Merge unprocessed ``entries`` into the mart, one batch per arrival day, oldest first.

    Late entries for an already merged day form an additional batch for that day. The change log
    for all batches is computed in one pass and written first. The batches are then applied from
    the log, so an interrupted run is safe to retry.
    """
    runs = _MartRuns(entries.sparkSession, warehouse, mart)
    runs.finish_last()
    deltas = _dated_additions(entries, mart)
    processed = runs.counted()
    day = col("batch_day")
    mismatched_days = find_mismatched_days(deltas.select(*ENTRY_KEY), processed, day)
    new_deltas = materialized(
        deltas.filter(day.isin(mismatched_days)).join(
            processed.filter(day.isin(mismatched_days)), ENTRY_KEY, "left_anti"
        )
    )
    if not new_deltas.isEmpty():
        changes = _running_counters(
            mart.fold(new_deltas, "batch_day"), runs.table.read(), mart
        )
        runs.log.append(changes.hint("rebalance", "batch_day"), runs.begin(new_deltas))
        runs.finish_last()


def rebuild(entries: DataFrame, mart: CounterMart, warehouse: str) -> None:
    """Overwrite the mart with the totals of ``entries``. Daily merges resume from this state."""
    runs = _MartRuns(entries.sparkSession, warehouse, mart)
    deltas = materialized(_dated_additions(entries, mart))
    runs.table.replace(deltas, runs.begin(deltas))


class _MartRuns:
    """Tracks a mart's table, its change log and the entries processed by each run."""

    def __init__(self, spark: SparkSession, warehouse: str, mart: CounterMart):
        path = f"{warehouse}/user_{mart.item}"
        entry_key_schema = "batch_day date, msg_seq bigint, line_no int"
        change_log_schema = f"""
            {entry_key_schema}, user_id string, {mart.item_id} string, {mart.item_name} string,
            added {EXACT_SUM}, order_cnt {EXACT_SUM}, is_new boolean
        """
        self.table = mart.table(spark, warehouse)
        self.log = AppendTable(
            spark, f"{path}_changes", change_log_schema, ["batch_day"]
        )
        self._covered = AppendTable(spark, f"{path}_counted", entry_key_schema)

    def begin(self, deltas: DataFrame) -> str:
        run_id = f"run{len(self._covered.loads()) + 1:09d}"
        self._covered.append(deltas, run_id)
        return run_id

    def counted(self) -> DataFrame:
        return self._covered.read(self._in_force())

    def finish_last(self) -> None:
        """Merge any pending batches from the last run's change log into the mart."""
        for run_id in set(self._in_force()[-1:]) & set(self.log.loads()):
            load_id = concat(lit(f"{run_id}-"), col("batch_day").cast("string"))
            merged_loads = [
                name for name in self.table.loads() if name.startswith(run_id)
            ]
            pending = self.log.read([run_id]).filter(~load_id.isin(merged_loads))
            if not pending.isEmpty():
                batches = pending.withColumns(
                    {"order_cnt": pending.added, "batch": load_id}
                )
                self.table.merge_each(batches, "batch")

    def _in_force(self) -> list[str]:
        """Return the run IDs of the latest rebuild, if any, and the logged runs after it."""
        last_rebuild = sorted(self.table.loads().intersection(self._covered.loads()))[
            -1:
        ]
        return last_rebuild + [
            run_id for run_id in self.log.loads() if [run_id] > last_rebuild
        ]


def _dated_additions(entries: DataFrame, mart: CounterMart) -> DataFrame:
    dated_entries = entries.withColumn("batch_day", col("msg_ts").cast("date"))
    return mart.additions(dated_entries, "batch_day")


def _running_counters(
    daily_deltas: DataFrame, stored_counters: DataFrame, mart: CounterMart
) -> DataFrame:
    """Compute running totals. Each counter's window has one row per day, not one per entry."""
    window = Window.partitionBy(*mart.key).orderBy("batch_day")
    opening_totals = stored_counters.select(
        *mart.key, col("order_cnt").alias("opening")
    )
    return (
        daily_deltas.withColumnRenamed("order_cnt", "added")
        .join(opening_totals, mart.key, "left")
        .withColumn(
            "order_cnt", coalesce("opening", lit(0)) + F.sum("added").over(window)
        )
        .withColumn(
            "is_new", col("opening").isNull() & (row_number().over(window) == 1)
        )
    )
