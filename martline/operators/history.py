"""Build SCD Type 2 validity periods for a changing attribute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from martline.operators.ordering import with_range_slices


def build_validity_periods(
    df: DataFrame, key: str, order: str, value: str, time: str
) -> DataFrame:
    """Return one row per run of equal ``value`` (null-safe) for each key, sequenced by ``order``.

    The columns are ``key``, ``version_no``, ``value``, ``valid_from`` (the ``time`` of the run's
    first row) and ``valid_to`` (the start of the next run, or null for the current version).

    A window partitioned only by key would put a hot key's whole history into one task. To avoid
    this skew, runs are computed within range partitions (slices) and merged across boundaries.
    Only the first and last key of a slice can span slices, so the merge needs at most two rows
    per slice, which are broadcast.
    """
    sliced = with_range_slices(df.select(key, order, value, time), [key, order])
    slice_window = Window.partitionBy("slice", key).orderBy(order)
    value_changed = ~col(value).eqNullSafe(lag(value).over(slice_window))
    is_run_start = lag(order).over(slice_window).isNull() | value_changed

    def find_runs(rows: DataFrame) -> DataFrame:
        run_starts = rows.withColumn("starts_run", is_run_start).filter("starts_run")
        return run_starts.select(
            "slice",
            key,
            value,
            row_number().over(slice_window).alias("run_no"),
            col(time).alias("valid_from"),
            lead(time).over(slice_window).alias("valid_to"),
        )

    boundary_keys = sliced.groupBy("slice").agg(
        explode(array(F.min(key), F.max(key))).alias(key)
    )
    boundary_rows = sliced.join(broadcast(boundary_keys), ["slice", key], "left_semi")
    boundary_adjustments = _resolve_slice_boundaries(
        find_runs(boundary_rows), key, value
    )
    return (
        find_runs(sliced)
        .join(broadcast(boundary_adjustments), ["slice", key], "left")
        .filter((col("run_no") > 1) | ~col("continues").eqNullSafe(True))
        .select(
            key,
            (col("run_no") + coalesce("shift", lit(0))).cast("int").alias("version_no"),
            value,
            "valid_from",
            coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )


def _resolve_slice_boundaries(runs: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the adjustments per slice and key needed to merge runs across slice boundaries.

    ``continues`` is true if the first run extends the previous slice's last run. ``shift`` is the
    offset from run numbers to version numbers. ``next_change`` is the end time of the last run.
    """
    slice_stats = runs.groupBy("slice", key).agg(
        count("*").alias("runs"),
        min_by(struct(value, "valid_from", "valid_to"), "run_no").alias("first"),
        max_by(value, "run_no").alias("last_value"),
    )
    asc_window = Window.partitionBy(key).orderBy("slice")
    same_value = col("first")[value].eqNullSafe(lag("last_value").over(asc_window))
    slice_stats = slice_stats.withColumn(
        "continues", lag("slice").over(asc_window).isNotNull() & same_value
    )

    version_count = col("runs") - col("continues").cast("int")
    first_change = expr("if(continues, first.valid_to, first.valid_from)")
    desc_window = Window.partitionBy(key).orderBy(desc("slice"))
    later_slices_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return slice_stats.select(
        "slice",
        key,
        "continues",
        (F.sum(version_count).over(asc_window) - col("runs")).alias("shift"),
        last(first_change, ignorenulls=True)
        .over(later_slices_window)
        .alias("next_change"),
    )
