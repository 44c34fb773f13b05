"""Global row numbers and running aggregates without a single-partition window.

The table is range-partitioned into sorted slices of similar size. Each slice is processed by its
own task, and only one aggregate per slice is needed to carry results over to the next slice.
"""

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from martline.workspace import materialized

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order``, adding the partition ID ``slice`` and 1-based ``slice_row``.

    The result is materialized because range boundaries are sampled: if recomputed after a
    failure, rows could move between slices and no longer match the per-slice aggregates.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_number = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) + 1
    return materialized(
        sorted_df.withColumns({"slice": spark_partition_id(), "slice_row": row_number})
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``."""
    sliced = with_range_slices(df, order)
    offset = _aggregate_preceding_slices(sliced, count("*"), operator.add, 0)
    return sliced.select(*df.columns, (offset + col("slice_row")).alias(name))


def with_running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the cumulative sum of the integer column ``value``, including the current row."""
    sliced = with_range_slices(df, [order])
    offset = _aggregate_preceding_slices(sliced, F.sum(value), operator.add, 0)
    local_sum = F.sum(value).over(_slice_window(Window.currentRow))
    return sliced.select(*df.columns, (offset + local_sum).alias(name))


def with_preceding_max(
    df: DataFrame, order: str, value: str, floor: int, name: str
) -> DataFrame:
    """Add the maximum integer ``value`` over all preceding rows, bounded below by ``floor``."""
    sliced = with_range_slices(df, [order])
    prior_slices_max = _aggregate_preceding_slices(sliced, F.max(value), max, floor)
    local_max = F.max(value).over(_slice_window(-1))
    return sliced.select(*df.columns, greatest(prior_slices_max, local_max).alias(name))


def _slice_window(frame_end: int) -> WindowSpec:
    window = Window.partitionBy("slice").orderBy("slice_row")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _aggregate_preceding_slices(
    sliced: DataFrame,
    agg_expr: Column,
    combine: Callable[[int, int], int],
    initial: int,
) -> Column:
    """Return a column that combines ``agg_expr`` over all slices preceding each row's slice."""
    slice_aggs = dict(
        sliced.groupBy("slice").agg(coalesce(agg_expr, lit(initial))).collect()
    )
    ordered_aggs = (
        slice_aggs.get(i, initial) for i in range(max(slice_aggs, default=0))
    )
    prefix_literals = ",".join(
        f"{value}L" for value in accumulate(ordered_aggs, combine, initial=initial)
    )
    return expr(f"array({prefix_literals})[slice]")
