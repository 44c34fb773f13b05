"""Split rows into oldest-first batches, keeping rows with the same timestamp in one batch."""

import math
from collections.abc import Iterable, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last

from martline.functions.times import HOUR, MICROSECOND, time_literal, truncate
from martline.operators.ordering import with_running_total
from martline.workspace import materialized

# Maximum number of bins in a refined histogram. The initial histogram has one bin per hour.
_MAX_BARS = 100_000


def nth_oldest_time(rows: DataFrame, time_col: str, n: int) -> datetime | None:
    """Return the ``n``-th oldest row's time, the latest if there are fewer, or None if empty."""
    return next(batch_ends([rows], time_col, n), None)


def batch_ends(
    chunks: Iterable[DataFrame], time_col: str, limit: int
) -> Iterator[datetime]:
    """Yield the end time of each batch of ``limit`` rows plus ties, across consecutive ``chunks``.

    ``orderBy().limit(n)`` would shuffle ``n`` rows from every task to a single one. An hourly
    histogram, refined for the hours that contain a batch boundary, shuffles only counts. Each
    chunk and each hour is counted at most once, and only when a batch reaches it.
    """
    time, remaining = col(time_col), limit
    for rows in chunks:
        bins = _histogram(rows.filter(time.isNotNull()), time, HOUR)
        while bins:
            min_time, max_time, count, bin_width = bins.pop()
            if remaining < count and min_time < max_time:
                bin_rows = rows.filter(
                    time.between(time_literal(min_time), time_literal(max_time))
                )
                refined_width = (
                    MICROSECOND
                    if count <= _MAX_BARS
                    else math.ceil(bin_width / _MAX_BARS)
                )
                bins += _histogram(bin_rows, time, refined_width)
            elif (remaining := remaining - count) <= 0:
                yield max_time
                remaining = limit
    if remaining < limit:
        yield max_time


def _histogram(rows: DataFrame, time: Column, bin_width: int) -> list[tuple]:
    """Return ``(min_time, max_time, count, bin_width)`` for each bin, newest first."""
    bins = rows.groupBy(truncate(time, bin_width)).agg(
        F.min(time), F.max(time), F.count("*")
    )
    return sorted(((*row[1:], bin_width) for row in bins.collect()), reverse=True)


def plan_batches(rows: DataFrame, time_col: str, limit: int) -> DataFrame:
    """Plan a full load's batches: ``batch_no``, ``previous_end``, ``batch_end``, ``batch_rows``.

    A batch holds the ``limit`` oldest remaining rows plus any ties with the last, so each batch
    depends on the previous one. A parallel prefix scan avoids running one job per batch. The
    sorted rows are split into blocks of ``limit``, and every possible entry offset of a block is
    mapped to an entry offset of the next. The up-sweep merges adjacent blocks, halving the size
    at each level, and the down-sweep traces the path that starts at offset 0.
    """
    timestamps = rows.select(col(time_col).alias("time")).dropna()
    time_counts = with_running_total(
        timestamps.groupBy("time").count(), "time", "count", "loaded"
    )
    row_count = time_counts.agg(F.sum("count")).first()[0] or 0
    levels = [materialized(_compute_block_transitions(time_counts, limit, row_count))]
    while limit << len(levels) < row_count:
        levels.append(materialized(_merge_adjacent_blocks(levels[-1])))

    path = (
        levels[-1]
        .filter("entry = 0")
        .selectExpr("block", "entry", "0 AS batches_before")
    )
    for child_transitions in reversed(levels):
        path = _expand_path_to_half_blocks(path, child_transitions)
    return (
        path.join(levels[0], ["block", "entry"])
        .filter("batches = 1")
        .selectExpr(
            "batches_before + 1 AS batch_no",
            "previous_end",
            "batch_end",
            "exit - entry AS batch_rows",
        )
    )


def _compute_block_transitions(
    time_counts: DataFrame, limit: int, row_count: int
) -> DataFrame:
    """Map each ``block`` and ``entry`` offset to its ``exit`` offset, as cumulative row counts.

    A batch boundary can only follow the last row of a timestamp. A load enters a block at the
    first boundary in or after it and takes one batch to cross it, or none if ties extend past it.
    Each candidate boundary is emitted twice: at its own row, and as an entry at the row that fills
    its batch. Sorting these within each block finds the next boundary for every entry.
    """
    start = time_counts.sparkSession.sql(
        "SELECT 0L AS block, 0L AS loaded, NULL AS time"
    )
    blocks_expr = f"explode(sequence((loaded - count + 1) div {limit}, loaded div {limit})) AS block"
    boundaries = time_counts.selectExpr(blocks_expr, "loaded", "time").union(start)

    next_block_start = f"(block + 1) * {limit}"
    boundary_pos = f"least(loaded, {next_block_start} - 1)"
    entry_pos = (
        f"least(if(batches = 1, loaded + {limit}, {next_block_start}), {row_count})"
    )
    block_window = Window.partitionBy(expr(f"row_no div {limit}"))
    desc_window = block_window.orderBy(desc("row_no"), "is_entry")
    boundary = expr("if(is_entry, NULL, struct(loaded, time))")
    return (
        boundaries.withColumn("batches", expr(f"int(loaded div {limit} = block)"))
        .selectExpr(
            "*",
            f"stack(2, false, {boundary_pos}, true, {entry_pos}) AS (is_entry, row_no)",
        )
        .withColumn("next_pause", last(boundary, ignorenulls=True).over(desc_window))
        .filter(f"is_entry AND loaded < {row_count}")
        .selectExpr(
            "block",
            "batches",
            "loaded AS entry",
            "time AS previous_end",
            "next_pause.loaded AS exit",
            "next_pause.time AS batch_end",
        )
    )


def _merge_adjacent_blocks(transitions: DataFrame) -> DataFrame:
    """Compose adjacent blocks' transitions in pairs. A trailing unpaired block is never needed."""
    left = transitions.filter("block % 2 = 0").selectExpr(
        "block div 2 AS block", "entry", "exit AS middle", "batches AS first_batches"
    )
    right = transitions.filter("block % 2 = 1").selectExpr(
        "block div 2 AS block", "entry AS middle", "exit", "batches"
    )
    return left.join(right, ["block", "middle"]).selectExpr(
        "block", "entry", "exit", "first_batches + batches AS batches"
    )


def _expand_path_to_half_blocks(
    path: DataFrame, child_transitions: DataFrame
) -> DataFrame:
    """Expand each block's entry offset into the entry offsets of its two child blocks."""
    return (
        path.withColumn("block", col("block") * 2)
        .join(child_transitions, ["block", "entry"], "left")
        .selectExpr(
            "stack(2, block, entry, batches_before, block + 1, exit, batches_before + batches)"
            " AS (block, entry, batches_before)"
        )
        .dropna()
    )
