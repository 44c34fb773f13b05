"""Deduplication and top-N selection by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("msg_seq",),
    sums: Sequence[str] = (),
    lists: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest row by ``order``, nulls included, summing the ``sums`` columns.

    ``order`` must have no ties between distinct rows of a key. This uses an aggregation rather
    than a window, so every task reduces a hot key to one row before the shuffle. The result has
    the columns of ``rows`` and can be re-aggregated with later rows, unless ``lists`` is given.
    Those columns collect all their non-null values, so each key should have only a few.
    """
    totals = {name: F.sum(name) for name in sums} | {
        name: collect_list(name) for name in lists
    }
    return _extreme_per_key("max", rows, keys, order, totals)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("msg_seq",)
) -> DataFrame:
    """Return each key's earliest row by ``order``. Distinct rows of a key must not tie."""
    return _extreme_per_key("min", rows, keys, order, totals={})


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit inside every task before the shuffle, so a hot key shuffles at
    most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _extreme_per_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Return each key's min or max row by ``order``, along with the ``totals`` aggregates.

    Fixed-width columns are aggregated individually, which Spark can do without sorting. Any
    other type forces a sort, in which case aggregating a single struct is cheaper.
    """
    dtypes = dict(rows.dtypes)
    value_cols = [
        *order,
        *(name for name in dtypes if name not in (*keys, *order, *totals)),
    ]
    total_exprs = [total.alias(name) for name, total in totals.items()]
    if len(order) == 1 and all(
        dtypes[name] in _FIXED_WIDTH_TYPES for name in value_cols
    ):
        value_exprs = [
            expr(f"{agg_func}_by({name}, {order[0]}) AS {name}") for name in value_cols
        ]
        return rows.groupBy(*keys).agg(*value_exprs, *total_exprs).selectExpr(*dtypes)
    struct_expr = expr(f"{agg_func}(struct({', '.join(value_cols)})) AS picked")
    output_cols = [f"picked.{name}" if name in value_cols else name for name in dtypes]
    return rows.groupBy(*keys).agg(struct_expr, *total_exprs).selectExpr(*output_cols)
