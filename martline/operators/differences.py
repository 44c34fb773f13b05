"""Reconcile two large, mostly identical tables to find missing rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from martline.functions.keys import row_hash

COPIES_PER_CHUNK = 100_000


def find_mismatched_days(
    expected: DataFrame, actual: DataFrame, day_col: Column
) -> list[date]:
    """Return the days on which two tables differ, shuffling only a count and checksum per day."""
    checksum = F.sum(col("sign") * row_hash(expected.columns).cast("decimal(19,0)"))
    days = (
        _union_with_sign(expected, actual)
        .groupBy(day_col.alias("day"))
        .agg(((F.sum("sign") != 0) | (checksum != 0)).alias("differs"))
    )
    return sorted(
        row.day for row in days.filter("differs AND day IS NOT NULL").collect()
    )


def find_missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return ``expected`` minus ``actual`` as a null-safe multiset difference (``EXCEPT ALL``)."""
    net_counts = (
        _union_with_sign(expected, actual)
        .groupBy(*expected.columns)
        .agg(F.sum("sign").alias("copies"))
    )
    return replicate_rows(net_counts, "copies")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks to avoid skew."""
    chunks = explode(sequence(col(count_col), lit(1), lit(-COPIES_PER_CHUNK)))
    columns = df.drop(count_col).columns
    return (
        df.filter(col(count_col) > 0)
        .withColumn(count_col, chunks)
        .repartition(xxhash64(*df.columns))
        .select(
            *columns, explode(sequence(lit(1), least(count_col, lit(COPIES_PER_CHUNK))))
        )
        .select(*columns)
    )


def _union_with_sign(expected: DataFrame, actual: DataFrame) -> DataFrame:
    return expected.withColumn("sign", lit(1)).union(
        actual.select(*expected.columns, lit(-1))
    )
