"""Aggregate expressions shared by the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    theta_sketch_agg,
    theta_union_agg,
    when,
    xxhash64,
)

# Sketches retain 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14


def total(value: Column | str) -> Column:
    """Sum ``value``, treating nulls as 0 so that an all-null group returns 0."""
    return coalesce(F.sum(value), lit(0))


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable, bounded-size theta sketch of the distinct non-null values.

    The sketch depends only on the set of values, so duplicates and repartitioning do not affect
    its estimate. Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def merge_sketches(sketch: Column | str) -> Column:
    """Return the union of the group's theta sketches."""
    return theta_union_agg(sketch, SKETCH_BITS)
