"""Skew-resistant joins for data in which one key holds a large share of the rows.

Spark's built-in skew handling relies on compressed input bytes and applies only directly after a
shuffle. It misses hot keys whose rows compress well, joins against an aggregate, and many-to-many
keys with modest inputs that produce most of the output. ``look_up`` and ``fan_out_join`` count
rows per key instead.

Both broadcast their right side if it is small enough. Otherwise they broadcast only a list of the
top ``MAX_HOT_KEYS`` keys to salt; any other key holds less than 1/``MAX_HOT_KEYS`` of the work and
is joined without salting. Both then read their inputs twice, so cache expensive inputs.
Several lookups for the same rows can share their key counts through ``KeyFrequencies``.
"""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    stack,
    when,
    xxhash64,
)

from martline.operators.sizing import estimated_bytes, fits_broadcast, row_salt
from martline.session import shuffle_partitions
from martline.workspace import cached

MAX_HOT_KEYS = 20_000
# Split a hot key into more salt buckets than there are tasks, so hashing distributes them evenly.
SPLITS_PER_TASK = 8
# Minimum worthwhile split sizes: rows per salt bucket (stripe), and rows on each side of a tile.
STRIPE_ROWS = 2_000
TILE_SIDE = 256
# Maximum number of batch keys to push down as a filter, and to broadcast as hashes.
MAX_LISTED_KEYS = 1_000
MAX_BROADCAST_KEYS = 5_000_000
# This many keys are always cheap to broadcast. More pay off only with enough table bytes per key.
CHEAP_BROADCAST_KEYS = 50_000
TABLE_BYTES_PER_KEY = 1_000


class KeyFrequencies:
    """Row counts per value for several join ``keys``, computed in a single pass over ``rows``.

    The keys must not share columns. Counts are computed lazily, so they cost nothing if ``rows``
    is only joined to small tables. Joins that are built concurrently may share an instance.
    """

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self._keys = [_key_columns(key) for key in keys]
        self._counting = threading.Lock()
        # Avoid grouping sets: a plan that uses them twice hits the cache only once.
        columns = [name for key in self._keys for name in key]
        stack_args = []
        for key in self._keys:
            stack_args += [
                lit(key[0]),
                *(col(c) if c in key else lit(None) for c in columns),
            ]
        stacked = rows.select(
            stack(lit(len(keys)), *stack_args).alias("counted_by", *columns)
        )
        self.sizes = stacked.groupBy(*columns, "counted_by").agg(
            count("*").alias("work")
        )

    def values(self, key: str) -> DataFrame:
        """Return the distinct non-null values of a single-column key."""
        return self.sizes.select(key).dropna()

    def value_count(self, key: str) -> int:
        with self._counting:
            return self._value_counts[key]

    def heaviest(self, key: Sequence[str]) -> DataFrame | None:
        """Return a key's hot values with their row counts as ``work``, or None if it has none."""
        with self._counting:
            hot = self._hot.filter(pc.field("counted_by") == key[0]).select(
                [*key, "work"]
            )
        schema = self.sizes.select(*key, "work").schema
        return (
            self.sizes.sparkSession.createDataFrame(hot[:MAX_HOT_KEYS], schema)
            if hot
            else None
        )

    @cached_property
    def _value_counts(self) -> Row:
        return self.sizes.agg(
            *(count(key[0]).alias(key[0]) for key in self._keys)
        ).first()

    @cached_property
    def _hot(self) -> pa.Table:
        hot_keys = self.sizes.filter(col("work") > STRIPE_ROWS)
        return (
            hot_keys.orderBy(desc("work"))
            .limit(MAX_HOT_KEYS * len(self._keys))
            .toArrow()
        )


@contextmanager
def cached_census(batch: DataFrame, *keys: str) -> Iterator[KeyFrequencies]:
    """Yield ``KeyFrequencies`` with cached counts, for reuse by ``prefilter_by_batch_keys``."""
    frequencies = KeyFrequencies(batch, *keys)
    with cached(frequencies.sizes):
        yield frequencies


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, census: KeyFrequencies | None = None
) -> DataFrame:
    """Filter ``table`` to the rows whose ``key`` occurs in ``batch``, when worth the cost.

    Services join small batches to large tables, which would otherwise be fully shuffled each time.
    A few keys are pushed down to the source as a filter, so an empty batch reads nothing. Larger
    key sets use a broadcast semi-join that drops rows during the scan. If there are too many keys,
    or the batch is large relative to ``table`` (e.g. a backlog), ``table`` is returned unchanged.

    Given a ``cached_census`` that covers the keys of ``batch``, the batch itself is not read.
    """
    if fits_broadcast(table):
        return table
    keys = census.values(key) if census else batch.select(key).dropna().distinct()
    if not census or census.value_count(key) <= MAX_LISTED_KEYS:
        key_values = [value for (value,) in keys.take(MAX_LISTED_KEYS + 1)]
        if len(key_values) <= MAX_LISTED_KEYS:
            return table.filter(col(key).isin(key_values))
    key_count = census.value_count(key) if census else keys.count()
    key_limit = max(CHEAP_BROADCAST_KEYS, estimated_bytes(table) // TABLE_BYTES_PER_KEY)
    if key_count > min(key_limit, MAX_BROADCAST_KEYS):
        return table
    key_hashes = keys.select(xxhash64(key).alias("wanted_key"))
    return table.join(
        broadcast(key_hashes), xxhash64(key) == col("wanted_key"), "left_semi"
    )


@contextmanager
def fetched_for(
    table: DataFrame, batch: DataFrame, key: str, census: KeyFrequencies | None = None
) -> Iterator[DataFrame]:
    """Yield the result of ``prefilter_by_batch_keys``, cached if a filter was applied.

    Caching reads the source only once, and the measured size often allows a broadcast join.
    """
    filtered = prefilter_by_batch_keys(table, batch, key, census)
    with (
        nullcontext(table) if filtered is table else cached(filtered, eager=True)
    ) as rows:
        yield rows


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
    broadcast_rows: int = 0,
    sizes: DataFrame | None = None,
    broadcast_share: float = 1,
    census: KeyFrequencies | None = None,
    has_hot_keys: bool = True,
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    Hot keys are salted, and their rows in ``table`` are replicated to every salt bucket. Null
    keys never match but are salted too. Hot keys are detected by counting ``rows``, or
    ``counted`` if that has the same keys and is cheaper to compute. Precomputed counts can be
    passed as ``sizes`` (the key columns plus the row count as ``work``) or as a shared
    ``census``, which may overcount. Set ``has_hot_keys=False`` to skip counting when skew is
    impossible, such as after an aggregation by the join key.

    A table with narrow rows may be broadcast above the session's threshold if its row count is
    at most ``broadcast_rows``. A job with many lookups can instead limit each to a fraction
    (``broadcast_share``) of that threshold, which also stops Spark auto-broadcasting larger tables.
    """

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df.hint("merge") if broadcast_share < 1 else df

    keys = _key_columns(on)
    is_small = fits_broadcast(table, broadcast_share)
    if is_small or (broadcast_rows and table.count() <= broadcast_rows):
        return rows.join(broadcast(table), keys, how)
    max_buckets = SPLITS_PER_TASK * shuffle_partitions(rows.sparkSession)
    if not has_hot_keys:
        hot_keys = None
    elif census:
        hot_keys = census.heaviest(keys)
    else:
        if sizes is None:
            counted = rows if counted is None else counted
            sizes = counted.groupBy(*keys).agg(count("*").alias("work"))
        hot_keys = _find_hot_keys(sizes, STRIPE_ROWS)
    if hot_keys is None:
        return rows.join(apply_join_hint(table), keys, how)
    hot_key_buckets = _salt_bucket_count(col("work") / STRIPE_ROWS, max_buckets)
    salt_plan = broadcast(hot_keys.select(*keys, hot_key_buckets.alias("stripes")))

    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    num_buckets = when(has_null_key, max_buckets).otherwise(col("stripes"))
    salted = rows.join(salt_plan, keys, "left").withColumn(
        "stripe", _assign_salt(num_buckets, rows)
    )
    replicated = table.join(salt_plan, keys, "left").withColumn(
        "stripe", _explode_salts(col("stripes"))
    )
    salted = salted.drop("stripes")
    replicated = apply_join_hint(replicated.drop("stripes"))
    return salted.join(replicated, [*keys, "stripe"], how).drop("stripe")


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, few_matches: bool = False
) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, either of which may have many rows per key.

    Hot keys are salted in two dimensions, forming a grid of tiles joined in separate tasks. Each
    left row is replicated across one grid row and each right row across one grid column, so every
    match is produced exactly once. The partition count is fixed because Spark would coalesce
    partitions by input size, which is a poor predictor of output size. Set ``few_matches`` if left
    rows have low fan-out, to skip repartitioning them when the right side is broadcast.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    if fits_broadcast(right):
        probe_side = (
            left
            if few_matches
            else left.repartition(num_partitions, F.hash(*left.columns))
        )
        return probe_side.join(broadcast(right), key)
    left = left.dropna(subset=key)
    right = right.dropna(subset=key)
    join_keys = [key]
    grids = _plan_tile_grids(left, right, key, SPLITS_PER_TASK * num_partitions)
    if grids is not None:
        left = _assign_tiles(left, grids, key, own="tile_row", across="tile_column")
        right = _assign_tiles(right, grids, key, own="tile_column", across="tile_row")
        join_keys += ["tile_row", "tile_column"]
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("tile_row", "tile_column")


def _key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _plan_tile_grids(
    left: DataFrame, right: DataFrame, key: str, max_tiles: int
) -> DataFrame | None:
    """Return the grid dimensions for each key that exceeds one tile, or None if no key does."""
    left_count = col("lefts")
    right_count = col("rights")
    all_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    sizes = (
        all_keys.groupBy(key)
        .agg(
            count_if("is_left").alias("lefts"),
            count_if(~col("is_left")).alias("rights"),
        )
        .withColumn(
            "work", (left_count + TILE_SIDE).cast("double") * (right_count + TILE_SIDE)
        )
    )
    hot_keys = _find_hot_keys(sizes, (2 * TILE_SIDE) ** 2)
    if hot_keys is None:
        return None
    tile_side = greatest(lit(TILE_SIDE), sqrt(col("work") / max_tiles))
    return hot_keys.select(
        key,
        _salt_bucket_count(left_count / tile_side, max_tiles).alias("tile_rows"),
        _salt_bucket_count(right_count / tile_side, max_tiles).alias("tile_columns"),
    )


def _assign_tiles(
    rows: DataFrame, grids: DataFrame, key: str, own: str, across: str
) -> DataFrame:
    salted = rows.join(broadcast(grids), key, "left")
    salted = salted.withColumn(own, _assign_salt(col(f"{own}s"), rows))
    return salted.select(
        *rows.columns, own, _explode_salts(col(f"{across}s")).alias(across)
    )


def _find_hot_keys(sizes: DataFrame, threshold: int) -> DataFrame | None:
    """Return the top keys by ``work``, or None if no key exceeds ``threshold``.

    The keys are collected once because both sides of a join must be salted with the same list,
    even if a source changes in the meantime.
    """
    hot_keys = (
        sizes.filter(col("work") > threshold).orderBy(desc("work")).limit(MAX_HOT_KEYS)
    )
    collected = hot_keys.toArrow()
    return (
        sizes.sparkSession.createDataFrame(collected, sizes.schema)
        if collected
        else None
    )


def _salt_bucket_count(target_buckets: Column, max_buckets: int) -> Column:
    return greatest(lit(1), least(ceil(target_buckets), lit(max_buckets))).cast("int")


def _assign_salt(num_buckets: Column, rows: DataFrame) -> Column:
    return (
        when(num_buckets > 1, pmod(row_salt(rows.columns), num_buckets))
        .otherwise(0)
        .cast("int")
    )


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), coalesce(num_buckets, lit(1)) - 1))
