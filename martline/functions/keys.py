"""Surrogate keys and row hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnull, lit, sha2, substring, xxhash64


def surrogate_key(table: str, *parts: Column) -> Column:
    """Derive a deterministic 128-bit key, as 32 hex digits, from ``table`` and ``parts``.

    A business key maps to the same surrogate key in every task and run, so keys are stable and
    loads need no lookup. Pass either one business key or several surrogate keys, whose fixed
    length keeps the concatenation unambiguous.
    """
    hash_input = concat_ws("|", lit(table), *(part.cast("string") for part in parts))
    return substring(sha2(hash_input, 256), 1, 32)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, reflects which columns are null."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
