"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """
    ids n_tokens score secrets spans word key label kept component_id decoded row group fingerprint
""".split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(num_words))


LONG_TEXT = " ".join([generate_text(4_000, "long")] * 140)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "It's  ÉTÉ, isn't IT?! We'LL see: 3.14 <|endoftext|>x <|ENDOFTEXT|> J̌ İ ΟΔΟΣ"),
    (6, "日本語のテキスト 😀 Привет, МИР! \x00\x1f\x85 é ▁x\n\n  y  "),
    (7, "the same row twice"),
    (7, "the same row twice"),
    (8, "one id"),
    (8, "one id with two different texts"),
    (None, "a row without an id"),
    (-9, "the same row twice"),
    (2**62, LONG_TEXT),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus null columns and ``CLASHING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(null_columns | extra_columns)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
