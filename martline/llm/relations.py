"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from martline.operators.components import connected_components
from martline.operators.joins import look_up
from martline.session import configured
from martline.workspace import materialized

# Maximum row count for broadcasting a narrow table (a few numeric columns).
NARROW_ROWS = 500_000


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(df.sparkSession, cleanup_conf):
        return materialized(df)


def left_join_skewed(df: DataFrame, table: DataFrame, on: str | list[str]) -> DataFrame:
    """Left join to a narrow, materialized lookup ``table``, splitting hot keys to handle skew."""
    return look_up(df, table, on, "left", broadcast_rows=NARROW_ROWS)


def only(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``ids_df`` on ``doc_id``.

    A small id list is broadcast to avoid shuffling the text.
    """
    return _join_on_doc_ids(docs, ids_df, "left_semi")


def without(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``ids_df`` on ``doc_id``. Rows with a null id are kept."""
    return _join_on_doc_ids(docs, ids_df, "left_anti")


def _join_on_doc_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids = stored(ids_df.select("doc_id"))
    right = broadcast(ids) if ids.count() <= NARROW_ROWS else ids
    return docs.join(right, docs["doc_id"] == ids["doc_id"], how)


def smallest_reachable(links: DataFrame, node_col: str) -> DataFrame:
    """Label each node with ``component_id``, the smallest id in its connected component.

    ``links`` must be a materialized two-column edge list.
    """
    if links.isEmpty():
        return links.toDF(node_col, "component_id")
    labels = connected_components(links, broadcast_rows=NARROW_ROWS)
    min_ids = stored(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labelled = left_join_skewed(labels, min_ids, "component")
    return stored(labelled.select(col("node").alias(node_col), "component_id"))
