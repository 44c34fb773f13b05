"""Transformations on the subscriber table, which maps clients to restaurants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def distinct_subscriptions(subscribers: DataFrame) -> DataFrame:
    """Deduplicate by client and restaurant, returning the lowest ``id`` and source row count."""
    return subscribers.groupBy("client_id", "restaurant_id").agg(
        F.min("id").alias("id"), count("*").alias("source_rows")
    )


def audience_sizes(subscribers: DataFrame) -> DataFrame:
    """Count distinct clients per restaurant.

    ``subscribers`` counts null client IDs as one client; ``known_clients`` excludes them.
    """
    return (
        distinct_subscriptions(subscribers.filter(col("restaurant_id").isNotNull()))
        .groupBy("restaurant_id")
        .agg(count("*").alias("subscribers"), count("client_id").alias("known_clients"))
    )


def preview_subscribers(subscribers: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows by ``id`` to confirm that a source is readable."""
    return subscribers.orderBy("id").limit(num_rows)
