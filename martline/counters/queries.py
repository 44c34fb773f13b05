"""Counter jobs that run once over a directory of exported tables.

Each function takes the session and that directory, writes any outputs to a new directory in the
shared workspace and returns the result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martline.counters import reports, service
from martline.counters.daily import change_log, merge_by_day, rebuild
from martline.counters.marts import (
    CATEGORY_MART,
    ENTRY_ORDER,
    PRODUCT_MART,
    decode_keyed,
    order_entries,
)
from martline.counters.recommendations import recommend
from martline.counters.segments import taste_segments
from martline.functions.times import time_literal
from martline.sources.dataset import Dataset
from martline.streaming.service import DRAIN
from martline.workspace import new_temp_path

KEYED_ORDERS = "keyed_order_messages"


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_entries(decode_keyed(Dataset(spark, data_dir).read(KEYED_ORDERS)))


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_entries(spark, data_dir).filter(col("quantity") > 0)


def counter_marts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counter service over the keyed topic and return the union of both marts."""
    warehouse = new_temp_path(spark, "counters")
    source = Dataset(spark, data_dir).topic(KEYED_ORDERS)
    service.start_counter_service(source, warehouse, DRAIN).awaitTermination()
    return PRODUCT_MART.listing(spark, warehouse).union(
        CATEGORY_MART.listing(spark, warehouse)
    )


def counters_once_per_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream user-product counters, counting only the latest version of each order."""
    warehouse = new_temp_path(spark, "counters")
    source = Dataset(spark, data_dir).topic(KEYED_ORDERS)
    service.start_once_per_order_service(source, warehouse, DRAIN).awaitTermination()
    return service.order_totals(spark, warehouse)


def product_counters_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user-product mart from the topic's full history."""
    warehouse = new_temp_path(spark, "counters")
    rebuild(_read_entries(spark, data_dir), PRODUCT_MART, warehouse)
    return PRODUCT_MART.read(spark, warehouse).drop(*ENTRY_ORDER)


def category_counters_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day into the user-category mart, retry the last day and return the change log."""
    warehouse = new_temp_path(spark, "counters")
    entries = _read_entries(spark, data_dir)
    merge_by_day(entries, CATEGORY_MART, warehouse)
    last_day = (
        change_log(spark, warehouse, CATEGORY_MART).agg(F.max("batch_day")).first()[0]
    )
    merge_by_day(
        entries.filter(col("msg_ts").cast("date") == last_day), CATEGORY_MART, warehouse
    )
    return change_log(spark, warehouse, CATEGORY_MART)


def counters_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose totals differ between the product and category marts."""
    return reports.find_mismatched_users(_read_entries(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each category by buyer count."""
    return reports.popular_products(_read_entries(spark, data_dir))


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's buyer count, total quantity and share of all buyers."""
    return reports.category_shares(_read_entries(spark, data_dir))


def user_favourite_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three categories by ordered quantity."""
    return reports.favourite_categories(
        CATEGORY_MART.counters(_read_entries(spark, data_dir))
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, training_cutoff: date = date(2023, 12, 7)
) -> DataFrame:
    """Recommend ten new products per user, based on purchases received before the cutoff date."""
    return recommend(
        _read_purchases(spark, data_dir).filter(
            col("msg_ts") < time_literal(training_cutoff)
        )
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of at most eight segments with similar preferences."""
    return taste_segments(_read_purchases(spark, data_dir))
