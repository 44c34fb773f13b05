"""Dashboard metrics and reconciliation checks built on the counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, max_by, struct, when

from martline.counters.marts import ENTRY_ORDER, PRODUCT_MART
from martline.functions.aggregates import total
from martline.operators.latest import top_per_key


def find_mismatched_users(entries: DataFrame) -> DataFrame:
    """Return users whose totals differ between the product and category counters."""
    agg_exprs = []
    for item in ("product", "category"):
        quantity = when(col(f"{item}_id").isNotNull(), col("quantity"))
        item_count = count_distinct(f"{item}_id")
        agg_exprs += [
            total(quantity).alias(f"{item}_total"),
            item_count.alias(f"{item}_counters"),
        ]
    return (
        entries.groupBy("user_id")
        .agg(*agg_exprs)
        .filter("product_total != category_total")
        .selectExpr(
            "user_id",
            "product_total",
            "category_total",
            "product_total - category_total AS difference",
            "product_counters",
            "category_counters",
        )
    )


def popular_products(entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products per category by buyer count, then quantity, then lowest ID."""
    deltas = PRODUCT_MART.additions(
        entries.filter("category_id IS NOT NULL"), "category_id"
    )
    products = (
        PRODUCT_MART.fold(deltas, "category_id")
        .groupBy("category_id", "product_id")
        .agg(
            max_by("product_name", struct(*ENTRY_ORDER)).alias("product_name"),
            count("*").alias("buyers"),
            F.sum("order_cnt").alias("total_quantity"),
        )
    )
    order_by = [desc("buyers"), desc("total_quantity"), "product_id"]
    ranked = top_per_key(products, ["category_id"], order_by, top_n, "popularity_rank")
    return ranked.withColumn("total_quantity", col("total_quantity").try_cast("bigint"))


def category_shares(entries: DataFrame) -> DataFrame:
    """Return each category's latest non-null name, buyer count, quantity and share of all buyers."""
    entries = entries.filter("category_id IS NOT NULL")
    name_sort_key = when(col("category_name").isNotNull(), struct(*ENTRY_ORDER))
    total_buyers = entries.select(count_distinct("user_id")).scalar()
    return (
        entries.groupBy("category_id")
        .agg(
            max_by("category_name", name_sort_key).alias("category_name"),
            count_distinct("user_id").alias("buyers"),
            total("quantity").alias("total_quantity"),
        )
        .withColumn("buyer_share", col("buyers") / total_buyers)
    )


def favourite_categories(counters: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each user's ``top_n`` categories and quantity shares, using positive counters only."""
    positive_counters = counters.filter("order_cnt > 0").drop(*ENTRY_ORDER)
    order_by = [desc("order_cnt"), "category_id"]
    user_totals = positive_counters.groupBy("user_id").agg(
        F.sum("order_cnt").alias("user_total")
    )
    return (
        top_per_key(positive_counters, ["user_id"], order_by, top_n, "favourite_rank")
        .join(user_totals, "user_id")
        .withColumn(
            "quantity_share", col("order_cnt").cast("double") / col("user_total")
        )
        .withColumn("order_cnt", col("order_cnt").try_cast("bigint"))
        .drop("user_total")
    )
