"""Product recommendations based on co-purchase clustering.

Products that are ordered together are clustered into a group (the ``shelf`` column), in practice
one restaurant's menu, and ranked by popularity within it. A product's score for a user is the
number of products the user has purchased from its group, times its share of that group's buyers.
If a user's groups have too few unpurchased products, the list falls back to bestsellers, which get
negative scores. No step self-joins the products of an order or cross joins users with products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, min_by, struct

from martline.operators.joins import look_up
from martline.operators.latest import top_per_key
from martline.operators.ordering import with_global_row_number
from martline.workspace import materialized

# Group IDs are cluster labels (1-based product ranks), leaving 0 for the group of all products.
BESTSELLERS_GROUP = 0
# Smoothing prior added to each group's buyer total, so tiny groups do not get inflated shares.
PRIOR_BUYERS = 5
_POSITIONS_PER_ROW = 1024


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``top_n`` unpurchased products per user as ``rec_rank``, ``product_id``, ``score``.

    If a user has purchased k products from a group, the best unpurchased ones are within its first
    k + ``top_n`` positions. Only those are scored, which gives the same result as scoring them all.
    """
    lines = purchases.select("msg_seq", "user_id", "product_id").dropna()
    user_products = materialized(lines.select("user_id", "product_id").distinct())
    buyer_counts = user_products.groupBy("product_id").agg(count("*").alias("buyers"))
    ranked = with_global_row_number(
        buyer_counts, [desc("buyers"), "product_id"], "rank"
    )
    products = materialized(
        _rank_within_groups(ranked.join(_cluster_products(lines, ranked), "rank"))
    )

    positions = products.selectExpr(
        "product_id",
        "share",
        f"stack(2, shelf, place, {BESTSELLERS_GROUP}L, rank) AS (shelf, place)",
    )
    score = expr(f"if(shelf = {BESTSELLERS_GROUP}, -place, owned * share)")
    scores = (
        look_up(
            _explode_positions(
                _select_candidate_groups(user_products, products, top_n)
            ),
            positions,
            ["shelf", "place"],
        )
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(user_products, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_per_key(
        scores, ["user_id"], [desc("score"), "product_id"], top_n, "rec_rank"
    )
    return top_products.select("user_id", "rec_rank", "product_id", "score")


def _cluster_products(lines: DataFrame, ranked: DataFrame) -> DataFrame:
    """Map each product's ``rank`` to its cluster label (``leader``), itself a product rank.

    Every product starts with its own rank as its label. A second round of label propagation
    spreads a label to products that never shared an order with the product it came from.
    """
    baskets = materialized(
        look_up(lines, ranked, "product_id").select("msg_seq", "rank")
    )
    first_round_labels = materialized(
        _propagate_labels(baskets.withColumn("leader", col("rank")))
    )
    return _propagate_labels(look_up(baskets, first_round_labels, "rank"))


def _propagate_labels(baskets: DataFrame) -> DataFrame:
    """Assign each product the label with the most votes across its orders.

    Each order votes for its most popular (lowest) label, with one vote per other line in the order.
    """
    order_window = Window.partitionBy("msg_seq")
    label = F.min("leader").over(order_window)
    votes = count("*").over(order_window) - 1
    return (
        baskets.select("rank", label.alias("leader"), votes.alias("votes"))
        .groupBy("rank", "leader")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("rank")
        .agg(min_by("leader", struct(-col("votes"), "leader")).alias("leader"))
    )


def _rank_within_groups(products: DataFrame) -> DataFrame:
    """Add the group ID (``shelf``), group size, 1-based position (``place``) and buyer ``share``."""
    numbered = with_global_row_number(
        products.withColumnRenamed("leader", "shelf"), ["shelf", "rank"], "at"
    )
    group_stats = numbered.groupBy("shelf").agg(
        F.min("at").alias("start"),
        count("*").alias("shelf_size"),
        F.sum("buyers").alias("total"),
    )
    return look_up(numbered, group_stats, "shelf").selectExpr(
        "product_id",
        "rank",
        "shelf",
        "shelf_size",
        "at - start + 1 AS place",
        f"buyers / (total + {PRIOR_BUYERS}) AS share",
    )


def _select_candidate_groups(
    user_products: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Count purchased products (``owned``) and positions to score (``places``) per user and group."""
    user_groups = materialized(
        look_up(
            user_products,
            products.select("product_id", "shelf", "shelf_size"),
            "product_id",
        )
        .groupBy("user_id", "shelf", "shelf_size")
        .agg(count("*").alias("owned"))
        .selectExpr(
            "user_id", "shelf", "owned", f"least(owned + {top_n}, shelf_size) AS places"
        )
    )
    bestseller_fallback = (
        user_groups.groupBy("user_id")
        .agg(F.sum("owned").alias("owned"), F.sum("places").alias("places"))
        .filter(f"places - owned < {top_n}")
        .selectExpr("user_id", f"{BESTSELLERS_GROUP}L", "owned", f"owned + {top_n}")
    )
    return user_groups.union(bestseller_fallback)


def _explode_positions(candidate_groups: DataFrame) -> DataFrame:
    """Explode each row into one row per ``place`` from 1 to ``places``.

    Exploding in two steps bounds the array size and avoids skew: the positions for a user with
    very many purchased products are generated across many tasks.
    """
    chunk_end = f"least(first + {_POSITIONS_PER_ROW - 1}, places)"
    return (
        candidate_groups.selectExpr(
            "*", f"explode(sequence(1, places, {_POSITIONS_PER_ROW})) AS first"
        )
        .repartition("user_id", "shelf", "first")
        .selectExpr(
            "user_id",
            "shelf",
            "owned",
            f"explode(sequence(first, {chunk_end})) AS place",
        )
    )
