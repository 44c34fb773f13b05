"""Views and lookup queries over the stored vault tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline, lit

from martline.operators.joins import fan_out_join, look_up
from martline.operators.latest import latest_per_key
from martline.vault import model
from martline.vault.store import Vault
from martline.workspace import materialized

CATALOGUE_HUBS = (model.H_USER, model.H_RESTAURANT, model.H_PRODUCT, model.H_CATEGORY)

CURRENT_ORDER_TABLES = (
    model.H_ORDER,
    model.L_ORDER_USER,
    model.L_ORDER_PRODUCT,
    model.L_PRODUCT_CATEGORY,
    model.S_USER_NAMES,
    model.S_ORDER_COST,
    model.S_ORDER_STATUS,
)
PRODUCT_COUNTER_TABLES = (
    model.L_ORDER_USER,
    model.L_ORDER_PRODUCT,
    model.S_PRODUCT_NAMES,
)
CATEGORY_COUNTER_TABLES = (
    model.L_ORDER_USER,
    model.L_ORDER_PRODUCT,
    model.L_PRODUCT_CATEGORY,
)


def extract_catalogue_keys(users_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
    """Return the distinct ``entity`` and ``natural_key`` pairs in the lookup documents."""
    menu_items_df = restaurants_df.select(inline("menu"))
    return (
        users_df.selectExpr("'user' AS entity", "user_id AS natural_key")
        .union(restaurants_df.selectExpr("'restaurant'", "restaurant_id"))
        .union(
            menu_items_df.selectExpr("stack(2, 'product', _id, 'category', category)")
        )
        .dropna()
        .distinct()
    )


def resolve_keys(requests_df: DataFrame, vault: Vault) -> DataFrame:
    """Add ``found`` and ``hub_pk`` for each ``entity`` and ``natural_key``. Hubs are only read."""
    hub_dfs = [
        vault.read(hub).select(
            lit(hub.entities[0].name).alias("entity"),
            col(hub.business_keys[0]).cast("string").alias("natural_key"),
            col(hub.primary_key).alias("hub_pk"),
        )
        for hub in model.HUBS
        if hub in vault.stored
    ]
    resolved_df = requests_df.join(
        reduce(DataFrame.union, hub_dfs), ["entity", "natural_key"], "left"
    )
    return resolved_df.select(
        *requests_df.columns, col("hub_pk").isNotNull().alias("found"), "hub_pk"
    )


def _get_order_categories(vault: Vault) -> DataFrame:
    """Pair each order with every category that any of its products was ever sold under."""
    products_df = vault.read(model.L_ORDER_PRODUCT).select("order_id", "product_id")
    categories_df = vault.read(model.L_PRODUCT_CATEGORY).selectExpr(
        "product_id", "category_name", "h_category_pk AS category_id"
    )
    joined_df = fan_out_join(products_df, categories_df, "product_id", few_matches=True)
    return joined_df.drop("product_id").distinct()


def _count_per_order(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("order_id").agg(count("*").alias(count_column))


def get_current_orders(vault: Vault) -> DataFrame:
    """Return one denormalized row per order and linked user, with the latest attributes."""
    fact_dfs = [
        vault.read(model.H_ORDER).select("order_id", "order_dt"),
        vault.read(model.S_ORDER_COST).select("order_id", "cost", "payment"),
        vault.read(model.S_ORDER_STATUS).select("order_id", "status"),
        _count_per_order(vault.read(model.L_ORDER_PRODUCT), "product_count"),
        _count_per_order(_get_order_categories(vault), "category_count"),
    ]
    orders_df = reduce(lambda acc, df: acc.join(df, "order_id", "left"), fact_dfs)
    buyers_df = vault.read(model.L_ORDER_USER).select("order_id", "user_id")
    names_df = vault.read(model.S_USER_NAMES).select("user_id", "username")
    return (
        look_up(
            look_up(buyers_df, names_df, "user_id", "left"),
            orders_df,
            "order_id",
            counted=buyers_df,
        )
        .fillna(0, ["product_count", "category_count"])
        .select("order_id", "user_id", "username", *orders_df.columns[1:])
    )


def product_entries(requests_df: DataFrame, vault: Vault) -> DataFrame:
    """Build counter entries from order lines identified only by ``order_id`` and ``product_name``.

    Used for messages without surrogate keys. A line counts for every user linked to its order
    and for every linked product whose current name matches. The entries identify users and items
    by hub key, as the counter service's messages do.
    """
    product_id_expr = "h_product_pk AS product_id"
    names_df = vault.read(model.S_PRODUCT_NAMES).selectExpr(
        product_id_expr, "name AS product_name"
    )
    products_df = vault.read(model.L_ORDER_PRODUCT).selectExpr(
        "order_id", product_id_expr
    )
    join_keys = ["order_id", "product_name"]
    enriched_df = look_up(products_df, names_df.dropna(), "product_id")
    return _join_order_users(
        look_up(enriched_df, _sum_quantities(requests_df, join_keys), join_keys), vault
    )


def category_entries(requests_df: DataFrame, vault: Vault) -> DataFrame:
    """Build counter entries from order lines identified only by ``order_id`` and ``category_name``.

    A line counts once per linked user, regardless of how many of the order's products belong to
    its category. It is dropped if none do.
    """
    join_keys = ["order_id", "category_name"]
    matched_df = _sum_quantities(requests_df, join_keys).join(
        _get_order_categories(vault), join_keys
    )
    return _join_order_users(matched_df, vault)


def _sum_quantities(requests_df: DataFrame, group_keys: list[str]) -> DataFrame:
    lines_df = requests_df.select(*group_keys, "quantity", "msg_seq", "line_no")
    return latest_per_key(
        lines_df, group_keys, order=["msg_seq", "line_no"], sums=["quantity"]
    )


def _join_order_users(matched_df: DataFrame, vault: Vault) -> DataFrame:
    buyers_df = vault.read(model.L_ORDER_USER).selectExpr(
        "order_id", "h_user_pk AS user_id"
    )
    return fan_out_join(
        materialized(matched_df), buyers_df, "order_id", few_matches=True
    )
