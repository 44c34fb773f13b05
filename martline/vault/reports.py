"""Reports on vault loads and their source orders."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from martline.functions.aggregates import total
from martline.operators.history import build_validity_periods
from martline.operators.latest import latest_per_key
from martline.sinks.keyed import KeyedTable
from martline.vault import model
from martline.vault.model import VaultTable
from martline.vault.store import Vault
from martline.vault.takeover import VaultDump

# Links expected to be many-to-one from their first entity to their second.
SINGLE_PARTNER_LINKS = (
    model.L_ORDER_USER,
    model.L_PRODUCT_CATEGORY,
    model.L_PRODUCT_RESTAURANT,
)


def merge_report(vault: Vault, load: str) -> DataFrame:
    """Count the rows that the latest ``load`` inserted, updated and left untouched per table.

    ``changed_surrogates`` counts the existing rows whose surrogate key the load changed.
    """

    def union_table_keys(
        read_fn: Callable[[KeyedTable], DataFrame], pk_alias: str
    ) -> DataFrame:
        return _union_all(
            read_fn(keyed_table).select(
                lit(table.name).alias("vault_table"),
                array(*(col(key).cast("string") for key in table.business_keys)).alias(
                    "key"
                ),
                col(table.primary_key).alias(pk_alias),
            )
            for table, keyed_table in vault.stored.items()
        )

    existing = union_table_keys(
        lambda keyed_table: keyed_table.read(before=load), "held"
    )
    incoming = union_table_keys(lambda keyed_table: keyed_table.changes(load), "loaded")
    joined = existing.join(incoming, ["vault_table", "key"], "full")
    in_existing = col("held").isNotNull()
    in_incoming = col("loaded").isNotNull()
    return _group_including_empty(
        joined, ["vault_table"], [(table.name,) for table in vault.stored]
    ).agg(
        count_if(in_incoming & ~in_existing).alias("inserted_rows"),
        count_if(in_incoming & in_existing).alias("updated_rows"),
        count_if(in_existing & ~in_incoming).alias("untouched_rows"),
        count_if(in_existing | in_incoming).alias("total_rows"),
        count_if(col("held") != col("loaded")).alias("changed_surrogates"),
    )


def integrity_report(vault: Vault | VaultDump) -> DataFrame:
    """Check the referential integrity of every link and satellite against its hubs.

    For each table and hub, count ``stored_rows``, ``orphan_rows`` (key missing from the hub) and
    ``unused_hub_keys`` (not referenced by any row). Orphans indicate an incomplete or lost load;
    an unused key can be harmless, such as an order without products.
    """
    foreign_keys = [
        (table, model.HUB_BY_ENTITY[entity])
        for table in model.LINKS + model.SATELLITES
        for entity in table.entities
    ]
    table_dfs = {table: vault.read(table) for table in model.TABLES}

    def select_hub_keys(
        source: VaultTable, table: VaultTable, hub: VaultTable
    ) -> DataFrame:
        return table_dfs[source].selectExpr(
            f"'{table.name}' AS vault_table",
            f"'{hub.name}' AS hub",
            f"{hub.primary_key} AS hub_pk",
            f"{source is hub} AS in_hub",
        )

    reference_counts = (
        _union_all(
            select_hub_keys(source, *pair) for pair in foreign_keys for source in pair
        )
        .filter("hub_pk IS NOT NULL OR NOT in_hub")
        .groupBy("vault_table", "hub", "hub_pk")
        .agg(count_if(~col("in_hub")).alias("uses"), bool_or("in_hub").alias("in_hub"))
    )
    groups = [(table.name, hub.name) for table, hub in foreign_keys]
    return _group_including_empty(reference_counts, ["vault_table", "hub"], groups).agg(
        total("uses").alias("stored_rows"),
        total(when(~col("in_hub"), col("uses"))).alias("orphan_rows"),
        count_if(col("uses") == 0).alias("unused_hub_keys"),
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _group_including_empty(
    df: DataFrame, columns: list[str], groups: list[tuple[str, ...]]
) -> GroupedData:
    """Group ``df``, adding a null placeholder row to each of ``groups`` so empty groups appear."""
    group_keys = [struct(*map(lit, group)) for group in groups]
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*group_keys))
    )
    return df.unionByName(
        placeholders.toDF(*columns), allowMissingColumns=True
    ).groupBy(*columns)


def find_link_conflicts(orders: DataFrame) -> DataFrame:
    """Find orders and products that violate a many-to-one link, causing fan-out in vault joins."""
    stack_args = ", ".join(
        f"'{link.name}', string({link.business_keys[0]}), {link.business_keys[1]}"
        for link in SINGLE_PARTNER_LINKS
    )
    stack_expr = f"stack({len(SINGLE_PARTNER_LINKS)}, {stack_args}) AS (link_name, subject_id, partner)"
    return (
        orders.selectExpr("*", "posexplode_outer(products) AS (line_no, product)")
        .selectExpr(
            "*", "product.id AS product_id", "product.category AS category_name"
        )
        .selectExpr("struct(msg_seq, line_no) AS arrival", stack_expr)
        .filter("subject_id IS NOT NULL")
        .groupBy("link_name", "subject_id", "partner")
        .agg(F.max("arrival").alias("arrival"))
        .groupBy("link_name", "subject_id")
        .agg(
            count("*").alias("partner_count"),
            max_by("partner", "arrival").alias("latest_partner"),
        )
        .filter(col("partner_count") > 1)
    )


def status_history(orders: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of order statuses. The satellite keeps only the latest."""
    periods = build_validity_periods(
        orders, "order_id", order="msg_seq", value="status", time="msg_ts"
    )
    return periods.withColumn("is_current", col("valid_to").isNull())


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, cancellations, buyers and revenue per restaurant and day.

    Only the latest version of each order is counted.
    """
    order_versions = orders.select(
        "order_id",
        "msg_seq",
        "restaurant_id",
        "order_dt",
        "status",
        "user_id",
        "cost",
        "payment",
    )
    is_closed = col("status") == "CLOSED"
    daily_totals = (
        latest_per_key(order_versions, ["order_id"])
        .filter(col("order_dt").isNotNull())
        .groupBy("restaurant_id", col("order_dt").cast("date").alias("order_day"))
        .agg(
            count("*").alias("order_count"),
            count_if(col("status") == "CANCELLED").alias("cancelled_count"),
            count_distinct(when(is_closed, col("user_id"))).alias("buyers"),
            total(when(is_closed, col("cost"))).alias("cost_total"),
            total(when(is_closed, col("payment"))).alias("payment_total"),
        )
    )
    restaurant_names = orders.select("restaurant_id", "restaurant_name", "msg_seq")
    return daily_totals.join(
        latest_per_key(restaurant_names, ["restaurant_id"]), "restaurant_id"
    ).select("restaurant_id", "order_day", "restaurant_name", *daily_totals.columns[2:])
