"""DuckDB reference queries that the tests use to verify the output of the counter jobs."""


def _entries_sql(messages: str) -> str:
    return f"""(
        SELECT * EXCLUDE (entry), entry.product_id AS product_id,
            entry.product_name AS product_name, entry.category_id AS category_id,
            entry.category_name AS category_name, coalesce(entry.quantity, 0) AS quantity
        FROM (
            SELECT msg_seq, msg_ts, payload.order_id AS order_id, payload.user_id AS user_id,
                unnest(payload.products) AS entry,
                generate_subscripts(payload.products, 1) AS line_no
            FROM {messages} WHERE payload.user_id IS NOT NULL)
    )"""


ENTRIES = _entries_sql("keyed_order_messages")


def _counters_sql(dimension: str) -> str:
    return f"""
        SELECT user_id, {dimension}_id, last({dimension}_name ORDER BY msg_seq, line_no) AS {dimension}_name,
            sum(quantity)::BIGINT AS order_cnt
        FROM {ENTRIES} WHERE {dimension}_id IS NOT NULL GROUP BY ALL
    """


PRODUCT_COUNTERS = _counters_sql("product")
CATEGORY_COUNTERS = _counters_sql("category")

BOTH_MARTS = f"""
    SELECT 'product' AS mart, user_id, product_id AS item_id, product_name AS item_name, order_cnt
    FROM ({PRODUCT_COUNTERS})
    UNION ALL SELECT 'category', * FROM ({CATEGORY_COUNTERS})
"""

_LATEST_VERSIONS = """(
    FROM keyed_order_messages WHERE payload.order_id IS NOT NULL
    QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY payload.order_id)
)"""

ONCE_PER_ORDER_TOTALS = f"""
    SELECT user_id, product_id, sum(quantity)::BIGINT AS total_quantity,
        count(DISTINCT order_id) AS distinct_orders
    FROM {_entries_sql(_LATEST_VERSIONS)} WHERE product_id IS NOT NULL GROUP BY ALL
"""

DAILY_CATEGORY_CHANGES = f"""
    SELECT *, (sum(added) OVER days)::BIGINT AS order_cnt, row_number() OVER days = 1 AS is_new
    FROM (
        SELECT msg_ts::DATE AS batch_day, user_id, category_id,
            last(category_name ORDER BY msg_seq, line_no) AS category_name,
            sum(quantity)::BIGINT AS added
        FROM {ENTRIES} WHERE category_id IS NOT NULL GROUP BY ALL)
    WINDOW days AS (PARTITION BY user_id, category_id ORDER BY batch_day)
"""

MISMATCHED_USERS = f"""
    SELECT user_id,
        sum(CASE WHEN product_id IS NULL THEN 0 ELSE quantity END)::BIGINT AS product_total,
        sum(CASE WHEN category_id IS NULL THEN 0 ELSE quantity END)::BIGINT AS category_total,
        product_total - category_total AS difference,
        count(DISTINCT product_id) AS product_counters,
        count(DISTINCT category_id) AS category_counters
    FROM {ENTRIES} GROUP BY user_id HAVING difference != 0
"""

POPULAR_PRODUCTS = f"""
    SELECT *, (row_number() OVER best)::INT AS popularity_rank
    FROM (
        SELECT category_id, product_id,
            last(product_name ORDER BY msg_seq, line_no) AS product_name,
            count(DISTINCT user_id) AS buyers, sum(quantity)::BIGINT AS total_quantity
        FROM {ENTRIES} WHERE category_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
    WINDOW best AS (PARTITION BY category_id ORDER BY buyers DESC, total_quantity DESC, product_id)
    QUALIFY popularity_rank <= 10
"""

CATEGORY_SHARES = f"""
    WITH taken AS (FROM {ENTRIES} WHERE category_id IS NOT NULL)
    SELECT category_id,
        last(category_name ORDER BY msg_seq, line_no) FILTER (category_name IS NOT NULL)
            AS category_name,
        count(DISTINCT user_id) AS buyers, sum(quantity)::BIGINT AS total_quantity,
        count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM taken) AS buyer_share
    FROM taken GROUP BY category_id
"""

FAVOURITE_CATEGORIES = f"""
    SELECT *,
        (row_number() OVER (PARTITION BY user_id ORDER BY order_cnt DESC, category_id))::INT
            AS favourite_rank,
        order_cnt / sum(order_cnt) OVER (PARTITION BY user_id) AS quantity_share
    FROM ({CATEGORY_COUNTERS}) WHERE order_cnt > 0 QUALIFY favourite_rank <= 3
"""

BOUGHT_QUANTITIES = f"""
    SELECT user_id, category_id, sum(quantity)::BIGINT FROM {ENTRIES}
    WHERE quantity > 0 AND category_id IS NOT NULL GROUP BY ALL
"""


def _products_bought_sql(period_filter: str) -> str:
    return f"""
        SELECT user_id, list(product_id) FROM {ENTRIES}
        WHERE quantity > 0 AND product_id IS NOT NULL AND {period_filter} GROUP BY ALL
    """


EARLIER_PURCHASES = _products_bought_sql("msg_ts < '2023-12-07'")
LATER_PURCHASES = _products_bought_sql("msg_ts >= '2023-12-07'")
