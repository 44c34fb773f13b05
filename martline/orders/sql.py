"""DuckDB reference queries that define the expected output of the order staging jobs in tests."""

from martline.functions.sql import json_integer, json_object, json_text, strict_time

_MESSAGES = f"""
    messages AS (
        SELECT msg_seq, msg_ts, msg_value, doc,
            {json_integer("doc", "object_id")} AS object_id,
            {json_text("doc", "object_type")} AS object_type,
            {strict_time(json_text("doc", "sent_dttm"))} AS sent_dttm,
            {json_text("doc", "payload.user.id")} AS user_id,
            {json_text("doc", "payload.restaurant.id")} AS restaurant_id,
            {json_text("doc", "payload.date")} AS order_date,
            {json_integer("doc", "payload.cost")} AS cost,
            {json_integer("doc", "payload.payment")} AS payment,
            {json_text("doc", "payload.final_status")} AS status,
            CASE WHEN json_type(doc, '$.payload.order_items') = 'ARRAY'
                THEN json_extract(doc, '$.payload.order_items[*]') END AS items
        FROM (SELECT *, {json_object("msg_value")} AS doc FROM order_messages)),
    lines AS (
        SELECT *, {json_text("item", "id")} AS product_id,
            {json_integer("item", "price")} AS price, {json_integer("item", "quantity")} AS quantity
        FROM (
            SELECT * EXCLUDE (msg_value, doc, items), unnest(items) AS item,
                generate_subscripts(items, 1)::INT AS line_no
            FROM messages))
"""


def _menu_items_sql(menu_filter: str) -> str:
    return f"""
        SELECT restaurant_id, entry._id AS product_id, name AS restaurant_name,
            entry.name AS product_name, entry.category AS category, menu_position,
            (count(*) OVER same_item)::INT AS entry_count
        FROM (
            SELECT restaurant_id, name, unnest(menu) AS entry,
                generate_subscripts(menu, 1)::INT AS menu_position
            FROM restaurant_documents)
        WHERE entry._id IS NOT NULL AND {menu_filter}
        WINDOW same_item AS (PARTITION BY restaurant_id, entry._id)
        QUALIFY menu_position = min(menu_position) OVER same_item
    """


def validated_orders_sql(menu_filter: str = "true") -> str:
    """Build a subquery that adds names, products and a rejection reason to every message.

    Products are resolved against the menu entries that match ``menu_filter``.
    """
    return f"""(
        WITH {_MESSAGES},
        resolved AS (
            SELECT msg_seq, bool_or(menu_position IS NULL) AS has_unknown_item,
                list(struct_pack(id := product_id, price, quantity, name := product_name, category)
                    ORDER BY line_no) AS products
            FROM lines LEFT JOIN ({_menu_items_sql(menu_filter)}) USING (restaurant_id, product_id)
            GROUP BY msg_seq)
        SELECT m.*, u.name AS user_name, r.name AS restaurant_name,
            coalesce(products, []) AS products,
            CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN object_id IS NULL THEN 'no_object_id'
                WHEN u.user_id IS NULL THEN 'unknown_user'
                WHEN r.restaurant_id IS NULL THEN 'unknown_restaurant'
                WHEN items IS NULL THEN 'no_items'
                WHEN has_unknown_item THEN 'unknown_item'
            END AS reason
        FROM messages m
        LEFT JOIN user_documents u ON u.user_id = m.user_id
        LEFT JOIN restaurant_documents r ON r.restaurant_id = m.restaurant_id
        LEFT JOIN resolved USING (msg_seq)
    )"""


MENU_ITEMS = _menu_items_sql("true")

ENRICHED_ORDERS = f"""
    SELECT msg_seq, object_id, object_type, order_date, cost, payment, status, restaurant_id,
        restaurant_name, user_id, user_name, products
    FROM {validated_orders_sql()} WHERE reason IS NULL
"""

QUARANTINED_ORDERS = f"""
    SELECT msg_seq, object_id, reason, msg_value AS raw_value
    FROM {validated_orders_sql()} WHERE reason IS NOT NULL
"""

REPUBLISHED_ORDERS = f"""
    SELECT object_id, msg_seq,
        to_json(struct_pack(object_id, object_type, payload := struct_pack(
            id := object_id, "date" := order_date, cost, payment, status,
            restaurant := struct_pack(id := restaurant_id, name := restaurant_name),
            "user" := struct_pack(id := user_id, name := user_name), products)))::VARCHAR AS value
    FROM (FROM {validated_orders_sql()} QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY object_id))
    WHERE reason IS NULL
"""

LATEST_EVENTS = f"""
    WITH {_MESSAGES}
    SELECT object_id, msg_seq, object_type, sent_dttm,
        nullif(json_extract(doc, '$.payload')::VARCHAR, 'null') AS payload
    FROM messages WHERE object_id IS NOT NULL
    QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY object_id)
"""

ORDER_LINES = f"""
    WITH {_MESSAGES}
    SELECT msg_seq, line_no, object_id, user_id, restaurant_id, status,
        {strict_time("order_date")} AS order_dt, product_id, price, quantity,
        try_cast(price::HUGEINT * quantity AS BIGINT) AS line_amount
    FROM lines
"""

MISSING_KEYS = f"""
    WITH {_MESSAGES}
    SELECT kind, missing_id, menu_of, count(DISTINCT msg_seq) AS blocked_messages,
        min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
    FROM (
        SELECT 'user' AS kind, user_id AS missing_id, '' AS menu_of, msg_seq, msg_ts
        FROM messages ANTI JOIN user_documents USING (user_id)
        UNION ALL
        SELECT 'restaurant', restaurant_id, '', msg_seq, msg_ts
        FROM messages ANTI JOIN restaurant_documents USING (restaurant_id)
        UNION ALL
        SELECT 'menu_item', product_id, restaurant_id, msg_seq, msg_ts
        FROM lines SEMI JOIN restaurant_documents USING (restaurant_id)
        ANTI JOIN ({MENU_ITEMS}) USING (restaurant_id, product_id))
    WHERE missing_id IS NOT NULL GROUP BY ALL
"""

STALE_OVERWRITES = f"""
    WITH {_MESSAGES}
    SELECT object_id, kept.msg_seq AS stored_seq, kept.sent_dttm AS stored_sent,
        kept.status AS stored_status, newest.msg_seq AS newest_seq,
        newest.sent_dttm AS newest_sent, newest.status AS newest_status
    FROM (FROM messages QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY object_id)) kept
    JOIN (
        FROM messages WHERE sent_dttm IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY sent_dttm DESC, msg_seq DESC) = 1
    ) newest USING (object_id)
    WHERE kept.sent_dttm < newest.sent_dttm
"""

HOURLY_INTAKE = f"""
    WITH {_MESSAGES}
    SELECT date_trunc('hour', sent_dttm) AS sent_hour, count(*) AS messages,
        count(DISTINCT object_id) AS distinct_orders,
        count(*) FILTER (delay > 3600) AS late_messages, max(delay) AS max_delay_seconds
    FROM (SELECT *, date_diff('second', sent_dttm, msg_ts) AS delay FROM messages)
    WHERE object_id IS NOT NULL AND sent_dttm IS NOT NULL GROUP BY ALL
"""
