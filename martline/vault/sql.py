"""DuckDB reference queries that the tests use to verify the results of the vault jobs."""

_LOADED_CTE = """
    loaded AS (
        SELECT msg_seq, msg_ts, object_type, payload.id AS order_id, payload.date AS order_dt,
            payload.cost AS cost, payload.payment AS payment, payload.status AS status,
            payload.user.id AS user_id, payload.user.name AS username,
            payload.user.login AS userlogin, payload.restaurant.id AS restaurant_id,
            payload.restaurant.name AS restaurant_name, payload.products AS products, 0 AS line_no
        FROM enriched_order_messages
        WHERE payload.id IS NOT NULL AND payload.user.id IS NOT NULL
            AND payload.restaurant.id IS NOT NULL
            AND len([p FOR p IN payload.products IF p.id IS NULL OR p.category IS NULL]) = 0),
    lines AS (
        SELECT *, entry.id AS product_id, entry.name AS product_name,
            entry.category AS category_name, entry.quantity AS quantity
        FROM (
            SELECT * EXCLUDE (products, line_no), unnest(products) AS entry,
                generate_subscripts(products, 1)::INT AS line_no
            FROM loaded))
"""

_BUSINESS_KEYS = {
    "user": "user_id",
    "product": "product_id",
    "category": "category_name",
    "restaurant": "restaurant_id",
    "order": "order_id",
}


def _hash_key_sql(table: str, *parts: str) -> str:
    return f"left(sha256(concat_ws('|', '{table}', {', '.join(parts)})), 32)"


def _hub_key_sql(entity: str) -> str:
    return _hash_key_sql(f"h_{entity}", _BUSINESS_KEYS[entity])


def _latest_per_key_sql(source: str, keys: str) -> str:
    order_by = "ORDER BY msg_seq DESC, line_no DESC"
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} {order_by}) = 1)"


def _table(name: str, source: str, entities: list[str], *attributes: str) -> str:
    columns = [f"{_hub_key_sql(entity)} AS h_{entity}_pk" for entity in entities]
    if not name.startswith("h_"):
        columns.insert(
            0,
            f"{_hash_key_sql(name, *map(_hub_key_sql, entities))} AS hk_{name[2:]}_pk",
        )
    keys = ", ".join(_BUSINESS_KEYS[entity] for entity in entities)
    select_list = ", ".join([*columns, keys, *attributes])
    return f"WITH {_LOADED_CTE} SELECT {select_list}, msg_ts AS load_dt FROM {_latest_per_key_sql(source, keys)}"


USER_HUB = _table("h_user", "loaded", ["user"])
PRODUCT_HUB = _table("h_product", "lines", ["product"])
CATEGORY_HUB = _table("h_category", "lines", ["category"])
RESTAURANT_HUB = _table("h_restaurant", "loaded", ["restaurant"])
ORDER_HUB = _table("h_order", "loaded", ["order"], "order_dt")
ORDER_PRODUCT_LINK = _table("l_order_product", "lines", ["order", "product"])
ORDER_USER_LINK = _table("l_order_user", "loaded", ["order", "user"])
PRODUCT_RESTAURANT_LINK = _table(
    "l_product_restaurant", "lines", ["product", "restaurant"]
)
PRODUCT_CATEGORY_LINK = _table("l_product_category", "lines", ["product", "category"])
USER_NAMES = _table("s_user_names", "loaded", ["user"], "username", "userlogin")
PRODUCT_NAMES = _table("s_product_names", "lines", ["product"], "product_name AS name")
RESTAURANT_NAMES = _table(
    "s_restaurant_names", "loaded", ["restaurant"], "restaurant_name AS name"
)
ORDER_COSTS = _table("s_order_cost", "loaded", ["order"], "cost", "payment")
ORDER_STATUSES = _table("s_order_status", "loaded", ["order"], "status")

ORDER_LINES_WITH_KEYS = f"""
    WITH {_LOADED_CTE}
    SELECT msg_seq, line_no, order_id AS object_id, object_type, user_id, product_id, product_name,
        category_name, quantity, {_hub_key_sql("order")} AS h_order_pk,
        {_hub_key_sql("user")} AS h_user_pk, {_hub_key_sql("product")} AS h_product_pk,
        {_hub_key_sql("category")} AS h_category_pk
    FROM lines
"""

MESSAGES_WITH_KEYS = f"""
    WITH {_LOADED_CTE}
    SELECT msg_seq,
        to_json(struct_pack(object_id := order_id, object_type, payload := struct_pack(
            order_id := {_hub_key_sql("order")}, user_id := {_hub_key_sql("user")},
            products := [
                struct_pack(
                    category_id := {_hash_key_sql("h_category", "p.category")}, category_name := p.category,
                    product_id := {_hash_key_sql("h_product", "p.id")}, product_name := p.name,
                    quantity := p.quantity)
                FOR p IN products])))::VARCHAR AS value
    FROM loaded
"""

SKIPPED_MESSAGES = f"""
    WITH {_LOADED_CTE}
    SELECT msg_seq, msg_ts,
        CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN payload.id IS NULL THEN 'no_order_id'
            WHEN payload.user.id IS NULL THEN 'no_user'
            WHEN payload.restaurant.id IS NULL THEN 'no_restaurant'
            WHEN payload.products IS NULL THEN 'no_products'
            WHEN len([p FOR p IN payload.products IF p.id IS NULL]) > 0 THEN 'no_product_id'
            ELSE 'no_category'
        END AS reason
    FROM enriched_order_messages ANTI JOIN loaded USING (msg_seq)
"""

_TABLE_KEYS = {
    "h_user": ("loaded", "user_id"),
    "h_product": ("lines", "product_id"),
    "h_category": ("lines", "category_name"),
    "h_restaurant": ("loaded", "restaurant_id"),
    "h_order": ("loaded", "order_id"),
    "l_order_product": ("lines", "order_id, product_id"),
    "l_order_user": ("loaded", "order_id, user_id"),
    "l_product_restaurant": ("lines", "product_id, restaurant_id"),
    "l_product_category": ("lines", "product_id, category_name"),
    "s_user_names": ("loaded", "user_id"),
    "s_product_names": ("lines", "product_id"),
    "s_restaurant_names": ("loaded", "restaurant_id"),
    "s_order_cost": ("loaded", "order_id"),
    "s_order_status": ("loaded", "order_id"),
}

MERGE_COUNTS = f"WITH {_LOADED_CTE}" + "UNION ALL".join(f"""
    SELECT '{name}' AS vault_table, count(*) FILTER (NOT early) AS inserted_rows,
        count(*) FILTER (early AND late) AS updated_rows,
        count(*) FILTER (NOT late) AS untouched_rows, count(*) AS total_rows,
        0::BIGINT AS changed_surrogates
    FROM (
        SELECT min(msg_ts) < '2023-12-22' AS early, max(msg_ts) >= '2023-12-22' AS late
        FROM {source} GROUP BY {keys})
    """ for name, (source, keys) in _TABLE_KEYS.items())

_HUBS_BY_TABLE = {
    name: [f"h_{entity}" for entity in name.split("_")[1 : 3 if name[0] == "l" else 2]]
    for name in _TABLE_KEYS
}

_DUMP = """
    dump AS (
        SELECT *, natural_key AS part_1, '' AS part_2 FROM stored_hubs WHERE vault_table[1] = 'h'
        UNION ALL BY NAME
        SELECT *, left_pk AS part_1, right_pk AS part_2 FROM stored_links WHERE vault_table[1] = 'l'
        UNION ALL BY NAME
        SELECT *, hub_pk AS part_1, '' AS part_2 FROM stored_satellites WHERE vault_table[1] = 's')
"""

HUB_COVERAGE = f"WITH {_DUMP}" + "UNION ALL".join(
    f"""
    SELECT '{name}' AS vault_table, '{hub}' AS hub, count(row_id) AS stored_rows,
        count(*) FILTER (row_pk IS NULL) AS orphan_rows,
        count(*) FILTER (row_id IS NULL) AS unused_hub_keys
    FROM (SELECT row_id, part_{position} AS reference FROM dump WHERE vault_table = '{name}')
    FULL JOIN (SELECT DISTINCT row_pk FROM dump WHERE vault_table = '{hub}' AND row_pk IS NOT NULL)
        ON reference = row_pk
    """
    for name, hubs in _HUBS_BY_TABLE.items()
    for position, hub in enumerate(hubs, 1)
    if hub != name
)

# For each table, maps the dump's attribute columns to the message fields that overwrite them.
_DUMP_ATTRIBUTES = {
    "h_order": {"order_dt": "order_dt"},
    "s_user_names": {"name": "username", "login": "userlogin"},
    "s_product_names": {"name": "product_name"},
    "s_restaurant_names": {"name": "restaurant_name"},
    "s_order_cost": {"cost": "cost", "payment": "payment"},
    "s_order_status": {"status": "status"},
}


def _build_migrated_table_sql(name: str) -> str:
    (source, keys), hubs = _TABLE_KEYS[name], _HUBS_BY_TABLE[name]
    attributes = _DUMP_ATTRIBUTES.get(name, {})
    natural_keys, hub_keys = [], []
    for position, hub in enumerate(hubs, 1):
        hub_lookup = f"FROM sound hub WHERE hub.vault_table = '{hub}'"
        join_key = "row_pk" if hub == name else f"part_{position}"
        natural_keys.append(
            f"(SELECT hub.part_1 {hub_lookup} AND hub.row_pk = own.{join_key})"
        )
        migrated_key = (
            f"(SELECT hub.row_pk {hub_lookup} AND hub.part_1 = key_{position})"
        )
        hub_keys.append(
            f"coalesce({migrated_key}, {_hash_key_sql(hub, f'key_{position}')})"
        )
    old_keys = [*natural_keys, "''"]
    new_keys = [*keys.split(", "), "''"]
    merged_columns = "".join(
        f", if(msg_seq IS NULL, old.{dump_column}, new.{message_field}) AS {dump_column}"
        for dump_column, message_field in {"load_dt": "msg_ts", **attributes}.items()
    )
    return f"""
        SELECT '{name}' AS vault_table, *,
            coalesce(kept_pk, {hub_keys[0] if name in hubs else _hash_key_sql(name, *hub_keys)}) AS row_pk
        FROM (
            SELECT key_1, key_2, old.row_pk AS kept_pk {merged_columns}
            FROM (
                FROM (
                    SELECT *, {old_keys[0]} AS key_1, {old_keys[1]} AS key_2
                    FROM sound own WHERE vault_table = '{name}')
                WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL) old
            FULL JOIN (
                SELECT *, {new_keys[0]}::VARCHAR AS key_1, {new_keys[1]} AS key_2
                FROM {_latest_per_key_sql(source, keys)}) new USING (key_1, key_2))
    """


MIGRATED_VAULT = f"""
    WITH {_LOADED_CTE}, {_DUMP},
    sound AS (
        FROM dump
        QUALIFY row_pk IS NOT NULL AND part_1 IS NOT NULL AND part_2 IS NOT NULL
            AND row_id = min(row_id) OVER (PARTITION BY vault_table, row_pk)
            AND row_id = min(row_id) OVER (PARTITION BY vault_table, part_1, part_2)
            AND (vault_table != 'h_order' OR try_cast(part_1 AS BIGINT)::VARCHAR = part_1))
    SELECT vault_table, key_1, key_2, row_pk, kept_pk, load_dt, order_dt, name, login, cost,
        payment, status
    FROM ({"UNION ALL BY NAME".join(map(_build_migrated_table_sql, _TABLE_KEYS))})
"""

COUNTER_RECONCILIATION = f"""
    WITH {_LOADED_CTE},
    missed AS (
        FROM (
            SELECT order_id, product_name, category_name, quantity
            FROM lines WHERE msg_ts >= '2023-12-22')
        JOIN (SELECT DISTINCT order_id, user_id FROM loaded) USING (order_id)),
    served AS (FROM lines WHERE msg_ts < '2023-12-22')
    SELECT 'product' AS mart, user_id, product_id AS item_id, {_hub_key_sql("user")} AS user_pk,
        {_hub_key_sql("product")} AS item_pk, sum(coalesce(quantity, 0))::BIGINT AS order_cnt
    FROM (
        SELECT user_id, product_id, quantity FROM served
        UNION ALL
        SELECT user_id, product_id, quantity
        FROM missed JOIN (
            FROM (SELECT DISTINCT order_id, product_id FROM lines)
            JOIN (SELECT product_id, product_name FROM {_latest_per_key_sql("lines", "product_id")})
                USING (product_id)
        ) USING (order_id, product_name))
    GROUP BY ALL
    UNION ALL
    SELECT 'category', user_id, category_name, {_hub_key_sql("user")}, {_hub_key_sql("category")},
        sum(coalesce(quantity, 0))::BIGINT
    FROM (FROM served UNION ALL BY NAME FROM missed) GROUP BY ALL
"""

RESOLVED_KEYS = f"""
    WITH {_LOADED_CTE},
    menus AS (SELECT unnest(menu) AS entry FROM restaurant_documents)
    SELECT entity, natural_key, hub_pk IS NOT NULL AS found, hub_pk
    FROM (
        SELECT 'user' AS entity, user_id AS natural_key FROM user_documents
        UNION SELECT 'restaurant', restaurant_id FROM restaurant_documents
        UNION SELECT 'product', entry._id FROM menus
        UNION SELECT 'category', entry.category FROM menus)
    LEFT JOIN (
        SELECT 'user' AS entity, user_id AS natural_key, {_hub_key_sql("user")} AS hub_pk FROM loaded
        UNION SELECT 'restaurant', restaurant_id, {_hub_key_sql("restaurant")} FROM loaded
        UNION SELECT 'product', product_id, {_hub_key_sql("product")} FROM lines
        UNION SELECT 'category', category_name, {_hub_key_sql("category")} FROM lines
    ) USING (entity, natural_key)
    WHERE natural_key IS NOT NULL
"""

CURRENT_ORDERS = f"""
    WITH {_LOADED_CTE}
    SELECT pair.order_id, pair.user_id, buyer.username, latest.order_dt, latest.cost,
        latest.payment, latest.status, coalesce(product_count, 0) AS product_count,
        coalesce(category_count, 0) AS category_count
    FROM (SELECT DISTINCT order_id, user_id FROM loaded) pair
    JOIN {_latest_per_key_sql("loaded", "order_id")} latest ON latest.order_id = pair.order_id
    JOIN {_latest_per_key_sql("loaded", "user_id")} buyer ON buyer.user_id = pair.user_id
    LEFT JOIN (
        SELECT order_id, count(DISTINCT product_id) AS product_count,
            count(DISTINCT category_name) AS category_count
        FROM (SELECT DISTINCT order_id, product_id FROM lines)
        JOIN (SELECT DISTINCT product_id, category_name FROM lines) USING (product_id)
        GROUP BY ALL) counts ON counts.order_id = pair.order_id
"""

PRODUCT_COUNTERS_BY_NAME = f"""
    WITH {_LOADED_CTE}
    SELECT user_id, product_id, product_name, sum(coalesce(quantity, 0))::BIGINT AS order_cnt
    FROM (SELECT order_id, product_name, quantity FROM lines)
    JOIN (
        FROM (SELECT DISTINCT order_id, product_id FROM lines)
        JOIN (SELECT product_id, product_name FROM {_latest_per_key_sql("lines", "product_id")})
            USING (product_id)
    ) USING (order_id, product_name)
    JOIN (SELECT DISTINCT order_id, user_id FROM loaded) USING (order_id)
    GROUP BY ALL
"""

CATEGORY_COUNTERS_BY_NAME = f"""
    WITH {_LOADED_CTE}
    SELECT user_id, category_name, sum(coalesce(quantity, 0))::BIGINT AS order_cnt
    FROM (SELECT order_id, category_name, quantity FROM lines)
    JOIN (SELECT DISTINCT order_id, user_id FROM loaded) USING (order_id)
    GROUP BY ALL
"""

LINK_CONFLICTS = f"""
    WITH {_LOADED_CTE}
    SELECT link_name, subject_id, count(DISTINCT partner) AS partner_count,
        last(partner ORDER BY msg_seq, line_no) AS latest_partner
    FROM (
        SELECT 'l_order_user' AS link_name, order_id::VARCHAR AS subject_id, user_id AS partner,
            msg_seq, line_no
        FROM loaded
        UNION ALL
        SELECT 'l_product_category', product_id, category_name, msg_seq, line_no FROM lines
        UNION ALL
        SELECT 'l_product_restaurant', product_id, restaurant_id, msg_seq, line_no FROM lines)
    GROUP BY link_name, subject_id HAVING partner_count > 1
"""

STATUS_HISTORY = f"""
    WITH {_LOADED_CTE}
    SELECT order_id, (row_number() OVER versions)::INT AS version_no, status, msg_ts AS valid_from,
        lead(msg_ts) OVER versions AS valid_to, lead(msg_ts) OVER versions IS NULL AS is_current
    FROM (
        FROM loaded WINDOW arrivals AS (PARTITION BY order_id ORDER BY msg_seq)
        QUALIFY row_number() OVER arrivals = 1 OR status IS DISTINCT FROM lag(status) OVER arrivals)
    WINDOW versions AS (PARTITION BY order_id ORDER BY msg_seq)
"""

DAILY_REVENUE = f"""
    WITH {_LOADED_CTE}
    SELECT restaurant_id, order_dt::DATE AS order_day, named.restaurant_name,
        count(*) AS order_count, count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
        count(DISTINCT user_id) FILTER (status = 'CLOSED') AS buyers,
        coalesce(sum(cost) FILTER (status = 'CLOSED'), 0)::BIGINT AS cost_total,
        coalesce(sum(payment) FILTER (status = 'CLOSED'), 0)::BIGINT AS payment_total
    FROM {_latest_per_key_sql("loaded", "order_id")}
    JOIN (SELECT restaurant_id, restaurant_name FROM {_latest_per_key_sql("loaded", "restaurant_id")}) named
        USING (restaurant_id)
    WHERE order_dt IS NOT NULL GROUP BY ALL
"""
