"""Schemas of the messages and source tables that the jobs read."""

# A topic record. ``msg_seq`` is the unique arrival sequence number and the only ordering key;
# ``msg_ts`` is the arrival time. All timestamps are UTC, stored without a time zone.
TOPIC_RECORD = "msg_seq bigint, msg_ts timestamp_ntz, msg_key string, msg_value string"

OFFER = """
    restaurant_id string, adv_campaign_id string, adv_campaign_content string,
    adv_campaign_owner string, adv_campaign_owner_contact string,
    adv_campaign_datetime_start bigint, adv_campaign_datetime_end bigint, datetime_created bigint
"""

ORDER_ITEM = "id string, price bigint, quantity bigint"

ORDER_ENVELOPE = "object_id bigint, object_type string, sent_dttm string"

RAW_ORDER = f"""
    {ORDER_ENVELOPE},
    payload struct<
        restaurant struct<id string>, date string, user struct<id string>,
        order_items array<struct<{ORDER_ITEM}>>, cost bigint, payment bigint, final_status string>
"""


def enriched_order_schema(date_type: str) -> str:
    """Return the enriched order schema. Its date is a string in topics, a timestamp in tables."""
    return f"""
        object_id bigint, object_type string,
        payload struct<
            id bigint, date {date_type}, cost bigint, payment bigint, status string,
            restaurant struct<id string, name string>,
            user struct<id string, name string, login string>,
            products array<struct<{ORDER_ITEM}, name string, category string>>>
    """


KEYED_ORDER = """
    object_id bigint, object_type string,
    payload struct<
        order_id string, user_id string,
        products array<struct<
            category_id string, category_name string, product_id string, product_name string,
            quantity bigint>>>
"""

TRANSACTION = """
    operation_id string, account_number_from bigint, account_number_to bigint,
    currency_code bigint, country string, status string, transaction_type string, amount bigint,
    transaction_dt timestamp_ntz
"""

SETTINGS = "id string, workflow_key string, workflow_settings string"

_ARRIVAL = "msg_seq bigint, msg_ts timestamp_ntz"


def _vault_dump_schema(columns: str) -> str:
    return f"row_id bigint, vault_table string, row_pk string, {columns}, load_dt timestamp_ntz"


SOURCE_TABLES = {
    "offer_messages": f"{_ARRIVAL}, msg_key binary, msg_value binary",
    "subscribers_restaurants": "id bigint, client_id string, restaurant_id string",
    "order_messages": f"{_ARRIVAL}, msg_value string",
    "user_documents": "user_id string, name string",
    "restaurant_documents": """
        restaurant_id string, name string,
        menu array<struct<_id string, name string, category string>>
    """,
    "enriched_order_messages": f"{_ARRIVAL}, {enriched_order_schema('timestamp_ntz')}",
    "keyed_order_messages": f"{_ARRIVAL}, {KEYED_ORDER}",
    "bank_transactions": f"{TRANSACTION}, arrived_at timestamp_ntz",
    "currency_rates": """
        date_update timestamp_ntz, currency_code bigint, currency_code_with bigint,
        currency_with_div decimal(12,6)
    """,
    "staging_csv_lines": "line_id bigint, dest_table string, csv_line string",
    "srv_wf_settings": SETTINGS,
    "stored_hubs": _vault_dump_schema("natural_key string, order_dt timestamp_ntz"),
    "stored_links": _vault_dump_schema("left_pk string, right_pk string"),
    "stored_satellites": _vault_dump_schema(
        "hub_pk string, name string, login string, cost bigint, payment bigint, status string"
    ),
}
