"""DuckDB reference queries that give the expected results of the offer jobs in tests."""

from martline.functions.sql import json_integer, json_object, json_text

OFFERS = f"""(
    SELECT msg_seq, msg_ts, msg_key, msg_value, doc IS NOT NULL AS readable,
        {json_text("doc", "restaurant_id")} AS restaurant_id,
        {json_text("doc", "adv_campaign_id")} AS adv_campaign_id,
        {json_text("doc", "adv_campaign_content")} AS adv_campaign_content,
        {json_text("doc", "adv_campaign_owner")} AS adv_campaign_owner,
        {json_text("doc", "adv_campaign_owner_contact")} AS adv_campaign_owner_contact,
        {json_integer("doc", "adv_campaign_datetime_start")} AS adv_campaign_datetime_start,
        {json_integer("doc", "adv_campaign_datetime_end")} AS adv_campaign_datetime_end,
        {json_integer("doc", "datetime_created")} AS datetime_created
    FROM (
        SELECT *, {json_object("msg_value")} AS doc
        FROM (
            SELECT msg_seq, msg_ts, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value
            FROM offer_messages))
)"""

_SUBSCRIPTIONS = (
    "(SELECT DISTINCT restaurant_id, client_id FROM subscribers_restaurants)"
)
_ARRIVAL = "(epoch_us(msg_ts) + 500000) // 1000000"
_MESSAGE_COLUMNS = """
    restaurant_id, adv_campaign_id, adv_campaign_content, adv_campaign_owner,
    adv_campaign_owner_contact, adv_campaign_datetime_start, adv_campaign_datetime_end,
    datetime_created, client_id, trigger_datetime_created
"""


def triggers_sql(clock: str, subscriptions: str = _SUBSCRIPTIONS) -> str:
    return f"""(
        SELECT *, ({clock})::BIGINT AS trigger_datetime_created
        FROM {OFFERS} JOIN {subscriptions} USING (restaurant_id)
        WHERE adv_campaign_datetime_start < {clock} AND {clock} < adv_campaign_datetime_end
    )"""


TRIGGERS_AT_CLOCK = (
    f"SELECT msg_seq, {_MESSAGE_COLUMNS} FROM {triggers_sql('1705276800')}"
)

DECODED_OFFERS = f"SELECT * EXCLUDE (readable) FROM {OFFERS}"

TRIGGERS_ON_ARRIVAL = f"""
    SELECT msg_seq, restaurant_id, adv_campaign_id, client_id, trigger_datetime_created
    FROM {triggers_sql(_ARRIVAL)}
"""

FIRST_PUSHES = f"""
    SELECT adv_campaign_id, client_id, msg_seq, restaurant_id, trigger_datetime_created
    FROM {triggers_sql(_ARRIVAL)}
    WHERE adv_campaign_id IS NOT NULL AND client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY adv_campaign_id, client_id ORDER BY msg_seq) = 1
"""

PUSH_MESSAGES = f"""
    SELECT msg_seq, client_id,
        json_merge_patch('{{}}', to_json(struct_pack({_MESSAGE_COLUMNS})))::VARCHAR AS value
    FROM {triggers_sql("1705276800")}
"""

FEEDBACK_ROWS = f"""
    SELECT {_MESSAGE_COLUMNS}, NULL::VARCHAR AS feedback
    FROM (FROM {triggers_sql("1705276800")} UNION ALL FROM {triggers_sql("1705363200")})
"""

LAST_DAY_TRIGGERS = f"""
    SELECT msg_seq, {_MESSAGE_COLUMNS}
    FROM {triggers_sql("epoch(msg_ts::DATE + 1)::BIGINT")}
    WHERE msg_ts::DATE = (SELECT max(msg_ts)::DATE FROM offer_messages)
"""

MALFORMED_OFFERS = f"""
    SELECT msg_seq, msg_ts,
        CASE WHEN NOT readable THEN 'unreadable'
            WHEN restaurant_id IS NULL THEN 'no_restaurant'
            WHEN adv_campaign_datetime_start IS NULL OR adv_campaign_datetime_end IS NULL
                THEN 'no_period'
            WHEN adv_campaign_datetime_end <= adv_campaign_datetime_start THEN 'empty_period'
        END AS reason,
        msg_value AS raw_value
    FROM {OFFERS} WHERE reason IS NOT NULL
"""

DISTINCT_SUBSCRIPTIONS = """
    SELECT client_id, restaurant_id, min(id) AS id, count(*) AS source_rows
    FROM subscribers_restaurants GROUP BY ALL
"""

FIRST_SUBSCRIPTIONS = "SELECT * FROM subscribers_restaurants ORDER BY id LIMIT 20"

DAILY_OUTCOMES = f"""
    SELECT arrival_day, outcome, count(*) AS messages,
        sum(CASE WHEN outcome = 'delivered' THEN audience ELSE 0 END)::BIGINT AS pushes
    FROM (
        SELECT msg_ts::DATE AS arrival_day, audience,
            CASE WHEN restaurant_id IS NULL OR adv_campaign_datetime_start IS NULL
                    OR adv_campaign_datetime_end IS NULL THEN 'invalid'
                WHEN adv_campaign_datetime_start >= {_ARRIVAL} THEN 'not_started'
                WHEN adv_campaign_datetime_end <= {_ARRIVAL} THEN 'expired'
                WHEN audience IS NULL THEN 'no_subscribers'
                ELSE 'delivered'
            END AS outcome
        FROM {OFFERS}
        LEFT JOIN (SELECT restaurant_id, count(*) AS audience FROM {_SUBSCRIPTIONS} GROUP BY ALL)
            USING (restaurant_id))
    GROUP BY ALL
"""

CAMPAIGN_REACH = f"""
    SELECT adv_campaign_id, restaurant_id, adv_campaign_content,
        adv_campaign_datetime_end - 1705276800 AS seconds_left,
        (SELECT count(DISTINCT client_id) FROM subscribers_restaurants s
            WHERE s.restaurant_id = latest.restaurant_id) AS reach
    FROM (
        FROM {OFFERS} WHERE adv_campaign_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY adv_campaign_id ORDER BY msg_seq DESC) = 1) latest
    WHERE adv_campaign_datetime_start < 1705276800 AND 1705276800 < adv_campaign_datetime_end
"""

EXACT_AUDIENCES = f"""
    WITH reached AS (
        SELECT DISTINCT msg_ts::DATE AS arrival_day, restaurant_id, client_id
        FROM {triggers_sql(_ARRIVAL)} WHERE client_id IS NOT NULL)
    SELECT *,
        (SELECT count(DISTINCT client_id) FROM reached
            WHERE arrival_day BETWEEN days.arrival_day - 6 AND days.arrival_day) AS clients_7d
    FROM (
        SELECT arrival_day, count(DISTINCT restaurant_id) AS restaurants,
            count(DISTINCT client_id) AS clients
        FROM reached GROUP BY ALL) days
"""
