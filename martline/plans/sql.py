"""DuckDB reference queries that define the expected pipeline and replay plan output in tests."""

from martline.banking.sql import VALID_TRANSACTION, mart_sql
from martline.orders.sql import validated_orders_sql

CHAIN_MARTS = f"""
    WITH entries AS (
        SELECT msg_seq, user_id, unnest(products) AS entry
        FROM {validated_orders_sql()}
        WHERE reason IS NULL AND len([p FOR p IN products IF p.category IS NULL]) = 0)
    SELECT 'product' AS mart, user_id, entry.id AS item_id,
        last(entry.name ORDER BY msg_seq) AS item_name,
        sum(coalesce(entry.quantity, 0))::BIGINT AS order_cnt
    FROM entries GROUP BY ALL
    UNION ALL
    SELECT 'category', user_id, entry.category, entry.category,
        sum(coalesce(entry.quantity, 0))::BIGINT
    FROM entries GROUP BY ALL
"""

MART_OF_STAGED_ROWS = mart_sql(VALID_TRANSACTION)

_POLL_SIZES = {
    "order_messages": 100,
    "enriched_order_messages": 30,
    "keyed_order_messages": 100,
}

POLL_RANGES = "UNION ALL".join(f"""
    SELECT '{topic}' AS topic, polls_before + 1 AS poll_no, min(msg_seq) AS first_seq,
        max(msg_seq) AS last_seq, count(*) AS messages, 25 * polls_before AS due_seconds
    FROM (
        SELECT msg_seq, (row_number() OVER (ORDER BY msg_seq) - 1) // {size} AS polls_before
        FROM {topic})
    GROUP BY polls_before
    """ for topic, size in _POLL_SIZES.items())

RELOAD_BATCHES = """
    WITH RECURSIVE numbered AS (
        SELECT *, row_number() OVER oldest_first AS row_no, count(*) OVER oldest_first AS with_ties,
            count(*) OVER (PARTITION BY dest_table) AS table_rows
        FROM (
            SELECT 'currencies' AS dest_table, 10000 AS batch_limit, date_update AS taken_at
            FROM currency_rates
            UNION ALL SELECT 'transactions', 50000, transaction_dt FROM bank_transactions)
        WHERE taken_at > '1970-01-01'
        WINDOW oldest_first AS (PARTITION BY dest_table ORDER BY taken_at)),
    batches AS (
        SELECT DISTINCT dest_table, batch_limit, table_rows, 0 AS batch_no,
            NULL::TIMESTAMP AS mark_before, TIMESTAMP '1970-01-01' AS mark_after,
            0::BIGINT AS batch_rows, 0::BIGINT AS taken
        FROM numbered
        UNION ALL
        SELECT b.dest_table, b.batch_limit, b.table_rows, batch_no + 1, mark_after, taken_at,
            with_ties - taken, with_ties
        FROM batches b
        JOIN numbered n
            ON n.dest_table = b.dest_table AND row_no = least(taken + b.batch_limit, b.table_rows)
        WHERE taken < b.table_rows)
    SELECT dest_table, batch_no, mark_before, mark_after, batch_rows,
        greatest(batch_rows - batch_limit, 0) AS tie_rows
    FROM batches WHERE batch_no > 0
"""
