"""DuckDB reference queries that define the expected results of the banking jobs in tests."""

from martline.functions.sql import (
    OPTIONAL_FRACTION,
    OPTIONAL_SECONDS,
    json_object,
    json_text,
    strict_time,
)

_UUID = "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"
_BYTE_LIMITS = {"country": 50, "status": 20, "transaction_type": 30}
_BUSINESS_COLUMNS = [
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
]

VALID_TRANSACTION = f"""(
    {" AND ".join(f"{name} IS NOT NULL" for name in _BUSINESS_COLUMNS)}
    AND regexp_full_match(operation_id, {_UUID})
    AND strlen(country) <= 50 AND strlen(status) <= 20 AND strlen(transaction_type) <= 30
)"""
_VALID_RATE = "(currency_code IS NOT NULL AND currency_code_with IS NOT NULL)"

_SETTLED = """(
    SELECT *, transaction_dt::DATE AS transaction_day, transaction_dt::DATE + 1 AS date_update,
        currency_code AS currency_from,
        operation_id || account_number_from || account_number_to AS operation
    FROM bank_transactions
    WHERE status IN ('done', 'chargeback') AND account_number_from > 0
        AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
)"""
_ALL_RATES = """
    SELECT date_update::DATE AS transaction_day, currency_code, currency_with_div AS rate
    FROM currency_rates WHERE currency_code_with = 420
"""
_LATEST_RATES = f"""
    {_ALL_RATES} AND currency_with_div IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date_update::DATE, currency_code
        ORDER BY date_update DESC, currency_with_div DESC) = 1
"""


def _join_rates_sql(rates_sql: str) -> str:
    return f"""(
        SELECT *,
            (CASE WHEN status = 'done' THEN 1 ELSE -1 END * amount::DECIMAL(19, 0)
                * CASE WHEN currency_code = 420 THEN 1 ELSE rate END)::DECIMAL(38, 6) AS base_amount
        FROM {_SETTLED} LEFT JOIN ({rates_sql}) USING (transaction_day, currency_code)
    )"""


_TRANSACTIONS_WITH_RATES = _join_rates_sql(_ALL_RATES)
_METRICS = """
    sum(base_amount)::DOUBLE AS amount_total, count(DISTINCT operation) AS cnt_transactions,
    count(DISTINCT operation) / count(DISTINCT account_number_from) AS avg_transactions_per_account,
    count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
"""
_ACCEPTED = "(amount_total IS NOT NULL AND currency_from > 0 AND cnt_transactions > 0)"


def _daily_metrics_sql(condition: str) -> str:
    return f"""
        SELECT date_update, currency_from, {_METRICS} FROM {_TRANSACTIONS_WITH_RATES} WHERE {condition} GROUP BY ALL
    """


def mart_sql(condition: str) -> str:
    """Return SQL that builds the mart from the transactions matching ``condition``."""
    return f"FROM ({_daily_metrics_sql(condition)}) WHERE date_update >= '2022-10-02' AND {_ACCEPTED}"


DAILY_METRICS = _daily_metrics_sql("true")
BACKFILLED_MART = mart_sql("true")

ONE_DAY_METRICS = f"""
    SELECT *, {_ACCEPTED} AS accepted FROM ({DAILY_METRICS}) WHERE date_update = '2022-10-16'
"""

CORRECTED_METRICS = f"""
    SELECT date_update, currency_from, {_METRICS}
    FROM (
        SELECT * REPLACE (
            operation_id || '|' || account_number_from || '|' || account_number_to AS operation)
        FROM {_join_rates_sql(_LATEST_RATES)})
    GROUP BY ALL
"""

WEEKLY_METRICS = f"""
    SELECT week_start, coalesce(currency_code::VARCHAR, 'all') AS currency, {_METRICS}
    FROM (SELECT *, date_trunc('week', transaction_dt)::DATE AS week_start FROM {_TRANSACTIONS_WITH_RATES})
    GROUP BY GROUPING SETS ((week_start, currency_code), (week_start))
"""

RESTATED_FIGURES = f"""
    SELECT date_update, currency_from, late_rows,
        (sum(base_amount) FILTER (arrived_at < date_update))::DOUBLE AS amount_before,
        sum(base_amount)::DOUBLE AS amount_after,
        count(DISTINCT account_number_from) FILTER (arrived_at < date_update) AS accounts_before,
        count(DISTINCT account_number_from) AS accounts_after
    FROM {_TRANSACTIONS_WITH_RATES}
    JOIN (
        SELECT date_update, currency_from, count(*) AS late_rows
        FROM {_SETTLED} WHERE arrived_at >= date_update GROUP BY ALL
    ) USING (date_update, currency_from)
    WHERE transaction_day BETWEEN '2022-10-01' AND '2022-10-31' GROUP BY ALL
"""

CONVERTED_TRANSACTIONS = f"""
    SELECT operation_id, account_number_from, account_number_to, currency_code, status, amount,
        transaction_dt, rate, base_amount
    FROM {_TRANSACTIONS_WITH_RATES}
"""

RATE_GAPS = f"""
    SELECT transaction_day, currency_code,
        CASE WHEN usable > 1 THEN 'multiple' ELSE 'missing' END AS problem,
        coalesce(usable, 0) AS rate_rows, count(*) AS affected_rows,
        sum(coalesce(amount, 0))::BIGINT AS affected_amount
    FROM {_SETTLED}
    LEFT JOIN (
        SELECT transaction_day, currency_code, count(rate) AS usable
        FROM ({_ALL_RATES}) GROUP BY ALL
    ) USING (transaction_day, currency_code)
    WHERE currency_code != 420 AND usable IS DISTINCT FROM 1 GROUP BY ALL
"""

EXACT_DAILY_COUNTS = f"""
    SELECT date_update, currency_from, count(*) AS row_count,
        count(DISTINCT operation) AS transactions, count(DISTINCT account_number_from) AS accounts
    FROM {_SETTLED} GROUP BY ALL
"""

SORTED_AMOUNTS = """
    SELECT currency_code, transaction_type, list(amount ORDER BY amount) FROM bank_transactions
    WHERE status = 'done' AND account_number_from > 0 AND amount IS NOT NULL
        AND currency_code IS NOT NULL AND transaction_type IS NOT NULL
    GROUP BY ALL
"""

COMPLETED_TRANSFERS = """
    SELECT account_number_from, account_number_to FROM bank_transactions
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
"""

OPERATIONS_TO_SCORE = """
    SELECT operation_id, account_number_from, account_number_to,
        min(transaction_dt) FILTER (status = 'done') AS done_at,
        bool_or(status = 'chargeback') AS charged_back
    FROM bank_transactions
    WHERE operation_id IS NOT NULL AND account_number_from > 0 AND account_number_to IS NOT NULL
    GROUP BY ALL HAVING done_at >= '2022-11-01'
"""

CURRENT_OPERATIONS = """
    SELECT operation_id, account_number_from, account_number_to,
        first(status ORDER BY transaction_dt DESC, precedence NULLS LAST, status) AS status,
        min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt, count(*) AS status_rows
    FROM (
        SELECT *,
            list_position(['chargeback', 'done', 'blocked', 'in_progress', 'queued'], status)
                AS precedence
        FROM bank_transactions)
    WHERE operation_id IS NOT NULL AND account_number_from IS NOT NULL
        AND account_number_to IS NOT NULL AND status IS NOT NULL AND transaction_dt IS NOT NULL
    GROUP BY ALL
"""

MISSED_TRANSACTIONS = """
    SELECT t.*, mark
    FROM bank_transactions t
    JOIN (
        SELECT arrival,
            greatest(TIMESTAMP '1970-01-01', max(newest) OVER (
                ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
        FROM (
            SELECT date_trunc('minute', arrived_at) AS arrival, max(transaction_dt) AS newest
            FROM bank_transactions GROUP BY ALL)
    ) ON arrival = date_trunc('minute', arrived_at)
    WHERE transaction_dt IS NULL OR transaction_dt <= mark
"""

SAVED_WATERMARKS = f"""
    SELECT workflow_key, id, coalesce(saved, TIMESTAMP '1970-01-01') AS mark,
        saved IS NULL AS is_default, count(*) OVER (PARTITION BY workflow_key) AS stored_rows
    FROM (
        SELECT *,
            CASE WHEN workflow_settings LIKE '"%"' THEN replace(workflow_settings[2:-2], '""', '"')
                ELSE workflow_settings END AS plain,
            {json_text(json_object("plain"), "last_loaded_id")} AS written,
            {strict_time("written", OPTIONAL_SECONDS)} AS saved
        FROM srv_wf_settings)
    QUALIFY row_number() OVER (PARTITION BY workflow_key ORDER BY id, workflow_settings) = 1
"""

REPLACED_SETTINGS = """
    WITH newest AS (
        FROM (
            SELECT 'currencies_to_stg_workflow' AS workflow_key, max(date_update) AS mark
            FROM currency_rates
            UNION ALL
            SELECT 'transactions_to_stg_workflow', max(transaction_dt) FROM bank_transactions)
        WHERE mark IS NOT NULL)
    FROM srv_wf_settings ANTI JOIN newest USING (workflow_key)
    UNION ALL
    SELECT min(id), workflow_key,
        '{"last_loaded_id":"' || strftime(mark, '%Y-%m-%d %H:%M:%S.%f') || '"}'
    FROM newest LEFT JOIN srv_wf_settings USING (workflow_key) GROUP BY workflow_key, mark
"""


def _increment_sql(source: str, time_column: str, workflow_key: str, limit: int) -> str:
    return f"""(
        FROM {source}
        WHERE {time_column} > coalesce(
            (SELECT mark FROM ({SAVED_WATERMARKS}) WHERE workflow_key = '{workflow_key}'), '1970-01-01')
        QUALIFY rank() OVER (ORDER BY {time_column}) <= {limit}
    )"""


NEXT_RATES = f"""
    SELECT *, {_VALID_RATE} AS accepted, max(date_update) OVER () AS new_mark
    FROM {_increment_sql("currency_rates", "date_update", "currencies_to_stg_workflow", 10_000)}
"""

NEXT_TRANSACTIONS = f"""
    SELECT * EXCLUDE (transaction_dt, arrived_at),
        date_trunc('millisecond', taken.transaction_dt) AS transaction_dt,
        {VALID_TRANSACTION} AS accepted, max(taken.transaction_dt) OVER () AS new_mark
    FROM {_increment_sql("bank_transactions", "transaction_dt", "transactions_to_stg_workflow", 50_000)}
        AS taken
"""

LOADABLE_TRANSACTIONS = f"""
    SELECT operation_id, amount, {VALID_TRANSACTION} AS accepted
    FROM bank_transactions WHERE transaction_dt > '1970-01-01'
"""

ROWS_RECEIVED_PER_DAY = f"""
    SELECT dest_table, taken_at::DATE AS data_day, count(*) FILTER (accepted) AS staged_rows,
        count(*) FILTER (NOT accepted) AS rejected_rows,
        max(max(taken_at)) OVER (PARTITION BY dest_table) AS final_mark
    FROM (
        SELECT 'currencies' AS dest_table, date_update AS taken_at, {_VALID_RATE} AS accepted
        FROM currency_rates
        UNION ALL
        SELECT 'transactions', transaction_dt, {VALID_TRANSACTION} FROM bank_transactions)
    WHERE taken_at > '1970-01-01' GROUP BY dest_table, data_day
"""


def _rule_violations_sql(table: str, column: str, rule: str, count_expr: str) -> str:
    source = "bank_transactions" if table == "transactions" else "currency_rates"
    return f"""
        SELECT '{table}' AS dest_table, '{column}' AS column_name, '{rule}' AS rule_name,
            {count_expr} AS violations, count(*) AS checked_rows
        FROM {source}
    """


def _duplicate_count_sql(key: str) -> str:
    return f"count({key}) - count(DISTINCT {key})"


_RATE_KEY = ["date_update", "currency_code", "currency_code_with"]
_INVALID_UUID_COUNT = f"count(*) FILTER (NOT regexp_full_match(operation_id, {_UUID}))"

CONSTRAINT_VIOLATIONS = "UNION ALL".join(
    [
        *(
            _rule_violations_sql(table, name, "not_null", f"count(*) - count({name})")
            for table, columns in (
                ("transactions", _BUSINESS_COLUMNS),
                ("currencies", _RATE_KEY),
            )
            for name in columns
        ),
        *(
            _rule_violations_sql(
                "transactions",
                name,
                "max_bytes",
                f"count(*) FILTER (strlen({name}) > {limit})",
            )
            for name, limit in _BYTE_LIMITS.items()
        ),
        _rule_violations_sql(
            "transactions", "operation_id", "uuid", _INVALID_UUID_COUNT
        ),
        _rule_violations_sql(
            "transactions",
            "operation_id",
            "primary_key",
            _duplicate_count_sql("operation_id"),
        ),
        _rule_violations_sql(
            "currencies",
            "*",
            "primary_key",
            _duplicate_count_sql(" || '|' || ".join(_RATE_KEY)),
        ),
    ]
)


def _csv_field_sql(name: str) -> str:
    text = f"coalesce({name}::VARCHAR, '')"
    quoted = f"""'"' || replace({text}, '"', '""') || '"' """
    return f"""CASE WHEN regexp_matches({text}, '[,"\\r\\n]') THEN {quoted} ELSE {text} END"""


EXPORTED_LINES = f"""
    SELECT concat_ws(',', {", ".join(map(_csv_field_sql, _BUSINESS_COLUMNS))}) AS csv_line
    FROM bank_transactions
"""


def _split_lines_sql(table: str) -> str:
    return f"""(
        SELECT *, string_split(csv_line, ',') AS f FROM staging_csv_lines
        WHERE dest_table = '{table}'
    )"""


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


_VALIDATED_TRANSACTION_LINES = f"""(
    SELECT *,
        list_position([
            regexp_full_match(operation_id, {_UUID}), account_number_from IS NOT NULL,
            account_number_to IS NOT NULL, currency_code IS NOT NULL,
            strlen(country) BETWEEN 1 AND 50, strlen(status) BETWEEN 1 AND 20,
            strlen(transaction_type) BETWEEN 1 AND 30, amount IS NOT NULL,
            transaction_dt IS NOT NULL], false) AS bad,
        len(f) IS NOT DISTINCT FROM 9 AS has_nine
    FROM (
        SELECT line_id, csv_line, f, f[1] AS operation_id,
            {_parse_integer_sql("f[2]")} AS account_number_from, {_parse_integer_sql("f[3]")} AS account_number_to,
            {_parse_integer_sql("f[4]")} AS currency_code, f[5] AS country, f[6] AS status,
            f[7] AS transaction_type, {_parse_integer_sql("f[8]")} AS amount,
            date_trunc('millisecond', {strict_time("f[9]", OPTIONAL_FRACTION)}) AS transaction_dt
        FROM {_split_lines_sql("transactions")})
)"""

LOADED_TRANSACTION_LINES = f"""
    SELECT line_id, {", ".join(_BUSINESS_COLUMNS)}
    FROM {_VALIDATED_TRANSACTION_LINES} WHERE has_nine AND bad IS NULL
"""

REJECTED_TRANSACTION_LINES = f"""
    SELECT line_id,
        CASE WHEN NOT has_nine THEN 'field_count' WHEN f[bad] = '' THEN 'missing'
            WHEN bad BETWEEN 5 AND 7 THEN 'too_long' ELSE 'bad_value' END AS reason,
        CASE WHEN has_nine THEN {_BUSINESS_COLUMNS}[bad] END AS bad_column, csv_line
    FROM {_VALIDATED_TRANSACTION_LINES} WHERE NOT has_nine OR bad IS NOT NULL
"""

VALIDATED_RATE_LINES = f"""
    SELECT line_id, date_update IS NOT NULL AS accepted, date_update, currency_code,
        currency_code_with, currency_with_div
    FROM {_split_lines_sql("currencies")}
    LEFT JOIN (
        SELECT line_id, {strict_time("f[1]", OPTIONAL_FRACTION)} AS date_update,
            {_parse_integer_sql("f[2]")} AS currency_code, {_parse_integer_sql("f[3]")} AS currency_code_with,
            try_cast(f[4] AS DOUBLE) AS currency_with_div
        FROM {_split_lines_sql("currencies")}
        WHERE len(f) = 4 AND date_update IS NOT NULL AND {_VALID_RATE}
            AND regexp_full_match(f[4], '(-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?)?')
    ) USING (line_id)
"""

COMPACTED_PERIODS = f"""
    SELECT run_date, dest_table, date_trunc(grain, taken_at)::DATE AS period_start, grain,
        count(*) AS stored_rows, date_trunc('millisecond', min(taken_at)) AS first_dt,
        date_trunc('millisecond', max(taken_at)) AS last_dt
    FROM (
        SELECT *,
            CASE WHEN year(run_date) - year(taken_at) >= 2 THEN 'year'
                WHEN date_diff('month', date_trunc('month', taken_at), run_date) >= 3 THEN 'month'
                ELSE 'day'
            END AS grain
        FROM (
            SELECT 'currencies' AS dest_table, date_update AS taken_at
            FROM currency_rates WHERE {_VALID_RATE}
            UNION ALL
            SELECT 'transactions', transaction_dt FROM bank_transactions WHERE {VALID_TRANSACTION}),
            (SELECT unnest([DATE '2023-01-15', DATE '2024-01-15']) AS run_date)
        WHERE taken_at > '1970-01-01')
    GROUP BY ALL
"""
