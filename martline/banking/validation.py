"""Validate source rows and CSV lines against the constraints of their staging table.

Both validators return ``line_id`` and the feed's typed columns. Invalid rows also have a
``reason``, a ``bad_column`` (the leftmost invalid column) and their ``csv_line``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    split,
    struct,
    when,
)

from martline.banking.feeds import Feed
from martline.functions.text import csv_field, parse_integer, parse_number
from martline.functions.times import OPTIONAL_FRACTION, parse_time

# Maps each validation rule to its rejection reason.
REASONS = {
    "not_null": "missing",
    "uuid": "bad_value",
    "max_bytes": "too_long",
    "bounds": "out_of_range",
}

_PARSERS = {
    "string": lambda text: text,
    "bigint": parse_integer,
    "double": parse_number,
    "timestamp_ntz": partial(parse_time, form=OPTIONAL_FRACTION),
}


def validate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Validate rows that are already typed. Their ``line_id`` is set to null."""
    checks = [
        _violation_when(is_violated, REASONS[rule], field.name)
        for field in feed.fields
        for rule, is_violated in field.violations().items()
    ]
    with_line_id_df = df.withColumn("line_id", lit(None).cast("bigint"))
    return _add_validation_result(with_line_id_df, feed, checks, csv_line(feed))


def validate_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate each ``csv_line``.

    The bulk format has no quoting: a line is split at every comma and nothing is trimmed. An
    empty field is null, and a field that cannot be parsed as its type is a ``bad_value``.
    """
    parsed_columns = {}
    checks = [
        _violation_when(
            ~array_size("texts").eqNullSafe(len(feed.fields)), "field_count", None
        )
    ]
    for position, field in enumerate(feed.fields):
        raw_value = expr(f"nullif(get(texts, {position}), '')")
        parsed_columns[field.name] = _PARSERS[field.type](raw_value)
        checks.append(
            _violation_when(
                raw_value.isNotNull() & isnull(field.name), "bad_value", field.name
            )
        )
        for rule, is_violated in field.violations().items():
            checks.append(_violation_when(is_violated, REASONS[rule], field.name))
    parsed_df = lines_df.withColumn("texts", split("csv_line", ",", -1)).withColumns(
        parsed_columns
    )
    return _add_validation_result(parsed_df, feed, checks, col("csv_line"))


def _violation_when(condition: Column, reason: str, column: str | None) -> Column:
    column_literal = "CAST(NULL AS string)" if column is None else f"'{column}'"
    return when(
        condition, expr(f"struct('{reason}' AS reason, {column_literal} AS bad_column)")
    )


def _add_validation_result(
    df: DataFrame, feed: Feed, checks: list[Column], line: Column
) -> DataFrame:
    return (
        df.withColumn("fault", coalesce(*checks))
        .withColumn("csv_line", when(col("fault").isNotNull(), line))
        .selectExpr("line_id", *feed.columns, "fault.*", "csv_line")
    )


def csv_line(feed: Feed) -> Column:
    """Serialize a row as a CSV line. Nulls and empty strings both become empty fields."""
    csv_fields = [
        (
            csv_field(col(field.name))
            if field.type == "string"
            else col(field.name).cast("string")
        )
        for field in feed.fields
    ]
    return array_join(array(*csv_fields), ",", null_replacement="")


def constraint_report(df: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows in ``df`` that violate each constraint of ``feed``.

    Column rules are counted in a single scan without shuffling rows; only key columns are
    shuffled, to count duplicate primary keys.
    """
    key_columns = [col(name) for name in feed.primary_key]
    key_name = feed.primary_key[0] if len(key_columns) == 1 else "*"
    duplicate_count = call_function("count", *key_columns) - count_distinct(
        *key_columns
    )
    column_rules = {
        (field.name, rule): count_if(is_violated)
        for field in feed.fields
        for rule, is_violated in field.violations().items()
    }

    def count_violations(rules: dict[tuple[str, str], Column]) -> DataFrame:
        findings = [struct(*map(lit, rule), count) for rule, count in rules.items()]
        return (
            df.agg(
                array(*findings).alias("findings"), F.count("*").alias("checked_rows")
            )
            .select(lit(feed.name), inline("findings"), "checked_rows")
            .toDF(
                "dest_table", "column_name", "rule_name", "violations", "checked_rows"
            )
        )

    return count_violations(column_rules).union(
        count_violations({(key_name, "primary_key"): duplicate_count})
    )
