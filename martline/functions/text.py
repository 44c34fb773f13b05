"""Strict parsers for string columns, with no trimming or format inference."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, when

# Accepted formats for UUIDs, integers and decimal numbers.
UUID = r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
INTEGER = r"\A-?\d+\z"
NUMBER = r"\A-?\d+(\.\d+)?([eE][-+]?\d+)?\z"


def is_uuid(text: Column) -> Column:
    """Check whether ``text`` is a UUID of 8-4-4-4-12 hex digits, ignoring case."""
    return text.rlike(UUID)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint; null if invalid or out of range."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double; null if invalid."""
    return when(text.rlike(NUMBER), text.try_cast("double"))


def csv_field(text: Column) -> Column:
    """Escape ``text`` for CSV, quoting it only if it contains a comma, quote or line break."""
    needs_quotes = reduce(operator.or_, map(text.contains, ',"\r\n'))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(text)
