"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert these values using the session time
zone. The functions here do not, so results are the same on every cluster.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, when

EPOCH = datetime(1970, 1, 1)

# Units of time, in microseconds.
MICROSECOND = 1
MILLISECOND = 1_000 * MICROSECOND
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Accepted timestamp formats.
_TO_MINUTES = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d"
WHOLE_SECONDS = _TO_MINUTES + r":\d\d"
OPTIONAL_FRACTION = _TO_MINUTES + r":\d\d(\.\d{1,6})?"
OPTIONAL_SECONDS = _TO_MINUTES + r"(:\d\d(\.\d{1,6})?)?"


def parse_time(text: Column, form: str = WHOLE_SECONDS) -> Column:
    """Parse ``text`` as a timestamp; null if it is invalid or does not fully match ``form``."""
    return when(text.rlike(rf"\A{form}\z"), text.try_cast("timestamp_ntz"))


def time_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", time - time_literal(EPOCH), expr(_ONE_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return time_literal(EPOCH) + expr(_ONE_MICROSECOND) * micros


def floor_to(micros: Column, unit: int) -> Column:
    """Round ``micros`` down to a multiple of ``unit``."""
    return micros - pmod(micros, lit(unit))


def truncate(time: Column, unit: int) -> Column:
    """Round ``time`` down to a multiple of ``unit``."""
    if unit == MICROSECOND:
        return time
    return time - expr(_ONE_MICROSECOND) * pmod(epoch_micros(time), lit(unit))


def whole_seconds(micros: Column) -> Column:
    """Convert microseconds to whole seconds, rounding towards negative infinity."""
    return call_function("div", floor_to(micros, SECOND), lit(SECOND))
