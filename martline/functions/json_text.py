"""Reading and writing JSON messages."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    to_json,
    when,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The field name is random so that a producer cannot spoof the wrapper from within a payload.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_wrapped_json(text: Column, fields: str) -> Column:
    """Parse ``text`` into a wrapper struct from which ``unwrap_json_object`` extracts ``fields``.

    A missing or mistyped field becomes null without affecting the others. ``from_json`` alone
    cannot distinguish ``{}`` from malformed JSON and ignores content after the closing brace, so
    the text is wrapped in an array and followed by a sentinel. The sentinel is the second and
    last element only if the text is exactly one well-formed value.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>",
        STRICT_JSON,
    )


def unwrap_json_object(wrapper: Column) -> Column:
    """Return the fields in ``wrapper``, or null unless the input was exactly one JSON object."""
    elements = wrapper[_SENTINEL]
    is_well_formed = (size(elements) == 2) & get(elements, 1)[_SENTINEL]
    return when(is_well_formed, get(elements, 0).dropFields(_SENTINEL))


def as_json_text(text: Column, field: str) -> Column:
    """Convert column ``field``, parsed as a string from the object in ``text``, back to JSON.

    Parsing a field as a string preserves any JSON value except a string, which loses its quotes.
    The object is reparsed to check the type only when the field may hold a JSON string.
    """
    variant = from_json(text, f"{field} variant", STRICT_JSON)[field]
    is_string = text.rlike(rf'"{field}"\s*:\s*"') & (
        schema_of_variant(variant) == "STRING"
    )
    return when(is_string, to_json(variant)).otherwise(col(field))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize ``value`` to compact JSON, writing null fields instead of omitting them."""
    return to_json(value, {"ignoreNullFields": "false"})
