"""SQL expressions shared by the DuckDB reference queries used to test the jobs."""

WHOLE_SECONDS = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
OPTIONAL_FRACTION = WHOLE_SECONDS + r"(\.\d{1,6})?"
OPTIONAL_SECONDS = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*[{{]') THEN {text} END"


def json_text(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def json_integer(document: str, path: str) -> str:
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({json_text(document, path)} AS BIGINT) END"


def strict_time(text: str, form: str = WHOLE_SECONDS) -> str:
    is_timestamp = f"regexp_full_match({text}, '{form}') AND {text} >= '0001'"
    return f"CASE WHEN {is_timestamp} THEN try_cast({text} AS TIMESTAMP) END"
