"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from martline.functions import text, times
from martline.functions.keys import surrogate_key
from martline.operators.decoding import decode_json
from martline.session import configured
from tests.awkward_tables import INVALID_JSON_OBJECTS, INVALID_TIMESTAMPS
from tests.support import NON_UTC_SETTINGS


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values and collects the results."""

    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(apply):
    assert apply(times.parse_time, ["2024-02-29 23:59:59"]) == [
        datetime(2024, 2, 29, 23, 59, 59)
    ]
    assert set(
        apply(times.parse_time, [*INVALID_TIMESTAMPS, "2024-01-05 10:00", None])
    ) == {None}


def test_time_arithmetic_ignores_session_time_zone(spark, apply):
    dst_gap_timestamp = datetime(2022, 10, 2, 2, 30, 0, 1999)
    timestamps = [
        dst_gap_timestamp,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.max,
    ]
    with configured(spark, NON_UTC_SETTINGS):
        micros = apply(times.epoch_micros, timestamps, "timestamp_ntz")
        hours = apply(
            lambda ts: times.truncate(ts, times.HOUR), timestamps, "timestamp_ntz"
        )
        assert apply(times.from_epoch_micros, micros, "bigint") == timestamps
    assert micros == [
        (ts - times.EPOCH) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_parse_integer_does_not_trim_or_round(apply):
    valid_cases = {
        "007": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    assert apply(text.parse_integer, valid_cases) == list(valid_cases.values())
    assert set(
        apply(text.parse_integer, ["", " 1", "+1", "1.0", "1\n", "٣", str(2**63)])
    ) == {None}


def test_csv_fields_round_trip(apply):
    values = ["plain", " padded ", "a,b", 'say "hi"', "two\r\nlines", "ёж 🦔"]
    fields = apply(text.csv_field, values)
    assert fields[:2] == values[:2]
    assert list(csv.reader(io.StringIO(",".join(fields), newline=""))) == [values]


def test_surrogate_keys_differ_by_table_case_and_whitespace(apply):
    values = ["a", "A", "a ", ""]
    user_keys = apply(lambda value: surrogate_key("h_user", value), values)
    product_keys = apply(lambda value: surrogate_key("h_product", value), values)
    assert len({*user_keys, *product_keys}) == 8


def test_decode_json_nulls_only_fields_with_type_mismatch(spark):
    expected_by_message = {
        '{"n": "12", "t": "kept"}': (True, None, "kept"),
        '{"n": 1.5, "t": {"a":[1]}}': (True, None, '{"a":[1]}'),
        '{"N": 1, "n": 9223372036854775807}': (True, 2**63 - 1, None),
        "{}": (True, None, None),
        '{"n": 1, "t": "cut off': (False, None, None),
        **dict.fromkeys(INVALID_JSON_OBJECTS, (False, None, None)),
    }
    records = spark.createDataFrame(
        [(message,) for message in expected_by_message], "msg_value string"
    )
    decoded = decode_json(records, "n bigint, t string").collect()
    assert {row.msg_value: row[1:] for row in decoded} == expected_by_message


def test_decode_json_rejects_injection_into_parsing_envelope(spark):
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        ",{}]}",
        ',{"n":',
        ",[",
        '],"body":[{}',
        ",",
    ]
    records = spark.createDataFrame(
        [(f'{{"n":1}}{suffix}',) for suffix in suffixes], "msg_value string"
    )
    assert {row[1:] for row in decode_json(records, "n bigint").collect()} == {
        (False, None)
    }
