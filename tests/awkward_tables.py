"""Small source tables full of edge cases: ties, duplicates, nulls and malformed values.

All rows are synthetic test data, including the deliberately corrupted messages and lines.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martline.schemas import SOURCE_TABLES
from martline.vault import model

CLOCK_EPOCH_SECONDS = 1705276800
USERS = ["u1", "u1", "u1", "u2", "u3", "U1", "u1 ", "", "7"]
RESTAURANTS = ["r1", "r1", "r1", "r2", "r3", "R1", ""]
PRODUCTS = ["p1", "p1", "p2", "p3", "p4", "P1", ""]
CATEGORIES = ["Drinks", "Pizza", "pizza", "Pizza ", "", "Суп"]
NAMES = ["plain", "plain", "other", "", None, 'say "hi"\\\n\t/', "ёж 🦔"]
QUANTITIES = [1, 1, 2, 3, 0, -1, None, 2**40]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "42",
    "null",
    '"text"',
    "[]",
    "[{}]",
    "{'a': 1}",
    '{"a": 1} x',
]
INVALID_JSON_OBJECTS += ["{}}", "{}]", "{}{}", "{}, {}", '{}, "a": 1']
WRONG_TYPE_VALUES = [
    None,
    "12",
    "",
    1.5,
    2.0,
    True,
    [1],
    [],
    [{"id": "p1"}],
    {"a": 1},
    {},
    2**63,
]
INVALID_TIMESTAMPS = [
    "2023-02-29 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-1-5 10:00:00",
    "2024-01-05T10:00:00",
    "2024-01-05 10:00:00\n",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00.1234567",
    "0000-01-05 10:00:00",
    "2024-01-05",
]
OPERATION_IDS = [f"{digit * 8}-aaaa-BBBB-cccc-000000000001" for digit in "0123456789"]
EDGE_CASE_COUNTRIES = ["", " a ", 'a,"b"', "a\r\nb", "я" * 25, "я" * 26]
STATUSES = ["done", "done", "done", "chargeback", "queued", "blocked", "DONE", "a"]
RATES = ["0", "0.000001", "1.234567", "999999.999999"]


class _RowGenerator(random.Random):
    """Random row generator. Each source table's rows come from the method of the same name."""

    def mostly(self, default, alternatives, probability=0.06):
        return self.choice(alternatives) if self.random() < probability else default

    def or_null(self, value):
        return self.mostly(value, [None], 0.03)

    def several(self, factory):
        return [factory() for _ in range(self.choice([0, 1, 1, 2, 3, 4]))]

    def arrivals(self, count, base_time):
        """Yield sequence numbers with gaps, paired with tied and out-of-order timestamps."""
        hours = [-80, -72, -30, -1, 0, 1, 23, 24, 50]
        micros = [-1, 0, 499_999, 500_000]
        for msg_seq in self.sample(range(-50, 10 * count), count):
            offset = timedelta(
                hours=self.choice(hours), microseconds=self.choice(micros)
            )
            yield {"msg_seq": msg_seq, "msg_ts": base_time + offset}

    def as_json(self, message):
        text = json.dumps(message, ensure_ascii=self.random() < 0.5)
        return self.mostly(
            text,
            [*INVALID_JSON_OBJECTS, "{}", text[:-1], text[:30], f" {text}\n"],
            0.12,
        )

    def loose(self, **fields):
        """Build a JSON object whose fields are occasionally missing or of the wrong type."""
        present = {
            name: value for name, value in fields.items() if self.random() > 0.01
        }
        return {
            name: self.mostly(value, WRONG_TYPE_VALUES, 0.03)
            for name, value in present.items()
        }

    def offer_messages(self):
        start_offsets = [-1_000_000, -1_000_000, -1, 0, 1, 86400]
        for metadata in self.arrivals(250, datetime(2024, 1, 15)):
            offer = self.loose(
                restaurant_id=self.choice([*RESTAURANTS, "lonely"]),
                adv_campaign_id=self.choice(["c", "C", ""]) * self.randint(1, 8),
                adv_campaign_content=self.choice(NAMES),
                adv_campaign_owner=self.choice(NAMES),
                adv_campaign_owner_contact="nobody@example.invalid",
                adv_campaign_datetime_start=CLOCK_EPOCH_SECONDS
                + self.choice(start_offsets),
                adv_campaign_datetime_end=CLOCK_EPOCH_SECONDS
                + self.choice([0, 1, 86400, 10**6, 10**12]),
                datetime_created=CLOCK_EPOCH_SECONDS,
                RESTAURANT_ID="ignored",
            )
            text = self.as_json(offer)
            value = None if text is None else text.encode()
            yield {
                **metadata,
                "msg_key": self.choice([None, "ключ".encode()]),
                "msg_value": value,
            }

    def subscribers_restaurants(self):
        for row_id in self.sample(range(1000), 60):
            client = self.choice([*USERS, None])
            restaurant = self.choice([*RESTAURANTS, None])
            yield {"id": row_id, "client_id": client, "restaurant_id": restaurant}

    def order_messages(self):
        def make_item():
            price = self.choice([5, -5, 2**40])
            quantity = self.choice(QUANTITIES)
            item = self.loose(id=self.choice(PRODUCTS), price=price, quantity=quantity)
            return self.mostly(item, [None, 7, [item], json.dumps(item)], 0.03)

        def make_timestamp_string():
            day = self.choice([11, 12])
            hour = self.choice([0, 23])
            second = self.randint(0, 1)
            valid_timestamp = str(datetime(2024, 1, day, hour, 0, second))
            return self.mostly(valid_timestamp, INVALID_TIMESTAMPS, 0.15)

        for metadata in self.arrivals(400, datetime(2024, 1, 12)):
            restaurant = self.mostly(self.choice(RESTAURANTS), ["gone", "bare", "shut"])
            payload = self.loose(
                restaurant=self.loose(id=restaurant),
                date=make_timestamp_string(),
                user=self.loose(id=self.mostly(self.choice(USERS), ["gone", 7])),
                order_items=self.several(make_item),
                cost=10,
                payment=9,
                final_status=self.choice(["CLOSED", "CANCELLED", "OPEN"]),
            )
            envelope = self.loose(
                object_id=self.randint(-3, 150),
                object_type=self.choice(["order", "preorder"]),
                sent_dttm=make_timestamp_string(),
                payload=self.mostly(payload, [json.dumps(payload)], 0.02),
            )
            yield {**metadata, "msg_value": self.as_json(envelope)}

    def user_documents(self):
        return [
            {"user_id": user, "name": self.choice(NAMES)}
            for user in dict.fromkeys(USERS)
        ]

    def restaurant_documents(self):
        categories = [*CATEGORIES, None]
        for restaurant in dict.fromkeys(RESTAURANTS):
            menu = [
                {
                    "_id": item,
                    "name": self.choice(NAMES),
                    "category": self.choice(categories),
                }
                for item in self.sample([*PRODUCTS, *PRODUCTS, None], 11)
            ]
            yield {
                "restaurant_id": restaurant,
                "name": self.choice(NAMES),
                "menu": [None, *menu],
            }
        yield {"restaurant_id": "bare", "name": "empty menu", "menu": []}
        yield {"restaurant_id": "shut", "name": None, "menu": None}

    def typed_messages(self, base_time, make_payload):
        for metadata in self.arrivals(300, base_time):
            envelope = {"object_id": 1, "object_type": self.or_null("order")}
            yield {**metadata, **envelope, "payload": make_payload()}

    def nullable(self, **fields):
        return self.or_null(
            {name: self.or_null(value) for name, value in fields.items()}
        )

    def enriched_order_messages(self):
        def make_product():
            return self.nullable(
                id=self.choice(PRODUCTS) * self.randint(1, 4),
                price=5,
                quantity=self.choice(QUANTITIES),
                name=self.choice(NAMES),
                category=self.choice(CATEGORIES),
            )

        def make_payload():
            return self.nullable(
                id=self.choice([1, self.randint(1, 90), self.randint(1, 90)]),
                date=datetime(2023, 12, self.randint(20, 22), self.choice([0, 23])),
                cost=self.choice([10, None, 2**40]),
                payment=self.randint(-5, 5),
                status=self.choice(["CLOSED", "CLOSED", "CANCELLED", "closed", None]),
                restaurant=self.nullable(
                    id=self.choice(RESTAURANTS), name=self.choice(NAMES)
                ),
                user=self.nullable(
                    id=self.choice(USERS),
                    name=self.choice(NAMES),
                    login=self.choice(NAMES),
                ),
                products=self.several(make_product),
            )

        return self.typed_messages(datetime(2023, 12, 22), make_payload)

    def keyed_order_messages(self):
        def make_product():
            return self.nullable(
                category_id=self.choice(CATEGORIES),
                category_name=self.choice(NAMES),
                product_id=self.choice(PRODUCTS) * self.randint(1, 8),
                product_name=self.choice(NAMES),
                quantity=self.choice(QUANTITIES),
            )

        def make_payload():
            order = self.choice(
                ["o1", f"o{self.randint(1, 90)}", f"o{self.randint(1, 90)}"]
            )
            user = self.choice(USERS)
            return self.nullable(
                order_id=order, user_id=user, products=self.several(make_product)
            )

        return self.typed_messages(datetime(2023, 12, 7), make_payload)

    def bank_time(self):
        day = datetime(2022, 10, 1) + timedelta(
            days=self.choice([-1, 0, 1, 2, 14, 19, 30, 31])
        )
        offsets = [0, 0, 1, 999, 1_500, 9_000_000_000, 86_399_999_999]
        timestamp = day + timedelta(microseconds=self.choice(offsets))
        epoch_edge_cases = [
            datetime(1970, 1, 1),
            datetime(1969, 12, 31, 23, 59, 59, 999_500),
        ]
        return self.mostly(timestamp, epoch_edge_cases, 0.02)

    def transaction(self):
        fields = {
            "operation_id": self.mostly(
                self.choice(OPERATION_IDS), ["", "1", OPERATION_IDS[0] + "\n"]
            ),
            "account_number_from": self.choice([1, 1, 11, 12, 2**40, 0, -1]),
            "account_number_to": self.choice([11, 1, 21, 0]),
            "currency_code": self.choice([420, 420, 430, 430, 440, 995, 0]),
            "country": self.mostly("Utopia", EDGE_CASE_COUNTRIES, 0.2),
            "status": self.choice(STATUSES),
            "transaction_type": self.mostly("transfer", ["t" * 30, "t" * 31]),
            "amount": self.choice([1, 7, 100, 0, -3, 2**40]),
            "transaction_dt": self.bank_time(),
        }
        return {name: self.or_null(value) for name, value in fields.items()}

    def bank_transactions(self):
        for _ in range(600):
            row = self.transaction()
            delay = timedelta(seconds=self.choice([0, 0, 59, 60, 90_000]))
            arrived_at = (row["transaction_dt"] or datetime(2022, 10, 1)) + delay
            yield from [{**row, "arrived_at": arrived_at}] * self.choice([1, 1, 1, 2])

    def currency_rates(self):
        for _ in range(70):
            fields = {
                "date_update": self.bank_time(),
                "currency_code": self.choice([420, 430, 440, 0]),
                "currency_code_with": self.choice([420, 420, 420, 430]),
                "currency_with_div": Decimal(self.choice(RATES)),
            }
            row = {
                name: self.mostly(value, [None], 0.1) for name, value in fields.items()
            }
            yield from [row] * self.choice([1, 1, 1, 2])

    def staging_csv_lines(self):
        edge_case_fields = [
            "",
            " 1",
            "+1",
            "-0",
            "007",
            "1.0",
            "1e-05",
            ".5",
            "NaN",
            "٣",
            *INVALID_TIMESTAMPS,
        ]
        edge_case_fields += [str(2**63 - 1), str(2**63), str(-(2**63))]
        for line_id in range(500):
            table = self.choice(
                ["transactions", "transactions", "currencies", "Currencies"]
            )
            rate = [self.bank_time(), 430, 420, self.choice(["0.5", "-3", "", "2E+3"])]
            values = self.transaction().values() if table == "transactions" else rate
            fields = ["" if value is None else str(value) for value in values]
            line = ",".join(self.mostly(field, edge_case_fields) for field in fields)
            malformed_lines = [None, "", f"{line},", line.partition(",")[2]]
            yield {
                "line_id": line_id,
                "dest_table": table,
                "csv_line": self.mostly(line, malformed_lines),
            }

    def srv_wf_settings(self):
        watermarks = [
            "2022-10-02 02:30",
            "2022-10-02 02:30:01.5",
            "2022-10-02 02:30.5",
            None,
            5,
        ]
        settings = [
            json.dumps({"last_loaded_id": value})
            for value in watermarks + INVALID_TIMESTAMPS
        ]
        settings += ['"', "{}", "42", '{"last']
        settings += ['"' + text.replace('"', '""') + '"' for text in settings]
        rows = [("a", f"workflow {i}", text) for i, text in enumerate(settings)]
        sub_millisecond_watermark = '{"last_loaded_id": "2022-10-02 00:00:00.000001"}'
        rows += [
            ("b", "transactions_to_stg_workflow", sub_millisecond_watermark),
            (
                "b",
                "transactions_to_stg_workflow",
                '{"last_loaded_id": "2022-10-03 00:00"}',
            ),
            (
                "c",
                "transactions_to_stg_workflow",
                '{"last_loaded_id": "2022-09-01 00:00"}',
            ),
            (
                "a",
                "Transactions_to_stg_workflow",
                '{"last_loaded_id": "2023-01-01 00:00"}',
            ),
            ("a", "currencies_to_stg_workflow", '{"last_loaded_id": "never"}'),
            (
                "b",
                "currencies_to_stg_workflow",
                '{"last_loaded_id": "2023-01-01 00:00"}',
            ),
        ]
        columns = ("id", "workflow_key", "workflow_settings")
        return [dict(zip(columns, row)) for row in rows + rows[:2]]

    def dumped(self, count, tables, make_fields):
        for row_id in self.sample(range(-5, 10 * count), count):
            table = self.mostly(
                self.choice(tables).name, ["h_other", "H_USER", "s_order_cost"]
            )
            base_fields = {
                "row_pk": self.dumped_key(40),
                "load_dt": self.or_null(datetime(2023, 11, 1)),
            }
            yield {
                "row_id": row_id,
                "vault_table": table,
                **base_fields,
                **make_fields(table),
            }

    def dumped_key(self, num_keys):
        return self.mostly(f"key-{self.randint(1, num_keys)}", [None, "KEY-1", ""], 0.1)

    def stored_hubs(self):
        order_ids = [
            *map(str, range(-2, 9)),
            "01",
            "+2",
            " 3",
            "4.0",
            "-0",
            "x",
            str(2**63),
        ]
        key_pools = (USERS, PRODUCTS, CATEGORIES, RESTAURANTS, order_ids)
        natural_keys = {hub.name: keys for hub, keys in zip(model.HUBS, key_pools)}

        def make_fields(table):
            natural_key = self.choice(
                [*natural_keys.get(table, USERS), "999", "998", None]
            )
            order_dt = self.or_null(datetime(2023, 10, 30))
            return {
                "row_pk": self.dumped_key(9),
                "natural_key": natural_key,
                "order_dt": order_dt,
            }

        return self.dumped(70, model.HUBS, make_fields)

    def stored_links(self):
        def make_fields(table):
            return {"left_pk": self.dumped_key(9), "right_pk": self.dumped_key(9)}

        return self.dumped(200, model.LINKS, make_fields)

    def stored_satellites(self):
        def make_fields(table):
            names = {"name": self.choice(NAMES), "login": self.choice(NAMES)}
            return {
                "hub_pk": self.dumped_key(9),
                **names,
                "cost": 1,
                "payment": 2,
                "status": "OLD",
            }

        return self.dumped(100, model.SATELLITES, make_fields)


def write_table(output_dir: Path, name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_TABLES[name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _RowGenerator(seed)
    for name in SOURCE_TABLES:
        write_table(output_dir, name, getattr(generator, name)())
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name in SOURCE_TABLES:
        write_table(output_dir, name, [])
    return str(output_dir)
