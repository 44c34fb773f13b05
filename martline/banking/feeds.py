"""Schemas and constraints for the two staging tables, shared by loaders and reports."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from martline.functions.text import is_uuid
from martline.functions.times import MICROSECOND, MILLISECOND, truncate


@dataclass(frozen=True)
class Field:
    """A staging table column and its constraints."""

    name: str
    type: str
    required: bool = True
    uuid: bool = False
    max_bytes: int | None = None
    bounds: tuple[float, float] | None = None

    def violations(self) -> dict[str, Column]:
        """Map each constraint name to a predicate that is true for rows violating it."""
        column, rules = col(self.name), {}
        if self.required:
            rules["not_null"] = column.isNull()
        if self.uuid:
            rules["uuid"] = ~is_uuid(column)
        if self.max_bytes:
            rules["max_bytes"] = octet_length(column) > self.max_bytes
        if self.bounds:
            rules["bounds"] = ~column.between(*self.bounds)
        return rules


@dataclass(frozen=True)
class Feed:
    """A staging table's schema and load settings. The primary key is declared but not enforced."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    time_column: str
    time_unit: int
    workflow_key: str
    batch_limit: int

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def order(self) -> list[str]:
        """The staging table's sort columns."""
        return list(dict.fromkeys([self.time_column, *self.primary_key]))

    def bounded(self, column: str, min_value: float, max_value: float) -> "Feed":
        """Return a copy that requires ``column`` to be between ``min_value`` and ``max_value``."""
        fields = [
            (
                replace(field, bounds=(min_value, max_value))
                if field.name == column
                else field
            )
            for field in self.fields
        ]
        return replace(self, fields=tuple(fields))

    def at_stored_precision(self, df: DataFrame) -> DataFrame:
        """Truncate the time column to the staging table's precision."""
        return df.withColumn(
            self.time_column, truncate(col(self.time_column), self.time_unit)
        )


RATES = Feed(
    name="currencies",
    fields=(
        Field("date_update", "timestamp_ntz"),
        Field("currency_code", "bigint"),
        Field("currency_code_with", "bigint"),
        Field("currency_with_div", "double", required=False),
    ),
    primary_key=("date_update", "currency_code", "currency_code_with"),
    time_column="date_update",
    time_unit=MICROSECOND,
    workflow_key="currencies_to_stg_workflow",
    batch_limit=10_000,
)

TRANSACTIONS = Feed(
    name="transactions",
    fields=(
        Field("operation_id", "string", uuid=True),
        Field("account_number_from", "bigint"),
        Field("account_number_to", "bigint"),
        Field("currency_code", "bigint"),
        Field("country", "string", max_bytes=50),
        Field("status", "string", max_bytes=20),
        Field("transaction_type", "string", max_bytes=30),
        Field("amount", "bigint"),
        Field("transaction_dt", "timestamp_ntz"),
    ),
    primary_key=("operation_id",),
    time_column="transaction_dt",
    time_unit=MILLISECOND,
    workflow_key="transactions_to_stg_workflow",
    batch_limit=50_000,
)

FEEDS = (RATES, TRANSACTIONS)
