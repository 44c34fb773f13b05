"""Product and category counter marts, and decoding of the keyed orders that feed them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from martline import schemas
from martline.functions.rules import first_matching_rule
from martline.operators.decoding import typed_messages, with_rejection_reason
from martline.operators.latest import latest_per_key
from martline.sinks.keyed import KeyedTable

# Entries are ordered by message arrival, then by position in the message's product list.
ENTRY_ORDER = ("msg_seq", "line_no")
# Store counters as wide decimals so that sums of 64-bit quantities cannot overflow.
EXACT_SUM = "decimal(38,0)"


def decode_keyed(records: DataFrame) -> DataFrame:
    """Decode each message into a flat row, with a rejection ``reason`` and raw text if invalid."""
    reason = first_matching_rule(
        {
            "no_payload": col("payload").isNull(),
            "no_user": col("payload.user_id").isNull(),
            "no_products": col("payload.products").isNull(),
        }
    )
    messages = with_rejection_reason(
        typed_messages(records, schemas.KEYED_ORDER), reason
    )
    return messages.select("msg_seq", "msg_ts", "reason", "raw_value", "payload.*")


def order_entries(messages: DataFrame) -> DataFrame:
    """Explode product lists into one row per entry, skipping messages without a user ID."""
    return (
        messages.filter("user_id IS NOT NULL")
        .selectExpr("*", "posexplode(products) AS (index, entry)")
        .selectExpr(
            "msg_seq",
            "index + 1 AS line_no",
            "msg_ts",
            "order_id",
            "user_id",
            "entry.*",
        )
    )


@dataclass(frozen=True)
class CounterMart:
    """A mart of the total quantity (``order_cnt``) and latest item name per user and item."""

    item: str

    @property
    def name(self) -> str:
        return f"user_{self.item}_counters"

    @property
    def item_id(self) -> str:
        return f"{self.item}_id"

    @property
    def item_name(self) -> str:
        return f"{self.item}_name"

    @property
    def key(self) -> list[str]:
        return ["user_id", self.item_id]

    @property
    def plain_schema(self) -> str:
        """The four-column schema exposed to consumers of the mart."""
        return f"user_id string, {self.item_id} string, {self.item_name} string, order_cnt bigint"

    def additions(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the counter delta for each entry with an item ID. A null quantity counts as 0."""
        quantity = zeroifnull("quantity").cast(EXACT_SUM).alias("order_cnt")
        return entries.filter(col(self.item_id).isNotNull()).select(
            *extra_cols, *self.key, self.item_name, quantity, *ENTRY_ORDER
        )

    def fold(self, deltas: DataFrame, *group_cols: str) -> DataFrame:
        """Sum ``deltas`` by ``group_cols`` and the mart key, keeping the latest item name."""
        return latest_per_key(
            deltas, [*group_cols, *self.key], ENTRY_ORDER, sums=["order_cnt"]
        )

    def counters(self, entries: DataFrame) -> DataFrame:
        """Compute counters from ``entries`` alone, ignoring stored state."""
        return self.fold(self.additions(entries))

    def table(self, spark: SparkSession, warehouse: str) -> KeyedTable:
        schema = f"""
            user_id string, {self.item_id} string, {self.item_name} string, order_cnt {EXACT_SUM},
            msg_seq bigint, line_no int
        """
        return KeyedTable(spark, f"{warehouse}/{self.name}", schema, self.fold)

    def read(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """Read the stored mart. Counters that overflow bigint are null; see ``overflowing``."""
        stored_counters = self.table(spark, warehouse).read()
        return stored_counters.withColumn(
            "order_cnt", col("order_cnt").try_cast("bigint")
        )

    def overflowing(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """Return the counters that overflow bigint, with their exact values."""
        return (
            self.table(spark, warehouse)
            .read()
            .filter("try_cast(order_cnt AS bigint) IS NULL")
        )

    def listing(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """Read the stored mart using the column names common to both marts."""
        return (
            self.read(spark, warehouse)
            .select(lit(self.item), *self.key, self.item_name, "order_cnt")
            .toDF("mart", "user_id", "item_id", "item_name", "order_cnt")
        )


PRODUCT_MART = CounterMart("product")
CATEGORY_MART = CounterMart("category")
MARTS = (PRODUCT_MART, CATEGORY_MART)
