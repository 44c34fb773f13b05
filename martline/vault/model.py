"""Declarative definitions of the fourteen Data Vault tables, which share one loader.

A hub lists business keys, a link pairs two hubs, and a satellite holds a hub's latest
attributes. Links and satellites store the business keys alongside the hubs' surrogate keys, so
that readers need not join a hub just to look up a key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martline.functions.keys import surrogate_key
from martline.operators.latest import latest_per_key

# Order-level and line-level source fields available to the tables, with their data types.
ORDER_FIELDS = {
    "order_id": "bigint",
    "order_dt": "timestamp_ntz",
    "cost": "bigint",
    "payment": "bigint",
    "status": "string",
    "user_id": "string",
    "user_name": "string",
    "user_login": "string",
    "restaurant_id": "string",
    "restaurant_name": "string",
}
LINE_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "category_name": "string",
}


@dataclass(frozen=True)
class Entity:
    """A business entity modeled as a hub."""

    name: str
    business_key: str

    @property
    def hub_key(self) -> str:
        return f"h_{self.name}_pk"

    def key_of(self, business_key: Column) -> Column:
        """Compute the hub's surrogate key for a business key that has no migrated key."""
        return surrogate_key(f"h_{self.name}", business_key)


@dataclass(frozen=True, eq=False)
class VaultTable:
    """A hub, link or satellite with one row per combination of ``entities``.

    ``attributes`` maps column names to source fields. ``load_dt`` and ``msg_seq`` are the arrival
    time and sequence number of the latest message containing the row. For line-level attributes,
    ``line_no`` breaks ties within that message.
    """

    name: str
    primary_key: str
    entities: tuple[Entity, ...]
    attributes: Mapping[str, str] = field(default_factory=dict)

    @property
    def business_keys(self) -> list[str]:
        return [entity.business_key for entity in self.entities]

    @property
    def _sources(self) -> dict[str, str]:
        return {**{key: key for key in self.business_keys}, **self.attributes}

    @property
    def needs_lines(self) -> bool:
        return any(source in LINE_FIELDS for source in self._sources.values())

    @property
    def _arrival(self) -> dict[str, str]:
        has_line_attributes = any(
            source in LINE_FIELDS for source in self.attributes.values()
        )
        return (
            {"msg_seq": "bigint", "line_no": "int"}
            if has_line_attributes
            else {"msg_seq": "bigint"}
        )

    @property
    def schema(self) -> str:
        field_types = ORDER_FIELDS | LINE_FIELDS
        columns = {
            self.primary_key: "string",
            **{entity.hub_key: "string" for entity in self.entities},
            **{name: field_types[source] for name, source in self._sources.items()},
            "load_dt": "timestamp_ntz",
            **self._arrival,
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    def mentions(self, df: DataFrame) -> DataFrame:
        """Project orders or order lines onto this table's columns, excluding surrogate keys."""
        columns = [f"{source} AS {name}" for name, source in self._sources.items()]
        return df.selectExpr(*columns, "msg_ts AS load_dt", *self._arrival)

    def latest(self, df: DataFrame, lists: Sequence[str] = ()) -> DataFrame:
        """Return the latest record per business key, preserving any stored surrogate keys."""
        return latest_per_key(df, self.business_keys, list(self._arrival), lists=lists)

    def with_primary_key(self, df: DataFrame) -> DataFrame:
        """Derive a link's or satellite's primary key from its hub keys. Hubs are left unchanged."""
        hub_keys = [entity.hub_key for entity in self.entities]
        if self.primary_key in hub_keys:
            return df
        return df.withColumn(
            self.primary_key, surrogate_key(self.name, *map(col, hub_keys))
        )


def _hub(entity: Entity, **attributes: str) -> VaultTable:
    return VaultTable(f"h_{entity.name}", entity.hub_key, (entity,), attributes)


def _link(left: Entity, right: Entity) -> VaultTable:
    base_name = f"{left.name}_{right.name}"
    return VaultTable(f"l_{base_name}", f"hk_{base_name}_pk", (left, right))


def _satellite(entity: Entity, suffix: str, **attributes: str) -> VaultTable:
    base_name = f"{entity.name}_{suffix}"
    return VaultTable(f"s_{base_name}", f"hk_{base_name}_pk", (entity,), attributes)


USER = Entity("user", "user_id")
PRODUCT = Entity("product", "product_id")
CATEGORY = Entity("category", "category_name")
RESTAURANT = Entity("restaurant", "restaurant_id")
ORDER = Entity("order", "order_id")

H_USER = _hub(USER)
H_PRODUCT = _hub(PRODUCT)
H_CATEGORY = _hub(CATEGORY)
H_RESTAURANT = _hub(RESTAURANT)
H_ORDER = _hub(ORDER, order_dt="order_dt")

L_ORDER_PRODUCT = _link(ORDER, PRODUCT)
L_ORDER_USER = _link(ORDER, USER)
L_PRODUCT_RESTAURANT = _link(PRODUCT, RESTAURANT)
L_PRODUCT_CATEGORY = _link(PRODUCT, CATEGORY)

S_USER_NAMES = _satellite(USER, "names", username="user_name", userlogin="user_login")
S_PRODUCT_NAMES = _satellite(PRODUCT, "names", name="product_name")
S_RESTAURANT_NAMES = _satellite(RESTAURANT, "names", name="restaurant_name")
S_ORDER_COST = _satellite(ORDER, "cost", cost="cost", payment="payment")
S_ORDER_STATUS = _satellite(ORDER, "status", status="status")

HUBS = (H_USER, H_PRODUCT, H_CATEGORY, H_RESTAURANT, H_ORDER)
LINKS = (L_ORDER_PRODUCT, L_ORDER_USER, L_PRODUCT_RESTAURANT, L_PRODUCT_CATEGORY)
SATELLITES = (
    S_USER_NAMES,
    S_PRODUCT_NAMES,
    S_RESTAURANT_NAMES,
    S_ORDER_COST,
    S_ORDER_STATUS,
)
TABLES = HUBS + LINKS + SATELLITES
HUB_BY_ENTITY = {hub.entities[0]: hub for hub in HUBS}
