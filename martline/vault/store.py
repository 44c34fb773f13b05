"""Data Vault storage: loading, reading and surrogate key resolution."""

from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode_outer

from martline.operators.joins import (
    KeyFrequencies,
    cached_census,
    look_up,
    prefilter_by_batch_keys,
)
from martline.operators.sizing import fits_broadcast
from martline.sinks.folders import Folder
from martline.sinks.keyed import KeyedTable
from martline.vault.messages import (
    keyed_records,
    extract_business_keys,
    product_lines,
    keyed_lines_to_records,
)
from martline.vault.model import (
    CATEGORY,
    HUB_BY_ENTITY,
    HUBS,
    LINE_FIELDS,
    ORDER,
    PRODUCT,
    TABLES,
    USER,
    Entity,
    VaultTable,
)
from martline.workspace import run_concurrently, write_all

MIGRATION = "takeover"
MIGRATION_MARKER = "_adopted"
# All tables look up legacy keys concurrently, so they share the session's broadcast threshold.
BROADCAST_FRACTION = 1 / len(TABLES)


class Vault:
    """The vault tables stored under ``warehouse``: all fourteen by default, or a given subset."""

    def __init__(
        self, spark: SparkSession, warehouse: str, tables: Sequence[VaultTable] = TABLES
    ):
        self.spark = spark
        self._folder = Folder(spark, f"{warehouse}/vault")
        self.stored = {
            table: KeyedTable(
                spark, self._folder / table.name, table.schema, table.latest
            )
            for table in tables
        }

    @property
    def is_adopted(self) -> bool:
        """Whether the vault was migrated from a legacy system and so contains legacy keys."""
        return self._folder.has(MIGRATION_MARKER)

    def adopt(self, dfs_by_table: Mapping[VaultTable, DataFrame]) -> None:
        """Seed a new vault with rows that already have keys. A rerun fills only empty tables."""
        if any(store.loads() for store in self.stored.values()) and not self.is_adopted:
            raise ValueError(
                "Only a vault without loads can take over another one's keys."
            )
        self._folder.make(MIGRATION_MARKER)
        merges = [
            partial(self.stored[t].merge_folded, dfs_by_table[t], MIGRATION)
            for t in dfs_by_table
        ]
        run_concurrently(self.spark, *merges)

    def adopted(self, table: VaultTable) -> DataFrame:
        """Return a table's migrated rows. They are immutable, so their keys are stable."""
        if MIGRATION not in self.stored[table].loads():
            raise RuntimeError(f"The takeover of {table.name} has not finished.")
        return self.stored[table].changes(MIGRATION)

    def census_of(
        self, orders: DataFrame
    ) -> AbstractContextManager[KeyFrequencies | None]:
        """Compute key frequencies of cached ``orders`` once for all lookups, if any are needed."""
        if not self.is_adopted:
            return nullcontext()
        keys_df = extract_business_keys(orders)
        return cached_census(keys_df, *keys_df.columns)

    def with_hub_keys(
        self, rows: DataFrame, *entities: Entity, census: KeyFrequencies | None = None
    ) -> DataFrame:
        """Add the hub keys of ``entities``. Only a migrated vault needs lookups for this."""
        hubs = [HUB_BY_ENTITY[entity] for entity in entities]
        return _resolve_hub_keys(self._with_kept_keys(rows, hubs, census), entities)

    def keyed_records(
        self, orders: DataFrame, census: KeyFrequencies | None = None
    ) -> DataFrame:
        """Convert orders to counter service records that use the hubs' surrogate keys."""
        if not self.is_adopted:
            return keyed_records(orders)
        # Lookups salt hot keys using all columns, so Spark cannot prune the unused ones itself.
        headers_df = orders.select(
            "msg_seq", "msg_ts", "object_type", "order_id", "user_id"
        )
        lines_df = product_lines(orders).select(
            "msg_seq", "line_no", "quantity", *LINE_FIELDS
        )
        return keyed_lines_to_records(
            self.with_hub_keys(headers_df, ORDER, USER, census=census),
            self.with_hub_keys(lines_df, PRODUCT, CATEGORY, census=census),
        )

    def load(
        self, orders: DataFrame, load: str, census: KeyFrequencies | None = None
    ) -> None:
        """Upsert valid ``orders`` into every table, keeping the last record to arrive per key.

        Surrogate keys are either derived or fixed at migration, so the tables are independent
        and load concurrently. Rerunning an interrupted load completes the remaining tables.
        Pass the same ``census_of`` result here and to ``keyed_records`` to count keys only once.
        """
        table_groups = defaultdict(list)
        for table in self.stored:
            table_groups[table.entities].append(table)
        with nullcontext(census) if census else self.census_of(orders) as census:
            load_group = partial(
                self._load_family, orders=orders, load=load, census=census
            )
            run_concurrently(
                self.spark,
                *(partial(load_group, group) for group in table_groups.values()),
            )

    def read(
        self, table: VaultTable, with_kept_pk: bool = False, without: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, dropping the columns that are only used to order its loads.

        ``with_kept_pk`` adds ``kept_pk``: the legacy key of a migrated row, otherwise null.
        Computing it reads and shuffles every column except those excluded by ``without``.
        """

        def merge_migrated_rows(loaded_df: DataFrame) -> DataFrame:
            migrated_df = self.adopted(table).withColumn(
                "kept_pk", col(table.primary_key)
            )
            versions_df = loaded_df.unionByName(migrated_df, allowMissingColumns=True)
            latest_df = table.latest(versions_df.drop(*without), lists=["kept_pk"])
            return latest_df.withColumn("kept_pk", explode_outer("kept_pk"))

        store = self.stored[table]
        df = (
            store.read(fold=merge_migrated_rows, supplied=MIGRATION)
            if with_kept_pk
            else store.read()
        )
        return df.drop("msg_seq", "line_no", *without)

    def with_business_keys(self, rows: DataFrame, *hubs: VaultTable) -> DataFrame:
        """Add the business keys of ``hubs`` to ``rows`` by joining on their surrogate keys.

        One pass over ``rows`` finds the hot keys for all hubs that are too large to broadcast.
        """
        hub_dfs = {
            hub.primary_key: self.read(hub).select(hub.primary_key, *hub.business_keys)
            for hub in hubs
        }
        large_hub_keys = [
            key for key, hub_df in hub_dfs.items() if not fits_broadcast(hub_df)
        ]
        key_frequencies = (
            KeyFrequencies(rows, *large_hub_keys) if len(large_hub_keys) > 1 else None
        )
        joined_df = rows
        for key, hub_df in hub_dfs.items():
            joined_df = look_up(
                joined_df, hub_df, key, "left", counted=rows, census=key_frequencies
            )
        return joined_df

    def discard_folded(self) -> None:
        for store in self.stored.values():
            store.discard_folded()

    def _load_family(
        self,
        table_group: Sequence[VaultTable],
        orders: DataFrame,
        load: str,
        census: KeyFrequencies | None,
    ) -> None:
        """Load tables that share keys, such as a hub and its satellites, from one aggregation."""
        attributes = ChainMap(*(table.attributes for table in table_group))
        combined_table = replace(table_group[0], attributes=attributes)
        source_df = product_lines(orders) if combined_table.needs_lines else orders
        latest_df = combined_table.latest(combined_table.mentions(source_df))

        def upsert(table: VaultTable, df: DataFrame) -> None:
            updates_df = _coalesce_legacy_key(table.with_primary_key(df), table)
            self.stored[table].merge_folded(updates_df, load)

        hubs = [HUB_BY_ENTITY[entity] for entity in combined_table.entities]
        non_hubs = [table for table in table_group if table not in HUBS]
        # Look up a link's own key last, or one task would hold both that join and the aggregation.
        joined_df = self._with_kept_keys(
            latest_df, [*hubs, *non_hubs], census, combined_table.business_keys
        )
        keyed_df = _resolve_hub_keys(joined_df, combined_table.entities)
        write_all(
            keyed_df, *(partial(upsert, table, keyed_df) for table in table_group)
        )

    def _with_kept_keys(
        self,
        rows: DataFrame,
        tables: Sequence[VaultTable],
        census: KeyFrequencies | None,
        unique_key: list[str] | None = None,
    ) -> DataFrame:
        """In a migrated vault, add each row's legacy key from each of ``tables``, or null.

        Derived keys are added later because they do not compress and would inflate every shuffle.
        """
        joined_df = rows
        for table in tables if self.is_adopted else ():
            join_keys = table.business_keys
            legacy_df = self.adopted(table).select(
                *join_keys, col(table.primary_key).alias(_legacy_pk_column(table))
            )
            joined_df = look_up(
                joined_df,
                prefilter_by_batch_keys(legacy_df, rows, join_keys[0], census),
                join_keys,
                "left",
                counted=rows,
                broadcast_share=BROADCAST_FRACTION,
                census=census,
                has_hot_keys=join_keys != unique_key,
            )
        return joined_df


def _legacy_pk_column(table: VaultTable) -> str:
    return f"kept_{table.primary_key}"


def _coalesce_legacy_key(rows: DataFrame, table: VaultTable) -> DataFrame:
    """Replace the derived primary key of ``table`` with the legacy key where one exists."""
    legacy_pk = _legacy_pk_column(table)
    primary_key = table.primary_key
    if legacy_pk not in rows.columns:
        return rows
    return rows.withColumn(primary_key, coalesce(legacy_pk, primary_key)).drop(
        legacy_pk
    )


def _resolve_hub_keys(rows: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    keyed_df = rows.withColumns(
        {e.hub_key: e.key_of(rows[e.business_key]) for e in entities}
    )
    return reduce(
        _coalesce_legacy_key, (HUB_BY_ENTITY[entity] for entity in entities), keyed_df
    )
