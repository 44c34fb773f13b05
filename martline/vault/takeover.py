"""Migrate a legacy system's vault while preserving its surrogate keys."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    grouping,
    lit,
    try_element_at,
    when,
)

from martline.functions.rules import first_matching_rule
from martline.operators.joins import KeyFrequencies, look_up
from martline.operators.sizing import repartition_for_caching
from martline.session import configured, shuffle_partitions
from martline.sinks.append import AppendTable
from martline.vault import model
from martline.vault.model import VaultTable
from martline.vault.store import BROADCAST_FRACTION, Vault
from martline.workspace import materialized, materialize_partitioned

DUMP_TABLES = ("stored_hubs", "stored_links", "stored_satellites")
# The dump's attribute types, and the vault-to-dump mapping for columns whose names differ.
DUMP_ATTRIBUTES = {
    "order_dt": "timestamp_ntz",
    "name": "string",
    "login": "string",
    "cost": "bigint",
    "payment": "bigint",
    "status": "string",
}
DUMP_COLUMN_MAPPING = {"username": "name", "userlogin": "login"}
# The lowest sequence number, so that any message supersedes a migrated row.
MIGRATION_MSG_SEQ = -(2**63)

REJECTED_SCHEMA = """
    row_id bigint, vault_table string, row_pk string, part_1 string, part_2 string, reason string
"""

# Column sets that must be unique. A row that duplicates an earlier one is rejected.
_UNIQUE_CONSTRAINTS = {
    "key": ["known_table", "row_pk"],
    "identity": ["known_table", "part_1", "part_2"],
}

_look_up_keys = partial(look_up, how="left", broadcast_share=BROADCAST_FRACTION)


@dataclass(frozen=True)
class VaultDump:
    """A legacy vault exported as three tables, with each row tagged by its ``vault_table``."""

    hubs: DataFrame
    links: DataFrame
    satellites: DataFrame

    def rows(self) -> DataFrame:
        """Union all rows, with their natural key or foreign keys in ``part_1`` and ``part_2``.

        ``known_table`` is null unless the row names a table of its type (hub, link or satellite).
        """

        def normalize(
            df: DataFrame, tables: tuple, first_key: str, second_key: Column
        ) -> DataFrame:
            is_known = df.vault_table.isin([table.name for table in tables])
            known_table = when(is_known, df.vault_table)
            columns = {
                "known_table": known_table,
                "part_1": df[first_key],
                "part_2": second_key,
            }
            return df.withColumns(columns).drop(first_key, "right_pk")

        dfs = [
            normalize(self.hubs, model.HUBS, "natural_key", lit("")),
            normalize(self.links, model.LINKS, "left_pk", col("right_pk")),
            normalize(self.satellites, model.SATELLITES, "hub_pk", lit("")),
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def read(self, table: VaultTable) -> DataFrame:
        """Return the hub keys of one table, using the stored vault's column names."""
        source_columns = ["row_pk"] if table in model.HUBS else ["part_1", "part_2"]
        keys = [
            col(name).alias(e.hub_key)
            for name, e in zip(source_columns, table.entities)
        ]
        return self.rows().filter(col("known_table") == table.name).select(*keys)


def get_rejected_table(spark: SparkSession, warehouse: str) -> AppendTable:
    """Return the quarantine table of rejected dump rows and their rejection reasons."""
    return AppendTable(spark, f"{warehouse}/takeover_quarantine", REJECTED_SCHEMA)


def migrate_vault(dump: VaultDump, warehouse: str) -> Vault:
    """Seed a new vault with the valid rows of ``dump`` and quarantine the rest.

    A row is rejected if its key or identity is null or duplicates one with a lower ``row_id`` in
    the same table, if it is an order whose id is not a canonical 64-bit integer, or if it
    references a hub row that was not migrated. Later loads and published messages use the legacy
    keys. If the migration is interrupted, rerun it on the same dump.
    """
    spark = dump.hubs.sparkSession
    validated_df = _partition_by_target_table(
        _with_rejection_reason(dump.rows().filter("vault_table IS NOT NULL"))
    )
    dependents_df = _partition_by_target_table(_with_natural_keys(validated_df))
    hubs_df = validated_df.withColumn("key_1", col("part_1"))
    vault = Vault(spark, warehouse)
    vault.adopt(
        {
            t: _to_vault_schema(hubs_df if t in model.HUBS else dependents_df, t)
            for t in model.TABLES
        }
    )
    rejected_df = validated_df.unionByName(
        dependents_df, allowMissingColumns=True
    ).filter("adopter IS NULL")
    get_rejected_table(spark, warehouse).append(rejected_df, "takeover")
    return vault


def list_vault_rows(vault: Vault) -> DataFrame:
    """Union all tables into one schema, with the legacy key of migrated rows in ``kept_pk``."""

    def read_normalized(table: VaultTable) -> DataFrame:
        dump_to_vault = {
            DUMP_COLUMN_MAPPING.get(name, name): name for name in table.attributes
        }
        first_key, second_key, *_ = *table.business_keys, "''"
        foreign_keys = [
            e.hub_key for e in table.entities if e.hub_key != table.primary_key
        ]
        return vault.read(table, with_kept_pk=True, without=foreign_keys).selectExpr(
            f"'{table.name}' AS vault_table",
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            f"{table.primary_key} AS row_pk",
            "kept_pk",
            "load_dt",
            *(
                f"{dump_to_vault.get(name, 'NULL')}::{dtype} AS {name}"
                for name, dtype in DUMP_ATTRIBUTES.items()
            ),
        )

    return reduce(DataFrame.union, map(read_normalized, vault.stored))


def _find_duplicates(df: DataFrame) -> DataFrame:
    """Find duplicate keys and identities in a single pass over the dump.

    Each result has the lowest row id (``first_row``), the row count (``work``) and the violated
    constraint (``counted_by``). Every row belongs to two grouping sets, so the input is
    repartitioned and the shuffle partition count is doubled to keep tasks small.
    """
    spark = df.sparkSession
    columns = ["known_table", "row_pk", "part_1", "part_2"]
    constraint = first_matching_rule(
        {name: grouping(key[-1]) == 0 for name, key in _UNIQUE_CONSTRAINTS.items()}
    )
    counts_df = (
        repartition_for_caching(df.select("row_id", *columns), "row_id")
        .groupingSets(list(_UNIQUE_CONSTRAINTS.values()), *columns)
        .agg(
            constraint.alias("counted_by"),
            F.min("row_id").alias("first_row"),
            count("*").alias("work"),
        )
    )
    with configured(
        spark, {"spark.sql.shuffle.partitions": str(2 * shuffle_partitions(spark))}
    ):
        return materialized(counts_df.filter("work > 1"))


def _with_rejection_reason(df: DataFrame) -> DataFrame:
    flagged_df = df
    all_duplicates_df = _find_duplicates(df)
    for name, key in _UNIQUE_CONSTRAINTS.items():
        duplicates_df = all_duplicates_df.filter(col("counted_by") == name)
        first_rows_df = duplicates_df.select(
            *key, col("first_row").alias(f"first_of_{name}")
        )
        flagged_df = _look_up_keys(
            flagged_df, first_rows_df, key, sizes=duplicates_df.select(*key, "work")
        )
    is_canonical_int = (
        col("part_1").try_cast("bigint").cast("string").eqNullSafe(col("part_1"))
    )
    reason = first_matching_rule(
        {
            "unknown_table": col("known_table").isNull(),
            "no_key": col("row_pk").isNull(),
            "no_identity": col("part_1").isNull() | col("part_2").isNull(),
            "repeated_key": col("first_of_key") < col("row_id"),
            "repeated_identity": col("first_of_identity") < col("row_id"),
            "bad_order_id": (col("known_table") == model.H_ORDER.name)
            & ~is_canonical_int,
        }
    )
    return flagged_df.select(*df.columns, reason.alias("reason"))


def _partition_by_target_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` partitioned by ``adopter``: the target table, or null if rejected."""
    target_table = when(col("reason").isNull(), col("known_table"))
    return materialize_partitioned(df.withColumn("adopter", target_table), "adopter")


def _filter_valid_rows(df: DataFrame, tables: Iterable[VaultTable]) -> DataFrame:
    return df.filter(col("adopter").isin([table.name for table in tables])).drop(
        "adopter"
    )


def _with_natural_keys(validated_df: DataFrame) -> DataFrame:
    """Add natural keys ``key_1`` and ``key_2`` to valid links and satellites, flagging orphans.

    Only links have a second foreign key, and only they can have hot keys: a satellite table has
    at most one valid row per hub row.
    """
    validated_df = validated_df.withColumns(
        {f"hub_{n}": _get_referenced_hub(n) for n in (1, 2)}
    )
    links_df = _filter_valid_rows(validated_df, model.LINKS)
    satellites_df = _filter_valid_rows(validated_df, model.SATELLITES)
    join_keys = {n: [f"hub_{n}", f"part_{n}"] for n in (1, 2)}
    key_frequencies = KeyFrequencies(links_df, *join_keys.values())

    def add_natural_key(
        df: DataFrame, n: int, tables: Iterable[VaultTable]
    ) -> DataFrame:
        hubs_df = _filter_valid_rows(
            validated_df,
            (model.HUB_BY_ENTITY[table.entities[n - 1]] for table in tables),
        )
        lookup_df = hubs_df.select("known_table", "row_pk", "part_1").toDF(
            *join_keys[n], f"key_{n}"
        )
        return _look_up_keys(df, lookup_df, join_keys[n], census=key_frequencies)

    dependents_df = add_natural_key(links_df, 2, model.LINKS).unionByName(
        satellites_df, allowMissingColumns=True
    )
    resolved_df = add_natural_key(dependents_df, 1, model.LINKS + model.SATELLITES)
    is_orphan = expr("key_1 IS NULL OR hub_2 IS NOT NULL AND key_2 IS NULL")
    return resolved_df.withColumn("reason", when(is_orphan, "no_hub_row"))


def _get_referenced_hub(position: int) -> Column:
    """Return the name of the hub referenced by a row's first or second foreign key."""
    tables = [table for table in model.TABLES if len(table.entities) >= position]
    map_args = [
        name
        for t in tables
        for name in (t.name, model.HUB_BY_ENTITY[t.entities[position - 1]].name)
    ]
    return try_element_at(create_map(*map(lit, map_args)), "known_table")


def _to_vault_schema(validated_df: DataFrame, table: VaultTable) -> DataFrame:
    dtypes = model.ORDER_FIELDS | model.LINE_FIELDS
    columns = {
        name: col(DUMP_COLUMN_MAPPING.get(name, name)) for name in table.attributes
    }
    for n, entity in enumerate(table.entities, 1):
        columns[entity.hub_key] = col(f"part_{n}")
        columns[entity.business_key] = col(f"key_{n}").try_cast(
            dtypes[entity.business_key]
        )
    columns[table.primary_key] = col("row_pk")
    sort_columns = {"msg_seq": lit(MIGRATION_MSG_SEQ), "line_no": lit(0)}
    return validated_df.filter(col("adopter") == table.name).withColumns(
        columns | sort_columns
    )
