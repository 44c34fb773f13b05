"""Idempotent writes to database tables over JDBC. Missing tables are created."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class DatabaseAppendTable:
    """An append-only JDBC table with a ``load_name`` column in addition to ``schema``.

    Each task commits independently, so a failure can leave a partial load. ``key`` uniquely
    identifies rows within a load, and a retry inserts only those that are still missing.
    """

    name: str
    schema: str
    key: Sequence[str]
    options: Mapping[str, str] = field(repr=False)

    def append(self, df: DataFrame, load: str) -> None:
        df = df.to(StructType.fromDDL(self.schema)).withColumn("load_name", lit(load))
        options = {"createTableColumnTypes": "load_name VARCHAR(100)", **self.options}
        insert(df.limit(0), self.name, options)
        target = (
            df.sparkSession.read.format("jdbc")
            .options(**options, dbtable=self.name)
            .load()
        )
        existing_keys = target.filter(col("load_name") == load).select(*self.key)
        join_condition = [df[name].eqNullSafe(existing_keys[name]) for name in self.key]
        insert(df.join(existing_keys, join_condition, "left_anti"), self.name, options)


def upsert(
    df: DataFrame, table: str, key: Sequence[str], options: Mapping[str, str]
) -> None:
    """Atomically upsert ``df``, in which ``key`` must be unique and non-null.

    Executors write to a temporary table in parallel, and the database applies it in a single
    MERGE statement. Rows of ``table`` with other keys are left unchanged.
    """
    spark = df.sparkSession
    temp_table = f"{table}_{uuid.uuid4().hex[:12]}"
    insert(df.limit(0), table, options)
    insert(df.limit(0), temp_table, options)
    try:
        insert(df, temp_table, options)
        execute(
            spark, _build_merge_statement(table, temp_table, df.columns, key), options
        )
    finally:
        execute(spark, f"DROP TABLE {temp_table}", options)


def _build_merge_statement(
    target: str, source: str, columns: Sequence[str], key: Sequence[str]
) -> str:
    merge_condition = " AND ".join(f'kept."{name}" = fresh."{name}"' for name in key)
    assignments = ", ".join(
        f'"{name}" = fresh."{name}"' for name in columns if name not in key
    )
    column_list = ", ".join(f'"{name}"' for name in columns)
    values = ", ".join(f'fresh."{name}"' for name in columns)
    when_matched = f"WHEN MATCHED THEN UPDATE SET {assignments}" if assignments else ""
    return (
        f"MERGE INTO {target} kept USING {source} fresh ON {merge_condition} {when_matched} "
        f"WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({values})"
    )


def insert(df: DataFrame, table: str, options: Mapping[str, str]) -> None:
    """Append ``df``. Each task commits independently, so a failure can leave a partial write."""
    df.write.format("jdbc").options(**options, dbtable=table).mode("append").save()


def execute(spark: SparkSession, statement: str, options: Mapping[str, str]) -> None:
    """Execute a single SQL statement over JDBC."""
    java = spark._jvm.java
    properties = java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, str(value))
    with closing(
        java.sql.DriverManager.getConnection(options["url"], properties)
    ) as connection:
        connection.createStatement().executeUpdate(statement)
