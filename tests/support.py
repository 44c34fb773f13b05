"""Helpers for comparing results and building small test inputs."""

import io
import itertools
import json
import random
import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from martline.schemas import SOURCE_TABLES
from martline.sinks.folders import Folder
from martline.sources.dataset import Dataset
from martline.sources.topics import FolderTopic
from martline.streaming.service import Pace

# Force small tables to use the same plans as large ones: shuffle joins and multiple partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# This time zone has a DST gap from 02:00 to 03:00 on 2022-10-02.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "Australia/Adelaide"}

ONE_FILE_PER_BATCH = Pace(batch_bound=1, drain=True)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            scan_sql = f"read_parquet('{files}', hive_partitioning = false)"
            connection.execute(f"CREATE VIEW {name} AS FROM {scan_sql}")
    return connection


def fetch(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the result of ``sql``.

    Row order is ignored, and doubles are compared to 12 significant digits.
    """
    connection = connect(data_dir)
    connection.register("actual", actual_df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    schemas = [
        [column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    ]
    assert schemas[0] == schemas[1], schemas
    columns = ", ".join(
        f"printf('%.12g', \"{name}\")" if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in schemas[0]
    )

    def fetch_diff(left: str, right: str) -> list[tuple]:
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        return connection.execute(f"{diff_sql} ORDER BY ALL LIMIT 3").fetchall()

    extra = fetch_diff("actual", "expected")
    missing = fetch_diff("expected", "actual")
    assert not extra and not missing, f"surplus rows {extra}, missing rows {missing}"


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and sum the input rows of its tasks, as recorded in the Spark event log.

    Each cached batch counts as a single row.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            job()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "job").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of ``df``."""
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def list_parquet_files(root: str) -> set[Path]:
    """List the Parquet files under ``root``, skipping ``_``-prefixed paths hidden from readers."""
    files = (path.relative_to(root) for path in Path(root).rglob("*.parquet"))
    return {
        root / path for path in files if not any(part[0] == "_" for part in path.parts)
    }


def make_shuffled_topic(
    dataset: Dataset, name: str, root: Path, files: int = 3
) -> FolderTopic:
    """Build a topic with out-of-order batches by randomly splitting a table across files."""
    table = pq.read_table(f"{dataset.folder}/{name}.parquet")
    indices = random.Random(name).sample(range(table.num_rows), table.num_rows)
    (root / name).mkdir()
    for file_index in range(files):
        pq.write_table(
            table.take(indices[file_index::files]),
            root / name / f"{file_index}.parquet",
        )
    return FolderTopic(dataset.spark, str(root / name), SOURCE_TABLES[name])


class SimulatedStop(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_after(num_commits: int) -> Iterator[None]:
    """Crash the enclosed job after ``num_commits`` commits (the renames that publish output)."""
    original_rename = Folder.rename
    call_counter = itertools.count(1)

    def failing_rename(folder: Folder, name: str, new_name: str) -> None:
        call_number = next(call_counter)
        if call_number <= num_commits:
            original_rename(folder, name, new_name)
        if call_number >= num_commits:
            raise SimulatedStop

    expect_crash = pytest.raises((SimulatedStop, StreamingQueryException))
    with mock.patch.object(Folder, "rename", failing_rename), expect_crash as exc_info:
        yield
    assert SimulatedStop.__name__ in exc_info.exconly()


def run_with_restarts(job: Callable[[], object], *commit_counts: int) -> None:
    """Crash ``job`` after each given number of commits in turn, then run it to completion."""
    for num_commits in commit_counts:
        with stop_after(num_commits):
            job()
    job()
