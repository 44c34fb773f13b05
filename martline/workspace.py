"""Shared storage for intermediate results, so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martline.session import job_settings
from martline.sinks.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martline-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/martline/{prefix}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet files in the shared directory, deleted when the run ends.

    This truncates the lineage. Unlike ``checkpoint()``, it also gives Spark accurate size
    statistics. A checkpoint inherits an estimate that is multiplied by every join and, in a loop,
    soon takes longer to compute than the loop's actual work.
    """
    spark = rows.sparkSession
    temp_dir = Folder(spark, f"{get_shared_dir(spark)}/martline/intermediate")
    name = uuid.uuid4().hex
    rows.write.parquet(temp_dir / name)
    temp_dir.remove_at_exit(name)
    return spark.read.schema(read_as or rows.schema).parquet(temp_dir / name)


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Like ``materialized``, but partition the files by a low-cardinality ``partition_column``.

    Filters on that column use partition pruning. Empty strings in it are read back as null.
    """
    spark = rows.sparkSession
    temp_dir = Folder(spark, new_temp_path(spark, "intermediate"))
    temp_dir.rename(temp_dir.write_hidden_by(rows, partition_column), "rows")
    temp_dir.remove_at_exit(".")
    return (
        spark.read.schema(rows.schema).parquet(temp_dir / "rows").select(*rows.columns)
    )


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context and unpersist them on exit.

    Set ``eager`` for concurrent actions, or each of them would start computing the rows.
    """
    with job_settings(rows.sparkSession):
        rows.persist()
    try:
        if eager:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all and raise the first failure.

    The actions inherit the caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def write_all(rows: DataFrame, *writes: Callable[[], None]) -> None:
    """Run ``writes`` concurrently, computing their shared input ``rows`` only once."""
    if len(writes) < 2:
        for write in writes:
            write()
        return
    with cached(rows, eager=True):
        run_concurrently(rows.sparkSession, *writes)
