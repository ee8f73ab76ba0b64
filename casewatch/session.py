"""Spark session setup, the shared working directory, and lineage truncation that survives executor loss."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from casewatch import files
from casewatch.errors import BusinessError

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Job results do not depend on this configuration."""
    builder = SparkSession.builder.appName("casewatch").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in `spark.checkpoint.dir`.

    Only a session that runs on one machine may go without the setting.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise BusinessError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="casewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: files.Location | None) -> str:
    """Return the given output directory, defaulting to a unique path under the shared directory."""
    if output_dir is not None:
        return os.fspath(output_dir)
    return files.child(get_shared_dir(spark), f"casewatch-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a DataFrame as a temporary Parquet table, deleted when the context exits.

    Use this instead of `materialize` for join inputs: Spark knows the actual size of a written table,
    whereas a checkpoint inherits a size estimate that grows with every upstream join.
    """
    temp_dirs = files.TempFolderManager(spark, get_shared_dir(spark))
    try:
        yield lambda df: spark.read.schema(df.schema).parquet(
            temp_dirs.write(df, "casewatch-stage")
        )
    finally:
        temp_dirs.remove()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool and wait for all of them to finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
