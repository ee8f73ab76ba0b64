"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from casewatch import files
from casewatch.errors import BusinessError
from casewatch.operators.sizing import estimate_size_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# A Parquet file up to this size is often a single row group, which only one task can read.
_SMALL_FILE_MAX_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: files.Location, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def repartition_small_file(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table to parallelise expensive per-row work. Return other tables unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    if len(paths) == 1 and estimate_size_bytes(df) <= _SMALL_FILE_MAX_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def resolve_tokenizer_path(
    name: str, tokenizer_dir: files.Location | None = None
) -> str:
    """Return the path of a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise BusinessError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, name)
