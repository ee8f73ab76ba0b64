"""Readers for the case tables, backed by Parquet paths or DataFrames."""

import os
import re
from collections.abc import Mapping
from functools import cached_property, lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casewatch import files
from casewatch.errors import BusinessError, IncompleteOutputError
from casewatch.functions.rules import ExclusionRule
from casewatch.sources import schemas

# A directory containing `<table>.parquet` for each table, or a mapping from table name to path or DataFrame.
Source = files.Location | Mapping[str, files.Location | DataFrame]

_SNAPSHOT_PATH_PATTERN = re.compile(r"((?:.*/)?\d{8} snapshot)/[^/]+/?")


def resolve_table_locations(source: Source) -> Mapping[str, files.Location | DataFrame]:
    """Return a mapping from table name to path or DataFrame."""
    if isinstance(source, Mapping):
        return source
    return {table: files.child(source, f"{table}.parquet") for table in schemas.SCHEMAS}


def _validate_snapshot_complete(spark: SparkSession, location: str) -> None:
    """Require the snapshot-level success marker for a snapshot table, so it cannot be staler than the other tables."""
    if (match := _SNAPSHOT_PATH_PATTERN.fullmatch(location)) and not files.is_complete(
        spark, match[1]
    ):
        raise IncompleteOutputError(f"{match[1]} has not been written completely")


def _read_schema(spark: SparkSession, location: str) -> StructType:
    try:
        return spark.read.parquet(location).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise BusinessError(f"there are no Parquet files at {location}") from error
        raise


@lru_cache(maxsize=64)
def _read_schema_cached(
    spark: SparkSession, location: str, _fingerprint: tuple
) -> StructType:
    return _read_schema(spark, location)


def _get_schema(spark: SparkSession, location: str) -> StructType:
    """Return the Parquet schema, cached until the files change because reading it triggers a Spark job."""
    fingerprint = files.fingerprint(spark, location)
    return (
        _read_schema_cached(spark, location, fingerprint)
        if fingerprint
        else _read_schema(spark, location)
    )


class CaseTables:
    """Loads the tables of one source, validating each against its declared schema on first access.

    Each table's files are listed once, so all queries built from one instance see the same data.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = resolve_table_locations(source)
        self._loaded: dict[str, DataFrame] = {}

    def _locate(self, table: str) -> str | DataFrame:
        if table not in self._source:
            raise BusinessError(f"the source has no location for {table}")
        path_or_df = self._source[table]
        return (
            path_or_df if isinstance(path_or_df, DataFrame) else os.fspath(path_or_df)
        )

    def read(self, table: str) -> DataFrame:
        if table not in self._loaded:
            path_or_df = self._locate(table)
            if isinstance(path_or_df, str):
                _validate_snapshot_complete(self.spark, path_or_df)
                path_or_df = self.spark.read.schema(
                    _get_schema(self.spark, path_or_df)
                ).parquet(path_or_df)
            self._loaded[table] = schemas.conform_to_schema(path_or_df, table)
        return self._loaded[table]

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a change feed as a Parquet file stream, or use the streaming DataFrame supplied by the source."""
        location = self._locate(table)
        if isinstance(location, DataFrame):
            return schemas.conform_to_schema(location, table)
        if any(
            not name.startswith(("_", "."))
            for name in files.list_names(self.spark, location)
        ):
            self.read(table)
        if files.is_file(self.spark, location):
            # The file source requires a directory or a glob, so convert a single file's path to a glob.
            location = f"{location[:-1]}[{location[-1]}]"
        reader = self.spark.readStream.schema(schemas.SCHEMAS[table])
        # With the default maxFileAge, a file delivered with a week-old timestamp would be skipped.
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        ).parquet(location)

    @property
    def cases(self) -> DataFrame:
        return self.read(schemas.CASES)

    @property
    def details(self) -> DataFrame:
        return self.read(schemas.DETAILS)

    @property
    def tasks(self) -> DataFrame:
        return self.read(schemas.TASKS)

    @cached_property
    def rules(self) -> tuple[ExclusionRule, ...]:
        """Exclusion rules sorted by ID. Safe to collect: they are configuration and do not grow with the cases."""
        rows = self.read(schemas.RULES).collect()
        return tuple(
            sorted((ExclusionRule(*row) for row in rows), key=lambda rule: rule.rule_id)
        )
