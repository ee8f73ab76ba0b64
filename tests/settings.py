"""Temporary Spark session configuration overrides for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from casewatch.operators.skew import ROWS_PER_SLICE_SETTING

# Force large-data code paths on small tables: split hot keys and disable automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    ROWS_PER_SLICE_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
