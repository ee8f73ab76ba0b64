"""Date parsing, formatting and bucketing, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DAY_FIRST_FORMAT = "dd-MM-yyyy"
_ISO_DATE_PATTERN = (
    r"^ *(?!0000)(\d{4}-\d\d-\d\d)(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *\z"
)


def day(col_name: str) -> Column:
    return F.col(col_name).cast("date")


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` string with an optional time into a date. Return null if either part is invalid."""
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 1).try_cast("date")


def coerce_date_column(df: DataFrame, col_name: str) -> DataFrame:
    """Convert a column to dates, with null for invalid values. Return `df` unchanged if the column is missing."""
    if col_name not in df.columns:
        return df
    is_string = isinstance(df.schema[col_name].dataType, StringType)
    return df.withColumn(
        col_name, parse_date(F.col(col_name)) if is_string else day(col_name)
    )


def format_day_first(value: Column | str) -> Column:
    return F.date_format(value, DAY_FIRST_FORMAT)


def months_since(start: date, value: Column) -> Column:
    """Return the number of calendar months from the month of `start` to the month of `value`."""
    return (F.year(value) - start.year) * 12 + F.month(value) - start.month


def whole_months(start: date, end: date) -> int:
    """Count the months from the month of `start` (inclusive) to the month of `end` (exclusive)."""
    return max(0, (end.year - start.year) * 12 + end.month - start.month)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of the given duration that contains a `timestamp_ntz` value."""
    seconds = (timestamp - F.lit("0001-01-01").cast("timestamp_ntz")).cast("long")
    return F.floor(seconds / duration.total_seconds())


def interval(duration: timedelta) -> Column:
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))
