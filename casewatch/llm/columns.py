"""Column helpers that let an operator work on any DataFrame, regardless of its other column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(column(name), F.lit(""))


def document_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a composite document key that tolerates null and duplicate ids. Keys sort by id, nulls last."""
    doc_id = column(id_column)
    # The cast makes every field nullable, as Parquet does. Without it, a join with stored keys needs an extra shuffle.
    stored_type = (
        f"struct<unnamed: boolean, id: {docs.select(doc_id).dtypes[0][1]}, text: long>"
    )
    return F.struct(doc_id.isNull(), doc_id, F.xxhash64(column(text_column))).cast(
        stored_type
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark re-evaluates an expression inside an array function for each element, which is quadratic in text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 up to but not including `count`."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def hex64(value: Column) -> Column:
    """Format a long as 16 lower-case hex digits, treating it as unsigned."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def positional_names(rows: DataFrame) -> list[str]:
    return [f"_{position}" for position in range(len(rows.columns))]


def stash_columns(rows: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, renaming the existing columns by position to avoid name collisions."""
    return rows.select("*", *temp_columns.values()).toDF(
        *positional_names(rows), *temp_columns
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, /, **results: Column
) -> DataFrame:
    """Undo `stash_columns` and add results. As with `withColumns`, a result replaces a column of the same name."""
    pending = {name.lower(): (name, value) for name, value in results.items()}
    restored = [
        pending.pop(name.lower(), (name, F.col(stashed_name)))
        for name, stashed_name in zip(
            original_df.columns, positional_names(original_df)
        )
    ]
    names, values = zip(*restored, *pending.values())
    # Rename afterwards: inside an array function, an alias from the same select would shadow a temporary column.
    return stashed_df.select(*values).toDF(*names)
