"""Schema definitions for all source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from casewatch.errors import SchemaError

CASE_KEY = "sagsuuid"

CASES = "building_cases"
DETAILS = "case_details"
TASKS = "case_tasks"
CASE_CHANGES = "case_changes"
TASK_CHANGES = "task_changes"
EXPORT_LINES = "case_export_lines"
REVIEWS = "case_reviews"
RULES = "exclusion_rules"
CASEWORKERS = "caseworkers"

REPORT_SOURCES = (CASES, DETAILS, TASKS)

_TEXT = StringType()
_NUMBER = LongType()
_MOMENT = TimestampNTZType()
_FLAG = BooleanType()

_CASE_COLUMNS = {
    "sagsuuid": _TEXT,
    "sagsnummer": _TEXT,
    "sagsdato": _MOMENT,
    "titel": _TEXT,
    "sagsbehandler_brugernavn": _TEXT,
    "tilstand": _TEXT,
}
_DETAIL_COLUMNS = {
    "sagsuuid": _TEXT,
    "afgoerelsedato": _MOMENT,
    "afslutningsdato": _MOMENT,
    "sagsadresse": _TEXT,
    "sagsart": _TEXT,
}
_TASK_COLUMNS = {
    "task_id": _NUMBER,
    "sagsuuid": _TEXT,
    "status": _TEXT,
    "titel": _TEXT,
    "startdato": _MOMENT,
    "afsluttetdato": _MOMENT,
    "fristdato": _MOMENT,
}
_CHANGE_COLUMNS = {
    "change_id": _NUMBER,
    "changed_at": _MOMENT,
    "logged_at": _MOMENT,
    "is_deleted": _FLAG,
}

_COLUMNS_BY_TABLE = {
    CASES: _CASE_COLUMNS,
    DETAILS: _DETAIL_COLUMNS,
    TASKS: _TASK_COLUMNS,
    CASE_CHANGES: _CHANGE_COLUMNS | _CASE_COLUMNS,
    TASK_CHANGES: _CHANGE_COLUMNS | _TASK_COLUMNS,
    EXPORT_LINES: {"line_id": _NUMBER, "file_name": _TEXT, "line_text": _TEXT},
    REVIEWS: {"review_id": _NUMBER, "sagsuuid": _TEXT, "is_noise": _FLAG},
    RULES: {
        "rule_id": _NUMBER,
        "case_field": _TEXT,
        "match_kind": _TEXT,
        "match_text": _TEXT,
    },
    CASEWORKERS: {"username": _TEXT, "team": _TEXT, "is_active": _FLAG},
}

SCHEMAS = {
    table: StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
    for table, columns in _COLUMNS_BY_TABLE.items()
}

# Source types that can be losslessly upcast to each declared type.
_UPCASTABLE_TYPES: dict[DataType, tuple[DataType, ...]] = {
    _NUMBER: (IntegerType(), ShortType()),
    _MOMENT: (DateType(),),
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's columns in schema order. Names match case-insensitively; extra columns are dropped.

    Raises a `SchemaError` listing every missing column and type mismatch.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    errors = []
    for name, data_type in _COLUMNS_BY_TABLE[table].items():
        if name not in fields_by_name:
            errors.append(f"column {name} is missing")
        elif fields_by_name[name].dataType not in (
            data_type,
            *_UPCASTABLE_TYPES.get(data_type, ()),
        ):
            errors.append(
                f"column {name} is {fields_by_name[name].dataType.simpleString()}, not {data_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *[
            f"CAST(`{fields_by_name[name].name}` AS {data_type.simpleString()}) AS {name}"
            for name, data_type in _COLUMNS_BY_TABLE[table].items()
        ]
    )
