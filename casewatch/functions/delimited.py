"""Strict parsing of semicolon-delimited lines.

`from_csv` silently repairs malformed quoting, but ingestion needs to quarantine those lines instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.text import null_if_empty

# Possessive quantifiers prevent backtracking on long fields and unterminated quotes.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^;"]*+);'


def extract_leading_fields(line: Column) -> Column:
    """Extract a line's fields with quotes intact, stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_FIELD_PATTERN), 1)


def is_well_formed_line(fields: Column, line: Column, expected_count: int) -> Column:
    return (F.size(fields) == expected_count) & (F.array_join(fields, ";") == line)


def field_value(field: Column) -> Column:
    """Return the unquoted, unescaped value of a field, or null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))
