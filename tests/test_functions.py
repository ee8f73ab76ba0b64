"""Truth tables for the column expressions. The malformed dates and lines are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from casewatch.functions import dates, delimited, predicates
from casewatch.functions.text import LOOSE, STRICT, normalize_or_null, words


def evaluate_expression(spark, schema: str, inputs, expression) -> dict:
    """Map each input value to the expression's result. `schema` is a single-column DDL string."""
    df = spark.createDataFrame([(value,) for value in inputs], schema)
    return dict(df.select("*", expression).collect())


def test_in_progress_ignores_case_and_trailing_spaces_only(spark):
    matching = ["Igang", "I gang", "IGANG", "i gang  "]
    non_matching = [
        " Igang",
        "I-gang",
        "I  gang",
        "Igang\t",
        "Igang\N{NO-BREAK SPACE}",
        "Igangsat",
        "Færdig",
        "",
    ]
    expected = (
        dict.fromkeys(matching, True)
        | dict.fromkeys(non_matching, False)
        | {None: None}
    )
    assert (
        evaluate_expression(
            spark, "status string", expected, predicates.is_in_progress()
        )
        == expected
    )


def test_strict_comparison_requires_exact_match(spark):
    expected = {"Igang": True, "I gang": True, "igang": False, "Igang ": False}
    assert (
        evaluate_expression(
            spark, "status string", expected, predicates.is_in_progress(STRICT)
        )
        == expected
    )


def test_is_unclosed_returns_null_for_null_state(spark):
    expected = {
        "Afsluttet": False,
        "AFSLUTTET ": False,
        " Afsluttet": True,
        "": True,
        "Modtaget": True,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "tilstand string", expected, predicates.is_unclosed()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("mode", "lower_case_matches"), [(LOOSE, True), (STRICT, False)]
)
def test_null_title_is_not_time_registration(spark, mode, lower_case_matches):
    expected = {
        "Gebyr og Tidsreg": True,
        "intern tidsregistrering": lower_case_matches,
        "Tidsplan": False,
        None: False,
    }
    assert (
        evaluate_expression(
            spark, "titel string", expected, predicates.is_time_registration(mode)
        )
        == expected
    )


def test_normalize_trims_spaces_but_preserves_other_whitespace(spark):
    expected = {
        " ÆBLE ": "æble",
        "\tA": "\ta",
        "A\N{NO-BREAK SPACE}": "a\N{NO-BREAK SPACE}",
        "  ": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "text string", expected, normalize_or_null("text"))
        == expected
    )


def test_words_extracts_alphabetic_tokens_without_truncation(spark):
    long_text = "1 " * 50_000 + "Sidst"
    expected = {
        "Ny-HØRING, nr.2": ["ny", "høring", "nr"],
        long_text: ["sidst"],
        "": [],
        None: [],
    }
    assert (
        evaluate_expression(spark, "text string", expected, words("text")) == expected
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        " 2024-05-03T23:59:59 ": date(2024, 5, 3),
        "2024-03-31 02:30:00": date(2024, 3, 31),
        "0001-01-01": date(1, 1, 1),
    }
    invalid_dates = [
        "2023-02-29",
        "2024-2-3",
        "0000-01-01",
        "2024-05-03 24:00:00",
        "2024-05-03 10:00",
        "2024-05-03\n",
        "",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert (
        evaluate_expression(
            spark, "text string", expected, dates.parse_date(F.col("text"))
        )
        == expected
    )


def test_date_coercion_converts_strings_and_timestamps_and_skips_missing_columns(spark):
    df = spark.createDataFrame(
        [("ukendt", datetime(2024, 5, 3, 23, 59))], "text string, moment timestamp_ntz"
    )
    assert dates.coerce_date_column(
        dates.coerce_date_column(df, "text"), "moment"
    ).collect() == [(None, date(2024, 5, 3))]
    assert dates.coerce_date_column(df, "sagsdato") is df


def test_dates_are_formatted_day_first(spark):
    expected = {
        date(2024, 5, 3): "03-05-2024",
        date(1900, 1, 1): "01-01-1900",
        date(1, 2, 3): "03-02-0001",
        None: None,
    }
    assert (
        evaluate_expression(spark, "day date", expected, dates.format_day_first("day"))
        == expected
    )


def test_periods_have_equal_length_across_dst_transition(spark):
    timestamps = [datetime(2024, 3, 31, hour, 30) for hour in range(5)]
    indices = evaluate_expression(
        spark,
        "at timestamp_ntz",
        timestamps,
        dates.period_index(F.col("at"), timedelta(hours=1)),
    )
    assert [indices[ts] - indices[timestamps[0]] for ts in timestamps] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_lines_split_only_when_every_field_is_well_formed(spark):
    expected = {
        "a; b ;": ["a", " b ", None],
        '"a;b";"c ""d""";""': ["a;b", 'c "d"', None],
        '"' + 'x""' * 50_000 + '";b;c': ['x"' * 50_000, "b", "c"],
    } | dict.fromkeys(["a;b", "a;b;c;d", 'a"b;c;d', '"a;b;c', '"a" ;b;c', 'a;b;c;"'])
    line = F.col("line")
    fields = delimited.extract_leading_fields(line)
    values = F.when(
        delimited.is_well_formed_line(fields, line, 3),
        F.transform(fields, delimited.field_value),
    )
    assert evaluate_expression(spark, "line string", expected, values) == expected
