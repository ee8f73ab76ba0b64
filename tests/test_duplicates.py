"""Tests for duplicate case matching."""

import pytest

from casewatch.audits import duplicates
from casewatch.audits.duplicates import duplicate_case_groups
from tests.tables import case, detail, write_tables


@pytest.mark.parametrize(
    "further_filings", [0, 30], ids=["ordinary case", "sprawling case"]
)
def test_matches_on_case_number_or_both_title_and_address(
    spark, tmp_path, further_filings
):
    records = [
        ("a", "S1", "Skur", "Vej 9"),
        ("b", " s1", "Hal", "Vej 1"),
        ("b", "S2", "Carport", "Vej 2"),
        *[("b", None, f"Titel {i}", f"Gade {i}") for i in range(further_filings)],
        *[(f"title {i}", None, f"Titel {i}", None) for i in range(further_filings)],
        *[(f"address {i}", None, None, f"Gade {i}") for i in range(further_filings)],
        ("c", "S3", "HAL ", "vej 2"),
        ("title only", "S4", "Hal", "Vej 3"),
        ("address only", "S5", "Kvist", "Vej 2"),
        ("placeholder 1", "", "Hal", "Ukendt adresse"),
        ("placeholder 2", "", "Hal", "Ukendt adresse"),
        ("cut early", None, "x", "y:z"),
        ("cut late", None, "x:y", "z"),
    ]
    source = write_tables(
        tmp_path,
        building_cases=[
            case(key, sagsnummer=case_number, titel=title)
            for key, case_number, title, _ in records
        ],
        case_details=[
            detail(key, sagsadresse=address) for key, _, _, address in records
        ],
    )
    groups_df = duplicate_case_groups(spark, source)
    assert sorted(groups_df.collect()) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


@pytest.fixture
def rows_paired(monkeypatch) -> list[int]:
    """Record the output row count of each join that can fan out."""
    row_counts = []

    def pair_rows_spy(left, right, key, pair_rows=duplicates.pair_rows):
        joined_df = pair_rows(left, right, key)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(duplicates, "pair_rows", pair_rows_spy)
    return row_counts


def test_duplicate_rows_do_not_add_match_keys(spark, tmp_path, rows_paired):
    source = write_tables(
        tmp_path,
        building_cases=[case(f"{i:03d}") for i in range(200)] * 300,
        case_details=[
            detail(f"{i:03d}", sagsadresse=f"Vej {i // 2}") for i in range(200)
        ]
        * 300,
    )
    expected = [(f"{i:03d}", f"{i // 2 * 2:03d}", 2) for i in range(200)]
    assert sorted(duplicate_case_groups(spark, source).collect()) == expected
    assert rows_paired == [200]


def test_join_fan_out_is_bounded_for_cases_with_many_titles_and_addresses(
    spark, tmp_path, rows_paired
):
    texts = [
        (key, f"{key == 'alone'} {i}")
        for key in ("a", "b", "alone")
        for i in range(3_000)
    ]
    source = write_tables(
        tmp_path,
        building_cases=[case(key, titel=text) for key, text in texts],
        case_details=[detail(key, sagsadresse=text) for key, text in texts],
    )
    assert sorted(duplicate_case_groups(spark, source).collect()) == [
        ("a", "a", 2),
        ("b", "a", 2),
    ]
    assert sum(rows_paired) <= 24_000
