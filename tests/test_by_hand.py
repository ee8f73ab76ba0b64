"""Query tests on small synthetic inputs, with expected results calculated by hand, independently of any SQL."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from casewatch.catalog import QUERIES
from tests.comparison import bag
from tests.tables import case, make_change, detail, make_rule, task, write_tables

RUN_DAY = datetime(2025, 1, 1)
STAFF = [
    {"username": "bs1", "team": "Nord", "is_active": True},
    {"username": "bs2", "team": " Syd", "is_active": False},
]


def make_datetime(day: int, month: int = 6, hour: int = 12) -> datetime:
    return datetime(2024, month, day, hour)


def make_date(day: int, month: int = 6) -> date:
    return date(2024, month, day)


def days_ago(days: int) -> datetime:
    return RUN_DAY - timedelta(days)


def make_open_case_tables(*keys: str) -> dict:
    """Build tables with an open case for each key, plus one case closed by state and one closed by date."""
    return {
        "building_cases": [
            *map(case, keys),
            case("closed", tilstand="Afsluttet"),
            case("dated"),
        ],
        "case_details": [
            *map(detail, keys),
            detail("closed"),
            detail("dated", afslutningsdato=make_datetime(1)),
        ],
    }


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path / "source", **tables)
    )


def test_open_cases(result):
    states = {
        "a": "Modtaget",
        "empty": "",
        "indented": " Afsluttet",
        "padded": "AFSLUTTET ",
        "stateless": None,
    }
    actual_df = result(
        "open_cases",
        building_cases=[
            *[case(key, tilstand=state) for key, state in states.items()],
            *[
                case("a"),
                case("a", tilstand="Afsluttet"),
                case("A"),
                case("dated"),
                case(None),
            ],
        ],
        case_details=[
            *map(detail, [*states, "a", None]),
            *[detail(key, afslutningsdato=make_datetime(1)) for key in ("a", "dated")],
        ],
    )
    assert bag(actual_df.select("sagsuuid")) == {
        ("a",): 2,
        ("empty",): 1,
        ("indented",): 1,
    }


def test_cases_with_task_in_progress(result):
    statuses = {
        "a": "Igang",
        "b": "i GANG  ",
        "c": " Igang",
        "d": "I-gang",
        "e": None,
        None: "Igang",
    }
    actual_df = result(
        "cases_with_task_in_progress",
        building_cases=[*map(case, statuses), case("a", tilstand="Afsluttet")],
        case_tasks=[task(1, key, status=status) for key, status in statuses.items()]
        * 3,
    )
    assert bag(actual_df.select("sagsuuid")) == {("a",): 2, ("b",): 1}


def test_undated_or_taskless_cases(result):
    actual_df = result(
        "undated_or_taskless_cases",
        building_cases=[
            case("none", tilstand="Afsluttet"),
            *map(case, ["undated", "undated", "dated", None]),
        ],
        case_tasks=[
            *[task(1, "undated", status="Færdig", startdato=make_datetime(1))] * 2,
            task(2, "undated", fristdato=make_datetime(1)),
            *[
                task(3, "dated", fristdato=make_datetime(1)),
                task(4, "dated", afsluttetdato=make_datetime(1)),
            ],
            *[task(5, "orphan"), task(6, None)],
        ],
    )
    assert sorted(actual_df.collect()) == [
        ("none", "no_task", 0),
        ("undated", "undated_task", 2),
    ]


SAMPLE_TASKS = [
    task(1, "both", titel="Afventer HØRING"),
    *[task(2, "time"), task(2, "time"), task(3, "time", status=None, titel="Tilsyn")],
    *[task(4, "untitled"), task(5, "untitled", titel=None)],
    *[task(6, "mixed"), task(7, "mixed", titel="Høring")],
    *[task(8, "idle", status="Færdig"), task(9, "orphan"), task(10, None)],
]


def test_all_tasks_match(result):
    cases = [
        case(key, tilstand="Afsluttet")
        for key in ("both", "time", "time", "untitled", "mixed", "idle", None)
    ]
    actual_df = result("all_tasks_match", building_cases=cases, case_tasks=SAMPLE_TASKS)
    assert sorted(actual_df.collect()) == [
        ("Afventer", "both"),
        ("Tidsreg", "time"),
        ("høring", "both"),
    ]


def test_task_match_counts(result):
    assert sorted(result("task_match_counts", case_tasks=SAMPLE_TASKS).collect()) == [
        ("both", 1, 0, 0, False),
        ("mixed", 2, 1, 0, False),
        ("orphan", 1, 1, 0, True),
        ("time", 2, 2, 0, True),
        ("untitled", 2, 1, 1, False),
    ]


def test_case_task_listing(result):
    actual_df = result(
        "case_task_listing",
        building_cases=[
            *[case("a", sagsnummer=" S1 ")] * 2,
            case("b "),
            case(None),
            case("c", tilstand=None),
        ],
        case_tasks=[
            task(1, key, status="Igang ", titel=" Tilsyn", fristdato=make_datetime(2))
            for key in ("a", "a", "c", None)
        ],
    )
    assert bag(actual_df) == {
        ("a", "S1", 1, "Igang", "Tilsyn", None, make_date(2)): 4,
        ("b ", "S-b", *[None] * 5): 1,
        (None, "S-None", *[None] * 5): 1,
    }


RULES = [
    make_rule(1, "titel", "prefix", "TEST "),
    make_rule(2, "titel", "prefix", "TEST -"),
    make_rule(3, "titel", "equals", "findes ikke"),
    make_rule(4, "sagsnummer", "contains", "skabelon"),
    make_rule(5, "Titel", "contains", ""),
]
SCREENING_CASES = [
    case("test", titel="test hal"),
    case("shadowed", titel="TEST - hal"),
    case("untitled", titel=None),
    case("unnumbered", sagsnummer=None),
    case("template", sagsnummer="Skabelon 1"),
    *[case("saved", titel="TEST hal"), case("saved")],
    case("missed"),
]


def test_exclusion_rule_audit(result):
    actual_df = result(
        "exclusion_rule_audit",
        building_cases=[*SCREENING_CASES, case(None, titel=None)],
        exclusion_rules=RULES,
    )
    expected = [
        (1, 3, 2, 5, 2),
        (2, 1, 2, 0, 0),
        (3, 0, 2, 0, 0),
        (4, 1, 1, 2, 2),
        (5, 0, 0, 0, 0),
    ]
    assert sorted(actual_df.collect()) == expected


def test_exclusion_rule_accuracy(result):
    noise_labels = {
        "test": True,
        "shadowed": True,
        "untitled": False,
        "unnumbered": False,
        "saved": False,
        "missed": True,
    }
    reviews = [
        {"review_id": i, "sagsuuid": key, "is_noise": noise_labels[key]}
        for i, key in enumerate(noise_labels, 1)
    ]
    reviews.append({"review_id": 0, "sagsuuid": "test", "is_noise": False})
    actual_df = result(
        "exclusion_rule_accuracy",
        building_cases=SCREENING_CASES * 2,
        exclusion_rules=RULES,
        case_reviews=reviews,
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        1: (2, 0, 0, 1.0, 0, 1, 1, 0),
        2: (1, 0, 0, 1.0, 0, 1, 0, 0),
        3: (0, 0, 0, None, 0, 1, 0, 0),
        4: (0, 0, 1, None, 0, 1, 0, 1),
        5: (0, 0, 0, None, 0, 0, 0, 0),
        None: (1, 1, 0, 0.5, 0, 0, 0, 0),
    }


def test_missed_noise_words(result):
    titles = {
        "a": "Dummy dummy hal",
        "b": "DUMMY hal øvelse",
        "c": "hal",
        "d": "dummy",
        "e": "TEST øvelse",
    }
    actual_df = result(
        "missed_noise_words",
        building_cases=[case(key, titel=title) for key, title in titles.items()] * 2,
        case_reviews=[
            {"review_id": i, "sagsuuid": key, "is_noise": key != "c"}
            for i, key in enumerate("abce")
        ],
        exclusion_rules=RULES,
    )
    assert actual_df.collect() == [("dummy", 2, 0, 1, 1.0)]


def test_near_miss_cases(result):
    actual_df = result(
        "near_miss_cases",
        **make_open_case_tables("one", "untitled", "two", "no time"),
        case_tasks=[
            *[task(0, key) for key in ("one", "untitled", "two", "closed", "dated")],
            *[
                task(1, "one", titel=" b", fristdato=make_datetime(9)),
                task(1, "one", titel="B ", fristdato=make_datetime(20)),
            ],
            *[
                task(2, "one", status="Færdig", titel="A"),
                task(3, "untitled", titel=None),
            ],
            *[
                task(4, key, titel="Høring")
                for key in ("two", "no time", "closed", "dated")
            ],
            task(5, "two", titel="Høring"),
        ],
    )
    assert sorted(actual_df.collect()) == [
        ("one", 1, "B", make_date(9)),
        ("untitled", 3, None, None),
    ]


def test_null_hidden_cases(result):
    cases = [
        case("a", titel=None),
        case("a", tilstand=None),
        case("a", sagsnummer=None, tilstand="Afsluttet"),
    ]
    cases += [
        case("empty", titel=""),
        case("busy", titel=None),
        case("no detail", titel=None),
    ]
    actual_df = result(
        "null_hidden_cases",
        building_cases=cases,
        case_details=map(detail, ["a", "empty", "busy"]),
        case_tasks=[
            *[task(1, row["sagsuuid"], fristdato=make_datetime(1)) for row in cases],
            task(2, "busy", titel=None),
        ],
    )
    assert actual_df.collect() == [("a", False, True, False, True)]


def test_status_spellings(result):
    actual_df = result(
        "status_spellings",
        building_cases=[
            case(None, tilstand=state)
            for state in ("AFSLUTTET ", "Af-sluttet", "Igang")
        ],
        case_tasks=[
            task(1, None, status=status)
            for status in ("I gang", "I gang", "\tI gang", None)
        ],
    )
    assert set(actual_df.collect()) == {
        ("case_state", "AFSLUTTET ", "afsluttet", 1, True, False),
        ("case_state", "Af-sluttet", "afsluttet", 1, False, True),
        ("case_state", "Igang", "igang", 1, False, False),
        ("task_status", "I gang", "igang", 2, True, False),
        ("task_status", "\tI gang", "igang", 1, False, True),
        ("task_status", None, None, 1, False, False),
    }


def test_time_registration_misspellings(result):
    actual_df = result(
        "time_registration_misspellings",
        case_tasks=[
            *[task(1, key, titel=" TIDREGISTRERING") for key in ("a", "a", "b", None)],
            *[
                task(2, "a", titel=title)
                for title in ("tdisregistrering", "tdisregistrerin", "tidsregistering")
            ],
            task(3, "a", status="Færdig", titel="tidregistrering"),
        ],
    )
    assert sorted(actual_df.collect()) == [
        ("tdisregistrering", 2, 1, 1),
        ("tidregistrering", 1, 4, 2),
    ]


def test_key_integrity_audit(result):
    actual_df = result(
        "key_integrity_audit",
        building_cases=[
            case("a"),
            case("a"),
            case("a", titel="carport"),
            case("b"),
            case(None),
            case(None),
        ],
        case_details=[
            detail("a"),
            detail("A"),
            detail("A", sagsart=None),
            detail(None),
        ],
    )
    assert sorted(actual_df.collect()) == [
        ("building_cases", 6, 2, 2, 1, 3, 2, 0, 0),
        ("case_details", 4, 1, 2, 1, 2, 0, 2, 1),
        ("case_tasks", 0, 0, 0, 0, 0, 0, 0, 2),
    ]


def test_state_conflicts(result):
    actual_df = result(
        "state_conflicts",
        building_cases=[
            case("a"),
            case("a", tilstand="afsluttet "),
            case("b"),
            case("c"),
            case("d", tilstand=None),
        ],
        case_details=[
            detail("a"),
            *[detail(key, afslutningsdato=make_datetime(1)) for key in "abd"],
        ],
        case_tasks=[task(1, key) for key in "abd"],
    )
    assert sorted(actual_df.collect()) == [
        ("a", "closed_with_work"),
        ("a", "closed_without_date"),
        ("a", "mixed_states"),
        ("b", "open_with_date"),
    ]


def test_date_order_violations(result):
    actual_df = result(
        "date_order_violations",
        building_cases=[
            case("a", sagsdato=make_datetime(10)),
            case("a", sagsdato=make_datetime(20)),
            case("b", sagsdato=None),
        ],
        case_details=[
            *[
                detail("a", afgoerelsedato=decided_at)
                for decided_at in (
                    make_datetime(7),
                    make_datetime(9),
                    make_datetime(10, hour=1),
                    make_datetime(15),
                )
            ],
            detail(
                "b",
                afgoerelsedato=make_datetime(5),
                afslutningsdato=make_datetime(4, hour=23),
            ),
        ],
        case_tasks=[
            task(1, key, startdato=make_datetime(8), afsluttetdato=make_datetime(3))
            for key in ("a", "a", "orphan")
        ],
    )
    assert sorted(actual_df.collect()) == [
        ("a", "decided_before_opened", 2, 3),
        ("a", "finished_before_start", 2, 5),
        ("a", "task_before_case", 2, 2),
        ("b", "closed_before_decided", 1, 1),
    ]


def test_case_summary(result):
    actual_df = result(
        "case_summary",
        building_cases=[
            case("a", sagsdato=make_datetime(2)),
            case("a", sagsdato=make_datetime(1)),
            case("b"),
            case("c", sagsdato=None),
        ],
        case_details=[
            detail(
                "a",
                sagsadresse=" vej 1",
                afgoerelsedato=make_datetime(5),
                afslutningsdato=make_datetime(9),
            ),
            detail(
                "a",
                sagsadresse="Vej 1",
                afgoerelsedato=make_datetime(6),
                afslutningsdato=make_datetime(8),
            ),
            *[
                detail("b", sagsadresse=" ", afslutningsdato=make_datetime(9)),
                detail("b", sagsadresse=None),
            ],
        ],
        case_tasks=[
            task(1, "a"),
            task(1, "a", status="Færdig", afsluttetdato=make_datetime(7)),
            task(2, "a", status=None),
        ],
    )
    assert sorted(actual_df.collect()) == [
        (
            "a",
            make_date(1),
            make_date(6),
            make_date(9),
            ["Vej 1", "vej 1"],
            2,
            1,
            make_date(7),
        ),
        ("b", make_date(3, 5), None, None, [], 0, 0, None),
        ("c", None, None, None, [], 0, 0, None),
    ]


def test_idle_or_deadline_only_cases(result):
    actual_df = result(
        "idle_or_deadline_only_cases",
        **make_open_case_tables("none", "finished", "due", "standing"),
        case_tasks=[
            *[
                task(1, key, afsluttetdato=make_datetime(1), fristdato=make_datetime(1))
                for key in ("finished", "due")
            ],
            *[
                task(2, key, status="Annulleret", fristdato=make_datetime(day))
                for key in ("due", "standing")
                for day in (5, 9)
            ],
            task(3, "standing", status="Færdig"),
        ],
    )
    expected = [
        ("due", "only_deadlines", make_date(5)),
        ("finished", "no_activity", None),
        ("none", "no_activity", None),
    ]
    assert sorted(actual_df.collect()) == expected


def test_open_tasks_without_start_date(result):
    actual_df = result(
        "open_tasks_without_start_date",
        **make_open_case_tables("a", "b", "started"),
        case_tasks=[
            *[
                task(1, "a", fristdato=make_datetime(9)),
                task(1, "a"),
                task(2, "a", status="Planlagt"),
            ],
            *[
                task(3, key, startdato=make_datetime(1), fristdato=make_datetime(2))
                for key in ("a", "started")
            ],
            *[
                task(4, "b", status=None),
                task(5, "b", afsluttetdato=make_datetime(1)),
                task(6, "closed"),
                task(7, "dated"),
            ],
        ],
    )
    assert sorted(actual_df.collect()) == [("a", 2, 1, make_date(9)), ("b", 1, 0, None)]


def test_overdue_tasks(result):
    past_deadline = make_datetime(31, 12, 23)
    actual_df = result(
        "overdue_tasks",
        **make_open_case_tables("a"),
        case_tasks=[
            *[
                task(1, key, fristdato=past_deadline)
                for key in ("a", "a", "closed", "dated")
            ],
            *[
                task(2, "a", fristdato=days_ago(10)),
                task(2, "a", fristdato=past_deadline),
            ],
            task(2, "a", fristdato=days_ago(99), afsluttetdato=past_deadline),
            *[
                task(3, "a", fristdato=RUN_DAY),
                task(4, "a"),
                task(5, "a", status="Planlagt", fristdato=past_deadline),
            ],
        ],
    )
    assert sorted(actual_df.collect()) == [
        ("a", 1, make_date(31, 12), 1),
        ("a", 2, make_date(22, 12), 10),
    ]


def test_unattended_cases(result):
    assignments = [
        ("a", "bs1"),
        ("a", " BS2"),
        ("a", "bs2"),
        ("b", " "),
        ("b", None),
        ("c", "vikar"),
        ("no detail", None),
    ]
    actual_df = result(
        "unattended_cases",
        building_cases=[
            case(key, sagsbehandler_brugernavn=username)
            for key, username in assignments
        ],
        case_details=map(detail, "abc"),
        caseworkers=STAFF,
    )
    expected = [
        ("a", "bs2", "left", " Syd"),
        ("b", None, "missing", None),
        ("c", "vikar", "unknown", None),
    ]
    assert sorted(actual_df.collect()) == expected


def test_caseworker_backlog(result):
    tables = make_open_case_tables("time", "time", "untitled", "mixed", "idle")
    tables["building_cases"].append(case("time", sagsbehandler_brugernavn=""))
    actual_df = result(
        "caseworker_backlog", **tables, case_tasks=SAMPLE_TASKS, caseworkers=STAFF
    )
    assert bag(actual_df) == bag(
        [("bs1", "Nord", 4, 1, 1, 0.5), (None, None, 1, 0, 1, 1.0)]
    )


def test_open_case_aging(result):
    ages = {"a": -1, "b": 90, "c": 91, "d": 365, "e": 366, "f": 730, "g": 731}
    cases = [case(key, sagsdato=days_ago(age)) for key, age in ages.items()]
    actual_df = result(
        "open_case_aging",
        building_cases=[
            *cases,
            case("g", sagsdato=RUN_DAY),
            case("h", sagsdato=None),
            case("no detail"),
        ],
        case_details=[
            *map(detail, ages),
            detail("g", sagsart=" Erhverv", afslutningsdato=make_datetime(1)),
            detail("h", sagsart=""),
        ],
    )
    assert bag(actual_df) == bag(
        [
            *[
                ("band", "småbygning", band, 2)
                for band in ("to_90", "91_365", "366_730")
            ],
            *[("band", "erhverv", "over_730", 1), ("band", None, "unknown", 1)],
            *[
                ("type", "småbygning", None, 6),
                ("type", "erhverv", None, 1),
                ("type", None, None, 1),
            ],
            ("total", None, None, 8),
        ]
    )


def test_review_sample(result):
    tables = make_open_case_tables(*"abcdefga")
    tables["building_cases"].append(case("a", sagsbehandler_brugernavn=None))
    sampled_keys = sorted(
        "abcdefg",
        key=lambda key: hashlib.sha256(f"20250101:{key}".encode()).hexdigest(),
    )[:5]
    expected = [
        (None, 1, "a", 1),
        *[("bs1", rank, key, 7) for rank, key in enumerate(sampled_keys, 1)],
    ]
    assert bag(result("review_sample", **tables)) == bag(expected)


def test_decision_lead_times(result):
    placeholder = datetime(1900, 1, 1)
    decisions = [
        ("a", make_datetime(1)),
        ("b", make_datetime(3)),
        ("b", make_datetime(30)),
        ("b", placeholder),
    ]
    decisions += [
        ("c", make_datetime(5)),
        ("d", make_datetime(15)),
        ("e", make_datetime(1, 5)),
    ]
    actual_df = result(
        "decision_lead_times",
        building_cases=[
            *[case(key, sagsdato=make_datetime(1, hour=23)) for key in "abcde"],
            case("a", sagsdato=placeholder),
        ],
        case_details=[
            detail(key, afgoerelsedato=decided_at) for key, decided_at in decisions
        ],
    )
    assert bag(actual_df) == bag([("småbygning", 2024, 4, 5.0, 3.0, 11.0)])


def test_time_to_close(result):
    # Each tuple is (case type, age in days, days to close).
    case_specs = [
        ("old", 800, 50),
        ("old", 100, None),
        ("old", 800, 200),
        ("old", 730, None),
    ]
    case_specs += [
        ("young", 31, 10),
        ("young", 31, None),
        ("quick", 31, 10),
        ("middling", 180, None),
    ]
    close_dates = [
        None if duration is None else days_ago(age - duration)
        for _, age, duration in case_specs
    ]
    actual_df = result(
        "time_to_close",
        building_cases=[
            case(str(i), sagsdato=days_ago(age))
            for i, (_, age, _) in enumerate(case_specs)
        ],
        case_details=[
            detail(str(i), sagsart=spec[0], afslutningsdato=close_dates[i])
            for i, spec in enumerate(case_specs)
        ],
    )
    assert sorted(actual_df.collect()) == [
        ("middling", 1, 1.0, 1.0, None, None),
        ("old", 4, 0.75, 0.75, 0.375, 0.375),
        ("quick", 1, 0.0, 0.0, 0.0, 0.0),
        ("young", 2, None, None, None, None),
    ]


def test_activity_gaps(result):
    intervals = [
        ("a", make_datetime(1), make_datetime(5)),
        ("a", make_datetime(2), make_datetime(3)),
        ("a", make_datetime(6), make_datetime(6)),
        ("a", make_datetime(9), make_datetime(10)),
        ("a", make_datetime(13), make_datetime(13)),
    ]
    intervals += [
        ("a", make_datetime(25), make_datetime(20)),
        ("b", make_datetime(30, 12), None),
        ("later", RUN_DAY, None),
        ("unstarted", None, make_datetime(1)),
    ]
    tasks = [
        task(1, key, titel=None, startdato=start, afsluttetdato=end)
        for key, start, end in intervals
    ]
    actual_df = result(
        "activity_gaps", case_tasks=[*tasks, task(2, "a", startdato=make_datetime(1))]
    )
    assert sorted(actual_df.collect()) == [
        ("a", 9, 2, 2, make_date(7)),
        ("b", 2, 0, 0, None),
    ]


def test_monthly_backlog(result):
    open_dates = {
        "old": datetime(1900, 1, 1),
        "closes": make_datetime(5, 3),
        "backwards": make_datetime(5, 4),
        "half": make_datetime(5, 4),
        "undated": None,
    }
    close_dates = [
        ("closes", make_datetime(9, 3)),
        ("closes", make_datetime(31, 5)),
        ("backwards", make_datetime(1, 1)),
        ("half", make_datetime(9, 4)),
        ("half", None),
    ]
    actual_df = result(
        "monthly_backlog",
        building_cases=[
            case(key, sagsdato=opened_at) for key, opened_at in open_dates.items()
        ]
        * 2,
        case_details=[
            detail(key, afslutningsdato=closed_at) for key, closed_at in close_dates
        ],
    )
    monthly_rows = sorted(actual_df.collect())
    assert (monthly_rows[0].month_start, monthly_rows[-1].month_start) == (
        date(2018, 1, 1),
        make_date(1, 12),
    )
    assert [row[1:] for row in monthly_rows] == [(0, 0, 1)] * 74 + [
        (1, 0, 2),
        (2, 1, 3),
        (0, 1, 2),
    ] + [(0, 0, 2)] * 7


def test_findings_backfill(result):
    actual_df = result(
        "findings_backfill",
        case_details=[
            detail("a", afslutningsdato=make_datetime(31, 12)),
            detail("old", afslutningsdato=datetime(2018, 2, 1)),
        ],
        case_tasks=[
            task(1, "a", status="Færdig", startdato=make_datetime(31, 8, 23)),
            task(
                2,
                "a",
                titel=None,
                startdato=make_datetime(1, 10),
                afsluttetdato=make_datetime(30, 11),
            ),
            *[
                task(3, "old", startdato=datetime(2017, 1, 1)),
                task(4, "no detail", startdato=make_datetime(1)),
            ],
        ],
    )
    monthly_rows = sorted(actual_df.collect())
    assert (monthly_rows[0].month_end, monthly_rows[-1].month_end) == (
        date(2018, 1, 31),
        make_date(31, 12),
    )
    expected_aug_to_dec = [(1, 1, 1), (1, 1, 0), (1, 0, 0), (1, 1, 1), (0, 0, 0)]
    assert [row[1:] for row in monthly_rows] == [(1, 1, 0)] + [
        (0, 0, 0)
    ] * 78 + expected_aug_to_dec


def test_findings_delta(result):
    keys = ["kept", "deleted", "closed", "idle", "busy"]
    actual_df = result(
        "findings_delta",
        building_cases=map(case, keys),
        case_tasks=[task(task_id, key) for task_id, key in enumerate(keys)],
        case_changes=[
            make_change(1, make_datetime(1), {"sagsuuid": "deleted"}, is_deleted=True),
            *[
                make_change(3, make_datetime(1), case("closed", tilstand=None)),
                make_change(2, make_datetime(1), case("closed")),
            ],
            *[
                make_change(4, make_datetime(2), case("kept")),
                make_change(5, make_datetime(1), case("kept", tilstand="Afsluttet")),
            ],
            make_change(6, make_datetime(1), case("new")),
        ],
        task_changes=[
            make_change(1, make_datetime(1), task(3, "new")),
            make_change(2, make_datetime(1), task(9, "busy", titel=None)),
        ],
    )
    assert sorted(actual_df.collect()) == [
        ("busy", "resolved", "other_work"),
        ("closed", "resolved", "case_closed"),
        ("deleted", "resolved", "case_deleted"),
        ("idle", "resolved", "no_work"),
        ("kept", "kept", None),
        ("new", "new", None),
    ]


def test_frequent_task_titles(result):
    titles = ["Tilsyn"] * 296 + [" HØRING", "høring", "Høring ", "Sjælden", None]
    tasks = [
        *[task(1, None, titel=title) for title in titles],
        *[task(2, "a", status="Færdig")] * 50,
    ]
    actual_df = result("frequent_task_titles", case_tasks=tasks)
    assert sorted(actual_df.collect()) == [("høring", 3, 300), ("tilsyn", 296, 300)]


def test_task_flow(result):
    steps = [
        ("a", 2, make_datetime(1, hour=23), " Brev"),
        ("a", 2, make_datetime(1, hour=23), "BREV"),
        ("a", 3, make_datetime(2, hour=1), "Tilsyn"),
    ]
    steps += [
        ("a", 4, make_datetime(2, hour=1), "Brev"),
        ("a", 5, make_datetime(3), "Tidsreg"),
    ]
    steps += [("a", 6, None, "Brev"), ("a", 7, make_datetime(9), None)]
    steps += [
        ("closed", 9, make_datetime(1), "Brev"),
        ("closed", 8, make_datetime(5), "Tilsyn"),
        (None, 1, make_datetime(1), "Brev"),
    ]
    tasks = [
        task(task_id, key, startdato=start, titel=title)
        for key, task_id, start, title in steps
    ]
    assert set(
        result(
            "task_flow", **make_open_case_tables("a", "a"), case_tasks=tasks
        ).collect()
    ) == {
        ("brev", "tilsyn", 2, 2, 1, 2.5),
        ("tilsyn", "brev", 1, 1, 1, 0.0),
        ("brev", None, 1, 1, 1, None),
        ("tilsyn", None, 1, 1, 0, None),
    }


def test_snapshot_change_capture(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        building_cases=[
            *map(case, ["same", "same", "edited", "merged", "gone", None]),
            case("merged", titel=None),
        ],
        case_changes=[
            *[
                make_change(i, make_datetime(1), case(key))
                for i, key in enumerate(["same", "merged", "new"])
            ],
            make_change(
                3, make_datetime(1), case("edited", titel="Carport ", sagsdato=None)
            ),
            *[
                make_change(i, make_datetime(1), {"sagsuuid": key}, is_deleted=True)
                for i, key in enumerate(["gone", "never"], 4)
            ],
        ],
        case_tasks=[task(7, "same")],
        task_changes=[
            make_change(
                1, make_datetime(1), task(7, "new"), logged_at=datetime(2030, 1, 1)
            )
        ],
    )
    for _ in range(2):
        assert sorted(
            QUERIES["snapshot_change_capture"](spark, source, tmp_path).collect()
        ) == [
            ("building_cases", "edited", "update", ["sagsdato", "titel"]),
            ("building_cases", "gone", "delete", []),
            ("building_cases", "merged", "update", ["titel"]),
            ("building_cases", "new", "insert", []),
            ("case_tasks", "7", "update", ["sagsuuid"]),
        ]
    written_df = spark.read.parquet(
        str(tmp_path / "20250701 changes since 20250101" / "building_cases.parquet")
    )
    expected_titles = [
        ("edited", "Carport "),
        ("gone", None),
        ("merged", "Carport"),
        ("new", "Carport"),
    ]
    assert sorted(written_df.select("record_key", "titel").collect()) == expected_titles
