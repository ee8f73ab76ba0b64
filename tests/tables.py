"""Builders for small test case tables. All keys, names and texts are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from casewatch.sources.schemas import SCHEMAS


def write_file(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file with the table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema=to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(source_dir: Path, **tables: Iterable[dict]) -> Path:
    """Write all source tables and return their directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_file(source_dir / f"{table}.parquet", table, tables.get(table, ()))
    return source_dir


def case(key: str | None, **values) -> dict:
    return {
        "sagsuuid": key,
        "sagsnummer": f"S-{key}",
        "sagsdato": datetime(2024, 5, 3, 9, 30),
        "titel": "Carport",
        "sagsbehandler_brugernavn": "bs1",
        "tilstand": "Modtaget",
    } | values


def detail(key: str | None, **values) -> dict:
    return {
        "sagsuuid": key,
        "sagsadresse": f"Vej {key}",
        "sagsart": "Småbygning",
    } | values


def task(task_id: int, key: str | None, **values) -> dict:
    return {
        "task_id": task_id,
        "sagsuuid": key,
        "status": "Igang",
        "titel": "Tidsregistrering",
    } | values


def make_change(change_id: int, changed_at: datetime, row: dict, **values) -> dict:
    cdc_metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "logged_at": changed_at,
        "is_deleted": False,
    }
    return row | cdc_metadata | values


def make_rule(rule_id: int, field: str, kind: str, text: str) -> dict:
    return {
        "rule_id": rule_id,
        "case_field": field,
        "match_kind": kind,
        "match_text": text,
    }


# Synthetic strings that exercise whitespace, quoting, escaping, Unicode and length handling.
EDGE_CASE_TEXTS = [
    "",
    "   ",
    "\tfane\t",
    "\N{NO-BREAK SPACE}hårdt\N{NO-BREAK SPACE}",
    "to\nlinjer",
    "to\r\nlinjer",
    "retur\ralene",
    "\r",
    "\n",
    "slut\r\n",
    'et "citat", og; mere',
    '"',
    '""',
    '"indrammet"',
    "skrå\\streg\\",
    '\\"',
    "#kommentar",
    "100% _grøn_",
    "<a href='x'>&amp;</a>",
    "_x000D_",
    "null",
    "🏗 a\N{COMBINING RING ABOVE}",
    "\N{FULLWIDTH TILDE}",
    "\N{ZERO WIDTH NO-BREAK SPACE}mærke",
    "Æblegård " * 700,
]

EDGE_CASE_RULES = [
    make_rule(9, "titel", "prefix", "TEST "),
    make_rule(4, "titel", "prefix", "TEST -"),
    make_rule(2, "sagsnummer", "contains", "skabelon"),
    make_rule(7, "titel", "equals", "PRØVE  "),
    make_rule(5, "titel", "contains", "0% _"),
    make_rule(6, "titel", "contains", "findes ikke"),
    make_rule(10_000_000_000, "sagsbehandler_brugernavn", "equals", "bs9"),
    make_rule(1, "Titel", "contains", "a"),
    make_rule(3, "titel", "suffix", "t"),
]


def make_edge_case_tables(seed: int, num_cases: int = 150) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables with nulls wherever allowed, duplicates, ties and key skew.

    A third of the rows share one hot key.
    """
    rng = random.Random(seed)
    keys = [f"{rng.getrandbits(32):08x}" for _ in range(num_cases)] + [
        "",
        "ABC",
        "abc",
        "abc ",
    ]
    edge_dates = [
        "1900-01-01",
        "2017-12-31",
        "2018-01-01",
        "2024-03-31 02:30",
        "2024-07-05",
        "2024-12-31",
        "2025-01-01",
    ]

    def pick(*values):
        return rng.choice(values)

    def random_text(*common_values: str) -> str | None:
        return rng.choices(
            [pick(*common_values), pick(*EDGE_CASE_TEXTS), None], [16, 3, 1]
        )[0]

    def random_key(hot_key_index: int) -> str | None:
        return rng.choices(
            [pick(*keys), keys[hot_key_index], None, "orphan"], [60, 33, 5, 2]
        )[0]

    def random_timestamp(null_rate: float) -> datetime | None:
        typical_ts = datetime(2025, 2, 1) - timedelta(
            hours=rng.randrange(pick(9_000, 66_000))
        )
        edge_ts = datetime.fromisoformat(pick(*edge_dates, "2099-12-31")) + timedelta(
            hours=pick(0, 23)
        )
        return (
            None
            if rng.random() < null_rate
            else pick(typical_ts, typical_ts, typical_ts, edge_ts)
        )

    def make_case_row() -> dict:
        return {
            "sagsuuid": random_key(0),
            "sagsnummer": random_text(
                *[f"S2023-{rng.randrange(900)}"] * 9,
                " s2023-9 ",
                "S2023-9",
                "Skabelon-1",
            ),
            "sagsdato": random_timestamp(0.1),
            "titel": random_text(
                *["Carport"] * 6,
                " CARPORT ",
                "Testhal",
                " TEST hal",
                "test hal",
                "TEST - hal",
                "prøve ",
            ),
            "sagsbehandler_brugernavn": random_text(
                "bs1", "bs1", " BS1 ", "bs2", "bs3", "BS9 ", "vikar/æ", "007"
            ),
            "tilstand": random_text(
                *["Modtaget"] * 6,
                "Afsluttet",
                "AFSLUTTET  ",
                " Afsluttet",
                "Af-sluttet",
            ),
        }

    def make_detail_row() -> dict:
        return {
            "sagsuuid": random_key(pick(0, 1, 1)),
            "afgoerelsedato": random_timestamp(0.3),
            "afslutningsdato": random_timestamp(0.6),
            "sagsadresse": random_text(
                *[f"Vej {rng.randrange(300)}"] * 9, " VEJ 1", "Ukendt Adresse "
            ),
            "sagsart": random_text("Erhverv", " ERHVERV", "Småbygning"),
        }

    def make_task_row() -> dict:
        misspellings = ["Tidsrægistrering", " tdisregistrering"]
        return {
            "task_id": pick(1, *[rng.randrange(4 * num_cases)] * 7),
            "sagsuuid": random_key(1),
            "status": random_text(
                "Igang",
                "I gang",
                "I GANG  ",
                "igang",
                " Igang",
                "I-gang",
                "Igang\t",
                "Færdig",
            ),
            "titel": random_text(
                *["Tidsregistrering"] * 4, "tidsreg", "Afventer HØRING", *misspellings
            ),
            "startdato": random_timestamp(0.2),
            "afsluttetdato": random_timestamp(0.5),
            "fristdato": random_timestamp(0.6),
        }

    def make_change_feed(make_row, size: int) -> list[dict]:
        rows = []
        for change_id in rng.sample(range(10 * size), size):
            offset = timedelta(days=5 * rng.randrange(38), microseconds=pick(0, 1))
            changed_at = datetime(2024, 12, 30, 2, 30) + offset
            delay = pick(
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=45.5),
                timedelta(days=29),
            )
            rows.append(
                make_change(
                    change_id, changed_at, make_row(), logged_at=changed_at + delay
                )
            )
            rows[-1]["is_deleted"] = rng.random() < 0.12
        return add_duplicates(rows)

    def make_export_line() -> str | None:
        uuid = "0a1B2c3D-0000-4000-8000-00000000000f"
        valid_dates = [
            "2024-02-29",
            " 2024-05-03T23:59:59 ",
            '"0001-01-01"',
            "1582-10-10 00:00:00",
        ]
        invalid_dates = [
            "2023-02-29",
            "0000-01-01",
            "2024-2-3",
            "2024-05-03 24:00:00",
            "2024-05-03 10:00",
            "2024-05-03\n",
        ]
        fields = [
            pick(
                *[uuid] * 6,
                f'"{uuid}"',
                uuid[:-1],
                f"{uuid}\n",
                "",
                "sagsuuid",
                '"sagsuuid"',
                "SAGSUUID",
            ),
            pick("S1 ", "", '""', '""""'),
            pick(*valid_dates, *invalid_dates, "ukendt", "", " "),
            pick(
                "Carport",
                '"a;b"',
                '"a ""b"" c"',
                'løs " streng',
                '"åben',
                '"lukket" ',
                '"' + 'x""' * 9_000 + '"',
            ),
            *pick(
                ["bs1", "Modtaget"],
                ["bs1", "Modtaget"],
                ["", ""],
                ["", "to\nlinjer"],
                ["bs1"],
                ["a", "b", "c"],
            ),
        ]
        return pick(*[";".join(fields)] * 20, None, "", "  ", "\t", "kort")

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    return {
        "building_cases": add_duplicates(
            [make_case_row() for _ in range(2 * num_cases)]
        ),
        "case_details": add_duplicates(
            [make_detail_row() for _ in range(3 * num_cases)]
        ),
        "case_tasks": add_duplicates([make_task_row() for _ in range(5 * num_cases)]),
        "case_changes": make_change_feed(
            lambda: make_case_row() | {"sagsuuid": random_key(1) or "new"},
            2 * num_cases,
        ),
        "task_changes": make_change_feed(make_task_row, 4 * num_cases),
        "case_export_lines": [
            {
                "line_id": line_id,
                "file_name": f"{line_id % 3}.csv",
                "line_text": make_export_line(),
            }
            for line_id in range(4 * num_cases)
        ],
        "case_reviews": [
            {
                "review_id": i,
                "sagsuuid": random_key(0) or "new",
                "is_noise": pick(True, False),
            }
            for i in range(num_cases)
        ],
        "exclusion_rules": EDGE_CASE_RULES,
        "caseworkers": [
            {"username": "bs1", "team": "Nord", "is_active": True},
            {"username": "bs2", "team": " Syd ", "is_active": False},
            {"username": "bs3", "team": None, "is_active": False},
        ],
    }
