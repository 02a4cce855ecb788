"""Small tables dense with edge cases: blanks, duplicates, ties, skewed keys and cycles.

All data is synthetic, and much of the text is deliberately malformed.
"""

import csv
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    make_change,
    csv_line,
    employee,
    employee_id,
    make_export_lines,
)

_NUM_EMPLOYEES = 240

_EDGE_CASE_VALUES = {
    "full_name": [
        "",
        " Padded ",
        'Quo"te, Comma',
        "Зоя Ёж",
        "back\\slash 🙂",
        "x" * 101,
    ],
    "age": [None, -1, 0, 17, 18, 999, 2**31 - 1, -(2**31)],
    "date_of_birth": [
        None,
        date(1900, 1, 1),
        date(2004, 2, 29),
        date(2002, 3, 2),
        date(1, 1, 1),
    ],
    "gender": [None, "", "other", "Man"],
    "email": [
        *[None, "", " ", "\t ", "no.mail", "no.mail", "no.mail", "twin@example.com"],
        *["Twin@Example.com", "é@example.com", "É@example.com", "a@mail.example.com"],
        *[
            "a%b@example.com",
            "lf@example.com\n",
            "lf@example.com\n\n",
            "pad@example.com ",
        ],
    ],
    "phone": [None, "", "N/A", " ", "000"],
    "department": [
        None,
        "",
        " ",
        "sales",
        "Sales ",
        "Légal",
        "Research, Applied",
        "⚠ MISSING",
    ],
    "job_role": [None, "", "Chief", "CLERK", "Night  Porter", "Night Porter"],
    "join_date": [
        None,
        date(2022, 2, 28),
        date(2022, 3, 1),
        date(2008, 1, 31),
        date(2024, 12, 31),
    ],
    "salary": [
        None,
        0,
        -1,
        -48_000.5,
        0.01,
        49_999.99,
        50_000.01,
        61_000,
        140_000,
        900_000,
    ],
    "employment_status": [None, "", "Inactive", "Inactive", "inactive", "On Leave"],
    "manager_id": [None, "", "nobody", "e0001"],
    "pan_number": [
        None,
        "",
        " ",
        "ABCDE0001F",
        "abcde0001f",
        "ABCDE0002F ",
        "twin@example.com",
    ],
    "contract_expiry": [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2019, 1, 1),
        date(2099, 12, 31),
    ],
}
_EDGE_CASE_STRINGS = {
    "employee_id": ["", "NULL", "E0001", "E0001", "e0001", "E0123456789"],
    "full_name": ["", "None", "none", "🙂" * 100, "🙂" * 101],
    "age": ["abc", "30.0", " 30", "+30", "-0", "0030", "2147483648", "NA", "٣٠"],
    "salary": [
        "1e5",
        ".5",
        "5.",
        "0.005",
        "-0.005",
        "9999999999.995",
        "9999999999.994",
        "nan",
    ],
    "join_date": [
        "2021-02-29",
        "2020-1-5",
        "0000-01-01",
        "0001-01-01",
        "2020-01-05 ",
        "#N/A",
    ],
}
_MALFORMED_LINES = [
    "",
    " ",
    '"',
    'E1,"open',
    'E1,"a"b,3',
    "," * 14,
    "," * 15,
    "E7,Short",
    '""',
]


def _sample_overrides(rng: Random, choices: dict[str, list], chance: float) -> dict:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < chance
    }


def _make_record(rng: Random, number: int) -> dict:
    managers = [
        1,
        1,
        number - 1,
        number - 1,
        number - 1,
        rng.randint(1, _NUM_EMPLOYEES),
    ]
    overrides = _sample_overrides(
        rng, _EDGE_CASE_VALUES, chance=0.05 if number % 3 else 0.6
    )
    defaults = {
        "manager_id": employee_id(rng.choice(managers)) if number % 40 else None,
        "salary": rng.randrange(40_000, 60_000, 250),
    }
    return employee(number, **{**defaults, **overrides})


def _make_employees(rng: Random) -> list[dict]:
    employees = [_make_record(rng, number) for number in range(1, _NUM_EMPLOYEES + 1)]
    for number, manager in {
        10: 10,
        20: 21,
        21: 20,
        50: 52,
        51: 50,
        52: 51,
        53: 52,
    }.items():
        employees[number - 1]["manager_id"] = employee_id(manager)
    return [*employees, employee(0, employee_id="")]


def _make_records(rng: Random, employees: list[dict]) -> list[dict]:
    resubmitted = [
        _make_record(rng, rng.choice([3, rng.randint(1, 300)])) for _ in range(90)
    ]
    bad_key_rows = [
        {**_make_record(rng, 6), "employee_id": key}
        for key in (None, None, "", " E0001")
    ]
    return [
        *employees[20:],
        *employees[30:40],
        *resubmitted,
        *bad_key_rows,
        dict.fromkeys(employees[0]),
    ]


def _make_changes(rng: Random) -> list[dict]:
    timestamps = [
        "2025-01-01",
        "2025-01-31 23:59:59.999999",
        "2025-02-01",
        "2025-04-10 12:00",
    ]
    changes = []
    for change_id in range(300):
        number = rng.choice(
            [3, rng.randint(1, 30), rng.randint(1, _NUM_EMPLOYEES + 30)]
        )
        kind = rng.choice(["insert", "update", "update", "update", "delete"])
        may_timestamp = datetime(2025, 5, 1) + timedelta(hours=rng.randrange(700))
        row = make_change(
            change_id, number, rng.choice([*timestamps, str(may_timestamp)]), kind
        )
        row["received_at"] += timedelta(hours=rng.choice([0, 0, 1, 30, 480]))
        changes.append(
            row if kind == "delete" else {**row, **_make_record(rng, number)}
        )
    changes += [
        *rng.choices(changes, k=40),
        make_change(300, 999, "2025-08-01", "delete"),
    ]
    rng.shuffle(changes)
    return changes


def _make_lines(rng: Random) -> list[dict]:
    def make_line() -> str:
        record = {
            **_make_record(rng, rng.randint(1, 400)),
            "email": rng.choice(["a@b.cc", ""]),
        }
        overrides = _sample_overrides(rng, _EDGE_CASE_STRINGS, chance=0.15)
        return csv_line(
            record, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), **overrides
        )

    lines_a, lines_b = ([make_line() for _ in range(120)] for _ in range(2))
    return make_export_lines(
        {
            "a.csv": lines_a + _MALFORMED_LINES,
            "b.csv": lines_b + lines_a[:5],
            "c.csv": [],
        }
    )


def _make_reviews(rng: Random) -> list[tuple]:
    timestamps = [
        None,
        datetime(2024, 8, 1),
        datetime(2024, 10, 31, 23, 59),
        datetime(2024, 11, 1),
    ]
    employee_ids = [
        None,
        "nobody",
        *[employee_id(3)] * 50,
        *map(employee_id, range(_NUM_EMPLOYEES)),
    ]
    choices = (employee_ids, timestamps, [0, 0, 1, None, 2])
    return [(review_id, *map(rng.choice, choices)) for review_id in range(300)]


def _make_events(rng: Random) -> list[tuple]:
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -5.0,
        0.5,
        1.0,
        *map(float, range(2, 40)),
    ]
    event_types = [None, "", "view", "View", "click\n", "purchase", "preview"]
    choices = ([None, 1, 2, 3], event_types, values, [None, "", "{}", "[]"])
    events = [(number // 2, *map(rng.choice, choices)) for number in range(150)]
    return [*events, (99, 1, "view", 5000.0, "{}")]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    employees = _make_employees(rng)
    rules = [
        ("identity", "missing", "employee_id", None, None, 7),
        ("identity", "duplicate", "employee_id", None, None, 2**31 - 1),
        ("identity", "pattern", "pan_number", "[A-Z]{5}[0-9]{4}[A-Z]|'", None, 2),
        ("pay's", "below", "salary", None, 50_000.005, -1),
        ("pay's", "outlier", "salary", None, 0.25, 3),
        ("pay's", "outlier", "age", None, 1.0, 0),
        ("pay's", "missing", "join_date", "(", math.nan, 1),
        ("unusable", "manual", "email", None, None, 1),
        ("unusable", "missing", "Email", None, None, 1),
        ("unusable", "duplicate", "age", None, None, 1),
        ("unusable", "pattern", "email", None, 1.0, 1),
        ("unusable", "below", "age", None, math.nan, 1),
    ]
    return {
        "hr_employees": employees,
        "hr_records": _make_records(rng, employees),
        "hr_changes": _make_changes(rng),
        "hr_export_lines": _make_lines(rng),
        "audit_reviews": _make_reviews(rng),
        "events": _make_events(rng),
        "audit_rules": [(rule_id, *rule) for rule_id, rule in enumerate(rules)],
        "department_roles": [
            ("Sales", "Clerk"),
            ("Légal", "Chief"),
            ("Légal", "Clerk"),
        ],
        "risk_weights": [
            ("strict", "missing_email", 2**31 - 1),
            ("strict", "invalid_email", 2**31 - 1),
            ("strict", "missing_pan", 0),
            ("it's ${odd}", "missing_phone", -2),
            ("it's ${odd}", "Missing_Dept", 5),
            ("retired", "missing_badge", 3),
        ],
    }
