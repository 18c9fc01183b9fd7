"""Random accounting data sampled from small pools of edge cases, so ties and collisions are common.

All data is synthetic, including the invalid values and corrupt files.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from ledgerloom.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    CUMULATIVE_DEBT,
    PROFIT_AND_LOSS,
)
from tests.support.xlsx import PLAN_HEADER, RawCell, workbook

# The largest amount that still fits the money type once rounded to cents.
_MAX_AMOUNT = "99999999999999.9949"
_AMOUNTS = [None, 0, 100, 100, 100, -100, 0.125, -0.375, 0.0001, 12500, 25000, -18]
_ACCOUNT_CODES = [
    *[
        "606110",
        "60611X",
        "606300",
        "060600",
        "615000",
        "661100",
        "706000",
        "0706",
        "7",
    ],
    *[
        "512000",
        "514000",
        "514000",
        "53",
        "164000",
        "401000",
        "41100A",
        "411000",
        "41",
        "00041",
    ],
    *[
        None,
        "",
        "41A000",
        " 6061",
        "+6061",
        "-6061",
        "60.61",
        "6061\n",
        "٦٠٦١١",
        "999999",
    ],
]
_ACCOUNT_NUMBERS = [
    0,
    6,
    7,
    16,
    41,
    51,
    53,
    60,
    66,
    70,
    411,
    512,
    606,
    615,
    706,
    6061,
    60611,
    706000,
]
_BAD_DATES = [
    None,
    "",
    "n/a",
    "2024-02-30",
    "0000-00-00",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-5 ",
]
_NAMES = [
    *[
        "Loyer",
        "LOYER",
        " loyer ",
        "loyer\t",
        "Été",
        "E\u0301te\u0301",
        "ÉTÉ",
        "Straße 12",
    ],
    *[None, "", " ", 'a "b", c', "c:\\pièces\\", "un\ndeux", "un\r\ndeux\r", "倉庫 📦"],
    *['\ufeff#\0"\0', "x" * 6000],
]
_LABELS = [
    None,
    None,
    "",
    " ",
    "Achats",
    "achats",
    "Maintenance",
    "Déficit",
    "nan",
    "nnanan",
    "Z",
]
_STATEMENTS = [
    None,
    None,
    "",
    "Tresorerie",
    "Bilan ",
    PROFIT_AND_LOSS,
    CASH_FLOW,
    BALANCE_SHEET,
]
_STATEMENT_BY_PREFIX = {
    16: CUMULATIVE_DEBT,
    41: BALANCE_SHEET,
    51: CASH_FLOW,
    60: PROFIT_AND_LOSS,
}
_STATEMENT_BY_PREFIX |= dict.fromkeys((61, 66, 70), PROFIT_AND_LOSS)
_PERIOD_HEADERS = ["2025-01-01", 45658, "45689", "2025-03-15", 45748]
_CELL_NUMBERS = [
    None,
    12,
    -0.00005,
    "1234.56785",
    "-7",
    RawCell("<v>1.5E-3</v>"),
    "2e+2",
    "1e-400",
]
_BAD_CELL_NUMBERS = [
    "abc",
    "1,5",
    " 12",
    "12\n",
    "+3",
    ".5",
    "5.",
    "1e13",
    "1e999999999",
    "NaN",
]


def _generate_labels(rng: Random) -> dict:
    labels = {
        column: rng.choice(_LABELS)
        for column in ("category", "sub_category", "description")
    }
    return {"statement": rng.choice(_STATEMENTS), **labels}


def _generate_account_map(rng: Random) -> list[dict]:
    edge_cases = [
        None,
        float("nan"),
        float("inf"),
        1e18,
        -1e18,
        9e17,
        -60.5,
        -0.5,
        606.9,
    ]
    rows = [
        {"account_number": number, **_generate_labels(rng)}
        for number in edge_cases + _ACCOUNT_NUMBERS * 2
    ]
    rng.shuffle(rows)
    for number, statement in _STATEMENT_BY_PREFIX.items():
        rows.append(
            {"account_number": number, **_generate_labels(rng), "statement": statement}
        )
    return [
        {**row, "sheet_row": row_no, "sorting_key": rng.choice([None, -row_no, row_no])}
        for row_no, row in enumerate(rows)
    ]


def _amount(rng: Random):
    if rng.random() < 0.01:
        return rng.choice([_MAX_AMOUNT, f"-{_MAX_AMOUNT}"])
    return rng.choice([*_AMOUNTS, *[Decimal(rng.randint(-90_000, 90_000)) / 100] * 6])


def _generate_journal_line(rng: Random) -> dict:
    days_back = rng.choice(
        [rng.randint(-3, 8), rng.randint(-40, 700), 30, 31, 61, 90, 91]
    )
    line_date = date(2025, 7, 1) - timedelta(days_back)
    date_strings = [
        rng.choice(_BAD_DATES),
        f"{line_date}T09:30",
        f"{line_date}x",
        *[str(line_date)] * 5,
    ]
    return {
        "date": rng.choice(date_strings),
        "name": rng.choice(_NAMES),
        "account_id": rng.choice([None, 1, 1, 2, rng.randint(-3, 40)]),
        "debit": _amount(rng),
        "credit": _amount(rng),
        "balance": _amount(rng),
        "move_id": rng.choice([0, *[rng.randint(-20, 500)] * 5]),
    }


def _add_skewed_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows, repeat one until it is about a third of the table, and shuffle."""
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    return rng.sample(rows, len(rows))


def _journal(rng: Random) -> list[dict]:
    close_boundary_times = [
        datetime(2025, 7, 10, 23, 59, 59, 999_999),
        datetime(2025, 7, 11),
    ]
    lines = [
        {
            **_generate_journal_line(rng),
            "id": line_id,
            "account_name": rng.choice(_NAMES[:-1]),
            "account_code": rng.choice(_ACCOUNT_CODES + _ACCOUNT_CODES[:8]),
            "write_date": rng.choice(
                [*close_boundary_times, datetime(2024, 3, 31, 2, 30)]
            ),
        }
        for line_id in [-(2**63), 2**63 - 1, 10**15, *range(-5, 1200)]
    ]
    return _add_skewed_duplicates(rng, lines)


def _changes(rng: Random, line_ids: list[int]) -> list[dict]:
    # The first timestamp does not exist in the test session's time zone (DST gap).
    timestamps = [
        datetime(2025, 3, 30, 2, 30),
        datetime(2025, 7, 1),
        datetime(2025, 7, 1, 0, 59, 59),
    ]
    changed_ids = rng.sample(line_ids, 40) + list(range(5000, 5020))
    changes = []
    for change_id in range(150):
        op = rng.choice(["create", "update", "update", "delete", "DELETE"])
        metadata = {
            "change_id": change_id,
            "op": op,
            "changed_at": rng.choice(timestamps),
        }
        after_image = {} if op == "delete" else _generate_journal_line(rng)
        changes.append({**metadata, "id": rng.choice(changed_ids), **after_image})
    return _add_skewed_duplicates(rng, changes)


def _generate_plan_sheet(rng: Random, periods: list[str]) -> list[dict]:
    account_numbers = _ACCOUNT_NUMBERS + list(_STATEMENT_BY_PREFIX)
    rows = [
        {
            "id": rng.choice([None, "", "1", "7", "A-1"]),
            "statement": rng.choice(_STATEMENTS),
            "account_number": rng.choice(
                [None, -60, 9, 606110, 5120, 2**63 - 1, *account_numbers]
            ),
            "description": rng.choice(_NAMES),
            **{f"p_{period}": _amount(rng) for period in periods},
        }
        for _ in range(70)
    ]
    return _add_skewed_duplicates(rng, rows)


def _generate_plan_workbook(rng: Random, fault: str | None) -> bytes:
    periods = rng.sample(_PERIOD_HEADERS, rng.randint(0, 4))
    rows = [PLAN_HEADER + periods + [None]]
    for _ in range(rng.randint(0, 8)):
        id_and_statement = [
            rng.choice([None, 1, 2, "a", " a"]),
            rng.choice(_STATEMENTS),
        ]
        account = [
            rng.choice([None, "60", 606.9, "6e1", *_ACCOUNT_NUMBERS]),
            rng.choice(_NAMES[:14]),
        ]
        amounts = [
            rng.choice([*_CELL_NUMBERS, RawCell("<v>#REF!</v>", "e")]) for _ in periods
        ]
        row = id_and_statement + account + amounts + [None]
        rows.append(rng.choice([[None] * len(row), *[row] * 6]))
    if fault == "extra header":
        rows[0][-1] = rng.choice(
            ["Total", "2025-02-30", "2025-01-01 00:00", 4565, "ID"]
        )
    elif fault == "lost header":
        rows[0][rng.randrange(4)] = rng.choice(["id", None])
    elif fault == "stray cell":
        rows[-1][-1] = 5
    elif fault == "no number":
        rows[-1][rng.choice([2, -2])] = rng.choice(_BAD_CELL_NUMBERS)
    column_order = rng.sample(range(len(rows[0])), len(rows[0]))
    sheet = [[row[i] for i in column_order] for row in rows]
    sheet_name = "compilation" if fault == "misnamed sheet" else "Compilation"
    content = workbook(
        {"Notes": [["ID"], ["x"]], sheet_name: sheet}, shared=rng.random() < 0.5
    )
    return content[:-30] if fault == "truncated" else content
