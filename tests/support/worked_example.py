"""A small dataset whose expected results were calculated by hand."""

from ledgerloom.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    CUMULATIVE_DEBT,
    PROFIT_AND_LOSS,
)
from tests.support.tables import line, mapping_sheet


def _make_plan_line(
    line_id: str, account_number: int, january_amount, february_amount
) -> dict:
    amounts = {"p_2024_01_01": january_amount, "p_2024_02_01": february_amount}
    return {
        "id": line_id,
        "statement": BALANCE_SHEET,
        "account_number": account_number,
        **amounts,
    }


WORKED_EXAMPLE = {
    "account_map": mapping_sheet(
        (16, CUMULATIVE_DEBT, "Emprunts", "Plan de financement", "Emprunts et dettes"),
        (41, BALANCE_SHEET, "Clients", None, "Clients"),
        (51, CASH_FLOW, "Banques", "Comptes courants", "Banques"),
        (60, PROFIT_AND_LOSS, "Achats", "Achats divers", "Achats"),
        (606, None, None, "Fournitures", "Achats non stockés"),
        (6061, PROFIT_AND_LOSS, "", "Énergie", None),
        (60611, None, None, None, "Électricité"),
        (615, PROFIT_AND_LOSS, "Maintenance", "Déficit", "Entretien"),
        (
            66,
            PROFIT_AND_LOSS,
            "Charges financières",
            "Frais financiers",
            "Charges financières",
        ),
        (70, PROFIT_AND_LOSS, "Ventes", "Services", "Ventes"),
        (706000, PROFIT_AND_LOSS, "Ventes", "Conseil", "Conseil"),
    ),
    "journal_lines": [
        line(1, "606110", 100),
        line(2, "606300", 40),
        line(3, "706000", -500),
        line(4, "512000", 500),
        line(5, "164000", -1000),
        line(6, "41", 0, date="n/a"),
        line(7, "661100", 10),
        line(8, "615000", 25),
        line(9, "999999", 5),
        line(10, None, 7),
        line(11, "060600", 3),
    ],
    "budget_sheet": [
        _make_plan_line("1", 706000, 450, None),
        _make_plan_line("2", 606, -30, -30),
        _make_plan_line("3", 606110, -90, -90),
    ],
    "forecast_sheet": [
        _make_plan_line("1", 70, 480.125, 520),
        _make_plan_line("2", 51, 10, 20),
    ],
    "account_templates": [{"id": 1, "name": "Banque ", "code": "0512"}],
}
