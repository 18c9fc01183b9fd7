"""Check running-total accrual matching against a FIFO queue reference implementation."""

from collections import defaultdict, deque
from datetime import date

from ledgerloom.controls.queries import accrual_reversals
from tests.support.compare import collect_sorted_rows
from tests.support.plain_workbooks import period
from tests.support.tables import read_rows

ACCRUING_SIGN = {"408": -1, "428": -1, "487": -1, "418": 1, "486": 1}


def test_reversals_match_fifo_per_account_and_amount(spark, sample_dir):
    def sort_key(row: dict) -> tuple:
        return period((row["date"] or "")[:10]) or date.min, row["id"]

    expected = {}
    for journal in ("journal_lines", "subsidiary_lines"):
        open_accruals = defaultdict(deque)
        lines_by_id = {row["id"]: row for row in read_rows(sample_dir, journal)}
        for row in sorted(lines_by_id.values(), key=sort_key):
            sign = ACCRUING_SIGN.get((row["account_code"] or "")[:3])
            if not sign or not row["balance"] or row["account_id"] is None:
                continue
            if sign * row["balance"] > 0:
                open_accruals[row["account_id"], row["balance"]].append(row["id"])
                expected[journal, row["id"]] = None
            elif queue := open_accruals[row["account_id"], -row["balance"]]:
                expected[journal, queue.popleft()] = row["id"]

    actual = collect_sorted_rows(
        accrual_reversals(spark, sample_dir), "journal", "id", "reversal_id"
    )
    assert actual == [
        (*accrual_key, reversal_id)
        for accrual_key, reversal_id in sorted(expected.items())
    ]
    assert any(expected.values()) and not all(expected.values())
