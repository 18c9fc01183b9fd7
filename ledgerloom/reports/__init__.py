"""Totals, balances and comparison reports for financial controllers.

Most reports aggregate the ledger by labels and period before applying window functions, so the
window input is bounded by the mapping and the calendar rather than by the size of the journal.
"""
