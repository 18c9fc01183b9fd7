"""Union actuals and plans into one ledger and derive the four statements from it."""
