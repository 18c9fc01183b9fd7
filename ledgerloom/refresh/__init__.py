"""Full refresh: validate the inputs, build the ledger and overwrite the six reporting tables."""
