"""Data quality checks on inputs, mapping and postings, plus completeness reconciliations."""
