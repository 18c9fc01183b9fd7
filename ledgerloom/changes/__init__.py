"""Incremental updates from the ERP's change feed (CDC), avoiding a full journal extract."""
