"""Table storage: Parquet folders, a relational database, quarantine and scratch space."""
