"""Exceptions for invalid input, as opposed to job or cluster failures."""

from collections.abc import Mapping


class InputError(ValueError):
    """Raised when the input cannot be processed."""


class SchemaError(InputError):
    """Raised when a table is missing a column or has an invalid column name or type."""


class RejectedRowsError(InputError):
    """Raised in strict mode for rows that would otherwise be quarantined."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        summary = ", ".join(
            f"{check} ({count} rows)" for check, count in sorted(failures.items())
        )
        super().__init__(f"Strict mode stopped on failed checks: {summary}")
