"""Errors that callers of the jobs may want to handle."""

from __future__ import annotations

Violations = dict[tuple[str, str], int]


def format_violations(violations: Violations) -> str:
    """Format violation counts by table and rule as a single line."""
    return "; ".join(
        sorted(
            f"{table}: {rule} in {n} rows" for (table, rule), n in violations.items()
        )
    )


class LoadRejectedError(ValueError):
    """Raised when rows are unreadable or violate a constraint.

    ``violations`` holds the counts by table and rule.
    """

    def __init__(self, violations: Violations) -> None:
        self.violations = violations
        super().__init__(format_violations(violations))
