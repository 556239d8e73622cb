"""Mappings from source system codes to dashboard labels."""

from __future__ import annotations

from planloom.functions.expressions import literal, lookup

# Discipline status codes and their state names. Any other status, or null, maps to "in work".
APPROVED = "AC"
ARCHIVED = "AR"
IN_REVIEW = "EX"
RETURNED = "RE"
STATE_NAMES = {
    APPROVED: "одобрено",
    ARCHIVED: "архив",
    IN_REVIEW: "на экспертизе",
    RETURNED: "на доработке",
}
IN_WORK_NAME = "в работе"

# Dashboard label and required plan credit total for each degree level.
LEVEL_NAMES = {"bachelor": "бакалавриат", "master": "магистратура"}
LEVEL_CREDITS = {"bachelor": 240, "master": 120}


def state_name(status: str) -> str:
    """Map a status code to its state name. Matching is case- and whitespace-sensitive."""
    return lookup(status, STATE_NAMES, default=literal(IN_WORK_NAME))


def level_name(qualification: str) -> str:
    """Map a degree level to its dashboard label. Unmapped levels are returned unchanged."""
    return lookup(qualification, LEVEL_NAMES, default=qualification)


def is_approved(status: str) -> str:
    """Check whether a status exactly equals the approved code. Null evaluates to false."""
    return f"({status} <=> {literal(APPROVED)})"
