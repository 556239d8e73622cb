"""Strict string parsing helpers. Invalid values become null instead of failing the job."""

from __future__ import annotations

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,4})? *\z"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse ASCII digits with an optional sign and surrounding spaces. Overflow returns null."""
    return f"IF({text} RLIKE r'{_INTEGER}', try_cast({text} AS {sql_type}), NULL)"


def parse_decimal(text: str, sql_type: str) -> str:
    """Parse decimal or scientific notation, rounding half up to the scale of ``sql_type``."""
    return f"IF({text} RLIKE r'{_NUMBER}', try_cast({text} AS {sql_type}), NULL)"


def is_non_empty(text: str) -> str:
    """Check that a string is neither null nor empty. Whitespace counts as non-empty."""
    return f"({text} IS NOT NULL AND {text} <> '')"


def stored_length(text: str) -> str:
    """Count code points for max-length checks, ignoring trailing spaces, which may be truncated."""
    return f"char_length(rtrim({text}))"


def digest(*texts: str) -> str:
    """Return a 32-byte SHA-256 hash for comparing long strings. Null differs from any string."""
    parts = (
        f"coalesce(concat(octet_length({text}), ':', {text}), '-')" for text in texts
    )
    return f"unhex(sha2(concat({', '.join(parts)}), 256))"
