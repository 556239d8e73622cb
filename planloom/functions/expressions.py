"""Small helpers for composing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg`` from SQL expressions keyed by alias."""
    return [expr(f"{sql} AS `{alias}`") for alias, sql in expressions.items()]


def literal(value: str | int | date | datetime) -> str:
    """Format a Python value as a SQL literal. Datetimes become timezone-naive ``TIMESTAMP_NTZ``."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def struct(columns: Iterable[str]) -> str:
    """Pack columns into a struct, which compares field by field with nulls first."""
    return f"struct({', '.join(columns)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so an expensive expression is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def lookup(key: str, mapping: Mapping[str, str | int], default: str = "NULL") -> str:
    """Map ``key`` with a ``CASE`` expression. Unmatched and null keys return ``default``."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {key} {branches} ELSE {default} END"
