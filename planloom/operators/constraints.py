"""Checks for the constraints that Parquet files do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.text import stored_length
from planloom.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_rows``."""
    return (
        rows.groupBy(*key).agg(*aliased_columns(n_rows="count(*)")).filter("n_rows > 1")
    )


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`ConstraintError` with an example duplicate if ``key`` is not unique."""
    duplicate = find_duplicate_keys(rows, key).first()
    if duplicate:
        raise ConstraintError(f"key is not unique: {duplicate.asDict()}")


def overlong_values(rows: DataFrame, spec: TableSpec, weight: str = "1") -> DataFrame:
    """Return the distinct values that exceed a maximum length in ``spec``, with weighted counts."""
    limits = {
        name: limit for name, limit in spec.max_lengths.items() if name in rows.columns
    }
    stack_args = ", ".join(
        f"{literal(f'{spec.name}.{name}')}, {name}, {limit}"
        for name, limit in limits.items()
    )
    return (
        rows.selectExpr(
            "*",
            f"stack({len(limits)}, {stack_args}) (column_name, bad_value, max_length)",
        )
        .selectExpr("*", f"{stored_length('bad_value')} AS n_chars")
        .filter("n_chars > max_length")
        .groupBy("column_name", "bad_value", "max_length", "n_chars")
        .agg(*aliased_columns(n_occurrences=f"sum({weight})"))
    )
