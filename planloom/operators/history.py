"""Slowly changing dimension (SCD) Type 2 history with validity intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from planloom.functions.expressions import literal
from planloom.operators.timelines import find_change_points

VALIDITY_COLUMNS = {
    "valid_from": "TIMESTAMP_NTZ",
    "valid_to": "TIMESTAMP_NTZ",
    "is_current": "BOOLEAN",
}


def build_scd2_history(
    snapshots: DataFrame,
    key: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    number: str | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history with one version per change in ``tracked_cols``.

    ``snapshots`` must have one row per key and ``time_col``. Each version is valid from its first
    timestamp (inclusive) until the start of the next version (exclusive).
    """
    return find_change_points(
        snapshots, key, [time_col], tracked_cols, [time_col], number
    ).selectExpr(
        f"* EXCEPT ({time_col}, next_{time_col})",
        f"{time_col} AS valid_from",
        f"next_{time_col} AS valid_to",
        f"next_{time_col} IS NULL AS is_current",
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    ts_literal = literal(timestamp)
    return history.filter(
        f"valid_from <= {ts_literal} AND (valid_to IS NULL OR valid_to > {ts_literal})"
    )
