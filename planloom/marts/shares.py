"""Running shares of non-empty annotations and approvals, used by every time-series chart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planloom.operators.running import running_totals

# Aggregations over observations with the boolean columns ``filled`` and ``approved``.
OBSERVATION_COUNTS = {
    "n_new": "count(*)",
    "n_filled": "count_if(filled)",
    "n_approved": "count_if(approved)",
}

# Maps each running total column to the count it accumulates.
RUNNING_COUNTS = {
    "running_total": "n_new",
    "running_filled": "n_filled",
    "running_approved": "n_approved",
}


def compute_running_shares(
    counts_df: DataFrame, key_columns: Sequence[str], period_column: str
) -> DataFrame:
    """Compute running totals and shares of :data:`OBSERVATION_COUNTS` per key and period."""
    sum_exprs = {alias: f"sum({column})" for alias, column in RUNNING_COUNTS.items()}
    return running_totals(
        counts_df, key_columns, period_column, **sum_exprs
    ).selectExpr(
        "*",
        "running_filled / running_total AS filled_share",
        "running_approved / running_total AS approved_share",
    )
