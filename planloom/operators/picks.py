"""Per-key deduplication and top-N selection, with map-side reduction to avoid skew on hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planloom.functions.expressions import aliased_columns, struct


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Other columns break ties; nulls sort first."""
    return _select_one_per_key(df, key, order, "max")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``. Other columns break ties; nulls sort first."""
    return _select_one_per_key(df, key, order, "min")


def top_per_key(
    df: DataFrame, key: Sequence[str], order: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL ordering ``order``, ranked from 1 in ``rank_col``.

    Spark pushes a constant limit on ``row_number()`` down to the map tasks, so each task shuffles
    at most ``n`` rows per key.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY {order}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def _select_one_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    other_cols = [name for name in columns if name not in key and name not in order]
    deduplicated = df.groupBy(*key).agg(
        *aliased_columns(_row=f"{agg_func}({struct([*order, *other_cols])})")
    )
    return deduplicated.selectExpr(
        *(name if name in key else f"_row.{name}" for name in columns)
    )
