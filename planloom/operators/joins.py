"""Skew-resistant joins and row expansion."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from planloom.session import get_target_parallelism

COPIES_PER_BLOCK = 10_000
MATCHES_PER_BLOCK = 500


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that is eligible for AQE skew handling.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. That is not the case for a side just aggregated or joined on the key, as lookup tables
    usually are. The right join keys are therefore wrapped in a no-op expression that no existing
    partitioning satisfies. A small side can still be broadcast. Null keys match only if
    ``nulls_match`` is set.
    """
    if not nulls_match:
        right = right.filter(" AND ".join(f"{name} IS NOT NULL" for name in on))
    key_aliases = {name: f"_right_{name}" for name in on}
    right = right.selectExpr(
        *(
            f"greatest({name}, {name}) AS {alias}"
            for name, alias in key_aliases.items()
        ),
        f"* EXCEPT ({', '.join(on)})",
    )
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left.join(right, expr(condition), how).drop(*key_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key exists in ``right``. Keys containing a null never match."""
    return skew_join(left, right.select(*key).distinct(), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key is not in ``right``. Null keys in ``right`` are ignored."""
    return skew_join(left, right.select(*key).distinct(), key, "left_anti")


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a left join that handles skew on the *right* side.

    AQE can split only the left side of a left join, so matched and unmatched rows are computed
    separately and unioned.
    """
    # Unlike distinct(), counting leaves the query plan of ``right`` intact, so its shuffle is reused.
    right_keys = right.groupBy(*on).count().filter("count > 0")
    return union_all(
        skew_join(left, right, on), skew_join(left, right_keys, on, "left_anti")
    )


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size_col: str | None = None,
    block: int = MATCHES_PER_BLOCK,
) -> DataFrame:
    """Perform a salted inner join for keys whose *output* may be far larger than either input.

    AQE detects skew from input sizes and would process such a key in a single task. Instead, each
    key's right rows are salted into blocks of about ``block`` rows, and its left rows are replicated
    to every block. To skip counting the right rows, pass ``size_col``: a column on both sides that
    holds an upper bound on their number per key.
    """
    if size_col is None:
        hot_keys = (
            right.groupBy(*on).agg(expr("count(*) AS _size")).filter(f"_size > {block}")
        )
        left, right = (skew_join(side, hot_keys, on, "left") for side in (left, right))
        return blocked_join(left, right, on, "_size", block).drop("_size")
    n_partitions = get_target_parallelism(left.sparkSession)
    n_blocks = f"coalesce(ceil({size_col} / {block}), 1)"
    salted_key = [*on, "_block"]
    left = left.selectExpr("*", f"explode(sequence(0L, {n_blocks} - 1)) AS _block")
    right = right.selectExpr(
        f"* EXCEPT ({size_col})", f"pmod(xxhash64(*), {n_blocks}) AS _block"
    )
    return (
        left.repartition(n_partitions, *salted_key)
        .join(right.repartition(n_partitions, *salted_key), salted_key)
        .drop("_block")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(
    df: DataFrame, count_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``copy_no``.

    Counts must be positive. Copies are generated in blocks distributed across partitions, so a row
    with a very large count does not overload a single task.
    """
    n_partitions = get_target_parallelism(df.sparkSession)
    blocks = df.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {block}L)) AS _first"
    )
    copy_no_expr = f"explode(sequence(_first, least(_first + {block - 1}, {count_col}))) AS copy_no"
    return (
        blocks.repartition(n_partitions, *blocks.columns)
        .selectExpr("*", copy_no_expr)
        .drop("_first")
    )
