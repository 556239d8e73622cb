"""Helpers to parallelise expensive work and avoid recomputation. All tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation

from planloom.functions.expressions import aliased_columns, struct
from planloom.session import new_scratch_path


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions for the cores, before expensive per-row work.

    Large inputs already have enough partitions and are never shuffled.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if 2 * scan.rdd.getNumPartitions() >= n_cores
        else scan.repartition(n_cores)
    )


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown through a projection duplicates every expression that the filter references.
    Wrapping the columns in a generator blocks that pushdown.
    """
    struct_expr = struct(f"{sql} AS {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array({struct_expr}))")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory or on disk for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared scratch directory and reading them back."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def materialise_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialise`, but also return the ``aggregates`` observed during the write."""
    observation = Observation()
    return (
        materialise(rows.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )
