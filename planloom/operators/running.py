"""Running totals, global offsets and exact percentiles without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr

from planloom.functions.expressions import aliased_columns
from planloom.operators.joins import skew_join
from planloom.operators.reuse import materialise


def running_totals(
    df: DataFrame, key: Sequence[str], period_col: str, **measures: str
) -> DataFrame:
    """Return cumulative sums of additive ``measures`` for each key and period present in ``df``.

    Rows are pre-aggregated, so the window holds one row per period even for hot keys. Null periods
    sort last.
    """
    window = f"PARTITION BY {', '.join(key) or 'true'} ORDER BY {period_col} NULLS LAST"
    period_totals = df.groupBy(*key, period_col).agg(*aliased_columns(**measures))
    cumulative_exprs = (f"sum({name}) OVER ({window}) AS {name}" for name in measures)
    return period_totals.selectExpr(*key, period_col, *cumulative_exprs)


def forward_fill(
    totals: DataFrame, key: Sequence[str], last_period: Column
) -> DataFrame:
    """Fill gaps in each key's integer ``period`` sequence by repeating the previous row.

    The last row of each key is repeated through ``last_period``, inclusive.
    """
    fill_end = expr(
        f"lead(period) OVER (PARTITION BY {', '.join(key)} ORDER BY period) - 1"
    )
    return (
        totals.withColumn("_last", last_period)
        .withColumn("_through", coalesce(fill_end, "_last"))
        .withColumn("period", expr("explode(sequence(period, _through))"))
        .drop("_last", "_through")
    )


def with_cumulative_offset(
    df: DataFrame, order: Column, weight: str = "1"
) -> DataFrame:
    """Add ``offset``, the total ``weight`` of all preceding rows in a global ``order``.

    ``order`` must be unique per row. Rows are range-partitioned and summed in parallel. The
    partitioned data is materialised because range boundaries are sampled and could change on retry.
    """
    partitioned = materialise(
        df.repartitionByRange(order).selectExpr(
            "*", "spark_partition_id() AS _range", f"{weight} AS _weight"
        )
    )
    # One row per shuffle partition, regardless of input size.
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(*aliased_columns(_total="sum(_weight)"))
        .selectExpr("_range", "sum(_total) OVER (ORDER BY _range) - _total AS _start")
    )
    local_running_sum = F.sum("_weight").over(
        Window.partitionBy("_range").orderBy(order)
    )
    return (
        partitioned.join(broadcast(partition_offsets), "_range")
        .withColumn("offset", local_running_sum + expr("_start - _weight"))
        .select(*df.columns, "offset")
    )


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value_col`` per key, ignoring nulls.

    ``quantiles`` maps output column names to fractions between 0 and 1. Spark's ``percentile``
    collects all of a key's values in one task. This instead locates each target rank in a histogram
    and sorts only the bins that contain one.
    """
    key_sql = ", ".join(key)
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*key, value_col)
        .agg(*aliased_columns(_copies="count(*)"))
        .selectExpr("*", f"floor({value_col} / {bin_width}D) AS _bin")
    )
    positions = {
        name: f"({quantile}D * (_total - 1))" for name, quantile in quantiles.items()
    }
    contains_target_rank = " OR ".join(
        f"ceil({position}) >= _below AND floor({position}) < _below + _size"
        for position in positions.values()
    )
    target_bins = (
        value_counts.groupBy(*key, "_bin")
        .agg(*aliased_columns(_size="sum(_copies)"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {key_sql} ORDER BY _bin) - _size AS _below",
            f"sum(_size) OVER (PARTITION BY {key_sql}) AS _total",
        )
        .filter(contains_target_rank)
    )
    ranked = skew_join(
        value_counts, target_bins, [*key, "_bin"], nulls_match=True
    ).selectExpr(
        "*",
        f"_below + sum(_copies) OVER (PARTITION BY {key_sql}, _bin ORDER BY {value_col}) AS _through",
    )

    def interpolation_expr(position: str) -> str:
        low = f"min({value_col}) FILTER (WHERE _through > floor({position}))"
        high = f"min({value_col}) FILTER (WHERE _through > ceil({position}))"
        return f"{low} + ({high} - {low}) * max({position} - floor({position}))"

    return ranked.groupBy(*key).agg(
        *aliased_columns(
            **{
                name: interpolation_expr(position)
                for name, position in positions.items()
            }
        )
    )
