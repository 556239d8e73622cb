"""Linear trend and forecast of the approval share for each unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import aliased_columns
from planloom.functions.periods import month_number
from planloom.operators.joins import skew_join
from planloom.operators.running import forward_fill, running_totals
from planloom.schemas import SU_WP, WP_DETAIL
from planloom.sources.inputs import read_inputs
from planloom.sources.relations import get_first_milestones, unit_disciplines

HORIZON_MONTHS = 3
MIN_MONTHS = 3

# Values within this tolerance of zero are treated as floating-point noise.
EPSILON = 1e-9


def compute_monthly_shares(wp_detail: DataFrame, su_wp: DataFrame) -> DataFrame:
    """Return the cumulative approved ``share`` per unit and ``month``.

    ``month`` is the offset from the earliest month in ``wp_detail``.
    """
    seen_month = month_number("seen_ts")
    approved_month = month_number("approved_ts")
    events = (
        skew_join(unit_disciplines(su_wp), get_first_milestones(wp_detail), ["wp_id"])
        .selectExpr(
            "unit_id",
            f"stack(2, {seen_month}, false, {approved_month}, true) AS (period, approval)",
        )
        .filter("period IS NOT NULL")
    )
    totals = running_totals(
        events,
        ["unit_id"],
        "period",
        n_seen="count_if(NOT approval)",
        n_approved="count_if(approval)",
    )
    first_period, last_period = (
        wp_detail.selectExpr(month_number(f"{agg_func}(update_ts)")).scalar()
        for agg_func in ("min", "max")
    )
    return (
        forward_fill(totals, ["unit_id"], last_period)
        .withColumn("first_period", first_period)
        .selectExpr(
            "unit_id", "period - first_period AS month", "n_approved / n_seen AS share"
        )
    )


def approval_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Fit a linear trend to each unit's approved share and forecast ``horizon`` months ahead."""
    regression_aggs = aliased_columns(
        n_months="INT(count(*))",
        slope="regr_slope(share, month)",
        intercept="regr_intercept(share, month)",
        last_month="max(month)",
    )
    forecast_expr = (
        f"greatest(0, least(1, intercept + slope * (last_month + {horizon})))"
    )
    output_exprs = {
        "slope": "slope",
        "intercept": "intercept",
        "forecast_share": forecast_expr,
    }
    return (
        compute_monthly_shares(*read_inputs(spark, data_dir, WP_DETAIL, SU_WP))
        .groupBy("unit_id")
        .agg(*regression_aggs)
        .filter(f"n_months >= {MIN_MONTHS}")
        .selectExpr(
            "unit_id",
            "n_months",
            *(
                f"IF(abs({sql}) <= {EPSILON}, 0D, {sql}) AS {name}"
                for name, sql in output_exprs.items()
            ),
        )
    )
