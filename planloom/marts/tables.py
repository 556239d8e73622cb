"""Transformations that build the four marts.

The detail tables contain duplicate rows, and the mart metrics include those duplicates. To avoid
join fan-out, each side is pre-aggregated and the counts are multiplied after the join. With
``count_repeats=False`` the metrics count distinct editors or disciplines instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from planloom.detail.tables import join_states
from planloom.functions.expressions import aliased_columns
from planloom.functions.labels import level_name
from planloom.operators.joins import skew_join


def up_lab(up: DataFrame) -> DataFrame:
    """Return the distinct plan rows, with the level mapped to its dashboard label."""
    return up.withColumn("qualification", expr(level_name("qualification"))).distinct()


def wp_statuses(wp: DataFrame, states: DataFrame) -> DataFrame:
    """Return every discipline row that has a state, with its state code."""
    return join_states(wp, states).selectExpr(
        "wp_id", "update_ts", "cop_state", "wp_description"
    )


def su_wp(
    wp: DataFrame,
    states: DataFrame,
    units: DataFrame,
    wp_editor: DataFrame,
    count_repeats: bool = True,
) -> DataFrame:
    """Return disciplines by unit title and state, with their editor link counts."""
    unit_titles = units.selectExpr("id AS unit_id", "unit_title")
    discipline_counts = (
        skew_join(join_states(wp, states), unit_titles, ["unit_id"], "left")
        .selectExpr("*", "IF(wp_description IS NULL, 0S, 1S) AS description_flag")
        .groupBy(
            "wp_id",
            "discipline_code",
            "wp_title",
            "state_name",
            "unit_title",
            "description_flag",
        )
        .agg(*aliased_columns(n_rows="count(*)" if count_repeats else "1"))
    )
    link_count_expr = (
        "count(editor_id)" if count_repeats else "count(DISTINCT editor_id)"
    )
    link_counts = wp_editor.groupBy("wp_id").agg(
        *aliased_columns(n_links=link_count_expr)
    )
    return skew_join(discipline_counts, link_counts, ["wp_id"], "left").selectExpr(
        "* EXCEPT (n_rows, n_links)",
        "n_rows * coalesce(n_links, 0) AS number_of_editors",
    )


def up_wp(
    up: DataFrame,
    wp_up: DataFrame,
    wp: DataFrame,
    states: DataFrame,
    count_repeats: bool = True,
) -> DataFrame:
    """Count distinct discipline codes and annotated joined rows per registry entry and state."""
    entry_counts = up.groupBy(*aliased_columns(up_id="app_isu_id")).agg(
        *aliased_columns(n_up="count(*)")
    )
    link_counts = wp_up.groupBy("up_id", "wp_id").agg(
        *aliased_columns(n_links="count(*)")
    )
    annotation_counts = (
        join_states(wp, states)
        .groupBy("wp_id", "state_name", "discipline_code")
        .agg(*aliased_columns(n_annotated="count(wp_description)"))
    )
    annotated_expr = (
        "sum(n_up * n_links * n_annotated)"
        if count_repeats
        else "count(DISTINCT discipline_code) FILTER (WHERE n_annotated > 0)"
    )
    return (
        skew_join(
            skew_join(link_counts, entry_counts, ["up_id"]),
            annotation_counts,
            ["wp_id"],
        )
        .groupBy("up_id", "state_name")
        .agg(
            *aliased_columns(
                state_count="count(DISTINCT discipline_code)", annotated=annotated_expr
            )
        )
    )
