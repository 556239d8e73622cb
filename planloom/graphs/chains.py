"""Transitive prerequisites of disciplines, and connected components of disciplines and editors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.operators.components import group_by_shared_links
from planloom.operators.reachability import summarise_upstream
from planloom.schemas import SU_WP, WP_DETAIL, WP_MARKUP
from planloom.sources.inputs import read_input
from planloom.sources.relations import get_discipline_editors, get_discipline_topics


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each discipline's direct and transitive prerequisites, and flag those in a cycle.

    A direct prerequisite is any other discipline that teaches a topic this one requires.
    """
    topics_df = get_discipline_topics(read_input(spark, data_dir, WP_MARKUP))
    summary_df = summarise_upstream(topics_df.toDF("node", "needs", "offers"))
    return summary_df.withColumnRenamed("node", "wp_id")


def discipline_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group discipline ids connected by shared or changed codes, which make a code ambiguous."""
    codes_df = read_input(spark, data_dir, WP_DETAIL).selectExpr(
        "id AS wp_id", "nullif(discipline_code, '') AS code"
    )
    return group_by_shared_links(codes_df, "wp_id", "code").toDF(
        "wp_id", "group_id", "n_ids", "n_codes"
    )


def editor_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editors into teams: connected components linked by co-edited disciplines."""
    edges_df = get_discipline_editors(read_input(spark, data_dir, SU_WP))
    teams_df = group_by_shared_links(edges_df, "editor_id", "wp_id")
    return teams_df.toDF("editor_id", "team_id", "team_size", "team_disciplines")
