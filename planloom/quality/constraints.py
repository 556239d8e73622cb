"""Check staging data against the detail layer's unique, length and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.detail.tables import explode_editors, count_statuses
from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.json_text import object_list_shape, parse_fields
from planloom.functions.text import parse_integer
from planloom.operators.constraints import overlong_values
from planloom.operators.joins import anti_join, skew_join, union_all
from planloom.schemas import (
    API_PAGES,
    EDITOR_ATTRIBUTES,
    EDITORS,
    EVALUATION_TOOLS,
    PRACTICE,
    STATES,
    STUDY_FIELDS,
    SU_WP,
    UNITS,
    UP,
    UP_DESCRIPTION,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP_DETAIL,
)
from planloom.sources.inputs import read_inputs
from planloom.sources.relations import (
    intakes,
    get_latest_plan_details,
    explode_plan_disciplines,
    unit_codes,
)
from planloom.sources.responses import PRACTICES, read_records
from planloom.sources.staged import (
    parse_plan_details,
    parse_plans,
    parse_units,
    unit_contents,
)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editor, unit and state keys that have conflicting variants in staging.

    The detail layer resolves these conflicts by rule; this report shows the affected keys.
    """
    su_wp, up_description, work_programs = read_inputs(
        spark, data_dir, SU_WP, UP_DESCRIPTION, WORK_PROGRAMS
    )
    editors = (
        explode_editors(
            parse_units(unit_contents(su_wp), editor_fields=EDITOR_ATTRIBUTES)
        )
        .filter("id IS NOT NULL")
        .drop("update_ts", "copies")
        .distinct()
        .selectExpr("'editors' AS target", "STRING(id) AS key_value", "1 AS n")
    )
    # A title counts as one variant per matching faculty id, or as one if there is no match.
    faculty_id_counts = up_description.groupBy(
        *aliased_columns(fak_title="faculty_name")
    ).agg(*aliased_columns(n=f"count(DISTINCT struct({parse_integer('faculty_id')}))"))
    unit_titles = su_wp.select("fak_id", "fak_title").distinct()
    units = skew_join(unit_titles, faculty_id_counts, ["fak_title"], "left").selectExpr(
        "'units' AS target", "STRING(fak_id) AS key_value", "coalesce(n, 1) AS n"
    )
    states = count_statuses(parse_plans(work_programs, ["status"])).selectExpr(
        "'states' AS target", "state_name AS key_value", "1 AS n"
    )
    return (
        union_all(editors, units, states)
        .groupBy("target", "key_value")
        .agg(*aliased_columns(n_variants="sum(n)"))
        .filter("n_variants > 1")
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging values that exceed the declared column lengths of the detail layer."""
    su_wp, up_detail, work_programs = read_inputs(
        spark, data_dir, SU_WP, UP_DETAIL, WORK_PROGRAMS
    )
    editors = explode_editors(
        parse_units(unit_contents(su_wp), editor_fields=EDITOR_ATTRIBUTES)
    )
    statuses = explode_plan_disciplines(work_programs, "status")
    return union_all(
        overlong_values(editors, EDITORS, weight="copies"),
        overlong_values(su_wp.selectExpr("fak_title AS unit_title"), UNITS),
        overlong_values(up_detail.select("on_check"), UP),
        overlong_values(
            intakes(parse_plan_details(up_detail)).select("qualification"), UP
        ),
        overlong_values(statuses.selectExpr("status AS cop_state"), STATES),
    )


def staging_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and fetched values that exceed the declared column lengths of staging."""
    wp_detail, up_detail, pages = read_inputs(
        spark, data_dir, WP_DETAIL, UP_DETAIL, API_PAGES
    )
    practices = read_records(pages, PRACTICES.only(*PRACTICE.max_lengths))
    return union_all(
        overlong_values(wp_detail, WP_DETAIL),
        overlong_values(up_detail, UP_DETAIL),
        overlong_values(practices, PRACTICE),
    )


def find_orphan_keys(
    check_name: str, child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return the non-null ``child_keys`` missing from ``parent_keys``, with reference counts.

    Both inputs must be single-column DataFrames.
    """
    counts = (
        child_keys.toDF("key")
        .dropna()
        .groupBy("key")
        .agg(*aliased_columns(n_references="count(*)"))
    )
    # Both sides have one row per key, so a plain join cannot skew. It reuses the aggregation shuffles.
    return counts.join(
        parent_keys.toDF("key").distinct(), "key", "left_anti"
    ).selectExpr(
        f"{literal(check_name)} AS check_name",
        "STRING(key) AS missing_key",
        "n_references",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan references that make the marts silently drop plans, units or assessment tasks."""
    work_programs, su_wp, up_detail, up_description, wp_detail, evaluation_tools = (
        read_inputs(
            spark,
            data_dir,
            WORK_PROGRAMS,
            SU_WP,
            UP_DETAIL,
            UP_DESCRIPTION,
            WP_DETAIL,
            EVALUATION_TOOLS,
        )
    )
    entries_expr = (
        f"inline({parse_fields(STUDY_FIELDS, object_list_shape('ap_isu_id'))})"
    )
    entry_ids = work_programs.selectExpr(entries_expr).selectExpr(
        parse_integer("ap_isu_id")
    )
    codes = explode_plan_disciplines(work_programs, "discipline_code").select(
        "discipline_code"
    )
    return union_all(
        find_orphan_keys(
            "plan_without_detail", entry_ids, up_detail.select("ap_isu_id")
        ),
        find_orphan_keys(
            "plan_without_description", entry_ids, up_description.select("id")
        ),
        find_orphan_keys(
            "discipline_without_unit",
            codes,
            unit_codes(su_wp).select("discipline_code"),
        ),
        find_orphan_keys(
            "tool_without_discipline",
            evaluation_tools.select("wp_id"),
            wp_detail.select("id"),
        ),
    )


def credit_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit total mismatches between each plan's latest details and the registry.

    ``finding`` is ``no_description``, ``no_detail``, ``not_comparable`` or ``differs``.
    """
    up_detail, up_description = read_inputs(spark, data_dir, UP_DETAIL, UP_DESCRIPTION)
    plans = get_latest_plan_details(up_detail).selectExpr(
        "id AS plan_id", "ap_isu_id AS up_id", "laboriousness"
    )
    entries = up_description.selectExpr(
        "id AS up_id",
        f"{parse_integer('total_intensity', 'INT')} AS registry_total",
        "true AS described",
    )
    # Use a left join plus an anti join, because a hot key in a full outer join cannot be split.
    joined = union_all(
        skew_join(plans, entries, ["up_id"], "left"),
        anti_join(entries, plans, ["up_id"]),
    )
    return joined.selectExpr(
        "plan_id",
        "up_id",
        """CASE WHEN described IS NULL THEN 'no_description'
                WHEN plan_id IS NULL THEN 'no_detail'
                WHEN laboriousness IS NULL OR registry_total IS NULL THEN 'not_comparable'
                WHEN laboriousness <> registry_total THEN 'differs' END AS finding""",
        "laboriousness",
        "registry_total",
        "BIGINT(laboriousness) - registry_total AS difference",
    ).filter("finding IS NOT NULL")
