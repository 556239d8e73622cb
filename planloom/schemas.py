"""Table schemas for the landing, staging (``stg``), detail (``dds``) and mart (``cdm``) layers.

A *plan* (``up``) lists *disciplines* (``wp``), which belong to *units* and have *editors*. A plan
is registered under one or more *registry entries* (``ap_isu_id``, ``up_id`` in results).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The name, schema and constraints of a table.

    ``key`` lists the upsert key columns, and ``unique`` allows at most one row per key.
    ``max_lengths`` holds downstream length limits for string columns: longer values are reported
    but not truncated. ``rebalance`` avoids small files in tables that receive a few rows from each
    task of a large job. A lookup table whose ids change on every build sets ``follows`` to the
    table that references them, so that both switch to a new version together.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: bool = False
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    rebalance: bool = False
    follows: TableSpec | None = None

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with the given columns added or replaced."""
        return replace(self, columns={**self.columns, **columns})


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def strings(*names: str) -> dict[str, str]:
    """Map each column name to the ``STRING`` type."""
    return dict.fromkeys(names, "STRING")


# Landing: raw responses from the source API.

API_PAGES = TableSpec(
    "landing",
    "api_pages",
    {
        "response_id": "BIGINT",
        "endpoint": "STRING",
        "run_id": "BIGINT",
        "run_date": "DATE",
        "page_no": "INT",
        "fetched_at": "TIMESTAMP_NTZ",
        "body": "STRING",
    },
)
API_DOCUMENTS = TableSpec(
    "landing",
    "api_documents",
    {
        "response_id": "BIGINT",
        "endpoint": "STRING",
        "run_date": "DATE",
        "request_key": "STRING",
        "fetched_at": "TIMESTAMP_NTZ",
        "body": "STRING",
    },
)

# Staging: one row per record, with nested fields stored as JSON strings.

STUDY_FIELDS = "academic_plan_in_field_of_study"
DISCIPLINES = "wp_in_academic_plan"
PLAN_LIST_COLUMNS = (STUDY_FIELDS, DISCIPLINES)

WORK_PROGRAMS = TableSpec(
    "stg",
    "work_programs",
    {"id": "BIGINT", **strings(*PLAN_LIST_COLUMNS), "update_ts": "TIMESTAMP_NTZ"},
)
SU_WP = TableSpec(
    "stg",
    "su_wp",
    {
        "fak_id": "BIGINT",
        **strings("fak_title", "wp_list"),
        "update_ts": "TIMESTAMP_NTZ",
    },
)
UP_DETAIL = TableSpec(
    "stg",
    "up_detail",
    {
        "id": "BIGINT",
        "ap_isu_id": "BIGINT",
        "on_check": "STRING",
        "laboriousness": "INT",
        STUDY_FIELDS: "STRING",
        "update_ts": "TIMESTAMP_NTZ",
    },
    key=("id",),
    max_lengths={"on_check": 20},
)
UP_DESCRIPTION = TableSpec(
    "stg",
    "up_description",
    {
        "id": "BIGINT",
        **strings(
            "plan_type", "direction_id", "ns_id", "direction_code", "direction_name"
        ),
        **strings("edu_program_id", "edu_program_name", "faculty_id", "faculty_name"),
        **strings("training_period", "university_partner", "up_country", "lang"),
        "military_department": "BOOLEAN",
        **strings("total_intensity", "ognp_id", "ognp_name", "selection_year"),
    },
    key=("id",),
    unique=True,
)
DISCIPLINE_ATTRIBUTES = ("discipline_code", "title", "description", "status")
WP_DETAIL = TableSpec(
    "stg",
    "wp_detail",
    {"id": "BIGINT", **strings(*DISCIPLINE_ATTRIBUTES), "update_ts": "TIMESTAMP_NTZ"},
    max_lengths={"discipline_code": 20, "status": 5},
)
WP_MARKUP = TableSpec(
    "stg",
    "wp_markup",
    {
        "id": "BIGINT",
        "title": "STRING",
        "discipline_code": "BIGINT",
        **strings("prerequisites", "outcomes"),
    },
    key=("id",),
    unique=True,
)
EVALUATION_TOOLS = TableSpec(
    "stg",
    "evaluation_tools",
    {
        "id": "BIGINT",
        **strings("tool_type", "tool_name", "description"),
        "check_point": "BOOLEAN",
        "deadline": "INT",
        "semester": "INT",
        "min_points": "DECIMAL(9,2)",
        "max_points": "DECIMAL(9,2)",
        **strings("descipline_sections", "evaluation_criteria"),
        "wp_id": "BIGINT",
    },
    key=("id",),
    unique=True,
)

# Columns of a practice (an internship syllabus) other than its id: scalars, then lists.
PRACTICE_SCALAR_COLUMNS = (
    "discipline_code",
    "title",
    "year",
    "authors",
    "op_leader",
    "language",
    "qualification",
    "kind_of_practice",
    "type_of_practice",
    "way_of_doing_practice",
    "format_practice",
    "features_content_and_internship",
    "features_internship",
    "additional_reporting_materials",
    "form_of_certification_tools",
    "passed_great_mark",
    "passed_good_mark",
    "passed_satisfactorily_mark",
    "not_passed_mark",
    "evaluation_tools_current_control",
    "prac_isu_id",
    "ze_v_sem",
    "evaluation_tools_v_sem",
    "number_of_semesters",
    "practice_base",
    "structural_unit",
)
PRACTICE_LIST_COLUMNS = (
    "editors",
    "bibliographic_reference",
    "prerequisites",
    "outcomes",
)
PRACTICE = TableSpec(
    "stg",
    "practice",
    {"id": "BIGINT", **strings(*PRACTICE_SCALAR_COLUMNS, *PRACTICE_LIST_COLUMNS)},
    max_lengths={
        "discipline_code": 20,
        "language": 20,
        "ze_v_sem": 30,
        "practice_base": 20,
        "structural_unit": 30,
    },
)

# These two staging tables are populated by external tools. No job here reads or loads them.
ONLINE_COURSES = TableSpec(
    "stg",
    "online_courses",
    {"id": "BIGINT", **strings("institution", "title", "topic_with_online_course")},
)
DISC_BY_YEAR = TableSpec(
    "stg",
    "disc_by_year",
    {"id": "BIGINT", "ap_isu_id": "BIGINT", **strings("title", "work_programs")},
)

# Detail: typed dimension, fact and bridge tables.

EDITOR_ATTRIBUTES = ("username", "first_name", "last_name", "email", "isu_number")
EDITORS = TableSpec(
    "dds",
    "editors",
    {"id": "BIGINT", **strings(*EDITOR_ATTRIBUTES)},
    key=("id",),
    unique=True,
    max_lengths={
        "username": 50,
        "first_name": 50,
        "last_name": 50,
        "email": 50,
        "isu_number": 6,
    },
)
UNITS = TableSpec(
    "dds",
    "units",
    {"id": "BIGINT", "unit_title": "STRING", "faculty_id": "BIGINT"},
    key=("id",),
    unique=True,
    max_lengths={"unit_title": 100},
)
UP = TableSpec(
    "dds",
    "up",
    {
        "app_isu_id": "BIGINT",
        "on_check": "STRING",
        "laboriousness": "INT",
        "year": "INT",
        "qualification": "STRING",
        "update_ts": "TIMESTAMP_NTZ",
    },
    max_lengths={"on_check": 20, "qualification": 20},
)
WP = TableSpec(
    "dds",
    "wp",
    {
        "wp_id": "BIGINT",
        **strings("discipline_code", "wp_title"),
        "wp_status": "INT",
        "unit_id": "BIGINT",
        "wp_description": "STRING",
        "update_ts": "TIMESTAMP_NTZ",
    },
)
STATES = TableSpec(
    "dds",
    "states",
    {"id": "INT", **strings("cop_state", "state_name")},
    key=("state_name",),
    unique=True,
    max_lengths={"cop_state": 2, "state_name": 20},
    follows=WP,
)
WP_EDITOR = TableSpec("dds", "wp_editor", {"wp_id": "BIGINT", "editor_id": "BIGINT"})
WP_UP = TableSpec("dds", "wp_up", {"wp_id": "BIGINT", "up_id": "BIGINT"})
WP_UP_COMPLETE = TableSpec(
    "dds",
    "wp_up_complete",
    {**WP_UP.columns, "first_ts": "TIMESTAMP_NTZ", "last_ts": "TIMESTAMP_NTZ"},
)

# Marts: reporting tables for the dashboards.

MART_UP_LAB = TableSpec("cdm", "mart_up_lab", UP.columns)
MART_WP_STATUSES = TableSpec(
    "cdm",
    "mart_wp_statuses",
    {
        "wp_id": "BIGINT",
        "update_ts": "TIMESTAMP_NTZ",
        **strings("cop_state", "wp_description"),
    },
    max_lengths={"cop_state": 2},
)
MART_SU_WP = TableSpec(
    "cdm",
    "mart_su_wp",
    {
        "wp_id": "BIGINT",
        **strings("discipline_code", "wp_title", "state_name", "unit_title"),
        "description_flag": "SMALLINT",
        "number_of_editors": "BIGINT",
    },
)
MART_UP_WP = TableSpec(
    "cdm",
    "mart_up_wp",
    {
        "up_id": "BIGINT",
        "state_name": "STRING",
        "state_count": "BIGINT",
        "annotated": "BIGINT",
    },
)

STAGING_TABLES = (
    WORK_PROGRAMS,
    SU_WP,
    UP_DETAIL,
    UP_DESCRIPTION,
    WP_DETAIL,
    WP_MARKUP,
    EVALUATION_TOOLS,
    PRACTICE,
    ONLINE_COURSES,
    DISC_BY_YEAR,
)
DETAIL_TABLES = (EDITORS, STATES, UNITS, UP, WP, WP_EDITOR, WP_UP)
MART_TABLES = (MART_UP_LAB, MART_WP_STATUSES, MART_SU_WP, MART_UP_WP)


def quarantine_spec(job: str) -> TableSpec:
    """Return the spec of the quarantine table for a job's rejected records.

    ``source`` is the endpoint or table, ``source_id`` the response or row, ``location`` the
    position within it, and ``raw`` the offending text.
    """
    columns = {
        "source": "STRING",
        "source_id": "BIGINT",
        **strings("location", "reason", "raw"),
    }
    return TableSpec("quarantine", job, columns, rebalance=True)
