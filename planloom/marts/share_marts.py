"""Materialised marts for the dashboard's shares and slices, built on dedicated detail tables.

The standard detail tables hold only the current state and drop most links to plans, so these marts
use their own: discipline observations over time, plan attributes and the complete bridge table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from planloom.detail.tables import wp_up_complete
from planloom.functions.expressions import literal
from planloom.marts.charts import REPORT_YEAR
from planloom.marts.shares import RUNNING_COUNTS
from planloom.operators.joins import union_all
from planloom.progress import over_time, plans, slices
from planloom.schemas import UP_DESCRIPTION, UP_DETAIL, WP_DETAIL, TableSpec, strings
from planloom.session import run_concurrently
from planloom.sources import relations
from planloom.sources.parsed import PARSED_PLANS, PARSED_UNITS, read_plans, read_units
from planloom.sources.warehouse import Warehouse


def _detail_spec(name: str, **columns: str) -> TableSpec:
    return TableSpec("dds", name, columns)


def _mart_spec(name: str, **columns: str) -> TableSpec:
    return TableSpec("cdm", name, columns)


_OBSERVATION_COLUMNS = dict(
    wp_id="BIGINT", update_ts="TIMESTAMP_NTZ", filled="BOOLEAN", approved="BOOLEAN"
)
OBSERVATIONS = _detail_spec(
    "observations", **_OBSERVATION_COLUMNS, discipline_code="STRING"
)
DISCIPLINE_STATUSES = _detail_spec("standings", **_OBSERVATION_COLUMNS, status="STRING")
UNIT_CODES = _detail_spec("unit_codes", unit_id="BIGINT", discipline_code="STRING")
UNIT_SLICES = _detail_spec(
    "unit_slices", wp_id="BIGINT", **strings("slice_name", "slice_value")
)
EDITOR_LINKS = _detail_spec("editor_links", wp_id="BIGINT", editor_id="BIGINT")
ENTRY_LINKS = _detail_spec("entry_links", up_id="BIGINT", wp_id="BIGINT")
ENTRY_INTAKES = _detail_spec(
    "entry_intakes", up_id="BIGINT", year="INT", qualification="STRING"
)
ENTRIES = _detail_spec(
    "entries",
    up_id="BIGINT",
    **strings("edu_program_id", "selection_year", "faculty_name"),
)
PLAN_INTAKES = _detail_spec(
    "plan_intakes",
    id="BIGINT",
    up_id="BIGINT",
    on_check="STRING",
    laboriousness="INT",
    intakes="ARRAY<STRUCT<year: INT, qualification: STRING>>",
)

_SHARE_COLUMNS = dict(filled_share="DOUBLE", approved_share="DOUBLE")
_RUNNING_COLUMNS = {**dict.fromkeys(RUNNING_COUNTS, "BIGINT"), **_SHARE_COLUMNS}
_WEEKLY_COLUMNS = {"iso_week": "STRING", **_RUNNING_COLUMNS}
_LEVEL_COLUMNS = dict(qualification="STRING", n_plans="BIGINT")
PLANS_APPROVED = _mart_spec(
    "share_plans_approved",
    is_total="BOOLEAN",
    **_LEVEL_COLUMNS,
    n_approved="BIGINT",
    share="DOUBLE",
)
PLANS_WRONG_CREDITS = _mart_spec(
    "share_plans_wrong_load",
    faculty_name="STRING",
    **_LEVEL_COLUMNS,
    n_wrong="BIGINT",
    share="DOUBLE",
)
PROGRESS_BY_UNIT = _mart_spec("progress_by_unit", unit_id="BIGINT", **_WEEKLY_COLUMNS)
PROGRESS_BY_EDITOR = _mart_spec(
    "progress_by_editor", editor_id="BIGINT", **_WEEKLY_COLUMNS
)
PROGRESS_BY_PROGRAMME = _mart_spec(
    "progress_by_programme",
    **strings("edu_program_id", "selection_year"),
    **_WEEKLY_COLUMNS,
)
PROGRESS_CURRENT_YEARS = _mart_spec(
    "progress_current_years",
    year="INT",
    qualification="STRING",
    obs_date="DATE",
    **_RUNNING_COLUMNS,
)
PROGRESS_BY_FACULTY = _mart_spec(
    "progress_by_faculty",
    faculty_name="STRING",
    month_start="DATE",
    n_disciplines="BIGINT",
    **_SHARE_COLUMNS,
)
ALL_SLICES = slices.SLICE_SHARES

Builders = Mapping[TableSpec, tuple[Callable[..., DataFrame], Sequence[TableSpec]]]

# Maps each detail table to its builder function and input staging table.
DETAIL_BUILDERS: Builders = {
    OBSERVATIONS: (over_time.distinct_observations, [WP_DETAIL]),
    DISCIPLINE_STATUSES: (relations.standings, [WP_DETAIL]),
    UNIT_CODES: (relations.parsed_unit_codes, [PARSED_UNITS]),
    UNIT_SLICES: (slices.parsed_unit_slices, [PARSED_UNITS]),
    EDITOR_LINKS: (relations.parsed_discipline_editors, [PARSED_UNITS]),
    ENTRY_LINKS: (wp_up_complete, [PARSED_PLANS]),
    ENTRY_INTAKES: (relations.entry_intakes, [UP_DETAIL]),
    ENTRIES: (relations.registry_entries, [UP_DESCRIPTION]),
    PLAN_INTAKES: (plans.plan_intakes, [UP_DETAIL]),
}


def get_mart_builders(today: date, year: int) -> Builders:
    """Return a mapping of each mart to its builder function and input detail tables."""
    build_current_years = partial(over_time.current_years_progress, today=today)
    return {
        PLANS_APPROVED: (
            partial(plans.approved_plan_shares, year=year),
            [PLAN_INTAKES],
        ),
        PLANS_WRONG_CREDITS: (
            partial(plans.wrong_load_shares, year=year),
            [PLAN_INTAKES, ENTRIES],
        ),
        PROGRESS_BY_UNIT: (over_time.unit_progress, [OBSERVATIONS, UNIT_CODES]),
        PROGRESS_BY_EDITOR: (over_time.editor_progress, [OBSERVATIONS, EDITOR_LINKS]),
        PROGRESS_BY_PROGRAMME: (
            over_time.programme_progress,
            [OBSERVATIONS, ENTRY_LINKS, ENTRIES],
        ),
        PROGRESS_CURRENT_YEARS: (
            build_current_years,
            [OBSERVATIONS, ENTRY_LINKS, ENTRY_INTAKES],
        ),
        PROGRESS_BY_FACULTY: (
            over_time.faculty_progress,
            [DISCIPLINE_STATUSES, ENTRY_LINKS, ENTRIES],
        ),
        ALL_SLICES: (
            slices.slice_shares,
            [DISCIPLINE_STATUSES, UNIT_SLICES, ENTRY_LINKS, ENTRY_INTAKES, ENTRIES],
        ),
    }


SHARE_MARTS = tuple(get_mart_builders(date.min, REPORT_YEAR))

# Data type and candidate columns of each control total. A mart has at most one column per set.
_CONTROL_TOTAL_COLUMNS = {
    "count_total": ("BIGINT", {"n_plans", "running_total", "n_disciplines"}),
    "share_total": ("DOUBLE", {"share", "approved_share"}),
    "filled_total": ("DOUBLE", {"filled_share"}),
}


def rebuild_share_marts(
    warehouse: Warehouse, today: date, year: int = REPORT_YEAR
) -> None:
    """Rebuild the dedicated detail tables from staging, then all eight marts from those tables."""
    readers = partial(read_plans, warehouse), partial(read_units, warehouse)
    parsed_dfs = dict(
        zip((PARSED_PLANS, PARSED_UNITS), run_concurrently(warehouse.spark, *readers))
    )

    def write_table(
        spec: TableSpec, builder: Callable, inputs: Sequence[TableSpec]
    ) -> None:
        input_dfs = (
            parsed_dfs[table] if table in parsed_dfs else warehouse.read(table)
            for table in inputs
        )
        warehouse.table(spec).replace(builder(*input_dfs))

    for layer in (DETAIL_BUILDERS, get_mart_builders(today, year)):
        run_concurrently(
            warehouse.spark,
            *(partial(write_table, spec, *args) for spec, args in layer.items()),
        )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored mart's row count and control totals, used to reconcile two builds."""

    def summarise_mart(spec: TableSpec) -> DataFrame:
        total_exprs = (
            f"{data_type}(coalesce(sum({min(candidates & spec.columns.keys(), default=0)}), 0)) AS {alias}"
            for alias, (data_type, candidates) in _CONTROL_TOTAL_COLUMNS.items()
        )
        name_expr = f"{literal(spec.name)} AS mart_name"
        return warehouse.read(spec).selectExpr(
            name_expr, "count(*) AS n_rows", *total_exprs
        )

    return union_all(*map(summarise_mart, SHARE_MARTS))
