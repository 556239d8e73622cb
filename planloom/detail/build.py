"""Nightly job that normalizes the staging tables into detail tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.detail import tables
from planloom.functions.expressions import literal
from planloom.operators.constraints import overlong_values
from planloom.operators.joins import union_all
from planloom.operators.load_modes import with_upsert_action
from planloom.operators.reuse import cached, spread
from planloom.schemas import (
    DETAIL_TABLES,
    EDITOR_ATTRIBUTES,
    EDITORS,
    STATES,
    SU_WP,
    UNITS,
    UP,
    UP_DESCRIPTION,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP,
    WP_EDITOR,
    WP_UP,
    WP_UP_COMPLETE,
    TableSpec,
    strings,
)
from planloom.session import run_concurrently
from planloom.sources import staged
from planloom.sources.inputs import DEFAULT_RUN_TS, read_input
from planloom.sources.parsed import quarantined, read_plans, read_units
from planloom.sources.warehouse import Warehouse

# Source tables for each detail table. The two upserted dimensions also depend on themselves.
INPUTS = {
    EDITORS: (SU_WP, EDITORS),
    STATES: (WORK_PROGRAMS,),
    UNITS: (SU_WP, UP_DESCRIPTION, UNITS),
    UP: (UP_DETAIL,),
    WP: (WORK_PROGRAMS, SU_WP),
    WP_EDITOR: (SU_WP,),
    WP_UP: (WORK_PROGRAMS,),
    WP_UP_COMPLETE: (WORK_PROGRAMS,),
}

# Fields that ``wp`` needs from each discipline listed in a plan.
_LISTED_FIELDS = ("discipline_code", "description", "status")

OVERLONG_VALUES = TableSpec(
    "reports",
    "overlong_values",
    {
        **strings("column_name", "bad_value"),
        "max_length": "INT",
        "n_chars": "INT",
        "n_occurrences": "BIGINT",
    },
)


def build_detail(warehouse: Warehouse, run_ts: datetime) -> None:
    """Build all seven detail tables with one run timestamp and report max-length violations."""
    for spec in DETAIL_TABLES:
        warehouse.table(spec).create()
    plans_df, units_df = run_concurrently(
        warehouse.spark,
        partial(read_plans, warehouse, _LISTED_FIELDS),
        partial(read_units, warehouse),
    )
    rebuild_detail_tables(
        warehouse, run_ts, DETAIL_TABLES, {WORK_PROGRAMS: plans_df, SU_WP: units_df}
    )
    length_limited_specs = [spec for spec in DETAIL_TABLES if spec.max_lengths]
    violations_df = union_all(
        *(overlong_values(warehouse.read(spec), spec) for spec in length_limited_specs)
    )
    warehouse.table(OVERLONG_VALUES).replace(violations_df)


def rebuild_detail_tables(
    warehouse: Warehouse,
    run_ts: datetime,
    targets: Collection[TableSpec],
    preparsed: Mapping[TableSpec, DataFrame] | None = None,
) -> None:
    """Refresh the target detail tables: upsert ``editors`` and ``units``, overwrite the others.

    Each staging table is parsed once, for only the fields the targets need, and its invalid records
    overwrite the layer's quarantine table. ``wp`` references ``states`` by id, so ``states`` is
    rebuilt first. Both are committed with the same step id, which lets readers match their versions.
    Staging tables in ``preparsed`` are read from those materialized copies instead of being parsed.
    """
    step_id, preparsed = f"build-{uuid.uuid4().hex}", dict(preparsed or {})
    with ExitStack() as stack:
        parsed = preparsed | {
            spec: stack.enter_context(cached(staged.drop_raw_json(df, spec)))
            for spec, df in _parse_staging(warehouse, targets, preparsed).items()
        }
        builders = {
            EDITORS: lambda: tables.editors(parsed[SU_WP]),
            STATES: lambda: tables.states(parsed[WORK_PROGRAMS]),
            UNITS: lambda: tables.units(
                warehouse.read(SU_WP), warehouse.read(UP_DESCRIPTION)
            ),
            UP: lambda: tables.up(parsed[UP_DETAIL], run_ts),
            WP: lambda: tables.wp(
                parsed[WORK_PROGRAMS], parsed[SU_WP], write_table(STATES), run_ts
            ),
            WP_EDITOR: lambda: tables.wp_editor(parsed[SU_WP]),
            WP_UP: lambda: tables.wp_up(parsed[WORK_PROGRAMS]),
            WP_UP_COMPLETE: lambda: tables.wp_up_complete(parsed[WORK_PROGRAMS]),
        }

        def write_table(spec: TableSpec) -> DataFrame:
            table = warehouse.table(spec)
            write = table.upsert if spec in INPUTS[spec] else table.replace
            unique_check = table.require_unique if spec.unique else None
            return table.read(write(builders[spec](), step_id, unique_check))

        def write_quarantine() -> None:
            validated = parsed | {
                spec: quarantined(df, spec) for spec, df in preparsed.items()
            }
            quarantine_dfs = [
                staged.build_quarantine_rows(df, spec) for spec, df in validated.items()
            ]
            if UNITS in targets:
                quarantine_dfs.append(
                    tables.find_invalid_faculty_ids(warehouse.read(UP_DESCRIPTION))
                )
            warehouse.quarantine("detail").replace(union_all(*quarantine_dfs))

        root_specs = [
            spec for spec in targets if not (spec is STATES and WP in targets)
        ]
        run_concurrently(
            warehouse.spark,
            write_quarantine,
            *(partial(write_table, spec) for spec in root_specs),
        )


def _parse_staging(
    warehouse: Warehouse,
    targets: Collection[TableSpec],
    preparsed: Collection[TableSpec],
) -> dict[TableSpec, DataFrame]:
    # The units table does not require JSON parsing.
    required_sources = {
        source for spec in targets if spec is not UNITS for source in INPUTS[spec]
    }
    required_sources -= set(preparsed)
    parsed = {}
    if WORK_PROGRAMS in required_sources:
        fields = _LISTED_FIELDS if WP in targets else ("status",)
        parsed[WORK_PROGRAMS] = staged.parse_plans(
            spread(warehouse.read(WORK_PROGRAMS)), fields
        )
    if SU_WP in required_sources:
        parsed[SU_WP] = staged.parse_units(
            staged.unit_contents(warehouse.read(SU_WP)),
            fields=("title", "discipline_code") if WP in targets else (),
            editor_fields=EDITOR_ATTRIBUTES if EDITORS in targets else (),
        )
    if UP_DETAIL in required_sources:
        parsed[UP_DETAIL] = staged.parse_plan_details(warehouse.read(UP_DETAIL))
    return parsed


def table_sizes(warehouse: Warehouse, specs: Collection[TableSpec]) -> DataFrame:
    """Return each table's name, row count and the distinct count of its first column."""
    summary_dfs = (
        df.selectExpr(
            f"{literal(spec.name)} AS table_name",
            "count(*) AS n_rows",
            f"count(DISTINCT {next(iter(spec.columns))}) AS n_keys",
        )
        for spec, df in zip(specs, warehouse.read_all(*specs))
    )
    return union_all(*summary_dfs)


def build_scratch_detail(
    spark: SparkSession, data_dir: str, *targets: TableSpec
) -> Warehouse:
    """Build the target detail tables from an input directory and return the scratch warehouse."""
    warehouse = Warehouse.scratch(spark, data_dir, *_get_required_inputs(targets))
    rebuild_detail_tables(warehouse, DEFAULT_RUN_TS, targets)
    return warehouse


def _get_required_inputs(targets: Collection[TableSpec]) -> set[TableSpec]:
    return {source for spec in targets for source in INPUTS[spec]}


def _run_merge_with_actions(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    table = build_scratch_detail(spark, data_dir, spec).table(spec)
    before_df = read_input(spark, data_dir, spec)
    commit = table.head()
    return with_upsert_action(
        before_df, table.written_by(commit), spec.key, commit.rows_written
    )


def build_detail_layer(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Build the detail layer and return each table's row count and first-column distinct count."""
    warehouse = Warehouse.scratch(spark, data_dir, *_get_required_inputs(DETAIL_TABLES))
    build_detail(warehouse, run_ts)
    return table_sizes(warehouse, DETAIL_TABLES)


def dds_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the editors nested in unit records into the editor dimension (SCD Type 1)."""
    return _run_merge_with_actions(spark, data_dir, EDITORS)


def dds_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert units into the unit dimension, looking up each faculty by name."""
    return _run_merge_with_actions(spark, data_dir, UNITS)


def dds_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the discipline state lookup table, reassigning surrogate keys from 1."""
    return build_scratch_detail(spark, data_dir, STATES).read(STATES)


def dds_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the plan table, with one row per detail document and field of study."""
    return build_scratch_detail(spark, data_dir, UP).read(UP)


def dds_wp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the discipline table and return it joined with state codes and names."""
    warehouse = build_scratch_detail(spark, data_dir, WP)
    return tables.join_states(*warehouse.read_all(WP, STATES), "left").selectExpr(
        "wp_id",
        "discipline_code",
        "wp_title",
        "cop_state",
        "state_name",
        "unit_id",
        "wp_description",
        "update_ts",
    )


def dds_wp_editor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the discipline-editor bridge table, with one row per occurrence."""
    return build_scratch_detail(spark, data_dir, WP_EDITOR).read(WP_EDITOR)


def dds_wp_up_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the discipline-plan bridge table used by the marts.

    A plan's discipline and entry arrays are zipped, so disciplines past the last entry are dropped.
    """
    return build_scratch_detail(spark, data_dir, WP_UP).read(WP_UP)


def dds_wp_up_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the complete bridge table: the cross product of each plan's disciplines and entries."""
    return build_scratch_detail(spark, data_dir, WP_UP_COMPLETE).read(WP_UP_COMPLETE)
