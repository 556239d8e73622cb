"""Incrementally parsed copies of the two large staging tables, stored alongside them.

Several nightly steps read all plan versions and unit rows, but each run adds only a few. Each
directory of raw JSON is therefore parsed once, and the steps read only the fields they need.
Reading a parsed copy refreshes it first, so a read also counts as a write to that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planloom.functions.text import digest
from planloom.operators.reuse import spread
from planloom.schemas import (
    DISCIPLINE_ATTRIBUTES,
    EDITOR_ATTRIBUTES,
    SU_WP,
    WORK_PROGRAMS,
    TableSpec,
)
from planloom.sources import staged
from planloom.sources.warehouse import Commit, Warehouse


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name}: STRING" for name in names)


def _struct_array_type(*names: str) -> str:
    return f"ARRAY<STRUCT<{_string_fields_ddl(*names)}>>"


_UNIT_FIELDS = ("title", "discipline_code")
_EDITORS_TYPE = _struct_array_type("id", *EDITOR_ATTRIBUTES)
_PARSE_ERRORS_TYPE = _struct_array_type("location", "reason", "raw")

PARSED_PLANS = TableSpec(
    WORK_PROGRAMS.layer,
    f"{WORK_PROGRAMS.name}_parsed",
    {
        "id": "BIGINT",
        "update_ts": "TIMESTAMP_NTZ",
        "entries": _struct_array_type("ap_isu_id"),
        "disciplines": _struct_array_type("id", *DISCIPLINE_ATTRIBUTES),
        "faults": _PARSE_ERRORS_TYPE,
        "is_quarantined": "BOOLEAN",
    },
)
PARSED_UNITS = TableSpec(
    SU_WP.layer,
    f"{SU_WP.name}_parsed",
    {
        "fak_id": "BIGINT",
        "update_ts": "TIMESTAMP_NTZ",
        "copies": "BIGINT",
        "discipline": f"STRUCT<{_string_fields_ddl('id', *_UNIT_FIELDS)}, editors: {_EDITORS_TYPE}>",
        "faults": _PARSE_ERRORS_TYPE,
        "quarantined_digest": "BINARY",
    },
)


def read_plans(
    warehouse: Warehouse, fields: Sequence[str] = (), commit: Commit | None = None
) -> DataFrame:
    """Read plan versions as of ``commit``, parsed by ``staged.parse_plans``, with ``faults``."""

    def parse(df: DataFrame) -> DataFrame:
        plans_df = staged.parse_plans(spread(df), DISCIPLINE_ATTRIBUTES)
        flag_expr = f"{staged.is_quarantined(WORK_PROGRAMS)} AS is_quarantined"
        return staged.with_parse_errors(plans_df, WORK_PROGRAMS).selectExpr(
            "*", flag_expr
        )

    parsed_commit = warehouse.table(WORK_PROGRAMS).derive(
        warehouse.table(PARSED_PLANS), parse, commit
    )
    pruned_spec = PARSED_PLANS.with_columns(
        disciplines=_struct_array_type("id", *fields)
    )
    return warehouse.table(pruned_spec).read(parsed_commit)


def read_units(warehouse: Warehouse) -> DataFrame:
    """Read the parsed ``staged.unit_contents`` of each directory of unit rows, with ``faults``."""

    def parse(df: DataFrame) -> DataFrame:
        units_df = staged.parse_units(
            staged.unit_contents(df), _UNIT_FIELDS, EDITOR_ATTRIBUTES
        )
        digest_expr = f"IF({staged.is_quarantined(SU_WP)}, {digest('wp_list')}, NULL)"
        return staged.with_parse_errors(units_df, SU_WP).selectExpr(
            "*", f"{digest_expr} AS quarantined_digest"
        )

    parsed_table = warehouse.table(PARSED_UNITS)
    return parsed_table.read(warehouse.table(SU_WP).derive(parsed_table, parse))


def quarantined(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the parsed rows to quarantine, deduplicating unit rows by unit and JSON digest."""
    if spec is SU_WP:
        invalid_df = parsed_df.filter("quarantined_digest IS NOT NULL")
        return invalid_df.dropDuplicates(["fak_id", "quarantined_digest"])
    return parsed_df.filter("is_quarantined")
