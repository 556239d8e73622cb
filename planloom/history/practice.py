"""Change data feed for practices, derived from their nightly full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal, struct
from planloom.operators.picks import last_per_key
from planloom.operators.reuse import spread
from planloom.schemas import API_PAGES, PRACTICE, TableSpec, strings
from planloom.sources.inputs import read_input
from planloom.sources.responses import (
    ARRIVAL_ORDER,
    PRACTICES,
    list_run_dates,
    read_records,
)
from planloom.sources.warehouse import Warehouse

_FIELDS = sorted(name for name in PRACTICE.columns if name != "id")

# Inserts and updates include the full record.
PRACTICE_CHANGES = TableSpec(
    "history",
    "practice_changes",
    {
        "run_date": "DATE",
        **strings("change_type", "changed_fields"),
        **PRACTICE.columns,
    },
    partition_by=("run_date",),
)


def build_nightly_snapshots(
    pages_df: DataFrame, fields: Sequence[str] = _FIELDS
) -> DataFrame:
    """Return the latest ``record`` for each practice and run date.

    ``previous`` is the practice's record from the preceding run, if any. ``gone_on`` is the next
    run date if the practice is missing from that run, and null otherwise.
    """
    pages_df = PRACTICES.of(pages_df)
    run_dates_expr = f"CAST(array({', '.join(map(literal, list_run_dates(pages_df)))}) AS ARRAY<DATE>)"
    records_df = read_records(spread(pages_df), PRACTICES.only(*fields)).selectExpr(
        "id", "run_date", *ARRIVAL_ORDER, f"{struct(fields)} AS record"
    )
    window_spec = "(PARTITION BY id ORDER BY night_no)"
    return (
        last_per_key(records_df, ["id", "run_date"], ARRIVAL_ORDER)
        .selectExpr("*", f"INT(array_position({run_dates_expr}, run_date)) AS night_no")
        .selectExpr(
            "id",
            "run_date",
            "record",
            f"""IF(lag(night_no) OVER {window_spec} = night_no - 1,
                   lag(record) OVER {window_spec}, NULL) AS previous""",
            f"""IF(lead(night_no) OVER {window_spec} = night_no + 1,
                   NULL, get({run_dates_expr}, night_no)) AS gone_on""",
        )
    )


def diff_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Derive inserts, updates and deletes from the output of :func:`build_nightly_snapshots`."""
    changed_field_exprs = ", ".join(
        f"IF(record.{name} <=> previous.{name}, NULL, {literal(name)})"
        for name in _FIELDS
    )
    change_type_expr = (
        "CASE WHEN previous IS NULL THEN 'insert' WHEN names <> '' THEN 'update' END"
    )
    return (
        snapshots_df.selectExpr(
            "*",
            f"IF(previous IS NULL, NULL, concat_ws(',', {changed_field_exprs})) AS names",
        )
        .selectExpr(
            "id",
            f"stack(2, run_date, {change_type_expr}, names, record, gone_on, 'delete', NULL, NULL)"
            " AS (run_date, change_type, changed_fields, record)",
        )
        .filter("run_date IS NOT NULL AND change_type IS NOT NULL")
        .selectExpr("* EXCEPT (record)", "record.*")
    )


def practice_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed partitioned by run date, and return each change's type and fields."""
    table = Warehouse.scratch(spark).table(PRACTICE_CHANGES)
    table.replace(
        diff_snapshots(build_nightly_snapshots(read_input(spark, data_dir, API_PAGES)))
    )
    return table.read().select("run_date", "id", "change_type", "changed_fields")
