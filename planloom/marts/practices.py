"""Typed detail tables for practices (internships), and their mart by unit, year and level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.detail.build import build_scratch_detail
from planloom.functions.expressions import aliased_columns
from planloom.functions.json_text import LeafType, list_length, parse_fields
from planloom.functions.text import parse_integer
from planloom.operators.joins import skew_join, union_all
from planloom.operators.picks import last_per_key
from planloom.operators.reuse import cached, evaluate_once
from planloom.schemas import API_PAGES, EDITORS, UNITS, TableSpec, strings
from planloom.session import run_concurrently
from planloom.sources.inputs import read_input
from planloom.sources.responses import ARRIVAL_ORDER, PRACTICES, filter_latest_run_date
from planloom.sources.warehouse import Warehouse
from planloom.staging.practice import PRACTICE_ROWS, reload

_GROUP_COLUMNS = {"unit_id": "BIGINT", "year": "INT", "qualification": "STRING"}
_COUNT_COLUMNS = (
    "n_practices",
    "n_unmarked",
    "n_without_editor",
    "n_editors",
    "n_unknown_editors",
)

TYPED_PRACTICES = TableSpec(
    "dds",
    "practices",
    dict(
        id="BIGINT",
        title="STRING",
        **_GROUP_COLUMNS,
        is_unmarked="BOOLEAN",
        has_editor="BOOLEAN",
    ),
    key=("id",),
    unique=True,
)
PRACTICE_EDITOR = TableSpec(
    "dds", "practice_editor", {"id": "BIGINT", "editor_id": "BIGINT"}
)
MART_PRACTICES = TableSpec(
    "cdm",
    "mart_practices",
    {
        **_GROUP_COLUMNS,
        **strings("unit_title"),
        **dict.fromkeys(_COUNT_COLUMNS, "BIGINT"),
    },
)


def get_latest_practices(staged_df: DataFrame) -> DataFrame:
    """Return the latest record for each practice, with ``editors`` parsed to a string array."""
    is_unmarked = (
        f"(0 IN ({list_length('prerequisites')}, {list_length('outcomes')})) <=> true"
    )
    editors_expr = parse_fields("editors", [LeafType.DIGITS])
    parsed_df = evaluate_once(staged_df, listed=editors_expr, is_unmarked=is_unmarked)
    columns = (
        "title",
        "structural_unit",
        "year",
        "qualification",
        "is_unmarked",
        "listed AS editors",
    )
    return last_per_key(
        parsed_df.selectExpr("id", *ARRIVAL_ORDER, *columns), ["id"], ARRIVAL_ORDER
    )


def cast_practices(latest_df: DataFrame) -> DataFrame:
    """Cast unit and year to integers, and keep the distinct integer editors as ``editor_ids``."""
    editor_ids_expr = (
        f"array_distinct(array_compact(transform(editors, e -> {parse_integer('e')})))"
    )
    return latest_df.selectExpr(
        "* EXCEPT (year)",
        f"{parse_integer('structural_unit')} AS unit_id",
        f"{parse_integer('year', 'INT')} AS year",
        f"{editor_ids_expr} AS editor_ids",
    ).selectExpr("*", "coalesce(array_size(editor_ids), 0) > 0 AS has_editor")


def find_cast_failures(latest_df: DataFrame) -> DataFrame:
    """Return quarantine rows for unit, year and editor values that cannot be cast to integers."""
    editors = latest_df.selectExpr("id", "posexplode(editors) AS (index, raw)")
    failures = [
        editors.filter(f"{parse_integer('raw')} IS NULL").selectExpr(
            "id", "concat('editors, element ', index + 1) AS location", "raw"
        )
    ]
    for name, data_type in (("structural_unit", "BIGINT"), ("year", "INT")):
        invalid_df = latest_df.filter(
            f"{name} IS NOT NULL AND {parse_integer(name, data_type)} IS NULL"
        )
        failures.append(
            invalid_df.selectExpr("id", f"'{name}' AS location", f"{name} AS raw")
        )
    return union_all(*failures).selectExpr(
        "'practice' AS source",
        "id AS source_id",
        "location",
        "'not_integer' AS reason",
        "raw",
    )


def aggregate_practice_counts(
    practices: DataFrame, editor_links: DataFrame, units: DataFrame, editors: DataFrame
) -> DataFrame:
    """Build the practice mart, counting practices and editors separately to avoid join fan-out."""
    group_editors = (
        skew_join(editor_links, practices, ["id"])
        .select(*_GROUP_COLUMNS, "editor_id")
        .distinct()
    )
    known_editors = editors.selectExpr("id AS editor_id", "true AS is_known")
    aggregations = aliased_columns(
        n_practices="count(id)",
        n_unmarked="count_if(is_unmarked)",
        n_without_editor="count_if(NOT has_editor)",
        n_editors="count(editor_id)",
        n_unknown_editors="count(editor_id) - count(is_known)",
    )
    combined_df = union_all(
        practices, skew_join(group_editors, known_editors, ["editor_id"], "left")
    )
    unit_titles = units.selectExpr("id AS unit_id", "unit_title")
    return skew_join(
        combined_df.groupBy(*_GROUP_COLUMNS).agg(*aggregations),
        unit_titles,
        ["unit_id"],
        "left",
    )


def publish_practices(warehouse: Warehouse) -> None:
    """Rebuild the practice detail tables from staging, then their mart from the detail layer."""
    table = warehouse.table(TYPED_PRACTICES)
    with cached(get_latest_practices(warehouse.read(PRACTICE_ROWS))) as latest_df:
        typed_df = cast_practices(latest_df)
        editor_links = typed_df.selectExpr("id", "explode(editor_ids) AS editor_id")
        run_concurrently(
            warehouse.spark,
            lambda: table.replace(typed_df, check=table.require_unique),
            lambda: warehouse.table(PRACTICE_EDITOR).replace(editor_links),
            lambda: warehouse.quarantine("practice_values").replace(
                find_cast_failures(latest_df)
            ),
        )
    detail_dfs = warehouse.read_all(TYPED_PRACTICES, PRACTICE_EDITOR, UNITS, EDITORS)
    warehouse.table(MART_PRACTICES).replace(aggregate_practice_counts(*detail_dfs))


def build_practice_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load practices from the latest run date and return their mart by unit, year and level."""
    warehouse = build_scratch_detail(spark, data_dir, EDITORS, UNITS)
    reload(
        warehouse,
        filter_latest_run_date(PRACTICES.of(read_input(spark, data_dir, API_PAGES))),
    )
    publish_practices(warehouse)
    return warehouse.read(MART_PRACTICES)
