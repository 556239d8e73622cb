"""Star schema for point-in-time queries on each plan's disciplines and their states.

The dimensions are the SCD Type 2 histories of plans and disciplines. Each fact row is a validity
interval during which one version of a plan contained one version of a discipline.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.text import parse_integer, is_non_empty
from planloom.history.disciplines import DISCIPLINE_HISTORY, build_discipline_history
from planloom.history.plans import PLAN_HISTORY, build_plan_history
from planloom.operators.constraints import ConstraintError
from planloom.operators.joins import blocked_join, anti_join, skew_join, union_all
from planloom.operators.reuse import cached, materialise, spread
from planloom.schemas import DISCIPLINES, WORK_PROGRAMS, WP_DETAIL, TableSpec, strings
from planloom.session import run_concurrently
from planloom.sources.inputs import create_report_df
from planloom.sources.staged import parse_plans, build_quarantine_rows, drop_raw_json
from planloom.sources.warehouse import Warehouse

# Key of the unknown dimension member, used for the period before a discipline is first observed.
UNKNOWN = "unknown"

PLAN_DISCIPLINE_FACT = TableSpec(
    "star",
    "holdings",
    {
        **strings("plan_key", "discipline_key"),
        "wp_id": "BIGINT",
        **dict.fromkeys(("valid_from", "valid_to"), "TIMESTAMP_NTZ"),
    },
)


def _dimension_spec(
    history_spec: TableSpec, key: str, **extra_columns: str
) -> TableSpec:
    columns = {key: "STRING", **history_spec.columns, **extra_columns}
    return TableSpec(
        "star",
        history_spec.name,
        columns,
        key=(key,),
        unique=True,
        follows=PLAN_DISCIPLINE_FACT,
    )


PLAN_DIMENSION = _dimension_spec(PLAN_HISTORY, "plan_key")
DISCIPLINE_DIMENSION = _dimension_spec(
    DISCIPLINE_HISTORY, "discipline_key", is_annotated="BOOLEAN"
)

# Deterministic surrogate key, so a version's key is stable across builds.
_VERSION_KEY = "concat(id, '@', valid_from)"


def holdings(plan_dim: DataFrame, discipline_dim: DataFrame) -> DataFrame:
    """Build the fact rows from the plan and discipline dimensions.

    Each discipline's rows cover the full validity interval of its plan version. A blocked join
    handles the skew from disciplines that appear in most plans and have many versions.
    """
    wp_ids_expr = (
        f"array_distinct(transform(disciplines, e -> {parse_integer('e.id')}))"
    )
    plan_disciplines = materialise(
        parse_plans(plan_dim)
        .selectExpr(
            "plan_key", "valid_from", "valid_to", f"explode({wp_ids_expr}) AS wp_id"
        )
        .filter("wp_id IS NOT NULL")
    )
    versions = discipline_dim.filter("id IS NOT NULL").selectExpr(
        "id AS wp_id", "discipline_key", "valid_from AS since", "valid_to AS until"
    )
    first_seen = versions.groupBy("wp_id").agg(*aliased_columns(until="min(since)"))
    unobserved = skew_join(plan_disciplines, first_seen, ["wp_id"], "left")
    # A null bound means an open-ended interval; ``greatest`` and ``least`` ignore nulls.
    return (
        union_all(blocked_join(plan_disciplines, versions, ["wp_id"]), unobserved)
        .selectExpr(
            "plan_key",
            f"coalesce(discipline_key, {literal(UNKNOWN)}) AS discipline_key",
            "wp_id",
            "greatest(valid_from, since) AS valid_from",
            "least(valid_to, until) AS valid_to",
        )
        .filter("valid_to IS NULL OR valid_from < valid_to")
    )


def publish_star(warehouse: Warehouse) -> None:
    """Rebuild the star schema from staging. The fact table's commit publishes all three tables."""
    spark = warehouse.spark
    step = f"build-{uuid.uuid4().hex}"
    work_programs, wp_detail = warehouse.read_all(WORK_PROGRAMS, WP_DETAIL)

    def write_dimension(spec: TableSpec, df: DataFrame) -> DataFrame:
        table = warehouse.table(spec)
        return table.read(table.replace(df, step, table.require_unique))

    def write_quarantine() -> None:
        with cached(
            drop_raw_json(parse_plans(spread(work_programs)), WORK_PROGRAMS)
        ) as parsed_df:
            invalid_df = build_quarantine_rows(parsed_df, WORK_PROGRAMS).filter(
                f"location LIKE '{DISCIPLINES}%'"
            )
            warehouse.quarantine("star").replace(invalid_df)

    plan_rows = build_plan_history(work_programs).selectExpr(
        "*", f"{_VERSION_KEY} AS plan_key"
    )
    discipline_rows = union_all(
        build_discipline_history(wp_detail).selectExpr(
            "*",
            f"{_VERSION_KEY} AS discipline_key",
            f"{is_non_empty('description')} AS is_annotated",
        ),
        create_report_df(spark, strings("discipline_key"), [(UNKNOWN,)]),
    )
    plan_dim, discipline_dim, _ = run_concurrently(
        spark,
        lambda: write_dimension(PLAN_DIMENSION, plan_rows),
        lambda: write_dimension(DISCIPLINE_DIMENSION, discipline_rows),
        write_quarantine,
    )

    def check_foreign_keys(facts: DataFrame) -> None:
        for key, dimension in (
            ("plan_key", plan_dim),
            ("discipline_key", discipline_dim),
        ):
            if orphan := anti_join(
                facts.select(key).distinct(), dimension, [key]
            ).first():
                raise ConstraintError(f"a fact refers to no version: {orphan.asDict()}")

    warehouse.table(PLAN_DISCIPLINE_FACT).replace(
        holdings(plan_dim, discipline_dim), step, check_foreign_keys
    )


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read the facts of a single build, joined to their plan version and discipline state."""
    facts, plan_dim, discipline_dim = warehouse.read_all(
        PLAN_DISCIPLINE_FACT, PLAN_DIMENSION, DISCIPLINE_DIMENSION
    )
    plan_dim = plan_dim.selectExpr("plan_key", "id AS plan_id", "version_no")
    states = discipline_dim.selectExpr(
        "discipline_key", "valid_from AS discipline_from", "status", "is_annotated"
    )
    joined_df = skew_join(
        skew_join(facts, plan_dim, ["plan_key"]), states, ["discipline_key"]
    )
    return joined_df.select(
        "plan_id", "version_no", "wp_id", "valid_from", "valid_to", *states.columns[1:]
    )


def build_plan_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema of plan and discipline history and return its denormalised facts."""
    warehouse = Warehouse.scratch(spark, data_dir, WORK_PROGRAMS, WP_DETAIL)
    publish_star(warehouse)
    return read_star(warehouse)
