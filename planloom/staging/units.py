"""Load unit listings into ``stg.su_wp``, which has one row per unit, discipline and load.

There are three load strategies, and a warehouse should use only one: append the entire unit when
its first discipline is new, append each new discipline, or run a full refresh.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import let, aliased_columns
from planloom.functions.json_text import canonicalize
from planloom.functions.text import digest, parse_integer
from planloom.operators.constraints import ConstraintError
from planloom.operators.joins import anti_join, union_all
from planloom.operators.load_modes import filter_groups_with_new_head
from planloom.operators.picks import first_per_key
from planloom.operators.reuse import evaluate_once
from planloom.schemas import API_DOCUMENTS, SU_WP
from planloom.sources.inputs import read_input
from planloom.sources.responses import (
    UNIT_DISCIPLINE,
    UNIT_LISTINGS,
    filter_latest_run_date,
)
from planloom.sources.staged import parse_units, unit_contents
from planloom.sources.warehouse import Commit, Warehouse
from planloom.staging.intake import (
    Batch,
    read_stored_digests,
    load_by_run_date,
    ingest_responses,
)

CONTENT_KEY = ("fak_id", "content_digest")
POSITION_COLUMNS = ("response_id", "unit_pos", "pos")

# Target schemas for compaction and for the loads, respectively.
COMPACTED_ROWS = SU_WP.with_columns(
    first_ts="TIMESTAMP_NTZ", n_rows="BIGINT", n_loads="BIGINT"
)
UNIT_ROWS = SU_WP.with_columns(
    response_id="BIGINT", unit_pos="INT", pos="INT", content_digest="BINARY"
)


def _content_digest(canonical_json_expr: str) -> str:
    """Build the content hash expression. Null or malformed JSON yields null and never matches."""
    return let(
        "text", canonical_json_expr, f"IF(text <> 'null', {digest('text')}, NULL)"
    )


def to_unit_rows(unit_records: DataFrame) -> DataFrame:
    """Explode unit records into one table row per element of ``work_programs``."""
    exploded = unit_records.selectExpr(
        "response_id",
        "pos AS unit_pos",
        "id AS fak_id",
        "title AS fak_title",
        "fetched_at AS update_ts",
        "posexplode(work_programs) AS (index, element)",
    ).selectExpr(
        "* EXCEPT (index, element)",
        "index + 1 AS pos",
        f"{canonicalize('element', UNIT_DISCIPLINE.usual, is_leaf=True)} AS wp_list",
    )
    return evaluate_once(exploded, content_digest=_content_digest("wp_list"))


def _get_existing_contents(warehouse: Warehouse, batch: Batch) -> DataFrame:
    digest_expr = _content_digest(canonicalize("wp_list", UNIT_DISCIPLINE.usual))
    return read_stored_digests(warehouse, UNIT_ROWS, digest_expr, batch, unit_contents)


def append_changed_units(
    warehouse: Warehouse, documents: DataFrame, batch: Batch = Batch()
) -> Commit:
    """Append all disciplines of each listed unit whose first discipline is not already stored."""
    table = warehouse.table(UNIT_ROWS)

    def write_records(unit_records: DataFrame) -> Commit:
        incoming = to_unit_rows(unit_records)
        existing = _get_existing_contents(warehouse, batch)
        changed = filter_groups_with_new_head(
            incoming, existing, CONTENT_KEY, POSITION_COLUMNS[:2], is_head="pos = 1"
        )
        return table.append(changed, batch.step, batch.night)

    return ingest_responses(
        documents, UNIT_LISTINGS, warehouse.quarantine("units"), batch, write_records
    )


def append_unseen_rows(
    warehouse: Warehouse, documents: DataFrame, batch: Batch = Batch()
) -> Commit:
    """Append the earliest record of each discipline version not already stored for its unit."""
    table = warehouse.table(UNIT_ROWS)

    def write_records(unit_records: DataFrame) -> Commit:
        incoming = evaluate_once(
            to_unit_rows(unit_records), is_object="startswith(wp_list, '{')"
        )
        new_rows = anti_join(
            incoming.filter("is_object"),
            _get_existing_contents(warehouse, batch),
            CONTENT_KEY,
        )
        deduplicated = first_per_key(
            new_rows, CONTENT_KEY, ["update_ts", *POSITION_COLUMNS]
        )
        return table.append(deduplicated, batch.step, batch.night)

    return ingest_responses(
        documents, UNIT_LISTINGS, warehouse.quarantine("units"), batch, write_records
    )


def reload(
    warehouse: Warehouse, documents: DataFrame, batch: Batch = Batch()
) -> Commit:
    """Overwrite the table with the listed disciplines, leaving ``update_ts`` unset."""
    table = warehouse.table(UNIT_ROWS)

    def write_records(unit_records: DataFrame) -> Commit:
        return table.replace(to_unit_rows(unit_records).drop("update_ts"), batch.step)

    return ingest_responses(
        documents, UNIT_LISTINGS, warehouse.quarantine("units"), batch, write_records
    )


def compacted(stored: DataFrame) -> DataFrame:
    """Deduplicate on exact content, keeping the first and last load times and row and load counts.

    Counts from earlier compactions are carried forward.
    """
    content_columns = ["fak_id", "fak_title", "wp_list"]
    return stored.groupBy(*content_columns).agg(
        *aliased_columns(
            first_ts="min(coalesce(first_ts, update_ts))",
            update_ts="max(update_ts)",
            n_rows="sum(coalesce(n_rows, 1))",
            n_loads="coalesce(sum(n_loads), 0)"
            " + count(DISTINCT IF(n_loads IS NULL, struct(update_ts), NULL))",
        )
    )


def compact(warehouse: Warehouse) -> Commit:
    """Overwrite the table with its :func:`compacted` form, provided the row counts reconcile."""
    table = warehouse.table(COMPACTED_ROWS)
    stored = table.read()

    def reconcile_row_counts(compacted_rows: DataFrame) -> None:
        counts = union_all(
            stored.selectExpr("coalesce(n_rows, 1) AS before"),
            compacted_rows.selectExpr("n_rows AS after"),
        )
        count_before, count_after = counts.selectExpr(
            "sum(before)", "sum(after)"
        ).first()
        if count_before != count_after:
            raise ConstraintError(
                f"compaction accounts for {count_after} of {count_before} rows"
            )

    return table.replace(compacted(stored), check=reconcile_row_counts)


def _with_discipline_columns(df: DataFrame) -> DataFrame:
    return parse_units(df).selectExpr(
        "*",
        f"{parse_integer('discipline.id')} AS wp_id",
        "array_size(discipline.editors) AS n_editors",
    )


def load_unit_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unit listings one run date at a time and return the appended rows.

    Change detection checks only a unit's first discipline. If that is new, all of the unit's
    disciplines are appended.
    """
    warehouse = Warehouse.scratch(spark, data_dir, SU_WP)
    documents = UNIT_LISTINGS.of(read_input(spark, data_dir, API_DOCUMENTS))
    commits = load_by_run_date(documents, partial(append_changed_units, warehouse))
    appended = _with_discipline_columns(warehouse.table(UNIT_ROWS).written_by(*commits))
    return appended.select(
        *POSITION_COLUMNS, "fak_id", "fak_title", "wp_list", "wp_id", "update_ts"
    )


def load_unit_programs_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unit listings with per-discipline change detection and return the appended rows.

    This detects changes even when the first discipline is unchanged, and appends no duplicates.
    """
    warehouse = Warehouse.scratch(spark, data_dir, SU_WP)
    commit = append_unseen_rows(warehouse, read_input(spark, data_dir, API_DOCUMENTS))
    appended = _with_discipline_columns(warehouse.table(UNIT_ROWS).written_by(commit))
    return appended.select(
        *POSITION_COLUMNS, "fak_id", "fak_title", "wp_id", "update_ts"
    )


def reload_unit_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the unit table with the latest run date's listings and return it."""
    warehouse = Warehouse.scratch(spark)
    reload(
        warehouse,
        filter_latest_run_date(
            UNIT_LISTINGS.of(read_input(spark, data_dir, API_DOCUMENTS))
        ),
    )
    stored = _with_discipline_columns(warehouse.read(UNIT_ROWS))
    return stored.select(
        *POSITION_COLUMNS, "fak_id", "fak_title", "wp_list", "wp_id", "n_editors"
    )


def compact_unit_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the unchanged rows that each load duplicates, and return the unit table."""
    warehouse = Warehouse.scratch(spark, data_dir, SU_WP)
    compact(warehouse)
    return warehouse.read(COMPACTED_ROWS).selectExpr(
        "fak_id",
        "fak_title",
        "wp_list",
        "first_ts",
        "update_ts AS last_ts",
        "n_rows",
        "n_loads",
    )
