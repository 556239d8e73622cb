"""Load plan records into ``stg.work_programs``, which keeps the version history of each plan.

Versions are compared by a hash of their canonical JSON. The hashes are persisted, so a nightly
load reads two narrow columns and never rereads or rewrites existing JSON.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.json_text import canonicalize
from planloom.operators.joins import semi_join
from planloom.operators.load_modes import filter_changed_rows, filter_new_rows
from planloom.operators.picks import last_per_key
from planloom.operators.reuse import cached, evaluate_once
from planloom.schemas import (
    API_PAGES,
    DISCIPLINES,
    PLAN_LIST_COLUMNS,
    STUDY_FIELDS,
    WORK_PROGRAMS,
)
from planloom.sources.inputs import read_input
from planloom.sources.relations import PLAN_ORDER
from planloom.sources.responses import ARRIVAL_ORDER, PLANS
from planloom.sources.warehouse import Commit, Warehouse
from planloom.staging.intake import Batch, read_stored_digests, ingest_responses

CONTENT_KEY = ("id", "content_digest")

# Target schema for the loads. The added columns are null in rows written by other systems.
PLAN_VERSIONS = replace(WORK_PROGRAMS, key=CONTENT_KEY).with_columns(
    response_id="BIGINT", pos="INT", reason="STRING", content_digest="BINARY"
)

N_DISCIPLINES = f"json_array_length({DISCIPLINES}) AS n_disciplines"


def _content_digest_expr(study_fields_expr: str, disciplines_expr: str) -> str:
    """Build the content hash expression. Malformed JSON yields null, which never matches."""
    return f"unhex(sha2(concat({study_fields_expr}, ',', {disciplines_expr}), 256))"


_FETCHED_DIGEST = _content_digest_expr(
    *(f"coalesce({name}, 'null')" for name in PLAN_LIST_COLUMNS)
)
_STORED_DIGEST = _content_digest_expr(
    *(
        canonicalize(f"coalesce({name}, 'null')", PLANS.fields[name].usual)
        for name in PLAN_LIST_COLUMNS
    )
)


def to_plan_versions(plan_records: DataFrame) -> DataFrame:
    """Add the content digest to plan records and set ``update_ts`` to the page's fetch time."""
    return evaluate_once(
        plan_records, content_digest=_FETCHED_DIGEST, update_ts="fetched_at"
    )


def read_stored_versions(warehouse: Warehouse, batch: Batch = Batch()) -> DataFrame:
    """Read the ``id`` and ``content_digest`` of the versions stored before ``batch``."""
    return read_stored_digests(warehouse, PLAN_VERSIONS, _STORED_DIGEST, batch)


def filter_new_versions(versions: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Return versions whose content is neither stored nor present on an earlier run date.

    A version with a null list column never matches another, so it is always kept.
    """
    is_comparable = f"{STUDY_FIELDS} IS NOT NULL AND {DISCIPLINES} IS NOT NULL"
    return filter_new_rows(
        versions.selectExpr(
            "*", f"IF({is_comparable}, content_digest, NULL) AS compared"
        ),
        stored_versions.selectExpr("id", "content_digest AS compared"),
        key=["id", "compared"],
        batch="run_date",
    )


def filter_changed_versions(
    versions: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Return versions that differ from the previous one, with ``reason`` set to new or changed."""
    latest_stored = last_per_key(
        semi_join(stored_versions, versions, ["id"]), ["id"], PLAN_ORDER
    )
    current_digests = latest_stored.selectExpr(
        "id", f"coalesce(content_digest, {_STORED_DIGEST}) AS content_digest"
    )
    changes = filter_changed_rows(
        versions, current_digests, ["id"], ["content_digest"], ARRIVAL_ORDER
    )
    return changes.selectExpr("*", "IF(is_new, 'new', 'changed') AS reason")


def append_unseen(
    warehouse: Warehouse, pages: DataFrame, batch: Batch = Batch()
) -> Commit:
    """Append plan records whose content does not match any stored version of the plan."""

    def filter_versions(versions: DataFrame) -> DataFrame:
        return filter_new_versions(versions, read_stored_versions(warehouse, batch))

    return _append_plans(warehouse, pages, batch, filter_versions)


def append_changed(
    warehouse: Warehouse, pages: DataFrame, batch: Batch = Batch()
) -> Commit:
    """Append plan records that differ from the latest version of the plan."""
    table = warehouse.table(PLAN_VERSIONS)
    stored_versions = table.read(table.head().before(batch.night))
    return _append_plans(
        warehouse,
        pages,
        batch,
        lambda versions: filter_changed_versions(versions, stored_versions),
    )


def _append_plans(
    warehouse: Warehouse,
    pages: DataFrame,
    batch: Batch,
    filter_versions: Callable[[DataFrame], DataFrame],
) -> Commit:
    def write_records(plan_records: DataFrame) -> Commit:
        with cached(to_plan_versions(plan_records)) as versions:
            return warehouse.table(PLAN_VERSIONS).append(
                filter_versions(versions), batch.step, batch.night
            )

    return ingest_responses(
        pages, PLANS, warehouse.quarantine("plans"), batch, write_records
    )


def load_plan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plan pages for all run dates and return the appended versions.

    A record is skipped if both list columns, compared as JSON values, match a version of the same
    plan from before that run date. Reverts to an older version are therefore not detected.
    """
    warehouse = Warehouse.scratch(spark, data_dir, WORK_PROGRAMS)
    commit = append_unseen(warehouse, read_input(spark, data_dir, API_PAGES))
    appended = warehouse.table(PLAN_VERSIONS).written_by(commit)
    return appended.selectExpr(
        "response_id", "pos", "id", *PLAN_LIST_COLUMNS, N_DISCIPLINES, "update_ts"
    )


def load_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plan records that differ from the previous version and return the appended rows.

    Unlike :func:`load_plan_versions`, this captures reverts and does not accumulate duplicates of
    records with null list columns.
    """
    warehouse = Warehouse.scratch(spark, data_dir, WORK_PROGRAMS)
    commit = append_changed(warehouse, read_input(spark, data_dir, API_PAGES))
    appended = warehouse.table(PLAN_VERSIONS).written_by(commit)
    return appended.selectExpr(
        "response_id", "pos", "id", "reason", N_DISCIPLINES, "update_ts"
    )
