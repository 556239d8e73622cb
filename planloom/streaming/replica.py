"""Maintain a replica of the practice table from a change data capture (CDC) stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from planloom.functions.expressions import aliased_columns, struct
from planloom.schemas import TableSpec, strings
from planloom.sources.warehouse import Warehouse
from planloom.streaming.runner import replay, start_stream

REPLICATED_FIELDS = ("title", "op_leader", "qualification")

# At most one event per practice and date: an upsert with field values, or a delete without them.
CHANGE_EVENTS = TableSpec(
    "landing",
    "practice_events",
    {
        "id": "BIGINT",
        "changed_on": "DATE",
        "is_deleted": "BOOLEAN",
        **strings(*REPLICATED_FIELDS),
    },
)

# Deleted practices are kept as tombstones so that an older, late upsert cannot restore them.
PRACTICE_REPLICA = TableSpec(
    "live",
    "practice_replica",
    {
        "id": "BIGINT",
        "is_deleted": "BOOLEAN",
        "changed_on": "DATE",
        "n_events": "INT",
        **strings(*REPLICATED_FIELDS),
    },
    key=("id",),
    unique=True,
)


def start_replica(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply each id's latest event by ``changed_on``. Events may be duplicated or out of order."""
    aggregations = aliased_columns(
        latest=f"max({struct(['changed_on', 'is_deleted', *REPLICATED_FIELDS])})",
        n_events="size(collect_set(changed_on))",
    )
    latest_state = (
        events.groupBy("id").agg(*aggregations).select("id", "n_events", "latest.*")
    )
    return start_stream(
        latest_state,
        warehouse,
        "replica",
        _upsert_replica,
        interval,
        "update",
        stateful_into=PRACTICE_REPLICA,
    )


def replicate(events: DataFrame) -> DataFrame:
    """Replay stored change events into a new replica and return it."""
    warehouse = Warehouse.scratch(events.sparkSession)
    replay(warehouse, start_replica, {CHANGE_EVENTS: events})
    return warehouse.read(PRACTICE_REPLICA)


def _upsert_replica(warehouse: Warehouse, changed: DataFrame, step: str) -> None:
    warehouse.table(PRACTICE_REPLICA).upsert(changed, step)
