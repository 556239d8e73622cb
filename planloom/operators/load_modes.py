"""Incremental load strategies that select the rows to write, given incoming and stored rows.

A full refresh needs no filtering, and an upsert writes the latest row per key as selected by
``picks.last_per_key``. The stored tables apply all of these strategies.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from planloom.functions.expressions import aliased_columns, struct
from planloom.operators.joins import semi_join, anti_join, skew_join, union_all
from planloom.operators.picks import first_per_key, last_per_key
from planloom.operators.timelines import find_change_points

# Maximum number of changed rows whose keys can safely be broadcast.
MAX_OVERLAY_ROWS = 1_000_000


def apply_upserts(
    stored: DataFrame, changes: DataFrame, key: Collection[str], is_small: bool = False
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` using null-safe key comparison.

    Set ``is_small`` only if there are at most ``MAX_OVERLAY_ROWS`` changes. Their keys are then
    broadcast to avoid a shuffle.
    """
    changed_keys = changes.selectExpr(*(f"{name} AS _changed_{name}" for name in key))
    condition = expr(" AND ".join(f"{name} <=> _changed_{name}" for name in key))
    unchanged = stored.join(
        broadcast(changed_keys) if is_small else changed_keys, condition, "left_anti"
    )
    return union_all(unchanged, changes)


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], batch: str
) -> DataFrame:
    """Return the incoming rows whose key is neither stored nor in an earlier ``batch``.

    Duplicates within a batch are kept, as are all rows with a null in their key. This is equivalent
    to loading the batches sequentially, but takes a single pass.
    """
    all_keys = union_all(
        stored.selectExpr(*key, "true AS _stored"),
        incoming.selectExpr(*key, "false AS _stored", f"{batch} AS _batch"),
    )
    key_status = all_keys.groupBy(*key).agg(
        *aliased_columns(_stored="max(_stored)", _batch="min(_batch)")
    )
    return (
        skew_join(incoming, key_status, key, "left")
        .filter(f"_stored IS NULL OR NOT _stored AND {batch} = _batch")
        .drop("_stored", "_batch")
    )


def filter_groups_with_new_head(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    group_cols: Sequence[str],
    is_head: str,
) -> DataFrame:
    """Return all rows of each group whose head row (matching ``is_head``) has a new key."""
    new_heads = anti_join(incoming.filter(is_head), stored, key)
    return skew_join(incoming, new_heads.select(*group_cols), group_cols, "left_semi")


def filter_changed_rows(
    incoming: DataFrame,
    current: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    arrival_cols: Sequence[str],
) -> DataFrame:
    """Return the incoming rows whose ``tracked_cols`` differ from the key's previous row.

    A key's first incoming row is compared with its single row in ``current``, or flagged ``is_new``
    if there is none. ``arrival_cols`` must start with a timestamp and uniquely identify a row.
    """
    # The current row has a null arrival timestamp, so it sorts before all incoming rows.
    timeline = union_all(
        current.select(*key, *tracked_cols),
        incoming.select(*key, *tracked_cols, *arrival_cols),
    )
    changes = find_change_points(
        timeline, key, arrival_cols, tracked_cols, number="_run"
    )
    return incoming.join(
        changes.selectExpr(*arrival_cols, "_run = 1 AS is_new"), list(arrival_cols)
    )


def filter_later_than_stored(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's latest incoming row by ``order``, if it is later than all stored rows.

    Upserting the result keeps the latest row even if batches arrive out of order. Stored rows with
    a null in the first ``order`` column are always superseded, so they are not read.
    """
    existing = semi_join(stored.filter(f"{order[0]} IS NOT NULL"), incoming, key)
    return _filter_superseding_rows(
        last_per_key(incoming, key, order), existing, key, order, "max", ">"
    )


def filter_earlier_than_stored(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's earliest incoming row by ``order``, if it is earlier than all stored rows.

    Upserting the result keeps the earliest row even if batches arrive out of order.
    """
    existing = semi_join(stored, incoming, key)
    return _filter_superseding_rows(
        first_per_key(incoming, key, order), existing, key, order, "min", "<"
    )


def with_upsert_action(
    stored: DataFrame, written: DataFrame, key: Sequence[str], n_written: int
) -> DataFrame:
    """Return the result of upserting ``written`` into ``stored`` on a unique key.

    The ``action`` column labels each row as ``inserted``, ``updated`` or ``kept``.
    """
    stored_keys = stored.selectExpr(*key, "true AS _stored")
    changes = written.join(stored_keys, list(key), "left").selectExpr(
        *stored.columns, "IF(_stored, 'updated', 'inserted') AS action"
    )
    existing = stored.selectExpr("*", "'kept' AS action")
    return apply_upserts(existing, changes, key, is_small=n_written <= MAX_OVERLAY_ROWS)


def _filter_superseding_rows(
    candidates: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    comparison_op: str,
) -> DataFrame:
    stored_bounds = existing.groupBy(*key).agg(
        *aliased_columns(_best=f"{agg_func}({struct(order)})")
    )
    return (
        candidates.join(stored_bounds, list(key), "left")
        .filter(f"_best IS NULL OR {struct(order)} {comparison_op} _best")
        .drop("_best")
    )
