"""Ordered operations on each key's history that avoid sorting a whole key in one task.

A plain window puts all rows of a key in one task. Here each history is split into time buckets
(``stretch``), such as minutes. A first window runs within each bucket. A second one runs over only
the few boundary rows of each bucket and resolves results that span buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planloom.functions.expressions import struct
from planloom.functions.periods import minute_number
from planloom.operators.joins import union_all
from planloom.operators.picks import last_per_key


def find_change_points(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Sequence[str],
    following: Sequence[str] = (),
    number: str | None = None,
    stretch: str | None = None,
) -> DataFrame:
    """Return the rows where a key's ``value`` differs from that of its previous row.

    The comparison is null-safe, and ``order`` must be unique within a key. In addition to the input
    columns, the result has ``next_<name>`` for each column in ``following``, taken from the first
    row of the next run. If ``number`` is given, that column holds the 1-based run number.

    ``stretch`` is the bucketing expression and must be non-decreasing along ``order``. It defaults
    to the minute of the first column of ``order``, which must then be a timestamp.
    """
    key_sql = ", ".join(key)
    order_sql = ", ".join(order)
    bucket_window = f"(PARTITION BY {key_sql}, _stretch ORDER BY {order_sql})"
    boundary_window = f"(PARTITION BY {key_sql}, _edge, _lane ORDER BY {order_sql})"
    value_struct = struct(value)
    lead_struct = struct(["true AS _exists", *following])

    # A bucket's first row may just continue the previous run. The second is then the bucket's first
    # real change point, so both count as boundary rows, along with the last.
    candidates = (
        df.selectExpr("*", f"{stretch or minute_number(order[0])} AS _stretch")
        .selectExpr(
            "*",
            f"{value_struct} <=> lag({value_struct}) OVER {bucket_window} AS _repeats",
        )
        .filter("NOT _repeats")
        .selectExpr(
            "*",
            f"row_number() OVER {bucket_window} AS _rank",
            f"lead({lead_struct}) OVER {bucket_window} AS _next_inside",
        )
        .selectExpr("*", "_rank <= 2 OR _next_inside IS NULL AS _edge")
        .selectExpr("*", "IF(_edge, NULL, _stretch) AS _lane")
    )
    change_points = (
        candidates.selectExpr(
            "*",
            f"{value_struct} <=> lag({value_struct}) OVER {boundary_window} AS _continues",
        )
        .filter("_rank > 1 OR NOT _continues")
        .selectExpr(
            "*",
            f"coalesce(_next_inside, lead({lead_struct}) OVER {boundary_window}) AS _next",
            # The last row of a bucket also accounts for the interior rows before it.
            f"IF(_edge, sum(greatest(_rank - 2, 1)) OVER {boundary_window} - _rank, NULL) AS _offset",
        )
    )
    extra_columns = [f"_next.{name} AS next_{name}" for name in following]
    if number:
        offset = f"max(_offset) OVER (PARTITION BY {key_sql}, _stretch)"
        extra_columns.append(f"CAST(_rank + {offset} AS INT) AS {number}")
    return change_points.selectExpr(*df.columns, *extra_columns)


def join_next_event(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    order: Sequence[str],
) -> DataFrame:
    """As-of join each probe row to the first event with the same key at or after ``time_col``.

    ``order`` sorts the events and must start with their timestamp. The match is returned in the
    ``event`` struct, which is null if there is none. The inputs are unioned and sorted, so
    probe-event pairs are never enumerated.
    """
    key_sql = ", ".join(key)
    payload_columns = [
        name for name in events.columns if name not in key and name not in order
    ]
    merged = union_all(
        probes.selectExpr("*", f"{time_col} AS _at"),
        events.selectExpr(
            *key,
            f"{order[0]} AS _at",
            f"{struct([*order, *payload_columns])} AS _event",
        ),
    ).selectExpr("*", f"{minute_number('_at')} AS _stretch")

    bucket_window = f"PARTITION BY {key_sql}, _stretch"
    later_buckets_window = (
        f"PARTITION BY {key_sql}, _lane ORDER BY _stretch DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # A bucket's earliest row carries the bucket's first event and is its only boundary row.
    return (
        merged.selectExpr(
            "*",
            f"min(_event) OVER ({bucket_window} ORDER BY _at DESC) AS _near",
            f"lead(_stretch) OVER ({bucket_window} ORDER BY _at DESC) AS _lane",
        )
        .selectExpr(
            "*",
            f"IF(_lane IS NULL, min(_near) OVER ({later_buckets_window}), NULL) AS _far",
        )
        .selectExpr("*", f"coalesce(_near, min(_far) OVER ({bucket_window})) AS event")
        .filter("_event IS NULL")
        .select(*probes.columns, "event")
    )


def last_per_key_and_period(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key and ``period``, with the key's next period with data in ``until``.

    The window sees one row per key and period, so the number of periods bounds its partition size.
    """
    until_expr = (
        f"lead(period) OVER (PARTITION BY {', '.join(key)} ORDER BY period) AS until"
    )
    return last_per_key(df, [*key, "period"], order).selectExpr("*", until_expr)
