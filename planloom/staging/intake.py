"""Shared ingestion helpers: parse responses once, quarantine rejects and batch by run date."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial
from itertools import accumulate
from typing import TypeVar

from pyspark.sql import DataFrame

from planloom.operators.joins import union_all
from planloom.operators.reuse import cached, spread
from planloom.schemas import TableSpec
from planloom.session import run_concurrently
from planloom.sources.responses import (
    Endpoint,
    filter_by_run_date,
    extract_records,
    rejects,
    with_verdict,
)
from planloom.sources.warehouse import Commit, Table, Warehouse

T = TypeVar("T")


@dataclass(frozen=True)
class Batch:
    """A load's idempotency key (``step``) and, for a full nightly run, its run date (``night``).

    A nightly batch is compared only with earlier run dates and overwrites its own previous output.
    """

    step: str | None = None
    night: date | None = None


def ingest_responses(
    responses: DataFrame,
    endpoint: Endpoint,
    quarantine: Table,
    batch: Batch,
    write_records: Callable[[DataFrame], T],
) -> T:
    """Pass an endpoint's records to ``write_records`` and append its rejects to ``quarantine``.

    ``responses`` may be raw landing rows or the output of :func:`load_parsed_responses`.
    """
    is_parsed = "body" not in responses.columns
    with (
        nullcontext(responses)
        if is_parsed
        else cached(_parse_responses(endpoint, responses))
    ) as parsed_df:
        result, _ = run_concurrently(
            quarantine.spark,
            lambda: write_records(extract_records(parsed_df, endpoint)),
            lambda: quarantine.append(
                rejects(parsed_df, endpoint), batch.step, batch.night
            ),
        )
    return result


def load_parsed_responses(
    warehouse: Warehouse, landing_spec: TableSpec, endpoint: Endpoint
) -> DataFrame:
    """Return an endpoint's parsed responses from a table materialized in the landing layer.

    Parsing is incremental: only bodies that landed since the last call are parsed.
    """
    landing_table = warehouse.table(landing_spec)
    columns = dict(with_verdict(landing_table.read(Commit()), endpoint).dtypes)
    parsed_table = warehouse.table(
        TableSpec(landing_spec.layer, f"{endpoint.name}_parsed", columns)
    )
    return parsed_table.read(
        landing_table.derive(parsed_table, partial(_parse_responses, endpoint))
    )


def _parse_responses(endpoint: Endpoint, responses: DataFrame) -> DataFrame:
    return with_verdict(spread(endpoint.of(responses)), endpoint)


def count_responses_by_run_date(responses: DataFrame) -> dict[date, int]:
    """Count the responses per run date. Safe to collect: there is at most one row per day."""
    return dict(responses.groupBy("run_date").count().collect())


def build_nightly_batches(
    sizes: Mapping[date, int],
    nights: Collection[date] | None = None,
    job: str = "night",
) -> list[Batch]:
    """Build a batch per run date in ``nights`` (default: all) that has responses, oldest first.

    Each step name includes the cumulative response count. Landing is append-only, so late-arriving
    data changes the step names for its run date and all later ones, and only those are reloaded.
    """
    run_dates = sorted(
        run_date for run_date in sizes if nights is None or run_date in nights
    )
    running_totals = accumulate(sizes[run_date] for run_date in run_dates)
    return [
        Batch(f"{job}-{run_date}-{total}", run_date)
        for run_date, total in zip(run_dates, running_totals)
    ]


def load_by_run_date(
    responses: DataFrame, load_batch: Callable[[DataFrame, Batch], T]
) -> list[T]:
    """Call ``load_batch`` with the responses and batch for each run date, oldest first."""
    batches = build_nightly_batches(count_responses_by_run_date(responses))
    return [
        load_batch(filter_by_run_date(responses, batch.night), batch)
        for batch in batches
    ]


def read_as_of(warehouse: Warehouse, spec: TableSpec, night: date | None) -> DataFrame:
    """Read an append-only staging table up to and including ``night``, or in full if None."""
    return warehouse.table(spec).read(get_commit_as_of(warehouse, spec, night))


def get_commit_as_of(
    warehouse: Warehouse, spec: TableSpec, night: date | None
) -> Commit:
    """Return the table version that :func:`read_as_of` reads."""
    return warehouse.table(spec).head().before(night and night + timedelta(days=1))


def read_stored_digests(
    warehouse: Warehouse,
    spec: TableSpec,
    digest: str,
    batch: Batch,
    preprocess: Callable[[DataFrame], DataFrame] = spread,
) -> DataFrame:
    """Return the id (first column) and ``content_digest`` of the rows stored before ``batch``.

    Ingested rows already have a digest and are returned with all their columns. Seeded and
    compacted rows have none, so theirs are computed once with the SQL expression ``digest`` and
    stored in a narrow side table. They first pass through ``preprocess``, which may deduplicate.
    """
    table = warehouse.table(spec)
    id_col = next(iter(spec.columns))
    head = table.head().before(batch.night)
    ingested_df = table.read(head).filter("content_digest IS NOT NULL")
    if not head.folders:
        return ingested_df
    columns = {id_col: "BIGINT", "content_digest": "BINARY"}
    digest_table = warehouse.table(
        TableSpec(spec.layer, f"{spec.name}_digests", columns)
    )
    step = hashlib.sha256(" ".join(head.folders).encode()).hexdigest()
    if not (commit := digest_table.finished(step)):
        base_df = table.read(replace(head, nights={}, overlay=None)).filter(
            "response_id IS NULL"
        )
        digests_df = preprocess(base_df).selectExpr(
            id_col, f"{digest} AS content_digest"
        )
        commit = digest_table.replace(digests_df, step)
    return union_all(ingested_df, digest_table.read(commit))
