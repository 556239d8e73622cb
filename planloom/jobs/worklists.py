"""The fetcher's two work lists, stored as immutable snapshots after each nightly run.

The lists stored after one run define the requests for the next. The first run uses the *opening*
lists, which are built from the tables before any data is loaded.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from planloom.functions.expressions import literal, aliased_columns
from planloom.operators.joins import skew_join
from planloom.quality.worklists import build_detail_requests, build_markup_requests
from planloom.schemas import (
    UP_DESCRIPTION,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP_MARKUP,
    TableSpec,
)
from planloom.session import run_concurrently
from planloom.sources.parsed import read_plans
from planloom.sources.warehouse import Commit, Warehouse

LIST_NAMES = ("plan_detail", "markup")

_REQUEST = {"list_name": "STRING", "fetch_order": "BIGINT", "request_key": "BIGINT"}
OPENING_WORKLISTS = TableSpec("fetch", "opening_worklists", _REQUEST)
WORKLISTS = TableSpec(
    "fetch", "worklists", {"run_date": "DATE", **_REQUEST, "listed_since": "DATE"}
)


def build_current_requests(warehouse: Warehouse, keep_parsed: bool = True) -> DataFrame:
    """Build both work lists from the current staging tables.

    Jobs that read the stored plans only once can disable ``keep_parsed`` to skip caching them.
    """
    versions = (
        read_plans(warehouse, ["status"])
        if keep_parsed
        else warehouse.read(WORK_PROGRAMS)
    )
    markup, descriptions = warehouse.read_all(WP_MARKUP, UP_DESCRIPTION)
    detail_requests, markup_requests = run_concurrently(
        warehouse.spark,
        lambda: build_detail_requests(*warehouse.read_all(WORK_PROGRAMS, UP_DETAIL)),
        lambda: build_markup_requests(markup, versions, descriptions),
    )
    detail_requests = detail_requests.selectExpr(
        "'plan_detail'", "fetch_order", "op_id"
    )
    markup_requests = markup_requests.selectExpr(
        "'markup'", "fetch_order", "discipline_code"
    )
    return detail_requests.union(markup_requests).toDF(*_REQUEST)


def store_opening_lists(warehouse: Warehouse, keep_parsed: bool = True) -> None:
    """Write the work lists for the first nightly run, unless they already exist."""
    table = warehouse.table(OPENING_WORKLISTS)
    if not table.head().version:
        table.replace(build_current_requests(warehouse, keep_parsed))


def store_worklists(warehouse: Warehouse, night: date) -> None:
    """Append the work list snapshot for ``night``, unless it already exists.

    ``listed_since`` is the first date in the streak of consecutive runs that listed the key.
    """
    table = warehouse.table(WORKLISTS)
    if str(night) in table.head().nights:
        return
    join_keys = ["list_name", "request_key"]
    previous_by_key = table.read(_previous_night_commit(table.head(), night)).groupBy(
        *join_keys
    )
    requests = skew_join(
        build_current_requests(warehouse),
        previous_by_key.agg(*aliased_columns(since="min(listed_since)")),
        join_keys,
        "left",
        nulls_match=True,
    )
    date_exprs = (
        f"{literal(night)} AS run_date",
        f"coalesce(since, {literal(night)}) AS listed_since",
    )
    table.append(requests.selectExpr("*", *date_exprs), night=night)


def read_worklist(warehouse: Warehouse, night: date, list_name: str) -> DataFrame:
    """Read one list stored after ``night``, in fetch order, scanning only that night's files."""
    table = warehouse.table(WORKLISTS)
    folder = table.head().nights.get(str(night))
    if folder is None:
        raise LookupError(f"no work lists were stored after {night}")
    snapshot = table.read(Commit(folders=[folder]))
    return snapshot.filter(f"list_name = {literal(list_name)}").orderBy("fetch_order")


def requested_plans(warehouse: Warehouse, night: date) -> DataFrame:
    """Return the ``op_id`` of each plan whose details were due to be fetched on ``night``."""
    return _read_request_keys(warehouse, night, "plan_detail").toDF("op_id")


def requested_codes(warehouse: Warehouse, night: date) -> DataFrame:
    """Return each ``discipline_code`` whose markup was due to be fetched on ``night``."""
    return _read_request_keys(warehouse, night, "markup").toDF("discipline_code")


def _read_request_keys(warehouse: Warehouse, night: date, list_name: str) -> DataFrame:
    table = warehouse.table(WORKLISTS)
    previous_commit = _previous_night_commit(table.head(), night)
    worklists = (
        table.read(previous_commit)
        if previous_commit.nights
        else warehouse.read(OPENING_WORKLISTS)
    )
    return worklists.filter(f"list_name = {literal(list_name)}").select("request_key")


def _previous_night_commit(head: Commit, night: date) -> Commit:
    return replace(head, nights=dict(sorted(head.before(night).nights.items())[-1:]))
