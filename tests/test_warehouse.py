"""Tests for warehouse tables: atomic commits, idempotent writes, and upserts."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest

from planloom.operators.constraints import ConstraintError
from planloom.schemas import TableSpec
from planloom.session import temporary_settings
from planloom.sources.warehouse import Warehouse
from tests.support import (
    InjectedFailure,
    get_executed_plan,
    failing_commits,
    create_df,
    night,
    rows_of,
)

ITEMS = TableSpec("test", "items", {"k": "INT", "v": "STRING"}, key=("k",))


@pytest.fixture
def table(warehouse):
    return warehouse.table(ITEMS)


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, ITEMS, rows)


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == [("k", "int"), ("v", "string")]
    assert rows_of(table.read()) == [] and table.count() == 0


def test_reads_are_snapshot_isolated(table, items):
    table.replace(items((1, "a")))
    snapshot_df = table.read()
    table.replace(items((2, "b")))
    assert rows_of(snapshot_df) == [(1, "a")]
    assert rows_of(table.read()) == [(2, "b")]


def test_append_is_idempotent_per_step(table, items):
    first_commit = table.append(items((1, "a")), "night-1")
    table.append(items((2, "b")), "night-11")
    assert table.append(items((3, "c")), "night-1").version == first_commit.version
    assert rows_of(table.read()) == [(1, "a"), (2, "b")] and table.count() == 2
    assert rows_of(table.read(table.commit_before("night-11"))) == [(1, "a")]
    with pytest.raises(ValueError):
        table.append(items(), "night-*")


def test_uncommitted_write_is_invisible_and_can_be_retried(table, items):
    table.append(items((1, "a")))
    with failing_commits("test/items"), pytest.raises(InjectedFailure):
        table.append(items((2, "b")), "second")
    assert rows_of(table.read()) == [(1, "a")]
    table.append(items((2, "b")), "second")
    assert rows_of(table.read()) == [(1, "a"), (2, "b")]


def test_failed_check_aborts_commit(table, items):
    table.replace(items((1, "a")))
    with pytest.raises(ConstraintError):
        table.upsert(items((2, "b"), (2, "c")), check=table.require_unique)
    assert rows_of(table.read()) == [(1, "a")]


def test_detects_concurrent_writer(table, items):
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace(
            items((1, "a")), check=lambda df: table.replace(items((2, "b")), "other")
        )
    assert rows_of(table.read()) == [(2, "b")]


def test_upsert_replaces_or_deletes_all_rows_for_a_key(table, items):
    table.replace(items((1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")))
    commit = table.upsert(items((1, "c"), (None, "c")), cleared=items((1, ""), (2, "")))
    assert rows_of(table.written_by(commit)) == [(None, "c"), (1, "c")]
    assert rows_of(table.read()) == [(None, "c"), (1, "c"), (3, "a")]
    table.upsert(items((2, "d"), (2, "d")), cleared=items((1, "")))
    table.append(items((2, "e")))
    assert rows_of(table.read()) == [
        (None, "c"),
        (2, "d"),
        (2, "d"),
        (2, "e"),
        (3, "a"),
    ]


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(spark, table, items):
    base_df = table.read(
        table.replace(spark.range(10_000).selectExpr("id AS k", "'old' AS v"))
    )
    for i in range(20):
        table.upsert(items((i % 15, str(i))))
    assert set(base_df.inputFiles()) < set(table.read().inputFiles())
    assert rows_of(table.read().filter("v <> 'old'"), "INT(v)") == [
        (n,) for n in range(5, 20)
    ]
    assert table.count() == 10_000
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in get_executed_plan(table.read())


def test_overlay_is_compacted_before_it_is_too_large_to_broadcast(
    table, items, monkeypatch
):
    monkeypatch.setattr("planloom.sources.warehouse.MAX_OVERLAY_ROWS", 2)
    table.replace(items(*((k, "old") for k in range(4))))
    commits = [table.upsert(items((k, "new"))) for k in range(3)]
    assert [commit.overlay is None for commit in commits] == [False, False, True]
    assert rows_of(table.written_by(commits[2])) == [(2, "new")]
    assert rows_of(table.read()) == [(0, "new"), (1, "new"), (2, "new"), (3, "old")]


def test_append_overwrites_previous_append_for_same_night(table, items):
    table.append(items((0, "inherited")))
    for run_day, value in [(15, "first"), (16, "only"), (15, "second")]:
        table.append(items((run_day, value)), night=night(run_day))
    assert rows_of(table.read()) == [(0, "inherited"), (15, "second"), (16, "only")]
    assert rows_of(table.read(table.head().before(night(16))), "k") == [(0,), (15,)]


def test_table_created_from_source_does_not_modify_source(
    spark, table, items, tmp_path
):
    source_path = str(tmp_path / "source")
    items((1, "a")).write.parquet(source_path)
    table.create(source_path)
    table.upsert(items((1, "b")))
    table.create(source_path)
    assert rows_of(table.read()) == [(1, "b")]
    assert rows_of(spark.read.parquet(source_path)) == [(1, "a")]


def test_partitioned_table_is_readable_from_copied_warehouse(
    warehouse, items, tmp_path
):
    spec = replace(ITEMS, partition_by=("k",))
    for df in (items((1, "a")), items(), items((1, "b"), (None, "c"))):
        warehouse.table(spec).append(df)
    shutil.copytree(tmp_path / "warehouse", tmp_path / "copied")
    copied_df = Warehouse(warehouse.spark, str(tmp_path / "copied")).read(spec)
    assert rows_of(copied_df) == [(None, "c"), (1, "a"), (1, "b")]
    assert all("/copied/" in file for file in copied_df.inputFiles())
