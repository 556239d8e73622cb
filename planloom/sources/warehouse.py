"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder exposes an empty or partially written table to readers, and appending
to one duplicates rows when a job is retried. Every write therefore goes to a new folder, and a
small commit file then lists the folders that make up the table::

    <warehouse>/<layer>/<table>/data/<random name>/*.parquet
    <warehouse>/<layer>/<table>/commits/<version>.<step>.json

A write may pass a *step* name as an idempotency key. The data and the step are committed
atomically, and a committed step is never reapplied. Files are never deleted. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from planloom.operators.constraints import require_unique
from planloom.operators.joins import union_all
from planloom.operators.load_modes import MAX_OVERLAY_ROWS, apply_upserts
from planloom.schemas import TableSpec, to_ddl, quarantine_spec
from planloom.session import configure_session, new_scratch_path
from planloom.sources.files import Folder
from planloom.sources.inputs import get_input_name, create_report_df

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Commit:
    """A table version: its base ``folders``, one folder per loaded run date, and its last write.

    The ``overlay`` folder holds recent upserts by ``key``, merged on read until they are compacted.
    """

    version: int = 0
    step: str | None = None
    folders: Sequence[str] = ()
    nights: Mapping[str, str] = field(default_factory=dict)
    overlay: str | None = None
    key: Mapping[str, str] = field(default_factory=dict)
    written: str | None = None
    rows_written: int = 0

    def before(self, night: date | None) -> Commit:
        """Return this version without the folders for run dates on or after ``night``."""
        earlier_runs = {
            run_date: folder
            for run_date, folder in self.nights.items()
            if run_date < str(night or date.max)
        }
        return replace(self, nights=earlier_runs)


class Table:
    """A versioned table. Writes return the new commit, or the existing one for a completed step.

    Columns are matched to the schema by name: extra columns are dropped and missing ones are null.
    A ``check`` receives the written rows, read back from storage, and raises to abort the commit.
    """

    def __init__(self, spark: SparkSession, files: Folder, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._files = files
        self._home = f"{spec.layer}/{spec.name}"

    def head(self) -> Commit:
        """Return the latest commit, or version 0 if the table has never been written."""
        return self._find("*") or Commit()

    def finished(self, step: str | None) -> Commit | None:
        """Return the commit made by ``step``, or None if there is none."""
        if step is not None and not re.fullmatch(r"[\w-]+", step, re.ASCII):
            raise ValueError(
                f"a step name may hold only letters, digits, '_' and '-': {step!r}"
            )
        return self._find(f"*.{step}") if step else None

    def commit_before(self, step: str | None) -> Commit:
        """Return the commit preceding ``step``, or the latest one if the step has not committed."""
        step_commit = self.finished(step)
        return (
            (self._find(f"{step_commit.version - 1:010d}*") or Commit())
            if step_commit
            else self.head()
        )

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read a snapshot as of ``commit`` (default: latest). Later writes do not affect it."""
        return self._rows(commit or self.head())

    def count(self, commit: Commit | None = None) -> int:
        """Return the row count as of ``commit`` (default: latest)."""
        return self.read(commit).count()

    def written_by(self, *commits: Commit) -> DataFrame:
        """Return the rows written by the given commits, excluding tombstones."""
        written_df = self._scan(
            [commit.written for commit in commits], _cleared="BOOLEAN"
        )
        return written_df.filter("_cleared IS NULL").drop("_cleared")

    def create(self, source_path: str | None = None) -> None:
        """Create the table if missing, empty or backed by the read-only files at ``source_path``."""
        if not self.head().version:
            self._publish(
                Commit(
                    folders=(
                        [Folder(self.spark, source_path).root] if source_path else []
                    )
                )
            )

    def append(
        self, df: DataFrame, step: str | None = None, night: date | None = None
    ) -> Commit:
        """Append rows. If ``night`` is given, they replace any earlier append for that run date."""
        if step_commit := self.finished(step):
            return step_commit
        head = self.head()
        commit = self._write(
            self.replace(self._rows(head)) if head.overlay else head, df
        )
        if night:
            run_folders = {**commit.nights, str(night): commit.written}
            return self._publish(replace(commit, nights=run_folders), step)
        return self._publish(
            replace(commit, folders=[*commit.folders, commit.written]), step
        )

    def replace(
        self, df: DataFrame, step: str | None = None, check: Check | None = None
    ) -> Commit:
        """Overwrite the table with ``df``."""
        if step_commit := self.finished(step):
            return step_commit
        commit = self._write(Commit(self.head().version), df)
        return self._publish(replace(commit, folders=[commit.written]), step, check)

    def upsert(
        self,
        df: DataFrame,
        step: str | None = None,
        check: Check | None = None,
        cleared: DataFrame | None = None,
    ) -> Commit:
        """Upsert ``df``, replacing all stored rows per key, and delete the keys in ``cleared``.

        The table is compacted only when the overlay exceeds the base row count or broadcast limit.
        """
        if step_commit := self.finished(step):
            return step_commit
        head, key_schema = self.head(), {
            name: self.spec.columns[name] for name in self.spec.key
        }
        if not (head.folders or head.nights):
            return self.replace(df, step, check)
        if head.overlay and head.key != key_schema:
            head = self.replace(self._rows(head))
        if cleared is not None:
            df = union_all(df, cleared.selectExpr(*key_schema, "true AS _cleared"))
        commit = overlay_commit = self._write(head, df, _cleared="BOOLEAN")
        if head.overlay:
            overlay_df, updates_df = (
                self._scan([f], _cleared="BOOLEAN")
                for f in (head.overlay, commit.written)
            )
            overlay_commit = self._write(
                head,
                apply_upserts(overlay_df, updates_df, key_schema),
                _cleared="BOOLEAN",
            )
        commit = replace(commit, overlay=overlay_commit.written, key=key_schema)
        if overlay_commit.rows_written > min(
            MAX_OVERLAY_ROWS, self.count(replace(head, overlay=None))
        ):
            compacted = self._write(head, self._rows(commit, is_small=False))
            commit = replace(
                commit, folders=[compacted.written], nights={}, overlay=None, key={}
            )
        return self._publish(commit, step, check)

    def derive(
        self,
        target: Table,
        transform: Callable[[DataFrame], DataFrame],
        commit: Commit | None = None,
    ) -> Commit:
        """Materialize ``transform`` into ``target`` for each folder of ``commit`` (default: latest).

        Folders are immutable, so each is processed once. Returns the commit to read ``target`` at.
        """
        commit = commit or self.head()
        folders = [*commit.folders, *commit.nights.values()]
        # An overlay can override rows in any folder, so it forces processing the full snapshot.
        full_snapshot = Commit(folders=folders, overlay=commit.overlay, key=commit.key)
        output_folders = []
        for source_commit in (
            [full_snapshot]
            if commit.overlay
            else [Commit(folders=[f]) for f in folders]
        ):
            step = hashlib.sha256(
                json.dumps([source_commit.folders, source_commit.overlay]).encode()
            ).hexdigest()
            step_commit = target.finished(step) or target.replace(
                transform(self._rows(source_commit)), step
            )
            output_folders.append(step_commit.written)
        return Commit(folders=output_folders)

    def require_unique(self, df: DataFrame) -> None:
        """Validate key uniqueness as a ``check``. Only written rows can introduce duplicates."""
        require_unique(df, self.spec.key)

    def locate(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders use relative paths so the table can be moved."""
        return (
            f"{self._files.root}/{self._home}/{folder}"
            if folder.startswith("data/")
            else folder
        )

    def _rows(self, commit: Commit, is_small: bool = True) -> DataFrame:
        df = self._scan([*commit.folders, *commit.nights.values()], **commit.key)
        if not commit.overlay:
            return df
        overlay_df = self._scan([commit.overlay], **commit.key, _cleared="BOOLEAN")
        df = apply_upserts(df, overlay_df, commit.key, is_small)
        return df.filter("_cleared IS NULL").selectExpr(*self.spec.columns)

    def _scan(self, folders: Sequence[str], **extra_columns: str) -> DataFrame:
        columns = {**self.spec.columns, **extra_columns}
        if not folders:
            return create_report_df(self.spark, columns)
        paths = map(self.locate, folders)
        reader = self.spark.read.schema(to_ddl(columns))
        if self.spec.partition_by:
            return union_all(*map(reader.parquet, paths)).selectExpr(*columns)
        return reader.parquet(*paths)

    def _write(self, head: Commit, df: DataFrame, **extra_columns: str) -> Commit:
        """Write a new folder and return ``head`` with that write recorded, without committing."""
        folder = f"data/{uuid.uuid4().hex}"
        input_columns = set(df.columns)
        cast_exprs = (
            f"CAST({name if name in input_columns else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in {**self.spec.columns, **extra_columns}.items()
        )
        df = df.selectExpr(*cast_exprs)
        observation = Observation()
        df = df.hint("rebalance") if self.spec.rebalance else df
        observed_df = df.observe(observation, expr("count(*) AS n"))
        observed_df.write.parquet(
            self.locate(folder), partitionBy=self.spec.partition_by or None
        )
        return replace(head, written=folder, rows_written=observation.get["n"])

    def _publish(
        self, commit: Commit, step: str | None = None, check: Check | None = None
    ) -> Commit:
        if check:
            check(self.written_by(commit))
        commit = replace(commit, version=commit.version + 1, step=step)
        if self._find(f"{commit.version:010d}*"):
            raise RuntimeError(f"{self._home} was changed by another writer")
        filename = ".".join(filter(None, [f"{commit.version:010d}", step, "json"]))
        self._files.publish_line(
            f"{self._home}/commits/{filename}", json.dumps(asdict(commit))
        )
        return commit

    def _find(self, pattern: str) -> Commit | None:
        line = self._files.read_last_line(f"{self._home}/commits/{pattern}.json")
        return Commit(**json.loads(line)) if line else None


class Warehouse:
    """A collection of tables under a root folder accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self._files = Folder(spark, root)
        self.root = self._files.root

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str = "", *specs: TableSpec
    ) -> Warehouse:
        """Create a warehouse in the shared scratch folder, seeded with the given input tables."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        warehouse.start_from(data_dir, *specs)
        return warehouse

    def start_from(self, data_dir: str, *specs: TableSpec) -> None:
        """Initialize each missing table from the input table of the same name."""
        for spec in specs:
            self.table(spec).create(f"{data_dir}/{get_input_name(spec)}")

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``."""
        return Table(self.spark, self._files, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows. The result is empty if it has never been written."""
        return self.read_all(spec)[0]

    def read_all(self, *specs: TableSpec) -> list[DataFrame]:
        """Read consistent snapshots: each table is read at the latest step of any it ``follows``."""
        heads = {
            spec: self.table(spec).head() for spec in {s.follows or s for s in specs}
        }
        return [
            table.read(
                table.finished(heads[spec.follows].step)
                if spec.follows
                else heads[spec]
            )
            for spec, table in zip(specs, map(self.table, specs))
        ]

    def quarantine(self, job: str) -> Table:
        """Return the quarantine table for rows rejected by ``job``."""
        return self.table(quarantine_spec(job))
