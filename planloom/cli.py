"""Command-line interface for running warehouse jobs from a scheduler."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from planloom.detail.build import build_detail
from planloom.jobs import late_responses, nightly, snapshots, whole_night, worklists
from planloom.jobs.full_run import run_warehouse
from planloom.marts import charts, plan_star, practices
from planloom.marts.build import rebuild_marts
from planloom.marts.export import export_csv
from planloom.quality.worklists import (
    PLAN_ID_CUTOFF,
    get_codes_to_refresh,
    get_plans_to_fetch,
)
from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    EDITORS,
    MART_UP_LAB,
    MART_UP_WP,
    STAGING_TABLES,
    UNITS,
    WORK_PROGRAMS,
    TableSpec,
)
from planloom.session import build_session
from planloom.sources.files import Folder
from planloom.sources.inputs import get_input_name, read_input
from planloom.sources.responses import filter_by_run_date
from planloom.sources.warehouse import Warehouse
from planloom.staging import disciplines, loads, units


def init(warehouse: Warehouse, source: str) -> None:
    """Initialize the staging tables and upserted dimensions from an input directory."""
    source_dir = Folder(warehouse.spark, source)
    available_specs = [
        spec
        for spec in (*STAGING_TABLES, EDITORS, UNITS)
        if source_dir.exists(get_input_name(spec))
    ]
    if not available_specs:
        raise SystemExit(f"no tables in {source}")
    warehouse.start_from(source, *available_specs)


def land(warehouse: Warehouse, source: str, night: date) -> None:
    """Land a run date's API responses from an input directory, skipping those already landed."""
    for spec in (API_PAGES, API_DOCUMENTS):
        responses_df = filter_by_run_date(
            read_input(warehouse.spark, source, spec), night
        )
        late_responses.land_unseen(warehouse, spec, responses_df)


def catch_up(warehouse: Warehouse, source: str) -> None:
    """Land and load all new API responses from an input directory, including late arrivals."""
    late_responses.land_and_load(warehouse, source)


def load_sources(warehouse: Warehouse, night: date) -> DataFrame:
    """Refresh practices, then append changed plans and units."""
    return nightly.reports_to_df(
        warehouse.spark, nightly.load_sources(warehouse, night)
    )


def load_tools(warehouse: Warehouse, night: date) -> DataFrame:
    """Upsert evaluation tools, then fully reload the units' disciplines."""
    return nightly.reports_to_df(warehouse.spark, nightly.load_tools(warehouse, night))


def load_details(warehouse: Warehouse, night: date, cutoff: int) -> None:
    """Insert missing details for plans with an id above the cutoff."""
    worklist_df = get_plans_to_fetch(warehouse.read(WORK_PROGRAMS), cutoff)
    loads.PLAN_DETAILS.catch_up(warehouse, [night], lambda night: worklist_df)


def load_disciplines(warehouse: Warehouse, run_ts: datetime) -> None:
    """Append discipline records that are listed in plans but missing from staging."""
    disciplines.append_new_disciplines(warehouse, run_ts)


def load_markup(warehouse: Warehouse, night: date) -> None:
    """Upsert the markup fetched for the disciplines on the worklist."""
    loads.MARKUP.catch_up(
        warehouse, [night], lambda night: get_codes_to_refresh(warehouse)
    )


def detail(warehouse: Warehouse, run_ts: datetime) -> None:
    """Build the detail layer from staging."""
    build_detail(warehouse, run_ts)


def marts(warehouse: Warehouse) -> None:
    """Build the marts from the detail layer."""
    rebuild_marts(warehouse)


def run(warehouse: Warehouse, run_ts: datetime) -> None:
    """Load all landed batches, then build the detail layer and the marts."""
    run_warehouse(warehouse.spark, warehouse.root, run_ts)


def run_night(warehouse: Warehouse, night: date) -> None:
    """Run the full nightly pipeline: loads, detail layer, marts and the next worklists."""
    whole_night.run_night(warehouse.spark, warehouse.root, night)


def shares(warehouse: Warehouse, night: date) -> None:
    """Load all landed batches, then publish the dashboard's share marts as of a run date."""
    whole_night.publish_share_marts(warehouse.spark, warehouse.root, night)


def star(warehouse: Warehouse) -> None:
    """Build the star schema that tracks each plan's disciplines over time."""
    plan_star.publish_star(warehouse)


def practice_mart(warehouse: Warehouse) -> None:
    """Build the practice detail tables and mart. Requires the detail layer."""
    practices.publish_practices(warehouse)


def worklist(warehouse: Warehouse, night: date, list_name: str) -> DataFrame:
    """Return a worklist saved by a nightly run, in fetch order."""
    return worklists.read_worklist(warehouse, night, list_name)


def snapshot(warehouse: Warehouse) -> None:
    """Backfill missing discipline mart snapshots for all landed run dates."""
    snapshots.catch_up(warehouse)


def compact_units(warehouse: Warehouse) -> None:
    """Deduplicate the unit staging table by content."""
    units.compact(warehouse)


def export(warehouse: Warehouse, target: str) -> DataFrame:
    """Export the marts as CSV files."""
    return export_csv(warehouse, target)


def chart_states(warehouse: Warehouse) -> DataFrame:
    """Count the plans that have a discipline in each state."""
    return charts.count_plans_by_state(warehouse.read(MART_UP_WP))


def chart_credits(warehouse: Warehouse, year: int) -> DataFrame:
    """Count an intake year's plans by whether their credit total is correct."""
    return charts.count_plans_by_credit_check(warehouse.read(MART_UP_LAB), year)


def chart_shares(warehouse: Warehouse, grain: str | None) -> DataFrame:
    """Compute the running shares of annotations and approvals across snapshots."""
    observations_df = charts.get_mart_observations(warehouse.read(snapshots.SNAPSHOTS))
    return charts.running_shares(observations_df, grain)


COMMANDS = (
    init,
    land,
    catch_up,
    load_sources,
    load_tools,
    load_details,
    load_disciplines,
    load_markup,
    detail,
    marts,
    run,
    run_night,
    shares,
    star,
    practice_mart,
    worklist,
    snapshot,
    compact_units,
    export,
    chart_states,
    chart_credits,
    chart_shares,
)

# Each parameter of a command function maps to the CLI option of the same name.
OPTIONS = {
    "warehouse": {"required": True, "help": "the warehouse's folder"},
    "source": {"required": True, "help": "a folder with one NAME.parquet per table"},
    "target": {"required": True, "help": "the folder to write to"},
    "night": {"required": True, "type": date.fromisoformat, "help": "like 2024-01-17"},
    "run_ts": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "like 2024-01-17T04:00",
    },
    "cutoff": {
        "type": int,
        "default": PLAN_ID_CUTOFF,
        "help": "the plan id to start after",
    },
    "year": {"type": int, "default": charts.REPORT_YEAR, "help": "the intake year"},
    "grain": {"choices": list(charts.GRAIN_LABELERS), "help": "by default all"},
    "list_name": {"required": True, "choices": worklists.LIST_NAMES},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and save its result, if any.

    The result overwrites the ``reports/<command>`` table, and the new output path is printed.
    """
    parser = argparse.ArgumentParser(prog="planloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])

    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    warehouse = Warehouse(build_session(), args.pop("warehouse"))
    result_df = command(warehouse, **args)
    if result_df is not None:
        table = warehouse.table(
            TableSpec("reports", command.__name__, dict(result_df.dtypes))
        )
        commit = table.replace(result_df)
        print(f"{commit.rows_written} rows in {table.locate(commit.written)}")
