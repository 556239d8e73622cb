"""Landing-to-staging load definitions and their incremental catch-up logic."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from planloom.schemas import (
    API_DOCUMENTS,
    API_PAGES,
    EVALUATION_TOOLS,
    PRACTICE,
    SU_WP,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP_MARKUP,
    TableSpec,
)
from planloom.sources import responses
from planloom.sources.responses import Endpoint, filter_by_run_date
from planloom.sources.warehouse import Commit, Warehouse
from planloom.staging import markup, plan_details, plans, practice, tools, units
from planloom.staging.intake import (
    Batch,
    build_nightly_batches,
    load_parsed_responses,
    count_responses_by_run_date,
    ingest_responses,
)


@dataclass(frozen=True)
class LoadSpec:
    """A load's landing table, endpoint, target table, quarantine name and load function.

    A full refresh (``is_refresh``) keeps only the latest run date. ``job`` prefixes the step names.
    """

    landing: TableSpec
    endpoint: Endpoint
    target: TableSpec
    quarantine: str
    run: Callable[..., Commit]
    is_refresh: bool = False
    job: str = "night"

    def responses(self, warehouse: Warehouse) -> DataFrame:
        """Read all landed responses for this load's endpoint."""
        return self.endpoint.of(warehouse.read(self.landing))

    def catch_up(
        self,
        warehouse: Warehouse,
        run_dates: Collection[date] | None = None,
        worklist: Callable[[date], DataFrame] | None = None,
        keep_parsed: bool = False,
        **options: object,
    ) -> list[Batch]:
        """Load ``run_dates`` (default: all landed) and return the batches of all loaded run dates.

        A loaded run date is reprocessed if late data arrived for it or for an earlier one, so the
        result is the same as if all data had arrived on time. Completed batches are skipped.
        With ``keep_parsed``, parsed responses are materialized so reloads do not parse them again.
        """
        table = warehouse.table(self.target)
        quarantine = warehouse.quarantine(self.quarantine)
        if run_dates is not None:
            run_dates = {*run_dates, *map(date.fromisoformat, quarantine.head().nights)}
        responses_df = self.responses(warehouse)
        batches = build_nightly_batches(
            count_responses_by_run_date(responses_df), run_dates, self.job
        )

        def is_superseded(batch: Batch) -> bool:
            return self.is_refresh and batch != batches[-1]

        pending_batches = []
        for batch in reversed(batches):
            is_target_done = is_superseded(batch) or table.finished(batch.step)
            if is_target_done and quarantine.finished(batch.step):
                break
            pending_batches.insert(0, batch)
        if pending_batches and keep_parsed:
            responses_df = load_parsed_responses(warehouse, self.landing, self.endpoint)
        for batch in pending_batches:
            batch_df = filter_by_run_date(responses_df, batch.night)
            if is_superseded(batch):
                ingest_responses(
                    batch_df, self.endpoint, quarantine, batch, lambda records_df: None
                )
            else:
                worklist_args = [worklist(batch.night)] if worklist else []
                self.run(warehouse, *worklist_args, batch_df, batch, **options)
        return batches


PRACTICES = LoadSpec(
    API_PAGES, responses.PRACTICES, PRACTICE, "practice", practice.reload, True
)
PLANS = LoadSpec(
    API_PAGES, responses.PLANS, WORK_PROGRAMS, "plans", plans.append_unseen
)
TOOLS = LoadSpec(API_PAGES, responses.TOOLS, EVALUATION_TOOLS, "tools", tools.upsert)
UNITS = LoadSpec(
    API_DOCUMENTS, responses.UNIT_LISTINGS, SU_WP, "units", units.append_changed_units
)
UNIT_RELOADS = LoadSpec(
    API_DOCUMENTS, responses.UNIT_LISTINGS, SU_WP, "units", units.reload, True, "reload"
)
PLAN_DETAILS = LoadSpec(
    API_DOCUMENTS,
    responses.PLAN_DETAILS,
    UP_DETAIL,
    "plan_details",
    plan_details.insert_absent,
)
MARKUP = LoadSpec(API_DOCUMENTS, responses.MARKUP, WP_MARKUP, "markup", markup.upsert)
