"""Full refresh of ``stg.practice``. The source API does not provide history for practices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.schemas import API_PAGES, PRACTICE
from planloom.sources.inputs import read_input
from planloom.sources.responses import PRACTICES, filter_latest_run_date
from planloom.sources.warehouse import Commit, Warehouse
from planloom.staging.intake import Batch, ingest_responses

PRACTICE_ROWS = PRACTICE.with_columns(
    fetched_at="TIMESTAMP_NTZ", response_id="BIGINT", pos="INT"
)


def reload(warehouse: Warehouse, pages: DataFrame, batch: Batch = Batch()) -> Commit:
    """Overwrite the table with the practice records in ``pages``, without deduplicating."""

    def write_records(practice_records: DataFrame) -> Commit:
        return warehouse.table(PRACTICE_ROWS).replace(practice_records, batch.step)

    return ingest_responses(
        pages, PRACTICES, warehouse.quarantine("practice"), batch, write_records
    )


def reload_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the practice table with the latest run date's records and return it."""
    warehouse = Warehouse.scratch(spark)
    reload(
        warehouse,
        filter_latest_run_date(PRACTICES.of(read_input(spark, data_dir, API_PAGES))),
    )
    return warehouse.read(PRACTICE_ROWS).selectExpr(
        "response_id", "pos", *PRACTICE.columns
    )
