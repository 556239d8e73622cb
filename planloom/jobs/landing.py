"""Land raw responses as JSON files and ingest them into typed tables and a quarantine table.

Each file has one response per line, with the body encoded as a JSON string. A malformed body
therefore cannot corrupt its file, and files are splittable across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal
from planloom.operators.joins import union_all
from planloom.operators.reuse import cached
from planloom.schemas import API_DOCUMENTS, API_PAGES, TableSpec, to_ddl, strings
from planloom.session import run_concurrently
from planloom.sources import responses
from planloom.sources.inputs import read_input
from planloom.sources.responses import (
    UNIT_DISCIPLINE,
    UNIT_LISTINGS,
    Endpoint,
    NestedJson,
)
from planloom.sources.warehouse import Warehouse

_FILE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Accepted unit records store their disciplines as a single JSON string.
_UNITS = replace(
    UNIT_LISTINGS,
    fields={
        **UNIT_LISTINGS.fields,
        "work_programs": NestedJson([UNIT_DISCIPLINE.usual]),
    },
)

# Maps each landing table to its declared endpoints and a fallback for unknown endpoints.
_ENDPOINTS = {
    API_PAGES: (responses.PAGED_ENDPOINTS, responses.GENERIC_PAGE),
    API_DOCUMENTS: (
        (_UNITS, responses.PLAN_DETAILS, responses.MARKUP),
        responses.GENERIC_DOCUMENT,
    ),
}

LANDING_RESULTS = TableSpec(
    "reports",
    "landing_verdicts",
    {
        "source_table": "STRING",
        "response_id": "BIGINT",
        **strings("endpoint", "verdict"),
        "n_records": "INT",
        "n_rejected": "INT",
    },
)


def accepted(endpoint: Endpoint) -> TableSpec:
    """Return the table spec for an endpoint's accepted records."""
    lineage_columns = {
        "response_id": "BIGINT",
        "run_date": "DATE",
        "fetched_at": "TIMESTAMP_NTZ",
    }
    fields = {
        name: "STRING" if isinstance(data_type, NestedJson) else data_type
        for name, data_type in endpoint.fields.items()
    }
    return TableSpec(
        "accepted", endpoint.name, {**lineage_columns, "pos": "INT", **fields}
    )


def land(rows: DataFrame, folder: str, spec: TableSpec) -> None:
    """Write responses as JSON to a new ``<folder>/<table>``, partitioned by endpoint and run date."""
    writer = rows.write.options(**_FILE_OPTIONS).partitionBy("endpoint", "run_date")
    writer.json(f"{folder}/{spec.name}")


def read_landed_responses(
    spark: SparkSession, folder: str, spec: TableSpec
) -> DataFrame:
    """Read landed responses, failing on a malformed line rather than dropping a response."""
    reader = spark.read.schema(to_ddl(spec.columns)).options(
        mode="FAILFAST", **_FILE_OPTIONS
    )
    # Partition paths cannot represent an empty string, so an empty endpoint is read back as null.
    return (
        reader.json(f"{folder}/{spec.name}")
        .fillna("", ["endpoint"])
        .select(*spec.columns)
    )


def ingest_landed_files(
    warehouse: Warehouse, folder: str, step: str | None = None
) -> None:
    """Append accepted records, rejected records and validation results to their tables."""
    writes, rejected_dfs, result_dfs = [], [], []
    with ExitStack() as stack:
        for spec, endpoint, responses_df in _read_by_endpoint(warehouse.spark, folder):
            parsed_df = stack.enter_context(
                cached(responses.with_verdict(responses_df, endpoint))
            )
            rejected_dfs.append(responses.rejects(parsed_df, endpoint))
            result_dfs.append(
                parsed_df.selectExpr(
                    f"{literal(spec.name)} AS source_table",
                    "response_id",
                    "endpoint",
                    "verdict",
                    "n_records",
                    "coalesce(array_size(candidates), 0) - n_records AS n_rejected",
                )
            )
            if endpoint in _ENDPOINTS[spec][0]:
                table = warehouse.table(accepted(endpoint))
                writes.append((table, responses.extract_records(parsed_df, endpoint)))
        writes.append((warehouse.quarantine("landing"), union_all(*rejected_dfs)))
        writes.append((warehouse.table(LANDING_RESULTS), union_all(*result_dfs)))
        run_concurrently(
            warehouse.spark,
            *(partial(target.append, df, step) for target, df in writes),
        )


def _read_by_endpoint(
    spark: SparkSession, folder: str
) -> Iterator[tuple[TableSpec, Endpoint, DataFrame]]:
    for spec, (declared_endpoints, fallback_endpoint) in _ENDPOINTS.items():
        landed_df = read_landed_responses(spark, folder, spec)
        for endpoint in declared_endpoints:
            yield spec, endpoint, endpoint.of(landed_df)
        endpoint_names = ", ".join(
            literal(endpoint.name) for endpoint in declared_endpoints
        )
        yield spec, fallback_endpoint, landed_df.filter(
            f"endpoint NOT IN ({endpoint_names})"
        )


def landing_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses as files, ingest them, and return each response's validation result."""
    warehouse = Warehouse.scratch(spark)
    folder = f"{warehouse.root}/files"
    run_concurrently(
        spark,
        *(
            partial(land, read_input(spark, data_dir, spec), folder, spec)
            for spec in _ENDPOINTS
        ),
    )
    ingest_landed_files(warehouse, folder)
    return warehouse.read(LANDING_RESULTS)
