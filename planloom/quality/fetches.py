"""Completeness and schema drift checks for paginated API fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.json_text import LeafType, parse_fields
from planloom.functions.text import parse_integer
from planloom.operators.joins import skew_join
from planloom.operators.reuse import evaluate_once, materialise, spread
from planloom.schemas import API_PAGES
from planloom.sources.inputs import read_input
from planloom.sources.responses import GENERIC_PAGE, PAGED_ENDPOINTS, with_verdict

# A fetch run over an endpoint with n records requests pages 1 to n // PAGE_SIZE + 1.
PAGE_SIZE = 10

_RUN_KEY = ["endpoint", "run_date", "run_id"]


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fetch run received all the pages and records declared by its first page."""
    pages = materialise(
        with_verdict(
            spread(read_input(spark, data_dir, API_PAGES)), GENERIC_PAGE
        ).selectExpr(
            "* EXCEPT (verdict, candidates, raw)",
            "verdict = 'ok' AS usable",
            f"transform(candidates, c -> {parse_integer('c.id')}) AS ids",
        )
    )
    first_page_expr = "min(struct(fetched_at, response_id, declared_count)) FILTER (WHERE usable AND page_no = 1)"
    runs = (
        pages.groupBy(*_RUN_KEY)
        .agg(
            *aliased_columns(
                head=first_page_expr,
                n_failed="count_if(NOT usable)",
                n_records="sum(n_records)",
            )
        )
        .selectExpr(
            "*",
            "IF(head.declared_count >= 0, head.declared_count, NULL) AS declared_count",
        )
        .selectExpr("*", f"declared_count DIV {PAGE_SIZE} + 1 AS expected_pages")
    )
    page_counts = (
        skew_join(
            pages.filter("usable"), runs.select(*_RUN_KEY, "expected_pages"), _RUN_KEY
        )
        .filter("page_no BETWEEN 1 AND expected_pages")
        .groupBy(*_RUN_KEY)
        .agg(*aliased_columns(n_pages="count(DISTINCT page_no)"))
    )
    id_counts = (
        pages.selectExpr(*_RUN_KEY, "explode_outer(ids) AS id")
        .groupBy(*_RUN_KEY)
        .agg(*aliased_columns(n_ids="count(DISTINCT id)"))
    )
    return (
        runs.join(page_counts, _RUN_KEY, "left")
        .join(id_counts, _RUN_KEY)
        .selectExpr(
            *_RUN_KEY,
            "declared_count",
            "expected_pages",
            "expected_pages - coalesce(n_pages, 0) AS missing_pages",
            "n_failed",
            "n_records",
            "n_ids",
        )
        .selectExpr(
            "*", "missing_pages <=> 0 AND n_ids <=> declared_count AS is_complete"
        )
    )


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-level record fields that are unknown to staging or missing from records."""
    endpoint_names = ", ".join(literal(endpoint.name) for endpoint in PAGED_ENDPOINTS)
    pages = spread(
        read_input(spark, data_dir, API_PAGES).filter(f"endpoint IN ({endpoint_names})")
    )
    page_expr = parse_fields("body", {"results": [LeafType.FIELDS]})
    candidates = pages.selectExpr(
        "endpoint", "run_date", f"explode({page_expr}.results) AS fields"
    )

    last_id_expr = (
        "try_element_at(filter(map_entries(fields), f -> f.key = 'id'), -1).value"
    )
    records = evaluate_once(candidates, id=last_id_expr).filter(
        f"{parse_integer('id')} IS NOT NULL"
    )
    date_aggs = {"first_date": "min(first_date)", "last_date": "max(last_date)"}
    # Nearly all records have the same fields, so compare each distinct schema only once.
    observed_schemas = (
        records.selectExpr(
            "endpoint",
            "map_keys(fields) AS present",
            "run_date AS first_date",
            "run_date AS last_date",
        )
        .groupBy("endpoint", "present")
        .agg(*aliased_columns(n_records="count(*)", **date_aggs))
    )
    when_clauses = " ".join(
        f"WHEN {literal(endpoint.name)} THEN array({', '.join(map(literal, endpoint.fields))})"
        for endpoint in PAGED_ENDPOINTS
    )
    return (
        observed_schemas.selectExpr(
            "*", f"CASE endpoint {when_clauses} END AS expected"
        )
        .selectExpr(
            "*",
            "explode(map('unknown', array_except(present, expected),"
            " 'missing', array_except(expected, present))) AS (drift, names)",
        )
        .selectExpr("*", "explode(names) AS field_name")
        .groupBy("endpoint", "field_name", "drift")
        .agg(*aliased_columns(n_records="sum(n_records)", **date_aggs))
    )
