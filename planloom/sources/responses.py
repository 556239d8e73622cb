"""Parse source API responses into typed records and rejected rows.

A response body has one of three layouts: a *page* is an object with a ``results`` array, a
*listing* is a bare array, and a *document* is a single object. The array elements, or the single
object, are the *candidates*. Candidates with an integer ``id`` are valid *records*.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum, auto

from pyspark.sql import DataFrame

from planloom.functions.expressions import literal
from planloom.functions.json_text import (
    LeafType,
    Shape,
    canonicalize,
    is_valid_json,
    object_list_shape,
    parse_fields,
)
from planloom.functions.text import parse_decimal, parse_integer
from planloom.operators.joins import union_all
from planloom.operators.reuse import evaluate_once
from planloom.schemas import (
    DISCIPLINE_ATTRIBUTES,
    DISCIPLINES,
    EDITOR_ATTRIBUTES,
    PRACTICE_SCALAR_COLUMNS,
    STUDY_FIELDS,
    strings,
)

# Sort columns that order records by arrival.
ARRIVAL_ORDER = ("fetched_at", "response_id", "pos")

# Sort columns for nightly loads. Run date comes first so a late retry cannot override a newer run.
RUN_DATE_ORDER = ("run_date", *ARRIVAL_ORDER)

# Metadata columns stored on upserted rows so they can be compared in either sort order.
ARRIVAL_COLUMNS = dict(zip(RUN_DATE_ORDER, ("DATE", "TIMESTAMP_NTZ", "BIGINT", "INT")))


class ResponseLayout(Enum):
    """The top-level JSON structure of a response body."""

    PAGE = auto()
    LISTING = auto()
    DOCUMENT = auto()


@dataclass(frozen=True)
class NestedJson:
    """A field type stored as canonical JSON text, where ``usual`` is the expected shape."""

    usual: Shape


# The expected shapes define the canonical key order, so changing one invalidates stored digests.
ENTRY_LIST = NestedJson(object_list_shape("ap_isu_id", "title"))
DISCIPLINE_LIST = NestedJson(object_list_shape("id", *DISCIPLINE_ATTRIBUTES))
INTAKE_LIST = NestedJson(object_list_shape("year", "qualification"))
TOPIC_LIST = NestedJson(object_list_shape("id", "name"))
SCALAR_LIST = NestedJson([LeafType.TEXT])
UNIT_DISCIPLINE = NestedJson(
    {
        **dict.fromkeys(("id", "title", "discipline_code"), LeafType.TEXT),
        "editors": object_list_shape("id", *EDITOR_ATTRIBUTES),
    }
)


@dataclass(frozen=True)
class Endpoint:
    """The declared schema of an endpoint: its layout and the type of each record field.

    A field type is a SQL type name, a :class:`NestedJson`, or a list shape to parse into an array.
    """

    name: str
    layout: ResponseLayout
    fields: Mapping[str, str | NestedJson | list]

    def of(self, responses: DataFrame) -> DataFrame:
        """Filter ``responses`` to this endpoint."""
        return responses.filter(f"endpoint = {literal(self.name)}")

    def only(self, *field_names: str) -> Endpoint:
        """Return a copy with only ``id`` and the given fields, which is much faster to parse."""
        return replace(
            self, fields={name: self.fields[name] for name in ("id", *field_names)}
        )


PLANS = Endpoint(
    "plans",
    ResponseLayout.PAGE,
    {"id": "BIGINT", STUDY_FIELDS: ENTRY_LIST, DISCIPLINES: DISCIPLINE_LIST},
)
PRACTICES = Endpoint(
    "practice",
    ResponseLayout.PAGE,
    {
        "id": "BIGINT",
        **strings(*PRACTICE_SCALAR_COLUMNS),
        "editors": SCALAR_LIST,
        "bibliographic_reference": SCALAR_LIST,
        "prerequisites": TOPIC_LIST,
        "outcomes": TOPIC_LIST,
    },
)
TOOLS = Endpoint(
    "tools",
    ResponseLayout.PAGE,
    {
        "id": "BIGINT",
        **strings("type", "name", "description"),
        "check_point": "BOOLEAN",
        "deadline": "INT",
        "semester": "INT",
        "min": "DECIMAL(9,2)",
        "max": "DECIMAL(9,2)",
        **strings("descipline_sections", "evaluation_criteria"),
        "wp_id": "BIGINT",
    },
)
UNIT_LISTINGS = Endpoint(
    "units",
    ResponseLayout.LISTING,
    {"id": "BIGINT", "title": "STRING", "work_programs": [LeafType.JSON]},
)
PLAN_DETAILS = Endpoint(
    "plan_detail",
    ResponseLayout.DOCUMENT,
    {
        "id": "BIGINT",
        "ap_isu_id": "BIGINT",
        "on_check": "STRING",
        "laboriousness": "INT",
        STUDY_FIELDS: INTAKE_LIST,
    },
)
MARKUP = Endpoint(
    "markup",
    ResponseLayout.DOCUMENT,
    {
        "id": "BIGINT",
        "title": "STRING",
        "discipline_code": "BIGINT",
        "prerequisites": TOPIC_LIST,
        "outcomes": TOPIC_LIST,
    },
)
PAGED_ENDPOINTS = (PLANS, PRACTICES, TOOLS)

# Minimal schemas that apply to a page or document from any endpoint.
GENERIC_PAGE = Endpoint("other_pages", ResponseLayout.PAGE, {"id": "BIGINT"})
GENERIC_DOCUMENT = Endpoint(
    "other_documents", ResponseLayout.DOCUMENT, {"id": "BIGINT"}
)


def list_run_dates(*responses: DataFrame) -> list[date]:
    """Return the distinct run dates, ascending. Safe to collect: there is at most one per day."""
    run_dates_df = union_all(*(df.select("run_date") for df in responses)).distinct()
    return sorted(row.run_date for row in run_dates_df.collect())


def filter_by_run_date(responses: DataFrame, run_date: date) -> DataFrame:
    """Return the responses fetched for the given run date."""
    return responses.filter(f"run_date = {literal(run_date)}")


def filter_latest_run_date(responses: DataFrame) -> DataFrame:
    """Filter to the latest run date, which is collected first so that the scan can skip files."""
    latest_run_date = responses.selectExpr("max(run_date)").first()[0]
    return (
        filter_by_run_date(responses, latest_run_date) if latest_run_date else responses
    )


def with_verdict(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse each ``body`` once and replace it with its parse status and contents.

    ``verdict`` is ``empty``, ``malformed``, ``wrong_shape`` or ``ok``. A valid body populates
    ``candidates``, ``n_records`` and, for a page, ``declared_count``. An invalid body is
    preserved in ``raw``.
    """
    record_shape = {
        name: _get_field_shape(field_type)
        for name, field_type in endpoint.fields.items()
    }
    body_shape, candidates_expr = {
        ResponseLayout.PAGE: (
            {"count": LeafType.DIGITS, "results": [record_shape]},
            "content.results",
        ),
        ResponseLayout.LISTING: ([record_shape], "content"),
        ResponseLayout.DOCUMENT: (
            record_shape,
            f"IF({_has_id_expr('content')}, array(content), NULL)",
        ),
    }[endpoint.layout]
    count_expr = (
        parse_integer("content.count")
        if endpoint.layout is ResponseLayout.PAGE
        else "NULL"
    )
    return evaluate_once(
        responses, content=parse_fields("body", body_shape)
    ).selectExpr(
        "* EXCEPT (body, content)",
        f"""CASE WHEN {candidates_expr} IS NOT NULL THEN 'ok'
                 WHEN body IS NULL OR body = '' THEN 'empty'
                 WHEN {is_valid_json('body')} THEN 'wrong_shape'
                 ELSE 'malformed' END AS verdict""",
        f"{candidates_expr} AS candidates",
        f"coalesce(array_size(filter({candidates_expr}, c -> {_has_id_expr('c')})), 0) AS n_records",
        f"CAST({count_expr} AS BIGINT) AS declared_count",
        f"IF({candidates_expr} IS NULL, body, NULL) AS raw",
    )


def extract_records(parsed_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode the output of :func:`with_verdict` into typed records with a 1-based ``pos``."""
    field_exprs = (
        f"{_cast_field_expr(f'c.{name}', field_type)} AS {name}"
        for name, field_type in endpoint.fields.items()
    )
    return (
        _explode_candidates(parsed_df)
        .filter(_has_id_expr("c"))
        .selectExpr(
            "* EXCEPT (verdict, n_records, declared_count, raw, c)", *field_exprs
        )
    )


def read_records(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse one endpoint's records, for callers that do not need the rejected rows."""
    return extract_records(with_verdict(endpoint.of(responses), endpoint), endpoint)


def rejects(parsed_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Build quarantine rows from the output of :func:`with_verdict`.

    Reports invalid bodies, candidates without an integer id, and values that cannot be cast to
    their field type. A record with a failed cast is still loaded, with that field set to null.
    """

    def build_error_expr(condition: str, location: str, reason: str, raw: str) -> str:
        struct_expr = (
            f"struct({location} AS location, {reason} AS reason, {raw} AS raw)"
        )
        return f"IF({condition}, {struct_expr}, NULL)"

    error_exprs = [
        build_error_expr("verdict <> 'ok'", "'body'", "verdict", "raw"),
        build_error_expr(
            f"pos IS NOT NULL AND NOT {_has_id_expr('c')}",
            "concat('element ', pos)",
            "'no_integer_id'",
            "to_json(c)",
        ),
    ]
    for name, field_type in endpoint.fields.items():
        if name != "id" and _get_field_shape(field_type) in (
            LeafType.DIGITS,
            LeafType.VARIANT,
        ):
            raw_value = f"STRING(c.{name})"
            cast_failed = f"{raw_value} IS NOT NULL AND {_cast_field_expr(f'c.{name}', field_type)} IS NULL"
            location = f"concat('element ', pos, ', {name}')"
            error_exprs.append(
                build_error_expr(
                    f"{cast_failed} AND {_has_id_expr('c')}",
                    location,
                    "'not_convertible'",
                    raw_value,
                )
            )
    return (
        _explode_candidates(parsed_df)
        .selectExpr(
            "endpoint AS source",
            "response_id AS source_id",
            f"explode(array({', '.join(error_exprs)})) AS finding",
        )
        .filter("finding IS NOT NULL")
        .select("source", "source_id", "finding.*")
    )


def _explode_candidates(parsed_df: DataFrame) -> DataFrame:
    """Return one row per candidate ``c``. A response with none gets one row with a null ``pos``."""
    return parsed_df.selectExpr(
        "* EXCEPT (candidates)", "posexplode_outer(candidates) AS (index, c)"
    ).selectExpr("* EXCEPT (index)", "index + 1 AS pos")


def _has_id_expr(candidate: str) -> str:
    return f"({parse_integer(f'{candidate}.id')} IS NOT NULL)"


def _get_field_shape(field_type: str | NestedJson | list) -> Shape:
    """Return the shape used to parse a field of this type from the body."""
    if isinstance(field_type, NestedJson):
        return LeafType.JSON
    if isinstance(field_type, list):
        return field_type
    return {
        "STRING": LeafType.TEXT,
        "INT": LeafType.DIGITS,
        "BIGINT": LeafType.DIGITS,
    }.get(field_type, LeafType.VARIANT)


def _cast_field_expr(field_expr: str, field_type: str | NestedJson | list) -> str:
    """Build the SQL expression that converts a parsed field to its declared type."""
    if isinstance(field_type, NestedJson):
        return canonicalize(field_expr, field_type.usual, is_leaf=True)
    if isinstance(field_type, list) or field_type == "STRING":
        return field_expr
    if field_type == "BOOLEAN":
        return f"IF(schema_of_variant({field_expr}) = 'BOOLEAN', BOOLEAN({field_expr}), NULL)"
    return (
        parse_integer(field_expr, field_type)
        if field_type in ("INT", "BIGINT")
        else parse_decimal(f"STRING({field_expr})", field_type)
    )
