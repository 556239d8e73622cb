"""Parse the JSON columns of staging tables into typed arrays and report parse errors.

Each ``parse_*`` function preserves all rows and columns and adds the parsed arrays, reading only
the requested fields. An array that cannot be parsed is null, so it yields no elements.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from planloom.functions.expressions import literal, aliased_columns
from planloom.functions.json_text import (
    LeafType,
    is_valid_json,
    object_list_shape,
    parse_fields,
)
from planloom.functions.text import parse_integer
from planloom.operators.joins import union_all
from planloom.operators.reuse import evaluate_once
from planloom.schemas import (
    DISCIPLINES,
    STUDY_FIELDS,
    SU_WP,
    UP_DETAIL,
    WORK_PROGRAMS,
    TableSpec,
)


def parse_plans(work_programs: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add the parsed ``entries`` (``ap_isu_id``) and ``disciplines`` (``id`` and ``fields``)."""
    return evaluate_once(
        work_programs,
        entries=parse_fields(STUDY_FIELDS, object_list_shape("ap_isu_id")),
        disciplines=parse_fields(DISCIPLINES, object_list_shape("id", *fields)),
    )


def unit_contents(su_wp: DataFrame) -> DataFrame:
    """Deduplicate each unit's JSON, keeping the latest ``update_ts`` and a count of ``copies``.

    Every load repeats a unit's unchanged disciplines, and shuffling JSON text is cheaper than
    parsing it. Use this when the rows of individual loads are not needed.
    """
    aggregations = aliased_columns(update_ts="max(update_ts)", copies="count(*)")
    return su_wp.groupBy("fak_id", "wp_list").agg(*aggregations)


def parse_units(
    su_wp: DataFrame, fields: Sequence[str] = (), editor_fields: Sequence[str] = ()
) -> DataFrame:
    """Add a ``discipline`` struct: ``id``, ``fields``, ``editors`` (``id``, ``editor_fields``)."""
    (scalar_fields,) = object_list_shape("id", *fields)
    shape = {**scalar_fields, "editors": object_list_shape("id", *editor_fields)}
    return evaluate_once(su_wp, discipline=parse_fields("wp_list", shape))


def parse_plan_details(up_detail: DataFrame) -> DataFrame:
    """Add the parsed ``intakes`` (``year`` and ``qualification``)."""
    shape = object_list_shape("year", "qualification")
    return evaluate_once(up_detail, intakes=parse_fields(STUDY_FIELDS, shape))


def _not_integer_expr(text: str, sql_type: str = "BIGINT") -> str:
    return f"({text} IS NOT NULL AND {parse_integer(text, sql_type)} IS NULL)"


def _any_not_integer_expr(array_col: str, field: str, sql_type: str = "BIGINT") -> str:
    return f"exists({array_col}, e -> {_not_integer_expr(f'e.{field}', sql_type)})"


def _parse_error_expr(text: str, shape_mismatch: str, not_integer: str) -> str:
    return f"""CASE WHEN {text} IS NULL THEN NULL
                    WHEN {shape_mismatch} THEN IF({is_valid_json(text)}, 'wrong_shape', 'malformed')
                    WHEN {not_integer} THEN 'not_integer' END"""


_EDITORS_NOT_ARRAY = (
    "discipline.editors IS NULL"
    f" AND {parse_fields('wp_list', {'editors': LeafType.DIGITS})}.editors IS NOT NULL"
)

# SQL for the parse error reason (null if there is none), by staging table and JSON column.
PARSE_ERROR_EXPRS: Mapping[TableSpec, Mapping[str, str]] = {
    WORK_PROGRAMS: {
        STUDY_FIELDS: _parse_error_expr(
            STUDY_FIELDS,
            "entries IS NULL",
            _any_not_integer_expr("entries", "ap_isu_id"),
        ),
        DISCIPLINES: _parse_error_expr(
            DISCIPLINES,
            "disciplines IS NULL",
            _any_not_integer_expr("disciplines", "id"),
        ),
    },
    SU_WP: {
        "wp_list": _parse_error_expr(
            "wp_list",
            f"discipline IS NULL OR {_EDITORS_NOT_ARRAY}",
            f"{_not_integer_expr('discipline.id')} OR {_any_not_integer_expr('discipline.editors', 'id')}",
        )
    },
    UP_DETAIL: {
        STUDY_FIELDS: _parse_error_expr(
            STUDY_FIELDS,
            "intakes IS NULL",
            _any_not_integer_expr("intakes", "year", "INT"),
        )
    },
}

# Parsed arrays whose elements are dropped during loads unless they have an integer key.
_KEYED_LISTS = {
    WORK_PROGRAMS: {
        STUDY_FIELDS: ("entries", "ap_isu_id"),
        DISCIPLINES: ("disciplines", "id"),
    },
    SU_WP: {"wp_list.editors": ("discipline.editors", "id")},
}


def with_parse_errors(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``faults`` array with the name, error reason and raw text of each invalid column."""
    error_structs = ", ".join(
        f"struct({literal(column)} AS location, {reason} AS reason, {column} AS raw)"
        for column, reason in PARSE_ERROR_EXPRS[spec].items()
    )
    return evaluate_once(
        parsed_df, faults=f"filter(array({error_structs}), f -> f.reason IS NOT NULL)"
    )


def drop_raw_json(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``faults`` and drop the raw JSON columns, so only invalid JSON text is retained."""
    return with_parse_errors(parsed_df, spec).drop(*PARSE_ERROR_EXPRS[spec])


def extract_parse_errors(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode the ``faults`` of a staging table, deduplicated or not, into quarantine rows."""
    id_col = next(iter(spec.columns))
    return validated_df.selectExpr(
        f"{literal(spec.name)} AS source", f"{id_col} AS source_id", "inline(faults)"
    )


def is_quarantined(spec: TableSpec) -> str:
    """Build a SQL predicate for rows that :func:`build_quarantine_rows` reports. Needs ``faults``."""
    invalid_key_exprs = (
        f"exists({array_col}, e -> {parse_integer(f'e.{key}')} IS NULL)"
        for array_col, key in _KEYED_LISTS.get(spec, {}).values()
    )
    return f"coalesce({' OR '.join(['size(faults) > 0', *invalid_key_exprs])}, false)"


def build_quarantine_rows(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Union :func:`extract_parse_errors` with the elements that lack an integer key, by position.

    A null or missing key is not a parse error, but loads still drop the element.
    """
    quarantine_dfs = [extract_parse_errors(validated_df, spec)]
    for name, (array_col, key) in _KEYED_LISTS.get(spec, {}).items():
        exploded_df = validated_df.selectExpr(
            f"{next(iter(spec.columns))} AS source_id",
            f"posexplode({array_col}) AS (index, e)",
        )
        quarantine_dfs.append(
            exploded_df.filter(f"{parse_integer(f'e.{key}')} IS NULL").selectExpr(
                f"{literal(spec.name)} AS source",
                "source_id",
                f"concat('{name}, element ', index + 1) AS location",
                "'no_integer_id' AS reason",
                "to_json(e) AS raw",
            )
        )
    return union_all(*quarantine_dfs)
