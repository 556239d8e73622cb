"""Current metrics for every dashboard slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.functions.expressions import aliased_columns
from planloom.functions.text import parse_integer
from planloom.operators.joins import skew_join, union_all
from planloom.operators.picks import last_per_key
from planloom.schemas import (
    SU_WP,
    UP_DESCRIPTION,
    UP_DETAIL,
    WORK_PROGRAMS,
    WP_DETAIL,
    TableSpec,
    strings,
)
from planloom.sources import relations
from planloom.sources.inputs import read_inputs
from planloom.sources.staged import parse_units, unit_contents
from planloom.sources.warehouse import Warehouse

SLICE_SHARES = TableSpec(
    "cdm",
    "share_all_slices",
    {
        **strings("slice_name", "slice_value"),
        "n_disciplines": "BIGINT",
        "filled_share": "DOUBLE",
        "approved_share": "DOUBLE",
    },
    partition_by=("slice_name",),
)

DISCIPLINE_SKETCHES = TableSpec(
    "cdm",
    "discipline_sketches",
    {
        **strings("faculty_name", "selection_year"),
        "n_entries": "BIGINT",
        "sketch": "BINARY",
    },
)

# Log2 of the HyperLogLog bucket count: about 8 KB per sketch at most, standard error under 1%.
SKETCH_PRECISION = 14


def unit_slices(su_wp: DataFrame) -> DataFrame:
    """Return the ``unit`` and ``editor`` slices of each ``wp_id``."""
    return parsed_unit_slices(parse_units(unit_contents(su_wp)))


def parsed_unit_slices(parsed_units: DataFrame) -> DataFrame:
    """Build :func:`unit_slices` from already parsed unit contents."""
    editor_ids_expr = f"transform(discipline.editors.id, e -> {parse_integer('e')})"
    return (
        parsed_units.selectExpr(
            f"{parse_integer('discipline.id')} AS wp_id",
            f"stack(2, 'unit', array(fak_id), 'editor', {editor_ids_expr}) AS (slice_name, ids)",
        )
        .selectExpr(
            "wp_id", "slice_name", "explode(CAST(ids AS ARRAY<STRING>)) AS slice_value"
        )
        .dropna()
        .distinct()
    )


def build_entry_slices(intakes: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the ``level``, ``faculty``, ``year`` and ``programme`` slices of each ``up_id``."""
    level_slices = intakes.selectExpr(
        "up_id", "'level' AS slice_name", "qualification AS slice_value"
    )
    registry_slices = entries.selectExpr(
        "up_id",
        "stack(3, 'faculty', faculty_name, 'year', selection_year,"
        " 'programme', concat(edu_program_id, ':', selection_year)) AS (slice_name, slice_value)",
    )
    return union_all(level_slices.distinct(), registry_slices).dropna()


def slice_shares(
    standings: DataFrame,
    units: DataFrame,
    links: DataFrame,
    intakes: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Compute current shares for :func:`unit_slices`, :func:`build_entry_slices` and ``all``."""
    memberships = union_all(
        units,
        relations.get_slice_disciplines(links, build_entry_slices(intakes, entries)),
    )
    # The join implies this filter for only one branch. Applying it to both lets them share a scan.
    valid_statuses = standings.filter("wp_id IS NOT NULL")
    latest_statuses = last_per_key(valid_statuses, ["wp_id"], relations.STATUS_ORDER)
    agg_exprs = aliased_columns(
        n_disciplines="count(*)",
        filled_share="count_if(filled) / count(*)",
        approved_share="count_if(approved) / count(*)",
    )
    slice_statuses = union_all(
        skew_join(memberships, latest_statuses, ["wp_id"]),
        latest_statuses.selectExpr("*", "'all' AS slice_name"),
    )
    return slice_statuses.groupBy("slice_name", "slice_value").agg(*agg_exprs)


def staged_slice_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`slice_shares` from the inputs in ``data_dir``."""
    wp_detail, su_wp, work_programs, up_detail, up_description = read_inputs(
        spark, data_dir, WP_DETAIL, SU_WP, WORK_PROGRAMS, UP_DETAIL, UP_DESCRIPTION
    )
    return slice_shares(
        relations.standings(wp_detail),
        unit_slices(su_wp),
        relations.get_entry_disciplines(work_programs),
        relations.entry_intakes(up_detail),
        relations.registry_entries(up_description),
    )


def share_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current annotation and approval shares of every slice.

    The table is partitioned by ``slice_name``, so a dashboard reads only the partition it shows.
    """
    table = Warehouse.scratch(spark).table(SLICE_SHARES)
    return table.read(table.replace(staged_slice_shares(spark, data_dir)))


def discipline_sketches(
    work_programs: DataFrame, up_description: DataFrame
) -> DataFrame:
    """Count non-empty entries and build a discipline HLL sketch per faculty and intake year."""
    entries = up_description.selectExpr("id AS up_id", "faculty_name", "selection_year")
    # Add one null-discipline row per entry to count the entries. The sketch ignores nulls.
    entry_disciplines = (
        relations.get_entry_contents(work_programs)
        .filter("size(wp_ids) > 0")
        .selectExpr("up_id", "explode(array_append(wp_ids, NULL)) AS wp_id")
        .distinct()
    )
    agg_exprs = aliased_columns(
        n_entries="count_if(wp_id IS NULL)",
        sketch=f"hll_sketch_agg(wp_id, {SKETCH_PRECISION})",
    )
    grouped = skew_join(entry_disciplines, entries, ["up_id"]).groupBy(
        "faculty_name", "selection_year"
    )
    return grouped.agg(*agg_exprs)


def rollup_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct disciplines at all four grains.

    Each entry belongs to exactly one group, so entry counts are additive.
    """
    agg_exprs = aliased_columns(
        grain="array('faculty_year', 'faculty', 'year', 'all')[INT(grouping_id())]",
        n_entries="sum(n_entries)",
        approx_disciplines="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    subtotals = sketches.cube("faculty_name", "selection_year").agg(*agg_exprs)
    return subtotals.selectExpr("grain", "* EXCEPT (grain)")


def approx_distinct_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct disciplines per faculty and intake year, with subtotals."""
    inputs = read_inputs(spark, data_dir, WORK_PROGRAMS, UP_DESCRIPTION)
    table = Warehouse.scratch(spark).table(DISCIPLINE_SKETCHES)
    return rollup_sketches(table.read(table.replace(discipline_sketches(*inputs))))
