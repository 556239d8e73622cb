"""The contents of plans as flat rows, as nested documents, and compared with each other."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Observation, SparkSession

from planloom.functions.expressions import aliased_columns
from planloom.operators.constraints import ConstraintError
from planloom.operators.joins import skew_join
from planloom.operators.set_similarity import find_similar_sets
from planloom.schemas import DISCIPLINE_ATTRIBUTES, SU_WP, WORK_PROGRAMS
from planloom.session import new_scratch_path
from planloom.sources import relations
from planloom.sources.inputs import read_input, read_inputs

DOCUMENT_SCHEMA = (
    "up_id BIGINT, disciplines ARRAY<STRUCT<id: BIGINT, editors: ARRAY<BIGINT>>>"
)

# Two plans are similar if they share at least this fraction, and this number, of their disciplines.
MIN_SIMILARITY = Fraction(4, 5)
MIN_SHARED = 5

_CONTROL_TOTALS = {
    "n_documents": "count(*)",
    "n_disciplines": "sum(size(disciplines))",
    "n_editor_links": "sum(size(flatten(disciplines.editors)))",
}


def plan_documents(work_programs: DataFrame, su_wp: DataFrame) -> DataFrame:
    """Build one nested row per registry entry with its disciplines and editors, sorted by id."""
    editors = (
        relations.get_discipline_editors(su_wp)
        .groupBy("wp_id")
        .agg(*aliased_columns(editors="sort_array(collect_list(editor_id))"))
    )
    discipline_struct = "struct(wp_id AS id, coalesce(editors, array()) AS editors)"
    return (
        skew_join(
            relations.get_entry_disciplines(work_programs), editors, ["wp_id"], "left"
        )
        .groupBy("up_id")
        .agg(
            *aliased_columns(
                disciplines=f"sort_array(collect_list({discipline_struct}))"
            )
        )
    )


def export_documents(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write documents to a new directory as JSON Lines and return them as read back.

    Raises :class:`ConstraintError` if the control totals read back differ from those written.
    """
    write_metrics = Observation()
    documents.observe(write_metrics, *aliased_columns(**_CONTROL_TOTALS)).write.json(
        output_dir
    )
    stored_df = documents.sparkSession.read.json(
        output_dir, DOCUMENT_SCHEMA, mode="FAILFAST"
    )
    read_metrics = (
        stored_df.select(*aliased_columns(**_CONTROL_TOTALS)).first().asDict()
    )
    if read_metrics != write_metrics.get:
        raise ConstraintError(
            f"wrote {write_metrics.get} to {output_dir} but read back {read_metrics}"
        )
    return stored_df


def plan_disciplines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every stored plan version into typed rows, one per listed discipline."""
    work_programs = read_input(spark, data_dir, WORK_PROGRAMS)
    return relations.explode_plan_disciplines(work_programs, *DISCIPLINE_ATTRIBUTES)


def export_plan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per registry entry, and return each with its counts."""
    documents = plan_documents(*read_inputs(spark, data_dir, WORK_PROGRAMS, SU_WP))
    return export_documents(
        documents, new_scratch_path(spark, "plan_documents")
    ).selectExpr(
        "up_id",
        "size(disciplines) AS n_disciplines",
        "size(array_distinct(flatten(disciplines.editors))) AS n_editors",
        "to_json(struct(up_id, disciplines)) AS document",
    )


def similar_plans(
    spark: SparkSession,
    data_dir: str,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_shared: int = MIN_SHARED,
) -> DataFrame:
    """Find all pairs of plans whose latest versions have nearly the same set of disciplines."""
    contents = relations.get_plan_contents(read_input(spark, data_dir, WORK_PROGRAMS))
    pairs = find_similar_sets(contents.toDF("id", "items"), min_similarity, min_shared)
    return pairs.withColumnsRenamed({"id_a": "plan_a", "id_b": "plan_b"})
