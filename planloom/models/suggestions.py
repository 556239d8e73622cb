"""Recommend additional disciplines for a plan based on the disciplines in its peer groups.

Each plan belongs to several peer groups: by its programme, field of study and faculty in the
registry, and by MinHash signatures of its disciplines, which are more likely to collide for similar
plans. Given that ``k`` of a plan's ``n`` peers in a group teach a discipline, the probability that
the plan also teaches it is estimated by leave-one-out over all plans.

All statistics are per-group counts, which avoids pairwise joins of plans or disciplines.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from planloom.functions.expressions import literal, aliased_columns
from planloom.operators.joins import skew_join, union_all
from planloom.operators.reuse import (
    evaluate_once,
    materialise,
    materialise_with_metrics,
)
from planloom.schemas import DISCIPLINES, STUDY_FIELDS, UP_DESCRIPTION, WORK_PROGRAMS
from planloom.session import (
    SHUFFLE_PARTITIONS_CONF,
    get_target_parallelism,
    temporary_settings,
)
from planloom.sources.inputs import read_inputs
from planloom.sources.relations import distinct_ids_expr, get_latest_plans

N_SUGGESTIONS = 5

REGISTRY_GROUPS = {
    "programme": "edu_program_id",
    "field of study": "direction_id",
    "faculty": "faculty_name",
}

# MinHash LSH parameters per content group type: (hashes per band, number of bands). A plan belongs
# to one group per band.
CONTENT_GROUPS = {"related plans": (1, 4), "similar plans": (2, 8)}

# Target number of (group member, discipline) pairs per task.
PAIRS_PER_TASK = 500_000

_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def get_current_plans(work_programs: DataFrame) -> DataFrame:
    """Return each ``plan_id`` with the ``wp_ids`` and ``up_ids`` of its latest version."""
    id_exprs = {
        "wp_ids": distinct_ids_expr(DISCIPLINES),
        "up_ids": distinct_ids_expr(STUDY_FIELDS, "ap_isu_id"),
    }
    return evaluate_once(get_latest_plans(work_programs), **id_exprs).selectExpr(
        "id AS plan_id", *id_exprs
    )


def build_peer_groups(plans: DataFrame, up_description: DataFrame) -> DataFrame:
    """Return one row per plan and peer group, identified by ``basis`` and hashed ``group_key``."""

    def minhash_exprs(band_size: int, band: int) -> str:
        seeds = (f"{band_size}, {band}, {row}" for row in range(band_size))
        return ", ".join(
            f"array_min(transform(wp_ids, i -> xxhash64(i, {seed})))" for seed in seeds
        )

    def stack_expr(group_exprs: list[str]) -> str:
        return (
            f"stack({len(group_exprs)}, {', '.join(group_exprs)}) AS (basis, group_key)"
        )

    content_exprs = [
        f"{literal(basis)}, IF(size(wp_ids) > 0, xxhash64({minhash_exprs(band_size, band)}), NULL)"
        for basis, (band_size, n_bands) in CONTENT_GROUPS.items()
        for band in range(n_bands)
    ]
    registry_exprs = [
        f"{literal(basis)}, IF({column} IS NULL, NULL, xxhash64({column}))"
        for basis, column in REGISTRY_GROUPS.items()
    ]
    registered_plans = skew_join(
        plans.selectExpr("*", "explode(up_ids) AS id"), up_description, ["id"]
    )
    return union_all(
        plans.selectExpr(
            "plan_id", "wp_ids", stack_expr(["'all plans', 0L", *content_exprs])
        ),
        registered_plans.selectExpr(
            "plan_id", "wp_ids", stack_expr(registry_exprs)
        ).distinct(),
    ).filter("group_key IS NOT NULL")


def group_support(members: DataFrame) -> DataFrame:
    """Count the plans that teach each discipline (``n_teaching``) in each peer group.

    Also returns the group's number of non-empty plans (``n_peers``) and maximum plan size
    (``largest``).
    """
    group_cols = ["basis", "group_key"]
    size_aggs = aliased_columns(n_peers="count(*)", largest="max(size(wp_ids))")
    group_sizes = (
        members.filter("size(wp_ids) > 0").groupBy(*group_cols).agg(*size_aggs)
    )
    discipline_counts = (
        members.selectExpr(*group_cols, "explode(wp_ids) AS wp_id")
        .groupBy(*group_cols, "wp_id")
        .agg(*aliased_columns(n_teaching="count(*)"))
    )
    return skew_join(discipline_counts, group_sizes, group_cols)


def estimate_scores(support: DataFrame) -> DataFrame:
    """Add ``score``, the estimated probability that a plan teaches the discipline.

    Rates are estimated per group type, group size bucket and support bucket.
    """

    def evidence_expr(n_teaching: str, n_peers: str) -> str:
        support_bucket = f"floor(10 * try_divide({n_teaching}, {n_peers}))"
        return f"struct(floor(log2({n_peers})) AS size_class, {support_bucket} AS support_class)"

    # Leave-one-out: a plan that teaches the discipline is excluded from its own n_teaching.
    outcomes = support.selectExpr(
        "basis",
        f"""stack(2, {evidence_expr("n_teaching - 1", "n_peers - 1")}, n_teaching, 0L,
                     {evidence_expr("n_teaching", "n_peers - 1")}, 0L, n_peers - n_teaching)
            AS (evidence, hits, misses)""",
    )
    # Safe to broadcast: at most 64 size classes by 21 support classes per group type.
    hit_rates = outcomes.groupBy("basis", "evidence").agg(
        *aliased_columns(hits="sum(hits)", trials="sum(hits + misses)")
    )
    # Smooth rates with few trials by adding the group's own share as one pseudo-observation.
    prior_expr = "n_teaching / (n_peers + 1)"
    score_expr = (
        f"coalesce((hits + {prior_expr}) / (trials + 1), {prior_expr}) AS score"
    )
    return (
        support.selectExpr("*", f"{evidence_expr('n_teaching', 'n_peers')} AS evidence")
        .join(broadcast(hit_rates), ["basis", "evidence"], "left")
        .selectExpr(*support.columns, score_expr)
    )


def select_top_candidates(scored: DataFrame, n: int) -> DataFrame:
    """Return the top ``n + largest`` disciplines per group.

    The extra ``largest`` rows leave room for ``n`` candidates after a plan's own disciplines are
    excluded. Groups are ranked in salted partitions first, so no single task sorts every discipline.
    """
    for salt in (
        f", pmod(xxhash64(wp_id), {get_target_parallelism(scored.sparkSession)})",
        "",
    ):
        window = f"PARTITION BY basis, group_key{salt} ORDER BY score DESC, wp_id"
        ranked = scored.selectExpr("*", f"row_number() OVER ({window}) AS place")
        scored = ranked.filter(f"place <= {n} + largest").drop("place")
    return scored


def suggest_disciplines(
    plans: DataFrame, up_description: DataFrame, n: int = N_SUGGESTIONS
) -> DataFrame:
    """Return each plan's top ``n`` missing disciplines, with the peer group behind each score.

    The stored id arrays are tiny compared with the counts derived from them, so the partition count
    is based on the total number of array elements rather than on file or shuffle size.
    """
    spark = plans.sparkSession
    members, metrics = materialise_with_metrics(
        build_peer_groups(materialise(plans), up_description),
        n_pairs="sum(array_size(wp_ids))",
    )
    n_tasks = ceil((metrics["n_pairs"] or 0) / PAIRS_PER_TASK)
    n_partitions = max(spark.sparkContext.defaultParallelism, n_tasks)
    with temporary_settings(
        spark,
        {
            SHUFFLE_PARTITIONS_CONF: str(n_partitions),
            _COALESCE_PARTITIONS_CONF: "false",
        },
    ):
        support = materialise(
            group_support(members.repartition(n_partitions, "plan_id", "group_key"))
        )
        return materialise(_rank_missing_disciplines(members, support, n))


def _rank_missing_disciplines(
    members: DataFrame, support: DataFrame, n: int
) -> DataFrame:
    candidate_expr = "struct(-score AS cost, wp_id, basis, n_teaching, n_peers)"
    candidates = (
        select_top_candidates(estimate_scores(support), n)
        .groupBy("basis", "group_key")
        .agg(*aliased_columns(offers=f"sort_array(collect_list({candidate_expr}))"))
    )
    # A discipline takes its maximum score across groups, so each group's top n is sufficient.
    missing_ids_expr = f"slice(array_except(slice(offers, 1, {n} + size(wp_ids)).wp_id, wp_ids), 1, {n})"
    group_top_n_expr = f"transform({missing_ids_expr}, i -> offers[INT(array_position(offers.wp_id, i)) - 1])"
    deduplicate_expr = (
        "filter(offers, (o, i) -> array_position(offers.wp_id, o.wp_id) = i + 1)"
    )
    return (
        skew_join(members, candidates, ["basis", "group_key"])
        .groupBy("plan_id")
        .agg(
            *aliased_columns(
                offers=f"sort_array(flatten(collect_list({group_top_n_expr})))"
            )
        )
        .selectExpr(
            "plan_id", f"posexplode(slice({deduplicate_expr}, 1, {n})) AS (index, o)"
        )
        .selectExpr("plan_id", "index + 1 AS rank", "o.*", "-o.cost AS score")
        .drop("cost")
    )


def discipline_suggestions(
    spark: SparkSession, data_dir: str, n: int = N_SUGGESTIONS
) -> DataFrame:
    """Suggest additional disciplines for every plan, with scores and supporting evidence."""
    work_programs, up_description = read_inputs(
        spark, data_dir, WORK_PROGRAMS, UP_DESCRIPTION
    )
    return suggest_disciplines(get_current_plans(work_programs), up_description, n)
