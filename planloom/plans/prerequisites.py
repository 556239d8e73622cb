"""Order each plan's disciplines by their prerequisites and find unmet prerequisites."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from planloom.functions.expressions import aliased_columns
from planloom.operators.joins import skew_join
from planloom.operators.picks import top_per_key
from planloom.operators.reuse import materialise
from planloom.schemas import WORK_PROGRAMS, WP_MARKUP
from planloom.sources.inputs import read_inputs
from planloom.sources.relations import get_discipline_topics, get_plan_contents

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Topics = Sequence[Sequence[int]]


def get_plan_topics(work_programs: DataFrame, topics: DataFrame) -> DataFrame:
    """Return each plan's current disciplines with the topics they require and teach.

    A plan's rows all come from one stored array, so collecting them is bounded by one input row.
    """
    plan_disciplines = get_plan_contents(work_programs).selectExpr(
        "plan_id", "explode(wp_ids) AS wp_id"
    )
    return skew_join(plan_disciplines, topics, ["wp_id"], "left").selectExpr(
        "plan_id",
        "wp_id",
        "coalesce(needs, array()) AS needs",
        "coalesce(teaches, array()) AS teaches",
    )


def earliest_stages(needs: Topics, teaches: Topics) -> list[int | None]:
    """Return the earliest stage of each discipline in a plan, or None if a cycle blocks it."""
    provider_counts = Counter(topic for topics in teaches for topic in topics)
    dependents_by_topic = defaultdict(list)
    unmet_counts = []
    for index, (required, taught) in enumerate(zip(needs, map(set, teaches))):
        dependencies = [
            topic for topic in required if provider_counts[topic] > (topic in taught)
        ]
        unmet_counts.append(len(dependencies))
        for topic in dependencies:
            dependents_by_topic[topic].append(index)

    stages = [None if n_unmet else 1 for n_unmet in unmet_counts]
    queue = [index for index, stage in enumerate(stages) if stage]
    for provider in queue:
        for topic in teaches[provider]:
            for index in dependents_by_topic.pop(topic, ()):
                unmet_counts[index] -= 1
                if not unmet_counts[index]:
                    stages[index] = stages[provider] + 1
                    queue.append(index)
    return stages


def _compute_plan_stages(needs: pa.Array, teaches: pa.Array) -> pa.Array:
    stages = map(earliest_stages, needs.to_pylist(), teaches.to_pylist())
    return pa.array(stages, pa.list_(pa.int32()))


def study_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each plan's disciplines to the earliest stages that their prerequisites allow.

    Topics that no other discipline in the plan teaches are ignored, and disciplines blocked by a
    dependency cycle get a null stage. Dependency chains can be any length, so each plan is
    topologically sorted in a UDF instead of with iterative joins.
    """
    work_programs, wp_markup = read_inputs(spark, data_dir, WORK_PROGRAMS, WP_MARKUP)
    stages_udf = arrow_udf(_compute_plan_stages, "ARRAY<INT>")
    return (
        get_plan_topics(work_programs, get_discipline_topics(wp_markup))
        .groupBy("plan_id")
        .agg(*aliased_columns(discipline="collect_list(struct(wp_id, needs, teaches))"))
        .withColumn("stage", stages_udf("discipline.needs", "discipline.teaches"))
        .selectExpr("plan_id", "inline(arrays_zip(discipline, stage))")
        .selectExpr("plan_id", "discipline.wp_id", "stage")
    )


def unmet_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topics that a discipline requires but no other discipline in its plan teaches.

    Each row includes the number of other disciplines overall that teach the topic, and suggests
    the one with the lowest id.
    """
    work_programs, wp_markup = read_inputs(spark, data_dir, WORK_PROGRAMS, WP_MARKUP)
    topics = materialise(get_discipline_topics(wp_markup))
    unmet = (
        get_plan_topics(work_programs, topics)
        .selectExpr("*", "explode(array_union(needs, teaches)) AS topic_id")
        .selectExpr(
            "plan_id",
            "wp_id",
            "topic_id",
            "array_contains(needs, topic_id) AS is_needed",
            "INT(array_contains(teaches, topic_id)) AS own",
        )
        .selectExpr("*", "sum(own) OVER (PARTITION BY plan_id, topic_id) AS in_plan")
        .filter("is_needed AND in_plan = own")
    )
    taught_topics = topics.selectExpr("wp_id", "explode(teaches) AS topic_id")
    # Keep the two lowest ids per topic, because the lowest may be the discipline itself.
    topic_providers = (
        top_per_key(taught_topics, ["topic_id"], "wp_id", 2, "rank")
        .groupBy("topic_id")
        .agg(*aliased_columns(least_two="collect_list(wp_id)"))
        .join(
            taught_topics.groupBy("topic_id").agg(*aliased_columns(n_all="count(*)")),
            "topic_id",
        )
    )
    return skew_join(unmet, topic_providers, ["topic_id"], "left").selectExpr(
        "plan_id",
        "wp_id",
        "topic_id",
        "coalesce(n_all, 0) - own AS n_teachers",
        "array_min(array_remove(least_two, wp_id)) AS suggested_wp_id",
    )
