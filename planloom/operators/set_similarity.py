"""Exact set similarity self-join using Jaccard similarity.

Uses the prefix, length and position filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). With items sorted by ascending frequency, two similar sets must share
an item in their prefixes, so very frequent items generate no candidate pairs. Identical sets are
deduplicated into equivalence classes and compared only once.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from planloom.functions.expressions import aliased_columns
from planloom.operators.joins import blocked_join, skew_join, union_all
from planloom.operators.reuse import materialise


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_shared: int = 1
) -> DataFrame:
    """Return pairs ``id_a < id_b`` with ``similarity >= threshold`` and ``n_shared >= min_shared``.

    ``sets`` must have one row per ``id`` with an ascending array of distinct ``items``.
    """
    sets = materialise(
        sets.filter(f"size(items) >= {max(min_shared, 1)}").select("id", "items")
    )
    classes = materialise(
        sets.groupBy("items").agg(
            *aliased_columns(class_id="min(id)", copies="count(*)")
        )
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(*(f"{column}_{suffix}" for column in df.columns))

    self_pairs = classes.filter("copies > 1").selectExpr(
        "class_id AS class_id_a", "class_id AS class_id_b"
    )
    pairs = union_all(_generate_candidate_pairs(classes, threshold), self_pairs)
    for side in "ab":
        pairs = skew_join(pairs, add_suffix(classes, side), [f"class_id_{side}"])
    pairs = (
        pairs.selectExpr("*", "size(array_intersect(items_a, items_b)) AS n_shared")
        .selectExpr("*", "size(items_a) + size(items_b) - n_shared AS n_either")
        .filter(
            f"n_shared >= greatest({min_shared}, {_ceil_product_expr('n_either', threshold)})"
        )
        .drop("items_a", "items_b")
    )

    members = skew_join(sets, classes, ["items"]).drop("items")
    for side in "ab":
        pairs = blocked_join(
            pairs, add_suffix(members, side), [f"class_id_{side}"], f"copies_{side}"
        )
    return pairs.filter("class_id_a <> class_id_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "n_shared",
        "n_shared / n_either AS similarity",
    )


def _generate_candidate_pairs(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the class pairs that pass all filters. Set ``a`` has at least as many items as ``b``."""
    class_items = classes.selectExpr("class_id", "explode(items) AS item")
    frequencies = class_items.groupBy("item").agg(
        *aliased_columns(frequency="count(*)")
    )
    prefix_expr = f"slice(ranked, 1, n - {_ceil_product_expr('n', threshold)} + 1)"
    prefixes = materialise(
        skew_join(class_items, frequencies, ["item"])
        .groupBy("class_id")
        .agg(
            *aliased_columns(
                n="count(*)", ranked="sort_array(collect_list(struct(frequency, item)))"
            )
        )
        .selectExpr("class_id", "n", f"posexplode({prefix_expr}) AS (index, e)")
        .filter("e.frequency > 1")
        .selectExpr("e.item", "e.frequency", "class_id", "n", "n - index AS rest")
    )
    larger = prefixes.toDF("item", "frequency", "class_id_a", "n_a", "rest_a")
    smaller = prefixes.toDF("item", "frequency", "class_id_b", "n_b", "rest_b")

    # To meet the threshold, sets of sizes m and n must share at least this fraction of m + n items.
    min_overlap_ratio = threshold / (1 + threshold)
    smaller = smaller.filter(
        f"rest_b >= {_ceil_product_expr('2 * n_b', min_overlap_ratio)}"
    )
    return (
        blocked_join(larger, smaller, ["item"], "frequency")
        .filter("n_a > n_b OR n_a = n_b AND class_id_a < class_id_b")
        .filter(
            f"least(rest_a, rest_b) >= {_ceil_product_expr('n_a + n_b', min_overlap_ratio)}"
        )
        .select("class_id_a", "class_id_b")
        .distinct()
    )


def _ceil_product_expr(count_expr: str, ratio: Fraction) -> str:
    """Return SQL for ``ceil(count_expr * ratio)``, using integer arithmetic to avoid float error."""
    return f"((({count_expr}) * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator})"
