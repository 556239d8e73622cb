"""Candidate generation for a Jaccard similarity join, based on partitioning the token universe.

Follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Similar sets differ in at most ``max_diff`` tokens. All sets in a size band hash their tokens
into the same segments, and each subset is indexed both whole and with each single token deleted.
Probing a segment proves that every set *not* found differs in that segment: by at least one token
after the first step (equal subsets), and at least two after the second (subsets one token apart).
Any ``max_diff + 1`` steps therefore find all matches, so each set picks its cheapest ones. This
avoids probing boilerplate, which has long posting lists.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planloom.functions.expressions import aliased_columns
from planloom.llm.arrays import to_ragged, splitmix64
from planloom.llm.scratch import ScratchDir
from planloom.operators.joins import semi_join, skew_join

# The maximum set size in each band.
BAND_UPPER_BOUNDS = sorted({math.ceil(1.5**power) for power in range(56)})

PARTITIONS_SCHEMA = "ARRAY<STRUCT<band: INT, max_diff: INT, signatures: ARRAY<BIGINT>>>"
_ENTRY_SCHEMA = "set_no BIGINT, band INT, max_diff INT, n_segments INT, segment INT, signature BIGINT"


class SetPartition(NamedTuple):
    """A set partitioned into the segments of one size band.

    A subset's signature is the sum of its tokens and a salt, so deleting a token is a subtraction.
    """

    band: int
    max_diff: int
    signatures: np.ndarray
    token_segments: np.ndarray


def partitions(tokens: np.ndarray, percent: int) -> Iterator[SetPartition]:
    """Partition a set of token hashes once for each band in which it could match another set.

    Two sets are compared in the band of the smaller one.
    """
    size = len(tokens)
    if not size:
        return
    min_match_size = -(-percent * size // 100)
    for band in range(
        bisect_left(BAND_UPPER_BOUNDS, min_match_size),
        bisect_left(BAND_UPPER_BOUNDS, size) + 1,
    ):
        upper_bound = BAND_UPPER_BOUNDS[band]
        # Add a few extra segments, since some will be empty or contain only common tokens.
        n_segments = (100 - percent) * upper_bound // percent * 11 // 10 + 2
        segments = (tokens >> 32) * np.uint64(n_segments) >> 32
        signatures = splitmix64(
            np.arange(n_segments, dtype=np.uint64) + np.uint64(band + 1 << 32)
        )
        np.add.at(signatures, segments.view(np.int64), tokens)
        max_diff = (100 - percent) * min(size, upper_bound) // percent
        yield SetPartition(
            band, max_diff, signatures.view(np.int64), segments.astype(np.int32)
        )


def filter_candidate_sets(profiles: DataFrame) -> DataFrame:
    """Return the ``set_no`` of each set whose ``partitions`` do not already rule out a match.

    A set with more than ``max_diff`` unshared subsets needs only zero-cost first steps. This prunes
    most of a corpus before the far more numerous deletion signatures are indexed.
    """
    bands = profiles.selectExpr("set_no", "inline(partitions)")
    unshared_counts = (
        bands.selectExpr("set_no", "band", "explode(signatures) AS signature")
        .groupBy("signature", "band")
        .agg(*aliased_columns(set_no="min(set_no)", n="count(*)"))
        .filter("n = 1")
        .groupBy("set_no", "band")
        .agg(*aliased_columns(n_unshared="count(*)"))
    )
    bands_with_counts = bands.drop("signatures").join(
        unshared_counts, ["set_no", "band"], "left"
    )
    return bands_with_counts.filter("coalesce(n_unshared, 0) <= max_diff").select(
        "set_no"
    )


def plan_lookups(sets: DataFrame, percent: int, scratch: ScratchDir) -> DataFrame:
    """Plan which posting ``list`` each set is indexed in, or probes if ``is_probe``.

    The input sets must be distinct. For any two similar sets, at least one probes a list containing
    the other. ``centrality`` measures how widely a set's subsets are shared.
    """
    generate_entries = partial(_generate_index_entries, percent=percent)
    whole_entries = scratch.store(
        sets.mapInArrow(partial(generate_entries, deleting=False), _ENTRY_SCHEMA)
    )
    deletion_entries = sets.mapInArrow(
        partial(generate_entries, deleting=True), _ENTRY_SCHEMA
    )
    # Two subsets are one token apart when a deletion signature of one equals the other's signature.
    deletion_entries = scratch.store(
        semi_join(deletion_entries, whole_entries, ["signature"])
    )
    index = whole_entries.selectExpr("*", "true AS is_whole").union(
        deletion_entries.selectExpr("*", "false")
    )
    list_sizes = (
        index.groupBy("signature")
        .agg(
            *aliased_columns(
                n_whole="count_if(is_whole)", n_deleted="count_if(NOT is_whole)"
            )
        )
        .filter("n_whole + n_deleted > 1")
    )
    return scratch.store(
        _allocate_probe_steps(skew_join(index, list_sizes, ["signature"]))
    )


def _allocate_probe_steps(entries: DataFrame) -> DataFrame:
    """Select each set's cheapest ``max_diff + 1`` steps, where cost is total posting list length.

    Zero-cost steps have no rows, so the selection works by excluding the most expensive steps.
    """
    first_step_cost = "IF(is_whole, n_whole - 1, 0)"
    second_step_cost = "IF(is_whole, n_deleted, n_whole)"
    steps = entries.selectExpr(
        "*", f"stack(2, 1, {first_step_cost}, 2, {second_step_cost}) AS (step, cost)"
    )
    set_window = "PARTITION BY set_no, band"
    cost_rank = f"dense_rank() OVER ({set_window} ORDER BY cost_so_far DESC, step DESC, segment)"
    allocated_steps = (
        steps.repartition("set_no", "band")
        .selectExpr(
            "*", f"sum(cost) OVER ({set_window}, segment ORDER BY step) AS cost_so_far"
        )
        .filter("cost_so_far > 0")
        .selectExpr(
            "*", f"cost > 0 AND {cost_rank} >= 2 * n_segments - max_diff AS is_taken"
        )
        .selectExpr(
            "*",
            f"sum(IF(is_taken, cost, 0)) OVER ({set_window}) AS total_cost",
            f"sum(IF(step = 1, cost, 0)) OVER ({set_window}) / n_segments AS centrality",
        )
    )
    # Either set in a matching pair would find the other, so only the one with the cheaper steps has
    # to. A set therefore need not be indexed in a list that costs more than all its own steps.
    should_index = "IF(is_whole, n_whole, n_deleted) - 1 <= total_cost"
    # Lists of whole subsets are keyed by signature, and lists of deletions by its bitwise complement.
    posting = f"false, IF(is_whole, signature, ~signature), step = 2 AND {should_index}"
    probe = "true, IF(is_whole AND step = 2, ~signature, signature), is_taken"
    return (
        allocated_steps.filter("total_cost > 0")
        .selectExpr("*", f"stack(2, {posting}, {probe}) AS (is_probe, list, holds)")
        .filter("holds")
        .select("set_no", "centrality", "is_probe", "list")
    )


def _generate_index_entries(
    batches: Iterator[pa.RecordBatch], percent: int, deleting: bool
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry per whole subset of each set, or per one-token deletion if ``deleting``."""
    for batch in batches:
        values, offsets = to_ragged(batch["tokens"])
        sets = np.split(values.to_numpy(), offsets[1:-1])
        headers, segments, signatures = [], [], []
        for set_no, tokens in zip(batch["set_no"].to_pylist(), sets):
            for band, max_diff, subset_signatures, token_segments in partitions(
                tokens.view(np.uint64), percent
            ):
                headers.append((set_no, band, max_diff, len(subset_signatures)))
                segments.append(
                    token_segments
                    if deleting
                    else np.arange(len(subset_signatures), dtype=np.int32)
                )
                signatures.append(
                    subset_signatures[token_segments] - tokens
                    if deleting
                    else subset_signatures
                )
        set_nos, *int32_columns = np.repeat(
            np.array(headers).T, list(map(len, segments)), axis=1
        )
        columns = [set_nos, *(column.astype(np.int32) for column in int32_columns)]
        columns += np.concatenate(segments), np.concatenate(signatures)
        yield pa.record_batch(
            columns, [field.split()[0] for field in _ENTRY_SCHEMA.split(", ")]
        )
