"""Exact top-k inner product search using a pivot-based distance index.

The index follows Jagadish et al., "iDistance" (2005). Each vector is keyed by its nearest pivot
and its distance to that pivot, and each pivot's vectors are partitioned by distance into *annuli*.
By the triangle inequality a query is at least ``|d(q, p) - d(x, p)|`` away from a vector, which
gives an upper bound on the score of a whole annulus. Queries expand outwards from their nearest
pivot in a few passes, pruning any annulus whose bound is below their current k-th best score.

Only a bounded sample and one row per annulus are collected to the driver. Vectors and queries are
shuffle-joined in blocks of bounded size, so neither input is limited in row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from planloom.functions.expressions import aliased_columns
from planloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_ragged,
    row_indices,
    is_run_start,
)
from planloom.llm.corpus import hash_sample
from planloom.llm.frames import with_arrow_columns
from planloom.llm.scratch import ScratchDir, stored
from planloom.session import get_target_parallelism

MAX_SAMPLE = 20_000
MAX_PIVOTS = 1024
N_RINGS = 8
BLOCK_VECTORS = 2048
QUERIES_PER_GROUP = 512

# The number of pivots covered grows by this factor with each search pass.
EXPANSION_FACTOR = 32

_LLOYD_STEPS = 8

# Distances have rounding error, while scores are exact. Widen the bounds by this relative
# tolerance so that no true result is pruned.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class AnnulusDirectory:
    """The ``pivots``, plus the id, radii, maximum norm and block count of each non-empty annulus."""

    pivots: np.ndarray
    ids: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    max_norm: np.ndarray
    n_blocks: np.ndarray

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the score upper bound and the pivot's distance rank for each query and annulus."""
        pivot_ids = self.ids // N_RINGS
        distances = _pairwise_distances(queries, self.pivots)
        pivot_ranks = distances.argsort(axis=1, kind="stable").argsort(axis=1)
        distances = distances[:, pivot_ids]
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        gaps = np.maximum(np.maximum(distances - self.outer, self.inner - distances), 0)
        gap_bound = (norms**2 + self.max_norm**2 - gaps**2) / 2
        ball_bound = (
            _inner_products(queries, self.pivots)[:, pivot_ids] + norms * self.outer
        )
        upper_bound = np.minimum(
            np.minimum(gap_bound, ball_bound), norms * self.max_norm
        )
        return (
            upper_bound
            + _BOUND_TOLERANCE * (1 + norms + distances + self.max_norm) ** 2,
            pivot_ranks[:, pivot_ids],
        )


@dataclass(frozen=True)
class PivotIndex:
    """The annulus directory and the materialised ``blocks`` of vectors."""

    annuli: AnnulusDirectory
    blocks: DataFrame


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` ``floor(scale * x)`` of each valid ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. So are
    vectors whose scaled norm exceeds 2 ** 31, as their scores could overflow 64 bits.
    """
    scaled = f"{scale} * CAST(_x AS DOUBLE)"
    # Nulls propagate and NaN compares greater than any number, so both fail the filter below.
    squared_norm = (
        f"aggregate(embedding, 0D, (_sum, _x) -> _sum + pow(abs({scaled}) + 1, 2))"
    )
    valid_df = embeddings.filter(f"vec_id IS NOT NULL AND {squared_norm} < pow(2, 62)")
    vector_expr = f"transform(embedding, _x -> INT(floor({scaled})))"
    return valid_df.selectExpr("BIGINT(vec_id)", f"{vector_expr} AS vector")


def build_index(
    vectors: DataFrame, max_sample: int = MAX_SAMPLE, block_vectors: int = BLOCK_VECTORS
) -> PivotIndex:
    """Build a pivot index over the output of :func:`quantise`. Shorter vectors are zero-padded.

    Pivots and ring radii are fitted on at most ``max_sample`` rows, which affects only performance.
    A skewed annulus, such as one with many duplicates of a vector, is split into blocks by salting.
    """
    vectors = vectors.select("vec_id", "vector")
    sample_table = hash_sample(vectors, "vec_id", max_sample).toArrow()
    sample = _to_matrix(sample_table["vector"].combine_chunks())
    pivots = _fit_pivots(sample, min(math.isqrt(vectors.count()) // 4 + 1, MAX_PIVOTS))
    sample_distances = _find_nearest_pivots(sample, pivots)[1] if len(sample) else [0]
    radii = np.quantile(sample_distances, np.arange(1, N_RINGS) / N_RINGS)

    def compute_index_keys(list_array: pa.Array) -> dict:
        pivot, distance = _find_nearest_pivots(matrix := _to_matrix(list_array), pivots)
        annulus = pivot * N_RINGS + radii.searchsorted(distance)
        return {
            "annulus": annulus,
            "distance": distance,
            "norm": np.linalg.norm(matrix, axis=1),
        }

    with ScratchDir(vectors.sparkSession) as scratch:
        schema = "annulus INT, distance DOUBLE, norm DOUBLE"
        keyed_df = with_arrow_columns(vectors, compute_index_keys, schema, ["vector"])
        keyed_df = scratch.store(
            keyed_df.withColumn("salt", xxhash64(monotonically_increasing_id()))
        )
        annulus_stats = aliased_columns(
            inner="min(distance)",
            outer="max(distance)",
            max_norm="max(norm)",
            n_blocks=f"ceil(count(*) / {block_vectors})",
        )
        # Safe to broadcast and collect: there are at most MAX_PIVOTS * N_RINGS annuli.
        directory_df = scratch.store(keyed_df.groupBy("annulus").agg(*annulus_stats))
        blocks_df = (
            keyed_df.join(broadcast(directory_df), "annulus")
            .groupBy("annulus", expr("pmod(salt, n_blocks) AS block"))
            .agg(*aliased_columns(members="collect_list(struct(vec_id, vector))"))
        )
        columns = (
            column.to_numpy()
            for column in directory_df.toArrow().sort_by("annulus").columns
        )
        return PivotIndex(AnnulusDirectory(pivots, *columns), stored(blocks_df))


def top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product. ``queries`` are rows from :func:`quantise`, deduplicated by id
    by keeping the minimum vector. Rows with the query's own id are excluded, and ties are broken
    by the smaller id. If a query has fewer than ``k`` candidates, all are returned. Duplicate rows
    in the index can produce duplicate matches.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    join_keys = ["annulus", "block"]
    blocks_df = index.blocks.repartition(get_target_parallelism(spark), *join_keys)
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    with ScratchDir(spark) as scratch:
        deduped_queries = queries.groupBy(col("vec_id").alias("query_id")).agg(
            *aliased_columns(vector="min(vector)")
        )
        deduped_queries = scratch.store(deduped_queries)
        active_queries, top_k_df, reach = (
            deduped_queries.selectExpr("*", "BIGINT(NULL) AS floor"),
            None,
            range(1),
        )
        while True:
            query_groups = active_queries.mapInArrow(
                partial(_group_queries_by_annulus, annuli=index.annuli, reach=reach),
                f"annulus INT, n_blocks BIGINT, queries ARRAY<{active_queries.schema.simpleString()}>",
            )
            matches_df = (
                query_groups.selectExpr(
                    "*", "explode(sequence(0L, n_blocks - 1)) AS block"
                )
                .repartition(get_target_parallelism(spark), *join_keys)
                .join(blocks_df, join_keys)
                .mapInArrow(
                    partial(_top_k_in_blocks, k=k),
                    "query_id LONG, vec_id LONG, score LONG",
                )
            )
            if top_k_df is not None:
                matches_df = matches_df.union(top_k_df.drop("rank"))
            matches_df = matches_df.selectExpr(
                "query_id", rank_expr, "vec_id", "score"
            ).filter(f"rank <= {k}")
            if reach.stop >= len(index.annuli.pivots):
                return stored(matches_df)
            top_k_df, reach = scratch.store(matches_df), range(
                reach.stop, reach.stop * EXPANSION_FACTOR
            )
            thresholds_df = top_k_df.filter(f"rank = {k}").selectExpr(
                "query_id", "score AS floor"
            )
            active_queries = deduped_queries.join(thresholds_df, "query_id", "left")


def _group_queries_by_annulus(
    batches: Iterator[pa.RecordBatch], annuli: AnnulusDirectory, reach: range
) -> Iterator[pa.RecordBatch]:
    """Group queries by the annuli they must probe in this pass.

    A query probes an annulus if the pivot's distance rank is in ``reach`` and the annulus's upper
    bound meets the query's score threshold.
    """
    for batch in batches:
        for start in range(0, len(batch), QUERIES_PER_GROUP):
            queries = batch.slice(start, QUERIES_PER_GROUP).to_struct_array()
            bounds, pivot_ranks = annuli.bounds(_to_matrix(queries.field("vector")))
            probe_mask = (
                (pivot_ranks >= reach.start)
                & (pivot_ranks < reach.stop)
                & (bounds >= _score_thresholds(queries))
            )
            probed_annuli = np.flatnonzero(probe_mask.any(axis=0))
            # Emit a few groups at a time to limit batch size: every query may probe every annulus.
            for chunk in map(list, batched(probed_annuli, N_RINGS)):
                chunk_mask = probe_mask[:, chunk].T
                query_groups = to_list_array(
                    queries.take(chunk_mask.nonzero()[1]),
                    lengths_to_offsets(chunk_mask.sum(1)),
                )
                columns = [annuli.ids[chunk], annuli.n_blocks[chunk], query_groups]
                yield pa.record_batch(columns, ["annulus", "n_blocks", "queries"])


def _top_k_in_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query_block_pairs = zip(batch["queries"], batch["members"])
        matches = [
            _top_k_in_block(queries.values, members.values, k)
            for queries, members in query_block_pairs
        ]
        columns = [np.concatenate(parts) for parts in zip(*matches)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _top_k_in_block(queries: pa.StructArray, members: pa.StructArray, k: int) -> tuple:
    """Return each query's top ``k`` matches in a block, excluding any below its score threshold."""
    left = _to_matrix(queries.field("vector"))
    right = _to_matrix(members.field("vector"))
    # Floating point is exact, and much faster, as long as every sum stays below 2 ** 53.
    if (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        >= 2**52
    ):
        left = left.astype(np.int64)
        right = right.astype(np.int64)
    scores = _inner_products(left, right).astype(np.int64)
    query_ids = queries.field("query_id").to_numpy()
    vec_ids = members.field("vec_id").to_numpy()
    scores[query_ids[:, None] == vec_ids] = np.iinfo(np.int64).min

    kth_index = max(len(vec_ids) - k, 0)
    thresholds = np.maximum(
        np.partition(scores, kth_index, axis=1)[:, [kth_index]],
        _score_thresholds(queries),
    )
    rows, columns = np.nonzero(scores >= thresholds)
    columns = columns[np.lexsort((vec_ids[columns], -scores[rows, columns], rows))]
    positions = np.arange(len(rows))
    is_top_k = positions - np.maximum.accumulate(positions * is_run_start(rows)) < k
    rows, columns = rows[is_top_k], columns[is_top_k]
    return query_ids[rows], vec_ids[columns], scores[rows, columns]


def _score_thresholds(queries: pa.StructArray) -> np.ndarray:
    """Return each query's minimum score for new candidates, as a column vector."""
    return (
        queries.field("floor").fill_null(np.iinfo(np.int64).min + 1).to_numpy()[:, None]
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values, offsets = to_ragged(list_array)
    rows = row_indices(offsets)
    matrix = np.zeros((len(list_array), np.diff(offsets).max(initial=0)))
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = values.to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None]
        + (right**2).sum(axis=1)
        - 2 * _inner_products(left, right)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distance_chunks = (
        _pairwise_distances(chunk, pivots)
        for chunk in np.array_split(vectors, len(vectors) // 1024 + 1)
    )
    nearest, distances = zip(
        *((chunk.argmin(axis=1), chunk.min(axis=1)) for chunk in distance_chunks)
    )
    return np.concatenate(nearest), np.concatenate(distances)


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit k-means centroids, rounded to integers so that every task computes the same distances."""
    if not sample.size:
        return np.zeros((1, 1))
    pivots = np.unique(sample[:n_pivots], axis=0)
    for _ in range(_LLOYD_STEPS):
        nearest, _ = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots.round()
