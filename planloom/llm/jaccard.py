"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping built on it.

Candidates come from :mod:`planloom.llm.pigeonhole`, and identical sets are deduplicated. Near
duplicates are all candidates of each other, so candidate pairs are never materialized. Each set is
first verified against its *leader*, the candidate with the highest centrality. Sets connected by
these links need not be compared with each other. The remaining candidates are verified in *tiles*:
pairs of bounded-size blocks, each compared with a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from planloom.functions.expressions import let, aliased_columns
from planloom.llm.arrays import to_ragged, row_indices
from planloom.llm.frames import ROW_KEY, temp_column_name, with_arrow_columns
from planloom.llm.pigeonhole import (
    PARTITIONS_SCHEMA,
    filter_candidate_sets,
    partitions,
    plan_lookups,
)
from planloom.llm.scratch import ScratchDir, stored
from planloom.llm.shingles import shingle_sets
from planloom.operators.components import connected_components, find_local_components
from planloom.operators.joins import skew_join
from planloom.session import get_target_parallelism

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# Target number of tokens per block. The minimum set weight also bounds the sets per block.
BLOCK_TOKENS = 2**17
_MIN_SET_WEIGHT = 256

# A tile's incidence matrix is multiplied in slices of at most this many cells.
_SLICE_CELLS = 2**22

_LINK_SCHEMA = "node BIGINT, parent BIGINT"
_PAIR_SCHEMA = "one BIGINT, other BIGINT, n_shared BIGINT, n_union BIGINT"


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Group documents that are transitively linked by a Jaccard similarity of at least ``percent``.

    Each document is a set of ``shingle_size``-word shingles, with ASCII letters lowercased; shorter
    texts form one shingle. Returns one row per input row with ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's minimum id), ``is_first`` (first in its group) and ``row_key``.

    Null or blank text has an empty set and forms a singleton group. Every row is a separate
    document, so sharing an id does not link rows. Null ids sort last within a group.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        profiles, sets = _build_candidate_sets(docs, shingle_size, percent, scratch)
        lookups = plan_lookups(sets.select("set_no", "tokens"), percent, scratch)
        assignments = _resolve_root_leaders(
            _verify_with_leader(_assign_leaders(lookups), sets, percent), scratch
        )
        tiles = _build_tiles(lookups, assignments, sets, block_tokens, scratch)
        links = tiles.mapInArrow(
            partial(_find_spanning_links, percent=percent), _LINK_SCHEMA
        )
        parents = connected_components(
            links.union(assignments.filter("is_linked").select("set_no", "leader"))
        )

        set_roots = sets.join(
            parents.toDF("set_no", "parent"), "set_no", "left"
        ).selectExpr("digest", "first", "coalesce(parent, set_no) AS root")
        representatives = set_roots.groupBy("root").agg(
            *aliased_columns(first="min(first)")
        )
        groups = skew_join(set_roots.drop("first"), representatives, ["root"])
        return stored(
            skew_join(profiles, groups, ["digest"], "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(first.row_key = row_key, true) AS is_first",
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the minimum-id row of each group, deduplicating rows with the same id and text."""
    key_col = temp_column_name()
    representatives = (
        group_near_duplicates(docs, shingle_size, percent)
        .filter("is_first")
        .select("row_key")
    )
    retained = docs.withColumn(key_col, expr(ROW_KEY)).join(
        representatives.toDF(key_col), key_col, "left_semi"
    )
    return retained.dropDuplicates([key_col]).drop(key_col)


def find_similar_pairs(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return similar pairs of distinct sets: ``left_id``, ``right_id``, ``n_shared``, ``n_union``.

    Documents with identical sets are represented by their minimum id. Sets are defined as in
    :func:`group_near_duplicates`. The output is inherently quadratic in the size of a group.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        _, sets = _build_candidate_sets(docs, shingle_size, percent, scratch)
        pairs = _find_similar_set_pairs(sets, percent, block_tokens, scratch)
        for side in ("one", "other"):
            doc_ids = sets.selectExpr(f"set_no AS {side}", f"first.doc_id AS {side}_id")
            pairs = skew_join(pairs, doc_ids, [side])
        id_exprs = (
            "least(one_id, other_id) AS left_id",
            "greatest(one_id, other_id) AS right_id",
        )
        return stored(pairs.selectExpr(*id_exprs, "n_shared", "n_union"))


def count_links(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` (number of similar rows) and ``representative_id``.

    The representative id identifies the row in :func:`find_similar_pairs`. Identical sets are
    counted but never paired. Null or blank text has no links and is its own representative.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        profiles, sets = _build_candidate_sets(docs, shingle_size, percent, scratch)
        digest_counts = profiles.groupBy("digest").agg(
            *aliased_columns(n_copies="count(*)")
        )
        set_counts = scratch.store(
            sets.select("set_no", "digest", "first").join(digest_counts, "digest")
        )
        pairs = _find_similar_set_pairs(sets, percent, block_tokens, scratch)
        directed_edges = pairs.selectExpr(
            "stack(2, one, other, other, one) AS (set_no, partner)"
        )
        neighbor_counts = (
            skew_join(
                directed_edges,
                set_counts.selectExpr("set_no AS partner", "n_copies"),
                ["partner"],
            )
            .groupBy("set_no")
            .agg(*aliased_columns(n_others="sum(n_copies)"))
        )
        doc_counts = skew_join(
            profiles,
            set_counts.join(neighbor_counts, "set_no", "left"),
            ["digest"],
            "left",
        )
        return stored(
            doc_counts.selectExpr(
                "doc_id",
                "coalesce(n_copies - 1, 0) + coalesce(n_others, 0) AS n_links",
                "coalesce(first.doc_id, doc_id) AS representative_id",
            )
        )


def _find_similar_set_pairs(
    sets: DataFrame, percent: int, block_tokens: int, scratch: ScratchDir
) -> DataFrame:
    """Return each similar pair (``one``, ``other``) once, with its intersection and union sizes."""
    lookups = plan_lookups(sets.select("set_no", "tokens"), percent, scratch)
    assignments = _assign_leaders(lookups).join(sets, "set_no")
    assignments = assignments.selectExpr(
        "set_no", "leader", "n_shingles", "false AS is_linked"
    )
    tiles = _build_tiles(
        lookups,
        _resolve_root_leaders(assignments, scratch),
        sets,
        block_tokens,
        scratch,
    )
    return tiles.mapInArrow(
        partial(_find_all_links, percent=percent), _PAIR_SCHEMA
    ).distinct()


def _build_candidate_sets(
    docs: DataFrame, shingle_size: int, percent: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return a profile of every row, and the ``tokens`` of each distinct set that may have a match."""
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError("need a width of at least 1 and a percentage from 1 to 100")

    def compute_profiles(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, shingle_size)
        return {
            "n_shingles": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "partitions": [
                [partition[:3] for partition in partitions(s, percent)] for s in sets
            ],
        }

    def compute_tokens(texts: pa.Array) -> dict:
        return {
            "tokens": [
                hashes.view(np.int64) for hashes in shingle_sets(texts, shingle_size)
            ]
        }

    texts = docs.selectExpr(f"{ROW_KEY} AS row_key", "doc_id", "text")
    schema = f"n_shingles BIGINT, digest BINARY, partitions {PARTITIONS_SCHEMA}"
    # Materialize the generated ids before they are used, so that task retries cannot change them.
    profiles = scratch.store(
        with_arrow_columns(texts, compute_profiles, schema).selectExpr(
            "* EXCEPT (text)", "monotonically_increasing_id() AS set_no"
        )
    )
    distinct_sets = (
        profiles.join(filter_candidate_sets(profiles), "set_no", "left_semi")
        .groupBy("digest", "n_shingles")
        .agg(
            *aliased_columns(
                set_no="min(set_no)",
                first="min(struct(doc_id IS NULL, doc_id, row_key))",
            )
        )
    )
    candidates = scratch.store(distinct_sets.select("*", "first.row_key"))
    candidate_texts = (
        texts.drop("doc_id").join(candidates, "row_key").dropDuplicates(["row_key"])
    )
    sets = with_arrow_columns(
        candidate_texts, compute_tokens, "tokens ARRAY<BIGINT>"
    ).drop("text", "row_key")
    return profiles.drop("partitions", "set_no"), scratch.store(sets)


def _assign_leaders(lookups: DataFrame) -> DataFrame:
    """Assign each set with candidates a leader: the most central of its candidates and itself."""
    sort_key = "struct(centrality, set_no)"
    list_leaders = (
        lookups.filter("NOT is_probe")
        .groupBy("list")
        .agg(*aliased_columns(head=f"max({sort_key})"))
    )
    probes = skew_join(lookups.filter("is_probe"), list_leaders, ["list"], "left")
    return probes.groupBy("set_no").agg(
        *aliased_columns(leader=f"max(greatest(head, {sort_key})).set_no")
    )


def _verify_with_leader(
    assignments: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Flag each set that is similar to its leader as ``is_linked``. Leaders link to themselves."""
    leader_tokens = sets.selectExpr("set_no AS leader", "tokens AS led")
    joined = skew_join(assignments.join(sets, "set_no"), leader_tokens, ["leader"])
    is_similar = f"100L * shared >= {percent} * (n_shingles + size(led) - shared)"
    is_linked = let("shared", "size(array_intersect(tokens, led))", is_similar)
    return joined.selectExpr(
        "set_no", "leader", "n_shingles", f"{is_linked} AS is_linked"
    )


def _resolve_root_leaders(assignments: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Resolve each leader to its root by pointer jumping, which halves the chains on every pass."""
    assignments, metrics = scratch.store_with(assignments, n_moved="count(*)")
    while metrics["n_moved"]:
        parents = assignments.selectExpr(
            "set_no AS leader", "leader AS top", "is_linked AS holds"
        )
        updated = skew_join(assignments, parents, ["leader"], "left").selectExpr(
            "set_no",
            "coalesce(top, leader) AS leader",
            "n_shingles",
            "is_linked AND coalesce(holds, true) AS is_linked",
            "top <> leader AS has_moved",
        )
        assignments, metrics = scratch.store_with(
            updated, n_moved="count_if(has_moved)"
        )
    return assignments


def _build_tiles(
    lookups: DataFrame,
    assignments: DataFrame,
    sets: DataFrame,
    block_tokens: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Build one row per block pair, whose ``members`` are the sets with a candidate in that tile.

    The ``party`` column groups sets by leader and by whether they are linked to it. Large groups
    are salted into blocks, and each lookup list is aggregated to one row per block before the join.
    """
    members = assignments.selectExpr("*", "2 * leader + INT(is_linked) AS party")
    weight = f"sum(greatest(n_shingles, {_MIN_SET_WEIGHT}))"
    block_counts = members.groupBy("party").agg(
        *aliased_columns(n_blocks=f"ceil({weight} / {block_tokens})")
    )
    members = skew_join(
        members.select("set_no", "party", "is_linked"), block_counts, ["party"]
    )
    block_lookups = scratch.store(
        lookups.join(
            members.selectExpr("*", "pmod(xxhash64(set_no), n_blocks) AS block"),
            "set_no",
        )
        .groupBy("list", "is_probe", "party", "is_linked", "n_blocks", "block")
        .agg(*aliased_columns(set_nos="collect_list(set_no)"))
    )

    target_groups = block_lookups.selectExpr(
        "list", "NOT is_probe AS is_probe", "party AS host", "n_blocks AS n_hosts"
    )
    source_block = "struct(party, block)"
    target_block = "struct(host AS party, host_block AS block)"
    candidates = (
        skew_join(block_lookups, target_groups.distinct(), ["list", "is_probe"])
        .filter("party <> host OR NOT is_linked")
        .groupBy("party", "block", "host", "n_hosts")
        .agg(*aliased_columns(set_nos="array_distinct(flatten(collect_list(set_nos)))"))
        .selectExpr("* EXCEPT (set_nos)", "explode(set_nos) AS set_no")
    )
    return (
        skew_join(candidates, sets.select("set_no", "tokens"), ["set_no"])
        .selectExpr("*", "explode(sequence(0L, n_hosts - 1)) AS host_block")
        .selectExpr(
            f"sort_array(array({source_block}, {target_block})) AS tile",
            "set_no",
            "tokens",
        )
        .repartition(get_target_parallelism(sets.sparkSession), "tile")
        .groupBy("tile")
        .agg(*aliased_columns(members="collect_list(struct(set_no, tokens))"))
        .filter("size(members) > 1")
        .select("members")
    )


def _find_all_links(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs in each tile, with exact intersection and union sizes."""
    for members in (tile.values for batch in batches for tile in batch["members"]):
        set_ids = members.field("set_no").to_numpy()
        tokens, offsets = to_ragged(members.field("tokens"))
        intersections = _intersections(tokens.to_numpy(), offsets)
        sizes = np.diff(offsets)
        unions = sizes[:, None] + sizes - intersections
        pairs = np.nonzero(
            (100 * intersections >= percent * unions) & (set_ids[:, None] < set_ids)
        )
        columns = [
            set_ids[pairs[0]],
            set_ids[pairs[1]],
            intersections[pairs],
            unions[pairs],
        ]
        yield pa.record_batch(columns, ["one", "other", "n_shared", "n_union"])


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's similar pairs, with at most one link per set."""
    for pairs in _find_all_links(batches, percent):
        nodes, roots = find_local_components(
            pairs["one"].to_numpy(), pairs["other"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": roots})


def _intersections(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes for a ragged array of sets (valid off the diagonal)."""
    n_sets = len(offsets) - 1
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = row_indices(offsets)[is_shared]
    columns = np.cumsum(counts > 1)[codes[is_shared]] - 1
    n_columns = np.count_nonzero(counts > 1)
    slice_width = _SLICE_CELLS // n_sets
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, slice_width):
        in_slice = (columns >= start) & (columns < start + slice_width)
        incidence = np.zeros((n_sets, min(slice_width, n_columns - start)), np.float32)
        incidence[rows[in_slice], columns[in_slice] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
