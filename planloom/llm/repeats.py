"""Exact substring deduplication using a suffix array sharded across the cluster.

A *window* is the first ``length`` bytes of a suffix. Distributing every level of the
difference-cover recursion would shuffle about a hundred bytes per byte of text. Only suffixes with
equal windows need to be compared, so suffixes are partitioned once, by a key that co-locates them:

1. A window's *anchor* is its minimizer: the minimum hash of its fixed-size substrings. Adjacent
   windows usually share an anchor and are shuffled together as one *chunk* (the ``piece`` column).
2. If an anchor occurs only once in the corpus, its windows are unique and can be skipped. The
   remaining chunks are deduplicated into one row with a count, then partitioned by anchor.
3. Each shard's suffixes are sorted with the difference-cover algorithm, and adjacent windows are
   compared byte by byte.

A skewed anchor with too much text for one shard, such as one from a licence found in a third of
all documents, is an independent subproblem. Its chunks are recursively repartitioned by longer
anchors, and ultimately by whole windows. This keeps shards small without dropping any suffix.

The same algorithm finds repeated word n-grams, using a 64-bit hash of each word in place of a byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from planloom.functions.expressions import aliased_columns
from planloom.llm.arrays import lengths_to_offsets, is_run_start, splitmix64
from planloom.llm.frames import ROW_KEY, TEXT, with_arrow_columns, with_lookup_columns
from planloom.llm.scratch import ScratchDir, stored
from planloom.llm.suffix_array import find_repeated_starts
from planloom.operators.joins import skew_join
from planloom.session import get_target_parallelism

# Flush a shard once it holds this much text, so that its arrays fit in the CPU cache.
SHARD_BYTES = 2**16

# An anchor with more distinct text than this threshold is repartitioned, with the number of
# windows per chunk divided by the refinement factor.
SKEW_THRESHOLD_BYTES = 2**18
REFINEMENT_FACTOR = 17

# Long texts are chunked in blocks of this many windows.
_BLOCK_WINDOWS = 2**16

_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_CHUNKS_SCHEMA = "ARRAY<STRUCT<piece: BINARY, place: INT, size: INT, anchor: BIGINT, recurs: BOOLEAN>>"


class _WindowUnit(NamedTuple):
    """The unit (bytes or words) in which windows, offsets and sizes are measured.

    ``symbols`` converts content to a symbol array on the executor. The other fields are SQL
    expressions: ``content`` selects a document's content, ``split`` splits it into units, and
    ``piece`` extracts the chunk at a given offset.
    """

    symbols: Callable[[bytes], np.ndarray]
    content: str
    split: str
    piece: str


_BYTE_UNIT = _WindowUnit(
    lambda content: np.frombuffer(content, np.uint8),
    "CAST(coalesce(text, '') AS BINARY)",
    "content",
    "substring(content, place + 1, size)",
)
_WORD_UNIT = _WindowUnit(
    lambda content: np.fromiter(
        map(xxhash.xxh3_64_intdigest, content.split()), np.uint64
    ),
    f"CAST({TEXT} AS BINARY)",
    r"regexp_extract_all(CAST(content AS STRING), r'\S+', 0)",
    "CAST(array_join(slice(content, place + 1, size), ' ') AS BINARY)",
)


def remove_repeats(
    docs: DataFrame,
    length: int,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove from each ``text`` every ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones within a text. Matches are computed on
    the original input and never cross document boundaries. Adds ``removed_spans`` (merged spans as
    byte offsets), ``kept_bytes`` and ``kept_text``. ``kept_text`` also omits the leftover bytes of
    any multi-byte character split by a span boundary.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Each row is a
    separate document regardless of ``doc_id``, so duplicate rows count as repeats of each other.

    A repeated passage of many short words may still be under ``length`` bytes. If ``passage_words``
    is set, a second search adds ``passage_spans``: the merged spans, as word offsets into the
    input, covered by repeated n-grams of that many words. Differences in ASCII whitespace between
    words are ignored. These spans are only reported, not removed.
    """
    if not (2 <= length <= SHARD_BYTES and crowded_bytes <= 4 * SKEW_THRESHOLD_BYTES):
        raise ValueError(
            f"need 2 <= length <= {SHARD_BYTES}, crowded_bytes <= {4 * SKEW_THRESHOLD_BYTES}"
        )
    if passage_words is not None and not 2 <= passage_words <= SHARD_BYTES:
        raise ValueError(f"need 2 <= passage_words <= {SHARD_BYTES}")
    defaults = {}
    with ScratchDir(docs.sparkSession) as scratch:
        repeats = _find_repeats_by_document(
            docs, "removed_spans", _BYTE_UNIT, length, crowded_bytes, scratch
        )
        if passage_words:
            word_spans = _find_repeats_by_document(
                docs, "runs", _WORD_UNIT, passage_words, crowded_bytes, scratch
            )
            passages = with_arrow_columns(
                word_spans,
                _merge_passage_spans,
                f"passage_spans {_SPANS_SCHEMA}",
                ["runs"],
            )
            repeats = repeats.join(passages.drop("runs"), "text_id", "full")
            defaults["passage_spans"] = "array()"
        repeats = stored(repeats)
    return with_arrow_columns(
        with_lookup_columns(docs, ROW_KEY, repeats, **defaults),
        _remove_spans,
        f"removed_spans {_SPANS_SCHEMA}, kept_bytes BINARY, kept_text STRING",
        [_BYTE_UNIT.content, "removed_spans"],
    )


def _find_repeats_by_document(
    docs: DataFrame,
    output_col: str,
    unit: _WindowUnit,
    length: int,
    crowded_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``text_id`` and the sorted spans, as ``output_col``, of each document with repeats."""
    texts = docs.selectExpr(f"{ROW_KEY} AS text_id", f"{unit.content} AS content")
    # An anchor a third of the window length is long enough to be rare while keeping chunks long.
    spans = _find_repeated_spans(
        texts, unit, length, length - length // 3, crowded_bytes, scratch
    )
    agg_exprs = aliased_columns(
        **{output_col: "sort_array(collect_set(struct(start, end)))"}
    )
    return spans.groupBy("text_id").agg(*agg_exprs)


def _find_repeated_spans(
    texts: DataFrame,
    unit: _WindowUnit,
    length: int,
    reach: int,
    crowded_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``text_id``, ``start`` and ``end`` of the spans covered by repeated windows.

    Each chunk occurrence yields at most one span. ``reach`` is both the number of candidate
    substrings for a window's anchor and the maximum number of windows per chunk.
    """
    texts = texts.filter(f"length(content) >= {length}")
    occurrences = _find_shared_anchor_chunks(texts, unit, length, reach, scratch)
    chunks, metrics = scratch.store_with(
        _fetch_distinct_chunks(
            occurrences, texts, unit, f"{reach} > 1 AND sum(size) > {crowded_bytes}"
        ),
        n_crowded="count_if(is_crowded)",
    )
    find_repeats = partial(_find_repeats_in_shards, unit=unit, length=length)
    spans = (
        chunks.filter("NOT is_crowded")
        .repartition(get_target_parallelism(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_repeats, "piece BINARY, start BIGINT, end BIGINT")
    )
    if metrics["n_crowded"]:
        skewed_chunks = chunks.filter("is_crowded").selectExpr(
            "piece AS text_id", "content", "copies"
        )
        # Two copies are enough to detect a duplicated chunk, whatever its actual count.
        skewed_chunks = skewed_chunks.union(skewed_chunks.filter("copies > 1")).drop(
            "copies"
        )
        next_reach = max(reach // REFINEMENT_FACTOR, 1)
        spans = spans.union(
            _find_repeated_spans(
                skewed_chunks, unit, length, next_reach, crowded_bytes, scratch
            )
        )
    # All windows in a chunk overlap, so its spans merge into one and the join cannot fan out.
    chunk_spans = spans.groupBy("piece").agg(
        *aliased_columns(start="min(start)", end="max(end)")
    )
    joined = skew_join(
        occurrences.select("text_id", "piece", "place"), chunk_spans, ["piece"]
    )
    return joined.selectExpr("text_id", "place + start AS start", "place + end AS end")


def _find_shared_anchor_chunks(
    texts: DataFrame, unit: _WindowUnit, length: int, reach: int, scratch: ScratchDir
) -> DataFrame:
    """Return the occurrences of chunks whose anchor is not unique. Chunks are keyed by digest."""

    def chunk_batch(contents: pa.Array) -> dict:
        symbol_arrays = map(unit.symbols, contents.to_pylist())
        return {
            "pieces": [
                list(_split_into_chunks(symbols, length, reach))
                for symbols in symbol_arrays
            ]
        }

    chunked_texts = with_arrow_columns(
        texts, chunk_batch, f"pieces {_CHUNKS_SCHEMA}", ["content"]
    )
    occurrences = scratch.store(chunked_texts.selectExpr("text_id", "inline(pieces)"))
    anchor_counts = occurrences.groupBy("anchor").agg(
        *aliased_columns(n="sum(IF(recurs, 2, 1))")
    )
    return scratch.store(
        skew_join(occurrences, anchor_counts.filter("n > 1"), ["anchor"], "left_semi")
    )


def _fetch_distinct_chunks(
    occurrences: DataFrame, texts: DataFrame, unit: _WindowUnit, is_crowded: str
) -> DataFrame:
    """Deduplicate chunks, counting their ``copies`` and reading ``content`` from one occurrence."""
    chunks = (
        occurrences.groupBy("piece", "anchor", "size")
        .agg(*aliased_columns(copies="count(*)", home="min(struct(text_id, place))"))
        .select("piece", "anchor", "size", "copies", "home.*")
    )
    skewed_anchors = (
        chunks.groupBy("anchor")
        .agg(*aliased_columns(is_crowded=is_crowded))
        .filter("is_crowded")
    )
    chunks_by_text = (
        skew_join(chunks, skewed_anchors, ["anchor"], "left")
        .groupBy("text_id")
        .agg(
            *aliased_columns(
                pieces="collect_list(struct(piece, anchor, size, copies, place, is_crowded))"
            )
        )
    )
    return (
        texts.join(chunks_by_text, "text_id")
        .dropDuplicates(["text_id"])
        .selectExpr(f"{unit.split} AS content", "pieces")
        .selectExpr("content", "inline(pieces)")
        .selectExpr(
            "piece",
            "anchor",
            "copies",
            "is_crowded IS NOT NULL AS is_crowded",
            f"{unit.piece} AS content",
        )
    )


def _split_into_chunks(symbols: np.ndarray, length: int, reach: int) -> Iterator[tuple]:
    """Split a text wherever the anchor changes. Chunks overlap; each window is in exactly one."""
    for block_start in range(0, len(symbols) - length + 1, _BLOCK_WINDOWS):
        hashes = _hashes(
            symbols[block_start : block_start + _BLOCK_WINDOWS + length - 1],
            length - reach + 1,
        )
        min_hashes = hashes
        for step in _doubling_steps(reach):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        run_starts = np.flatnonzero(is_run_start(min_hashes))
        anchors = min_hashes[run_starts]
        # Windows within a single chunk can also be equal, but only if its anchor recurs nearby.
        candidates = np.sort(hashes[hashes <= anchors.max()])
        is_recurring = (
            candidates.searchsorted(anchors, "right") - candidates.searchsorted(anchors)
            > 1
        )
        boundaries = [
            *(block_start + run_starts).tolist(),
            block_start + len(min_hashes),
        ]
        runs = zip(
            boundaries,
            boundaries[1:],
            anchors.view(np.int64).tolist(),
            is_recurring.tolist(),
        )
        for start, stop, anchor, recurs in runs:
            for offset in range(start, stop, reach):
                chunk = symbols[offset : min(offset + reach, stop) + length - 1]
                yield xxhash.xxh3_128_digest(chunk), offset, len(chunk), anchor, recurs


_HASH_MULTIPLIERS = splitmix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(3)


def _hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` symbols. Collisions affect only shard size, not results."""
    hashes = symbols * _HASH_MULTIPLIERS[0]
    for step, multiplier in zip(_doubling_steps(size), _HASH_MULTIPLIERS[1:]):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _doubling_steps(size: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from width 1 to ``size`` by repeated doubling."""
    width = 1
    while width < size:
        yield min(width, size - width)
        width *= 2


def _find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch], unit: _WindowUnit, length: int
) -> Iterator[pa.RecordBatch]:
    """Group chunks, already sorted by anchor, into shards and yield each shard's repeated spans."""
    rows = (row for batch in batches for row in batch.to_pylist())
    shard, shard_size = [], 0
    for _, chunks in groupby(rows, itemgetter("anchor")):
        if shard_size >= SHARD_BYTES:
            yield _shard_spans(shard, length)
            shard, shard_size = [], 0
        for chunk in chunks:
            chunk["content"] = unit.symbols(chunk["content"])
            shard.append(chunk)
            shard_size += len(chunk["content"])
    if shard:
        yield _shard_spans(shard, length)


def _shard_spans(pieces: list[dict], length: int) -> pa.RecordBatch:
    """Return the spans covered by consecutive repeated windows in each chunk of a shard."""
    data = np.concatenate([chunk["content"] for chunk in pieces])
    sizes = np.array([len(chunk["content"]) for chunk in pieces])
    offsets = lengths_to_offsets(sizes)
    is_start = np.arange(len(data)) + length <= np.repeat(offsets[1:], sizes)
    is_repeated = is_start & np.repeat([chunk["copies"] > 1 for chunk in pieces], sizes)
    # Skip sorting for anchors whose chunks are all duplicated: every window is already marked.
    if unresolved_anchors := {
        chunk["anchor"] for chunk in pieces if chunk["copies"] == 1
    }:
        needs_sort = np.repeat(
            [chunk["anchor"] in unresolved_anchors for chunk in pieces], sizes
        )
        symbols = data[needs_sort]
        if symbols.itemsize > 1:
            # Word hashes are too wide for the sort keys, so use their dense ranks within the shard.
            symbols = np.unique(symbols, return_inverse=True)[1].astype(np.int32)
        is_repeated[needs_sort] |= find_repeated_starts(
            symbols, is_start[needs_sort], length
        )
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    chunk_indices = offsets.searchsorted(starts, "right") - 1
    return pa.record_batch(
        {
            "piece": pa.array([pieces[i]["piece"] for i in chunk_indices], pa.binary()),
            "start": starts - offsets[chunk_indices],
            "end": stops - offsets[chunk_indices] + length - 1,
        }
    )


def _merge_spans(spans: list[dict] | None) -> tuple[list[int], list[int]]:
    """Merge sorted spans that overlap or touch, and return the resulting starts and ends."""
    boundaries = []
    for span in spans or ():
        if boundaries and span["start"] <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], span["end"])
        else:
            boundaries += span["start"], span["end"]
    return boundaries[::2], boundaries[1::2]


def _merge_passage_spans(found: pa.Array) -> dict[str, list]:
    return {
        "passage_spans": [
            list(zip(*_merge_spans(spans))) for spans in found.to_pylist()
        ]
    }


def _remove_spans(contents: pa.Array, found: pa.Array) -> dict[str, list]:
    """Merge each text's sorted spans and remove them from its content."""
    columns = {"removed_spans": [], "kept_bytes": [], "kept_text": []}
    for content, spans in zip(contents.to_pylist(), found.to_pylist()):
        starts, ends = _merge_spans(spans)
        kept_parts = [
            content[start:end] for start, end in zip([0, *ends], [*starts, None])
        ]
        columns["removed_spans"].append(list(zip(starts, ends)))
        columns["kept_bytes"].append(b"".join(kept_parts))
        columns["kept_text"].append(
            "".join(part.decode(errors="ignore") for part in kept_parts)
        )
    return columns
