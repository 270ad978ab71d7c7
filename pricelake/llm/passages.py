"""Remove passages that occur in an earlier document, using exact byte-level substring matching.

A suffix array of the whole corpus would not fit in one task. :mod:`pricelake.llm.anchors` therefore
extracts the segments that may repeat and gives identical windows the same partition key, ``home``.
Segments are deduplicated, and complete ``home`` groups are packed into small blocks. Breadth-first
backward extension on each block's Burrows-Wheeler transform finds common prefixes by increasing
length, stopping at the minimum length. Suffixes still in one interval start with the same window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from pricelake.llm import anchors, arrays, frames, suffixes
from pricelake.sources.scratch import unique_name

_BLOCK_BYTES = 1 << 16
_DEDUP_RESULT_SCHEMA = f"digest binary, first_doc long, spans {frames.SPANS_SCHEMA}"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, max_group_bytes: int = 1 << 20
) -> DataFrame:
    """Add ``removed_spans`` (maximal byte ranges, end exclusive) and the rest as ``kept_bytes``.

    A byte of ``text`` is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also
    occurs in a document with a smaller ``doc_id``. Matching uses the original input, before any
    removal. A span may split a multi-byte character, so ``kept_bytes`` is binary.

    Nothing is removed from null or short texts. Rows with the same ``doc_id`` are not deduplicated
    against each other, and rows with a null id are excluded from matching. ``max_group_bytes``
    limits how much a task indexes at once and has no effect on the result.
    """
    doc_id = col("doc_id").cast("long")
    variant = F.hash(doc_id, "text")
    texts = docs.filter(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"),
        variant.alias("variant"),
        frames.utf8_bytes().alias("data"),
    )
    removal_spans = frames.materialize_result(
        docs.sparkSession,
        lambda: _compute_removal_spans(texts, min_bytes, max_group_bytes),
    )

    temp_cols = id_col, variant_col, spans_col = [
        unique_name(name) for name in removal_spans.columns
    ]
    join_condition = (doc_id == col(id_col)) & (variant == col(variant_col))
    remove_spans_udf = arrow_udf(
        _remove_spans_in_chunks,
        f"removed_spans {frames.SPANS_SCHEMA}, kept_bytes binary",
    )
    return frames.with_fields(
        docs.join(removal_spans.toDF(*temp_cols), join_condition, "left"),
        remove_spans_udf(frames.utf8_bytes(), spans_col),
        ["removed_spans", "kept_bytes"],
    ).drop(*temp_cols)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _find_duplicate_spans(
    segments: DataFrame, width: int, max_group_bytes: int
) -> DataFrame:
    """Return each distinct segment's earliest document and the spans to remove from that copy."""
    distinct_segments = frames.stored(
        segments.groupBy("digest", "home", "data").agg(
            F.min("doc_id").alias("first_doc")
        )
    )
    group_sizes = distinct_segments.groupBy("home").agg(
        F.sum(length("data")).alias("size")
    )
    skewed_keys = frames.stored(
        group_sizes.filter(col("size") > max_group_bytes).select("home")
    )
    block_spans = (
        distinct_segments.join(skewed_keys, "home", "left_anti")
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(
            partial(_find_duplicates_in_groups, width=width), _DEDUP_RESULT_SCHEMA
        )
    )
    return block_spans.unionByName(
        _find_duplicates_by_window(
            distinct_segments.join(skewed_keys, "home", "left_semi"), width
        )
    )


def _find_duplicates_by_window(segments: DataFrame, width: int) -> DataFrame:
    """Find duplicates in groups too large for one task by exploding segments into windows.

    Such skew arises, for example, when a boilerplate phrase occurs in many different contexts.
    """
    starts = explode(sequence(lit(0), length("data") - width))
    start = col("start")
    windows = segments.withColumn("start", starts).select(
        "digest",
        "first_doc",
        start,
        substring("data", start + 1, width).alias("window"),
    )
    earliest_docs = windows.groupBy("window").agg(F.min("first_doc").alias("earliest"))
    duplicate_start = when(col("first_doc") > col("earliest"), start)
    return (
        windows.join(earliest_docs.hint("rebalance"), "window")
        .groupBy("digest", "first_doc")
        .agg(sort_array(collect_list(duplicate_start)).alias("starts"))
        .select(
            "digest",
            "first_doc",
            _merge_window_spans(col("starts"), width).alias("spans"),
        )
    )


def _merge_window_spans(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows at the sorted ``starts`` into maximal spans."""

    def find_boundaries(direction: int) -> Column:
        def has_gap(start: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(starts, index + direction) - start) > width, lit(True)
            )

        return F.filter(starts, has_gap)

    first_starts = find_boundaries(-1)
    last_starts = find_boundaries(1)
    return zip_with(
        first_starts, last_starts, lambda first, last: _span(first, last + width)
    )


def _find_duplicates_in_groups(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Pack segments sorted by ``home`` into blocks of whole groups and find duplicates in each."""
    pending = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        group_starts = arrays.run_starts(segments["home"].to_numpy())
        group_sizes = np.add.reduceat(
            arrays.byte_lengths(segments["data"]), group_starts
        )
        for block in arrays.iter_chunk_slices(group_sizes[:-1], _BLOCK_BYTES):
            yield _find_duplicates_in_block(
                segments[group_starts[block.start] : group_starts[block.stop]], width
            )
        pending = [segments[group_starts[-1] :]]
    for segments in pending:
        yield _find_duplicates_in_block(segments, width)


def _find_duplicates_in_block(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    lengths = arrays.byte_lengths(segments["data"])
    offsets = arrays.lengths_to_offsets(lengths)
    suffix_array, bwt = suffixes.burrows_wheeler(arrays.unpack(segments["data"]), width)
    interval_ids = np.cumsum(suffixes.build_bounded_lcp_array(bwt, width) < width)

    segment_ids = np.append(
        np.repeat(np.arange(len(segments)), lengths), len(segments) - 1
    )
    in_bounds = suffix_array + width <= offsets[segment_ids[suffix_array] + 1]
    suffix_array = suffix_array[in_bounds]
    interval_starts = arrays.run_starts(interval_ids[in_bounds])
    doc_ids = segments["first_doc"].to_numpy()[segment_ids[suffix_array]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, interval_starts),
        np.diff(interval_starts, append=len(suffix_array)),
    )

    duplicate_offsets = np.sort(suffix_array[doc_ids > min_doc_ids])
    starts = duplicate_offsets - offsets[segment_ids[duplicate_offsets]]
    spans = arrays.build_span_lists(
        segment_ids[duplicate_offsets], starts, starts + width, len(segments)
    )
    return segments.select(["digest", "first_doc"]).append_column("spans", spans)


def _compute_removal_spans(
    texts: DataFrame, width: int, max_group_bytes: int
) -> DataFrame:
    """Return each text's sorted byte ranges to remove, packed as ``(start << 32) + end``."""
    digest = substring(unhex(sha2("data", 256)), 1, 16)
    candidates = frames.materialize_result(
        texts.sparkSession,
        lambda: anchors.find_candidate_segments(texts, width).withColumn(
            "digest", digest
        ),
    )
    segments = candidates.filter("digest IS NOT NULL")
    known_duplicates = candidates.filter("digest IS NULL")
    location_cols = ["doc_id", "variant", "start"]
    full_span = _span(lit(0), col("length"))
    removal_spans = when(col("doc_id") > col("first_doc"), array(full_span)).otherwise(
        col("spans")
    )
    packed_span = expr("shiftleft(bigint(start + span.start), 32) + start + span.end")
    return (
        segments.join(_find_duplicate_spans(segments, width, max_group_bytes), "digest")
        .select(*location_cols, explode(removal_spans).alias("span"))
        .unionByName(known_duplicates.select(*location_cols, full_span.alias("span")))
        .groupBy("doc_id", "variant")
        .agg(sort_array(collect_set(packed_span)).alias("cuts"))
    )


def _remove_spans_in_chunks(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    chunks = arrays.iter_chunk_slices(arrays.byte_lengths(texts), arrays.CHUNK_BYTES)
    return pa.concat_arrays(
        [_remove_spans(texts[chunk], cuts[chunk]) for chunk in chunks]
    )


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    data = arrays.unpack(texts)
    offsets = arrays.lengths_to_offsets(arrays.byte_lengths(texts))
    row_indices = np.repeat(
        np.arange(len(texts)), cuts.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = np.divmod(cuts.flatten().to_numpy(), 1 << 32)
    merged_starts, merged_ends = arrays.merge_spans(
        offsets[row_indices] + starts, offsets[row_indices] + ends
    )
    removed_indices = arrays.index_ranges(merged_starts, merged_ends - merged_starts)
    kept_bytes = arrays.pack(
        np.delete(data, removed_indices),
        offsets - np.searchsorted(removed_indices, offsets),
    )
    spans = arrays.build_span_lists(row_indices, starts, ends, len(texts))
    return pa.StructArray.from_arrays(
        [spans, kept_bytes], ["removed_spans", "kept_bytes"]
    )
