"""Split a corpus into segments and group them so that identical byte windows share a group key.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Identical
windows have the same anchor, and adjacent windows usually do too. Only one small record is shuffled
per run of such windows. A run whose anchor is in no other document has no duplicate and is dropped.

The remaining runs are keyed by the first occurrence of their anchor (the ``home`` column), so
consecutive runs of a duplicated passage share a key and are shuffled as one segment. A frequent
anchor is its own key. Hash collisions only add candidates; they never separate identical windows.

A heavily duplicated passage has only frequent anchors and splits into one segment per anchor. Only
its earliest copy in each text bucket is shuffled that way. The others are known duplicates, and
each is reported as a single range.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from pricelake.llm import arrays, frames

# Bytes of text per bucket. A task holds one bucket's records or texts in memory at a time.
_BUCKET_BYTES = 6 << 20
_HASH_CHUNK_BYTES = 1 << 16
# Runs and segments are split at multiples of this many windows, regardless of text length.
_PAGE_SIZE = 4096
# Minimum occurrences for an anchor to count as frequent: in the corpus, and in one batch of texts.
_FREQUENCY_THRESHOLD = 64
_BATCH_FREQUENCY_THRESHOLD = 8

# Runs are shuffled in bulk: one row per bucket, with each field as a packed array.
_LOCATION_FIELDS = {
    "doc_id": np.int64,
    "variant": np.int32,
    "start": np.int32,
    "windows": np.int16,
}
_ANCHORED_RUN_FIELDS = _LOCATION_FIELDS | {"anchor": np.uint32, "frequent": np.uint8}
_GROUPED_RUN_FIELDS = _LOCATION_FIELDS | {"home": np.int64}

Runs = dict[str, np.ndarray]


def find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the segments of ``texts`` that may share a ``width``-byte window with another document.

    ``texts`` has non-null ``doc_id``, ``variant`` (a well-distributed int) and ``data`` columns. The
    result has the same columns plus the byte offset ``start``, ``length`` and the group key ``home``.
    A row with null ``data`` and ``home`` is a range that duplicates segments of a smaller ``doc_id``.
    """
    texts = texts.filter(F.length("data") >= width)
    total_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(shuffle_partitions, total_bytes // _BUCKET_BYTES)
    # Sort so that a retried task forms the same batches and assigns its runs to the same buckets.
    runs = frames.stored(
        texts.sortWithinPartitions("doc_id", "variant")
        .mapInArrow(
            partial(_partition_runs_by_anchor, width=width, buckets=buckets),
            _packed_schema(_ANCHORED_RUN_FIELDS),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda packed: _assign_groups(packed, buckets),
            _packed_schema(_GROUPED_RUN_FIELDS),
        )
    )
    return (
        texts.withColumn("bucket", pmod("variant", lit(buckets)))
        .groupBy("bucket")
        .cogroup(runs.groupBy("bucket"))
        .applyInArrow(
            lambda bucket_texts, packed: _extract_segments(bucket_texts, packed, width),
            "doc_id long, variant int, start int, length int, home long, data binary",
        )
    )


def _packed_schema(fields: dict) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def _pack_runs(runs: Runs, bucket: np.ndarray, fields: dict) -> pa.Table:
    order = np.sort(bucket.astype(np.int64) << 32 | np.arange(len(bucket))) & 0xFFFFFFFF
    bucket_starts = arrays.run_starts(bucket[order])
    offsets = np.append(bucket_starts, len(order))
    columns = {
        name: arrays.pack(runs[name].astype(dtype, copy=False)[order], offsets)
        for name, dtype in fields.items()
    }
    return pa.table({"bucket": bucket[order[bucket_starts]].astype(np.int32)} | columns)


def _unpack_runs(packed: pa.Table, fields: dict) -> Runs:
    return {name: arrays.unpack(packed[name], dtype) for name, dtype in fields.items()}


def _compute_window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of the window at each offset of ``data``."""
    ngram_size = max(1, width * 3 // 5)
    word_size = 8 if ngram_size >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    hashes = arrays.reduce_windows(
        words, ngram_size, arrays.combine_hashes, covered=word_size
    )
    return arrays.reduce_windows(hashes, width - ngram_size + 1, np.minimum)


def _extract_runs(texts: pa.RecordBatch, width: int) -> Runs:
    lengths = arrays.byte_lengths(texts["data"])
    offsets = arrays.lengths_to_offsets(lengths)[:-1]
    n_windows = lengths - width + 1
    anchors = _compute_window_anchors(arrays.unpack(texts["data"]), width)

    n_pages = -(-n_windows // _PAGE_SIZE)
    boundaries = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
    boundaries[
        np.repeat(offsets, n_pages)
        + _PAGE_SIZE * arrays.index_ranges(0 * n_pages, n_pages)
    ] = True
    boundaries[offsets + n_windows] = True
    boundaries = np.flatnonzero(boundaries)

    first_run = np.searchsorted(boundaries, offsets)
    n_runs = np.searchsorted(boundaries, offsets + n_windows) - first_run
    run_indices = arrays.index_ranges(first_run, n_runs)
    return {
        "doc_id": np.repeat(texts["doc_id"].to_numpy(), n_runs),
        "variant": np.repeat(texts["variant"].to_numpy(), n_runs),
        "start": (boundaries[run_indices] - np.repeat(offsets, n_runs)).astype(
            np.int32
        ),
        "windows": np.diff(boundaries)[run_indices].astype(np.int16),
        "anchor": anchors[boundaries[run_indices]],
    }


def _partition_runs_by_anchor(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition runs into buckets by anchor.

    An anchor that is frequent within the batch needs no global count. One of its runs carries the
    ``frequent`` flag to its bucket, and the rest are salted by variant to avoid hot-key skew.
    """
    for batch in batches:
        sizes = arrays.byte_lengths(batch["data"])
        for batch_slice in arrays.iter_chunk_slices(sizes, _BUCKET_BYTES):
            chunks = arrays.iter_chunk_slices(sizes[batch_slice], _HASH_CHUNK_BYTES)
            runs_by_chunk = [
                _extract_runs(batch[batch_slice][chunk], width) for chunk in chunks
            ]
            runs = {
                name: np.concatenate([chunk_runs[name] for chunk_runs in runs_by_chunk])
                for name in runs_by_chunk[0]
            }
            anchor_hashes = arrays.combine_hashes(runs["anchor"], np.uint64(0))
            bucket = (anchor_hashes >> np.uint64(32)).astype(np.int64) % buckets

            order = np.argsort(anchor_hashes)
            anchor_starts = arrays.run_starts(anchor_hashes[order])
            counts = np.diff(anchor_starts, append=len(order))
            is_frequent = np.empty(len(order), bool)
            is_frequent[order] = np.repeat(counts >= _BATCH_FREQUENCY_THRESHOLD, counts)
            is_salted = is_frequent.copy()
            is_salted[order[anchor_starts]] = False
            bucket[is_salted] = runs["variant"][is_salted] % buckets
            runs |= {"anchor": anchor_hashes, "frequent": is_frequent}
            yield from _pack_runs(runs, bucket, _ANCHORED_RUN_FIELDS).to_batches()


def _assign_groups(packed: pa.Table, buckets: int) -> pa.Table:
    """Assign group keys, keep runs with shared or frequent anchors, and re-bucket them by text."""
    runs = _unpack_runs(packed, _ANCHORED_RUN_FIELDS)
    order = np.argsort(runs["anchor"])
    runs = {name: values[order] for name, values in runs.items()}
    anchor_starts = arrays.run_starts(runs["anchor"])
    counts = np.diff(anchor_starts, append=len(order))

    def reduce_by_anchor(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, anchor_starts), counts)

    min_doc_id = reduce_by_anchor(np.minimum, runs["doc_id"])
    page_key = runs["variant"].astype(np.int64) << 32 | runs["start"] // _PAGE_SIZE
    page_key[runs["doc_id"] != min_doc_id] = np.iinfo(np.int64).max
    is_frequent = reduce_by_anchor(np.logical_or, runs["frequent"]) | np.repeat(
        counts >= _FREQUENCY_THRESHOLD, counts
    )
    runs["home"] = np.where(
        is_frequent, runs["anchor"], reduce_by_anchor(np.minimum, page_key)
    )

    is_candidate = is_frequent | (
        reduce_by_anchor(np.maximum, runs["doc_id"]) > min_doc_id
    )
    runs = {name: runs[name][is_candidate] for name in _GROUPED_RUN_FIELDS}
    return _pack_runs(runs, runs["variant"] % buckets, _GROUPED_RUN_FIELDS)


def _extract_segments(texts: pa.Table, packed: pa.Table, width: int) -> pa.Table:
    """Merge adjacent runs with the same group key into segments, and attach their bytes."""
    runs = _unpack_runs(packed, _GROUPED_RUN_FIELDS)
    order = np.lexsort(
        (runs["variant"].astype(np.int64) << 32 | runs["start"], runs["doc_id"])
    )
    doc_id, variant, start, n_windows, group_key = (
        runs[name][order] for name in _GROUPED_RUN_FIELDS
    )
    cumulative_gap = start - arrays.lengths_to_offsets(n_windows)[:-1]
    first_run = arrays.run_starts(
        doc_id, variant, group_key, cumulative_gap, start // _PAGE_SIZE
    )
    lengths = np.add.reduceat(n_windows.astype(np.int64), first_run) + width - 1
    doc_id = doc_id[first_run]
    variant = variant[first_run]
    start = start[first_run]
    group_key = group_key[first_run]

    keys = zip(texts["doc_id"].to_pylist(), texts["variant"].to_pylist())
    text_by_key = dict(zip(keys, texts["data"].to_pylist()))
    spans = zip(
        doc_id.tolist(), variant.tolist(), start.tolist(), (start + lengths).tolist()
    )
    data = pa.array(
        (text_by_key[doc, variant_id][lo:hi] for doc, variant_id, lo, hi in spans),
        pa.binary(),
    )
    location_columns = {"doc_id": doc_id, "variant": variant, "start": start}
    return _collapse_duplicate_segments(
        pa.record_batch(
            location_columns
            | {"length": lengths.astype(np.int32), "home": group_key, "data": data}
        )
    )


def _collapse_duplicate_segments(segments: pa.RecordBatch) -> pa.Table:
    """Replace segments that also occur in an earlier document with the merged ranges they cover.

    ``segments`` must be sorted by text and start. Identical segments have the same group key, so
    the earliest one represents all of them in that group.
    """
    doc_id, variant, start, length = (
        column.to_numpy() for column in segments.columns[:4]
    )
    content_ids = segments["data"].dictionary_encode().indices.to_numpy()
    min_doc_id = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, content_ids, doc_id)
    is_duplicate = doc_id > min_doc_id[content_ids]

    text_starts = arrays.run_starts(doc_id, variant)
    position = (
        np.repeat(text_starts, np.diff(text_starts, append=len(segments))) << 32 | start
    )
    starts, ends = arrays.merge_spans(
        position[is_duplicate], (position + length)[is_duplicate]
    )
    duplicate_ranges = {
        "doc_id": doc_id[starts >> 32],
        "variant": variant[starts >> 32],
        "start": starts.astype(np.int32),
        "length": (ends - starts).astype(np.int32),
    }
    originals = pa.table(segments.filter(~is_duplicate))
    return pa.concat_tables(
        [originals, pa.table(duplicate_ranges)], promote_options="default"
    )
