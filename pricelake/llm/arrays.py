"""Array helpers for executor-side code that processes one Arrow batch at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Fibonacci hashing multiplier (2**64 divided by the golden ratio): odd, with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``limit`` by at most their last item's size."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def unpack(values: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> np.ndarray:
    """Return the concatenated binary ``values`` as one NumPy array of ``dtype``."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype)
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end].view(dtype)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ``values`` between each pair of consecutive ``offsets`` into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def reduce_windows(
    values: np.ndarray, width: int, combine, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` items by doubling; each input spans ``covered`` items.

    The last step may combine overlapping halves, which is valid for minima and hashes but not sums.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, which must be sorted by start."""
    max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_end[:-1]
    return starts[is_new_span], max_end[np.roll(is_new_span, -1)]


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Return a list of merged spans for each row. Input must be sorted by row index, then start."""
    row_offsets = row_indices.astype(np.int64) << 32
    starts, ends = merge_spans(row_offsets + starts, row_offsets + ends)
    spans = pa.StructArray.from_arrays(
        [pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))],
        ["start", "end"],
    )
    offsets = np.searchsorted(starts >> 32, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


class Tokens(NamedTuple):
    """The words or lines of ``n_texts`` texts, in order, as indices into ``vocabulary``."""

    ids: np.ndarray
    owner: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the tokens in each text, or sum their ``weights`` if given."""
        return np.bincount(self.owner, weights, self.n_texts).astype(np.int64)

    def symbols(self) -> np.ndarray:
        """Return a composite integer key of text index and token ID for each token."""
        return self.owner << 32 | self.ids

    def distinct_per_text(self) -> np.ndarray:
        """Count the distinct tokens in each text."""
        sorted_keys = np.sort(self.symbols())
        return np.bincount(
            sorted_keys[run_starts(sorted_keys)] >> 32, minlength=self.n_texts
        )


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace."""
    return _encode_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts into lines, dropping blank ones."""
    return _encode_tokens(pc.split_pattern(texts, "\n"))


def _encode_tokens(token_lists: pa.ListArray) -> Tokens:
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    is_nonblank = (byte_lengths(pc.ascii_ltrim_whitespace(encoded.dictionary)) > 0)[ids]
    return Tokens(
        ids[is_nonblank],
        text_indices[is_nonblank],
        encoded.dictionary,
        len(token_lists),
    )
