"""Word shingling: shingle hashes, MinHash signatures and exact Jaccard similarity.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
yields one shingle containing all its words; a text with no words yields none.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricelake.llm import arrays

# Each MinHash value is truncated to 16 bits.
LABEL_BYTES = 2


def hashed_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = arrays.split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes, counts = _build_shingles(
        words, word_hashes[words.ids], width, arrays.combine_hashes
    )
    hashes = hashes.view(np.int64)
    bounds = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    distinct_indices = arrays.run_starts(np.repeat(bounds[:-1], counts), hashes)
    offsets = np.searchsorted(distinct_indices, bounds)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes[distinct_indices])


def sketches(texts: pa.Array, width: int, n_hashes: int, seed: int) -> pa.Array:
    """Return each shingle set's size, 128-bit fingerprint and ``n_hashes``-value MinHash."""
    shingle_sets = hashed_sets(texts, width)
    hashes = shingle_sets.values.to_numpy()
    offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    fingerprints = [
        xxhash.xxh3_128_digest(hash_set) for hash_set in np.split(hashes, offsets[1:-1])
    ]

    multipliers = (
        np.random.RandomState(seed).randint(1 << 32, size=n_hashes, dtype=np.uint32) | 1
    )
    hashes32 = (hashes >> 32).astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    minhashes = [
        np.minimum.reduceat(hashes32 * multiplier, starts) for multiplier in multipliers
    ]
    signature_matrix = np.zeros((len(texts), n_hashes), f"<u{LABEL_BYTES}")
    signature_matrix[sizes > 0] = np.transpose(minhashes)
    signatures = arrays.pack(
        signature_matrix.ravel(), n_hashes * np.arange(len(texts) + 1)
    )
    return pa.StructArray.from_arrays(
        [sizes, pa.array(fingerprints), signatures],
        ["n_shingles", "fingerprint", "signature"],
    )


def are_similar(
    texts: pa.Array, other_texts: pa.Array, width: int, min_percent: int
) -> pa.Array:
    """Return whether each text pair has an exact Jaccard similarity of at least ``min_percent``."""
    sizes = arrays.byte_lengths(texts) + arrays.byte_lengths(other_texts)
    is_similar = np.zeros(len(texts), bool)
    for chunk in arrays.iter_chunk_slices(sizes, arrays.CHUNK_BYTES):
        n_intersection, n_union = overlap_sizes(texts[chunk], other_texts[chunk], width)
        is_similar[chunk] = (n_intersection > 0) & (
            100 * n_intersection >= min_percent * n_union
        )
    return pa.array(is_similar)


def overlap_sizes(
    texts: pa.Array, other_texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets of each text pair.

    Shingles get unique ids instead of hashes, so collisions cannot inflate the overlap.
    """
    words = arrays.split_words(pc.ascii_lower(pa.concat_arrays([texts, other_texts])))
    shingle_ids, counts = _build_shingles(
        words, words.ids.astype(np.int64) + 1, width, _encode_pairs
    )
    sides, pair_ids = (
        np.repeat(ids, counts) for ids in np.divmod(range(len(counts)), len(texts))
    )
    packed_keys = np.sort(pair_ids << 32 | shingle_ids << 1 | sides)

    def count_distinct_per_pair(keys: np.ndarray) -> np.ndarray:
        return np.bincount(
            packed_keys[arrays.run_starts(keys)] >> 32, minlength=len(texts)
        )

    n_union = count_distinct_per_pair(packed_keys >> 1)
    return count_distinct_per_pair(packed_keys) - n_union, n_union


def _build_shingles(
    words: arrays.Tokens, values: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Combine per-word ``values`` into shingles; return them in order with per-text counts."""
    # Zero-pad after each text so that a short text still forms one full-width shingle.
    padded = np.zeros(len(values) + width * words.n_texts, values.dtype)
    padded[np.arange(len(values)) + width * words.owner] = values
    n_words = words.per_text()
    starts = arrays.lengths_to_offsets(n_words + width)[:-1]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return (
        arrays.reduce_windows(padded, width, combine)[
            arrays.index_ranges(starts, counts)
        ],
        counts,
    )


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each ordered pair of ids as one collision-free id. All ids are below 2**31."""
    encoded = left * (right.max() + 1) + right
    return (
        encoded
        if encoded.max() < 1 << 31
        else np.unique(encoded, return_inverse=True)[1]
    )
