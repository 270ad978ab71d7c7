"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match
contains at least one exact piece, and an Aho-Corasick automaton finds these in a single scan. Myers'
bit-parallel edit distance (1999) then verifies each hit: first on the few surrounding pieces, which
fit in one machine word and filter out false positives in bulk, and then on the whole item.

Matching is case-insensitive, and any run of non-alphanumeric characters counts as one space. The
items are sent to the executors, so the search does not shuffle the documents.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from pricelake.llm import arrays, frames
from pricelake.sources.scratch import unique_name

_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int, start: int, end: int>>"
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_PIECES_PER_GROUP = 4
_WORD_BITS = 64
_HIT_BATCH_SIZE = 8192
_SPACE = ord(" ")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add ``benchmark_matches`` and a ``contaminated`` flag that is true if there is any match.

    ``text`` matches an item of ``benchmark`` (``item_id``, ``text``) if a substring is within
    ``error_rate`` edits per character of the whole item. Each matching item is listed once, with the
    minimum ``distance`` and the code point offsets ``start`` and ``end`` of its first best match.

    Null and empty texts match nothing. Items that are null or shorter than ``min_chars`` are not
    evidence of leakage and are ignored, and duplicate items count once. Tasks hold about
    ``block_chars`` characters of the benchmark at a time; each additional block costs another scan
    but does not affect the result.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("The error rate must be at least 0 and below 0.5")
    items = benchmark.select("item_id", frames.text_or_empty().alias("text")).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )

    def search_block(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).collect()
        return frames.per_text(
            _Matcher(block_items, error_rate, min_chars).search, _MATCHES_SCHEMA
        )

    digest = sha2(frames.utf8_bytes(), 256)
    matches = col("benchmark_matches")
    result = docs.withColumn("benchmark_matches", search_block(0))
    for block in range(1, n_blocks):
        join_key = unique_name("digest")
        block_matches_col = unique_name("matches")
        hits = docs.select(
            digest.alias(join_key), search_block(block).alias(block_matches_col)
        ).filter(size(block_matches_col) > 0)
        result = (
            result.join(frames.stored(hits.distinct()), digest == col(join_key), "left")
            .withColumn(
                "benchmark_matches",
                coalesce(concat(matches, block_matches_col), matches),
            )
            .drop(join_key, block_matches_col)
        )
    return result.withColumns(
        {"benchmark_matches": sort_array(matches), "contaminated": size(matches) > 0}
    )


def myers_distances(match_masks: Iterable, pattern_length, one=1) -> Iterator:
    """Yield the minimum edit distance from a pattern to a substring ending at each text position.

    ``match_masks`` has one bitmask per text character, marking the pattern positions that match it.
    The masks are arbitrary-precision integers, or arrays of machine words to search many texts at once.
    """
    high_bit = pattern_length - one
    full_mask = (one << high_bit) - one | one << high_bit
    vertical_pos = full_mask
    vertical_neg = full_mask ^ full_mask
    distance = pattern_length
    for match_mask in match_masks:
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance
            + (horizontal_pos >> high_bit & one)
            - (horizontal_neg >> high_bit & one)
        )
        horizontal_pos = horizontal_pos << one
        vertical_pos = (
            horizontal_neg << one | ~(diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
        yield distance


def _build_position_masks(pattern: Sequence) -> dict:
    """Map each symbol of ``pattern`` to a bitmask of the positions where it occurs."""
    masks = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``."""
    masks = _build_position_masks(pattern)
    distances = myers_distances(
        (masks.get(character, 0) for character in text), len(pattern)
    )
    return min(zip(distances, range(1, len(text) + 1)), default=(len(pattern), 0))


def _normalize_text(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the normalized text, its code points, and their offsets in the original ``text``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup = np.bincount(code_points).astype("<u4")
    for code in np.flatnonzero(lookup).tolist():
        lookup[code] = ord(chr(code).lower()[0]) if chr(code).isalnum() else _SPACE
    code_points = lookup.take(code_points)
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    source_offsets = np.flatnonzero(keep_mask)
    code_points = code_points.take(source_offsets)
    return code_points.tobytes().decode("utf-32-le"), code_points, source_offsets


class _Matcher:
    """Search index over the pieces of one block of benchmark items.

    Pieces are grouped, and a group of g pieces allows g - 1 edits. By the pigeonhole principle,
    every match has a group that stays within that limit and contains an exact piece.
    """

    def __init__(
        self, items: Sequence[tuple[int, str]], error_rate: float, min_chars: int
    ):
        normalized_items = [
            (item_id, _normalize_text(text)[0].strip()) for item_id, text in items
        ]
        self.items = [
            (item_id, text, int(error_rate * len(text)))
            for item_id, text in normalized_items
            if len(text) >= max(min_chars, 1)
        ]
        postings, groups, patterns = {}, [], []
        for item_index, (_, text, max_edits) in enumerate(self.items):
            pieces = list(
                pairwise(len(text) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            for group_pieces in np.array_split(
                pieces, math.ceil(len(pieces) / _PIECES_PER_GROUP)
            ):
                for start, end in group_pieces:
                    postings.setdefault(text[start:end], []).append(
                        (len(groups), start)
                    )
                group_start, group_end = group_pieces[0][0], group_pieces[-1][1]
                patterns.append(
                    [
                        ord(character) % 256
                        for character in text[group_start:group_end][:_WORD_BITS]
                    ]
                )
                groups.append(
                    (item_index, group_start, len(patterns[-1]), len(group_pieces) - 1)
                )

        self.groups = np.array(groups, np.int64)
        # Comparing only low bytes and truncating groups to a machine word can only add false positives.
        self.group_bits = np.zeros((len(groups), 256), np.uint64)
        for row, pattern in zip(self.group_bits, patterns):
            for symbol, mask in _build_position_masks(pattern).items():
                row[symbol] = mask
        self.uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self.first_use = arrays.lengths_to_offsets(
            np.array([len(entries) for entries in postings.values()], int)
        )
        self.piece_lengths = np.array([len(piece) for piece in postings])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark matches for each text."""
        raw_texts = texts.to_pylist()
        offsets = 1 + arrays.lengths_to_offsets(
            np.array([len(raw_text) + 1 for raw_text in raw_texts])
        )
        normalized, code_points, source_offsets = _normalize_text(
            " ".join(["", *raw_texts, ""])
        )
        bounds = np.searchsorted(source_offsets, offsets)

        best_matches = {}
        for text_index, item_index, start, end in self._windows(
            normalized, code_points, bounds
        ):
            _, pattern, max_edits = self.items[item_index]
            distance, relative_end = _find_best_match_end(
                pattern, normalized[start:end]
            )
            if (
                distance
                < best_matches.get((text_index, item_index), [max_edits + 1])[0]
            ):
                end = start + relative_end
                candidate = normalized[max(start, end - len(pattern) - distance) : end]
                start = end - _find_best_match_end(pattern[::-1], candidate[::-1])[1]
                best_matches[text_index, item_index] = (
                    distance,
                    source_offsets[start],
                    source_offsets[end - 1] + 1,
                )

        matches = [[] for _ in raw_texts]
        for (text_index, item_index), (distance, start, end) in best_matches.items():
            span = start - offsets[text_index], end - offsets[text_index]
            matches[text_index].append((self.items[item_index][0], distance, *span))
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _windows(
        self, normalized: str, code_points: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (text index, item index, start, end) for candidate windows that need full verification."""
        if not self.items:
            return
        hits = np.fromiter(
            chain.from_iterable(self.automaton.iter(normalized)), np.int64
        )
        ends, piece_ids = hits.reshape(-1, 2).T
        n_postings = self.first_use[piece_ids + 1] - self.first_use[piece_ids]
        low_bytes = code_points.astype(np.uint8)
        candidate_starts = {}
        for chunk in arrays.iter_chunk_slices(n_postings, _HIT_BATCH_SIZE):
            posting_indices = arrays.index_ranges(
                self.first_use[piece_ids[chunk]], n_postings[chunk]
            )
            hit_starts = np.repeat(
                ends[chunk] + 1 - self.piece_lengths[piece_ids[chunk]],
                n_postings[chunk],
            )
            group_ids, piece_offsets = self.uses[posting_indices].T
            is_candidate = self._group_is_near(
                group_ids, hit_starts - piece_offsets, low_bytes
            )
            text_indices = (
                np.searchsorted(bounds, hit_starts[is_candidate], "right") - 1
            )
            for text_index, item_index, start in zip(
                text_indices,
                self.groups[group_ids[is_candidate], 0],
                (hit_starts - piece_offsets)[is_candidate],
            ):
                candidate_starts.setdefault((text_index, item_index), set()).add(start)

        for (text_index, item_index), starts in candidate_starts.items():
            _, pattern, max_edits = self.items[item_index]
            starts = np.array(sorted(starts))
            merged = arrays.merge_spans(
                starts - max_edits, starts + len(pattern) + max_edits
            )
            for start, end in np.clip(
                merged, bounds[text_index], bounds[text_index + 1] - 1
            ).T.tolist():
                yield text_index, item_index, start, end

    def _group_is_near(
        self, group_ids: np.ndarray, item_start: np.ndarray, low_bytes: np.ndarray
    ):
        """Check whether each group matches near its expected offset, within its own edit limit."""
        _, group_start, length, max_edits = self.groups[group_ids].T
        start = item_start + group_start - max_edits
        row_offsets = 256 * group_ids
        masks = self.group_bits.ravel()
        match_masks = (
            masks.take(row_offsets + low_bytes.take(start + step, mode="clip"))
            for step in range((length + 2 * max_edits).max())
        )
        min_distance = length.astype(np.uint64)
        for distance in myers_distances(match_masks, min_distance, np.uint64(1)):
            min_distance = np.minimum(min_distance, distance)
        return min_distance.astype(np.int64) <= max_edits
