"""Quality rules that reject repetitive documents.

A suffix array over a document's words makes identical phrases adjacent. Suffixes with a common
prefix form nested LCP intervals, and the innermost interval around a suffix gives the longest
repeat starting there. The rules limit the longest repeat and the fraction covered by all repeats.
Documents are evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from pricelake.llm import arrays, frames, suffixes

_SYMBOL_PATTERN = "[#*$%&|<>]"
_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "longest_repeat": "long",
    "covered_chars": "long",
    "repeat_spans": frames.SPANS_SCHEMA,
}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. Lengths are in words.

    The base rules require ``min_words`` words, with at most ``max_window_percent`` in repeated
    n-grams of length ``window``. In addition, repeats of ``min_repeat`` words or more may cover at
    most ``max_covered`` of the word characters, and none may be longer than ``max_repeat``.
    """

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_repeat: int = 5
    max_covered: float = 0.4
    max_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics over the full ``text``, plus ``base_failed`` and ``kept`` flags.

    ``repeat_spans`` holds the covered word ranges (end exclusive), including first occurrences and
    overlaps. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. Null or empty
    text scores 0 on every metric and fails as too short. Duplicate rows get the same result.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics = frames.per_text(partial(_compute_metrics, rules=rules), schema)
    n_words = col("n_words")
    coverage = col("covered_chars") / greatest("word_chars", lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    within_limits = (coverage <= rules.max_covered) & (
        col("longest_repeat") <= rules.max_repeat
    )
    return frames.with_fields(docs, metrics, _METRIC_TYPES).withColumns(
        {
            "covered_fraction": coverage,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def _longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    suffix_array = suffixes.build_suffix_array(symbols)
    lcp = suffixes.build_lcp_array(symbols, suffix_array)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    words = arrays.split_words(texts)
    lines = arrays.split_lines(texts)
    n_words = words.per_text()
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    n_symbols = pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN).to_numpy()[
        words.ids
    ]

    repeat_lengths = _longest_repeat_lengths(words.symbols())
    positions = np.arange(len(repeat_lengths))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owner, repeat_lengths)

    def build_coverage_mask(min_length: int) -> np.ndarray:
        return (
            np.maximum.accumulate(
                (positions + repeat_lengths) * (repeat_lengths >= min_length)
            )
            > positions
        )

    repeat_positions = positions[repeat_lengths >= rules.min_repeat]
    text_ids = words.owner[repeat_positions]
    starts = repeat_positions - arrays.lengths_to_offsets(n_words)[text_ids]
    metrics = [
        n_words,
        words.per_text(word_lengths),
        words.per_text(n_symbols),
        lines.per_text() - lines.distinct_per_text(),
        words.per_text(build_coverage_mask(rules.window)),
        longest_repeat,
        words.per_text(word_lengths * build_coverage_mask(rules.min_repeat)),
        arrays.build_span_lists(
            text_ids, starts, starts + repeat_lengths[repeat_positions], len(texts)
        ),
    ]
    return pa.StructArray.from_arrays(metrics, list(_METRIC_TYPES))
