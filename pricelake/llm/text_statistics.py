"""Document-level statistics that distinguish prose from noise in any space-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pricelake.llm import arrays, frames

# Each statistic is the fraction of words that match its pattern.
_WORD_RATIO_PATTERNS = {
    "symbol_words": r"[#*$%&|<>=~^{}\\]",
    "exclaiming_words": r"[!?]",
    "digit_words": r"[0-9]",
    "letterless_words": r"^\PL+$",
    "punctuated_words": r"[.,;:]$",
}
STATISTIC_NAMES = (
    "n_words",
    "word_length",
    "words_per_line",
    "distinct_words",
    "stuttered_words",
    "repeated_pairs",
    "distinct_lines",
    "upper_case_words",
    *_WORD_RATIO_PATTERNS,
)


def text_statistics() -> Column:
    """Return a struct of the ``STATISTIC_NAMES`` fields for ``text``; all 0 if it has no words."""
    return frames.per_text(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = arrays.split_words(texts)
    lines = arrays.split_lines(texts)
    n_words = words.per_text()
    n_lines = np.maximum(lines.per_text(), 1)
    divisor = np.maximum(n_words, 1)
    # Most words are purely alphabetic and cannot match any pattern, so skip them.
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words.vocabulary))
    candidates = words.vocabulary.filter(is_non_alpha)

    def average_per_text(vocab_values: pa.Array) -> np.ndarray:
        return (
            words.per_text(vocab_values.to_numpy(zero_copy_only=False)[words.ids])
            / divisor
        )

    def match_vocabulary(pattern: str) -> pa.Array:
        return pc.replace_with_mask(
            is_non_alpha, is_non_alpha, pc.match_substring_regex(candidates, pattern)
        )

    def compute_adjacent_duplicate_ratio(values: np.ndarray) -> np.ndarray:
        return (
            1
            - np.bincount(words.owner[arrays.run_starts(values)], None, len(texts))
            / divisor
        )

    radix = len(words.vocabulary) + 1
    next_word_ids = np.roll(words.ids + 1, -1)
    next_word_ids[np.cumsum(n_words[n_words > 0]) - 1] = 0
    bigram_keys = np.sort((words.owner * radix + words.ids) * radix + next_word_ids)
    statistics = [
        n_words.astype(float),
        average_per_text(pc.utf8_length(words.vocabulary)),
        n_words / n_lines,
        words.distinct_per_text() / divisor,
        compute_adjacent_duplicate_ratio(words.symbols()) * (n_words > 0),
        compute_adjacent_duplicate_ratio(bigram_keys) * (n_words > 0),
        lines.distinct_per_text() / n_lines,
        average_per_text(pc.utf8_is_upper(words.vocabulary)),
        *(
            average_per_text(match_vocabulary(pattern))
            for pattern in _WORD_RATIO_PATTERNS.values()
        ),
    ]
    return pa.StructArray.from_arrays(statistics, STATISTIC_NAMES)
