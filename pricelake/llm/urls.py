"""Allow or block URLs using explicit rules, falling back to a trained model.

The model is a logistic regression on hashed character n-grams of host and path. Its size is fixed
by the number of hash bins, and classification requires no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from pricelake.llm import arrays, frames
from pricelake.llm.logistic import fit_logistic, sigmoid

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


class UrlRule(NamedTuple):
    """A rule applying ``verdict`` to ``host`` and its subdomains under the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with one weight per hash bin. Positive weights favour blocking."""

    weights: np.ndarray
    intercept: float

    def block_scores(self, addresses: pa.Array) -> pa.Array:
        """Return the probability that each address (host plus path) should be blocked."""
        rows, columns, values = _extract_features(
            addresses.to_pylist(), len(self.weights)
        )
        margins = np.bincount(rows, self.weights[columns] * values, len(addresses))
        return pa.array(sigmoid(margins + self.intercept))


def fit_url_model(
    labelled_urls: DataFrame,
    n_bins: int = 1 << 16,
    ridge: float = 1e-4,
    max_examples: int = 20_000,
) -> UrlModel:
    """Fit a model on the ``url`` column and the boolean ``blocked`` label.

    Rows with a null in either column are dropped and the rest are deduplicated. At most
    ``max_examples`` are sampled by hash. With no examples, the model blocks nothing.
    """
    examples = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .select(concat(*_parse_host_and_path()).alias("address"), "blocked")
        .distinct()
        .orderBy(xxhash64("address"), "address", "blocked")
        .take(max_examples)
    )
    if not examples:
        return UrlModel(np.zeros(n_bins), -np.inf)
    addresses, labels = zip(*examples)
    rows, columns, values = _extract_features(addresses, n_bins)
    active_bins, columns = np.unique(columns, return_inverse=True)
    weights = np.zeros(n_bins)
    weights[active_bins], intercept = fit_logistic(
        lambda coefficients: np.bincount(
            rows, coefficients[columns] * values, len(addresses)
        ),
        lambda residuals: np.bincount(
            columns, residuals[rows] * values, len(active_bins)
        ),
        np.array(labels, float),
        ridge=ridge,
        steps=300,
    )
    return UrlModel(weights, intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` for each ``url``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``, which falls back to the model. Matching
    rules take precedence by total length, then host length, then ``block`` over ``allow``. If no
    rule matches, the verdict is ``block`` when the score exceeds ``threshold``.
    """
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    ranked_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    best_match = coalesce(
        *map(match_rule, reversed(ranked_rules)), lit(None).cast("array<string>")
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    score = frames.per_text(model.block_scores, "double", concat(host, path))
    return (
        pages.withColumns(dict(zip(("host", "path"), _parse_host_and_path())))
        .withColumn("block_score", score)
        .withColumns(
            {"rule": best_match[0], "verdict": coalesce(best_match[1], model_verdict)}
        )
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(frames.text_or_empty("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _extract_features(
    addresses: Sequence[str], n_bins: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram features in COO format. Host and path are hashed and scaled separately."""
    fields = [
        f"^{part}$"
        for address in addresses
        for part in address.lower().partition("/")[::2]
    ]
    char_codes = np.frombuffer("".join(fields).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_field_ids = np.repeat(np.arange(len(fields)), [len(field) for field in fields])
    char_codes = 2 * char_codes + (char_field_ids % 2).astype(np.uint64)
    field_id_chunks, hashes = [], []
    for length in _NGRAM_LENGTHS:
        ngrams = arrays.reduce_windows(char_codes, length, arrays.combine_hashes)
        valid_starts = np.flatnonzero(
            char_field_ids[: len(ngrams)] == char_field_ids[length - 1 :]
        )
        field_id_chunks.append(char_field_ids[valid_starts])
        hashes.append(ngrams[valid_starts] >> np.uint64(32))
    field_ids = np.concatenate(field_id_chunks)
    columns = np.concatenate(hashes).astype(np.int64) % n_bins
    return field_ids // 2, columns, 1 / np.sqrt(np.bincount(field_ids)[field_ids])
