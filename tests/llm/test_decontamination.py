"""Test benchmark matching against a dynamic-programming edit-distance reference."""

import random
import re

import numpy as np
import pytest

from pricelake.llm import queries
from pricelake.llm.decontamination import find_benchmark_items
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text

BENCHMARK_SCHEMA = queries.SCHEMAS["benchmark"]


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def least_distance(pattern, text):
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(pattern, 1):
        dp_row = np.append(
            prefix_len,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (code_points != ord(char))),
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def add_typos(text, n_edits, rng):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["ж"], ["y", chars[pos]]])
    return "".join(chars)


@pytest.mark.parametrize(
    "error_rate, block_chars", [(0.1, 10**6), (0.25, 500), (0.01, 10**6)]
)
def test_matches_brute_force(spark, error_rate, block_chars):
    rng = random.Random(0)
    items = [
        *enumerate(generate_text(seed, 5 + 7 * seed) for seed in range(6)),
        (6, "ab " * 20),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        items[5][1][:130],
        items[5][1][130:],
        items[4][1][:-9],
        items[4][1][9:],
    ]
    for seed in range(200):
        item = rng.choice(items)[1]
        noisy_item = add_typos(
            item, int(rng.uniform(0, 1.6 * error_rate) * len(item)), rng
        )
        context = generate_text(seed + 50, seed % 20), generate_text(
            -seed - 50, seed % 3
        )
        texts.append(
            f"{context[0]}?! {noisy_item.upper() if seed % 2 else noisy_item} {context[1]}".strip(
                "?! "
            )
        )
    rows = [*enumerate(texts), (None, items[1][1] + items[2][1] * 2), (9, texts[9])]
    benchmark_df = spark.createDataFrame(
        [*items, items[0], (7, None), (8, ""), (9, "ka")], BENCHMARK_SCHEMA
    )

    docs_df = make_documents_df(spark, rows, "item_id contaminated benchmark_matches")
    results = find_benchmark_items(
        docs_df, benchmark_df, error_rate, block_chars=block_chars
    ).collect()
    assert (
        len(results) == len(rows)
        and 80 < sum(row.contaminated for row in results) < 200
    )
    for row in results:
        patterns = {item_id: normalize_text(item) for item_id, item in items}
        distances = {
            n: least_distance(pattern, normalize_text(row.text))
            for n, pattern in patterns.items()
        }
        expected = [
            (n, d) for n, d in distances.items() if d <= error_rate * len(patterns[n])
        ]
        assert [match[:2] for match in row.benchmark_matches] == expected
        for item_id, distance, start, end in row.benchmark_matches:
            assert (
                least_distance(patterns[item_id], normalize_text(row.text[start:end]))
                <= distance + 2
            )


def test_very_long_texts_and_empty_tables(spark):
    item = generate_text(1, 1500)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{generate_text(2, 150_000)} {item} {generate_text(3, 10)}"),
            (2, "a" * 10**6),
        ],
    )
    benchmark_df = spark.createDataFrame([(1, item)], BENCHMARK_SCHEMA)
    contaminated_row, clean_row = (
        find_benchmark_items(docs_df, benchmark_df).orderBy("doc_id").collect()
    )
    assert [
        contaminated_row.text[start:end]
        for *_, start, end in contaminated_row.benchmark_matches
    ] == [item]
    assert not clean_row.contaminated
    assert (
        find_benchmark_items(docs_df, benchmark_df.limit(0))
        .filter("contaminated")
        .isEmpty()
    )
    assert find_benchmark_items(docs_df.limit(0), benchmark_df).isEmpty()


def test_query_finds_all_exact_matches_in_sample_tables(spark, sample_tables):
    docs_df, items = (
        queries.read_table(spark, sample_tables, name)
        for name in ("documents", "benchmark")
    )
    items = [normalize_text(item.text) for item in items.collect()]
    rows = (
        queries.benchmark_leaks(spark, sample_tables).join(docs_df, "doc_id").collect()
    )
    assert any(row.contaminated for row in rows)
    for row in rows:
        text = normalize_text(row.text)
        assert (row.least_distance == 0) == any(item in text for item in items)
