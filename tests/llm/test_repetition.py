"""Test the repetition rules against brute-force word n-gram counts."""

import random
import re
from collections import Counter

from pricelake.llm import queries
from pricelake.llm.repetition import RepetitionRules, evaluate_repetition
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


def repeated_ngram_positions(words, width):
    ngrams = [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(width)
    }


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(repeated_ngram_positions(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def test_matches_brute_force(spark):
    rng = random.Random(0)
    tokens = ["a ", "b ", "é#\n", "<c> ", "a b a ", " \n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(90))) for _ in range(150)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[3]), (3, texts[3])]
    results = evaluate_repetition(
        make_documents_df(spark, rows, "n_words kept record")
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        words, longest = split_words(row.text), row.longest_repeat
        assert (
            row.asDict().items()
            >= (reference_metrics(row.text) | {"record": "mine"}).items()
        )
        assert not repeated_ngram_positions(words, longest + 1) and (
            longest == 0 or repeated_ngram_positions(words, longest)
        )
        covered_positions = [
            pos for start, end in row.repeat_spans for pos in range(start, end)
        ]
        assert covered_positions == sorted(repeated_ngram_positions(words, 5))
        assert row.covered_chars == sum(len(words[pos]) for pos in covered_positions)


def test_each_threshold_rejects_independently(spark):
    short_passage = generate_text(1, 45)
    long_passage = generate_text(2, 250)
    texts = [
        generate_text(3, 200),
        f"{short_passage} {generate_text(4, 110)} {short_passage}",
        f"{long_passage} {generate_text(5, 4000)} {long_passage}",
        generate_text(6, 49),
    ]
    rules = RepetitionRules(max_covered=0.4, max_repeat=200)
    results = (
        evaluate_repetition(make_documents_df(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in results] == [False, False, False, True]
    assert [row.kept for row in results] == [True, False, False, False]


def test_very_long_texts_and_empty_input(spark):
    rows = [(1, "go " * 400_000), (2, "x" * 2_000_000)]
    result_df = evaluate_repetition(make_documents_df(spark, rows)).orderBy("doc_id")
    assert result_df.select("n_words", "longest_repeat").collect() == [
        (400_000, 399_999),
        (1, 0),
    ]
    assert evaluate_repetition(make_documents_df(spark, [])).isEmpty()


def test_query_on_sample_tables(spark, sample_tables):
    docs_df = queries.read_table(spark, sample_tables, "documents")
    for row in (
        queries.repetition_verdicts(spark, sample_tables)
        .join(docs_df, "doc_id")
        .collect()
    ):
        assert row.asDict().items() >= reference_metrics(row.text).items()
        assert not (row.kept and row.base_failed)
