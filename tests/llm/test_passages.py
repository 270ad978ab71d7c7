"""Test passage deduplication against a brute-force index of all sliding byte windows."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from pricelake.llm import anchors, queries
from pricelake.llm.passages import _find_duplicates_by_window, remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_word_edits,
    generate_text,
)


def brute_force(rows, width):
    """Yield the document ID, removed spans and retained bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        first_doc_by_window.update(
            (data[pos : pos + width], doc_id) for pos in range(len(data) - width + 1)
        )
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[pos : pos + width]] < doc_id:
                removal_mask[pos : pos + width] = b"\x01" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def outcome(cleaned_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in cleaned_df.collect()
    )


def make_corpus():
    base_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    boilerplate = "all rights are reserved by their owners"
    texts = [
        base_text,
        base_text,
        passage[:49],
        passage[:49],
        long_text,
        apply_word_edits(long_text, 40, 1),
        "ab" * 9000,
    ]
    texts += [
        "ba" * 30,
        "é" * 40,
        "è" + "é" * 25,
        f"{generate_text(4, 30)} {generate_text(4, 30)}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [apply_word_edits(base_text, 3, seed) for seed in range(90)]
    texts += [
        f"{generate_text(seed, 9)} {passage} {generate_text(-seed, 9)}"
        for seed in range(10, 110)
    ]
    texts += [
        f"{generate_text(seed, 4)} {boilerplate} {generate_text(7 * seed, 4)}"
        for seed in range(200, 400)
    ]
    random.Random(0).shuffle(texts)
    duplicate_text = generate_text(5, 40)
    id_edge_cases = [
        (None, base_text),
        (None, duplicate_text),
        (9000, duplicate_text),
        (9000, duplicate_text),
        (9000, f"{duplicate_text} {base_text}"),
    ]
    return [*enumerate(texts, -50), *id_edge_cases, (2**62, duplicate_text)]


@pytest.mark.parametrize(
    "width, max_home_bytes", [(50, 1 << 20), (50, 3000), (7, 1 << 20)]
)
def test_matches_brute_force(spark, as_if_large, width, max_home_bytes):
    docs_df = make_documents_df(spark, make_corpus(), "variant cuts data kept_bytes")
    cleaned_df = remove_repeated_passages(docs_df, width, max_home_bytes)
    assert outcome(cleaned_df) == Counter(brute_force(make_corpus(), width))
    assert cleaned_df.columns == [*docs_df.columns, "removed_spans"]


def test_heavily_duplicated_text_yields_few_candidates_per_document(spark):
    # Synthetic data: 300 exact duplicates and 300 near-duplicates of one text.
    base_text = generate_text(1, 200)
    texts = [base_text] * 300 + [
        apply_word_edits(base_text, 1, seed) for seed in range(300)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    docs_df = make_documents_df(spark, rows)
    binary_df = docs_df.selectExpr(
        "doc_id", "hash(doc_id) AS variant", "binary(text) AS data"
    )
    assert anchors.find_candidate_segments(binary_df, 50).count() < 10 * len(rows)
    assert outcome(remove_repeated_passages(docs_df)) == Counter(brute_force(rows, 50))


def test_merges_duplicate_windows_in_segment_into_spans(spark):
    rows = [(b"a", 1, b"abcdef"), (b"b", 2, b"abcdeabc-cdef")]
    segments_df = spark.createDataFrame(
        rows, "digest binary, first_doc long, data binary"
    )
    spans = {
        row.first_doc: row.spans
        for row in _find_duplicates_by_window(segments_df, 3).collect()
    }
    assert spans == {1: [], 2: [(0, 8), (9, 13)]}


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "")], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]],
)
def test_preserves_text_without_repeated_passages(spark, rows):
    assert outcome(remove_repeated_passages(make_documents_df(spark, rows))) == Counter(
        (doc_id, (), (text or "").encode()) for doc_id, text in rows
    )


def test_query_on_sample_tables(spark, sample_tables):
    rows = (
        queries.read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = set()
    for doc_id, spans, kept_bytes in brute_force(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        expected.add(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        set(map(tuple, queries.repeated_passages(spark, sample_tables).collect()))
        == expected
    )
