"""Test near-duplicate grouping against a brute-force pairwise Jaccard comparison."""

import random
from itertools import combinations

from pricelake.llm import queries
from pricelake.llm.near_duplicates import (
    LshForestConfig,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_word_edits,
    generate_text,
    split_words,
)


def brute_force(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[pos : pos + width]) for pos in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 5 * min_size >= 4 * max_size and groups[a] is not groups[b]:
            intersection_size = len(shingles[a] & shingles[b])
            if 100 * intersection_size >= 80 * (
                min_size + max_size - intersection_size
            ):
                groups[a] |= groups[b]
                groups.update(dict.fromkeys(groups[b], groups[a]))
    return {
        (a, len(shingles[a]), min(groups[a]), a == min(groups[a])) for a in shingles
    }


def make_corpus():
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    long_text = generate_text(3, 40_000)
    texts = [apply_word_edits(base_text, 1 + seed % 6, seed) for seed in range(300)] + [
        base_text
    ] * 100
    texts += [
        f"{boilerplate} {generate_text(seed, 5 + seed % 30)}" for seed in range(10, 160)
    ]
    edit_chain = [generate_text(4, 150)]
    for seed in range(40):
        edit_chain.append(apply_word_edits(edit_chain[-1], 3, seed))
    unique_words = [f"n{number}" for number in range(103)]
    threshold_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:83]),
        " ".join(unique_words[21:]),
    ]
    short_texts = [
        "a b",
        "A\tB ",
        "b a",
        "É b",
        "é b",
        "a b c d",
        "a b c",
        "a a a a",
        "a a a a a a",
    ]
    texts += [
        *edit_chain,
        *threshold_texts,
        *short_texts,
        long_text,
        apply_word_edits(long_text, 300, 0),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


def test_matches_brute_force(spark, as_if_large):
    docs_df = make_documents_df(spark, make_corpus(), "id root signature kept")
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(words=4), LshForestConfig(leaf_size=16)
    )
    assert sorted(map(tuple, groups_df.collect())) == sorted(
        brute_force(make_corpus(), 4)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (4, text),
        (2, apply_word_edits(text, 1, 0)),
        (7, other_text),
        (7, other_text),
        (None, text),
        (8, None),
    ]
    docs_df = make_documents_df(spark, [*rows, (9, None)], "kept component_id place")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [
        row.doc_id
        for row in deduplicated_df.filter("kept = 'mine'").orderBy("doc_id").collect()
    ]
    assert ids == [None, 2, 7, 8, 9]


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_on_sample_tables(spark, sample_tables):
    rows = (
        queries.read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    groups_df = queries.near_duplicate_components(spark, sample_tables)
    assert sorted(map(tuple, groups_df.collect())) == sorted(brute_force(rows, 4))
