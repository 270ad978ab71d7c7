"""Test source mixing against a reference that iteratively redistributes capped sources' excess."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from pricelake.llm import mixing, queries
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, split_words


def redistribute_targets(sizes, weights, fraction=1.0):
    capped = set()
    while True:
        remaining_budget = fraction * sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                s: 3 * sizes[s] if s in capped else scale * weights[s] for s in sizes
            }
        capped |= over_cap


def assert_meets_targets(rows, fraction=1.0):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        size = row["size"] or 0
        sizes[row.source] += size
        sampled_sizes[row.source] += size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), fraction
    )
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.copies <= 3
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1e-6 for s in sizes
    )


@pytest.fixture(scope="module")
def sized(spark):
    sources = (
        ["Z"] * 8
        + ["a"] * 9000
        + ["b"] * 900
        + ["c"] * 1200
        + ["é"] * 3000
        + [None] * 2000
    )
    rows = [(n, source, 1 + n * n % 97) for n, source in enumerate(sources)]
    rows += [(None, "a", 0), (9, "a", None), (-1, "wordless", 0)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_meets_targets_and_larger_mix_is_superset_of_smaller(spark, as_if_large, sized):
    copy_counts = []
    for fraction in (0.3, 1.0):
        plan = mixing.plan_mix(
            sized, mixing.assign_cyclic_weights(sized, (5, 2, 1)), fraction
        )
        rows = mixing.with_copy_counts(sized, plan).orderBy("doc_id", "size").collect()
        assert_meets_targets(rows, fraction)
        copy_counts.append([row.copies for row in rows])
    assert all(
        small_count <= large_count
        for small_count, large_count in zip(*copy_counts, strict=True)
    )

    docs_df = sized.withColumns(
        dict.fromkeys(("copies", "row", "target", "seed"), lit("mine"))
    )
    mix_df = mixing.apply_mix_plan(docs_df.repartition(5), plan)
    assert mix_df.columns == docs_df.columns and mix_df.filter(
        "copies = 'mine'"
    ).count() == sum(copy_counts[1])


def test_zero_or_missing_weights_and_empty_input(spark, sized):
    weights_df = spark.createDataFrame(
        [("Z", 1.0), ("a", 0.0)], "source string, weight double"
    )
    mix_df = mixing.apply_mix_plan(sized, mixing.plan_mix(sized, weights_df))
    assert mix_df.groupBy("source").count().collect() == [("Z", 24)]
    assert mixing.apply_mix_plan(
        sized, mixing.plan_mix(sized.limit(0), weights_df)
    ).isEmpty()


def test_size_equals_word_count(spark):
    texts = [*EDGE_CASE_TEXTS, "go " * 300_000]
    docs_df = make_documents_df(spark, enumerate(texts), "source size")
    sizes = [
        row["size"]
        for row in queries.compute_word_counts(docs_df).orderBy("doc_id").collect()
    ]
    assert sizes == [len(split_words(text)) for text in texts]


def test_query_on_sample_tables_uses_no_python_udfs(spark, sample_tables, capsys):
    mix_df = queries.source_mix(spark, sample_tables)
    assert_meets_targets(mix_df.collect())
    mix_df.explain()
    assert "Python" not in capsys.readouterr().out
