"""Test the rule-ensemble quality classifier, including its accuracy on held-out documents."""

import pytest
from pyspark.sql.functions import expr

from pricelake.llm import queries
from pricelake.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_and_scores_with_fixed_ensemble(spark):
    rule = (Condition("n_words", True, 4), Condition("symbol_words", False, 0.5))
    docs_df = make_documents_df(
        spark, [(1, "GO go go!\n\n# 12 12 12\n# 12 12 12"), (2, None)]
    )
    text_row, null_row = (
        score_quality(docs_df, RuleEnsemble(0.0, {rule: 1.0}))
        .orderBy("doc_id")
        .collect()
    )
    assert text_row.statistics.asDict() == pytest.approx(
        {
            "n_words": 11,
            "word_length": 21 / 11,
            "words_per_line": 11 / 3,
            "distinct_words": 5 / 11,
            "stuttered_words": 4 / 11,
            "repeated_pairs": 4 / 11,
            "distinct_lines": 2 / 3,
            "upper_case_words": 1 / 11,
            "symbol_words": 2 / 11,
            "exclaiming_words": 1 / 11,
            "digit_words": 6 / 11,
            "letterless_words": 8 / 11,
            "punctuated_words": 0,
        }
    )
    assert not any(null_row.statistics)
    assert (round(text_row.score, 4), text_row.predicted) == (0.7311, 1)
    assert (null_row.score, null_row.predicted) == (0.5, 0)


def test_learns_conjunction_from_bounded_sample(spark):
    # Only texts that are both short and uppercase are low quality.
    texts = [generate_text(n, 10 + n % 7 if n % 2 else 90 + n % 31) for n in range(800)]
    texts = [text.upper() if n % 4 < 2 else text for n, text in enumerate(texts)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(0, 100_000)]),
        (None, "a"),
        (0, texts[0]),
    ]
    docs_df = make_documents_df(spark, rows, "label score statistics quality")
    label_rows = [(n, int(n % 4 != 1)) for n in range(600)] + [
        (0, 1),
        (None, 0),
        (2, None),
        (-5, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)

    model = fit_rule_ensemble(docs_df, labels_df, max_examples=400)
    assert model == fit_rule_ensemble(
        docs_df.repartition(3), labels_df, max_examples=400
    )
    assert 0 < len(model.weights) <= 20 and " and " in str(model)
    scored_rows = (
        score_quality(docs_df, model).select("doc_id", "score", "predicted").collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row.doc_id in range(600, 800)]
    assert all(row.predicted == (row.doc_id % 4 != 1) for row in held_out_rows)


@pytest.mark.parametrize(
    "known, score", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0), ([(1, 0), (2, 1)], 0.5)]
)
def test_uninformative_labels_yield_constant_score(spark, known, score):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, None)])
    model = fit_rule_ensemble(docs_df, spark.createDataFrame(known, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        score,
        score,
    ]
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_held_out_recall_on_sample_tables(spark, larger_tables):
    labels_df = queries.read_table(spark, larger_tables, "labels")
    scored_df = (
        queries.quality_scores(spark, larger_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = (
        scored_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)
