"""Test all five stages end to end on a synthetic corpus with junk, duplicates and contamination."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from pricelake.llm import frames, queries
from tests.llm.made_up import EDGE_CASE_TEXTS, apply_word_edits, generate_text


def write_tables(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(tables.get(name, []), queries.SCHEMAS[name])
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = generate_text(-1000, 40)
    clean = {n: generate_text(n, 100 + n % 90) for n in range(300)} | {
        300: generate_text(300, 20_000)
    }
    low_quality = {
        n: generate_text(n, 100 + n % 90).replace(" ", "$$$ ") for n in range(400, 460)
    }
    duplicates = {
        n: apply_word_edits(clean[n - 500], n % 2, n) for n in range(500, 520)
    }
    contaminated = {
        n: f"{generate_text(n, 80)} {apply_word_edits(benchmark_item, n % 2, n)}"
        for n in range(600, 610)
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 700))
    texts = clean | low_quality | duplicates | contaminated | edge_cases
    rows = [(n, text, None, ["a", "b", None][n % 3], None) for n, text in texts.items()]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[0], (None, generate_text(999, 100), None, None, None)],
        labels=[(n, int(n in clean), 0) for n in clean | low_quality if n % 5],
        benchmark=[(1, benchmark_item)],
    )

    colliding_cols = dict.fromkeys(
        ("row", "score", "kept", "contaminated", "copies"), lit("mine")
    )
    input_df = docs_df = queries.read_table(spark, data_dir, "documents").withColumns(
        colliding_cols
    )
    stage_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = frames.stored(stage(spark, docs_df, data_dir))
        stage_ids.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id < 700").collect())
        )

    assert stage_ids[0] == [0, *clean, *duplicates, *contaminated]
    assert stage_ids[1] == [*clean, *contaminated]
    assert stage_ids[2] == [*clean]
    assert (
        stage_ids[4] == stage_ids[3]
        and set(stage_ids[3]) < set(clean)
        and len(set(stage_ids[3])) < len(stage_ids[3])
    )
    words_by_source = dict(
        docs_df.groupBy("source").agg(F.sum(frames.word_count())).collect()
    )
    assert words_by_source["b"] / words_by_source[None] == pytest.approx(2, rel=0.05)
    assert docs_df.select("shard", "position").distinct().count() == docs_df.count()


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
