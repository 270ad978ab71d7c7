"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
``documents``, ``labels`` and ``benchmark``. All but the last preserve the input schema. Every
stage treats null text as an empty string and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from pricelake.llm import frames, queries
from pricelake.llm.decontamination import find_benchmark_items
from pricelake.llm.mixing import apply_mix_plan
from pricelake.llm.near_duplicates import drop_near_duplicates
from pricelake.llm.quality import score_quality
from pricelake.llm.sharding import shard_documents, write_shards
from pricelake.session import get_session
from pricelake.sources import scratch


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the text and the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule ensemble. Without labels, all documents are kept."""
    scored = score_quality(
        _with_original_row(docs), queries.train_quality_model(spark, docs, sf_dir)
    )
    return scored.filter("predicted = 1").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing an id or 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 10% of the item."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    flagged = find_benchmark_items(_with_original_row(docs), benchmark)
    return flagged.filter("NOT contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Copies keep their ``doc_id``."""
    return apply_mix_plan(
        docs, queries.build_mix_plan(queries.compute_word_counts(docs))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including copies, a ``shard`` and a unique ``position`` within it."""
    return shard_documents(
        docs, queries.SHARDS, scratch.create_temp_folder(spark, "slot-maps")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frames.stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(get_session(), args.source), args.output)


if __name__ == "__main__":
    main()
