"""Run the corpus operators with production settings on full tables read from a folder.

The results are compact audit tables with counts, verdicts and hashes instead of raw text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from pricelake.llm import chat, frames, mixing, personal_data, quality, urls
from pricelake.llm.decontamination import find_benchmark_items
from pricelake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from pricelake.llm.passages import remove_repeated_passages
from pricelake.llm.repetition import evaluate_repetition
from pricelake.llm.sharding import shard_documents
from pricelake.sources import scratch

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality.RuleEnsemble:
    """Train the quality classifier on the labels in ``folder``, excluding the holdout set."""
    labels = read_table(spark, folder, "labels")
    return quality.fit_rule_ensemble(docs, labels.filter(~is_held_out()))


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and the word count (``size``) to avoid recounting."""
    return frames.stored(
        docs.select("doc_id", "source", frames.word_count().alias("size"))
    )


def build_mix_plan(word_counts: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return mixing.plan_mix(
        word_counts, mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with counts and a hash of the unobfuscated ones."""

    def format_spans(spans_col: str) -> Column:
        parts = f"transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return array_join(expr(parts), ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long")

    pii_df = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return pii_df.withColumn(
        "plain", F.filter("pii_spans", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
        size("pii_spans").cast("long").alias("n_spans"),
    )


def classify_page_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block pages by ``URL_RULES``, falling back to a model fit on ``labelled_urls``."""
    classified = urls.classify_urls(pages, urls.fit_url_model(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of ``SHARDS`` byte-balanced shards, at position ``slot``."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("text_crc32", crc32(frames.utf8_bytes()))
    return shard_documents(
        docs, SHARDS, scratch.create_temp_folder(spark, "slot-maps")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality and flag those in the holdout set."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, train_quality_model(spark, docs, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, across all copies."""
    word_counts = compute_word_counts(read_table(spark, folder, "documents"))
    return mixing.with_copy_counts(word_counts, build_mix_plan(word_counts)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, then hash the turns and loss text parsed from the result."""
    parsed_columns = {
        "turns": chat.parse_turns(col("formatted")),
        "trained": chat.extract_loss_text(col("segments")),
    }
    lines = expr(r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))")
    examples = chat.format_conversations(turns).withColumns(parsed_columns)
    return examples.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "first_bad_turn",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and minimum distance."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("benchmark_matches").cast("long").alias("n_items"),
        array_join(col("benchmark_matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        array_min("benchmark_matches.distance").alias("least_distance"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 bytes or more found in an earlier document, and hash the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        length(frames.utf8_bytes()).cast("long").alias("n_bytes"),
        (length(frames.utf8_bytes()) - length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity of 4-word shingles; keep the first per group."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(words=4)
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "longest_repeat",
        "covered_fraction",
    )
