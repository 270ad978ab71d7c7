"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
)

from pricelake.llm import arrays
from pricelake.sources import scratch

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def utf8_bytes(column_name: str = "text") -> Column:
    """Cast the column to binary, treating null as empty."""
    return coalesce(column_name, lit("")).cast("binary")


def word_count(column_name: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column_name, lit(_WORD_PATTERN)), lit(0)).cast("long")


def per_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | None = None
) -> Column:
    """Apply ``func``, which returns one value per input text, to ``text`` as an Arrow UDF.

    ``func`` receives small chunks of whole texts regardless of Spark's batch size, so its memory
    usage scales with the longest text.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunk_slices(
            arrays.byte_lengths(texts), arrays.CHUNK_BYTES
        )
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    chunked_udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return chunked_udf(text_or_empty() if text is None else text)


def with_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given fields of ``struct_col`` to ``df`` as top-level columns."""
    temp_col = scratch.unique_name("record")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and clean up its shuffle files immediately."""
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` (see :func:`stored`) and delete its intermediate tables."""
    path = f"{scratch.create_temp_folder(spark, 'stage')}/rows"
    with scratch.scope():
        df = build_df()
        with settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)
