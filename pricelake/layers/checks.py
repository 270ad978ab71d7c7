"""Not-null checks on silver and gold."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricelake.layers import silver
from pricelake.sources.scratch import materialize

REQUIRED_COLUMNS = {
    "silver": ("coin_id", "price", "observed_at"),
    "gold": ("coin_id", "moving_avg_24h"),
}

_SILVER_FAILURE_PREDICATE = " OR ".join(
    f"{name} IS NULL" for name in REQUIRED_COLUMNS["silver"]
)


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in one pass, returning ``checked_rows`` and ``failures`` for each column."""
    counts_df = df.selectExpr(
        "count(*) AS checked_rows",
        *(f"count_if({name} IS NULL) AS {name}" for name in columns),
    )
    return counts_df.unpivot("checked_rows", list(columns), "column_name", "failures")


def build_null_report(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Return one not-null check result per required silver and gold column."""

    def check_layer(layer: str, df: DataFrame) -> DataFrame:
        return count_nulls(df, REQUIRED_COLUMNS[layer]).selectExpr(
            f"'{layer}' AS layer",
            "column_name",
            "checked_rows",
            "failures",
            "failures = 0 AS passed",
        )

    return check_layer("silver", silver_df).unionByName(check_layer("gold", gold_df))


def silver_failures(quotes_df: DataFrame) -> DataFrame:
    """Return the silver rows that fail a check, without deduplicating all bronze quotes.

    A silver row can only fail if a bronze row with the same key has a null. One scan finds those
    keys, so clean data leaves nothing to shuffle or deduplicate.
    """
    return silver.deduplicate_quotes(
        _find_quotes_sharing_failed_keys(quotes_df, among=quotes_df)
    ).filter(_SILVER_FAILURE_PREDICATE)


def update_silver_failures(
    previous_failures_df: DataFrame,
    new_quotes_df: DataFrame,
    read_all_quotes: Callable[[], DataFrame],
) -> DataFrame:
    """Incrementally update the previous silver failures with a batch of new quotes.

    A full file listing and scan is needed only if a new quote has a null in a required column,
    since an existing row with the same key may take precedence over it.
    """
    candidates_df = previous_failures_df.unionByName(new_quotes_df)
    if not new_quotes_df.filter(_SILVER_FAILURE_PREDICATE).isEmpty():
        candidates_df = candidates_df.unionByName(
            materialize(
                _find_quotes_sharing_failed_keys(new_quotes_df, among=read_all_quotes())
            )
        )
    return silver_failures(candidates_df)


def _find_quotes_sharing_failed_keys(
    quotes_df: DataFrame, among: DataFrame
) -> DataFrame:
    failed_keys_df = materialize(
        quotes_df.filter(_SILVER_FAILURE_PREDICATE)
        .select(*silver.KEY)
        .distinct()
        .toDF("id", "at")
    )
    return among.join(
        failed_keys_df, expr("coin_id <=> id AND observed_at <=> at"), "left_semi"
    )
