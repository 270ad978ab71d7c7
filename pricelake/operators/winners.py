"""Deterministic deduplication that keeps one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def precedence_key(precedence: Sequence[str]) -> Column:
    """Return a sort key that orders rows as :func:`deduplicate` does."""
    return expr(f"struct({', '.join(precedence)})")


def deduplicate(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row per key that ranks highest by the SQL expressions in ``precedence``.

    Nulls rank lowest. The remaining columns break ties, so the result does not depend on input
    order. Partial aggregation runs before the shuffle, so a key can have any number of rows.
    """
    agg_expr, select_exprs = _dedup_expressions(df.columns, keys, precedence)
    return df.groupBy(*keys).agg(expr(agg_expr)).selectExpr(*select_exprs)


def deduplicate_sql(
    query: str, columns: Sequence[str], keys: Sequence[str], precedence: Sequence[str]
) -> str:
    """Return the SQL equivalent of :func:`deduplicate` over ``query``, for use in a view."""
    agg_expr, select_exprs = _dedup_expressions(columns, keys, precedence)
    agg_query = f"SELECT {', '.join(keys)}, {agg_expr} FROM ({query}) GROUP BY {', '.join(keys)}"
    return f"SELECT {', '.join(select_exprs)} FROM ({agg_query})"


def _dedup_expressions(
    columns: Sequence[str], keys: Sequence[str], precedence: Sequence[str]
) -> tuple[str, list[str]]:
    tiebreakers = [
        name for name in columns if name not in keys and name not in precedence
    ]
    agg_expr = f"max(struct({', '.join([*precedence, *tiebreakers])})) AS _winner"
    return agg_expr, [name if name in keys else f"_winner.{name}" for name in columns]
