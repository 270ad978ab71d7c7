"""Evaluate an expensive expression once and reuse the result.

Catalyst inlines a column's expression into every pushed-down filter and does not eliminate common
subexpressions inside lambdas. JSON parsing or array construction can then run many times per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def evaluate_once(value: Column | str) -> Column:
    """Wrap ``value`` so that downstream filters and projections do not recompute it."""
    return explode(array(expr(value) if isinstance(value, str) else value))


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to the result of ``value`` within the SQL expression ``body``."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"
