"""Approximate quantiles from a mergeable sketch, to avoid collecting or sorting each group."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The rank error over n values is at most n / ACCURACY.
ACCURACY = 2_000


def approx_quantiles(column: str, **probabilities: float) -> list[Column]:
    """Return one aggregate per named quantile, using a shared sketch and no interpolation."""
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in probabilities.values()
    )
    quantiles_expr = (
        f"percentile_approx({column}, array({probabilities_sql}), {ACCURACY})"
    )
    return [
        expr(f"{quantiles_expr}[{index}] AS {name}")
        for index, name in enumerate(probabilities)
    ]
