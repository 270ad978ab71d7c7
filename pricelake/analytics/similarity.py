"""Similarity search and clustering of assets by daily return correlation."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricelake.analytics import daily
from pricelake.functions.sharing import evaluate_once
from pricelake.functions.times import DAY
from pricelake.layers.bronze import Bronze
from pricelake.operators.components import connected_components
from pricelake.operators.linking import find_spanning_links
from pricelake.operators.neighbours import nearest_neighbours
from pricelake.sources.scratch import materialize


def build_return_profiles(
    bronze: Bronze, as_of_date: date, days: int = 90, min_returns: int = 60
) -> DataFrame:
    """Build a centred unit vector of recent returns per asset, so dot products are correlations.

    Missing returns are filled with 0. Assets with too few observed returns are excluded, as are
    those whose correlation is undefined because of zero variance or an infinite return.
    """
    end = datetime.combine(as_of_date, time()) + DAY
    recent_returns = daily.compute_log_returns(
        bronze.quotes(end - (days + 1) * DAY, end)
    )
    map_entry = f"struct(datediff(DATE'{as_of_date}', quote_date), log_return)"
    zero_filled = f"transform(sequence(0, {days - 1}), age -> coalesce(known[age], 0D))"
    l2_norm = "sqrt(aggregate(raw, 0D, (sum, x) -> sum + pow(x - mean, 2)))"
    profiles = (
        recent_returns.groupBy(col("coin_id").alias("id"))
        .agg(expr(f"map_from_entries(collect_list({map_entry})) AS known"))
        .filter(f"size(known) >= {min_returns}")
        .withColumn("raw", evaluate_once(zero_filled))
        .withColumn(
            "mean", evaluate_once(f"aggregate(raw, 0D, (sum, x) -> sum + x) / {days}")
        )
        .withColumn("length", evaluate_once(l2_norm))
        .filter("array_min(raw) < array_max(raw) AND NOT isnan(length)")
    )
    return materialize(
        profiles.selectExpr("id", "transform(raw, x -> (x - mean) / length) vector")
    )


def find_similar_assets(
    profiles: DataFrame, k: int = 5, recall: float = 0.98
) -> DataFrame:
    """Find the ``k`` other assets most correlated with each asset; see ``nearest_neighbours``."""
    return nearest_neighbours(profiles, k, recall).selectExpr(
        "id AS coin_id", "place", "other_id AS similar_id", "similarity AS correlation"
    )


def group_correlated_assets(
    profiles: DataFrame, min_correlation: float = 0.9
) -> DataFrame:
    """Group assets into connected components, using ``min_correlation`` as the edge threshold."""
    components = connected_components(find_spanning_links(profiles, min_correlation))
    sizes = components.groupBy(col("root").alias("group_id")).agg(
        expr("count(*) AS followers")
    )
    return (
        profiles.join(components, "id", "left")
        .selectExpr("id AS coin_id", "coalesce(root, id) AS group_id")
        .join(sizes, "group_id", "left")
        .selectExpr("coin_id", "group_id", "1 + coalesce(followers, 0) AS group_size")
    )
