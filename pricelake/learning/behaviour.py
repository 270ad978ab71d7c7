"""Cluster assets by return behaviour, from pegged to highly volatile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, lit

from pricelake.sources.scratch import materialize

FEATURE_COLUMNS = ("typical_move", "up_share", "jump_share")


def cluster_assets(
    returns: DataFrame,
    num_clusters: int = 5,
    min_returns: int = 30,
    jump_threshold: float = 0.1,
) -> DataFrame:
    """Return each asset's features and k-means cluster. Cluster 0 is the least volatile."""
    features_df = materialize(
        returns.groupBy("coin_id")
        .agg(
            expr("count(*) AS returns"),
            expr("median(abs(log_return)) AS typical_move"),
            expr("avg(int(log_return > 0)) AS up_share"),
            expr(f"avg(int(abs(log_return) > {jump_threshold}D)) AS jump_share"),
        )
        .filter(f"returns >= {min_returns}")
        .drop("returns")
    )
    feature_stats = features_df.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in FEATURE_COLUMNS
        )
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return features_df.withColumn("cluster_id", lit(0))

    train_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, maxIter=50, tol=0.01, seed=0).fit(train_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(train_df).select(
        *features_df.columns, get(cluster_ids, "prediction").alias("cluster_id")
    )
