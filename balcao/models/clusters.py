"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from balcao.functions.expressions import create_literal_df, named
from balcao.storage.spec import TableSpec
from balcao.tables.glossary import INT, REAL_ARRAY, columns

# The features are heavy-tailed, so log-transform them to keep a few large accounts from dominating the clusters.
CLUSTER_FEATURES = ("log1p(recency_days)", "log1p(sale_count)", "log1p(revenue)")

CLUSTER_MODEL = TableSpec(
    "cluster_model",
    "The centre of each customer cluster, and the scaling of its coordinates: recency, frequency and revenue.",
    columns(
        cluster_id=(INT, "Number of the cluster; 1 has the highest mean revenue."),
        centre=(REAL_ARRAY, "The cluster's centre in standardised coordinates."),
        means=(REAL_ARRAY, "What standardising subtracts from each logarithm."),
        factors=(
            REAL_ARRAY,
            "What standardising then multiplies by; 0 for a coordinate that never varied.",
        ),
    ),
    key=("cluster_id",),
)


def fit_clusters(
    profiles: DataFrame, max_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Fit up to ``max_clusters`` customer clusters and return the model table. Scans ``profiles`` several times."""
    spark = profiles.sparkSession
    scale_template = "if(min({0}) < max({0}), 1 / stddev_pop({0}), 0)"
    means, scale_factors = profiles.selectExpr(
        f"array({', '.join(f'coalesce(avg({feature}), 0)' for feature in CLUSTER_FEATURES)})",
        f"array({', '.join(scale_template.format(feature) for feature in CLUSTER_FEATURES)})",
    ).first()
    features = _standardise_features(means, scale_factors)

    centroids = [[0.0] * len(CLUSTER_FEATURES)]
    if any(scale_factors):
        training = profiles.select(
            array_to_vector(expr(f"array({', '.join(features)})")).alias("features")
        )
        model = KMeans(k=max_clusters, seed=seed, maxIter=100, tol=0.005).fit(training)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        avg_revenue = profiles.groupBy(
            *named(centre=_nearest_centroid_expr(features, centroids))
        ).agg(*named(revenue="avg(revenue)"))
        centroids = [
            centroids[row.centre - 1]
            for row in sorted(avg_revenue.collect(), key=lambda row: -row.revenue)
        ]
    rows = [
        (cluster_id, centroid, means, scale_factors)
        for cluster_id, centroid in enumerate(centroids, start=1)
    ]
    return create_literal_df(spark, rows, CLUSTER_MODEL.schema)


def assign_clusters(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid to customer profiles, including those unseen in training."""
    clusters = sorted(model.collect())
    features = _standardise_features(clusters[0].means, clusters[0].factors)
    return profiles.selectExpr(
        "*",
        f"{_nearest_centroid_expr(features, [cluster.centre for cluster in clusters])} AS cluster_id",
    )


def _standardise_features(
    means: Sequence[float], scale_factors: Sequence[float]
) -> list[str]:
    scaling = zip(CLUSTER_FEATURES, means, scale_factors, strict=True)
    return [
        f"({feature} - {mean!r}D) * {factor!r}D" for feature, mean, factor in scaling
    ]


def _nearest_centroid_expr(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    """Build a SQL expression for the 1-based index of the centroid nearest to ``features``."""
    candidates = []
    for index, centroid in enumerate(centroids, start=1):
        distance = " + ".join(
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(features, centroid, strict=True)
        )
        candidates.append(f"named_struct('distance', {distance}, 'number', {index})")
    return f"array_min(array({', '.join(candidates)})).number"
