"""Customer segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from termbook.functions.money import total
from termbook.plans.book import holdings
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables
from termbook.workspace import materialize_with_metrics

_FEATURE_COLUMNS = ("annualized_usd", "product_count", "quantity")


def account_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    num_segments: int = 6,
) -> DataFrame:
    """Cluster customers by revenue, product count and seats using k-means.

    Features are log-transformed and standardized so that neither the largest customers nor a single
    feature dominates. Segments are numbered from 0 in ascending order of revenue.
    """
    per_account = holdings(open_tables(spark, source), settings).groupBy("account_id")
    log_features = {name: f"ln(1 + greatest({name}, 0))" for name in _FEATURE_COLUMNS}
    accounts, stats = materialize_with_metrics(
        per_account.agg(
            total("annualized_usd").alias("annualized_usd"),
            count("*").alias("product_count"),
            total("quantity").alias("quantity"),
        ),
        accounts="count(*)",
        **{f"mean_{name}": f"avg({expr})" for name, expr in log_features.items()},
        **{
            f"spread_{name}": f"stddev_pop({expr})"
            for name, expr in log_features.items()
        },
    )
    if not stats["accounts"]:
        return accounts.withColumn("segment", lit(0))

    z_scores = (
        f"({expr} - {stats[f'mean_{name}']}D) / {stats[f'spread_{name}'] or 1}D"
        for name, expr in log_features.items()
    )
    features_df = accounts.withColumn(
        "point", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )
    model = KMeans(featuresCol="point", k=num_segments, seed=1, tol=0.02).fit(
        features_df
    )

    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment_ids = [
        clusters_by_revenue.index(cluster) for cluster in range(len(centroids))
    ]
    segment = lit(segment_ids)[col("prediction")]
    return model.transform(features_df).select(
        *accounts.columns, segment.alias("segment")
    )
