"""K-means clustering of sites by pollutant profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators.frames import get_pollutant_columns
from hazemill.session import checkpoint, create_local_df

_PROFILES_PER_PARTITION = 100_000
_DECIMALS = 9


def build_site_profiles(hourly_df: DataFrame) -> DataFrame:
    """Build a `profile` of standardised ln(1 + mean) values for each site that measures every pollutant.

    Values are rounded and rows are partitioned and sorted by location, so that seeded
    algorithms are deterministic regardless of Spark's summation and row order.
    """
    pollutants = get_pollutant_columns(hourly_df)
    means_df = hourly_df.groupBy("location").agg(
        *[F.round(F.log1p(F.avg(c)), _DECIMALS).alias(c) for c in pollutants]
    )
    means_df = checkpoint(means_df.dropna())
    n_sites, *moments = means_df.agg(
        F.count("*"), *[F.array(F.avg(c), F.stddev_pop(c)) for c in pollutants]
    ).first()
    scaled_cols = [
        (
            F.round((F.col(c) - mean) / stddev, _DECIMALS)
            if round(stddev or 0, _DECIMALS)
            else F.lit(0.0)
        )
        for c, (mean, stddev) in zip(pollutants, moments, strict=True)
    ]
    sorted_df = means_df.repartition(
        n_sites // _PROFILES_PER_PARTITION + 1, "location"
    ).sortWithinPartitions("location")
    return checkpoint(
        sorted_df.select("location", F.array(*scaled_cols).alias("profile"))
    )


def cluster_sites(
    hourly_df: DataFrame, n_clusters: int = 4, n_restarts: int = 4
) -> DataFrame:
    """Return each site's k-means cluster ID and cluster size, using the lowest-cost of `n_restarts` seeded runs."""
    profiles_df = build_site_profiles(hourly_df)
    distinct_profiles = sorted(
        profiles_df.groupBy("profile").count().limit(n_clusters + 1).collect()
    )
    if len(distinct_profiles) <= n_clusters:
        clusters = [
            (profile, cluster_id, size)
            for cluster_id, (profile, size) in enumerate(distinct_profiles)
        ]
        schema = {
            "profile": "array<double>",
            "cluster_id": "int",
            "cluster_size": "bigint",
        }
        return profiles_df.join(
            create_local_df(hourly_df.sparkSession, clusters, schema), "profile"
        ).drop("profile")

    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=n_clusters, initSteps=n_clusters, maxIter=50, predictionCol="cluster_id"
    )
    models = [kmeans.setSeed(seed).fit(features_df) for seed in range(n_restarts)]
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.{_DECIMALS}g}")
    )
    sizes = F.lit(best_model.summary.clusterSizes).cast("array<bigint>")
    return best_model.transform(features_df).select(
        "location", "cluster_id", sizes[F.col("cluster_id")].alias("cluster_size")
    )
