"""Customer segmentation by trip count, travel class and seats per trip."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import run_concurrently
from tripmart.storage.scratch import materialize

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
KMEANS_RESTARTS = 3
# A standard deviation below this is floating-point noise in a constant feature.
MIN_STDDEV = 1e-9


def segment_customers(flights: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's `trips`, `seats_per_trip`, `business_share` and k-means `segment`.

    Trips and seats are log-transformed, and all three features are standardised. Many customers
    have identical feature vectors, so k-means runs on the distinct vectors, weighted by count.
    """
    seat_count = F.count("*")
    trip_count = F.count_distinct("trip_id")
    customers = materialize(
        flights.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            trip_count.alias("trips"),
            (seat_count / trip_count).alias("seats_per_trip"),
            (F.count_if(F.col("travel_class") == "business") / seat_count).alias(
                "business_share"
            ),
        )
    )
    features = [F.ln("trips"), F.ln("seats_per_trip"), F.col("business_share")]
    feature_stats = customers.agg(
        *[F.array(F.avg(f), F.stddev_pop(f)) for f in features]
    ).first()
    if feature_stats[0][0] is None:
        return customers.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]

    train_df = materialize(
        customers.groupBy(F.array(*scaled_features).alias("point")).count()
    )
    train_df = train_df.select(array_to_vector("point").alias("features"), "count")
    fit_tasks = [
        partial(
            KMeans(
                k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=1e-2
            ).fit,
            train_df,
        )
        for seed in range(KMEANS_RESTARTS)
    ]
    best_model = min(
        run_concurrently(flights.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    return customers.withColumn(
        "segment", _nearest_centroid(scaled_features, centroids)
    )


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
