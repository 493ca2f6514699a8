"""MLlib models for customer segmentation and repeat purchase probability.

Customers with identical features are first aggregated into one weighted point. The objective is
unchanged, and the number of distinct points grows far more slowly than the number of customers.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    date_sub,
    exp,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillroll.analytics.customers import (
    filter_known_customer_lines,
    compute_customer_metrics,
    get_last_order_date,
)
from tillroll.runtime.actions import run_concurrently
from tillroll.runtime.scratch import checkpoint_with_metrics

FEATURE_COLUMNS = ("recency_days", "order_count", "units")

NUM_SEGMENTS = 5
_KMEANS_RUNS = 4

REPEAT_HORIZON_DAYS = 90
# MLlib adds 0.5 * _L2_PENALTY * sum(coefficient ** 2) to the mean log loss.
_L2_PENALTY = 0.01

Point = list[float]


def _weighted_points(customers: DataFrame, *label_columns: str) -> DataFrame:
    return customers.groupBy(*FEATURE_COLUMNS, *label_columns).agg(
        count("*").alias("weight")
    )


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed feature, or 0 if the feature is constant."""
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stats = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]


def _nearest_centroid(features: list[Column], centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    candidates = (
        struct(
            sum(
                (feature - coord) ** 2 for feature, coord in zip(features, centroid)
            ).alias("distance"),
            lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _fit_centroids(points: DataFrame, features: list[Column]) -> list[Point]:
    """Return the centroids of non-empty clusters from the lowest-cost k-means run."""
    vectors = points.select(
        array_to_vector(array(*features)).alias("features"), "weight"
    )
    estimators = (
        KMeans(k=NUM_SEGMENTS, weightCol="weight", seed=seed, maxIter=100, tol=5e-3)
        for seed in range(_KMEANS_RUNS)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    sizes = best_model.summary.clusterSizes
    return [
        centroid.tolist()
        for centroid, size in zip(best_model.clusterCenters(), sizes)
        if size
    ]


def _fill_empty_clusters(
    points: DataFrame, features: list[Column], centroids: list[Point]
) -> list[Point]:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    while len(centroids) < NUM_SEGMENTS:
        distance = _nearest_centroid(features, centroids)["distance"]
        farthest = points.agg(F.max(struct(distance, array(*features)))).first()[0]
        if farthest[0] < 1e-20:
            break
        centroids = [*centroids, farthest[1]]
        assigned_segments = (
            points.select(_nearest_centroid(features, centroids)["segment"])
            .distinct()
            .collect()
        )
        centroids = [centroids[segment] for (segment,) in sorted(assigned_segments)]
    return centroids


def segment_customers(staged: DataFrame) -> DataFrame:
    """Cluster known customers into five segments by recency, frequency and volume."""
    customers = compute_customer_metrics(filter_known_customer_lines(staged)).select(
        "customer_id", *FEATURE_COLUMNS
    )
    points, point_count = checkpoint_with_metrics(
        _weighted_points(customers), count("*")
    )
    if not point_count:
        return customers.withColumn("segment", lit(0))
    features = _standardize_features(customers)
    if point_count > NUM_SEGMENTS:
        centroids = _fill_empty_clusters(
            points, features, _fit_centroids(points, features)
        )
    else:
        centroids = [list(point) for point in points.select(*features).collect()]
    return customers.withColumn(
        "segment", _nearest_centroid(features, sorted(centroids))["segment"]
    )


def repeat_probabilities(staged: DataFrame) -> DataFrame:
    """Estimate each customer's probability of a repeat purchase in the last 90 days of data.

    Fits an L2-regularized logistic regression on log-transformed recency, order count and units,
    computed as of 90 days before the last order date.
    """
    lines = filter_known_customer_lines(staged)
    cutoff = date_sub(get_last_order_date(lines), REPEAT_HORIZON_DAYS)
    customers = compute_customer_metrics(lines, cutoff).drop("cents")
    label = col("bought_again").cast("double")
    points = _weighted_points(customers, "bought_again")
    points, has_both_classes = checkpoint_with_metrics(
        points, F.min(label) < F.max(label)
    )
    if not has_both_classes:
        return customers.withColumn("probability", label)

    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    training_data = points.withColumns(
        {"features": array_to_vector(array(*log_features)), "label": label}
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_L2_PENALTY,
        standardization=False,
        tol=1e-12,
        maxIter=200,
    ).fit(training_data)
    margin = sum(
        feature * float(coef) for feature, coef in zip(log_features, model.coefficients)
    )
    return customers.withColumn("probability", 1 / (1 + exp(-margin - model.intercept)))
