"""Behavioural customer segmentation using k-means on frequency, value, cancellation rate and recency."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import cancellation_rate, order_measures
from cabinmart.models.facts import dated
from cabinmart.operators.periods import max_value_subquery
from cabinmart.runtime import cached, run_concurrently, materialize, sized_for

_FEATURES = ("orders", "gbv_eur", "cancellation_rate", "recency_days")


def customer_traits(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, booking value, cancellation rate and recency.

    Recency is the number of days from the customer's last trip to the latest trip of any customer.
    """
    customer_totals = (
        dated(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *order_measures(
                "orders", "cancelled_orders", gbv_eur="gross_booking_value_eur"
            ),
            F.max("order_service_date").alias("last_date"),
        )
    )
    with sized_for(orders):
        customers = materialize(customer_totals)
    recency = F.datediff(max_value_subquery(customers, "last_date"), "last_date").alias(
        "recency_days"
    )
    return customers.select(
        "customer_id", "orders", "gbv_eur", cancellation_rate(), recency
    )


def train(
    customer_features: DataFrame, num_clusters: int, num_starts: int
) -> PipelineModel:
    """Fit a scaling and k-means pipeline that adds `cluster_id`.

    Order count and value are log-transformed so that agency accounts don't dominate. K-means only finds
    a local optimum, so the lowest-cost model from several initializations is kept.
    """
    log_transform_sql = "SELECT *, log1p(orders) AS frequency, log1p(greatest(gbv_eur, 0)) AS value FROM __THIS__"
    feature_cols = ["frequency", "value", "cancellation_rate", "recency_days"]
    preprocessor = Pipeline(
        stages=[
            SQLTransformer(statement=log_transform_sql),
            VectorAssembler(inputCols=feature_cols, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(customer_features)
    with sized_for(customer_features), cached(
        preprocessor.transform(customer_features).select("features")
    ) as points:
        return PipelineModel(
            [*preprocessor.stages, _fit_best_kmeans(points, num_clusters, num_starts)]
        )


def summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and feature means to support manual labelling."""
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("customers"),
        *(F.avg(name).cast("double").alias(f"mean_{name}") for name in _FEATURES),
    )


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_starts: int
) -> Transformer:
    # Spark's k-means fails if k exceeds the number of distinct points.
    effective_k = points.distinct().limit(num_clusters).count()
    if effective_k < 2:
        return SQLTransformer(statement="SELECT *, 0 AS cluster_id FROM __THIS__")
    kmeans = KMeans(k=effective_k, predictionCol="cluster_id", tol=0.01)
    models = run_concurrently(
        points.sparkSession,
        lambda seed: kmeans.fit(points, {kmeans.seed: seed}),
        range(num_starts),
    )
    return min(models, key=lambda model: model.summary.trainingCost)
