"""Predict order cancellation risk using logistic regression on features available at booking time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import CANCELLED, FINISHED, has_status
from cabinmart.models.dimensions import deduplicate_dimension
from cabinmart.operators.joins import join_aggregate
from cabinmart.runtime import cached

_CATEGORICAL_FEATURES = (
    "route_name",
    "customer_segment",
    "aircraft_size_segment",
    "weekday",
)
_NUMERIC_FEATURES = ("price_level", "cabin_level")
_FEATURES = (*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)

# Feature hashing keeps the model size independent of route cardinality, and unseen routes have no effect.
_NUM_HASHED_FEATURES = 1 << 15

# L2 penalty on the summed loss. It shrinks the coefficients of routes with few orders towards zero.
_REGULARIZATION_STRENGTH = 8.0


def with_features(
    orders: DataFrame, customers: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Add model features to order fact rows. To avoid target leakage, none is derived from any order's status."""
    segments = deduplicate_dimension(customers, "customer_id", "customer_segment")
    aircraft_sizes = aircraft.groupBy("aircraft_id").agg(
        F.min("aircraft_size_segment").alias("aircraft_size_segment"),
        F.max("max_seats").alias("max_seats"),
    )
    return join_aggregate(
        join_aggregate(orders, aircraft_sizes, "aircraft_id"), segments, "customer_id"
    ).withColumns(
        {
            "weekday": F.dayofweek("order_service_date").cast("string"),
            "price_level": _log_bucket(F.col("price_eur"), typical=500),
            "cabin_level": _log_bucket(F.col("max_seats"), typical=50),
        }
    )


def filter_labelled_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a known outcome: finished or cancelled."""
    return orders.where(F.col("order_status").isin(FINISHED, CANCELLED))


def train(orders: DataFrame) -> PipelineModel:
    """Fit on the labelled rows of `with_features` output, aggregating duplicate examples into weighted rows."""
    examples = (
        filter_labelled_orders(orders)
        .groupBy(*_FEATURES, "is_cancelled")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # A pseudocount of 0.5 per class (the Jeffreys prior) keeps the fit finite if a class is missing.
    prior = orders.sparkSession.range(0, 2, 1, 1).selectExpr(
        "int(id) AS is_cancelled", "0.5D AS weight"
    )
    with cached(examples.unionByName(prior, allowMissingColumns=True)) as training_data:
        (total_weight,) = training_data.agg(F.sum("weight")).first()
        hasher = FeatureHasher(
            inputCols=list(_FEATURES),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            labelCol="is_cancelled",
            weightCol="weight",
            regParam=_REGULARIZATION_STRENGTH / total_weight,
            standardization=False,
            tol=1e-4,
        )
        return Pipeline(stages=[hasher, regression]).fit(training_data)


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add `cancel_probability` to `with_features` output. Missing features are treated as baseline values."""
    probability = vector_to_array(F.col("probability"))[1].alias("cancel_probability")
    return model.transform(orders).select(*orders.columns, probability)


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row of metrics for labelled orders: count, ROC AUC, and predicted and actual cancellation rates."""
    labelled = filter_labelled_orders(scores).withColumn(
        "label", has_status(CANCELLED).cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("orders"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg("cancel_probability").alias("mean_probability"),
        F.avg("label").alias("cancelled_share"),
    )


def _log_bucket(amount: Column, typical: int) -> Column:
    """Round log2(amount / typical) to the nearest 0.5 so that similar orders aggregate into one example."""
    return F.when(amount > 0, F.rint(2 * F.log2(amount.cast("double") / typical)) / 2)
