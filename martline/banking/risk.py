"""Chargeback risk scoring for completed payments."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from martline.banking.metrics import OPERATION_KEY
from martline.functions.times import time_literal
from martline.workspace import materialized

CATEGORICAL_FEATURES = ["currency_code", "country", "transaction_type"]
FEATURES = [*CATEGORICAL_FEATURES, "magnitude", "has_amount"]
HASHED_FEATURES = 4096
REGULARISATION = 0.001


def completed_operations(transactions: DataFrame) -> DataFrame:
    """Return ``done_at``, ``charged_back`` and features for each completed non-test operation.

    Features come from the operation's earliest ``done`` row. ``magnitude`` is log2 of the amount
    rounded to the nearest 0.25, so that similar payments share the same feature values.
    """
    is_done = (col("status") == "done") & col("transaction_dt").isNotNull()
    done_row = struct(
        col("transaction_dt").alias("done_at"), "amount", *CATEGORICAL_FEATURES
    )
    return (
        transactions.filter(
            "status IN ('done', 'chargeback') AND account_number_from > 0"
        )
        .dropna(subset=OPERATION_KEY)
        .groupBy(*OPERATION_KEY)
        .agg(
            F.min(when(is_done, done_row)).alias("done"),
            bool_or(col("status") == "chargeback").alias("charged_back"),
        )
        .filter(col("done").isNotNull())
        .selectExpr(
            *OPERATION_KEY,
            "charged_back",
            "done.*",
            "round(4 * log2(greatest(done.amount, 1))) / 4 AS magnitude",
            "(done.amount > 0) IS TRUE AS has_amount",
        )
    )


def score_chargeback_risk(transactions: DataFrame, training_cutoff: date) -> DataFrame:
    """Train on operations completed before ``training_cutoff`` and predict ``risk`` for the rest.

    The model is a logistic regression. Operations with identical features and label are first
    aggregated into weighted samples, so the training set barely grows with data volume.
    """
    operations_df = materialized(completed_operations(transactions))
    is_training = col("done_at") < time_literal(training_cutoff)
    label = col("charged_back").cast("double").alias("label")
    training_df = materialized(
        operations_df.filter(is_training).groupBy(*FEATURES, label).count()
    )
    scored_df = _score_operations(operations_df.filter(~is_training), training_df)
    return scored_df.select(*OPERATION_KEY, "done_at", "charged_back", "risk")


def _score_operations(operations_df: DataFrame, training_df: DataFrame) -> DataFrame:
    labels = [row.label for row in training_df.select("label").distinct().collect()]
    if len(labels) < 2:
        return operations_df.withColumn("risk", lit(labels[0] if labels else 0.0))
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES,
        inputCols=FEATURES,
        categoricalCols=CATEGORICAL_FEATURES,
        outputCol="features",
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=1e-4
    )
    predictions_df = classifier.fit(hasher.transform(training_df)).transform(
        hasher.transform(operations_df)
    )
    return predictions_df.withColumn("risk", vector_to_array("probability")[1])
