"""Predict the probability that a transfer is fraudulent, using reported cases as labels."""

from pyspark.sql import DataFrame, SparkSession

from moneytrail.learning.classifier import Classifier, train_classifier
from moneytrail.learning.features import (
    compute_account_stats,
    feature_names,
    with_features,
)
from moneytrail.operators.enrich import filter_to_batch_accounts
from moneytrail.operators.selections import is_fraud


def train_fraud_model(transfers: DataFrame, path: str) -> None:
    """Train on transfers with a positive amount, and save the model and account statistics to a new ``path``."""
    compute_account_stats(transfers).write.parquet(f"{path}/habits")
    account_stats = transfers.sparkSession.read.parquet(f"{path}/habits")
    examples = with_features(transfers, account_stats, counted=True).withColumn(
        "label", is_fraud()
    )
    train_classifier(examples, feature_names(), f"{path}/forest")


class FraudModel:
    """A saved fraud model. Each score depends only on the model and the transfer being scored."""

    def __init__(self, spark: SparkSession, path: str):
        self._habits = spark.read.parquet(f"{path}/habits")
        self._classifier = Classifier(f"{path}/forest")

    def score(self, transfers: DataFrame) -> DataFrame:
        """Add ``score`` to warehouse rows or decoded transfers with a positive amount."""
        scored = self._classifier.score(
            with_features(
                transfers,
                filter_to_batch_accounts(transfers, self._habits),
                counted=False,
            )
        )
        return scored.select(*transfers.columns, "score")
