"""Jobs that train and evaluate models on a dataset. Metrics are saved alongside the model and logged."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.amounts import is_positive
from moneytrail.learning.anomalies import score_anomalies
from moneytrail.learning.classifier import evaluate_scores
from moneytrail.learning.fraud import FraudModel, train_fraud_model
from moneytrail.learning.mules import score_mules
from moneytrail.learning.payees import predict_payees, evaluate_predictions
from moneytrail.learning.segments import segment_accounts
from moneytrail.operators.selections import (
    account_links,
    with_step_and_day,
    is_fraud,
    filter_payments,
)
from moneytrail.plans.workspace import Workspace
from moneytrail.sources.datasets import Dataset
from moneytrail.storage.tables import store
from moneytrail.streaming.scoring import FraudScoring

log = logging.getLogger(__name__)

THREE_WEEKS_IN_HOURS = 504
LAST_STEP_BEFORE_TOPIC = 666
HOLDOUT_ACCOUNT_SUFFIXES = ("0", "1", "2")
_SCORED_TRANSFER_COLUMNS = (
    "id",
    "step",
    "nameOrig",
    "nameDest",
    "amount",
    "isFraud",
    "score",
)


def _save_and_log_metrics(workspace: Workspace, metrics: DataFrame) -> None:
    log.info(
        "quality in %s: %s",
        workspace.path("quality"),
        store(metrics, workspace.path("quality")).first().asDict(),
    )


def fraud_classifier(
    spark: SparkSession, data_dir: str, last_train_step: int = THREE_WEEKS_IN_HOURS
) -> DataFrame:
    """Train on the first three weeks of transfers and predict a fraud probability for each later one.

    The train/test split is time-based to match production use. Features exclude ids and the producer's
    fraud flag. The model is reloaded from storage for scoring.
    """
    workspace = Workspace(spark, data_dir)
    transfers = with_step_and_day(filter_payments(workspace.data.history()))
    train_fraud_model(
        transfers.filter(F.col("step_no") <= last_train_step), workspace.path("model")
    )
    scored = FraudModel(spark, workspace.path("model")).score(
        transfers.filter(F.col("step_no") > last_train_step)
    )
    scores = store(scored.select(*_SCORED_TRANSFER_COLUMNS), workspace.path("scores"))
    _save_and_log_metrics(
        workspace, evaluate_scores(scores.withColumn("label", is_fraud()))
    )
    return scores


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, last_train_step: int = LAST_STEP_BEFORE_TOPIC
) -> DataFrame:
    """Train on the warehouse history that predates the topic, and score each transfer on the stream.

    A score depends only on the saved model and the transfer itself, so batching and restarts do not affect it.
    """
    workspace = Workspace(spark, data_dir)
    training_data = with_step_and_day(workspace.data.history()).filter(
        is_positive(F.col("amount")) & (F.col("step_no") <= last_train_step)
    )
    train_fraud_model(training_data, workspace.path("model"))
    return workspace.watch(
        FraudScoring, restart=True, model_path=workspace.path("model")
    )


def mule_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of receiving fraudulent funds.

    Account numbers ending in 0, 1 or 2 form the holdout set. Features cover behaviour and counterparties
    but exclude fraud flags, so the model can identify unreported mule accounts.
    """
    workspace = Workspace(spark, data_dir)
    is_holdout = F.right("account", F.lit(1)).isin(*HOLDOUT_ACCOUNT_SUFFIXES)
    scores = store(
        score_mules(
            filter_payments(workspace.data.history()),
            is_holdout,
            workspace.path("model"),
        ),
        workspace.path("scores"),
    )
    _save_and_log_metrics(workspace, evaluate_scores(scores.filter("held_out")))
    return scores.select(
        "account", "held_out", F.col("label").cast("int").alias("is_mule"), "score"
    )


def transfer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transfer.

    This surfaces fraud patterns that no classifier was trained on. ``isFraud`` is returned only for
    evaluating the scores.
    """
    return score_anomalies(
        filter_payments(Dataset(spark, data_dir).history()), payee_habits=False
    ).select(*_SCORED_TRANSFER_COLUMNS)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by their sending and receiving behaviour.

    Limits and baselines can then be set per segment. A large ``distance`` indicates an outlier that
    fits no segment.
    """
    workspace = Workspace(spark, data_dir)
    segmented = segment_accounts(
        filter_payments(workspace.data.history()), workspace.path("model")
    )
    return segmented.select(
        "account", "sent_count", "received_count", "segment", "distance"
    )


def payee_prediction(
    spark: SparkSession, data_dir: str, last_train_step: int = THREE_WEEKS_IN_HOURS
) -> DataFrame:
    """Predict each payer's ten most likely next payees from the first three weeks of transfers.

    A new payee outside this list warrants closer review. Recall on later, previously unseen payer-payee
    pairs is logged.
    """
    workspace = Workspace(spark, data_dir)
    transfers = with_step_and_day(workspace.data.history())
    train_edges = account_links(transfers.filter(F.col("step_no") <= last_train_step))
    test_edges = account_links(transfers.filter(F.col("step_no") > last_train_step))
    predictions = predict_payees(train_edges)
    _save_and_log_metrics(
        workspace, evaluate_predictions(predictions, train_edges, test_edges)
    )
    return predictions
