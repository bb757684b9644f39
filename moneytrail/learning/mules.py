"""Money mule detection: predict the probability that an account receives fraudulent funds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.learning.anomalies import score_anomalies
from moneytrail.learning.classifier import Classifier, train_classifier
from moneytrail.learning.features import deterministic_sum
from moneytrail.operators.selections import explode_by_direction, is_fraud
from moneytrail.storage.scratch import materialize

_MAX_AGG_FEATURES = (
    "score",
    "share_of_funds",
    "log_amount",
    "empties_account",
    "cash_out_score",
)


def build_account_profiles(transfers: DataFrame) -> DataFrame:
    """Aggregate payments into a ``label`` and features per ``account``. The features do not use fraud flags.

    For each direction, the features cover transfer volume, the most anomalous transfer, the number
    of counterparties, the fraction of one-time counterparties, and counterparty activity.
    """
    scored = score_anomalies(transfers).withColumn(
        "cash_out_score", F.col("score") * F.col("is_cash_out")
    )
    partner_traffic = F.expr("if(is_sender, dst_received_others, src_sent_others)")
    per_partner = (
        explode_by_direction(scored)
        .groupBy("account", "is_sender", "partner")
        .agg(
            F.count("*").alias("transfers"),
            F.max(partner_traffic).alias("partner_traffic"),
            F.bool_or(is_fraud()).alias("has_fraud"),
            *[F.max(name).alias(name) for name in _MAX_AGG_FEATURES],
        )
    )
    label = F.bool_or(F.col("has_fraud") & ~F.col("is_sender")).alias("label")
    features = _direction_features("out", F.col("is_sender")) + _direction_features(
        "in", ~F.col("is_sender")
    )
    return per_partner.groupBy("account").agg(label, *features)


def _direction_features(direction: str, condition: Column) -> list[Column]:
    num_partners = F.count_if(condition)
    is_one_time = condition & (F.col("transfers") == 1)
    features = {
        "transfers": F.sum(F.when(condition, F.col("transfers"))),
        "partners": num_partners,
        "met_once": F.try_divide(F.count_if(is_one_time), num_partners),
        "peak_met_once": F.max(F.when(is_one_time, F.col("score"))),
        **{
            f"peak_{name}": F.max(F.when(condition, F.col(name)))
            for name in _MAX_AGG_FEATURES
        },
        **{
            f"mean_{name}": F.try_divide(
                deterministic_sum(F.when(condition, F.col(name))), num_partners
            )
            for name in ("score", "partner_traffic")
        },
    }
    return [
        F.zeroifnull(value).cast("double").alias(f"{direction}_{name}")
        for name, value in features.items()
    ]


def score_mules(transfers: DataFrame, held_out: Column, model_path: str) -> DataFrame:
    """Train on accounts outside the holdout set; return every ``account`` with ``held_out``, ``label`` and ``score``."""
    profiles = materialize(build_account_profiles(transfers))
    train_classifier(
        profiles.filter(~held_out),
        profiles.drop("account", "label").columns,
        model_path,
    )
    return (
        Classifier(model_path)
        .score(profiles)
        .select("account", held_out.alias("held_out"), "label", "score")
    )
