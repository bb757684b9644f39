"""Rule-based fraud detection and reports for investigators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.amounts import is_positive, positive_or_zero
from moneytrail.functions.clock import utc_date
from moneytrail.graph.components import connected_components
from moneytrail.operators.joins import join_lookup
from moneytrail.operators.selections import (
    filter_between_accounts,
    explode_by_direction,
    with_step_and_day,
    with_cents,
    is_fraud,
    filter_payments,
    totals_by_direction,
)
from moneytrail.operators.sequences import block_index, asof_join, repeat_rows
from moneytrail.storage.scratch import materialize


def evaluate_fraud_flag(history: DataFrame) -> DataFrame:
    """Evaluate the producer's fraud flag against reported fraud for each transfer type."""
    is_reported = is_fraud()
    is_flagged = F.col("isFlaggedFraud") == 1
    true_positives = F.count_if(is_reported & is_flagged)
    return history.groupBy("type").agg(
        true_positives.alias("caught"),
        F.count_if(is_reported & ~is_flagged).alias("missed"),
        F.count_if(~is_reported & is_flagged).alias("false_alarms"),
        F.count_if(~is_reported & ~is_flagged).alias("clean"),
        F.try_divide(true_positives, F.count_if(is_flagged)).alias("flag_precision"),
        F.try_divide(true_positives, F.count_if(is_reported)).alias("flag_recall"),
        F.sum(
            F.when(
                is_reported & ~is_flagged, positive_or_zero(F.col("amount"))
            ).otherwise(0.0)
        ).alias("missed_amount"),
    )


def find_expired_card_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find transfers published after the expiration month (``MM/YY``) of the sender's card."""

    def parse_two_digits(position: int) -> Column:
        return F.substring("expiration", position, 2).try_cast("int")

    cards = accounts.filter(
        F.col("expiration").rlike(r"\A(0[1-9]|1[0-2])/[0-9]{2}\z")
    ).select(
        F.col("account_number").alias("account"),
        "customer_id",
        "expiration",
        ((2000 + parse_two_digits(4)) * 12 + parse_two_digits(1)).alias("last_month"),
    )
    publish_date = utc_date(F.col("publish_time"))
    month_index = F.year(publish_date) * 12 + F.month(publish_date)
    outgoing = transfers.select(
        "delivery_id",
        "id",
        "amount",
        F.col("nameOrig").alias("account"),
        month_index.alias("month"),
    )
    return (
        join_lookup(outgoing, cards, "account")
        .filter("month > last_month")
        .selectExpr(
            "delivery_id",
            "CAST(id AS BIGINT)",
            "account",
            "customer_id",
            "expiration",
            "amount",
            "month - last_month AS months_overdue",
        )
    )


def find_spending_spikes(
    history: DataFrame,
    factor: int = 5,
    lookback_hours: int = 168,
    min_baseline_count: int = 5,
) -> DataFrame:
    """Find transfers above ``factor`` times the sender's mean amount over the preceding ``lookback_hours``.

    The sliding window runs over hourly totals, so its size is bounded regardless of transfer volume.
    """
    outgoing = (
        with_cents(with_step_and_day(history))
        .selectExpr("id", "nameOrig AS account", "step_no", "cents")
        .dropna()
    )
    baseline_window = (
        Window.partitionBy("account")
        .orderBy(F.col("step_no").cast("long"))
        .rangeBetween(-lookback_hours, -1)
    )
    hours_with_spikes = (
        outgoing.groupBy("account", "step_no")
        .agg(
            F.count("*").alias("transfers"),
            F.sum(F.col("cents").cast("decimal(18,0)")).alias("total"),
            F.max("cents").alias("largest"),
        )
        .withColumns(
            {
                "baseline_count": F.sum("transfers").over(baseline_window),
                "baseline": F.sum("total").over(baseline_window),
            }
        )
        .withColumn("ceiling", F.expr(f"({factor} * baseline) div baseline_count"))
        .filter(
            (F.col("baseline_count") >= min_baseline_count)
            & (F.col("largest") > F.col("ceiling"))
        )
    )
    return (
        join_lookup(outgoing, hours_with_spikes, ["account", "step_no"])
        .filter("cents > ceiling")
        .select(
            *outgoing.columns,
            "baseline_count",
            F.col("baseline").try_cast("long").alias("baseline_cents"),
        )
    )


def find_account_drains(history: DataFrame) -> DataFrame:
    """Find transfers that drain an account to a payee it had not paid in any earlier hour.

    This pattern is typical of account takeover. Rows not marked ``is_reported`` should be reviewed.
    """
    outgoing = with_step_and_day(
        filter_between_accounts(filter_payments(history))
    ).withColumnsRenamed({"nameOrig": "account", "nameDest": "payee"})
    first_payments = outgoing.groupBy("account", "payee").agg(
        F.min("step_no").alias("step_no")
    )
    drains = outgoing.filter(
        is_positive(F.col("oldbalanceOrg")) & (F.col("newbalanceOrig") == 0)
    ).select(
        "id", "account", "payee", "step_no", "amount", is_fraud().alias("is_reported")
    )
    return join_lookup(drains, first_payments, first_payments.columns).select(
        *drains.columns
    )


def find_pass_through_transfers(
    history: DataFrame, max_hours: int = 24, min_percent: int = 90
) -> DataFrame:
    """Find transfers that forward ``min_percent`` to 100% of the latest incoming payment within ``max_hours``."""
    transfers = with_cents(
        with_step_and_day(filter_between_accounts(history))
    ).withColumn("position", F.struct("step_no", "id"))
    outgoing = transfers.selectExpr(
        "nameOrig AS account", "position", "nameDest AS payee", "cents"
    )
    # Break ties at the same position by largest amount, then by smallest sender account number.
    payment = F.struct(-F.col("cents"), "nameOrig", "cents", "step_no", "id")
    incoming = transfers.select(
        F.col("nameDest").alias("account"), "position", payment.alias("value")
    )
    block = F.struct("position.step_no", block_index(F.col("position.id")))
    # Duplicate rows fall in the same block, so collapse them into one row with a count before the sort.
    matched = asof_join(
        outgoing.groupBy(*outgoing.columns).count(), incoming, "account", block
    )
    pass_throughs = (
        matched.withColumn(
            "steps_held", F.col("position.step_no") - F.col("value.step_no")
        )
        .filter(F.col("steps_held") <= max_hours)
        .filter(
            (F.col("cents") * 100).between(
                F.col("value.cents") * min_percent, F.col("value.cents") * 100
            )
        )
    )
    return repeat_rows(pass_throughs, "count").selectExpr(
        "account",
        "value.nameOrig AS payer",
        "payee",
        "value.id AS in_id",
        "position.id AS out_id",
        "value.cents AS in_cents",
        "cents AS out_cents",
        "steps_held",
    )


def find_fraud_rings(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by reported fraud, labeled by smallest account number."""
    fraud_transfers = materialize(
        filter_between_accounts(history)
        .filter(is_fraud())
        .select("nameOrig", "nameDest", "amount")
    )
    rings = connected_components(
        fraud_transfers.selectExpr("nameOrig AS src", "nameDest AS dst")
    )
    return (
        explode_by_direction(fraud_transfers)
        .groupBy("account")
        .agg(*totals_by_direction())
        .join(rings.selectExpr("vertex AS account", "component AS ring"), "account")
        .join(
            accounts.selectExpr("account_number AS account", "customer_id"),
            "account",
            "left",
        )
        .groupBy("ring")
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if((F.col("sent_count") > 0) & (F.col("received_count") > 0)).alias(
                "intermediaries"
            ),
            F.sum("sent_count").alias("transfers"),
            F.sum("sent_amount").alias("amount_total"),
        )
    )
