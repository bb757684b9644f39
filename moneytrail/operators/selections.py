"""Common filters and projections of a transfer table, used by reports, graph algorithms and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.amounts import (
    CENTS_RANGE,
    cents,
    is_positive,
    positive_or_zero,
)
from moneytrail.functions.clock import day_number, step_number


def is_fraud() -> Column:
    """Return whether a transfer was reported as fraud."""
    return F.col("isFraud") == 1


def filter_payments(transfers: DataFrame) -> DataFrame:
    """Keep transfers with two non-null accounts and a finite, positive amount."""
    has_both_accounts = F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull()
    return transfers.filter(has_both_accounts & is_positive(F.col("amount")))


def filter_between_accounts(transfers: DataFrame) -> DataFrame:
    """Drop self-transfers and transfers with a null account."""
    return transfers.filter(F.col("nameOrig") != F.col("nameDest"))


def with_step_and_day(transfers: DataFrame) -> DataFrame:
    """Add ``step_no`` and ``day_no`` to warehouse rows, dropping those whose step cannot be parsed."""
    parsed = transfers.withColumn("step_no", step_number(F.col("step"))).filter(
        F.col("step_no").isNotNull()
    )
    return parsed.withColumn("day_no", day_number(F.col("step_no")))


def with_cents(transfers: DataFrame) -> DataFrame:
    """Keep transfers with amounts from one cent to a trillion, and add the amount as integer ``cents``."""
    return transfers.filter(F.col("amount").between(*CENTS_RANGE)).withColumn(
        "cents", cents(F.col("amount"))
    )


def account_links(transfers: DataFrame) -> DataFrame:
    """Build the account graph, with one edge from ``src`` to ``dst`` for each pair with a transfer."""
    return (
        filter_between_accounts(transfers)
        .selectExpr("nameOrig AS src", "nameDest AS dst")
        .distinct()
    )


def build_weighted_account_edges(transfers: DataFrame) -> DataFrame:
    """Build edges from ``src`` to ``dst``, weighted by total amount and flagged if any payment was fraud."""
    return (
        filter_between_accounts(filter_payments(transfers))
        .groupBy(F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst"))
        .agg(F.sum("amount").alias("weight"), F.bool_or(is_fraud()).alias("has_fraud"))
    )


def explode_by_direction(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a sender row and a receiver row, adding ``account``, ``partner`` and ``is_sender``."""
    return transfers.selectExpr(
        "*",
        "stack(2, nameOrig, nameDest, true, nameDest, nameOrig, false) AS (account, partner, is_sender)",
    )


def totals_by_direction() -> list[Column]:
    """Return sent and received aggregates for ``explode_by_direction``: row counts and sums of positive amounts."""
    totals = []
    for direction, matches_direction in (
        ("sent", F.col("is_sender")),
        ("received", ~F.col("is_sender")),
    ):
        amount = F.when(matches_direction, positive_or_zero(F.col("amount"))).otherwise(
            0.0
        )
        totals += [
            F.count_if(matches_direction).alias(f"{direction}_count"),
            F.sum(amount).alias(f"{direction}_amount"),
        ]
    return totals
