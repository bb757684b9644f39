"""Data quality reports: rule violations, id gaps, unresolved accounts and topic delivery health."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.amounts import is_finite
from moneytrail.functions.clock import (
    HOUR_MS,
    floor_div,
    floor_to,
    micros_between,
    step_number,
)
from moneytrail.operators.decode import decode
from moneytrail.operators.dedup import (
    RECEIPT_ORDER,
    deduplicate_deliveries,
    extract_message_id,
    message_id,
)
from moneytrail.operators.selections import explode_by_direction, totals_by_direction
from moneytrail.operators.sequences import exact_percentiles, find_gaps
from moneytrail.schemas import TRANSFER

BALANCE_TOLERANCE = 0.005


def _row_violation_conditions() -> dict[str, Column]:
    """Map each row-level rule to a condition that is true when a row violates it."""

    def any_of(names: tuple[str, ...], predicate: Callable[[Column], Column]) -> Column:
        return reduce(or_, [predicate(F.col(name)) for name in names])

    def is_blank(text: Column) -> Column:
        return text.isNull() | (text == "")

    account_columns = ("nameOrig", "nameDest")
    balance_columns = (
        "oldbalanceOrg",
        "newbalanceOrig",
        "oldbalanceDest",
        "newbalanceDest",
    )
    amount = F.col("amount")
    return {
        "missing_id": F.col("id") == 0,
        "bad_step": step_number(F.col("step")).isNull(),
        "missing_type": is_blank(F.col("type")),
        "missing_account": any_of(account_columns, is_blank),
        "padded_account": any_of(
            account_columns,
            lambda account: account.startswith(" ") | account.endswith(" "),
        ),
        "self_transfer": F.col("nameOrig") == F.col("nameDest"),
        "non_finite_amount": ~is_finite(amount),
        "non_positive_amount": is_finite(amount) & (amount <= 0),
        "negative_balance": any_of(balance_columns, lambda balance: balance < 0),
        "bad_flag": any_of(
            ("isFraud", "isFlaggedFraud"), lambda flag: ~flag.isin(0, 1)
        ),
    }


def build_quality_report(history: DataFrame) -> DataFrame:
    """Count the checked and failed warehouse rows for each rule."""
    rules = _row_violation_conditions()
    failures = F.map_from_arrays(
        F.lit([*rules, "repeated_id"]),
        F.array(*map(F.count_if, rules.values()), F.lit(0)),
    )
    row_rule_counts = history.agg(
        F.count("*").alias("checked_rows"), failures.alias("failures")
    ).select("checked_rows", F.explode("failures").alias("rule", "failed_rows"))
    duplicate_id_counts = (
        history.filter("id != 0")
        .groupBy("id")
        .count()
        .filter("count > 1")
        .selectExpr(
            "0 AS checked_rows", "'repeated_id' AS rule", "count AS failed_rows"
        )
    )
    totals = [F.sum(name).alias(name) for name in ("checked_rows", "failed_rows")]
    return row_rule_counts.unionByName(duplicate_id_counts).groupBy("rule").agg(*totals)


def find_balance_mismatches(history: DataFrame) -> DataFrame:
    """Return each ``side`` of a transfer whose reported balance change does not match the amount."""
    sides = history.selectExpr(
        "id",
        "amount",
        "stack(2, 'origin', nameOrig, oldbalanceOrg, newbalanceOrig, -amount,"
        " 'destination', nameDest, oldbalanceDest, newbalanceDest, amount)"
        " AS (side, account, old_balance, new_balance, change)",
    )
    old = F.col("old_balance")
    new = F.col("new_balance")
    change = F.col("change")
    is_reported = (
        ((old != 0) | (new != 0)) & is_finite(old) & is_finite(new) & is_finite(change)
    )
    mismatches = sides.filter(
        is_reported & (F.abs(new - (old + change)) > BALANCE_TOLERANCE)
    )
    return mismatches.select(
        "id", "side", "account", "amount", "old_balance", "new_balance"
    )


def find_id_gaps(history: DataFrame, streamed: DataFrame) -> DataFrame:
    """Find ranges of transfer ids missing from both the warehouse and the streamed transfers."""
    return find_gaps(history.select("id").union(streamed.select("id")).filter("id > 0"))


def find_unresolved_accounts(history: DataFrame, directory: DataFrame) -> DataFrame:
    """Return accounts that are unknown or have an unknown owner, with their transfer counts and total amount."""
    activity = (
        explode_by_direction(history)
        .dropna(subset="account")
        .groupBy("account")
        .agg(*totals_by_direction())
    )
    return (
        activity.join(directory, "account", "left")
        .filter(F.col("customer_name").isNull())
        .select(
            "account",
            F.when(F.col("customer_id").isNull(), "unknown_account")
            .otherwise("unknown_customer")
            .alias("problem"),
            "customer_id",
            "sent_count",
            "received_count",
            (F.col("sent_amount") + F.col("received_amount")).alias("amount_total"),
        )
    )


def compute_delivery_health(deliveries: DataFrame) -> DataFrame:
    """Compute delivery, redelivery and decode failure counts and exact lag percentiles per publish hour."""
    hour = floor_to(F.unix_millis("publish_time"), HOUR_MS).alias("hour_ms")
    lag = floor_div(micros_between("publish_time", "received_time"), 1000).alias("lag")
    received_counts = deliveries.groupBy(hour).agg(
        F.count("*").alias("deliveries"),
        F.count_if(message_id().isNull()).alias("without_id"),
    )
    deduplicated_counts = (
        decode(deduplicate_deliveries(deliveries))
        .groupBy(hour)
        .agg(F.count("*").alias("kept"), F.count("reason").alias("undecodable"))
    )
    percentiles = {"lag_p50_ms": 50, "lag_p99_ms": 99, "lag_max_ms": 100}
    lag_stats = exact_percentiles(
        deliveries.select(hour, lag), "hour_ms", "lag", percentiles
    )
    count_exprs = (
        "deliveries",
        "without_id",
        "deliveries - kept AS redeliveries",
        "undecodable",
    )
    hourly_stats = (
        received_counts.join(deduplicated_counts, "hour_ms", "left")
        .join(lag_stats, "hour_ms")
        .fillna(0)
    )
    return hourly_stats.selectExpr("hour_ms", *count_exprs, *percentiles)


def find_message_id_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find message ids that were delivered with different ``payloads``.

    Deduplication keeps only the first delivery per id, so those with a different payload (``lost_deliveries``)
    never reach the warehouse or the quarantine. Payloads are compared by digest to avoid shuffling them.
    """
    payload_versions = (
        extract_message_id(deliveries)
        .dropna(subset="message_id")
        .groupBy("message_id", F.sha2("payload", 256))
        .agg(
            F.min(F.struct(*RECEIPT_ORDER)).alias("first"),
            F.count("*").alias("deliveries"),
        )
    )
    return (
        payload_versions.groupBy("message_id")
        .agg(
            F.min("first")["delivery_id"].alias("kept_delivery_id"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("payloads"),
            (F.sum("deliveries") - F.min_by("deliveries", "first")).alias(
                "lost_deliveries"
            ),
        )
        .filter(F.col("payloads") > 1)
    )


def find_republished_transfers(transfers: DataFrame) -> DataFrame:
    """Find exact duplicates among accepted transfers, with the time between their first and last publication.

    Producer retries with a new or missing message id bypass redelivery deduplication.
    """
    publish_ms = F.unix_millis("publish_time")
    return (
        transfers.groupBy(*TRANSFER.names)
        .agg(
            F.min(F.struct(*RECEIPT_ORDER))["delivery_id"].alias("first_delivery_id"),
            F.count("*").alias("copies"),
            (F.max(publish_ms) - F.min(publish_ms)).alias("span_ms"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_delivery_id",
            F.col("id").cast("long"),
            "nameOrig",
            "nameDest",
            "amount",
            "copies",
            "span_ms",
        )
    )
