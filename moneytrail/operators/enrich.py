"""Enrich transfers with account, card and owner details for the source and destination."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.amounts import is_finite
from moneytrail.operators.joins import (
    MAX_BROADCAST_FINGERPRINTS,
    can_broadcast,
    join_lookup,
    prefilter_by_batch,
)
from moneytrail.storage.scratch import ScratchSpace

ENDPOINTS = ("src", "dst")

# Lookup failure reasons in order of precedence, each mapped to the column that is null on that failure.
LOOKUP_FAILURES = {
    "unknown_src_account": "src_customer_id",
    "unknown_dst_account": "dst_customer_id",
    "unknown_src_customer": "src_customer_name",
    "unknown_dst_customer": "dst_customer_name",
}


def with_endpoints(transfers: DataFrame) -> DataFrame:
    """Add the graph endpoint columns ``src_account`` and ``dst_account`` from the origin and destination."""
    return transfers.withColumns(
        {"src_account": F.col("nameOrig"), "dst_account": F.col("nameDest")}
    )


def join_on_endpoints(
    rows: DataFrame,
    lookup: DataFrame,
    how: str = "left",
    ends: Sequence[str] = ENDPOINTS,
    frequencies_from: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup keyed by ``account`` on each endpoint in ``ends``, prefixing columns with ``src_`` or ``dst_``.

    Pass ``frequencies_from`` to detect hot keys from a DataFrame that is cheaper to scan than ``rows``.
    """
    frequency_source = rows if frequencies_from is None else frequencies_from
    # Using the same join key name for every endpoint lets Spark reuse one shuffle of the lookup.
    join_key = f"{'_or_'.join(ends)}_account"
    accounts = frequency_source.select(
        F.explode(F.array(*[f"{end}_account" for end in ends])).alias(join_key)
    )
    for end in ends:
        column = f"{end}_account"
        prefixed = lookup.toDF(
            *[f"{end}_{name}" for name in lookup.columns]
        ).withColumnRenamed(column, join_key)
        joined = join_lookup(
            rows.withColumnRenamed(column, join_key),
            prefixed,
            join_key,
            how,
            frequencies_from=accounts,
        )
        rows = joined.withColumnRenamed(join_key, column)
    return rows


def filter_to_batch_accounts(transfers: DataFrame, directory: DataFrame) -> DataFrame:
    """Prefilter a large table keyed by ``account`` to a micro-batch's accounts, to avoid shuffling all of it."""
    return prefilter_by_batch(
        directory,
        transfers.selectExpr("stack(2, nameOrig, nameDest) AS account"),
        ["account"],
    )


def enrich(transfers: DataFrame, directory: DataFrame) -> DataFrame:
    """Join the account directory to both endpoints of each transfer and add a rejection ``reason``.

    The reason is set if the transfer must be excluded from the graph: a lookup failure or
    ``non_finite_amount``. No rows are added or dropped.
    """
    failures = [
        F.when(F.col(column).isNull(), reason)
        for reason, column in LOOKUP_FAILURES.items()
    ]
    reason = F.coalesce(
        *failures, F.when(~is_finite(F.col("amount")), "non_finite_amount")
    )
    return join_on_endpoints(with_endpoints(transfers), directory).withColumn(
        "reason", reason
    )


@contextmanager
def with_doubts(transfers: DataFrame, directory: DataFrame) -> Iterator[DataFrame]:
    """Yield the transfers with an ``in_doubt`` flag that marks a superset of the rows ``enrich`` rejects.

    Computing the flag shuffles only account numbers. Callers can then drop data needed only for rejected
    transfers from the unflagged rows before ``enrich`` shuffles them. All transfers are flagged if
    ``enrich`` needs no shuffle, or if there are too many unresolved accounts to broadcast.
    """
    if can_broadcast(directory):
        yield transfers.withColumn("in_doubt", F.lit(True))
        return
    referenced = transfers.selectExpr(
        "stack(2, nameOrig, nameDest) AS account", "false AS resolves"
    )
    resolved = directory.dropna(
        subset=["account", "customer_id", "customer_name"]
    ).selectExpr("account", "true")
    accounts = (
        referenced.union(resolved)
        .groupBy("account")
        .agg(F.max("resolves").alias("resolves"))
    )
    fingerprints = (
        accounts.filter("NOT resolves")
        .select(F.xxhash64("account").alias("fingerprint"))
        .distinct()
    )
    with ScratchSpace(transfers.sparkSession) as scratch:
        unresolved, unresolved_count = scratch.save_and_count(fingerprints)
        if unresolved_count > MAX_BROADCAST_FINGERPRINTS:
            yield transfers.withColumn("in_doubt", F.lit(True))
            return
        joined, may_be_rejected = transfers, ~is_finite(F.col("amount"))
        for end in ("nameOrig", "nameDest"):
            joined = joined.join(
                F.broadcast(unresolved.toDF(f"_{end}")),
                F.xxhash64(end) == F.col(f"_{end}"),
                "left",
            )
            may_be_rejected |= F.col(f"_{end}").isNotNull()
        yield joined.select(*transfers.columns, may_be_rejected.alias("in_doubt"))


def validate_accounts(transfers: DataFrame) -> DataFrame:
    """Add endpoint columns and a rejection ``reason``, null if the transfer is valid for the account-only graph."""
    has_null_account = F.col("nameOrig").isNull() | F.col("nameDest").isNull()
    reason = F.when(has_null_account, "null_account").when(
        ~is_finite(F.col("amount")), "non_finite_amount"
    )
    return with_endpoints(transfers).withColumn("reason", reason)
