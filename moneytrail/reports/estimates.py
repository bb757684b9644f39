"""Approximate metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.amounts import is_positive
from moneytrail.operators.selections import with_step_and_day

# 2**16 registers: 64 KB per day and a 0.4% standard error, negligible below a few thousand accounts.
DAILY_SKETCH_LG_K = 16
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def build_daily_sketches(history: DataFrame) -> DataFrame:
    """Return each day's number of ``transfers`` and a HyperLogLog sketch of its active ``accounts``."""
    # Sketches skip nulls and empty strings, so add a prefix to keep an empty account number in the count.
    sender_sketch, payee_sketch = (
        F.hll_sketch_agg(F.concat(F.lit("#"), account_col), DAILY_SKETCH_LG_K)
        for account_col in ("nameOrig", "nameDest")
    )
    return (
        with_step_and_day(history)
        .groupBy("day_no")
        .agg(
            F.count("*").alias("transfers"),
            F.hll_union(sender_sketch, payee_sketch).alias("accounts"),
        )
    )


def estimate_active_accounts(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate active accounts for each day and for the ``window_days`` days ending on it.

    Requires only the output of ``build_daily_sketches``.
    """
    is_current_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.try_add("day_no", "age").alias("day_no"))
        .agg(
            F.max(F.when(is_current_day, F.col("transfers"))).alias("transfers"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("accounts"))).alias(
                "day_accounts"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("week_accounts"),
        )
        .filter(F.col("transfers").isNotNull())
        .withColumn("week_accounts", F.greatest("day_accounts", "week_accounts"))
    )


def estimate_amount_quantiles(history: DataFrame) -> DataFrame:
    """Summarize positive amounts per type: exact count, min and max, and approximate p50, p90 and p99."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        history.filter(is_positive(F.col("amount")))
        .groupBy("type")
        .agg(
            F.count("*").alias("transfers"),
            F.min("amount").alias("amount_min"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max("amount").alias("amount_max"),
        )
    )
