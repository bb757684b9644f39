"""Feature engineering for transfers. All features are finite, and none uses an ID or a fraud flag.

Sums used as model inputs are computed in fixed-point arithmetic, so they do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.amounts import is_finite
from moneytrail.functions.clock import HOURS_PER_DAY, step_number
from moneytrail.operators.enrich import ENDPOINTS, join_on_endpoints, with_endpoints
from moneytrail.operators.selections import explode_by_direction

COMMON_TYPES = ("TRANSFER", "CASH_OUT", "PAYMENT", "CASH_IN", "DEBIT")


def deterministic_sum(value: Column, decimals: int = 4) -> Column:
    """Sum small values in fixed point, rounding each to ``decimals`` places, so row order has no effect."""
    return F.zeroifnull(F.sum(F.rint(value * 10**decimals).cast("long"))) / 10**decimals


def transfer_type_index() -> Column:
    """Return the 1-based index of ``type`` in ``COMMON_TYPES``, ignoring case and padding, or 0 if absent."""
    return F.zeroifnull(
        F.array_position(F.lit(list(COMMON_TYPES)), F.upper(F.trim("type")))
    )


def transfer_features() -> dict[str, Column]:
    """Return row-level features for transfers with a positive amount. Non-finite balances count as unreported (0)."""

    def balance_or_zero(name: str) -> Column:
        return F.when(is_finite(F.col(name)), F.col(name)).otherwise(0.0)

    def signed_log(value: Column) -> Column:
        return F.signum(value) * F.log1p(F.abs(value))

    amount = F.col("amount")
    old_balance = balance_or_zero("oldbalanceOrg")
    new_balance = balance_or_zero("newbalanceOrig")
    hour = (step_number(F.col("step").cast("string")) - 1) % HOURS_PER_DAY
    return {
        "log_amount": F.log1p(amount),
        "share_of_funds": F.when(
            old_balance > 0, F.least(amount / old_balance, F.lit(2.0))
        ).otherwise(0.0),
        "empties_account": ((old_balance > 0) & (new_balance == 0)).cast("double"),
        "log_funds": signed_log(old_balance),
        "log_payee_funds": signed_log(balance_or_zero("oldbalanceDest")),
        "hour_of_day": F.coalesce(hour, F.lit(HOURS_PER_DAY // 2)).cast("double"),
        **{
            f"is_{name.lower()}": (transfer_type_index() == position).cast("double")
            for position, name in enumerate(COMMON_TYPES, start=1)
        },
    }


def compute_account_stats(transfers: DataFrame) -> DataFrame:
    """Compute each account's ``sent`` and ``received`` transfer counts and the sums of their log amounts."""
    aggs = []
    for name, condition in (
        ("sent", F.col("is_sender")),
        ("received", ~F.col("is_sender")),
    ):
        aggs += [
            F.count_if(condition).alias(name),
            deterministic_sum(F.when(condition, F.log1p("amount"))).alias(
                f"{name}_log"
            ),
        ]
    return (
        explode_by_direction(transfers)
        .dropna(subset="account")
        .groupBy("account")
        .agg(*aggs)
    )


def _account_stat_features(counted: bool) -> dict[str, Column]:
    features = {}
    log_amount = F.log1p("amount")
    for stat in ("src_sent", "dst_received"):
        other_count = F.zeroifnull(F.col(stat) - int(counted))
        mean_log_amount = (
            F.col(f"{stat}_log") - log_amount * int(counted)
        ) / other_count
        features[f"{stat}_others"] = F.log1p(other_count)
        features[f"{stat}_excess"] = F.when(
            other_count > 0, log_amount - mean_log_amount
        ).otherwise(0.0)
    return features | {
        f"{stat}_others": F.log1p(F.zeroifnull(stat))
        for stat in ("src_received", "dst_sent")
    }


def feature_names() -> list[str]:
    """Return the names of the columns added by ``with_features``."""
    return [*transfer_features(), *_account_stat_features(counted=False)]


def with_features(
    transfers: DataFrame,
    account_stats: DataFrame,
    counted: bool,
    ends: Sequence[str] = ENDPOINTS,
) -> DataFrame:
    """Add row-level features, plus features comparing each transfer with the ``account_stats`` of its ``ends``.

    Set ``counted`` if the transfers are included in ``account_stats``. Each one is then excluded from
    its own statistics (leave-one-out), so its features match those of an unseen transfer.
    """
    stat_features = {
        name: value
        for name, value in _account_stat_features(counted).items()
        if name.startswith(tuple(ends))
    }
    features = transfer_features() | stat_features
    joined = join_on_endpoints(with_endpoints(transfers), account_stats, ends=ends)
    return joined.select(
        *transfers.columns, *[value.alias(name) for name, value in features.items()]
    )
