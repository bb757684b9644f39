"""Unsupervised anomaly scoring for transfers.

The score sums the surprisal of several features, each taken from that feature's histogram over all
transfers. See Goldstein and Dengel, "Histogram-based outlier score" (2012).
"""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.learning.features import compute_account_stats, with_features
from moneytrail.storage.scratch import materialize

# Bin widths for features where high values are anomalous. Logarithms of doubles stay within +-710,
# so the histograms have fewer than 10,000 bins in total.
_UPPER_TAIL_BIN_WIDTHS = {
    "log_amount": 0.25,
    "share_of_funds": 0.02,
    "src_sent_excess": 0.25,
}
# Bin widths for features where rare values are anomalous.
_RARITY_BIN_WIDTHS = {"hour_of_day": 1.0}
# None of the scored features use the payee's account statistics.
_SCORED_ENDPOINTS = ("src",)


def score_anomalies(transfers: DataFrame, payee_habits: bool = True) -> DataFrame:
    """Add features and a finite, non-negative anomaly ``score`` to transfers with a positive amount.

    Set ``payee_habits=False`` to skip the payee's account features, which cost a join and do not affect the score.
    """
    account_stats = materialize(compute_account_stats(transfers))
    features_df = with_features(
        transfers, account_stats, counted=True, ends=_SCORED_ENDPOINTS
    )
    bins = {
        name: F.floor(F.col(name) / width)
        for name, width in (_UPPER_TAIL_BIN_WIDTHS | _RARITY_BIN_WIDTHS).items()
    }
    binned = features_df.select(
        F.explode(F.map_from_arrays(F.lit(list(bins)), F.array(*bins.values())))
    )
    histograms = defaultdict(dict)
    for name, bin_index, count in binned.groupBy("key", "value").count().collect():
        histograms[name][bin_index] = count
    surprisals = [
        _surprisal(bins[name], histograms[name], name in _UPPER_TAIL_BIN_WIDTHS)
        for name in sorted(histograms)
    ]
    output_df = (
        with_features(transfers, account_stats, counted=True)
        if payee_habits
        else features_df
    )
    return output_df.withColumn("score", sum(surprisals, F.lit(0.0)))


def _surprisal(bin_col: Column, histogram: dict[int, int], cumulative: bool) -> Column:
    """Return the negative log of the fraction of rows in this bin, including all higher bins if ``cumulative``."""
    total = sum(histogram.values())
    max_bin = max(histogram)
    surprisals, count = [], 0
    for bin_index in range(max_bin, min(histogram) - 1, -1):
        count = histogram.get(bin_index, 0) + (count if cumulative else 0)
        surprisals.append(math.log(total / max(count, 1)))
    return F.get(F.lit(np.array(surprisals)), (max_bin - bin_col).cast("int"))
