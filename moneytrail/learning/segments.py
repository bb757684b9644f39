"""Account segmentation by k-means clustering on payment behaviour."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.selections import explode_by_direction, totals_by_direction
from moneytrail.storage.scratch import materialize

ACCOUNT_METRICS = (
    "sent_count",
    "sent_amount",
    "payees",
    "received_count",
    "received_amount",
    "payers",
)
# Totals that overflow to infinity are capped at this value.
_MAX_TOTAL = "1E308D"


def compute_account_metrics(transfers: DataFrame) -> DataFrame:
    """Compute payment count, total amount and distinct counterparties per ``account``, in each direction."""
    per_partner = (
        explode_by_direction(transfers)
        .groupBy("account", "partner")
        .agg(*totals_by_direction())
    )
    return per_partner.groupBy("account").agg(
        *[
            F.sum(name).alias(name)
            for name in per_partner.drop("account", "partner").columns
        ],
        F.count_if(F.col("sent_count") > 0).alias("payees"),
        F.count_if(F.col("received_count") > 0).alias("payers"),
    )


def segment_accounts(
    transfers: DataFrame, model_path: str, num_segments: int = 8
) -> DataFrame:
    """Return each account with its metrics, k-means ``segment`` and ``distance`` to the segment mean.

    The scaler and cluster centres are saved to ``model_path`` as one pipeline, which can assign
    segments to new rows from ``compute_account_metrics``.
    """
    metrics = materialize(compute_account_metrics(transfers))
    if metrics.isEmpty():
        return metrics.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
    scaler = _fit_scaler(metrics)
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments,
        featuresCol="point",
        predictionCol="segment",
        solver="row",
        maxIter=60,
        tol=5e-3,
        seed=1,
    )
    model = PipelineModel([scaler, kmeans.fit(scaler.transform(metrics))])
    model.save(model_path)

    clustered = model.transform(metrics)
    dims = range(len(ACCOUNT_METRICS))
    centroids = clustered.groupBy("segment").agg(
        F.array(*[F.avg(F.col("point")[dim]) for dim in dims]).alias("mean")
    )
    distance = F.sqrt(
        sum((F.col("point")[dim] - F.col("mean")[dim]) ** 2 for dim in dims)
    )
    return clustered.join(F.broadcast(centroids), "segment").select(
        *metrics.columns, "segment", distance.alias("distance")
    )


def _fit_scaler(metrics: DataFrame) -> SQLTransformer:
    """Fit a scaler that standardises log metrics by population variance; ``StandardScaler`` uses sample variance."""
    log_exprs = [f"log1p(least({name}, {_MAX_TOTAL}))" for name in ACCOUNT_METRICS]
    stats = metrics.selectExpr(
        *[
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in log_exprs
        ]
    )
    scaled_exprs = [
        (
            f"coalesce(({expr} - {mean!r}D) / {stddev!r}D, 0D)"
            if has_variance and stddev
            else "0D"
        )
        for expr, (mean, stddev, has_variance) in zip(log_exprs, stats.first())
    ]
    return SQLTransformer(
        statement=f"SELECT *, array({', '.join(scaled_exprs)}) AS point FROM __THIS__"
    )
