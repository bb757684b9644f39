"""Spark session defaults and helpers for scoped configuration, caching and concurrent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams and iterative graph jobs plan the same work repeatedly. These settings reuse generated
    # code within and across queries, and skip recording the call site of every column.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Without this, Spark keeps the shuffle files of completed iterations until garbage collection runs.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Leave ``master`` unset under ``spark-submit``.

    A local session defaults to one shuffle partition, and therefore one state store, per core.
    """
    builder = SparkSession.builder.appName("moneytrail").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate ``rows`` with a no-op write to populate a cache, update streaming state or trigger side effects."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` so downstream plans have size statistics, and unpersist on exit.

    Partitions lost with an executor are recomputed from the lineage.
    """
    try:
        # Without this, the cache has one task per shuffle partition regardless of data size.
        with configured(
            rows.sparkSession,
            {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
        ):
            force_evaluation(rows.persist())
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, and return their results in order.

    All steps finish before the first failure is raised, so no writes are left in flight.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target shuffle partition size for adaptive query execution (AQE), in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def estimate_num_partitions(
    spark: SparkSession, rows: int, rows_per_partition: int = 1_000_000
) -> int:
    """Estimate a partition count for ``rows`` rows: at least the core or shuffle partition count, whichever is lower."""
    return max(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        rows // rows_per_partition,
    )


def build_shuffle_conf(spark: SparkSession, rows: int) -> dict[str, object]:
    """Return settings that size shuffles for ``rows`` rows, which AQE cannot do for streaming state."""
    return {_SHUFFLE_PARTITIONS_KEY: estimate_num_partitions(spark, rows)}
