"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the optimizer the
actual data size, which it can only estimate after a join.
"""

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moneytrail.session import is_local


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moneytrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/moneytrail/{prefix}-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are not cleaned up, so the caller can read them lazily."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, "result"))


class ScratchSpace:
    """Context manager for temporary tables, stored in a new directory that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete the scratch directory and all its tables."""
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def new_path(self) -> str:
        """Return a unique path in the scratch directory, which is deleted on close."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return it with its lineage truncated."""
        return _write_and_read(df, self.new_path())

    def save_and_measure(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like ``save``, but also return the aggregate ``metric``, computed in the same pass."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("value")))
        return saved_df, observation.get["value"]

    def save_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``save``, but also return the row count."""
        return self.save_and_measure(df, F.count("*"))
