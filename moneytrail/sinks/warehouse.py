"""Append-only warehouse table that stores every accepted transfer as it was sent."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.clock import day_number, step_number
from moneytrail.operators.joins import prefilter_by_batch
from moneytrail.operators.sequences import repeat_rows
from moneytrail.schemas import INT, LONG, WAREHOUSE_SCHEMA, build_schema
from moneytrail.storage.tables import BASE_LABEL, Table, conform_to_schema

_COUNTED_SCHEMA = build_schema(WAREHOUSE_SCHEMA, copies=LONG)
_DAILY_SCHEMA = build_schema(WAREHOUSE_SCHEMA, day_no=INT, copies=LONG)


def find_missing_rows(transfers: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the multiset difference of ``transfers`` and ``existing_df``, whose rows are weighted by ``copies``.

    ``exceptAll`` would return the same rows, but it builds all duplicates of a row in a single task's memory.
    """
    expected_df = conform_to_schema(transfers, WAREHOUSE_SCHEMA)
    missing_df = (
        expected_df.withColumn("copies", F.lit(1))
        .union(
            prefilter_by_batch(
                existing_df, expected_df, WAREHOUSE_SCHEMA.names
            ).withColumn("copies", -F.col("copies"))
        )
        .groupBy(*WAREHOUSE_SCHEMA.names)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    return repeat_rows(missing_df, "copies")


class Warehouse(Table):
    """The transfers table. It has no primary key, and duplicate rows may be separate, legitimate transfers."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, WAREHOUSE_SCHEMA)

    def read_days(self, start_day: int, end_day: int) -> DataFrame:
        """Read an inclusive day range. If compacted by day, only matching partitions and later batches are scanned."""
        df = self.read().filter(
            day_number(step_number(F.col("step"))).between(start_day, end_day)
        )
        partition = F.regexp_extract("_metadata.file_path", r"/day_no=(\w+)/[^/]*$", 1)
        return (
            df.filter(
                (partition == "")
                | partition.try_cast("int").between(start_day, end_day)
            )
            if self.labels()
            else df
        )

    def append_missing(self, transfers: DataFrame) -> DataFrame:
        """Backfill the missing occurrences of each transfer, and return the appended rows."""
        label = f"backfill-{uuid.uuid4().hex}"
        self.append(find_missing_rows(transfers, self._counted()), label)
        return self.read_batch(label)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying ``transform``, which must preserve each row's ``copies`` count."""
        self.replace(transform(self._counted()), _COUNTED_SCHEMA)

    def compact_by_day(self) -> DataFrame:
        """Rewrite the table partitioned by ``day_no``, collapsing duplicates into one row with a ``copies`` count.

        Rebalancing writes a small partition as one file and splits a large one across as many as needed.
        Later appends are stored alongside the daily partitions until the next compaction merges them.
        """
        aggregated_df = (
            self._counted()
            .groupBy(*WAREHOUSE_SCHEMA.names)
            .agg(F.sum("copies").alias("copies"))
            .withColumn("day_no", day_number(step_number(F.col("step"))))
        )
        daily_table = Table(
            self.spark, self.path, _DAILY_SCHEMA, partition_by=["day_no"]
        )
        daily_table.replace(aggregated_df.hint("rebalance", "day_no"))
        return daily_table.read_batch(BASE_LABEL)

    def _counted(self) -> DataFrame:
        """Read the stored rows with their ``copies`` count, which defaults to 1 for uncompacted rows."""
        return (
            Table(self.spark, self.path, _COUNTED_SCHEMA).read().fillna(1, ["copies"])
        )
