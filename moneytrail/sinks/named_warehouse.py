"""The warehouse as a Spark catalog table that can be queried by name in SQL.

It is a standard Parquet table partitioned by ``day_no``. The catalog tracks each partition's location,
so compaction can write a new folder and then switch the partition to it atomically.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.clock import day_number, step_number
from moneytrail.schemas import INT, WAREHOUSE_SCHEMA, build_schema
from moneytrail.session import get_advisory_partition_bytes
from moneytrail.sinks.warehouse import find_missing_rows
from moneytrail.storage import files
from moneytrail.storage.scratch import materialize
from moneytrail.storage.tables import conform_to_schema, new_batch_label

CATALOG_WAREHOUSE_SCHEMA = build_schema(WAREHOUSE_SCHEMA, day_no=INT)
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A file counts as full at this fraction of the advisory partition size, as Parquet is more compact than shuffle data.
_FULL_FILE_RATIO = 0.25


class CatalogWarehouse:
    """A catalog table named ``database.table`` and stored under ``path``. Supports one writer at a time.

    Spark caches file listings per session, so other sessions need ``REFRESH TABLE`` to see new rows.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError("a warehouse table is named like database.table")
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = ".".join(f"`{part}`" for part in name.split("."))

    def create_if_missing(self) -> None:
        """Create the database and table, or validate the schema of the existing table."""
        if self.spark.catalog.tableExists(self.name):
            if self.spark.table(self.name).schema != CATALOG_WAREHOUSE_SCHEMA:
                raise ValueError(
                    f"the table {self.name} does not have the columns of the warehouse"
                )
            return
        if files.list_dir(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds files, but the catalog has no table {self.name}"
            )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.partition('.')[0]}")
        files.make_dirs(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({CATALOG_WAREHOUSE_SCHEMA.toDDL()}) USING parquet "
            f"PARTITIONED BY (day_no) LOCATION {to_sql_literal(self.path)}"
        )

    def read(self) -> DataFrame:
        """Read the table without the ``day_no`` partition column."""
        return self.spark.table(self.name).drop("day_no")

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` idempotently per batch ``label``. Without a label, rows are always appended.

        The batch is staged first, and its files are then moved into the partition folders.
        The batch folder is retained, so a retry only moves the files left by an interrupted run.
        """
        batch_path = f"{self.path}/_batches/{label or new_batch_label()}"
        if not files.exists(self.spark, batch_path):
            files.publish(self.spark, self._write_days(df, "_staging"), batch_path)
        for partition in self._days_in(batch_path):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {_build_partition_spec(partition)}"
            )
            location = self._folder_of(partition)
            for file in files.list_dir(self.spark, f"{batch_path}/{partition}"):
                files.publish(
                    self.spark, f"{batch_path}/{partition}/{file}", f"{location}/{file}"
                )
        self.spark.catalog.refreshTable(self.name)

    def append_missing(self, transfers: DataFrame) -> DataFrame:
        """Append and return the transfers missing from the table, preserving duplicate counts."""
        missing_rows = materialize(
            find_missing_rows(transfers, self.read().withColumn("copies", F.lit(1)))
        )
        self.append(missing_rows)
        return missing_rows

    def compact(
        self, since_day: int | None = None, keep_compact_days: bool = False
    ) -> None:
        """Compact all partitions, or those from ``since_day`` on, preserving all rows including duplicates.

        With ``keep_compact_days``, partitions that are already compact are neither read nor rewritten,
        so the cost scales with the fragmented partitions rather than the size of the table.
        """
        df = self.spark.table(self.name)
        df = df if since_day is None else df.filter(F.col("day_no") >= since_day)
        if keep_compact_days:
            days = self._scattered_days()
            df = df.filter(
                F.col("day_no").isin(days)
                | (F.col("day_no").isNull() & F.lit(None in days))
            )
        compacted_path = self._write_days(df, "compacted")
        for partition in self._days_in(compacted_path):
            self._switch(partition, f"{compacted_path}/{partition}")

    def _scattered_days(self) -> list[int | None]:
        """Return the ``day_no`` of each partition with more files than its size requires."""
        target_file_bytes = get_advisory_partition_bytes(self.spark) * _FULL_FILE_RATIO
        fragmented_days = []
        for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            file_count, total_bytes = files.get_file_count_and_size(
                self.spark, self._folder_of(partition)
            )
            if file_count > math.ceil(total_bytes / target_file_bytes):
                partition_value = partition.removeprefix("day_no=")
                fragmented_days.append(
                    None
                    if partition_value == _HIVE_DEFAULT_PARTITION
                    else int(partition_value)
                )
        return fragmented_days

    def _folder_of(self, partition: str) -> str:
        details = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {_build_partition_spec(partition)}"
        ).collect()
        return next(row.data_type for row in details if row.col_name == "Location")

    def _switch(self, partition: str, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {_build_partition_spec(partition)} SET LOCATION {to_sql_literal(folder)}"
        )

    def _write_days(self, df: DataFrame, subfolder: str) -> str:
        folder = f"{self.path}/{subfolder}/{new_batch_label()}"
        with_day = conform_to_schema(df, WAREHOUSE_SCHEMA).withColumn(
            "day_no", day_number(step_number(F.col("step")))
        )
        with_day.hint("rebalance", "day_no").write.parquet(folder, partitionBy="day_no")
        return folder

    def _days_in(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, folder)
            if name.startswith("day_no=")
        ]


def _build_partition_spec(partition: str) -> str:
    return f"PARTITION ({partition.replace(_HIVE_DEFAULT_PARTITION, 'NULL')})"


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
