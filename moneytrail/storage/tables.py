"""Versioned Parquet tables with atomic, idempotent writes.

    <table>/version=000001/batch=<label>/part-*.parquet

Every write goes to a staging directory and is then renamed into place, using the same atomic rename that
streaming checkpoints rely on. A batch whose label already exists is skipped, and a
rewrite creates the next version. Nothing is ever overwritten, and a writer deletes only its own
output; everything else is left to the storage retention policy. A table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moneytrail.schemas import LONG, build_schema
from moneytrail.storage import files

BASE_LABEL = "base"
REVISIONS_PER_COMPACTION = 1_000


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def new_batch_label() -> str:
    """Generate a unique batch label."""
    return uuid.uuid4().hex


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return rows.selectExpr(
        *[f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in schema]
    )


class Table:
    """A versioned table that supports labelled batch appends and full rewrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._written = files.OwnedDirectories(spark)

    def create_if_missing(self) -> None:
        """Create an empty table with the declared schema, or validate the existing table against it."""
        if not self._versions():
            self.replace(empty(self.spark, self.schema))
            return
        existing_dtypes = (
            self.spark.read.option("recursiveFileLookup", True)
            .parquet(self._current())
            .dtypes
        )
        missing_columns = [
            f.simpleString()
            for f in self.schema
            if (f.name, f.dataType.simpleString()) not in existing_dtypes
        ]
        if missing_columns:
            raise ValueError(
                f"the table at {self.path} lacks the columns {', '.join(missing_columns)}"
            )

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table does not exist yet."""
        return self._read(self._current())

    def read_batch(self, label: str | int) -> DataFrame:
        """Read the batch with this label, or return an empty DataFrame if it does not exist."""
        return self._read(f"{self._current()}/batch={label}")

    def follow(self) -> DataFrame:
        """Stream the appended rows. Each trigger reads whole batches in write order.

        Batches are read from their original location and rewritten files are skipped, so compaction
        neither duplicates nor drops rows. Retain old versions until all consumers have read them.
        """
        files.make_dirs(self.spark, self.path)
        stream_df = (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        return stream_df.filter(
            ~F.col("_metadata.file_path").contains(f"/batch={BASE_LABEL}/")
        )

    def labels(self) -> list[str]:
        """Return the batch labels in the current version."""
        return [
            name.removeprefix("batch=")
            for name in files.list_dir(self.spark, self._current())
        ]

    def has(self, label: str | int) -> bool:
        """Return whether this batch was published, even if the table has since been rewritten."""
        return any(
            files.exists(self.spark, f"{self._version(n)}/batch={label}")
            for n in self._versions()
        )

    def append(self, rows: DataFrame, label: str | int | None = None) -> None:
        """Append ``rows`` unless ``label`` already exists. Without a label, they are always appended."""
        label = new_batch_label() if label is None else label
        if not self.has(label):
            self._written.publish(
                self._stage(conform_to_schema(rows, self.schema)),
                f"{self._current()}/batch={label}",
            )

    def replace(self, rows: DataFrame, schema: StructType | None = None) -> None:
        """Replace the table contents with ``rows``. They may derive from the table, which stays readable throughout.

        ``schema`` may include extra columns to store alongside the declared ones.
        """
        next_version_dir = self._version(max(self._versions(), default=0) + 1)
        base_subpath = f"/batch={BASE_LABEL}"
        self._written.publish(
            self._stage(conform_to_schema(rows, schema or self.schema), base_subpath),
            next_version_dir,
            base_subpath,
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying ``transform`` to its rows."""
        self.replace(transform(self.read()))

    def compact(self) -> None:
        """Compact the small files produced by streaming writes into fewer, larger files."""
        self.rewrite(lambda rows: rows.hint("rebalance", *self.partition_by))

    def discard(self, label: str | int) -> None:
        """Delete a batch from the current version if this instance wrote it."""
        self._written.remove(f"{self._current()}/batch={label}")

    def discard_old_versions(self) -> list[str]:
        """Delete this instance's batches from old versions, and return the directories that still contain data.

        An empty marker directory is kept for each label, so a retried batch is still detected.
        """
        staging_dir = f"{self.path}/_staging"
        remaining_dirs = (
            [staging_dir] if files.list_dir(self.spark, staging_dir) else []
        )
        for version_dir in map(self._version, self._versions()[:-1]):
            batch_dirs = [
                f"{version_dir}/{name}"
                for name in files.list_dir(self.spark, version_dir)
            ]
            for batch_dir in batch_dirs:
                self._written.remove(batch_dir)
                files.make_dirs(self.spark, batch_dir)
            if any(files.list_dir(self.spark, batch_dir) for batch_dir in batch_dirs):
                remaining_dirs.append(version_dir)
        return remaining_dirs

    def state(self) -> tuple[str, int | None]:
        """Return a token that changes on every write, without listing the batches."""
        return self._current(), files.get_modification_time(self.spark, self._current())

    def _versions(self) -> list[int]:
        names = files.list_dir(self.spark, self.path)
        return [
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        ]

    def _version(self, number: int) -> str:
        return f"{self.path}/version={number:06d}"

    def _current(self) -> str:
        return self._version(max(self._versions(), default=1))

    def _stage(self, rows: DataFrame, subpath: str = "") -> str:
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        rows.write.parquet(staging_dir + subpath, partitionBy=self.partition_by)
        return staging_dir

    def _read(self, folder: str) -> DataFrame:
        if not files.exists(self.spark, folder):
            return empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", not self.partition_by
        )
        return reader.parquet(folder).select(*self.schema.names)


class KeyedTable:
    """A merge-on-read table with one current row per key, maintained by a single stream.

    An upsert appends only the changed rows, so its cost scales with the batch rather than
    the table. Reads select the latest revision of each key. Upserts periodically trigger compaction, which
    limits the number of directories and superseded rows to scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self._revisions = Table(spark, path, build_schema(schema, revision=LONG))
        self._columns = schema.names
        self._key = list(key)

    def has(self, revision: int) -> bool:
        """Return whether this revision has been written."""
        return self._revisions.has(revision)

    def upsert(self, rows: DataFrame, revision: int) -> None:
        """Insert or replace ``rows``, which must be unique by key. Idempotent for a given revision."""
        self._revisions.append(rows.withColumn("revision", F.lit(revision)), revision)
        if revision > 0 and revision % REVISIONS_PER_COMPACTION == 0:
            self.compact()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the latest row for each key. ``key_filter`` can drop unneeded keys before the shuffle."""
        return self._latest(key_filter(self._revisions.read())).select(*self._columns)

    def compact(self) -> None:
        """Rewrite the table without superseded rows."""
        self._revisions.replace(self._latest(self._revisions.read()))

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        values = F.struct(
            "revision", *[name for name in self._columns if name not in self._key]
        )
        latest_df = revisions_df.groupBy(*self._key).agg(
            F.max_by(values, "revision").alias("latest")
        )
        return latest_df.select(*self._key, "latest.*")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and read them back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
