"""Reading the exported customer and account files into snapshots.

A DataFrame over a text file would see the file change under a running job. A snapshot is a
Parquet copy of the checked lines, so a job keeps the lookups it started with.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moneytrail.operators.lookups import (
    ACCOUNTS,
    CUSTOMERS,
    Export,
    build_account_directory,
    validate_lines,
)
from moneytrail.operators.outcomes import filter_valid
from moneytrail.session import run_concurrently
from moneytrail.sinks.quarantine import Quarantine, build_line_rejects
from moneytrail.storage.tables import store

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class ExportFiles:
    """File or directory paths of the customer and account exports. By default, lines end at LF, CR or CRLF."""

    customers: str
    accounts: str
    line_separator: str | None = None

    def __post_init__(self) -> None:
        if not self.customers or not self.accounts:
            raise ValueError("both the customer file and the account file are needed")

    def lines(self, spark: SparkSession, spec: Export) -> DataFrame:
        """Read the raw lines of the customer or account export."""
        path = self.customers if spec is CUSTOMERS else self.accounts
        return read_lines(spark, path, self.line_separator)


def read_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read a UTF-8 text file into a ``line`` column, dropping any leading byte order mark (BOM)."""
    return spark.read.text(path, lineSep=line_separator).select(
        F.make_valid_utf8("value").alias("line")
    )


def escape_leading_bom(lines: DataFrame) -> DataFrame:
    """Escape the ``line`` column so that it round-trips through a text file and ``read_lines``.

    If a file would start with U+FEFF, an extra BOM is prepended for the reader to strip.
    """
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    prefix = F.when(
        is_first_row & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    return lines.select(F.concat(prefix, "line").alias("line"))


def snapshot_export(
    lines: DataFrame, spec: Export, folder: str, quarantine: Quarantine
) -> DataFrame:
    """Validate and snapshot one export, quarantine the rejected lines, and return all lines.

    Rejects are labelled with a digest of the whole file, so reloading the same export, as
    every restart does, does not quarantine them twice.
    """
    observation = Observation()
    digest = F.concat_ws(
        "-", F.count("*"), F.sum(F.xxhash64("line").cast("decimal(38,0)"))
    ).alias("digest")
    snapshot_df = store(
        validate_lines(lines, spec).observe(observation, digest),
        f"{folder}/{spec.stage}",
    )
    quarantine.add(
        build_line_rejects(snapshot_df, spec.stage),
        f"{spec.stage}-{observation.get['digest']}",
    )
    return snapshot_df


def snapshot_account_directory(
    spark: SparkSession, exports: ExportFiles, folder: str, quarantine: Quarantine
) -> DataFrame:
    """Snapshot both exports, then build, store and return the account directory."""

    def load_lookup(spec: Export) -> DataFrame:
        return filter_valid(
            snapshot_export(exports.lines(spark, spec), spec, folder, quarantine)
        )

    customers_df, accounts_df = run_concurrently(
        spark, partial(load_lookup, CUSTOMERS), partial(load_lookup, ACCOUNTS)
    )
    return store(
        build_account_directory(accounts_df, customers_df), f"{folder}/directory"
    )
