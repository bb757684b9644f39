"""A single quarantine table for all rejected records, with their stage, reason and raw content."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.operators.decode import payload_text
from moneytrail.operators.outcomes import filter_rejected
from moneytrail.schemas import REJECT_SCHEMA, WAREHOUSE_SCHEMA
from moneytrail.storage.tables import Table

DECODE_STAGE = "decode"
ENRICH_STAGE = "enrich"
ACCOUNT_GRAPH_STAGE = "account_graph"
REBUILD_STAGE = "rebuild"


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class Quarantine:
    """The table of rejected records. In strict mode, any reject raises an error and nothing is stored."""

    def __init__(self, spark: SparkSession, path: str, strict: bool = False):
        self.table = Table(spark, path, REJECT_SCHEMA)
        self.strict = strict

    def add(self, rejects: DataFrame, label: str | None = None) -> None:
        """Append ``rejects`` idempotently per batch ``label``."""
        if self.strict:
            _raise_on_rejects(rejects)
        else:
            self.table.append(rejects, label)

    def exchange(self, is_outdated: Column, rejects: DataFrame) -> None:
        """Atomically replace the rows matching ``is_outdated`` with ``rejects``."""
        if self.strict:
            _raise_on_rejects(rejects)
        self.table.replace(self.table.read().filter(~is_outdated).unionByName(rejects))


def _raise_on_rejects(rejects: DataFrame) -> None:
    """Raise if there are any rejects. Report only counts, since the rows contain card numbers."""
    if counts := sorted(rejects.groupBy("stage", "reason").count().collect()):
        raise RejectedInputError(
            "; ".join(f"{stage}: {count} x {reason}" for stage, reason, count in counts)
        )


def _build_rejects(
    df: DataFrame, stage: str, raw: Column, from_message: bool
) -> DataFrame:
    def message_column(name: str) -> Column:
        return (
            F.col(name)
            if from_message
            else F.lit(None).cast(REJECT_SCHEMA[name].dataType).alias(name)
        )

    return filter_rejected(df).select(
        F.lit(stage).alias("stage"),
        "reason",
        message_column("message_id"),
        raw.alias("raw"),
        message_column("delivery_id"),
    )


def build_line_rejects(df: DataFrame, stage: str) -> DataFrame:
    """Build quarantine records for the rejected lines of a lookup file."""
    return _build_rejects(df, stage, F.col("line"), from_message=False)


def build_message_rejects(df: DataFrame, stage: str) -> DataFrame:
    """Build quarantine records for rejected deliveries, keeping the full payload for replay."""
    return _build_rejects(df, stage, payload_text(F.col("payload")), from_message=True)


def build_warehouse_rejects(df: DataFrame, stage: str) -> DataFrame:
    """Build quarantine records for rejected warehouse rows, serializing each row as JSON."""
    return _build_rejects(
        df, stage, F.to_json(F.struct(*WAREHOUSE_SCHEMA.names)), from_message=False
    )
