"""Incremental reads of the rows appended to a table since a consumer's last pull."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.schemas import INT, build_schema
from moneytrail.storage.tables import Table
from moneytrail.streaming.runner import start_stream


class Consumer:
    """Reads ``source`` incrementally, keeping its checkpoint and output ``table`` in ``folder``.

    The streaming checkpoint tracks processed files rather than ids or timestamps, so late-arriving
    and duplicate rows are delivered like any others, and each pull reads only new files.
    """

    def __init__(self, source: Table, folder: str):
        self.source = source
        self.table = Table(
            source.spark,
            f"{folder}/rows",
            build_schema(build_schema(pull_no=INT), source.schema),
        )
        self._position = f"{folder}/position"

    def pull(self, pull_no: int) -> None:
        """Append new rows tagged with ``pull_no``. Retrying an interrupted pull writes no duplicates."""
        new_rows = self.source.follow().withColumn("pull_no", F.lit(pull_no))
        start_stream(
            new_rows, self.store, self._position, trigger=None, output_mode="append"
        ).awaitTermination()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The checkpoint advances only after this returns."""
        self.table.append(batch, batch_id)
