"""Table-backed state persisted between micro-batches.

Spark's arbitrary stateful operators send all rows for a key to one task. Table-backed state is
updated with regular aggregations and joins instead, which distribute a hot key across the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moneytrail.storage.tables import Table

KEPT_SNAPSHOTS = 10


class StateSnapshotStore:
    """Stores a full state snapshot per batch, so a retried batch starts from the same state."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._snapshots = Table(spark, path, schema)

    def has(self, batch_id: int) -> bool:
        """Return whether a snapshot exists for this batch."""
        return self._snapshots.has(batch_id)

    def before(self, batch_id: int) -> DataFrame:
        """Return the previous batch's snapshot, or an empty DataFrame for the first batch."""
        return self._snapshots.read_batch(batch_id - 1)

    def leave(self, state: DataFrame, batch_id: int) -> None:
        """Save this batch's snapshot and expire an older one from this run that retries no longer need."""
        self._snapshots.append(state, batch_id)
        self._snapshots.discard(batch_id - KEPT_SNAPSHOTS)

    def latest(self) -> DataFrame:
        """Return the most recent snapshot."""
        return self._snapshots.read_batch(
            max(map(int, self._snapshots.labels()), default=0)
        )
