"""Graph storage: a table that deduplicates paths or edges on merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moneytrail.operators.joins import can_broadcast
from moneytrail.schemas import PATH
from moneytrail.storage.index import DigestIndex
from moneytrail.storage.tables import Table, conform_to_schema, new_batch_label


class GraphStore(Table):
    """A table of ownership paths by default. Pass ``schemas.ACCOUNT_EDGE_SCHEMA`` for the account-only graph."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType = PATH):
        super().__init__(spark, path, schema)
        self._index: DigestIndex | None = None
        self._indexed_state = None

    def merge(self, df: DataFrame, label: str | None = None) -> None:
        """Idempotently insert the distinct rows of ``df`` that are not already stored.

        A graph within the broadcast threshold is anti-joined directly. A larger one is indexed once,
        so later merges do not list or scan its files. The index is rebuilt if the graph was modified
        by another operation or a merge was interrupted.
        """
        label = label or new_batch_label()
        if self.has(label):
            return
        incoming = conform_to_schema(df, self.schema).distinct()
        if self._indexed_state != self.state():
            existing = self.read()
            if can_broadcast(existing):
                self.append(
                    incoming.join(existing, self.schema.names, "left_anti"), label
                )
                return
            if self._index:
                self._index.close()
            self._index = DigestIndex(existing)
        self._indexed_state = None
        with self._index.absent(incoming) as new_rows:
            self.append(new_rows, label)
        self._index.add(self.read_batch(label))
        self._indexed_state = self.state()
