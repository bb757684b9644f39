"""A directory of Parquet tables containing a copy of every job input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moneytrail.operators.lookups import (
    ACCOUNTS,
    CUSTOMERS,
    Export,
    build_account_directory,
    to_lookup,
)
from moneytrail.schemas import (
    DELIVERY_SCHEMA,
    PATH,
    STRING,
    WAREHOUSE_SCHEMA,
    build_schema,
)
from moneytrail.storage.scratch import materialize


@dataclass(frozen=True)
class Dataset:
    """Reader for the retained topic messages, the warehouse, the graph and two exports of the lookup files."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def deliveries(self) -> DataFrame:
        """Read the topic messages, one row per delivery."""
        return self._read("transfer_messages", DELIVERY_SCHEMA)

    def history(self) -> DataFrame:
        """Read the warehouse rows written by previous runs."""
        return self._read("transfer_history", WAREHOUSE_SCHEMA)

    def stored_paths(self) -> DataFrame:
        """Read the graph paths written by previous runs."""
        return self._read("stored_paths", PATH)

    def lines(self, spec: Export, *, next_export: bool = False) -> DataFrame:
        """Read the raw lines of the customer or account export."""
        return self._read(
            f"{spec.entity}_lines{'_next' if next_export else ''}",
            build_schema(line=STRING),
        )

    def lookup(self, spec: Export, *, next_export: bool = False) -> DataFrame:
        """Return the lookup table of valid customers or accounts."""
        return to_lookup(self.lines(spec, next_export=next_export), spec)

    def directory(self, *, next_export: bool = False) -> DataFrame:
        """Return accounts with their owners, materialized so that joins get an accurate size estimate."""
        accounts_df = self.lookup(ACCOUNTS, next_export=next_export)
        customers_df = self.lookup(CUSTOMERS, next_export=next_export)
        return materialize(build_account_directory(accounts_df, customers_df))

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
