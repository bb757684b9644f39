"""CSV export for a graph database's offline bulk importer, which is much faster than merging for large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.paths import (
    ACCOUNT,
    CUSTOMER,
    assign_path_ids,
    build_path_edges,
    build_path_vertices,
)
from moneytrail.storage.scratch import ScratchSpace

EXPORT_KINDS = ("nodes", "relationships")

# Escape quotes by doubling them and preserve whitespace. Empty strings are quoted; nulls are not.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def export_bulk_files(stored_paths: DataFrame, folder: str) -> None:
    """Export ``stored_paths`` as CSV, with the same graph and property names that merging them would produce.

    Data goes to ``nodes`` and ``relationships`` under the new ``folder``. Headers are written separately
    to ``nodes_header`` and ``relationships_header``, so any number of tasks can write rows.
    """
    spark = stored_paths.sparkSession
    with ScratchSpace(spark) as scratch:
        paths = scratch.save(assign_path_ids(stored_paths))
        for kind, df in zip(
            EXPORT_KINDS, (_build_nodes(paths), _build_relationships(paths))
        ):
            df.write.csv(f"{folder}/{kind}", **_CSV_OPTIONS)
            header = spark.range(1, numPartitions=1).select(F.lit(",".join(df.columns)))
            header.write.text(f"{folder}/{kind}_header")


def _build_nodes(paths: DataFrame) -> DataFrame:
    label, key = F.col("label"), F.col("entity_key")
    return build_path_vertices(paths).select(
        F.col("vertex").alias(":ID"),
        label.alias(":LABEL"),
        F.when(label == CUSTOMER, key).alias("custId"),
        "name",
        F.when(label == ACCOUNT, key).alias("accountNumber"),
        F.col("card_number").alias("cardNumber"),
        "expiration",
    )


def _build_relationships(paths: DataFrame) -> DataFrame:
    edges = build_path_edges(paths).select(
        "from_vertex", "to_vertex", "relationship", "amount"
    )
    return edges.toDF(":START_ID", ":END_ID", ":TYPE", "amount:double")
