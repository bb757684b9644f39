"""Customer data erasure across the lookup tables, graph and warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.enrich import ENDPOINTS
from moneytrail.operators.joins import join_lookup
from moneytrail.session import run_concurrently
from moneytrail.storage.scratch import ScratchSpace
from moneytrail.storage.tables import Table


@dataclass(frozen=True)
class CustomerStores:
    """The tables that reference customers or their accounts."""

    customers: Table
    accounts: Table
    graph: Table
    warehouse: Table


def find_removed_customers(customers: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Return customer ids missing from the next export. Ids on malformed lines count as present to avoid erasure."""
    exported_ids = export_lines.select(
        F.substring_index("line", ",", 1).alias("customer_id")
    ).distinct()
    return customers.select("customer_id").join(
        exported_ids, "customer_id", "left_anti"
    )


def erase_customers(stores: CustomerStores, customer_ids: DataFrame) -> list[str]:
    """Delete customers, their accounts and their paths, and null out their account numbers in transfers.

    Each store is rewritten atomically. The lookup tables go last because they identify what remains to be
    erased, so a rerun completes an interrupted erasure. Older versions written by these table instances are
    then deleted. Return the folders left by other runs, which must be expired to complete the erasure.
    """
    spark = customer_ids.sparkSession
    with ScratchSpace(spark) as scratch:
        customers = scratch.save(customer_ids.toDF("customer_id").distinct())
        owned_accounts = join_lookup(
            stores.accounts.read(), customers, "customer_id", "left_semi"
        )
        accounts = scratch.save(owned_accounts.select("account_number"))

        def remove_customer_paths(paths: DataFrame) -> DataFrame:
            remaining = paths
            for endpoint in ENDPOINTS:
                for column, keys in (
                    (f"{endpoint}_customer_id", customers),
                    (f"{endpoint}_account", accounts),
                ):
                    remaining = join_lookup(
                        remaining,
                        keys.toDF(column),
                        column,
                        "left_anti",
                        frequencies_from=paths,
                    )
            return remaining

        def redact_account_numbers(transfers: DataFrame) -> DataFrame:
            redacted = transfers
            for column in ("nameOrig", "nameDest"):
                erased_accounts = accounts.toDF(column).withColumn(
                    "is_erased", F.lit(True)
                )
                flagged = join_lookup(
                    redacted,
                    erased_accounts,
                    column,
                    "left",
                    frequencies_from=transfers,
                )
                redacted = flagged.withColumn(
                    column, F.when(F.col("is_erased").isNull(), F.col(column))
                ).drop("is_erased")
            return redacted

        run_concurrently(
            spark,
            lambda: stores.warehouse.rewrite(redact_account_numbers),
            lambda: stores.graph.rewrite(remove_customer_paths),
        )
        stores.accounts.rewrite(
            lambda df: df.join(accounts, "account_number", "left_anti")
        )
        stores.customers.rewrite(
            lambda df: df.join(customers, "customer_id", "left_anti")
        )
    return [
        folder
        for table in vars(stores).values()
        for folder in table.discard_old_versions()
    ]
