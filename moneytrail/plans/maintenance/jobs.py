"""Maintenance jobs for the stored graph, warehouse and lookup tables."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.operators import paths
from moneytrail.operators.dedup import accepted_transfers
from moneytrail.operators.enrich import enrich
from moneytrail.operators.lookups import ACCOUNTS, CUSTOMERS, Export
from moneytrail.plans.workspace import LINE_SEPARATOR, Workspace, fails_with, run_ingest
from moneytrail.session import cached, run_concurrently
from moneytrail.sinks import bulk_files, repairs
from moneytrail.sinks.erasure import (
    CustomerStores,
    find_removed_customers,
    erase_customers,
)
from moneytrail.sinks.quarantine import ENRICH_STAGE, build_message_rejects
from moneytrail.sources.datasets import Dataset
from moneytrail.sources.exports import read_lines
from moneytrail.storage.scratch import ScratchSpace
from moneytrail.storage.tables import Table, store
from moneytrail.streaming.change_feed import Consumer
from moneytrail.streaming.ingest import Ingest

THIRD_LOAD_START = datetime(2024, 2, 1, tzinfo=UTC)


def path_graph_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vertex and edge tables with four unshared vertices per path, and return the edges.

    This matches the structure that merging whole paths produces in a graph database. Vertex ids are
    hashes of the path, so they are stable across runs.
    """
    workspace = Workspace(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        paths_with_ids = scratch.save(
            paths.assign_path_ids(workspace.data.stored_paths())
        )
        store(paths.build_path_vertices(paths_with_ids), workspace.path("vertices"))
        return store(paths.build_path_edges(paths_with_ids), workspace.path("edges"))


def graph_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph as CSV files for offline bulk import, and return their lines.

    Use this for the initial load of a graph database, where one merge per path would be too slow.
    """
    workspace = Workspace(spark, data_dir)
    bulk_files.export_bulk_files(workspace.data.stored_paths(), workspace.path("bulk"))
    nodes, relationships = (
        read_lines(spark, workspace.path(f"bulk/{kind}"), LINE_SEPARATOR).select(
            F.lit(kind).alias("kind"), "line"
        )
        for kind in bulk_files.EXPORT_KINDS
    )
    return nodes.union(relationships)


def entity_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one vertex for each customer and account in the stored graph.

    Stored paths share no vertices and cannot be traversed. Conflicting names or cards are resolved to
    the most frequent version.
    """
    workspace = Workspace(spark, data_dir)
    return store(
        paths.build_entity_vertices(workspace.data.stored_paths()),
        workspace.path("vertices"),
    )


def entity_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ownership and transfer edges between the shared vertices of the stored graph.

    Together with ``entity_graph_vertices``, these form a traversable graph. ``merged_edges`` counts the
    path edges merged into each edge.
    """
    workspace = Workspace(spark, data_dir)
    return store(
        paths.build_entity_edges(workspace.data.stored_paths()), workspace.path("edges")
    )


def graph_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the graph from the warehouse, and return each path with its transfer count.

    The warehouse is the source of truth, so a corrupted graph can always be rebuilt. Rows that yield no
    path are quarantined.
    """
    workspace = Workspace(spark, data_dir)
    return repairs.rebuild_graph(
        workspace.data.history(),
        workspace.data.directory(),
        workspace.graph,
        workspace.quarantine,
    )


def warehouse_graph_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find graph paths that are missing, are duplicated, or have no matching transfer in the warehouse.

    The two stores are written separately and can drift apart. A path stored under an outdated name
    shows up as both unexpected and missing.
    """
    dataset = Dataset(spark, data_dir)
    return paths.compare_paths(
        paths.build_expected_paths(dataset.history(), dataset.directory()),
        dataset.stored_paths(),
    )


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with the current lookups, then retry the quarantined transfers with the next export.

    Exports lag behind new accounts. Transfers that now resolve are merged into the graph and removed
    from quarantine; they are already in the warehouse.
    """
    workspace = Workspace(spark, data_dir)
    with cached(accepted_transfers(workspace.data.deliveries())) as transfers:
        enriched = enrich(transfers, workspace.data.directory())
        workspace.quarantine.add(build_message_rejects(enriched, ENRICH_STAGE))
        workspace.graph.merge(paths.to_paths(enriched))
    retried = repairs.replay_rejects(
        workspace.quarantine,
        workspace.data.directory(next_export=True),
        workspace.graph,
    )
    return retried.select(
        "delivery_id",
        F.col("id").cast("long"),
        "old_reason",
        F.col("reason").alias("new_reason"),
        "src_customer_id",
        "dst_customer_id",
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the lookup tables with the next export, and return each added, removed or changed field.

    The diff shows how a new export will affect the graph. A key whose lines are all rejected is treated
    as absent.
    """
    workspace = Workspace(spark, data_dir)

    def sync_export(export: Export) -> DataFrame:
        lookup_table = Table(spark, workspace.path(export.stage), export.schema)
        lookup_table.replace(workspace.data.lookup(export))
        return repairs.sync_lookup(
            lookup_table, workspace.data.lookup(export, next_export=True), export
        )

    customer_changes, account_changes = run_concurrently(
        spark, partial(sync_export, CUSTOMERS), partial(sync_export, ACCOUNTS)
    )
    return customer_changes.union(account_changes)


def graph_property_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update names, owners and cards in the stored graph from the next export, and deduplicate paths.

    The ingest never updates a stored path. An endpoint that the export cannot fully resolve keeps its
    old values.
    """
    workspace = Workspace(spark, data_dir)
    workspace.graph.append(workspace.data.stored_paths())
    return repairs.refresh_graph(
        workspace.graph, workspace.data.directory(next_export=True)
    )


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the warehouse into daily partitions and deduplicate its rows.

    Streaming leaves many small files. ``copies`` records how many times a row was stored. Rows with an
    unparseable step are kept with a null day.
    """
    workspace = Workspace(spark, data_dir)
    workspace.warehouse.append(workspace.data.history())
    return workspace.warehouse.compact_by_day()


class _CrashingConsumer(Consumer):
    """A consumer that crashes after writing a batch but before committing its offset."""

    MESSAGE = "drill: stopped before the pull counted as done"

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch, batch_id)
        raise InterruptedError(self.MESSAGE)


def warehouse_change_feed(
    spark: SparkSession, data_dir: str, third_load_start: datetime = THIRD_LOAD_START
) -> DataFrame:
    """Consume the warehouse change feed across three loads, and return all rows the consumer stored.

    Downstream jobs can read incrementally instead of scanning the whole warehouse. Each appended row is
    stored exactly once, even though the warehouse is compacted before the second pull and the third
    pull is interrupted and retried.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay(cuts=[third_load_start])
    ingest = Ingest(
        spark,
        workspace.ingest_settings(replay.source, warehouse=workspace.warehouse.path),
    )
    consumer, crashing_consumer = (
        cls(workspace.warehouse, workspace.path("consumer"))
        for cls in (Consumer, _CrashingConsumer)
    )

    workspace.warehouse.append(workspace.data.history())
    consumer.pull(1)
    run_ingest(ingest, replay, batches=1)
    workspace.warehouse.compact()
    consumer.pull(2)
    run_ingest(ingest, replay)
    fails_with(crashing_consumer.MESSAGE, lambda: crashing_consumer.pull(3))
    consumer.pull(3)
    consumer.pull(4)
    return consumer.table.read()


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers missing from the next export, and return row counts per store and key or account.

    The customers, their accounts and their paths are deleted, including older versions. Their transfers
    are retained for accounting, with those account numbers removed. A path or transfer is counted once
    per endpoint.
    """
    workspace = Workspace(spark, data_dir)
    lookup_tables = [
        Table(spark, workspace.path(export.stage), export.schema)
        for export in (CUSTOMERS, ACCOUNTS)
    ]
    stores = CustomerStores(*lookup_tables, workspace.graph, workspace.warehouse)
    seed_dfs = (
        workspace.data.lookup(CUSTOMERS),
        workspace.data.lookup(ACCOUNTS),
        workspace.data.stored_paths(),
        workspace.data.history(),
    )
    run_concurrently(
        spark,
        *[
            partial(table.append, df)
            for table, df in zip(vars(stores).values(), seed_dfs)
        ],
    )

    erase_customers(
        stores,
        find_removed_customers(
            stores.customers.read(), workspace.data.lines(CUSTOMERS, next_export=True)
        ),
    )

    key_columns = {
        "customers": [CUSTOMERS.key],
        "accounts": [ACCOUNTS.key],
        "graph": ["src_account", "dst_account"],
        "warehouse": ["nameOrig", "nameDest"],
    }
    key_dfs = [
        table.read().select(
            F.lit(name).alias("store"),
            F.explode(F.array(*key_columns[name])).alias("item"),
        )
        for name, table in vars(stores).items()
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("store", "item")
        .agg(F.count("*").alias("row_count"))
    )
