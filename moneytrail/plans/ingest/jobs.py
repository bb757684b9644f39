"""End-to-end ingest jobs, standalone jobs for each stage, and failure recovery drills."""

import sys
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.amounts import graph_amount, positive_or_zero
from moneytrail.operators.audit import build_audit_entries
from moneytrail.operators.decode import decode
from moneytrail.operators.dedup import (
    accepted_transfers,
    deduplicate_deliveries,
    message_id,
)
from moneytrail.operators.enrich import enrich, with_endpoints
from moneytrail.operators.joins import join_lookup
from moneytrail.operators.lookups import ACCOUNTS, CUSTOMERS, Export
from moneytrail.operators.paths import build_expected_paths, to_paths
from moneytrail.plans.workspace import LINE_SEPARATOR, Workspace, fails_with, run_ingest
from moneytrail.schemas import (
    DELIVERY_SCHEMA,
    PATH,
    STRING,
    TRANSFER,
    WAREHOUSE_SCHEMA,
    build_schema,
)
from moneytrail.sinks.graph_database import GraphDatabase, GraphWriteError
from moneytrail.sinks.journal import Journal
from moneytrail.sinks.named_warehouse import to_sql_literal
from moneytrail.sinks.statements import (
    export_account_statements,
    export_path_statements,
)
from moneytrail.sources.datasets import Dataset
from moneytrail.sources.exports import read_lines, snapshot_export
from moneytrail.sources.messages import FolderSource, MessageSource
from moneytrail.sources.replay import Replay
from moneytrail.storage import files
from moneytrail.storage.scratch import materialize
from moneytrail.storage.tables import new_batch_label, store
from moneytrail.streaming.archive import start_archive
from moneytrail.streaming.ingest import CheckedBatch, Ingest, IngestSettings
from moneytrail.streaming.monitor import Intake, run_monitors_on_replay
from moneytrail.streaming.runner import (
    DEFAULT_TRIGGER,
    CONTINUAL_BATCH_TRIGGER,
    running,
)

NEW_EXPORTS_FROM = datetime(2024, 2, 1, tzinfo=UTC)
REDELIVERY_HORIZON = timedelta(minutes=10)


def _full_ingest_settings(
    workspace: Workspace,
    source: MessageSource,
    trigger: timedelta = CONTINUAL_BATCH_TRIGGER,
) -> IngestSettings:
    sink_paths = {"warehouse": workspace.warehouse.path, "graph": workspace.graph.path}
    return workspace.ingest_settings(
        source, trigger, exports=workspace.export_files(), **sink_paths
    )


def _retained_topic_source(workspace: Workspace) -> FolderSource:
    return FolderSource(workspace.data.path("transfer_messages"))


def transfer_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer-to-customer paths, with their accounts and amounts, directly from the messages.

    This computes the graph as a batch query without storing it. ``transfers`` counts the identical
    payments merged into each path.
    """
    dataset = Dataset(spark, data_dir)
    return build_expected_paths(
        accepted_transfers(dataset.deliveries()), dataset.directory()
    )


def transfer_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a new warehouse and graph, and return the warehouse rows with their account owners.

    This is the end-to-end production job. Owners are read back from the stored graph, so they are null
    for transfers that were excluded from it.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay()
    run_ingest(
        Ingest(spark, _full_ingest_settings(workspace, replay.source, DEFAULT_TRIGGER)),
        replay,
    )
    return _with_stored_owners(workspace)


def transfer_ingest_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest with one restart and a ten-minute deduplication window for message ids.

    This keeps deduplication state bounded for long-running streams. The trade-off is that a very late
    redelivery is stored again, although it never adds a duplicate path. The output has the same format
    as ``transfer_ingest_stream``.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay(min_batches=3)
    settings = replace(
        _full_ingest_settings(workspace, replay.source),
        redelivery_horizon=REDELIVERY_HORIZON,
    )
    run_ingest(Ingest(spark, settings), replay, batches=1)
    run_ingest(Ingest(spark, settings), replay)
    return _with_stored_owners(workspace)


def _with_stored_owners(workspace: Workspace) -> DataFrame:
    join_keys = ["src_account", "dst_account", "path_amount"]
    owner_cols = ["src_customer_id", "dst_customer_id"]
    transfers = with_endpoints(workspace.warehouse.read()).withColumn(
        "path_amount", graph_amount(F.col("amount"))
    )
    paths = (
        workspace.graph.read()
        .withColumnRenamed("amount", "path_amount")
        .select(*join_keys, *owner_cols)
    )
    return join_lookup(transfers, paths, join_keys, "left").select(
        *WAREHOUSE_SCHEMA.names, *owner_cols
    )


class _StoppingIngest(Ingest):
    """An ingest that simulates a crash in its second batch, just before or after writing to the stored graph."""

    MESSAGE = "drill: stopped between two writes"

    def __init__(
        self, spark: SparkSession, settings: IngestSettings, after_graph: bool
    ):
        super().__init__(spark, settings)
        self.after_graph = after_graph

    def merge_into_graphs(
        self, validated: CheckedBatch, label: str | None = None
    ) -> None:
        if self.graph.labels():
            if self.after_graph:
                self.graph.merge(to_paths(validated.enriched), label)
            raise InterruptedError(self.MESSAGE)
        super().merge_into_graphs(validated, label)

    def run_to_stop(self, replay: Replay) -> None:
        """Run the ingest and verify that it crashed, unless the input is too small for a second batch."""
        if (
            not fails_with(self.MESSAGE, lambda: run_ingest(self, replay))
            and len(self.graph.labels()) > 1
        ):
            raise RuntimeError("the drill ran through without its stop")


def transfer_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the ingest between its two writes, restart it twice, and count the rows in its three sinks.

    The sinks do not commit atomically, so this drill shows that recovery matches an uninterrupted run.
    Warehouse and graph rows are counted per source account, and rejects per reason.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay(min_batches=3)
    settings = _full_ingest_settings(workspace, replay.source)
    _StoppingIngest(spark, settings, after_graph=False).run_to_stop(replay)
    run_ingest(Ingest(spark, settings), replay)
    run_ingest(Ingest(spark, settings), replay)

    sink_rows = (
        workspace.warehouse.read()
        .selectExpr("'warehouse' AS sink", "nameOrig AS item", "amount")
        .union(workspace.graph.read().selectExpr("'graph'", "src_account", "amount"))
        .union(
            workspace.quarantine.table.read().selectExpr("'rejects'", "reason", "0D")
        )
    )
    return sink_rows.groupBy("sink", "item").agg(
        F.count("*").alias("row_count"),
        F.sum(positive_or_zero(F.abs("amount"))).alias("amount_total"),
    )


def restart_with_new_exports(
    spark: SparkSession, data_dir: str, restart_at: datetime = NEW_EXPORTS_FROM
) -> DataFrame:
    """Replace the lookup files during an ingest, restart it to pick them up, and return the graph.

    Exports can arrive at any time and a run must not mix versions, so they only apply after a restart.
    Stored paths are not updated, so a payment with a new name or card creates a second path.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay(cuts=[restart_at - timedelta(days=1), restart_at])
    settings = _full_ingest_settings(workspace, replay.source)
    with replay.sized(), running(Ingest(spark, settings).start()) as first_run:
        replay.feed(first_run, 1)
        workspace.export_files(next_export=True)
        replay.feed(first_run, 1)
    run_ingest(Ingest(spark, settings), replay)
    return workspace.graph.read()


def _load_snapshot(workspace: Workspace, export_spec: Export) -> DataFrame:
    lines = read_lines(
        workspace.spark, workspace.export_file(export_spec), LINE_SEPARATOR
    )
    return snapshot_export(
        lines, export_spec, workspace.path("lookups"), workspace.quarantine
    )


def customer_snapshot_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Snapshot the customer file and return every line with its fields and any rejection reason.

    Only lines with a unique id and a name field are loaded into the lookup, so a join can never
    duplicate transfers.
    """
    return _load_snapshot(Workspace(spark, data_dir, strict), CUSTOMERS)


def account_snapshot_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Snapshot the account file and return every line with its fields and any rejection reason.

    Only lines with four fields and a unique account number are loaded into the lookup. The owner may be unknown.
    """
    return _load_snapshot(Workspace(spark, data_dir, strict), ACCOUNTS)


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history in one run, stream the messages in another, and return the warehouse.

    Runs are independent and append-only: existing rows are never overwritten or merged with new ones,
    even if they are identical.
    """
    workspace = Workspace(spark, data_dir)
    workspace.warehouse.create_if_missing()
    workspace.warehouse.append(workspace.data.history())
    replay = workspace.replay()
    run_ingest(
        Ingest(
            spark,
            workspace.ingest_settings(
                replay.source, warehouse=workspace.warehouse.path
            ),
        ),
        replay,
    )
    return workspace.warehouse.read()


def graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into the existing graph, and return each path with its row count and whether it is new.

    A path is inserted only if no stored path matches on all eleven columns. Duplicates from earlier
    runs are preserved.
    """
    workspace = Workspace(spark, data_dir)
    workspace.graph.append(workspace.data.stored_paths())
    replay = workspace.replay()
    settings = workspace.ingest_settings(
        replay.source, exports=workspace.export_files(), graph=workspace.graph.path
    )
    run_ingest(Ingest(spark, settings), replay)

    current_paths = workspace.graph.read().withColumn("is_stored", F.lit(True))
    initial_paths = workspace.data.stored_paths().withColumn("is_stored", F.lit(False))
    return (
        current_paths.union(initial_paths)
        .groupBy(*PATH.names)
        .agg(
            F.count_if("is_stored").alias("copies"),
            F.every("is_stored").alias("is_new"),
        )
    )


def graph_database_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every path to a fake database that simulates transaction failures, and return the committed paths.

    Failed transactions are retried, so every path is committed at least once. Values are passed as
    query parameters.
    """
    workspace = Workspace(spark, data_dir)
    paths = to_paths(
        enrich(
            accepted_transfers(workspace.data.deliveries()), workspace.data.directory()
        )
    )
    _create_fake_database(workspace, lost_commits=1).merge(paths)
    return _read_committed_paths(workspace)


def graph_database_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest against a fake database through a crash and an outage, and return the committed paths.

    The first run crashes after writing a batch to the stored graph but not the database. The second
    fails when a database outage exhausts its retries. The third completes. Each path includes its row
    counts in the stored graph (``copies``) and the warehouse (``transfers``).
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay(min_batches=3)
    settings = replace(
        _full_ingest_settings(workspace, replay.source),
        graph_database=_create_fake_database(workspace, lost_commits=0),
    )
    outage_settings = replace(
        settings,
        graph_database=_create_fake_database(workspace, lost_commits=sys.maxsize),
    )
    _StoppingIngest(spark, settings, after_graph=True).run_to_stop(replay)
    fails_with(
        GraphWriteError.__name__,
        lambda: run_ingest(Ingest(spark, outage_settings), replay),
    )
    run_ingest(Ingest(spark, settings), replay)
    return _compare_outputs(
        _journal(workspace), workspace.graph.read(), workspace.warehouse.read()
    )


def _compare_outputs(
    committed_paths: DataFrame, graph: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Count each committed path's rows in all three sinks. Path rows are wide, so they are shuffled only once."""
    # Partition by the amount as a string: the aggregate and join would not reuse a partitioning on a double.
    partition_keys = ["src_account", "dst_account", "amount_text"]
    transfers = with_endpoints(warehouse).withColumn(
        "amount_text", graph_amount(F.col("amount")).cast("string")
    )
    return (
        graph.withColumn("is_stored", F.lit(True))
        .union(committed_paths.withColumn("is_stored", F.lit(False)))
        .withColumn("amount_text", F.col("amount").cast("string"))
        .repartition(*partition_keys)
        .groupBy(*PATH.names, "amount_text")
        .agg(
            F.count_if("is_stored").alias("copies"),
            F.count_if(~F.col("is_stored")).alias("times_committed"),
        )
        .filter(F.col("times_committed") > 0)
        .join(
            transfers.groupBy(*partition_keys).agg(F.count("*").alias("transfers")),
            partition_keys,
            "left",
        )
        .select(
            *PATH.names,
            "copies",
            F.zeroifnull("transfers").alias("transfers"),
            "times_committed",
        )
    )


def _create_fake_database(workspace: Workspace, lost_commits: int) -> GraphDatabase:
    return GraphDatabase(
        files.make_dirs(workspace.spark, workspace.path("journal")),
        user="drill",
        password="",
        connect=Journal(failures=lost_commits),
        connections=workspace.spark.sparkContext.defaultParallelism,
        first_retry_seconds=0.01,
    )


def _journal(workspace: Workspace) -> DataFrame:
    return workspace.spark.read.schema(PATH).parquet(workspace.path("journal"))


def _read_committed_paths(workspace: Workspace) -> DataFrame:
    return (
        _journal(workspace)
        .groupBy(*PATH.names)
        .agg(F.count("*").alias("times_committed"))
    )


class _PreCommitCrashIngest(Ingest):
    """An ingest that crashes between writing and committing its first batch, so the next run reprocesses it."""

    MESSAGE = "drill: stopped before the batch counted as done"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        raise InterruptedError(self.MESSAGE)


def warehouse_catalog_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the warehouse as the catalog table ``transactions``, partitioned by day, and return that table.

    This makes it queryable in plain SQL. The job loads the history and streams the messages, with one
    batch written twice and a compaction between two batches. By default a new database is created.
    """
    workspace = Workspace(spark, data_dir)
    if database is None:
        database = f"moneytrail_{new_batch_label()}"
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {to_sql_literal(workspace.path('database'))}"
        )
    replay = workspace.replay(min_batches=3)
    table_name = f"{database}.transactions"
    settings = workspace.ingest_settings(
        replay.source,
        warehouse=workspace.path("transactions"),
        warehouse_table=table_name,
    )
    first_run = _PreCommitCrashIngest(spark, settings)
    second_run = Ingest(spark, settings)
    first_run.warehouse.append(workspace.data.history())
    fails_with(first_run.MESSAGE, lambda: run_ingest(first_run, replay))
    run_ingest(second_run, replay, batches=1)
    second_run.warehouse.compact(keep_compact_days=True)
    run_ingest(second_run, replay)
    return spark.table(table_name)


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse by replaying the retained topic as one batch, and return the inserted rows.

    Use this after an outage. Ids are not unique, so rows are compared on all twelve columns and
    duplicates are matched one-to-one.
    """
    workspace = Workspace(spark, data_dir)
    workspace.warehouse.append(workspace.data.history())
    return Ingest(
        spark,
        workspace.ingest_settings(
            _retained_topic_source(workspace), warehouse=workspace.warehouse.path
        ),
    ).backfill()


def reject_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return every lookup line and message that the ingest rejects, with its stage, reason and raw content.

    Invalid records are quarantined so they do not block valid ones, and are stored in full so they can
    be fixed and reprocessed.
    """
    workspace = Workspace(spark, data_dir, strict)
    settings = workspace.ingest_settings(
        _retained_topic_source(workspace),
        exports=workspace.export_files(),
        graph=workspace.graph.path,
    )
    with Ingest(spark, settings).check(
        deduplicate_deliveries(workspace.data.deliveries())
    ) as validated:
        workspace.quarantine.add(validated.rejects())
    return workspace.quarantine.table.read().drop("delivery_id")


def message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw stream in hourly partitions, with one restart, and return an index of the archive.

    The archive outlasts the topic's retention period. It includes redeliveries and malformed payloads,
    so a replay gets the same input as the original stream.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay()
    deliveries = replay.source.stream(spark)
    for max_batches in (1, None):
        with replay.sized(), running(
            start_archive(
                deliveries, workspace.path("archive"), CONTINUAL_BATCH_TRIGGER
            )
        ) as query:
            replay.feed(query, max_batches)
    archive = spark.read.schema(
        build_schema(DELIVERY_SCHEMA, publish_hour=STRING)
    ).parquet(workspace.path("archive"))
    return archive.select(
        "delivery_id",
        "publish_hour",
        message_id().alias("message_id"),
        F.array_size(F.map_keys("attributes")).alias("attribute_count"),
        F.octet_length("payload").alias("payload_bytes"),
        F.unix_millis("publish_time").alias("publish_ms"),
        F.unix_millis("received_time").alias("received_ms"),
    )


def dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by message id and return the remaining deliveries.

    The broker provides at-least-once delivery. The first delivery received is kept regardless of its
    payload. Deliveries without an id are always kept.
    """
    workspace = Workspace(spark, data_dir)
    intake = Intake(spark, workspace.path("intake"), decode_if=False)
    run_monitors_on_replay(workspace.replay(), intake)
    return intake.result().select(
        "delivery_id",
        "message_id",
        F.unix_millis("publish_time").alias("publish_ms"),
        F.unix_millis("received_time").alias("received_ms"),
    )


def decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery's payload into twelve typed fields or a rejection reason.

    Redeliveries are included, which is useful for inspecting what producers actually send.
    """
    return decode(Dataset(spark, data_dir).deliveries()).select(
        "delivery_id", "reason", *TRANSFER.names
    )


def enrich_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich accepted transfers with each endpoint's card and owner, plus a reason if no path can be built.

    Endpoints are looked up independently, so a rejected transfer still includes any values that resolved.
    """
    dataset = Dataset(spark, data_dir)
    transfers = accepted_transfers(dataset.deliveries()).select(
        "delivery_id", "id", "nameOrig", "nameDest", "amount"
    )
    enriched = enrich(materialize(transfers), dataset.directory())
    return enriched.select(
        "delivery_id", F.col("id").cast("long"), *PATH.names, "reason"
    )


def account_graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into the account-only graph, which needs no lookups.

    The graph includes transfers between accounts missing from the exports. Edges are deduplicated.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay()
    ingest = Ingest(
        spark,
        workspace.ingest_settings(
            replay.source, account_graph=workspace.path("account_graph")
        ),
    )
    run_ingest(ingest, replay)
    return ingest.account_graph.read()


def path_statement_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one full-path Cypher MERGE statement per transfer, and return the script's lines.

    Use this when the cluster cannot reach the graph database. Values are escaped to prevent Cypher
    injection.
    """
    workspace = Workspace(spark, data_dir)
    transfers = accepted_transfers(workspace.data.deliveries())
    return export_path_statements(
        transfers,
        workspace.data.directory(),
        workspace.path("statements"),
        workspace.quarantine,
    )


def account_statement_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one account-to-account Cypher MERGE statement per transfer, and return the script's lines.

    No lookups are needed. Transfers that lack either account or a finite amount are quarantined.
    """
    workspace = Workspace(spark, data_dir)
    transfers = accepted_transfers(workspace.data.deliveries())
    return export_account_statements(
        transfers, workspace.path("statements"), workspace.quarantine
    )


def transfer_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit table, which links each message to its transfer with a human-readable description.

    Messages can then be traced with a query instead of a search through executor logs.
    """
    workspace = Workspace(spark, data_dir)
    return store(
        build_audit_entries(accepted_transfers(workspace.data.deliveries())),
        workspace.path("audit_log"),
    )
