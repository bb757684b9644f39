"""Ingest job: deduplicate and decode deliveries, then write each transfer to every configured sink.

Writes are not atomic across sinks. Each write is idempotent instead, so a partially written batch
can be safely retried.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneytrail.operators.audit import build_audit_entries
from moneytrail.operators.decode import decode
from moneytrail.operators.dedup import deduplicate_deliveries
from moneytrail.operators.enrich import (
    validate_accounts,
    enrich,
    filter_to_batch_accounts,
    with_doubts,
)
from moneytrail.operators.joins import can_broadcast
from moneytrail.operators.outcomes import filter_valid
from moneytrail.operators.paths import to_account_edges, to_paths
from moneytrail.schemas import ACCOUNT_EDGE_SCHEMA, AUDIT_ENTRY_SCHEMA
from moneytrail.session import cached, run_concurrently
from moneytrail.sinks.graph_database import GraphDatabase
from moneytrail.sinks.graph_store import GraphStore
from moneytrail.sinks.named_warehouse import CatalogWarehouse
from moneytrail.sinks.quarantine import (
    ACCOUNT_GRAPH_STAGE,
    DECODE_STAGE,
    ENRICH_STAGE,
    Quarantine,
    build_message_rejects,
)
from moneytrail.sinks.warehouse import Warehouse
from moneytrail.sources.exports import ExportFiles, snapshot_account_directory
from moneytrail.sources.messages import MessageSource
from moneytrail.storage.scratch import ScratchSpace
from moneytrail.storage.tables import Table
from moneytrail.streaming.redeliveries import UnboundedDeduplicator, HorizonDeduplicator
from moneytrail.streaming.runner import DEFAULT_TRIGGER, get_batch_label, start_stream

# Transfer columns required by the graph sinks and their reject records.
_GRAPH_INPUT_COLUMNS = (
    "delivery_id",
    "message_id",
    "payload",
    "nameOrig",
    "nameDest",
    "amount",
)
# These dominate row size and only rejects need them, so they are nulled for other rows before the lookup joins.
_REJECT_CONTEXT_COLUMNS = ("message_id", "payload")


@dataclass(frozen=True)
class IngestSettings:
    """Source and sink configuration for an ingest job. Sinks left unset are skipped.

    With ``trigger=None`` the job processes all available data and stops. A ``strict`` job fails on input
    that it would otherwise quarantine. Message ids are retained for deduplication indefinitely, or for
    ``redelivery_horizon`` if set; this choice cannot be changed for an existing checkpoint.
    If ``warehouse_table`` is set (e.g. ``bank.transactions``), that catalog table is used as the warehouse.
    """

    source: MessageSource
    checkpoint: str
    rejects: str
    exports: ExportFiles | None = None
    warehouse: str | None = None
    graph: str | None = None
    graph_database: GraphDatabase | None = None
    account_graph: str | None = None
    audit_log: str | None = None
    trigger: timedelta | None = DEFAULT_TRIGGER
    strict: bool = False
    redelivery_horizon: timedelta | None = None
    warehouse_table: str | None = None

    def __post_init__(self) -> None:
        table_paths = [self.warehouse, self.graph, self.account_graph, self.audit_log]
        all_paths = [
            self.checkpoint,
            self.rejects,
            *(path for path in table_paths if path is not None),
        ]
        if not isinstance(self.source, MessageSource):
            raise ValueError("source must be a message source, such as a FolderSource")
        if not all(all_paths):
            raise ValueError("the checkpoint and output paths must not be empty")
        if not any(table_paths) and not self.graph_database:
            raise ValueError("name at least one output")
        if (self.graph or self.graph_database) and not self.exports:
            raise ValueError("the graph needs the customer and account files")
        if self.warehouse_table and not self.warehouse:
            raise ValueError("the warehouse table needs the warehouse folder")
        if self.trigger is not None and self.trigger < timedelta(0):
            raise ValueError("the trigger interval must not be negative")
        if (
            self.redelivery_horizon is not None
            and self.redelivery_horizon <= timedelta(0)
        ):
            raise ValueError("the redelivery horizon must be positive")
        for outer, inner in permutations(
            [path.rstrip("/") + "/" for path in all_paths], 2
        ):
            if inner.startswith(outer):
                raise ValueError(
                    f"{inner} overlaps {outer}; each output needs a folder of its own"
                )


@dataclass(frozen=True)
class CheckedBatch:
    """Per-stage validation results for a deduplicated batch. Stages that are not configured are None."""

    decoded: DataFrame
    enriched: DataFrame | None
    account_checked: DataFrame | None

    def transfers(self) -> DataFrame:
        """Return the successfully decoded transfers, including those rejected by a graph stage."""
        return filter_valid(self.decoded).drop("payload")

    def rejects(self) -> DataFrame:
        """Return reject records for deliveries that failed decoding or validation for a configured graph."""
        stages = {
            DECODE_STAGE: self.decoded,
            ENRICH_STAGE: self.enriched,
            ACCOUNT_GRAPH_STAGE: self.account_checked,
        }
        rejects = [
            build_message_rejects(df, stage)
            for stage, df in stages.items()
            if df is not None
        ]
        return reduce(DataFrame.union, rejects)


class Ingest:
    """A single ingest run. Initialization snapshots the lookup data and creates the warehouse if it is missing."""

    def __init__(self, spark: SparkSession, settings: IngestSettings):
        self.spark = spark
        self.settings = settings
        self.quarantine = Quarantine(spark, settings.rejects, settings.strict)
        self.remembered = UnboundedDeduplicator()
        if settings.redelivery_horizon:
            self.remembered = HorizonDeduplicator(
                spark, f"{settings.checkpoint}/recent_ids", settings.redelivery_horizon
            )
        self.warehouse = self.graph = self.account_graph = self.audit_log = (
            self.directory
        ) = None
        if settings.exports:
            snapshot_path = f"{settings.checkpoint}/lookups"
            self.directory = snapshot_account_directory(
                spark, settings.exports, snapshot_path, self.quarantine
            )
        if settings.warehouse_table:
            self.warehouse = CatalogWarehouse(
                spark, settings.warehouse, settings.warehouse_table
            )
        elif settings.warehouse:
            self.warehouse = Warehouse(spark, settings.warehouse)
        if self.warehouse:
            self.warehouse.create_if_missing()
        if settings.graph:
            self.graph = GraphStore(spark, settings.graph)
        if settings.account_graph:
            self.account_graph = GraphStore(
                spark, settings.account_graph, ACCOUNT_EDGE_SCHEMA
            )
        if settings.audit_log:
            self.audit_log = Table(spark, settings.audit_log, AUDIT_ENTRY_SCHEMA)

    def start(self) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists. Late data is never dropped."""
        stream = self.remembered.plan(self.settings.source.stream(self.spark)).drop(
            "attributes"
        )
        return start_stream(
            stream,
            self.process,
            f"{self.settings.checkpoint}/stream",
            self.settings.trigger,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to all sinks concurrently. In strict mode, rejects fail the batch before any write."""
        batch_label = get_batch_label(batch, batch_id)
        with self.remembered.admit(batch, batch_id) as deduplicated, self.check(
            deduplicated
        ) as validated:
            writes = [partial(self.merge_into_graphs, validated, batch_label)]
            if self.settings.strict:
                self.quarantine.add(validated.rejects())
            else:
                writes.append(
                    partial(self.quarantine.add, validated.rejects(), batch_label)
                )
            if self.warehouse:
                writes.append(
                    partial(self.warehouse.append, validated.transfers(), batch_label)
                )
            if self.audit_log:
                writes.append(
                    partial(
                        self.audit_log.append,
                        build_audit_entries(validated.transfers()),
                        batch_label,
                    )
                )
            run_concurrently(batch.sparkSession, *writes)

    @contextmanager
    def check(self, deliveries: DataFrame) -> Iterator[CheckedBatch]:
        """Decode, enrich and validate deduplicated deliveries, sharing the results across all sinks."""
        with ExitStack() as stack:
            decoded = stack.enter_context(cached(decode(deliveries)))
            transfers = filter_valid(decoded).select(*_GRAPH_INPUT_COLUMNS)
            enriched = None
            if self.directory is not None:
                account_lookup = filter_to_batch_accounts(transfers, self.directory)
                flagged = stack.enter_context(with_doubts(transfers, account_lookup))
                reject_context = {
                    name: F.when(F.col("in_doubt"), F.col(name))
                    for name in _REJECT_CONTEXT_COLUMNS
                }
                pruned = flagged.withColumns(reject_context).drop("in_doubt")
                if not can_broadcast(account_lookup):
                    # Spark does not reuse a shuffle that reads from a cache. Materializing to a table lets the sender
                    # and receiver lookups share one hot-key count and one scan and shuffle of the account directory.
                    pruned = stack.enter_context(
                        ScratchSpace(deliveries.sparkSession)
                    ).save(pruned)
                    account_lookup = filter_to_batch_accounts(pruned, self.directory)
                enriched = enrich(pruned, account_lookup)
                rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
                enriched = stack.enter_context(
                    cached(enriched.withColumn("payload", rejected_payload))
                )
            yield CheckedBatch(
                decoded,
                enriched,
                validate_accounts(transfers) if self.account_graph else None,
            )

    def merge_into_graphs(
        self, validated: CheckedBatch, batch_label: str | None = None
    ) -> None:
        """Merge a batch into each configured graph.

        The graph database receives every path, not just those new to the graph table. Otherwise a
        failure between the two writes would leave paths missing from the database.
        """
        if self.graph:
            self.graph.merge(to_paths(validated.enriched), batch_label)
        if self.settings.graph_database:
            self.settings.graph_database.merge(to_paths(validated.enriched))
        if self.account_graph:
            self.account_graph.merge(
                to_account_edges(validated.account_checked), batch_label
            )

    def backfill(self) -> DataFrame | None:
        """Read all retained messages as one batch and write only the missing rows to each sink.

        Returns the rows appended to the warehouse, or None if none is configured. Backfills are idempotent.
        """
        with self.check(
            deduplicate_deliveries(self.settings.source.batch(self.spark))
        ) as validated:
            self.quarantine.add(
                validated.rejects().exceptAll(self.quarantine.table.read())
            )
            if self.audit_log:
                self.audit_log.append(
                    build_audit_entries(validated.transfers()).exceptAll(
                        self.audit_log.read()
                    )
                )
            self.merge_into_graphs(validated)
            return (
                self.warehouse.append_missing(validated.transfers())
                if self.warehouse
                else None
            )
