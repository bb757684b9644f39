"""A per-run scratch directory that stages a dataset in its production layout."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession

from moneytrail.operators.lookups import ACCOUNTS, CUSTOMERS, Export
from moneytrail.session import run_concurrently
from moneytrail.sinks.graph_store import GraphStore
from moneytrail.sinks.quarantine import Quarantine
from moneytrail.sinks.warehouse import Warehouse
from moneytrail.sources.datasets import Dataset
from moneytrail.sources.exports import ExportFiles, escape_leading_bom
from moneytrail.sources.messages import MessageSource
from moneytrail.sources.replay import MIN_BATCHES, Replay
from moneytrail.storage.scratch import new_scratch_path
from moneytrail.streaming.ingest import Ingest, IngestSettings
from moneytrail.streaming.monitor import Intake, Monitor, run_monitors_on_replay
from moneytrail.streaming.runner import CONTINUAL_BATCH_TRIGGER, running

# Each row of a lines table is one line, so an embedded carriage return must not act as a line separator.
LINE_SEPARATOR = "\n"


class Workspace:
    """The inputs and outputs of one run over the read-only dataset in ``data_dir``.

    A ``strict`` run fails on the first input that it would otherwise quarantine.
    """

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = False):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self._folder = new_scratch_path(spark, "run")
        self.warehouse = Warehouse(spark, self.path("warehouse"))
        self.graph = GraphStore(spark, self.path("graph"))
        self.quarantine = Quarantine(spark, self.path("rejects"), strict)

    def path(self, name: str) -> str:
        """Return the path to ``name`` inside the workspace."""
        return f"{self._folder}/{name}"

    def replay(self, **options: Any) -> Replay:
        """Create a replay that streams the dataset's deliveries in arrival order."""
        return Replay(self.data.deliveries(), self.path("topic"), **options)

    def export_file(self, export: Export, next_export: bool = False) -> str:
        """Write a lookup export as text, overwriting the workspace's previous copy, and return its path."""
        path = self.path(f"exports/{export.stage}")
        lines = self.data.lines(export, next_export=next_export)
        escape_leading_bom(lines).write.mode("overwrite").text(
            path, lineSep=LINE_SEPARATOR
        )
        return path

    def export_files(self, next_export: bool = False) -> ExportFiles:
        """Write both lookup exports as text."""
        write_tasks = [
            partial(self.export_file, export, next_export)
            for export in (CUSTOMERS, ACCOUNTS)
        ]
        return ExportFiles(*run_concurrently(self.spark, *write_tasks), LINE_SEPARATOR)

    def ingest_settings(
        self,
        source: MessageSource,
        trigger: timedelta = CONTINUAL_BATCH_TRIGGER,
        **outputs: Any,
    ) -> IngestSettings:
        """Build settings for an ingest that stores its checkpoint and rejects in this workspace."""
        checkpoint = self.path("checkpoint")
        return IngestSettings(
            source, checkpoint, self.quarantine.table.path, trigger=trigger, **outputs
        )

    def watch(
        self,
        monitor_cls: type[Monitor],
        restart: bool = False,
        min_batches: int = MIN_BATCHES,
        decode_if: Column | bool = True,
        **options: Any,
    ) -> DataFrame:
        """Stream the deliveries through an intake into a ``monitor_cls`` instance, and return its result.

        With ``restart``, both are stopped after the first batch and resume from their saved state.
        """
        replay = self.replay(min_batches=min_batches)
        intake = Intake(self.spark, self.path("intake"), decode_if)
        monitor = monitor_cls(self.spark, self.path("monitor"), **options)
        if restart:
            run_monitors_on_replay(replay, intake, monitor, batches=1)
        run_monitors_on_replay(replay, intake, monitor)
        return monitor.result()


def run_ingest(ingest: Ingest, replay: Replay, batches: int | None = None) -> None:
    """Start an ingest, process the given number of replay batches (default: all remaining), and stop it."""
    with replay.sized(), running(ingest.start()) as query:
        replay.feed(query, batches)


def fails_with(message: str, run: Callable[[], None]) -> bool:
    """Return whether ``run`` raises a streaming query error containing ``message``. Other errors propagate."""
    try:
        run()
    except StreamingQueryException as error:
        if message not in str(error):
            raise
        return True
    return False
