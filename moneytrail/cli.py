"""The ``moneytrail`` command: run the ingest, watch the stream, mend the stores, or run a ready-made job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from moneytrail.learning.fraud import train_fraud_model
from moneytrail.operators.selections import filter_payments
from moneytrail.plans.catalog import all_jobs
from moneytrail.session import build_session
from moneytrail.sinks import repairs
from moneytrail.sinks.bulk_files import export_bulk_files
from moneytrail.sinks.graph_database import GraphDatabase
from moneytrail.sinks.graph_store import GraphStore
from moneytrail.sinks.named_warehouse import CatalogWarehouse
from moneytrail.sinks.quarantine import Quarantine
from moneytrail.sinks.warehouse import Warehouse
from moneytrail.sources.exports import ExportFiles, snapshot_account_directory
from moneytrail.sources.messages import FolderSource, KafkaSource, MessageSource
from moneytrail.storage.scratch import new_scratch_path
from moneytrail.streaming.accounts import AccountBalances, HeavyPayees, SenderSessions
from moneytrail.streaming.alerts import CashOutMatches, NewPayees, VelocityAlerts
from moneytrail.streaming.archive import start_archive
from moneytrail.streaming.change_feed import Consumer
from moneytrail.streaming.firings import InstrumentedIngest
from moneytrail.streaming.ingest import Ingest, IngestSettings
from moneytrail.streaming.monitor import Intake, Monitor
from moneytrail.streaming.runner import DEFAULT_TRIGGER
from moneytrail.streaming.scoring import FraudScoring
from moneytrail.streaming.windows import AccumulatingPanes, WindowLateness, WindowTotals

Arguments = argparse.Namespace

MONITORS = {
    "window-totals": WindowTotals,
    "window-lateness": WindowLateness,
    "panes": AccumulatingPanes,
    "balances": AccountBalances,
    "sessions": SenderSessions,
    "heavy-payees": HeavyPayees,
    "velocity": VelocityAlerts,
    "cash-outs": CashOutMatches,
    "new-payees": NewPayees,
    "fraud-scores": FraudScoring,
}


def ingest(args: Arguments) -> None:
    """Stream messages into the warehouse, the graph and the other outputs."""
    settings = _build_ingest_settings(args)
    spark = build_session()
    job = (
        InstrumentedIngest(spark, settings, args.firings)
        if args.firings
        else Ingest(spark, settings)
    )
    job.start().awaitTermination()


def backfill(args: Arguments) -> None:
    """Read all retained messages as one batch, and add what the outputs lack."""
    settings = _build_ingest_settings(args)
    Ingest(build_session(), settings).backfill()


def archive(args: Arguments) -> None:
    """Land the raw messages in hourly folders."""
    start_archive(
        _build_source(args).stream(build_session()), args.output, args.trigger
    ).awaitTermination()


def watch(args: Arguments) -> None:
    """Run monitors on the stream. Each keeps its tables in a folder of its name."""
    if args.finish and args.trigger is not None:
        raise ValueError("--finish needs --once")
    spark = build_session()
    monitors = [
        _build_monitor(spark, name, args) for name in dict.fromkeys(args.monitors)
    ]
    intake = Intake(spark, f"{args.output}/intake")
    head = intake.start(_build_source(args).stream(spark), args.trigger)
    if args.trigger is None:
        head.awaitTermination()
    for monitor in monitors:
        query = monitor.start(intake.output.follow(), args.trigger)
        if args.trigger is None:
            query.awaitTermination()
        if args.finish:
            monitor.finish()
    if args.trigger is not None:
        spark.streams.awaitAnyTermination()


def train(args: Arguments) -> None:
    """Learn a fraud model from the warehouse, and save it at a new path."""
    train_fraud_model(
        filter_payments(_open_existing_warehouse(build_session(), args).read()),
        args.model,
    )


def export_graph(args: Arguments) -> None:
    """Write the graph as CSV files for a graph database's offline importer."""
    export_bulk_files(_open_existing_graph(build_session(), args).read(), args.output)


def replay_rejects(args: Arguments) -> None:
    """Retry quarantined transfers with new lookup files. Stop the ingest first."""
    graph = _open_existing_graph(build_session(), args)
    directory, quarantine = _load_lookups(graph.spark, args)
    repairs.replay_rejects(quarantine, directory, graph)


def refresh_graph(args: Arguments) -> None:
    """Update names, owners and cards in the graph from new lookup files. Stop the ingest first."""
    graph = _open_existing_graph(build_session(), args)
    directory, _ = _load_lookups(graph.spark, args)
    repairs.refresh_graph(graph, directory)


def rebuild_graph(args: Arguments) -> None:
    """Replace the graph by the paths of the warehouse. Stop the ingest first."""
    warehouse = _open_existing_warehouse(build_session(), args)
    directory, quarantine = _load_lookups(warehouse.spark, args)
    repairs.rebuild_graph(
        warehouse.read(), directory, GraphStore(warehouse.spark, args.graph), quarantine
    )


def compact(args: Arguments) -> None:
    """Rewrite the warehouse into daily folders, holding equal rows once. Stop the ingest first."""
    _open_existing_warehouse(build_session(), args).compact_by_day()


def compact_table(args: Arguments) -> None:
    """Rewrite the days of a warehouse in the catalog as few files, keeping every row. Stop the ingest first."""
    CatalogWarehouse(build_session(), args.warehouse, args.warehouse_table).compact(
        args.since_day
    )


def pull(args: Arguments) -> None:
    """Copy the rows appended to the warehouse since the last pull into a consumer's table."""
    Consumer(_open_existing_warehouse(build_session(), args), args.output).pull(
        args.number
    )


def compact_graph(args: Arguments) -> None:
    """Rewrite the graph's many small files as few large ones. Stop the ingest first."""
    _open_existing_graph(build_session(), args).compact()


def jobs(args: Arguments) -> None:
    """List the ready-made jobs, or describe one."""
    if args.job:
        print(inspect.getdoc(all_jobs()[args.job]))
        return
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def run(args: Arguments) -> None:
    """Run a ready-made job over a dataset folder, and write its result or show the first rows."""
    result = all_jobs()[args.job](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_source(args: Arguments) -> MessageSource:
    if args.kafka:
        return KafkaSource(*args.kafka)
    return FolderSource(args.messages, args.max_bytes_per_trigger)


def _build_ingest_settings(args: Arguments) -> IngestSettings:
    database = None
    if args.graph_database:
        address, user, password_file = args.graph_database
        database = GraphDatabase(
            address, user, Path(password_file).read_text(encoding="utf-8").rstrip("\n")
        )
    return IngestSettings(
        source=_build_source(args),
        checkpoint=args.checkpoint,
        rejects=args.rejects,
        exports=(
            ExportFiles(args.customers, args.accounts)
            if args.customers or args.accounts
            else None
        ),
        warehouse=args.warehouse,
        warehouse_table=args.warehouse_table,
        graph=args.graph,
        graph_database=database,
        account_graph=args.account_graph,
        audit_log=args.audit_log,
        trigger=getattr(args, "trigger", None),
        strict=args.strict,
        redelivery_horizon=getattr(args, "redelivery_horizon", None),
    )


def _build_monitor(spark: SparkSession, name: str, args: Arguments) -> Monitor:
    kind = MONITORS[name]
    folder = f"{args.output}/{name}"
    if kind is NewPayees:
        if not args.warehouse:
            raise ValueError(f"{name} needs --warehouse")
        return NewPayees(spark, folder, _open_existing_warehouse(spark, args).read())
    if kind is FraudScoring:
        if not args.model:
            raise ValueError(f"{name} needs --model")
        return FraudScoring(spark, folder, args.model)
    return kind(spark, folder)


def _load_lookups(spark: SparkSession, args: Arguments) -> tuple[DataFrame, Quarantine]:
    quarantine = Quarantine(spark, args.rejects)
    exports = ExportFiles(args.customers, args.accounts)
    return (
        snapshot_account_directory(
            spark, exports, new_scratch_path(spark, "lookups"), quarantine
        ),
        quarantine,
    )


def _open_existing_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """A mistyped path would read as an empty warehouse, and a rebuild from it would empty the graph."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.labels():
        raise ValueError(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _open_existing_graph(spark: SparkSession, args: Arguments) -> GraphStore:
    graph = GraphStore(spark, args.graph)
    if not graph.labels():
        raise ValueError(f"there is no graph at {args.graph}")
    return graph


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--messages", metavar="PATH", help="a folder of Parquet deliveries"
    )
    source.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    parser.add_argument(
        "--max-bytes-per-trigger", type=int, metavar="N", help="for a message folder"
    )


def _milliseconds(text: str) -> timedelta:
    return timedelta(milliseconds=int(text))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--trigger-ms",
        dest="trigger",
        type=_milliseconds,
        metavar="N",
        help="default 500",
    )
    trigger.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        help="stop when the input is used up",
    )
    parser.set_defaults(trigger=DEFAULT_TRIGGER)


def _add_ingest_options(parser: argparse.ArgumentParser) -> None:
    _add_source_options(parser)
    for path in (
        "customers",
        "accounts",
        "warehouse",
        "graph",
        "account-graph",
        "audit-log",
    ):
        parser.add_argument(f"--{path}", metavar="PATH")
    parser.add_argument(
        "--warehouse-table",
        metavar="DATABASE.TABLE",
        help="keep the warehouse in the catalog",
    )
    parser.add_argument(
        "--graph-database", nargs=3, metavar=("ADDRESS", "USER", "PASSWORD_FILE")
    )
    parser.add_argument("--strict", action="store_true", help="fail on refused input")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moneytrail")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Arguments], None], *paths: str
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        return sub

    sub = command(ingest, "checkpoint", "rejects")
    _add_ingest_options(sub)
    _add_trigger_options(sub)
    sub.add_argument(
        "--redelivery-minutes",
        dest="redelivery_horizon",
        type=_minutes,
        metavar="N",
        help="forget older message ids",
    )
    sub.add_argument(
        "--firings",
        metavar="PATH",
        help="a table of each batch's rows, delay and backlog",
    )

    _add_ingest_options(command(backfill, "checkpoint", "rejects"))

    sub = command(archive, "output")
    _add_source_options(sub)
    _add_trigger_options(sub)

    sub = command(watch, "output")
    _add_source_options(sub)
    _add_trigger_options(sub)
    sub.add_argument("monitors", nargs="+", choices=MONITORS)
    sub.add_argument(
        "--finish",
        action="store_true",
        help="the input has ended for good: close sessions and panes",
    )
    sub.add_argument(
        "--warehouse", metavar="PATH", help="the known pairs, for new-payees"
    )
    sub.add_argument(
        "--model", metavar="PATH", help="what train saved, for fraud-scores"
    )

    command(train, "warehouse", "model")
    command(export_graph, "graph", "output")
    command(replay_rejects, "customers", "accounts", "graph", "rejects")
    command(refresh_graph, "customers", "accounts", "graph", "rejects")
    command(rebuild_graph, "customers", "accounts", "graph", "rejects", "warehouse")
    command(compact, "warehouse")
    sub = command(compact_table, "warehouse")
    sub.add_argument("--warehouse-table", required=True, metavar="DATABASE.TABLE")
    sub.add_argument("--since-day", type=int, metavar="N")
    command(compact_graph, "graph")
    command(pull, "warehouse", "output").add_argument(
        "number", type=int, help="stored with the rows as pull_no"
    )
    command(jobs).add_argument("job", nargs="?", choices=all_jobs(), metavar="JOB")
    sub = command(run, "data")
    sub.add_argument("job", choices=all_jobs(), metavar="JOB")
    sub.add_argument("--output", metavar="PATH")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except ValueError as error:
        parser.exit(2, f"moneytrail: {error}\n")
