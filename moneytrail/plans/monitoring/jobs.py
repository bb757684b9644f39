"""Jobs that run each streaming monitor over all of a dataset's messages."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.plans.workspace import Workspace
from moneytrail.streaming.accounts import AccountBalances, HeavyPayees, SenderSessions
from moneytrail.streaming.alerts import CashOutMatches, NewPayees, VelocityAlerts
from moneytrail.streaming.firings import InstrumentedIngest
from moneytrail.streaming.monitor import HorizonDedup, run_monitors_on_replay
from moneytrail.streaming.networks import GraphComponents
from moneytrail.streaming.runner import DEFAULT_TRIGGER, running
from moneytrail.streaming.windows import (
    HALF_SECOND_WINDOWS,
    AccumulatingPanes,
    WindowLateness,
    WindowTotals,
)

LIVE_ARRIVAL_BATCHES = 6


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum transfers per 500 ms window of publish time, regardless of lateness.

    Provides a live view of traffic. The job is restarted mid-stream without double counting.
    """
    return Workspace(spark, data_dir).watch(WindowTotals, restart=True)


def stream_window_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late deliveries per 500 ms window, with an allowed lateness of 100 ms.

    A closed window's count is final, so it can be emitted downstream. Late deliveries go to a side
    table instead of being dropped.
    """
    return Workspace(spark, data_dir).watch(
        WindowLateness, decode_if=HALF_SECOND_WINDOWS.is_late()
    )


def stream_accumulating_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one accumulating pane per trigger firing of each 500 ms window.

    A window fires 500 ms after its first pending delivery, or when it closes. Panes are cumulative, so
    consumers only need the latest one for each window.
    """
    return Workspace(spark, data_dir).watch(AccumulatingPanes, decode_if=False)


def stream_live_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest on a 500 ms processing-time trigger, and return each firing's row count, delay and backlog.

    Messages arrive whether or not the ingest keeps up. The query would run indefinitely, so it is
    stopped once the replay is exhausted.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay(min_batches=LIVE_ARRIVAL_BATCHES)
    settings = workspace.ingest_settings(
        replay.source, DEFAULT_TRIGGER, warehouse=workspace.warehouse.path
    )
    ingest = InstrumentedIngest(spark, settings, workspace.path("firings"))
    with replay.sized(), running(ingest.start()):
        while replay.remaining:
            replay.release()
            time.sleep(DEFAULT_TRIGGER.total_seconds())
    return ingest.firings.read()


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries by message id within a ten-minute horizon, keeping state across a restart.

    This bounds state on an unbounded stream. The trade-off is that much later redeliveries are kept.
    """
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay()
    dedup = HorizonDedup(spark, workspace.path("dedup"))
    run_monitors_on_replay(replay, dedup, batches=1)
    run_monitors_on_replay(replay, dedup)
    return dedup.result().select(
        "delivery_id", "message_id", F.unix_millis("received_time").alias("received_ms")
    )


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's latest reported balance and running totals from the stream.

    Balances are ordered by publish time, so a late transfer never overwrites a newer balance.
    """
    return Workspace(spark, data_dir).watch(AccountBalances, restart=True)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute sliding windows in which an account sent five or more transfers.

    A burst can mean an account is being drained in small amounts. Windows slide every two minutes;
    transfers over an hour late are dropped.
    """
    return Workspace(spark, data_dir).watch(VelocityAlerts)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's outgoing transfers, splitting on gaps of more than 30 minutes.

    Sessions with many payees are suspicious. A late transfer can still merge two sessions, unless it is
    over an hour late.
    """
    return Workspace(spark, data_dir).watch(SenderSessions)


def stream_cash_out_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfers into an account to its cash-outs of the same amount within the next hour.

    Cashing out is typically the last step of a fraud. Either message may arrive first; messages over an
    hour late are dropped.
    """
    return Workspace(spark, data_dir).watch(CashOutMatches)


def stream_new_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each account's first transfer to a new payee.

    A first payment is the time to ask for confirmation. Account-payee pairs already in the warehouse
    are excluded, and each new pair is reported once, even across restarts.
    """
    workspace = Workspace(spark, data_dir)
    return workspace.watch(NewPayees, restart=True, history=workspace.data.history())


def stream_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's and account's connected component before and after merging streamed paths.

    Only the components affected by a batch are updated, so the stored table stays current without
    recomputing the whole graph.
    """
    workspace = Workspace(spark, data_dir)
    workspace.graph.append(workspace.data.stored_paths())
    return workspace.watch(
        GraphComponents,
        min_batches=3,
        graph=workspace.graph,
        directory=workspace.data.directory(),
    )


def approx_heavy_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the accounts that receive at least 0.5% of all streamed transfers, using bounded memory.

    Surfaces new collection accounts as they grow. Counts are underestimated by at most 0.05% of all
    transfers.
    """
    return Workspace(spark, data_dir).watch(HeavyPayees)
