from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moneytrail.plans.monitoring import jobs
from moneytrail.plans.sql import load_sql
from moneytrail.plans.workspace import Workspace
from moneytrail.sources.messages import FolderSource
from moneytrail.streaming.accounts import AccountBalances, HeavyPayees, SenderSessions
from moneytrail.streaming.alerts import CashOutMatches, NewPayees, VelocityAlerts
from moneytrail.streaming.monitor import HorizonDedup, Intake, run_monitors_on_replay
from moneytrail.streaming.networks import GraphComponents
from moneytrail.streaming.windows import AccumulatingPanes, WindowLateness, WindowTotals
from tests.builders import (
    MINUTE_MS,
    START,
    START_MS,
    make_delivery,
    make_transfer,
    write_dataset,
)
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.scenario import ACCOUNT_LINES, CUSTOMER_LINES, write_deliveries

# Micro-batch boundaries that fall inside the windows and panes of `awkward_dataset`.
BATCH_BOUNDARIES = [
    START + timedelta(minutes=m, milliseconds=ms)
    for m, ms in [(30, -600), (30, 100), (150, 260), (300, 500)]
]

MONITORS = {
    "stream_window_totals": WindowTotals,
    "stream_window_lateness": WindowLateness,
    "stream_accumulating_panes": AccumulatingPanes,
    "stream_account_balances": AccountBalances,
    "stream_velocity_alerts": VelocityAlerts,
    "stream_sender_sessions": SenderSessions,
    "stream_cash_out_matches": CashOutMatches,
    "stream_new_payees": NewPayees,
    "stream_graph_components": GraphComponents,
}


def get_monitor_options(monitor_cls, workspace):
    if monitor_cls is GraphComponents:
        workspace.graph.append(workspace.data.stored_paths())
        return {"graph": workspace.graph, "directory": workspace.data.directory()}
    return {"history": workspace.data.history()} if monitor_cls is NewPayees else {}


def process_available(monitor, stream_df):
    query = monitor.start(stream_df, trigger=None)
    query.awaitTermination()
    return query


class MonitorHarness:
    """Run test batches through an intake and a monitor, restarting both queries for each batch."""

    def __init__(self, spark, folder, monitor_cls, **options):
        self.spark, self.inbox = spark, folder / "inbox"
        self.intake = Intake(spark, str(folder / "intake"))
        self.monitor = monitor_cls(spark, str(folder / "monitor"), **options)

    def feed(self, *deliveries):
        write_deliveries(self.inbox, list(deliveries))
        process_available(self.intake, FolderSource(str(self.inbox)).stream(self.spark))
        return process_available(self.monitor, self.intake.output.follow())


def make_timed_delivery(delivery_id, published_minute, received_minute=None, **fields):
    arrival_minute = published_minute if received_minute is None else received_minute
    return make_delivery(
        delivery_id,
        None,
        make_transfer(**fields),
        published_minute * MINUTE_MS,
        arrival_minute * MINUTE_MS,
    )


@pytest.mark.parametrize("name", MONITORS)
def test_results_are_unaffected_by_batch_boundaries_and_retries(
    spark, awkward_dataset, monkeypatch, name
):
    workspace = Workspace(spark, awkward_dataset)
    monitor_cls = MONITORS[name]
    replay = workspace.replay(cuts=BATCH_BOUNDARIES)
    intake = Intake(spark, workspace.path("intake"))
    monitor = monitor_cls(
        spark, workspace.path("monitor"), **get_monitor_options(monitor_cls, workspace)
    )

    def store_then_fail(batch_df, batch_id):
        monitor_cls.store(monitor, batch_df, batch_id)
        raise OSError("power cut")

    while replay.remaining:
        run_monitors_on_replay(replay, intake, batches=1)
        if replay.remaining == 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(monitor, "store", store_then_fail)
                process_available(monitor, intake.output.follow())
        process_available(monitor, intake.output.follow())
    monitor.finish()
    assert monitor.result().count() > 0
    assert_matches_sql(monitor.result(), load_sql(name), awkward_dataset)


def test_panes_fire_as_received_time_advances_and_on_finish(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, AccumulatingPanes)
    harness.feed(
        make_delivery(1, "a", None, 0, 20), make_delivery(2, "b", None, 400, 519)
    )
    assert harness.monitor.result().count() == 0

    harness.feed(make_delivery(3, "c", None, 499, 520))
    first_pane = (START_MS, 0, START_MS + 520, 2, 2)
    assert_rows(harness.monitor.result(), [first_pane])

    harness.feed(
        make_delivery(4, "too late", None, 499, 600),
        make_delivery(5, "d", None, 500, 600),
    )
    harness.monitor.finish()
    later_panes = [
        (START_MS, 1, START_MS + 600, 3, 1),
        (START_MS + 500, 0, START_MS + 1100, 1, 1),
    ]
    assert_rows(harness.monitor.result(), [first_pane, *later_panes])


def test_pane_does_not_refire_after_redelivery_only_batches(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, AccumulatingPanes)
    harness.feed(
        make_delivery(1, "a", None, 0, 20), make_delivery(2, "late", None, -5000, 530)
    )
    for delivery_id, received_ms in enumerate((540, 550, 560), start=3):
        harness.feed(make_delivery(delivery_id, "a", None, 0, received_ms))
    harness.monitor.finish()
    assert_rows(harness.monitor.result(), [(START_MS, 0, START_MS + 520, 1, 1)])


def test_monitors_handle_redelivery_only_batch_in_open_window(spark, tmp_path):
    def make_burst(first_id):
        payloads = [
            make_transfer("A1", "A2"),
            make_transfer("A2", "A3", type="CASH_OUT"),
            make_transfer("A1", "A3"),
            make_transfer(),
        ]
        return [
            make_delivery(n, f"m{n}", payload, 10 * n)
            for n, payload in enumerate(payloads, start=first_id)
        ]

    messages = [
        *make_burst(0),
        make_delivery(9, "m0", make_transfer(), 0, 90),
        *make_burst(10),
    ]
    lookups = {"customer_lines": CUSTOMER_LINES, "account_lines": ACCOUNT_LINES}
    dataset = write_dataset(tmp_path, transfer_messages=messages, **lookups)
    workspace = Workspace(spark, dataset)
    monitors = {
        name: cls(spark, workspace.path(name), **get_monitor_options(cls, workspace))
        for name, cls in MONITORS.items()
    }
    replay = workspace.replay(
        cuts=[START + timedelta(milliseconds=ms) for ms in (90, 100)]
    )
    intake = Intake(spark, workspace.path("intake"))
    while replay.remaining:
        run_monitors_on_replay(replay, intake, *monitors.values(), batches=1)
    for name, monitor in monitors.items():
        assert monitor.result().count() > 0, name
        assert_matches_sql(monitor.result(), load_sql(name), dataset)


def test_out_of_order_file_is_counted_as_late_and_not_dropped(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, WindowLateness)
    for batch in (
        [make_timed_delivery(1, 60)],
        [make_timed_delivery(2, 61)],
        [make_timed_delivery(3, 0), make_timed_delivery(4, 1)],
    ):
        harness.feed(*batch)
    assert_rows(harness.monitor.result().agg(F.sum("on_time"), F.sum("late")), [(2, 2)])
    out_of_order_df = harness.intake.out_of_order().select(
        "delivery_id", F.unix_millis("stated_time") - START_MS
    )
    assert_rows(out_of_order_df, [(3, 0), (4, MINUTE_MS)])


def test_compacting_streaming_source_table_does_not_change_counts(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, AccountBalances)
    harness.feed(make_timed_delivery(1, 0))
    harness.intake.output.compact()
    harness.feed(make_timed_delivery(2, 1))
    assert_rows(
        harness.monitor.result().filter("account = 'A1'").select("sent_count"), [(2,)]
    )


def test_identical_transfers_to_one_account_are_spread_across_state_partitions(
    spark, tmp_path
):
    rows_per_partition = Counter()

    class PartitionCountingMonitor(CashOutMatches):
        def store(self, batch_df, batch_id):
            rows_per_partition.update(
                partition_id
                for (partition_id,) in batch_df.select(F.spark_partition_id()).collect()
            )

    harness = MonitorHarness(spark, tmp_path, PartitionCountingMonitor)
    harness.feed(
        *[make_timed_delivery(i, 0) for i in range(200)],
        make_timed_delivery(200, 1, origin="A2", type="CASH_OUT"),
    )
    assert rows_per_partition.total() == 200 and max(rows_per_partition.values()) <= 100


def test_intake_decodes_only_deliveries_matching_predicate(spark, tmp_path):
    intake = Intake(
        spark, str(tmp_path / "intake"), decode_if=F.col("delivery_id") == 2
    )
    write_deliveries(
        tmp_path / "inbox", [make_timed_delivery(1, 0), make_timed_delivery(2, 0)]
    )
    process_available(intake, FolderSource(str(tmp_path / "inbox")).stream(spark))
    assert_rows(
        intake.result().select("delivery_id", "reason", "amount"),
        [(1, "not_decoded", None), (2, None, 10.5)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_transfer_merges_two_sessions(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, SenderSessions)
    harness.feed(
        make_timed_delivery(1, 0),
        make_timed_delivery(2, 60),
        make_timed_delivery(3, 90, origin="other"),
    )
    harness.feed(
        make_timed_delivery(4, 30, 90, destination="A3"),
        make_timed_delivery(5, 200, origin="other"),
    )
    merged_session = ("A1", START_MS, START_MS + 60 * MINUTE_MS, 3, 31.5, 2)
    assert_rows(harness.monitor.result().filter("account = 'A1'"), [merged_session])
    assert harness.monitor.open_sessions.latest().count() == 1


@pytest.mark.parametrize(
    ("kind", "still_open"),
    [(VelocityAlerts, [24, 5]), (CashOutMatches, [400, 10]), (WindowLateness, [1, 1])],
)
def test_state_is_evicted_as_received_time_advances(spark, tmp_path, kind, still_open):
    def make_transfer_and_cash_out(minute):
        return make_timed_delivery(2 * minute, minute), make_timed_delivery(
            2 * minute + 1, minute, type="CASH_OUT"
        )

    harness = MonitorHarness(spark, tmp_path, kind)
    state_row_counts = [
        harness.feed(*batch).lastProgress["stateOperators"][0]["numRowsTotal"]
        for batch in (
            [row for minute in range(40) for row in make_transfer_and_cash_out(minute)],
            make_transfer_and_cash_out(1000),
        )
    ]
    assert state_row_counts == still_open


def test_future_dated_messages_do_not_make_on_time_messages_late(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, CashOutMatches)
    harness.feed(
        make_timed_delivery(1, 0),
        make_timed_delivery(2, 600_000, 1),
        make_timed_delivery(3, 600_000, 1, type="CASH_OUT"),
    )
    harness.feed(make_timed_delivery(4, 2, amount=1.0))
    harness.feed(
        make_timed_delivery(
            5, 60, 120, origin="A2", destination="agent", type="CASH_OUT"
        )
    )
    assert_rows(
        harness.monitor.result(), [(1, 5, "A2", "A1", "agent", 10.5, 60 * MINUTE_MS)]
    )


def test_dedup_state_persists_across_restarts_and_expires_after_horizon(
    spark, tmp_path
):
    dedup = HorizonDedup(spark, str(tmp_path / "dedup"))
    inbox = tmp_path / "inbox"
    for batch in [
        [(1, "a", 0), (2, "b", 0)],
        [(3, "a", 9.99)],
        [(4, "a", 10), (5, "a", 10)],
    ]:
        write_deliveries(
            inbox,
            [
                make_delivery(delivery_id, message_id, None, 0, minute * MINUTE_MS)
                for delivery_id, message_id, minute in batch
            ],
        )
        process_available(dedup, FolderSource(str(inbox)).stream(spark))
    assert_rows(dedup.result().select("delivery_id"), [(1,), (2,), (4,)])
    assert_rows(dedup.remembered.latest().select("message_id"), [("a",)])


def test_heavy_hitter_summary_stays_within_size_and_error_bounds(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, HeavyPayees, share=0.2, counters=10)
    payees = ["big" if i % 5 == 0 else f"P{i % 97}" for i in range(900)]
    for start in range(0, 900, 300):
        harness.feed(
            *[
                make_timed_delivery(i, i, destination=payees[i])
                for i in range(start, start + 300)
            ]
        )
        assert harness.monitor.output.latest().dropna().count() <= 10
    (heavy_hitter,) = harness.monitor.result().collect()
    assert (heavy_hitter.account, heavy_hitter.all_transfers) == ("big", 900)
    assert 180 - 900 / 10 <= heavy_hitter.estimated_transfers < 180


def test_heavy_hitter_estimates_are_within_error_bounds_on_largest_sample(
    spark, data_root
):
    dataset = str(data_root / "sf0.1")
    rows = run_sql(
        f"SELECT nameDest FROM ({load_sql('accepted_transfers')}) WHERE nameDest NOT NULL",
        dataset,
    )
    exact_counts = Counter(account for (account,) in rows.fetchall())
    heavy_hitters = {
        row.account: row for row in jobs.approx_heavy_payees(spark, dataset).collect()
    }
    assert heavy_hitters.keys() >= {
        account
        for account, count in exact_counts.items()
        if count >= 0.005 * exact_counts.total()
    }
    for account, row in heavy_hitters.items():
        assert row.all_transfers == exact_counts.total()
        assert exact_counts[account] >= 0.004 * exact_counts.total()
        assert (
            0
            <= exact_counts[account] - row.estimated_transfers
            <= 0.001 * exact_counts.total()
        )


def test_live_ingest_reports_every_delivery_and_ends_without_backlog(
    spark, sample_dataset
):
    triggers = (
        jobs.stream_live_trigger(spark, sample_dataset)
        .orderBy(F.col("firing"))
        .collect()
    )
    assert (
        sum(trigger.rows for trigger in triggers)
        == Workspace(spark, sample_dataset).data.deliveries().count()
    )
    assert all(trigger.delay_ms > 0 for trigger in triggers)
    assert (triggers[-1].backlog_rows, triggers[-1].backlog_ms) == (0, 0)
