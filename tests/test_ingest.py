import os
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from moneytrail.operators.dedup import deduplicate_deliveries, extract_message_id
from moneytrail.operators.enrich import enrich
from moneytrail.operators.paths import to_paths
from moneytrail.plans.ingest import jobs
from moneytrail.schemas import DELIVERY_SCHEMA, PATH
from moneytrail.session import configured
from moneytrail.sinks.graph_database import GraphDatabase
from moneytrail.sinks.journal import Journal
from moneytrail.sources.messages import FolderSource
from moneytrail.storage import files
from moneytrail.streaming.firings import InstrumentedIngest
from moneytrail.streaming.ingest import Ingest, IngestSettings
from tests import scenario
from tests.builders import MINUTE_MS, make_delivery, make_df, make_transfer
from tests.compare import assert_rows


@pytest.fixture
def inbox(tmp_path):
    scenario.write_deliveries(tmp_path / "inbox", scenario.EARLY_DELIVERIES)
    return tmp_path / "inbox"


@pytest.fixture
def settings(tmp_path, inbox):
    dirs = {
        name: str(tmp_path / name)
        for name in ("checkpoint", "rejects", "warehouse", "graph")
    }
    return IngestSettings(
        FolderSource(str(inbox)),
        exports=scenario.write_exports(tmp_path),
        trigger=None,
        **dirs
    )


def run(spark, settings):
    ingest = Ingest(spark, settings)
    ingest.start().awaitTermination()
    return ingest


def assert_ingest_complete(ingest):
    assert_rows(ingest.warehouse.read().select("id"), scenario.EXPECTED_WAREHOUSE_IDS)
    assert_rows(
        ingest.graph.read().select(*scenario.PATH_ENDPOINT_COLUMNS),
        scenario.EXPECTED_PATH_ENDPOINTS,
    )
    assert_rows(
        ingest.quarantine.table.read().select("stage", "reason", "message_id"),
        scenario.EXPECTED_REJECTS,
    )


def test_single_run_writes_to_all_sinks(spark, tmp_path, inbox, settings):
    scenario.write_deliveries(inbox, scenario.LATER_DELIVERIES)
    journal_dir = files.make_dirs(spark, str(tmp_path / "journal"))
    all_sinks_settings = replace(
        settings,
        account_graph=str(tmp_path / "edges"),
        audit_log=str(tmp_path / "audit"),
        graph_database=GraphDatabase(
            journal_dir, "tester", "", connect=Journal(), connections=2
        ),
    )
    ingest = run(spark, all_sinks_settings)
    assert_ingest_complete(ingest)
    assert_rows(spark.read.schema(PATH).parquet(journal_dir), ingest.graph.read())
    assert ingest.account_graph.read().count() == 6
    audit_df = ingest.audit_log.read().filter("message_id = 'm1'").select("sentence")
    assert_rows(audit_df, [("Transaction happened from A1 to A2, with amount :10.5",)])


@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize("output", ["rejects", "warehouse", "graph"])
def test_crash_at_any_write_causes_no_data_loss_or_duplicates(
    spark, inbox, settings, monkeypatch, output, moment
):
    run(spark, settings)
    scenario.write_deliveries(inbox, scenario.LATER_DELIVERIES)
    original_publish = files.publish

    def failing_publish(session, staging_path, target_path):
        should_fail = target_path.startswith(getattr(settings, output))
        if moment == "after" or not should_fail:
            original_publish(session, staging_path, target_path)
        if should_fail:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "publish", failing_publish)
        run(spark, settings)
    assert_ingest_complete(run(spark, settings))


def test_restart_job_crashes_between_warehouse_and_graph_writes(
    spark, awkward_dataset, monkeypatch
):
    batch_counts = []
    original_run_to_stop = jobs._StoppingIngest.run_to_stop

    def run_to_stop_spy(ingest, replay):
        original_run_to_stop(ingest, replay)
        batch_counts.append(
            (len(ingest.warehouse.labels()) - 1, len(ingest.graph.labels()))
        )
        raise InterruptedError

    monkeypatch.setattr(jobs._StoppingIngest, "run_to_stop", run_to_stop_spy)
    with pytest.raises(InterruptedError):
        jobs.transfer_ingest_restart(spark, awkward_dataset)
    assert batch_counts == [(2, 1)]


def test_restart_job_fails_if_injected_crash_does_not_occur(
    spark, awkward_dataset, monkeypatch
):
    monkeypatch.setattr(
        jobs._StoppingIngest, "merge_into_graphs", Ingest.merge_into_graphs
    )
    with pytest.raises(RuntimeError, match="without its stop"):
        jobs.transfer_ingest_restart(spark, awkward_dataset)


def test_trigger_metrics_report_file_backlog(spark, tmp_path, inbox, settings):
    scenario.write_deliveries(inbox, scenario.LATER_DELIVERIES)
    os.utime(inbox / "0000.parquet", (time.time() - 60,) * 2)
    single_file_settings = replace(
        settings, source=FolderSource(str(inbox), 1), graph=None, exports=None
    )
    ingest = InstrumentedIngest(spark, single_file_settings, str(tmp_path / "firings"))
    ingest.start().awaitTermination()
    assert_rows(
        ingest.firings.read().select("rows", "backlog_rows", "backlog_ms"),
        [(4, 7, 700), (7, 0, 0)],
    )


def test_new_checkpoint_appends_to_warehouse_and_merges_into_graph(
    spark, tmp_path, settings
):
    run(spark, settings)
    rerun = run(spark, replace(settings, checkpoint=str(tmp_path / "another")))
    assert (rerun.warehouse.read().count(), rerun.graph.read().count()) == (6, 2)


def test_out_of_order_redelivery_is_deduplicated(spark, inbox, settings):
    run(spark, settings)
    scenario.write_deliveries(
        inbox, [make_delivery(0, "m1", make_transfer(id=77), -5000)]
    )
    assert run(spark, settings).warehouse.read().count() == 3


def test_message_id_is_treated_as_new_after_dedup_state_expires(spark, inbox, settings):
    horizon_settings = replace(settings, redelivery_horizon=timedelta(minutes=10))
    run(spark, horizon_settings)
    scenario.write_deliveries(inbox, scenario.LATER_DELIVERIES)
    assert_ingest_complete(run(spark, horizon_settings))

    scenario.write_deliveries(
        inbox, [make_delivery(12, "m1", make_transfer(id=77), 12 * MINUTE_MS)]
    )
    ingest = run(spark, horizon_settings)
    assert_rows(
        ingest.warehouse.read().select("id"), [*scenario.EXPECTED_WAREHOUSE_IDS, (77,)]
    )
    assert_rows(ingest.remembered.latest().select("message_id"), [("m1",)])


def test_backfill_loads_missing_rows_and_is_idempotent(spark, inbox, settings):
    run(spark, settings)
    scenario.write_deliveries(inbox, scenario.LATER_DELIVERIES)
    for expected_count in (5, 0):
        ingest = Ingest(spark, settings)
        assert ingest.backfill().count() == expected_count
        assert_ingest_complete(ingest)


def test_strict_mode_fails_before_writing_batch(spark, tmp_path, inbox, settings):
    strict_settings = replace(
        settings,
        strict=True,
        exports=scenario.write_exports(tmp_path, scenario.CUSTOMER_LINES[:3]),
    )
    ingest = run(spark, strict_settings)
    scenario.write_deliveries(inbox, scenario.LATER_DELIVERIES)
    with pytest.raises(StreamingQueryException, match="1 x malformed_json"):
        run(spark, strict_settings)
    assert (ingest.warehouse.read().count(), ingest.graph.read().count()) == (3, 2)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"source": "a/path"}, "message source"),
        ({"checkpoint": ""}, "must not be empty"),
        ({"warehouse": None, "graph": None}, "at least one output"),
        ({"exports": None}, "customer and account files"),
        ({"trigger": timedelta(seconds=-1)}, "negative"),
        ({"redelivery_horizon": timedelta(0)}, "positive"),
        ({"warehouse": "/lake/a", "graph": "/lake/a/b"}, "overlaps"),
    ],
)
def test_invalid_settings_are_rejected(settings, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(settings, **change)


@pytest.mark.usefixtures("no_broadcasts")
def test_only_rejected_transfers_retain_payload_in_lookup_joins(
    spark, inbox, settings, monkeypatch
):
    ids_with_payload = []

    def enrich_spy(transfers, account_lookup):
        ids_with_payload.extend(
            row.message_id for row in transfers.dropna(subset="payload").collect()
        )
        return enrich(transfers, account_lookup)

    monkeypatch.setattr("moneytrail.streaming.ingest.enrich", enrich_spy)
    scenario.write_deliveries(inbox, scenario.LATER_DELIVERIES)
    with Ingest(spark, settings).check(
        deduplicate_deliveries(settings.source.batch(spark))
    ) as validated:
        expected_payloads = [
            (message["payload"].decode(),) for message in scenario.LATER_DELIVERIES[2:4]
        ]
        assert_rows(
            validated.rejects().filter("stage = 'enrich'").select("raw"),
            expected_payloads,
        )
    assert sorted(ids_with_payload) == ["m6", "m7"]


@pytest.mark.usefixtures("no_broadcasts")
def test_src_and_dst_joins_share_one_account_lookup_scan(spark, settings, monkeypatch):
    plans = []

    def enrich_spy(transfers, account_lookup):
        enriched = enrich(transfers, account_lookup)
        enriched.collect()
        plans.append(
            enriched._jdf.queryExecution().executedPlan().executedPlan().toString()
        )
        return enriched

    monkeypatch.setattr("moneytrail.streaming.ingest.enrich", enrich_spy)
    with Ingest(spark, settings).check(
        deduplicate_deliveries(settings.source.batch(spark))
    ):
        (plan,) = plans
    assert (
        sum("FileScan" in line and "card#" in line for line in plan.splitlines()) == 1
    )
    assert plan.count("partial_count(1)") == 1


def test_non_broadcast_lookups_handle_null_accounts_duplicates_and_empty_batches(
    spark, settings
):
    payloads = [
        make_transfer(None),
        make_transfer("A1", None),
        make_transfer(""),
        make_transfer(amount="NaN"),
        make_transfer(),
        make_transfer(),
        None,
    ]
    deliveries = extract_message_id(
        make_df(
            spark,
            [make_delivery(1, None, payload) for payload in payloads],
            DELIVERY_SCHEMA,
        )
    )
    expected_reasons = ["unknown_src_account"] * 2 + [
        "unknown_dst_account",
        "non_finite_amount",
        "malformed_json",
    ]
    ingest = Ingest(spark, settings)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with ingest.check(deliveries) as validated:
            assert_rows(
                validated.rejects().select("reason"),
                [(reason,) for reason in expected_reasons],
            )
            assert_rows(
                to_paths(validated.enriched).select(*scenario.PATH_ENDPOINT_COLUMNS),
                [("Ada", 10.5, "Bo")] * 2,
            )
        with ingest.check(deliveries.limit(0)) as validated:
            assert validated.enriched.isEmpty()


def test_stream_with_redelivery_horizon_keeps_message_id_and_drops_attributes(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(
        "moneytrail.streaming.ingest.start_stream", lambda stream, *_: stream.columns
    )
    columns = Ingest(
        spark, replace(settings, redelivery_horizon=timedelta(minutes=10))
    ).start()
    assert "message_id" in columns and "attributes" not in columns
