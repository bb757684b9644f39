import pytest
from pyspark.sql import functions as F

from moneytrail.operators.dedup import deduplicate_deliveries
from moneytrail.plans.sql import load_sql
from moneytrail.plans.workspace import Workspace
from moneytrail.schemas import DELIVERY_SCHEMA
from moneytrail.sources.messages import FolderSource, KafkaSource, from_kafka
from moneytrail.streaming.archive import start_archive
from tests.compare import assert_matches_sql


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row.delivery_id)


def test_replay_emits_every_delivery_in_arrival_order(spark, awkward_dataset):
    workspace = Workspace(spark, awkward_dataset)
    ordered_ids = [
        row.delivery_id
        for row in workspace.data.deliveries()
        .orderBy("received_time", "delivery_id")
        .collect()
    ]
    replay = workspace.replay(min_batches=5)
    cumulative_counts = []
    while replay.remaining:
        replay.release()
        received_ids = [
            row.delivery_id for row in collect_sorted_by_id(replay.source.batch(spark))
        ]
        assert received_ids == sorted(ordered_ids[: len(received_ids)])
        cumulative_counts.append(len(received_ids))
    assert len(set(cumulative_counts)) == 5 and cumulative_counts[-1] == len(
        ordered_ids
    )


def test_archived_deliveries_round_trip_through_folder_source(spark, awkward_dataset):
    workspace = Workspace(spark, awkward_dataset)
    replay = workspace.replay()
    while replay.remaining:
        replay.release()
        start_archive(
            replay.source.stream(spark), workspace.path("archive"), trigger=None
        ).awaitTermination()
    archived_df = FolderSource(workspace.path("archive")).batch(spark)
    assert archived_df.columns == DELIVERY_SCHEMA.names
    assert collect_sorted_by_id(archived_df) == collect_sorted_by_id(
        workspace.data.deliveries()
    )


def test_batch_deduplication_matches_streaming_reference_sql(spark, awkward_dataset):
    deduplicated_df = deduplicate_deliveries(
        Workspace(spark, awkward_dataset).data.deliveries()
    ).select(
        "delivery_id",
        "message_id",
        F.unix_millis("publish_time").alias("publish_ms"),
        F.unix_millis("received_time").alias("received_ms"),
    )
    assert_matches_sql(deduplicated_df, load_sql("dedup_deliveries"), awkward_dataset)


def test_kafka_records_are_converted_to_deliveries(spark):
    records_df = spark.sql("""
        SELECT partition, bigint(offset), binary('{}') AS value, timestamp_millis(0) AS timestamp,
            CAST(headers AS array<struct<key: string, value: binary>>)
        FROM VALUES (0, 5, array(('id', 'old'), ('id', 'm1'), ('channel', 'app'))), (1, 5, NULL), (0, 6, array())
            AS records(partition, offset, headers)
        """)
    deliveries_df = from_kafka(records_df)
    assert deliveries_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in DELIVERY_SCHEMA
    ]
    assert [row.attributes for row in collect_sorted_by_id(deliveries_df)] == [
        {"id": "m1", "channel": "app"},
        None,
        {},
    ]
    assert deduplicate_deliveries(deliveries_df).count() == 3


def test_kafka_source_rejects_multiple_topics():
    with pytest.raises(ValueError, match="one topic"):
        KafkaSource("broker:9092", "a,b")
