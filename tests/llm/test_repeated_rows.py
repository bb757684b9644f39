"""Data skew tests: a document making up a third of all rows must be spread across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from moneytrail.llm import corpus
from moneytrail.llm.mixing import schedule_round_robin, plan_mix
from moneytrail.llm.sharding import assign_shards
from moneytrail.llm.simhash import drop_near_duplicates
from moneytrail.llm.spans import merge_spans
from moneytrail.session import configured

ROWS = 600


@pytest.fixture
def docs(spark, monkeypatch):
    """Return documents with a null id and text in every third row; other columns reuse operator-internal names."""
    monkeypatch.setattr(corpus, "HOT_REPEATS", 10)
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    columns = {
        "doc_id": doc_id,
        "text": F.md5(doc_id.cast("string")),
        "source": F.lit("web"),
        "_part": F.col("id") % 2,
    }
    return spark.range(ROWS, numPartitions=8).withColumns(columns).drop("id")


def test_hot_key_rows_are_numbered_in_order_across_tasks(spark, docs, no_broadcasts):
    counts_df = docs.groupBy(corpus.doc_key().alias("doc")).count()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = corpus.annotate(
            docs, counts_df, lambda _, repeat: {"repeat": repeat}, counted_in="count"
        )
        rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.doc_id is None]
    assert sorted((row.repeat, row["_part"]) for row in hot_key_rows) == [
        (n, n // 100) for n in range(200)
    ]
    assert len({row.task for row in hot_key_rows}) >= 3
    assert [row.repeat for row in rows if row.doc_id is not None] == [0] * 400


def test_aqe_splits_skewed_join_without_row_numbering(spark, docs, no_broadcasts):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with corpus.working_tables(spark) as scratch, configured(spark, skew_join_conf):
        counts_df = scratch.save(docs.groupBy(corpus.doc_key().alias("doc")).count())
        annotated_df = corpus.annotate(
            docs, counts_df, lambda stats, _: {"count": stats["count"]}
        )
        assert len(annotated_df.collect()) == ROWS
    assert "skew=true" in annotated_df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_get_distinct_slots(docs):
    shards = (
        assign_shards(docs, 4)
        .groupBy("shard")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
        .collect()
    )
    assert sum(len(shard.slots) for shard in shards) == ROWS
    assert all(shard.slots == list(range(len(shard.slots))) for shard in shards)


def test_duplicate_rows_are_sampled_individually(docs):
    plan_df = plan_mix(
        docs.fillna({"text": "same"}), schedule_round_robin([[1]]), volume=1.5
    )
    assert tuple(plan_df.agg(F.count("*"), F.sum("taken"), F.max("taken")).first()) == (
        ROWS,
        1.5 * ROWS,
        2,
    )


def test_deduplication_keeps_one_hot_key_row(docs):
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 401
    assert [tuple(row) for row in deduplicated if row.doc_id is None] == [
        (None, None, "web", 0)
    ]


def test_identical_spans_are_aggregated_before_merging(spark):
    spans = spark.range(ROWS).selectExpr("0 AS doc", "id % 2 AS start", "5 AS end")
    assert merge_spans(spans, F.count("*")).first().spans == [(0, 5, 2)]


def test_merge_spans_uses_one_shuffle(spark):
    spans = spark.range(ROWS).selectExpr(
        "struct(id % 3 AS id) AS doc", "id AS start", "id + 2 AS end"
    )
    assert (
        merge_spans(spans)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
