import pytest
from pyspark.sql import functions as F

from moneytrail.operators import joins
from moneytrail.operators.enrich import filter_to_batch_accounts
from moneytrail.session import cached, configured
from tests.compare import assert_rows

ROWS = 12_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share a hot key and another third have a null key."""
    return spark.range(ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(ROWS // 2).selectExpr("id AS key", "-id AS value")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    plan = get_executed_plan(joins.join_lookup(facts, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_not_broadcast(spark):
    assert not joins.can_broadcast(spark.range(10**9))


@pytest.mark.usefixtures("no_broadcasts")
class TestBeyondTheBroadcastLimit:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, facts, lookup, how):
        assert_rows(
            joins.join_lookup(facts, lookup, "key", how), facts.join(lookup, "key", how)
        )

    def test_supports_map_columns_in_facts(self, facts, lookup):
        facts_with_map = facts.withColumn(
            "attributes", F.create_map(F.lit("id"), F.col("id").cast("string"))
        )
        assert_rows(
            joins.join_lookup(facts_with_map, lookup, "key"),
            facts_with_map.join(F.broadcast(lookup), "key"),
        )

    def test_unselected_wide_column_is_pruned(self, spark, facts, lookup, tmp_path):
        facts.withColumn("payload", F.lit(b"wide")).write.parquet(
            str(tmp_path / "facts")
        )
        joined_df = joins.join_lookup(
            spark.read.parquet(str(tmp_path / "facts")), lookup, "key"
        )
        assert "payload" not in get_executed_plan(joined_df.select("id", "value"))

    def test_inaccurate_key_frequencies_do_not_change_result(
        self, spark, facts, lookup
    ):
        unrelated_keys = spark.range(100, 200).toDF("key")
        assert_rows(
            joins.join_lookup(facts, lookup, "key", frequencies_from=unrelated_keys),
            facts.join(lookup, "key"),
        )

    def test_hot_and_null_keys_are_spread_evenly(self, spark, facts, lookup):
        with configured(
            spark,
            {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
        ):
            partition_counts = (
                joins.join_lookup(facts, lookup, "key", "left")
                .groupBy(F.spark_partition_id())
                .count()
            )
            assert partition_counts.agg(F.max("count")).first()[0] < ROWS / 10

    def test_duplicate_rows_are_spread_across_partitions(self, spark, lookup):
        duplicates_df = spark.range(0, ROWS, 1, 16).selectExpr("7L AS key")
        with configured(
            spark,
            {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
        ):
            with cached(duplicates_df):
                partition_counts = (
                    joins.join_lookup(duplicates_df, lookup, "key")
                    .groupBy(F.spark_partition_id())
                    .count()
                )
                assert partition_counts.agg(F.max("count")).first()[0] < ROWS / 3

    def test_large_account_lookup_is_filtered_to_batch_accounts(self, spark):
        account_lookup = spark.range(ROWS).selectExpr("concat('A', id) AS account")
        batch = spark.sql("VALUES ('A1', 'A2'), ('A2', 'unknown'), (NULL, 'A3')").toDF(
            "nameOrig", "nameDest"
        )
        assert_rows(
            filter_to_batch_accounts(batch, account_lookup), [("A1",), ("A2",), ("A3",)]
        )

    @pytest.mark.parametrize("limit", [0, 10**6])
    def test_prefilter_keeps_all_matches_with_or_without_fingerprints(
        self, spark, lookup, monkeypatch, limit
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", limit)
        batch = spark.range(ROWS // 2 - 2, ROWS // 2 + 2).toDF("key")
        unmatched_df = batch.join(
            joins.prefilter_by_batch(lookup, batch, ["key"]), "key", "left_anti"
        )
        assert_rows(unmatched_df, [(ROWS // 2,), (ROWS // 2 + 1,)])

    def test_prefilter_by_small_batch_does_not_shuffle_table(self, spark, lookup):
        matched_df = joins.prefilter_by_batch(
            lookup, spark.range(3).toDF("key"), ["key"]
        )
        assert "hashpartitioning" not in get_executed_plan(matched_df)
        assert matched_df.count() == 3
