"""Tests for the warehouse catalog table and change feed."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from moneytrail.schemas import WAREHOUSE_SCHEMA
from moneytrail.session import configured
from moneytrail.sinks.named_warehouse import CatalogWarehouse
from moneytrail.sinks.warehouse import Warehouse
from moneytrail.storage import files
from moneytrail.storage.tables import new_batch_label
from moneytrail.streaming.change_feed import Consumer
from tests.builders import make_df, make_warehouse_row
from tests.compare import assert_rows

DAY_BY_STEP = {"1": 1, "24": 1, "25": 2, "soon": None}


@pytest.fixture
def rows(spark):
    return make_df(
        spark, [make_warehouse_row(step=step) for step in DAY_BY_STEP], WAREHOUSE_SCHEMA
    )


@pytest.fixture
def named(spark, tmp_path, rows):
    database = f"bank_{new_batch_label()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / 'database'}'")
    warehouse = CatalogWarehouse(
        spark, str(tmp_path / "a table"), f"{database}.transactions"
    )
    warehouse.create_if_missing()
    warehouse.append(rows, "first")
    return warehouse


def assert_row_copies(warehouse, copies):
    """Assert that a new session querying the table by name sees each row `copies` times."""
    assert_rows(
        warehouse.spark.newSession().sql(f"SELECT step, day_no FROM {warehouse.name}"),
        list(DAY_BY_STEP.items()) * copies,
    )


def count_files_read(rows):
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def get_files_by_day(warehouse):
    files_df = warehouse.spark.sql(
        f"SELECT day_no, collect_set(_metadata.file_path) FROM {warehouse.name} GROUP BY day_no"
    )
    return {day: set(paths) for day, paths in files_df.collect()}


def fail_after_calls(max_calls, func):
    remaining_calls = iter(range(max_calls))

    def wrapper(*args):
        if next(remaining_calls, None) is None:
            raise OSError("power cut")
        func(*args)

    return wrapper


def test_batch_append_is_idempotent_across_compactions(named, rows):
    for _ in range(2):
        named.append(rows, "second")
        assert_row_copies(named, 2)
        named.compact()
    assert_row_copies(named, 2)
    active_files = (
        named.spark.table(named.name).select("_metadata.file_path").distinct().collect()
    )
    assert set(Counter(Path(file).parent for (file,) in active_files).values()) == {1}


def test_interrupted_append_recovers_on_retry(named, rows, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "publish", fail_after_calls(2, files.publish))
        named.append(rows, "second")
    named.compact()
    named.append(rows, "second")
    assert_row_copies(named, 2)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(named, monkeypatch):
    monkeypatch.setattr(named, "_switch", fail_after_calls(1, named._switch))
    with pytest.raises(OSError, match="power cut"):
        named.compact()
    assert_row_copies(named, 1)


@pytest.mark.parametrize(
    "steps", [[], ["25"], [None], ["25", "25", "soon", None]], ids=str
)
def test_compaction_rewrites_only_partitions_with_excess_files(
    spark, named, rows, steps
):
    extra_df = make_df(
        spark,
        [make_warehouse_row() | {"step": step} for step in steps],
        WAREHOUSE_SCHEMA,
    )
    named.append(extra_df)
    files_before = get_files_by_day(named)
    named.compact(keep_compact_days=True)
    files_after = get_files_by_day(named)
    assert {day for day in files_before if files_after[day] != files_before[day]} == {
        DAY_BY_STEP.get(step) for step in steps
    }
    assert {len(paths) for paths in files_after.values()} == {1}
    assert_rows(named.read(), rows.union(extra_df))


def test_compaction_skips_partitions_with_files_at_target_size(spark, named, rows):
    named.append(rows)
    files_before = get_files_by_day(named)
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        named.compact(keep_compact_days=True)
    assert get_files_by_day(named) == files_before


def test_interrupted_compaction_resumes_with_remaining_partitions(
    named, rows, monkeypatch
):
    named.append(rows)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(named, "_switch", fail_after_calls(1, named._switch))
        named.compact(keep_compact_days=True)
    assert_row_copies(named, 2)
    compacted_files = get_files_by_day(named)[1]
    named.compact(keep_compact_days=True)
    files_after = get_files_by_day(named)
    assert files_after[1] == compacted_files and {
        len(paths) for paths in files_after.values()
    } == {1}
    assert_row_copies(named, 2)


def test_day_filter_prunes_partitions(spark, named):
    day_df = spark.sql(f"SELECT step FROM {named.name} WHERE day_no = 2")
    assert_rows(day_df, [("25",)])
    assert count_files_read(day_df) == 1


def test_read_days_prunes_partitions_in_path_based_warehouse(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read_days(2, 2).count() == 0
    warehouse.append(rows)
    warehouse.compact_by_day()
    warehouse.append(rows.coalesce(1))
    day_df = warehouse.read_days(2, 2).select("step")
    assert_rows(day_df, [("25",)] * 2)
    assert count_files_read(day_df) == 2


def test_each_consumer_receives_appended_rows_exactly_once(
    spark, tmp_path, rows, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    fast_consumer, slow_consumer = (
        Consumer(warehouse, str(tmp_path / name)) for name in ("eager", "slow")
    )
    warehouse.append(rows, "first")
    fast_consumer.pull(1)
    warehouse.append(rows)
    warehouse.compact_by_day()
    warehouse.append(rows)
    slow_consumer.pull(1)

    # Corrupt the already-consumed files and the compacted files so that any pull that reads them fails.
    for file in [
        *tmp_path.glob("warehouse/*/batch=first/part-*"),
        *tmp_path.glob("warehouse/*/batch=base/*/part-*"),
    ]:
        file.write_bytes(b"ruined")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division"
    ):
        patch.setattr(
            fast_consumer,
            "store",
            lambda *args: Consumer.store(fast_consumer, *args) or 1 / 0,
        )
        fast_consumer.pull(2)
    fast_consumer.pull(2)
    fast_consumer.pull(3)
    assert_rows(fast_consumer.table.read().groupBy("pull_no").count(), [(1, 4), (2, 8)])
    assert_rows(slow_consumer.table.read().groupBy("pull_no").count(), [(1, 12)])
