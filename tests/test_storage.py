from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moneytrail.schemas import LONG, STRING, build_schema
from moneytrail.storage import tables
from moneytrail.storage.scratch import ScratchSpace, materialize, shared_root
from moneytrail.storage.tables import KeyedTable, Table
from moneytrail.streaming import carryover
from tests.compare import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), build_schema(id=LONG))


def failing(spark):
    return spark.range(0, 4, 1, 4).selectExpr(
        "if(id < 3, id, raise_error('lost')) AS id"
    )


def test_labeled_append_is_idempotent_across_compactions(spark, table):
    for _ in range(2):
        table.append(spark.range(2), "first")
        table.append(spark.range(2), "first")
        table.compact()
    table.append(spark.range(1))
    assert_rows(table.read(), [(0,), (0,), (1,)])


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(7, 8))
    with pytest.raises(Exception, match="lost"):
        write(table, failing(spark))
    assert_rows(table.read(), [(7,)])


def test_reader_keeps_its_snapshot_during_overwrite(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(table.read(), [(10,), (11,)])


def test_create_if_missing_validates_existing_schema(spark, table):
    table.create_if_missing()
    table.append(spark.range(1))
    table.create_if_missing()
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="id:string"):
        Table(spark, table.path, build_schema(id=STRING)).create_if_missing()


def test_keyed_table_returns_latest_revision_per_key(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), build_schema(id=LONG, value=STRING), ["id"]
    )
    for revision, first_id, value in [
        (9, 0, "old"),
        (10, 1, None),
        (10, 0, "repeated"),
    ]:
        keyed_table.upsert(
            spark.range(first_id, first_id + 2).withColumn("value", F.lit(value)),
            revision,
        )
    expected = [(0, "old"), (1, None), (2, None)]
    assert_rows(keyed_table.read(), expected)
    keyed_table.compact()
    assert_rows(keyed_table.read(), expected)


def test_keyed_table_compacts_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "REVISIONS_PER_COMPACTION", 3)
    keyed_table = KeyedTable(
        spark, str(tmp_path), build_schema(id=LONG, value=LONG), ["id"]
    )
    for revision in range(4):
        keyed_table.upsert(
            spark.range(2).withColumn("value", F.lit(revision)), revision
        )
    assert_rows(keyed_table.read(), [(0, 3), (1, 3)])
    assert len(keyed_table.read().inputFiles()) == 1 and keyed_table.has(3)


def test_state_store_retains_only_latest_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(carryover, "KEPT_SNAPSHOTS", 2)
    state_store = carryover.StateSnapshotStore(
        spark, str(tmp_path), build_schema(id=LONG)
    )
    for batch_id in range(5):
        state_store.leave(spark.range(batch_id), batch_id)
    assert sorted(path.name for path in tmp_path.glob("version=*/*")) == [
        "batch=3",
        "batch=4",
    ]


def test_discard_old_versions_preserves_files_from_other_writers(spark, table):
    table.append(spark.range(1), "theirs")
    second_writer = Table(spark, table.path, table.schema)
    second_writer.append(spark.range(1), "mine")
    second_writer.compact()
    assert second_writer.discard_old_versions() == [f"{table.path}/version=000001"]
    assert {
        file.parent.name for file in Path(table.path).glob("version=000001/*/part-*")
    } == {"batch=theirs"}


def test_scratch_space_removes_only_its_own_tables(spark):
    root = Path(shared_root(spark)) / "moneytrail"
    materialized_df = materialize(spark.range(3))
    paths_before = set(root.iterdir())
    with ScratchSpace(spark) as scratch:
        assert scratch.save_and_count(materialized_df)[1] == 3
        assert len(set(root.iterdir()) - paths_before) == 1
    assert set(root.iterdir()) == paths_before


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
