import pyarrow.parquet as pq
import pytest

from moneytrail.schemas import ACCOUNT_EDGE_SCHEMA
from moneytrail.session import configured
from moneytrail.sinks.graph_store import GraphStore
from moneytrail.storage import index
from moneytrail.storage.index import DigestIndex
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def make_edges_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "string(id) AS src_account", "'B' AS dst_account", "0D AS amount"
    )


@pytest.fixture
def graph(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path), ACCOUNT_EDGE_SCHEMA)
    store.append(make_edges_df(spark, 0, 100))
    store.merge(make_edges_df(spark, 90, 110))
    return store


def test_small_batch_reads_at_most_one_index_page_per_row(spark):
    digest_index = DigestIndex(make_edges_df(spark, 0, 100_000))
    with configured(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), digest_index.absent(make_edges_df(spark, 99_997, 100_002)) as new_df:
        assert_rows(new_df, make_edges_df(spark, 100_000, 100_002))
        leaves = new_df._jdf.queryExecution().executedPlan().collectLeaves()
        (scan,) = [
            leaves.apply(n)
            for n in range(leaves.size())
            if "parquet" in leaves.apply(n).nodeName()
        ]
        assert (
            3
            <= scan.metrics().apply("numOutputRows").value()
            <= 5 * index.ROWS_PER_PAGE
        )


@pytest.mark.parametrize(
    "pushed_keys", [0, 4_096], ids=["large batches", "small batches"]
)
def test_subsequent_merges_do_not_scan_table(spark, graph, monkeypatch, pushed_keys):
    with monkeypatch.context() as patch:
        patch.setattr(index, "MAX_PUSHED_KEYS", pushed_keys)
        patch.setattr(graph, "read", None)
        for end in (120, 120, 700, 710):
            graph.merge(
                make_edges_df(spark, 50, end).selectExpr(
                    "src_account", "dst_account", "-amount AS amount"
                )
            )
    assert_rows(graph.read(), make_edges_df(spark, 0, 710))


def test_merge_detects_rows_from_another_writer(spark, graph):
    GraphStore(spark, graph.path, ACCOUNT_EDGE_SCHEMA).append(
        make_edges_df(spark, 110, 120)
    )
    graph.merge(make_edges_df(spark, 100, 130))
    assert_rows(graph.read(), make_edges_df(spark, 0, 130))


def test_crash_between_table_write_and_index_update_creates_no_duplicates(
    spark, graph, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DigestIndex, "add", lambda *_: 1 / 0)
        graph.merge(make_edges_df(spark, 100, 120), "stopped")
    for label in ("stopped", "next"):
        graph.merge(make_edges_df(spark, 100, 120), label)
    assert_rows(graph.read(), make_edges_df(spark, 0, 120))


def test_merge_computes_large_batch_once(spark, graph, monkeypatch):
    computed_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            computed_row_count.add(len(batch))
            yield batch

    monkeypatch.setattr(index, "MAX_PUSHED_KEYS", 0)
    graph.merge(
        make_edges_df(spark, 100, 150).mapInArrow(count_rows, ACCOUNT_EDGE_SCHEMA)
    )
    assert_rows(graph.read(), make_edges_df(spark, 0, 150))
    assert computed_row_count.value == 50


def assert_absent_rows(digest_index, batch, expected):
    with digest_index.absent(batch) as new_df:
        assert_rows(new_df, expected)


def test_large_batches_write_digests_lazily_and_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "moneytrail.storage.scratch.shared_root", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(index, "MAX_PUSHED_KEYS", 0)
    digest_index = DigestIndex(
        make_edges_df(spark, 0, 10).union(make_edges_df(spark, 0, 10))
    )
    assert_absent_rows(
        digest_index, make_edges_df(spark, 5, 20), make_edges_df(spark, 10, 20)
    )
    initial_files = set(tmp_path.rglob("*.parquet"))
    digest_index.add(make_edges_df(spark, 10, 20))
    assert set(tmp_path.rglob("*.parquet")) == initial_files
    assert_absent_rows(
        digest_index, make_edges_df(spark, 5, 30), make_edges_df(spark, 20, 30)
    )
    all_files = set(tmp_path.rglob("*.parquet"))
    assert (
        initial_files < all_files
        and spark.read.parquet(*map(str, all_files)).count() == 20
    )


@pytest.mark.parametrize(
    "limit",
    [("MAX_PUSHED_KEYS", 100), ("MAX_UNSORTED_RUNS", 1)],
    ids=["few keys", "many runs"],
)
def test_unsorted_runs_are_compacted_into_one_sorted_run(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(
        "moneytrail.storage.scratch.shared_root", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(index, "MAX_PUSHED_KEYS", 0)
    edges_with_nulls = spark.sql("VALUES (NULL, 'B', 0D), ('', NULL, NULL)").toDF(
        *ACCOUNT_EDGE_SCHEMA.names
    )
    digest_index = DigestIndex(make_edges_df(spark, 0, 0))
    assert_absent_rows(digest_index, edges_with_nulls, edges_with_nulls)
    for batch in (
        edges_with_nulls,
        make_edges_df(spark, 0, 0),
        make_edges_df(spark, 0, 20),
    ):
        digest_index.add(batch)
    monkeypatch.setattr(index, *limit)
    assert_absent_rows(
        digest_index,
        edges_with_nulls.union(make_edges_df(spark, 15, 25)),
        make_edges_df(spark, 20, 25),
    )
    (run_dir,) = {file.parent for file in tmp_path.rglob("*.parquet")}
    keys = pq.read_table(run_dir)["_key"].to_pylist()
    assert len(keys) == 22 and keys == sorted(keys)


def test_small_batch_after_large_batch_uses_sorted_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "moneytrail.storage.scratch.shared_root", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(index, "MAX_PUSHED_KEYS", 5)
    digest_index = DigestIndex(make_edges_df(spark, 0, 50))
    for start in (40, 48):
        assert_absent_rows(
            digest_index, make_edges_df(spark, start, 51), make_edges_df(spark, 50, 51)
        )
    keys = pq.read_table(tmp_path)["_key"].to_pylist()
    assert len(keys) == 50 and keys == sorted(keys)
