from moneytrail.graph.traversal import find_earliest_arrivals
from moneytrail.storage.scratch import ScratchSpace
from tests.compare import assert_rows


def test_large_frontier_is_not_broadcast(spark, monkeypatch, no_broadcasts):
    plans = []
    original_save = ScratchSpace.save
    num_accounts = 60_000

    def save_spy(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchSpace, "save", save_spy)
    edges = spark.range(num_accounts).selectExpr(
        "id AS src", f"(id + 1) % {num_accounts} AS dst", "5 AS time"
    )
    sources = spark.range(num_accounts).selectExpr("id AS vertex", "5 AS arrival")
    assert_rows(
        find_earliest_arrivals(edges, sources).groupBy("arrival").count(),
        [(5, num_accounts)],
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_longer_path_with_earlier_arrival_reaches_more_vertices(spark):
    edges = spark.sql(
        "VALUES ('a', 'c', 9), ('a', 'b', 2), ('b', 'c', 2), ('c', 'd', 3), ('d', 'e', 2)"
    )
    arrivals = find_earliest_arrivals(
        edges.toDF("src", "dst", "time"),
        spark.sql("SELECT 'a' AS vertex, 1 AS arrival"),
    )
    assert_rows(arrivals, [("a", 1), ("b", 2), ("c", 2), ("d", 3)])
