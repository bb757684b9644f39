import pytest
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import Adjacency
from moneytrail.graph.traversal import estimate_reach


def test_reach_includes_hub_sketches_without_sending_them_along_edges(
    spark, monkeypatch
):
    max_sketch_sizes = []
    original_send = Adjacency.send

    def send_spy(graph, values_df):
        max_sketch_sizes.append(values_df.agg(F.max(F.length("sketch"))).first()[0])
        return original_send(graph, values_df)

    monkeypatch.setattr(Adjacency, "send", send_spy)
    payouts_df = spark.range(4_000).selectExpr(
        "concat('hub ', id % 2) AS src", "concat('payee ', id) AS dst"
    )
    chain_df = spark.sql(
        "VALUES ('farthest', 'far'), ('far', 'near'), ('near', 'hub 0'), ('hub 0', 'hub 1')"
    )
    reach = {
        vertex: estimates
        for vertex, *estimates in estimate_reach(payouts_df.union(chain_df)).collect()
    }
    assert reach["hub 0"] == pytest.approx([2_002, 4_002, 4_002], rel=0.07)
    assert reach["near"] == pytest.approx([2, 2_003, 4_003], rel=0.07)
    assert reach["far"] == pytest.approx([2, 3, 2_004], rel=0.07)
    assert (reach["farthest"], reach["payee 7"]) == ([2, 3, 4], [1, 1, 1])
    assert max(max_sketch_sizes) < 100
