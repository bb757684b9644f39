from itertools import pairwise

from moneytrail.graph.adjacency import Adjacency
from moneytrail.graph.cores import compute_core_numbers
from tests import brute_force
from tests.compare import assert_rows


def test_only_decreased_bounds_are_resent_across_blocks(spark, monkeypatch):
    message_counts, original_send = [], Adjacency.send

    def send_spy(graph, values):
        message_counts.append(original_send(graph, values).count())
        return original_send(graph, values)

    monkeypatch.setattr(Adjacency, "send", send_spy)
    edges = [*pairwise(f"ring {i % 60}" for i in range(61)), *pairwise("abcdefgh")]
    result_df = compute_core_numbers(
        spark.createDataFrame(edges, "src string, dst string"), links_per_block=50
    )
    assert_rows(result_df, brute_force.core_numbers(edges))
    assert sum(message_counts[1:]) == 2 * len("bcdefg")
