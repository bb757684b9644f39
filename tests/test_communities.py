from itertools import combinations

from moneytrail.graph.adjacency import Adjacency
from moneytrail.graph.communities import propagate_damped_labels
from moneytrail.storage.scratch import ScratchSpace
from tests.compare import assert_rows


def test_label_propagation_sends_no_strings_and_breaks_ties_by_smallest_label(
    spark, monkeypatch
):
    message_dtypes = set()
    original_send = Adjacency.send

    def send_spy(graph, values):
        message_dtypes.update(dtype for _, dtype in original_send(graph, values).dtypes)
        return original_send(graph, values)

    monkeypatch.setattr(Adjacency, "send", send_spy)
    cliques = [["Z", "a", "é", "😀"], ["10", "2", "9", "b"]]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)] + [
        ("é", "a")
    ]
    with ScratchSpace(spark) as scratch:
        labels = propagate_damped_labels(
            spark.createDataFrame(edges, "src string, dst string"), scratch
        )
        assert_rows(
            labels, [(member, clique[0]) for clique in cliques for member in clique]
        )
    assert message_dtypes and "string" not in message_dtypes
