import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moneytrail.graph import adjacency
from moneytrail.graph.communities import detect_communities
from moneytrail.graph.components import connected_components
from moneytrail.graph.cores import compute_core_numbers
from moneytrail.graph.pagerank import pagerank
from moneytrail.graph.similarity import find_similar_pairs
from moneytrail.graph.strong_components import strongly_connected_components
from moneytrail.graph.traversal import find_nearest_sources
from moneytrail.plans.sql import load_sql
from moneytrail.storage.scratch import ScratchSpace
from tests import brute_force
from tests.compare import assert_rows, run_sql


def make_edges_df(spark, edges):
    return spark.createDataFrame(
        pa.table(dict(zip(("src", "dst", "weight"), zip(*edges))))
    )


def shuffled_vertex_names(count, seed=0):
    return [f"v{i}" for i in random.Random(seed).sample(range(count), count)]


def make_sparse_graph(seed, vertices=70, edges=105):
    rng = random.Random(seed)
    names = [*shuffled_vertex_names(vertices), "", "é", "😀"]
    return sorted({tuple(rng.sample(names, 2)) for _ in range(edges)})


def make_graph_with_hub():
    hub_edges = [("hub", f"v{n}") for n in range(0, 70, 2)] + [
        (f"v{n}", "hub") for n in range(0, 70, 3)
    ]
    return make_sparse_graph(7) + hub_edges


@pytest.fixture
def sharded_hubs(monkeypatch, no_broadcasts):
    """Lower the sharding threshold so a small graph's highest-degree vertices count as hubs."""
    monkeypatch.setattr(adjacency, "MIN_EDGES_PER_SHARD", 4)


@pytest.fixture(params=["sample_dataset", "awkward_dataset"])
def dataset(request):
    return request.getfixturevalue(request.param)


def load_account_links(dataset):
    return run_sql(load_sql("account_links"), dataset).fetchall()


def test_connected_components_of_long_chain_and_disjoint_subgraphs(spark):
    edges = [
        *pairwise(f"chain {name}" for name in shuffled_vertex_names(600)),
        *make_sparse_graph(1, edges=50),
        ("x", "x"),
    ]
    assert_rows(
        connected_components(make_edges_df(spark, edges), F.count("*")),
        brute_force.components(edges),
    )


@pytest.mark.parametrize("seed", range(3))
def test_strongly_connected_components_of_sparse_graphs(spark, seed):
    edges = make_sparse_graph(seed)
    assert_rows(
        strongly_connected_components(make_edges_df(spark, edges)),
        brute_force.strong_components(edges),
    )


def test_strongly_connected_components_of_long_cycle_and_chained_short_cycles(spark):
    cycle = shuffled_vertex_names(150)
    chain = [f"chain {name}" for name in shuffled_vertex_names(30)]
    back_edges = [(dst, src) for src, dst in list(pairwise(chain))[::3]]
    edges = [*pairwise([*cycle, cycle[0], *chain]), *back_edges]
    assert_rows(
        strongly_connected_components(make_edges_df(spark, edges)),
        brute_force.strong_components(edges),
    )


@pytest.mark.parametrize(
    "links_per_block", [20, 10**6], ids=["many blocks", "one block per bound"]
)
def test_core_numbers_are_independent_of_block_size(spark, links_per_block):
    edges = make_sparse_graph(4, edges=300)
    assert_rows(
        compute_core_numbers(make_edges_df(spark, edges), links_per_block),
        brute_force.core_numbers(edges),
    )


def test_core_numbers_of_cycle_with_long_tail(spark):
    cycle = shuffled_vertex_names(50)
    tail = [f"tail {name}" for name in shuffled_vertex_names(3_000)]
    edges = make_edges_df(spark, list(pairwise([*cycle, cycle[0], *tail])))
    expected = [(vertex, 2) for vertex in cycle] + [(vertex, 1) for vertex in tail]
    assert_rows(compute_core_numbers(edges).select("vertex", "core_number"), expected)


@pytest.mark.usefixtures("sharded_hubs")
class TestWithShardedHubs:
    def test_hub_is_sharded_across_partitions_without_losing_edges(self, spark):
        edges = make_edges_df(spark, [("hub", f"v{i}") for i in range(400)])
        with ScratchSpace(spark) as scratch, adjacency.adjacency(
            edges, scratch
        ) as graph:
            messages_df = graph.send(adjacency.get_vertices(edges))
            partition_counts = Counter(
                row[0] for row in messages_df.select(F.spark_partition_id()).collect()
            )
        assert partition_counts.total() == 400
        assert max(partition_counts.values()) < 300

    def test_strongly_connected_components(self, spark):
        edges = make_graph_with_hub()
        assert_rows(
            strongly_connected_components(make_edges_df(spark, edges)),
            brute_force.strong_components(edges),
        )

    def test_core_numbers(self, spark):
        edges = make_graph_with_hub() + list(
            combinations([f"clique {n}" for n in range(7)], 2)
        )
        assert_rows(
            compute_core_numbers(make_edges_df(spark, edges)),
            brute_force.core_numbers(edges),
        )

    def test_pagerank(self, spark):
        weighted_edges = [
            (src, dst, 1.0 + index % 7)
            for index, (src, dst) in enumerate(make_graph_with_hub())
        ]
        assert_rows(
            pagerank(make_edges_df(spark, weighted_edges)),
            brute_force.pagerank(weighted_edges),
        )

    def test_nearest_sources(self, spark):
        edges = make_graph_with_hub()
        sources = ["v3", "v9", "on no edge"]
        result_df = find_nearest_sources(
            make_edges_df(spark, edges),
            spark.createDataFrame(pa.table({"vertex": sources})),
        )
        assert_rows(result_df, brute_force.nearest_sources(edges, set(sources)))


@pytest.fixture
def messages(monkeypatch):
    """Record the number of messages sent along edges in each iteration of a graph algorithm."""
    message_counts = []
    original_send = adjacency.Adjacency.send

    def send_spy(graph, values):
        message_counts.append(original_send(graph, values).count())
        return original_send(graph, values)

    monkeypatch.setattr(adjacency.Adjacency, "send", send_spy)
    return message_counts


def test_bfs_sends_messages_only_from_frontier(spark, messages):
    edges = [("v0", f"leaf {n}") for n in range(50)] + list(
        pairwise(f"v{n}" for n in range(5))
    )
    find_nearest_sources(make_edges_df(spark, edges), spark.sql("SELECT 'v0'"))
    assert messages == [51, 1, 1, 1, 0]


def test_core_number_iterations_skip_converged_blocks(spark, messages):
    clique = list(combinations([f"clique {n}" for n in range(20)], 2))
    compute_core_numbers(make_edges_df(spark, clique + list(pairwise("abcdef"))))
    assert messages[0] == 2 * (len(clique) + 5) and 0 < max(messages[1:]) <= 10


def test_shared_hub_does_not_merge_communities(spark):
    cliques = [[f"c{clique_id}-{i}" for i in range(6)] for clique_id in range(12)]
    edges = [edge for clique in cliques for edge in combinations([*clique, "a hub"], 2)]
    community_by_vertex = {
        row.vertex: row.community
        for row in detect_communities(make_edges_df(spark, edges)).collect()
    }
    assert all(
        len({community_by_vertex[member] for member in clique}) == 1
        for clique in cliques
    )
    assert len({community_by_vertex[clique[0]] for clique in cliques}) == len(cliques)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(2, 3)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    neighbors = {
        f"p{n}": {"hub", *rng.sample("abcdefghijklmnop", rng.randint(2, 12))}
        for n in range(90)
    }
    expected = [
        (
            a,
            b,
            len(neighbors[a] & neighbors[b]),
            len(neighbors[a] & neighbors[b]) / len(neighbors[a] | neighbors[b]),
        )
        for a, b in combinations(
            sorted(name for name in neighbors if len(neighbors[name]) >= 5), 2
        )
        if len(neighbors[a] & neighbors[b])
        >= threshold * len(neighbors[a] | neighbors[b])
    ]
    edges = make_edges_df(
        spark, [(src, dst) for src, targets in neighbors.items() for dst in targets]
    )
    assert expected
    assert_rows(find_similar_pairs(edges, threshold=threshold), expected)
