"""Single-machine reference graph algorithms for verifying the distributed implementations on small inputs."""

from collections import Counter, defaultdict, deque

Edges = list[tuple[str, str]]


def build_adjacency(edges: Edges) -> dict[str, set[str]]:
    adjacency = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def build_undirected_adjacency(edges: Edges) -> dict[str, set[str]]:
    return build_adjacency(edges + [(dst, src) for src, dst in edges])


def shortest_paths(
    adjacency: dict[str, set[str]], source: str
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the BFS distance and number of shortest paths from ``source`` to each reachable vertex."""
    distance = {source: 0}
    path_counts = Counter({source: 1})
    queue = deque([source])
    while queue:
        vertex = queue.popleft()
        for neighbor in adjacency.get(vertex, ()):
            if neighbor not in distance:
                distance[neighbor] = distance[vertex] + 1
                queue.append(neighbor)
            if distance[neighbor] == distance[vertex] + 1:
                path_counts[neighbor] += path_counts[vertex]
    return distance, path_counts


def strong_components(edges: Edges) -> list[tuple[str, str, int]]:
    adjacency = build_adjacency(edges)
    reachable = {vertex: shortest_paths(adjacency, vertex)[0] for vertex in adjacency}
    members = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in adjacency
    }
    return [
        (vertex, min(component), len(component))
        for vertex, component in members.items()
    ]


def components(edges: Edges) -> list[tuple[str, str, int]]:
    return strong_components(edges + [(dst, src) for src, dst in edges])


def core_numbers(edges: Edges) -> list[tuple[str, int, int]]:
    remaining = build_undirected_adjacency(edges)
    degree = {vertex: len(neighbors) for vertex, neighbors in remaining.items()}
    rows, core_number = [], 0
    while remaining:
        vertex = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_number = max(core_number, len(remaining[vertex]))
        rows.append((vertex, degree[vertex], core_number))
        for neighbor in remaining.pop(vertex):
            remaining[neighbor].discard(vertex)
    return rows


def pagerank(weighted_edges: list[tuple[str, str, float]]) -> list[tuple[str, float]]:
    vertices = {vertex for src, dst, _ in weighted_edges for vertex in (src, dst)}
    out_weight = Counter()
    for src, _, weight in weighted_edges:
        out_weight[src] += weight
    ranks = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(20):
        dangling_mass = sum(
            ranks[vertex] for vertex in vertices if vertex not in out_weight
        )
        contributions = dict.fromkeys(vertices, dangling_mass / len(vertices))
        for src, dst, weight in weighted_edges:
            contributions[dst] += ranks[src] * weight / out_weight[src]
        ranks = {
            vertex: 0.15 / len(vertices) + 0.85 * contributions[vertex]
            for vertex in vertices
        }
    return list(ranks.items())


def nearest_sources(
    edges: Edges, sources: set[str]
) -> list[tuple[str, int, str, str | None]]:
    adjacency, nearest = build_adjacency(edges), {}
    for source in sources:
        for vertex, hops in shortest_paths(adjacency, source)[0].items():
            nearest[vertex] = min(nearest.get(vertex, (hops, source)), (hops, source))
    parents = defaultdict(list)
    for src, dst in edges:
        if src in nearest and nearest[dst] == (nearest[src][0] + 1, nearest[src][1]):
            parents[dst].append(src)
    return [
        (vertex, hops, source, min(parents[vertex], default=None))
        for vertex, (hops, source) in nearest.items()
    ]


def betweenness(edges: Edges) -> dict[str, float]:
    """Compute betweenness by definition: sum each pair's fraction of shortest paths through every other vertex."""
    adjacency = build_adjacency(edges)
    bfs_results = {vertex: shortest_paths(adjacency, vertex) for vertex in adjacency}
    centrality = dict.fromkeys(adjacency, 0.0)
    for source, (distance, path_counts) in bfs_results.items():
        for via in distance.keys() - {source}:
            via_distance, via_path_counts = bfs_results[via]
            for target in via_distance.keys() - {source, via}:
                if distance[via] + via_distance[target] == distance[target]:
                    centrality[via] += (
                        path_counts[via] * via_path_counts[target] / path_counts[target]
                    )
    return centrality


def brandes_betweenness(edges: Edges) -> dict[str, float]:
    """Compute betweenness with Brandes' algorithm, which is fast enough for a thousand vertices."""
    adjacency = build_adjacency(edges)
    centrality = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        (distance, path_counts), dependency = shortest_paths(adjacency, source), {}
        for vertex in list(distance)[:0:-1]:
            successors = [
                dst
                for dst in adjacency[vertex]
                if distance[dst] == distance[vertex] + 1
            ]
            dependency[vertex] = path_counts[vertex] * sum(
                (1 + dependency[dst]) / path_counts[dst] for dst in successors
            )
            centrality[vertex] += dependency[vertex]
    return centrality


def modularity(edges: Edges, labels: dict[str, str]) -> float:
    adjacency = build_undirected_adjacency(edges)
    volumes = Counter()
    for vertex, neighbors in adjacency.items():
        volumes[labels[vertex]] += len(neighbors)
    internal_degree = sum(
        labels[vertex] == labels[neighbor]
        for vertex in adjacency
        for neighbor in adjacency[vertex]
    )
    return internal_degree / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def reference_label_propagation(edges: Edges) -> dict[str, str]:
    adjacency = build_undirected_adjacency(edges)
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(10):
        votes = {
            vertex: Counter(labels[neighbor] for neighbor in neighbors)
            for vertex, neighbors in adjacency.items()
        }
        labels = {
            vertex: min((-count, label) for label, count in votes[vertex].items())[1]
            for vertex in adjacency
        }
    return labels
