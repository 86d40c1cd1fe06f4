"""Single-machine reference implementations for testing the distributed graph algorithms."""

import random
from collections import Counter, defaultdict


def components(edges):
    """Map each vertex to the smallest vertex in its connected component."""
    neighbours = defaultdict(set)
    for src, dst, *_ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in labels:
                labels[vertex] = start
                stack.extend(neighbours[vertex])
    return labels


def modularity(edges, labels):
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[labels[src]] += weight
        volumes[labels[dst]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edges, seed):
    """Run Louvain: move vertices in random order until convergence, then contract the graph and repeat."""
    adjacency = defaultdict(Counter)
    degree = Counter()
    for src, dst, weight in edges:
        degree[src] += weight
        degree[dst] += weight
        if src != dst:
            adjacency[src][dst] += weight
            adjacency[dst][src] += weight
    total_degree = sum(degree.values())
    volume = Counter(degree)
    labels = {vertex: vertex for vertex in degree}
    order = random.Random(seed).sample(sorted(degree), len(degree))
    moved = True
    while moved:
        moved = False
        for vertex in order:
            current_label = labels[vertex]
            volume[current_label] -= degree[vertex]
            weights = Counter({current_label: 0})
            for neighbour, weight in adjacency[vertex].items():
                weights[labels[neighbour]] += weight
            gains = {
                label: weights[label] - degree[vertex] * volume[label] / total_degree
                for label in weights
            }
            best_label = max(gains, key=gains.get)
            if gains[best_label] > gains[current_label] + 1e-9:
                labels[vertex], moved = best_label, True
            volume[labels[vertex]] += degree[vertex]
    if len(set(labels.values())) == len(labels):
        return labels
    coarse_labels = sequential_louvain(
        [(labels[src], labels[dst], weight) for src, dst, weight in edges], seed
    )
    return {vertex: coarse_labels[label] for vertex, label in labels.items()}
