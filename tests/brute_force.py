"""Brute-force reference implementations of the operators in plain Python and NumPy."""

import numpy as np


def distances_km(origins, targets):
    """Return the great-circle distance matrix for two lists of (latitude, longitude) pairs."""
    lat, lon = np.radians(np.array(origins, dtype=float)).T[:, :, None]
    target_lat, target_lon = np.radians(np.array(targets, dtype=float)).T[:, None, :]
    haversine = np.sin((target_lat - lat) / 2) ** 2
    haversine += np.cos(lat) * np.cos(target_lat) * np.sin((target_lon - lon) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def connected_component_ids(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def pagerank(edges, iterations, damping=0.85):
    """Return the degree and PageRank score of each node in an undirected graph."""
    neighbours = {}
    for src, dst in edges:
        neighbours.setdefault(src, []).append(dst)
        neighbours.setdefault(dst, []).append(src)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        scores = {
            node: (1 - damping) / len(neighbours)
            + damping * sum(scores[src] / len(neighbours[src]) for src in adjacent)
            for node, adjacent in neighbours.items()
        }
    return {node: (len(neighbours[node]), score) for node, score in scores.items()}


def cosine_similarity_matrix(vectors):
    """Return the pairwise cosine similarities of sparse vectors given as dictionaries."""
    term_index = {
        term: i for i, term in enumerate({term for v in vectors for term in v})
    }
    dense = np.zeros((len(vectors), len(term_index)))
    for row, vector in zip(dense, vectors):
        row[[term_index[term] for term in vector]] = list(vector.values())
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    return dense @ dense.T
