"""In-memory reference implementations of the graph algorithms and metrics, used to verify the distributed ones."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

EdgeWeights = Mapping[tuple[str, str], int]


def get_accounts(edges: Iterable[tuple[str, str]]) -> list[str]:
    return sorted({account for edge in edges for account in edge})


def strong_groups(edges: Iterable[tuple[str, str]]) -> set[frozenset[str]]:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in get_accounts(edges):
        visited, frontier = {start}, {start}
        while frontier:
            frontier = {dst for src in frontier for dst in successors[src]} - visited
            visited |= frontier
        reachable[start] = visited
    return {
        frozenset(other for other in reachable[account] if account in reachable[other])
        for account in reachable
    }


def weak_groups(edges: Iterable[tuple[str, str]]) -> set[frozenset[str]]:
    return strong_groups([*edges, *((dst, src) for src, dst in edges)])


def group_by_label(labels: Mapping[str, object]) -> set[frozenset[str]]:
    accounts_by_label = defaultdict(set)
    for account, label in labels.items():
        accounts_by_label[label].add(account)
    return set(map(frozenset, accounts_by_label.values()))


def pagerank(
    edges: EdgeWeights, seed_accounts: Iterable[str] | None = None
) -> dict[str, float]:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    accounts = get_accounts(edges)
    teleport = np.isin(accounts, list(seed_accounts or accounts)).astype(float)
    teleport /= teleport.sum()
    adjacency = np.zeros((len(accounts), len(accounts)))
    for (src, dst), weight in edges.items():
        adjacency[accounts.index(src), accounts.index(dst)] = weight
    transitions = np.array(
        [
            0.85 * row / row.sum() + 0.15 * teleport if row.any() else teleport
            for row in adjacency
        ]
    )
    return dict(
        zip(accounts, (teleport @ np.linalg.matrix_power(transitions, 512)).tolist())
    )


def find_unconverged_accounts(
    edges: EdgeWeights, labels: Mapping[str, object]
) -> list[str]:
    """Return the accounts with more edge weight to another community than to their own."""
    label_weights = defaultdict(Counter)
    for (src, dst), weight in edges.items():
        label_weights[src][labels[dst]] += weight
        label_weights[dst][labels[src]] += weight
    return [
        account
        for account, weights in label_weights.items()
        if weights[labels[account]] < max(weights.values())
    ]


def modularity(edges: EdgeWeights, labels: Mapping[str, object]) -> float:
    total_weight = sum(edges.values())
    internal_weight = 0
    volumes = Counter()
    for (src, dst), weight in edges.items():
        internal_weight += weight * (labels[src] == labels[dst])
        volumes[labels[src]] += weight
        volumes[labels[dst]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def average_precision(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    scores, labels = map(np.array, zip(*scores_and_labels))
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def lift(rows) -> float:
    """Return the average precision of ``risk_score`` divided by the positive rate."""
    return average_precision((row.risk_score, row.label) for row in rows) / np.mean(
        [row.label for row in rows]
    )
