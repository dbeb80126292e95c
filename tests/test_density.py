"""Neighbour search in many dimensions and hierarchical density clusters against brute force."""

import numpy as np
import pytest
from quarry.operators.density import hdbscan


def parts(near, members):
    """Connected groups of ``members`` under the relation ``near``."""
    left, found = set(members), []
    while left:
        group, new = set(), {left.pop()}
        while new:
            at = new.pop()
            group.add(at)
            next_to = {q for q in left if near[at, q]}
            left -= next_to
            new |= next_to
        found.append(sorted(group))
    return found


def plain_clusters(x, min_size, min_samples):
    """Clusters by their definition: lower the distance until a group falls apart, again and again."""
    far = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    core = np.sort(far, axis=1)[:, min_samples]
    far = np.maximum(far, np.maximum(core[:, None], core[None]))

    def split(members, birth):
        leaves, group = {}, members
        while True:
            inner = far[np.ix_(group, group)] + np.diag(np.full(len(group), np.inf))
            lengths = np.unique(inner)
            low, high = 0, len(lengths) - 1  # the shortest distance that connects the group
            while low < high:
                middle = (low + high) // 2
                low, high = (low, middle) if len(parts(far <= lengths[middle], group)) == 1 else (middle + 1, high)
            density = 1 / max(lengths[low], 1e-9)
            pieces = parts(far < lengths[low], group)
            large = [p for p in pieces if len(p) >= min_size]
            for p in pieces:
                if len(large) != 1 or p is not large[0]:
                    leaves |= dict.fromkeys(p, density)
            if len(large) != 1:
                children = [split(p, density) for p in large]
                return {"leaves": leaves, "birth": birth, "children": children}
            group = large[0]

    labels, chances = np.full(len(x), -1), np.zeros(len(x))

    def best(node, root=False):
        own, below = sum(d - node["birth"] for d in node["leaves"].values()), [best(c) for c in node["children"]]
        if root or own < sum(value for value, _ in below):
            return sum(value for value, _ in below), [chosen for _, some in below for chosen in some]
        return own, [node]

    def mark(node, label, densest):
        for child in node["children"]:
            mark(child, label, densest)
        for p, density in node["leaves"].items():
            if labels[p] != label:
                labels[p], chances[p] = label, min(1, density / densest)

    for label, node in enumerate(best(split(list(range(len(x))), 0.0), True)[1]):
        mark(node, label, max(node["leaves"].values()))
    return labels, chances


@pytest.mark.parametrize("per_cell,chunk", [(1000, 10**6), (25, 40)])
def test_hdbscan_equals_definition(spark, per_cell, chunk):
    rng = np.random.default_rng(4)
    # made-up points: blobs of several densities, two of them close, noise, copies and a far outlier
    blobs = [rng.normal(c, s, (n, 4)) for c, s, n in [(0, .1, 70), (1, .15, 60), (6, .8, 60), (-5, .3, 40)]]
    x = np.vstack([*blobs, rng.uniform(-8, 8, (57, 4)), np.repeat([[3.0, 3, 3, 3]], 12, axis=0), [[90.0, 0, 0, 0]]])
    want, chances = plain_clusters(x, 10, 5)
    assert want.max() >= 3 and (want == -1).sum() > 20
    table = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)] + [(900, None), (901, [1.0, None, 1.0, 1.0])], "user_id bigint, x array<double>")
    found = {r.user_id: r for r in hdbscan(table, "user_id", "x", 10, 5, chunk, per_cell).collect()}
    assert len(found) == len(x) + 2 and found[900].cluster == found[901].cluster == -1
    label = np.array([found[k].cluster for k in range(len(x))])
    assert len(set(zip(label, want))) == len(set(want)) == len(set(label))
    assert np.all((label == -1) == (want == -1))
    assert np.allclose([found[k].probability for k in range(len(x))], chances)


def test_few_points_are_noise(spark):
    table = spark.createDataFrame([(1, [0.0]), (2, [0.0]), (3, [1.0])], "user_id bigint, x array<double>")
    assert {(r.cluster, r.probability) for r in hdbscan(table, "user_id", "x", 5).collect()} == {(-1, 0.0)}
    assert hdbscan(table.limit(0), "user_id", "x", 5).isEmpty()
