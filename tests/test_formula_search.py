"""The formula search scores every formula once, and shared parts of formulas once a batch."""

import random

import numpy as np

from quarry.functions import formula as fm


def test_shared_parts_give_the_values_of_each_formula(monkeypatch):
    rng = random.Random(3)
    trees = [fm.random_tree(rng, ["x", "z"], 5, full=True) for _ in range(40)]
    trees += [fm.op("add", tree, tree) for tree in trees]
    cols = {"x": np.linspace(-3, 3, 50), "z": np.linspace(5, -1, 50)}
    want = [fm.evaluate(tree, cols, 50) for tree in trees]
    calls, apply = [], fm.apply
    monkeypatch.setattr(fm, "apply", lambda n, a: calls.append(n) or apply(n, a))
    got = list(fm.evaluate_all(trees, cols, 50))
    assert all(np.array_equal(a, b, equal_nan=True) for a, b in zip(got, want, strict=True))
    assert len(calls) <= sum(len([n for n in tree.nodes() if n.children]) for tree in trees[:40]) + 40
