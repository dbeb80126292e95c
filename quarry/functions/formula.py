"""Formula trees: protected operators, rendering to a Spark Column, to text, and to NumPy.

A tree is a small model object. It is rendered once into a Column for the winning formula,
or evaluated on Arrow batches when many candidates are scored in one pass.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.scalar import protected_div, protected_log, protected_pow

BINARY = ["add", "sub", "mul", "div"]
UNARY = ["sin", "cos", "log"]
SYMBOL = {"add": "+", "sub": "-", "mul": "*", "div": "/", "pow": "^"}


@dataclass
class Node:
    op: str  # add sub mul div pow sin cos log var const
    children: list["Node"] = field(default_factory=list)
    value: float = 0.0
    name: str = ""

    def size(self) -> int:
        return 1 + sum(c.size() for c in self.children)

    def depth(self) -> int:
        return 1 + max((c.depth() for c in self.children), default=0)

    def copy(self) -> "Node":
        return Node(self.op, [c.copy() for c in self.children], self.value, self.name)

    def nodes(self) -> list["Node"]:
        out = [self]
        for c in self.children:
            out.extend(c.nodes())
        return out


def var(name: str) -> Node:
    return Node("var", name=name)


def const(v: float) -> Node:
    return Node("const", value=float(v))


def op(name: str, *children: Node) -> Node:
    return Node(name, list(children))


def to_column(n: Node) -> Column:
    """The tree as a Spark Column of protected operators (null if any input is null)."""
    if n.op == "var":
        return F.col(n.name).cast("double")
    if n.op == "const":
        return F.lit(float(n.value))
    a = [to_column(c) for c in n.children]
    if n.op == "add":
        return a[0] + a[1]
    if n.op == "sub":
        return a[0] - a[1]
    if n.op == "mul":
        return a[0] * a[1]
    if n.op == "div":
        return protected_div(a[0], a[1])
    if n.op == "pow":
        return protected_pow(a[0], a[1])
    if n.op == "sin":
        return F.sin(a[0])
    if n.op == "cos":
        return F.cos(a[0])
    if n.op == "log":
        return protected_log(a[0])
    raise ValueError(f"unknown operator {n.op!r}")


def to_text(n: Node) -> str:
    """Fully parenthesised infix text using the column names; constants at full precision."""
    if n.op == "var":
        return n.name
    if n.op == "const":
        return repr(float(n.value))
    if n.op in UNARY:
        return f"{n.op}({to_text(n.children[0])})"
    return f"({to_text(n.children[0])} {SYMBOL[n.op]} {to_text(n.children[1])})"


def evaluate(n: Node, cols: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """NumPy evaluation with the same protected operators as :func:`to_column`."""
    if n.op == "var":
        return cols[n.name]
    if n.op == "const":
        return np.full(rows, n.value)
    return apply(n, [evaluate(c, cols, rows) for c in n.children])


def apply(n: Node, a: list[np.ndarray]) -> np.ndarray:
    """The operator at the top of a tree, given the values of its children."""
    with np.errstate(all="ignore"):
        if n.op == "add":
            return a[0] + a[1]
        if n.op == "sub":
            return a[0] - a[1]
        if n.op == "mul":
            return a[0] * a[1]
        if n.op == "div":
            return np.where(np.abs(a[1]) < 1e-10, 1.0, a[0] / np.where(np.abs(a[1]) < 1e-10, 1.0, a[1]))
        if n.op == "pow":
            bad = ((a[0] < 0) & (a[1] != np.floor(a[1]))) | (np.abs(a[1]) > 100)
            return np.where(bad, 0.0, np.power(np.where(bad, 1.0, a[0]), np.where(bad, 1.0, a[1])))
        if n.op == "sin":
            return np.sin(a[0])
        if n.op == "cos":
            return np.cos(a[0])
        if n.op == "log":
            return np.where(a[0] <= 0, 0.0, np.log(np.where(a[0] <= 0, 1.0, a[0])))
    raise ValueError(f"unknown operator {n.op!r}")


def evaluate_all(trees: list[Node], cols: dict[str, np.ndarray], rows: int) -> Iterator[np.ndarray]:
    """The values of every tree in turn, as :func:`evaluate` gives them. Parts that trees share are
    computed once, and kept until the last tree that needs them."""
    numbers: dict[tuple, int] = {}
    steps: list[tuple[Node, list[int]]] = []
    uses: list[int] = []

    def number(n: Node) -> int:
        parts = [number(c) for c in n.children]
        at = numbers.setdefault((n.op, n.name, repr(n.value), *parts), len(steps))
        if at == len(steps):
            steps.append((n, parts))
            uses.append(0)
            for p in parts:
                uses[p] += 1
        return at

    tops = [number(t) for t in trees]
    for t in tops:
        uses[t] += 1
    values: dict[int, np.ndarray] = {}

    def take(at: int) -> np.ndarray:
        if at not in values:
            n, parts = steps[at]
            values[at] = apply(n, [take(p) for p in parts]) if parts else evaluate(n, cols, rows)
        uses[at] -= 1
        return values[at] if uses[at] else values.pop(at)

    for t in tops:
        yield take(t)


def random_tree(rng: random.Random, variables: list[str], depth: int, full: bool = False,
                const_range: tuple[float, float] = (-5.0, 5.0)) -> Node:
    """A random tree of at most ``depth`` levels (grow or full method)."""
    if depth <= 1 or (not full and rng.random() < 0.3):
        if rng.random() < 0.5:
            return var(rng.choice(variables))
        return const(rng.uniform(*const_range))
    if rng.random() < 0.2:
        return op(rng.choice(UNARY), random_tree(rng, variables, depth - 1, full, const_range))
    return op(rng.choice(BINARY), random_tree(rng, variables, depth - 1, full, const_range),
              random_tree(rng, variables, depth - 1, full, const_range))


def crossover(rng: random.Random, a: Node, b: Node, max_depth: int) -> Node:
    """Replace a random subtree of ``a`` with a random subtree of ``b`` (depth-limited)."""
    child = a.copy()
    targets = child.nodes()
    donor = rng.choice(b.nodes()).copy()
    t = rng.choice(targets)
    t.op, t.children, t.value, t.name = donor.op, donor.children, donor.value, donor.name
    return child if child.depth() <= max_depth else a.copy()


def mutate(rng: random.Random, a: Node, variables: list[str], max_depth: int) -> Node:
    """Replace a random subtree with a fresh random one, or nudge a constant."""
    child = a.copy()
    t = rng.choice(child.nodes())
    if t.op == "const" and rng.random() < 0.5:
        t.value += rng.gauss(0.0, 1.0)
        return child
    fresh = random_tree(rng, variables, rng.randint(1, 3))
    t.op, t.children, t.value, t.name = fresh.op, fresh.children, fresh.value, fresh.name
    return child if child.depth() <= max_depth else a.copy()


def is_finite(x: float) -> bool:
    return x is not None and math.isfinite(x)
