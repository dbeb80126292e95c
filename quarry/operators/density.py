"""Hierarchical density clusters (HDBSCAN) of points of any dimension.

The distance of two points counts as at least the distance that each needs to reach ``min_samples``
others. Joining points in the order of these distances gives the cluster hierarchy. Spark finds the few
pairs that can join anything: spanning trees of cells, and of pairs of cells that nothing nearer
connects. These are then read in ascending order, a bounded chunk at a time. What stays between chunks is the tree of
clusters, which has fewer than two nodes for each ``min_size`` points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from quarry.operators.cells import PER_CELL, Cells, cells, distances, knn, look_into, spread
from quarry.operators.ordering import ranked
from quarry.session import reliable

CHUNK = 1_000_000  # joins read at once
CUTS = 1024  # longest edges of the spanning trees of cells that are cut
NEAREST = 1e-9  # distances below this count as this, so that densities stay finite


def spanning_tree(x: np.ndarray, core: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges (ends and lengths) of a minimum spanning tree under the reachability distance, and for the second end of each
    the longest edge on its way to the first point."""
    n = len(x)
    near, length = np.zeros(n, int), np.full(n, np.inf)
    left, wide = np.ones(n, bool), np.zeros(n)
    a, b, lengths = np.zeros(n - 1, int), np.zeros(n - 1, int), np.zeros(n - 1)
    at = 0
    for step in range(n - 1):
        left[at] = False
        reach = np.maximum(np.maximum(np.sqrt(((x - x[at]) ** 2).sum(1)), core), core[at])
        closer = left & (reach < length)
        near[closer], length[closer] = at, reach[closer]
        at = int(np.where(left, length, np.inf).argmin())
        a[step], b[step], lengths[step] = near[at], at, length[at]
        wide[at] = max(wide[near[at]], length[at])
    return a, b, lengths, wide[b]


def _tree(rows: pd.DataFrame) -> pd.DataFrame:
    """The points of a cell, each after the one that its edge leads to."""
    a, b, length, _ = spanning_tree(np.stack(rows["x"]), rows["core"].to_numpy())
    order, step = np.concatenate([[0], b]), np.zeros(len(rows), int)
    step[order] = np.arange(len(rows))
    return rows.iloc[order].assign(step=np.arange(len(rows)), to=np.concatenate([[0], step[a]]), a=rows["id"].to_numpy()[np.concatenate([[0], a])],
                                   length=np.concatenate([[0.0], length]))[["cell", "id", "x", "core", "step", "to", "a", "length"]]


def _pieces(rows: pd.DataFrame, longest: float) -> pd.DataFrame:
    """Cut the edges of a cell's tree over ``longest``. Each point gets the ``first`` point of its piece and the longest edge on the way there."""
    rows = rows.sort_values("step")
    to, length, ids = rows["to"].to_numpy(), rows["length"].to_numpy(), rows["id"].to_numpy()
    first, wide = np.arange(len(rows)), np.zeros(len(rows))
    for k in range(1, len(rows)):
        if length[k] <= longest:
            first[k], wide[k] = first[to[k]], max(wide[to[k]], length[k])
    return rows.assign(first=ids[first], wide=wide)[["cell", "first", "id", "x", "core", "wide"]]


def _across(rows: pd.DataFrame) -> pd.DataFrame:
    """The edges between two cells in a spanning tree of some of their points."""
    home, ids = rows["home"].to_numpy(), rows["id"].to_numpy()
    if (home == home[0]).all():
        return pd.DataFrame({"a": [], "b": [], "length": []})
    a, b, length, _ = spanning_tree(np.stack(rows["x"]), rows["core"].to_numpy())
    keep = home[a] != home[b]
    return pd.DataFrame({"a": ids[a[keep]], "b": ids[b[keep]], "length": length[keep]})


def _ways_in(of: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
    """For each row of ``of`` the edge by which it gets to the first point of a cell over the shortest longest edge, ``through``,
    if that is under its ``bound``."""
    found = [pd.DataFrame({"home": [], "to": [], "a": [], "b": [], "length": [], "through": []})]
    if len(among):
        x, core, wide, ids = np.stack(among["x"]), among["core"].to_numpy(), among["wide"].to_numpy(), among["id"].to_numpy()
        for at in range(0, len(of), 500):
            part = of.iloc[at:at + 500]
            length = np.maximum(np.maximum(distances(np.stack(part["x"]), x), core), part["core"].to_numpy()[:, None])
            through = np.maximum(length, wide)
            row, best = np.arange(len(part)), through.argmin(1)
            part = part.assign(a=part["id"], b=ids[best], length=length[row, best], through=through[row, best])
            found.append(part.loc[part["through"] < part["bound"], ["home", "to", "a", "b", "length", "through"]])
    return pd.concat(found[1:] or found)


def _widest_steps(lengths: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For all pairs of nodes the longest edge on the path between them in a minimum spanning tree; and its edges."""
    n = len(lengths)
    widest, joined, edges = np.zeros((n, n)), [0], []
    best, via = lengths[0].copy(), np.zeros(n, int)
    left = np.ones(n, bool)
    left[0] = False
    while left.any():
        new = int(np.where(left, best, np.inf).argmin())
        widest[new, joined] = widest[joined, new] = np.maximum(widest[via[new], joined], best[new])
        edges.append((int(via[new]), new))
        joined.append(new)
        left[new] = False
        closer = lengths[new] < best
        best[closer], via[closer] = lengths[new][closer], new
    return widest, edges


def joining_pairs(grouped: Cells, points: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` and their reachability distance ``length`` that connect the same points below every distance as all
    pairs do. ``points`` are those of ``grouped`` with ``core``, their distance to ``min_samples`` others.

    Cells are cut into pieces where their spanning trees have the longest edges. In its piece a point is connected with the
    first point, and the first points of all pieces with one another. A pair across two pieces is left out if these
    ways have no longer edge. What remains are a point's best way into another piece, and pairs shorter than the ways of both
    points within their pieces.
    """
    spark, key_type = points.sparkSession, dict(points.dtypes)["id"]
    trees = reliable(spread(points, "cell").groupBy("cell").applyInPandas(
        _tree, f"cell bigint, id {key_type}, x array<double>, core double, step bigint, to bigint, a {key_type}, length double"))
    pairs = trees.filter("step > 0").selectExpr("a", "id as b", "length")
    cut = pairs.orderBy(F.desc("length")).limit(CUTS + 1).agg(F.min("length")).first()[0] or 0.0
    pieces = reliable(spread(trees, "cell").groupBy("cell").applyInPandas(
        lambda rows: _pieces(rows, cut), f"cell bigint, first {key_type}, id {key_type}, x array<double>, core double, wide double"))
    corners = [F.array(*(side(F.col("x")[k]) for k in range(grouped.pivots.shape[1]))).alias(name) for name, side in (("least", F.min), ("most", F.max))]
    used = pieces.groupBy("cell", "first").agg(F.min_by(F.struct("x", "core"), F.col("id") != F.col("first")).alias("start"),
                                               F.min("core").alias("low"), F.max("wide").alias("wide"), *corners).orderBy("first").collect()
    x, core = np.array([p.start.x for p in used]), np.array([p.start.core for p in used])
    low, longest, least, most = (np.array([p[name] for p in used]) for name in ("low", "wide", "least", "most"))
    home = [p.cell for p in used]
    surroundings = Cells(None, grouped.pivots[home], grouped.radii[home], least, most)
    numbers = spark.createDataFrame([(p.first, k) for k, p in enumerate(used)], f"first {key_type}, piece bigint")
    trees = pieces.join(F.broadcast(numbers), "first").selectExpr("piece as cell", "id", "x", "core", "wide")

    # The first points are connected by a spanning tree; then each of its edges gives way to the best one between the two pieces.
    direct = np.maximum(distances(x, x), np.maximum(core[:, None], core[None]))
    _, edges = _widest_steps(direct)
    edge_schema = f"home bigint, to bigint, a {key_type}, b {key_type}, length double, through double"
    if edges:
        links = [(used[a].first, used[b].first, float(direct[a, b])) for a, b in edges]
        pairs = pairs.union(spark.createDataFrame(links, f"a {key_type}, b {key_type}, length double"))
        beside = spark.createDataFrame(edges, "home bigint, cell bigint")
        visits = trees.withColumnRenamed("cell", "home").join(F.broadcast(beside), "home").selectExpr(
            "home", "cell", "id", "x", "core", "wide", "double('inf') as bound")
        ways = look_into(visits, trees, _ways_in, edge_schema).join(trees.selectExpr("id as a", "wide"), "a")
        ways = ways.withColumn("through", F.greatest("through", "wide")).groupBy("home", "to").agg(
            F.min_by(F.struct("a", "b", "length", "through"), "through").alias("way")).select("home", "to", "way.*").collect()
        pairs = pairs.union(spark.createDataFrame([(w.a, w.b, w.length) for w in ways], f"a {key_type}, b {key_type}, length double"))
        for w in ways:
            direct[w.home, w.to] = direct[w.to, w.home] = min(direct[w.home, w.to], w.through)
    widest, _ = _widest_steps(direct)

    def look_around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                home, core, wide = (part[name].to_numpy() for name in ("cell", "core", "wide"))
                bound = np.maximum(wide[:, None], widest[home])
                row, cell, near = surroundings.within_reach(np.stack(part["x"]), home, bound)
                near, bound = np.maximum(near, np.maximum(core[row], low[cell])), bound[row, cell]
                found = part.iloc[row].rename(columns={"cell": "home"}).assign(
                    cell=cell, bound=bound, alone=near < np.minimum(wide[row], longest[cell]))
                yield found[near < bound]

    visits = reliable(trees.select("cell", "id", "x", "core", "wide").mapInPandas(
        look_around, f"home bigint, cell bigint, id {key_type}, x array<double>, core double, wide double, bound double, alone boolean"))
    alone = visits.filter("alone").withColumns({"one": F.least("home", "cell"), "other": F.greatest("home", "cell")})
    both = alone.groupBy("one", "other").agg(F.countDistinct("home").alias("n")).filter("n = 2").drop("n")
    across = spread(alone.join(both, ["one", "other"]), "one", "other").groupBy("one", "other").applyInPandas(_across, f"a {key_type}, b {key_type}, length double")
    return pairs.union(look_into(visits, trees, _ways_in, edge_schema).select("a", "b", "length")).union(across)


@dataclass
class Cluster:
    children: list[int] = field(default_factory=list)
    size: int = 0
    left: float = 0.0  # sum of the densities at which its points leave it
    densest: float = 0.0
    birth: float = 0.0  # density at which it parts from its sibling
    parent: int | None = None


class Hierarchy:
    """The tree of clusters with at least ``min_size`` points, grown from joins in ascending order."""

    def __init__(self, min_size: int):
        self.min_size = min_size
        self.clusters: list[Cluster] = []

    def join(self, groups: dict[int, tuple[int, int | None]], joins: list[tuple[float, int, int]]) -> dict[int, tuple]:
        """Apply ``joins`` (distance and two groups, ascending) to ``groups`` (size and cluster by id). Returns for each group the one
        that it is part of now, that one's size and cluster, and the cluster and density at which its points leave."""
        top = {g: g for g in groups}
        state = dict(groups)
        waiting = {g: [g] for g, (_, cluster) in groups.items() if cluster is None}
        leaves: dict[int, tuple[int, float]] = {}

        def find(g: int) -> int:
            while top[g] != g:
                top[g] = g = top[top[g]]
            return g

        for distance, equal in groupby(joins, key=lambda join: join[0]):
            density = 1 / max(distance, NEAREST)
            merged: dict[int, set[int]] = {}  # groups that this distance joins, by the one that stands for them
            for _, a, b in equal:
                a, b = find(a), find(b)
                parts = merged.pop(a, {a}) | merged.pop(b, {b})
                top[b] = a
                merged[a] = parts
            for g, parts in merged.items():
                size = sum(state[p][0] for p in parts)
                inside = sorted({state[p][1] for p in parts} - {None})
                cluster = inside[0] if len(inside) == 1 else None
                if len(inside) > 1 or not inside and size >= self.min_size:
                    cluster = len(self.clusters)
                    self.clusters.append(Cluster(inside))
                    for child in inside:
                        self.clusters[child].parent, self.clusters[child].birth = cluster, density
                        self._leave(cluster, density, self.clusters[child].size)
                small = [p for p in parts if state[p][1] is None]
                if cluster is None:
                    *lists, members = sorted((waiting.pop(p) for p in small), key=len)
                    for some in lists:
                        members.extend(some)
                    waiting[g] = members
                else:
                    for p in small:
                        self._leave(cluster, density, state[p][0])
                        leaves |= dict.fromkeys(waiting.pop(p), (cluster, density))
                state[g] = (size, cluster)
        return {g: (find(g), *state[find(g)], *leaves.get(g, (None, None))) for g in groups}

    def _leave(self, cluster: int, density: float, n: int) -> None:
        c = self.clusters[cluster]
        c.size, c.left, c.densest = c.size + n, c.left + n * density, max(c.densest, density)

    def selected(self) -> dict[int, int]:
        """The most stable clusters: for each cluster in the tree the selected one that holds it. The root, which
        holds everything, is never selected."""
        best, chosen = {}, set()
        for k, c in enumerate(self.clusters):  # children come before their parents
            own, below = c.left - c.birth * c.size, sum(best[child] for child in c.children)
            best[k] = max(own, below)
            if c.parent is not None and own >= below:
                chosen.add(k)
        held: dict[int, int] = {}
        for k in range(len(self.clusters) - 1, -1, -1):
            parent = self.clusters[k].parent
            if parent in held:
                held[k] = held[parent]
            elif k in chosen:
                held[k] = k
        return held


def hdbscan(points: DataFrame, key: str, vector: str, min_size: int, min_samples: int = 5, chunk: int = CHUNK, per_cell: int = PER_CELL) -> DataFrame:
    """``key``, ``cluster`` (-1 for noise, else from 0) and ``probability``, how near to its cluster's densest part a point is.

    A cluster has at least ``min_size`` points. Points that several clusters could claim at one distance go to none of them.
    Equal points share a cluster. Rows whose vector is null or has a null or NaN component are noise.
    Pairs at equal distances are read in one chunk, however many they are.
    """
    spark = points.sparkSession
    grouped = cells(points, key, vector, per_cell)
    near = knn(grouped, min_samples)
    core = near.groupBy("id").agg(F.max("dist").alias("core"))
    members = reliable(grouped.points.join(core, "id", "left").fillna(0.0, ["core"]))
    pairs = joining_pairs(grouped, members) if len(grouped.pivots) else members.selectExpr("id as a", "id as b", "core as length")
    pairs = pairs.union(members.filter(F.col("w") >= min_size).selectExpr("id", "id", "core"))
    pairs = reliable(ranked(pairs, ["length"], "row"))
    ends = [r.length for r in pairs.filter(F.col("row") % chunk == 0).orderBy("row").select("length").collect()]

    tree = Hierarchy(min_size)
    group = "id as g, w as size, cast(null as bigint) as cluster, cast(null as bigint) as leaves, cast(null as double) as density"
    state = reliable(members.selectExpr("id", *group.split(", ")))
    for low, high in zip([-1.0, *ends], [*ends, float("inf")]):
        if low == high:
            continue
        side = lambda name: state.selectExpr(f"id as {name}", f"g as g{name}", f"size as size{name}", f"cluster as cluster{name}")
        part = pairs.filter((F.col("length") > low) & (F.col("length") <= high)).join(side("a"), "a").join(side("b"), "b")
        rows = part.filter("ga <> gb or clustera is null and a = b").select("length", "ga", "gb", "sizea", "clustera", "sizeb", "clusterb").collect()
        groups = {r.ga: (r.sizea, r.clustera) for r in rows} | {r.gb: (r.sizeb, r.clusterb) for r in rows}
        moved = tree.join(groups, sorted((r.length, r.ga, r.gb) for r in rows))
        if not moved:
            continue
        now = spark.createDataFrame([(g, *to) for g, to in moved.items()], "g bigint, to bigint, new_size bigint, new_cluster bigint, new_leaves bigint, new_density double")
        state = reliable(state.join(now, "g", "left").selectExpr(
            "id", "coalesce(to, g) as g", "coalesce(new_size, size) as size", "coalesce(new_cluster, cluster) as cluster",
            "coalesce(leaves, new_leaves) as leaves", "coalesce(density, new_density) as density"))

    held = tree.selected()
    number = {c: k for k, c in enumerate(sorted(set(held.values())))}
    names = spark.createDataFrame([(k, number[c], tree.clusters[c].densest) for k, c in held.items()], "leaves bigint, label int, densest double")
    found = state.join(F.broadcast(names), "leaves", "left").join(grouped.points.select("id", "x"), "id")  # a row per cluster
    own = points.select(F.col(key), F.col(vector).cast("array<double>").alias("x"))
    return own.join(found.select("x", "label", F.least(F.lit(1.0), F.col("density") / F.col("densest")).alias("p")), "x", "left").select(
        key, F.coalesce("label", F.lit(-1)).alias("cluster"), F.when(F.col("label").isNull(), 0.0).otherwise(F.col("p")).alias("probability"))
