"""Near-duplicate documents by a chosen-path set similarity join.

Each document is its set of distinct five-word shingles. A forest of trees splits the documents by
chosen minwise values, so that similar sets tend to follow the same paths; the members of a small
node are compared with one another and links are confirmed on the full shingle sets.

Groups of copies of any size stay cheap. Equal sets are one vertex from the start. In a large node
every member is first compared with the node's most central members only. Those that link with one of
them leave all large nodes; what remains is split further. Once the groups are known, those that left
are compared with all members of their nodes that are in another group or in none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.components import connected_components
from quarry.llm.hashing import mix, shingle_sets, text_slices, word_hashes
from quarry.llm.rows import BROADCAST_ROWS, row_key, without_rows
from quarry.session import reliable

SHINGLE_WORDS = 5
MIN_PERCENT = 75
TREES = 5  # each finds a pair at the threshold with probability of about 0.9
BRANCHES = 2  # chosen coordinates at the root of a tree, and at most below
SKETCH = 192  # minwise values kept per document, one byte each
LEAF = 64  # members compared exhaustively
BLOCK = 256  # members of a large node that are compared with as many others at a time
PIVOTS = 8
MAYBE = 0.625  # estimated similarity: 4 deviations under the threshold
MAX_DEPTH = 12
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set key, first-level paths and sketch of every document."""
    for batch in batches:
        ids = batch.column(0)
        for row, end, data, offsets in text_slices(batch.column(1)):
            items, first = shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)
            sizes = np.diff(first)
            filled = np.flatnonzero(sizes)
            keys = np.zeros(end - row, np.uint64)
            mins = np.zeros((end - row, SKETCH), np.uint64)
            if len(filled):
                at = first[:-1][filled]
                keys[filled] = mix(np.add.reduceat(items, at)) ^ np.bitwise_xor.reduceat(mix(items * _MULTIPLIERS[0]), at)
                for k, by in enumerate(_MULTIPLIERS):
                    mins[filled, k] = np.minimum.reduceat(items * by, at)
            mins = mix(mins)
            coordinates = np.arange(TREES * BRANCHES)
            paths = mix(mins[:, coordinates] + (coordinates // BRANCHES + 1).astype(np.uint64) * _MULTIPLIERS[coordinates])
            sketch = (mins >> np.uint64(56)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                ids.slice(row, end - row), pa.array(sizes), pa.array(keys.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, paths.size + 1, paths.shape[1], dtype=np.int32), paths.view(np.int64).ravel()),
                pa.array([s.tobytes() for s in sketch], pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "paths", "sketch"])


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _pairs_in_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all members of each node; rows arrive sorted by ``path``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        path = table["path"].to_numpy()
        cut = int(np.searchsorted(path, path[-1])) if len(path) else 0
        rest = table.slice(cut)
        yield from _compare(table.slice(0, cut))
    if rest is not None:
        yield from _compare(rest)


def _compare(nodes: pa.Table) -> Iterator[pa.RecordBatch]:
    if not nodes.num_rows:
        return
    path, ids, sketch = nodes["path"].to_numpy(), nodes["id"].to_numpy(), _sketches(nodes["sketch"])
    for step in range(1, len(path)):
        at = np.flatnonzero(path[step:] == path[:-step])
        if not len(at):
            break
        alike = (sketch[at] == sketch[at + step]).mean(axis=1)
        at, alike = at[alike >= MAYBE], alike[alike >= MAYBE]
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[at + step]), pa.array(alike)], ["a", "b", "alike"])


def _against_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of each member of a large node to the node's pivots, by their sketches.

    ``central`` is the sum, ``near`` the other pivots that may be alike, best first. A pivot has met all members here.
    """
    for batch in batches:
        sketch = _sketches(batch.column("sketch"))
        ids, alike, others = batch.column("id").to_numpy(), [], []
        for k in range(PIVOTS):
            pivot = batch.column(f"pivot{k}")
            other = pc.fill_null(pivot.field("sketch"), bytes(SKETCH))
            alike.append(np.where(pivot.is_valid(), (_sketches(other) == sketch).mean(axis=1), 0))
            others.append(pc.fill_null(pivot.field("id"), 0).to_numpy())
        alike, others = np.stack(alike, 1), np.stack(others, 1)
        apart = np.where(others == ids[:, None], 0, alike)
        order = np.argsort(-apart, axis=1, kind="stable")
        apart, near = np.take_along_axis(apart, order, axis=1), np.take_along_axis(others, order, axis=1)
        offsets = np.concatenate([[0], (apart >= MAYBE).sum(axis=1).cumsum()]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            *(batch.column(c) for c in ("path", "id", "sketch")), pa.array(alike.sum(axis=1)), pa.array((others == ids[:, None]).any(axis=1)),
            pa.ListArray.from_arrays(offsets, near[apart >= MAYBE]), pa.ListArray.from_arrays(offsets, apart[apart >= MAYBE]),
        ], ["path", "id", "sketch", "central", "pivot", "near", "alike"])


def _children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send the members of a node down its chosen coordinates: one, and a second in one node of
    three, so that a pair at the threshold is neither lost nor multiplied on the way."""
    for batch in batches:
        path = batch.column("path").to_numpy().view(np.uint64)
        sketch = _sketches(batch.column("sketch"))
        for k in range(BRANCHES):
            turn = mix(path + _MULTIPLIERS[k])
            chosen = (turn % np.uint64(SKETCH)).astype(np.int64)
            value = sketch[np.arange(len(path)), chosen].astype(np.uint64)
            below = mix(turn ^ (value + np.uint64(1)) * _MULTIPLIERS[0])
            rows = pa.RecordBatch.from_arrays([pa.array(below.view(np.int64)), batch.column("id"), batch.column("sketch")], ["path", "id", "sketch"])
            yield rows if k == 0 else rows.filter(pa.array(turn >> np.uint64(32) & np.uint64(0xFFFF) < 0x5555))


def _compare_nodes(members: DataFrame) -> DataFrame:
    return members.repartition("path").sortWithinPartitions("path").mapInArrow(_pairs_in_nodes, "a bigint, b bigint, alike double")


def _with_pivots(members: DataFrame, choose: list[Column]) -> DataFrame:
    """Members of large nodes with their similarity to the pivots that ``choose`` picks per node."""
    pivots = members.groupBy("path").agg(*(pivot.alias(f"pivot{k}") for k, pivot in enumerate(choose)))
    return members.select("path", "id", "sketch").join(pivots, "path").mapInArrow(
        _against_pivots, "path bigint, id bigint, sketch binary, central double, pivot boolean, near array<bigint>, alike array<double>")


def _candidates(vertices: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs of documents whose sketches look similar, from all nodes of the forest; the members of its large
    nodes; and links of those that ``left`` such nodes after they were compared with the pivots only."""
    nodes = vertices.select(F.explode("paths").alias("path"), "id")
    shared = nodes.groupBy("path").count().filter("count > 1")
    members = reliable(nodes.join(shared, "path").join(vertices.select("id", "sketch"), "id"))
    found = []
    links, crowded = vertices.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0), members.select("path", "id", "sketch", F.lit(False).alias("left")).limit(0)
    for depth in range(MAX_DEPTH + 1):
        found.append(_compare_nodes(members.filter(F.col("count") <= LEAF).select("path", "id", "sketch")))
        large = members.filter(F.col("count") > LEAF).drop("count")
        if large.isEmpty():
            break
        if depth == MAX_DEPTH:
            found.append(_compare_in_blocks(members.filter(F.col("count") > LEAF)))
            break
        # compare with any members first, to find the central ones: a copy is closest to what it was copied from
        by_chance = [F.min_by(F.struct("id", "sketch"), F.xxhash64("id", F.lit(depth * PIVOTS + k))) for k in range(PIVOTS)]
        placed = reliable(_with_pivots(large, by_chance).select("path", "id", "sketch", "central"))
        most_central = [F.max_by(F.struct("id", "sketch"), F.when(F.pmod(F.xxhash64("id"), F.lit(PIVOTS)) == k, F.col("central")))
                        for k in range(PIVOTS)]
        compared = reliable(_with_pivots(placed, most_central))
        if depth == 0:  # all large groups meet here: members that link with their best pivot wait for the groups
            closest = compared.filter("size(near) > 0").groupBy(F.col("id").alias("a")).agg(F.max_by(F.col("near")[0], F.col("alike")[0]).alias("b"))
            links = reliable(_confirmed(closest, texts))
            compared = reliable(compared.join(links.select(F.col("a").alias("id"), F.lit(True).alias("left")), "id", "left").fillna(False, ["left"]))
            crowded = compared.select("path", "id", "sketch", "left")
            compared = compared.filter("not left")
        found.append(compared.select(F.col("id").alias("a"), F.inline(F.arrays_zip("near", "alike"))).toDF("a", "b", "alike"))
        below = reliable(compared.filter("not pivot").select("path", "id", "sketch").mapInArrow(
            _children, "path bigint, id bigint, sketch binary").distinct())
        members = reliable(below.join(below.groupBy("path").count().filter("count > 1"), "path"))
    pairs = reduce(DataFrame.union, found)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "alike").groupBy("a", "b").agg(F.max("alike").alias("alike"))
    return pairs, crowded, links


def _compare_blocks(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[pa.RecordBatch]:
    """Similar pairs of different groups between two blocks: all, or the best of each member."""
    for batch in batches:
        for row in range(batch.num_rows):
            (a, group_a, mine), (b, group_b, other) = (
                (block.field("id").to_numpy(), block.field("component").to_numpy(), _sketches(block.field("sketch")))
                for block in (batch.column(side)[row].values for side in (0, 1)))
            equal = np.zeros((len(a), len(b)), np.uint8)
            for k in range(SKETCH):
                equal += mine[:, k, None] == other[None, :, k]
            equal[group_a[:, None] == group_b] = 0
            near = equal >= MAYBE * SKETCH
            if not every:
                best = np.zeros_like(near)
                best[np.arange(len(a)), equal.argmax(1)] = True
                best[equal.argmax(0), np.arange(len(b))] = True
                near &= best
            i, j = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a[i], b[j])), pa.array(np.maximum(a[i], b[j]))], ["a", "b"])


def _between_groups(crowded: DataFrame, groups: DataFrame, every: bool) -> DataFrame:
    """Similar pairs of members of a large node that are in different groups, if one of the two left it.

    Large groups have blocks of their own, so that no group is compared with itself."""
    members = crowded.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("path", "component", "left").count().groupBy("path", "component").agg(
        F.sum("count").alias("n"), F.sum(F.when(F.col("left"), F.col("count")).otherwise(0)).alias("n_left"))
    mixed = sizes.groupBy("path").agg(F.count("*").alias("groups"), F.sum("n").alias("total"), F.sum("n_left").alias("gone"))
    sizes = sizes.join(mixed.filter("groups > 1 and gone > 0").select("path", "total"), "path")
    own = F.col("n") >= LEAF
    blocks = members.join(sizes, ["path", "component"]).select(
        "path", F.when(own, 2).otherwise(F.col("left").cast("int")).alias("kind"), F.when(own, F.col("component")).otherwise(0).alias("of"),
        F.pmod(F.xxhash64("id"), F.ceil(F.when(own, F.col("n")).otherwise(F.col("total")) / BLOCK)).alias("part"),
        F.struct("id", "component", "sketch").alias("member"))
    blocks = reliable(blocks.groupBy("path", "kind", "of", "part").agg(F.collect_list("member").alias("members")).select(
        "path", F.struct("kind", "of", "part").alias("block"), "members"))
    a, b = (blocks.select("path", F.col("block").alias(f"block_{side}"), F.col("members").alias(side)) for side in "ab")
    # members that stayed meet one another further down the tree
    met = a.join(b, "path").filter("block_a <= block_b and block_b.kind > 0").filter(
        "block_b.kind < 2 or block_a.kind < 2 or block_a.of <> block_b.of")
    return met.repartition("path", "block_a", "block_b").select("a", "b").mapInArrow(
        partial(_compare_blocks, every=every), "a bigint, b bigint").distinct()


def _compare_in_blocks(members: DataFrame) -> DataFrame:
    """Compare all members of nodes that no split made small, a pair of blocks at a time."""
    blocks = F.ceil(F.col("count") / (LEAF // 2))
    own = F.pmod(F.xxhash64("id"), blocks)
    return _compare_nodes(
        members.withColumn("blocks", blocks).withColumn("own", own)
        .select("path", "id", "sketch", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other")).alias("path"), "id", "sketch"))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(texts):
        items, first = shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)
        yield from np.split(items, first[1:-1])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts whose full shingle sets reach the threshold."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            keep = []
            for mine, other in zip(_sets(part["mine"]), _sets(part["other"])):
                common = len(np.intersect1d(mine, other, assume_unique=True))
                keep.append(100 * common >= MIN_PERCENT * (len(mine) + len(other) - common))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold. Texts travel rather than sets, which are larger and
    can't be compressed, and only those of documents in a pair."""
    pairs = reliable(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = texts.join(F.broadcast(ids) if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else ids, "doc_id", "left_semi")
    met = pairs.join(texts.toDF("a", "mine"), "a").join(texts.toDF("b", "other"), "b")
    return met.select("a", "b", "mine", "other").mapInArrow(_linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least 75% of their distinct five-word shingles.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether this row's id is that smallest id).

    Words are runs of anything but ASCII white space, A-Z count as a-z, and a text of fewer than
    five words has its whole sequence as its only shingle. A null, empty or blank text is linked
    with nothing. Rows that repeat an id each get the group of their own text. A row without an id is
    in no group: its ``component_id`` is null and it is kept.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    described = reliable(texts.mapInArrow(
        _describe, "doc_id bigint, n_shingles bigint, set_key bigint, paths array<bigint>, sketch binary"))
    named = described.filter("doc_id is not null and n_shingles > 0")
    classes = reliable(named.groupBy("n_shingles", "set_key").agg(
        F.min("doc_id").alias("id"), F.any_value("paths").alias("paths"), F.any_value("sketch").alias("sketch")))
    pairs, crowded, held = _candidates(classes, texts)
    pairs = reliable(pairs.filter("a <> b"))

    # most pairs lie inside a group that each member's best pair already holds together
    best = pairs.groupBy("b").agg(F.max_by("a", "alike").alias("a")).select("a", "b")
    links = reliable(_confirmed(best, texts).union(held))
    groups = connected_components(links)
    across = (pairs.join(best, ["a", "b"], "left_anti")
              .join(groups.select(F.col("id").alias("a"), F.col("component").alias("group_a")), "a", "left")
              .join(groups.select(F.col("id").alias("b"), F.col("component").alias("group_b")), "b", "left")
              .filter(~F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))).select("a", "b"))
    across = across.union(_between_groups(crowded, groups, every=False)).distinct()
    links = reliable(links.union(_confirmed(across, texts)))
    groups = connected_components(links)
    last = reliable(_confirmed(_between_groups(crowded, groups, every=True), texts))
    if not last.isEmpty():
        groups = connected_components(links.union(last))
    classes = classes.select("n_shingles", "set_key", "id").join(groups, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return described.select("doc_id", "n_shingles", "set_key").join(classes, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all columns."""
    gone = near_duplicates(docs, id_col, text_col).filter("not kept").select("doc_id")
    keys = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), row_key(id_col, text_col).alias("key"))
    return without_rows(docs, keys.join(gone, "doc_id", "left_semi").select("key"), id_col, text_col)
