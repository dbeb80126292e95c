"""The trie of conversation prefixes: which first turns conversations share, and what sharing saves.

Totals over subtrees are passed up by time-forward processing. The nodes of a shard come sorted from the
deepest level to the highest, and a priority queue holds what children send until their parent's turn.
A shard is a subtree whose nodes have similar numbers of conversations: up to :data:`WIDTH`, up to its
square, and so on. So no level of a shard has more than :data:`WIDTH` nodes, which bounds the queue. The
shards' roots then send their totals to the shards above.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.operators.ordering import ranked
from quarry.session import reliable

WIDTH = 256  # times more conversations pass through the top of a shard than through its lowest nodes
PIECE = 1000  # turns of one conversation that one task adds up
FEW = 500_000  # nodes that are sent to every task rather than shuffled

ROOT = "unhex(repeat('00', 16))"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (1 for the first turn), ``role`` and ``text``, null roles and texts being empty.

    Turns come in the order of ``turn``, nulls first, ties in that of role and text. A repeated row is
    a repeated turn. Rows without a conversation id are left out.
    """
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = ranked(turns, ["conv_id", "turn", "role", "text"], "row")
    first = turns.groupBy("conv_id").agg(F.min("row").alias("first"))
    return turns.join(first, "conv_id").select("conv_id", F.expr("row - first + 1").alias("depth"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn the prefix that it ends and the one before, as 128-bit sums of position-bound hashes.
    Long conversations are added up in pieces, then across the pieces."""
    parts = ("a", "b")
    hashed = turns.select("conv_id", "depth", F.length("text").cast("bigint").alias("chars"), F.expr(f"depth div {PIECE}").alias("piece"),
                          *[F.xxhash64(F.lit(part), "depth", "role", "text").alias(part) for part in parts])
    pieces = hashed.groupBy("conv_id", "piece").agg(*[F.bit_xor(part).alias(part) for part in parts])
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "piece", *[F.coalesce(F.bit_xor(part).over(before), F.lit(0)).alias(f"{part}_before") for part in parts])
    within = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = hashed.select("*", *[F.bit_xor(part).over(within).alias(f"{part}_sum") for part in parts]).join(pieces, ["conv_id", "piece"])
    node = lambda *longs: F.unhex(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in longs]))
    total = [F.col(f"{part}_sum").bitwiseXOR(F.col(f"{part}_before")) for part in parts]
    return sums.select("conv_id", "depth", node(*total).alias("node"), node(*[t.bitwiseXOR(F.col(p)) for t, p in zip(total, parts)]).alias("parent"), "chars")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.limit(FEW + 1).count() <= FEW else table


def _tier(members: Column) -> Column:
    """0 for up to WIDTH conversations, 1 for up to its square, and so on."""
    return F.greatest(F.ceil(F.log(float(WIDTH), members) - 1e-9) - 1, F.lit(0)).cast("int")


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes that come by shard, deepest first and then by id."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1000) for row in zip(*(c.to_pylist() for c in batch.slice(part, 1000).columns)))
    done = []
    for shard, nodes in groupby(rows, key=lambda row: row[0]):
        queue: list[tuple[int, bytes, int, int]] = []  # (-depth, parent, leaves, saved) in the order of the nodes
        for _, depth, node, parent, leaves, saved in nodes:
            while queue and queue[0][:2] == (-depth, node):
                _, _, more_leaves, more_saved = heappop(queue)
                leaves, saved = leaves + more_leaves, saved + more_saved
            if node != shard:
                heappush(queue, (1 - depth, parent, leaves, saved))
            done.append((node, parent, node == shard, leaves, saved))
            if len(done) == 10_000:
                yield _batch(done)
                done = []
    if done:
        yield _batch(done)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"node": pa.binary(), "parent": pa.binary(), "top": pa.bool_(), "n_leaves": pa.int64(), "saved_tokens": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], list(kinds))


def _subtrees(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` of all nodes that several conversations share."""
    shared = nodes.filter("n_convs > 1").withColumn("tier", _tier(F.col("n_convs")))
    busy = _small(shared.filter("tier > 0").select("node", "tier"))
    tops = prefixes.join(busy, "node", "left").groupBy("conv_id", F.coalesce("tier", F.lit(0)).alias("tier")).agg(F.min_by("node", "depth").alias("shard"))
    shared = reliable(shared.join(tops, ["conv_id", "tier"]).select(
        "tier", "shard", "depth", "node", "parent", F.expr("single_leaves + if(n_children = 0, 1, 0)").alias("leaves"), F.expr("(n_convs - 1) * chars").alias("saved")))
    found = None
    for tier in range((shared.agg(F.max("tier")).first()[0] or 0) + 1):
        level = shared.filter(F.col("tier") == tier)
        if found is not None:
            sent = found.filter("top").groupBy(F.col("parent").alias("node")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
            level = level.join(sent, "node", "left").withColumns(
                {"leaves": F.expr("leaves + coalesce(more_leaves, 0)"), "saved": F.expr("saved + coalesce(more_saved, 0)")})
        level = level.select("shard", "depth", "node", "parent", "leaves", "saved").repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
        level = reliable(level.mapInArrow(_totals, "node binary, parent binary, top boolean, n_leaves bigint, saved_tokens bigint"))
        found = level if found is None else found.union(level)
    return found.select("node", "n_leaves", "saved_tokens")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each node's conversations, ascending and separated by commas. A digest reads its
    ids in order, so they are streamed; no list of them is held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for node, members in groupby(rows, key=lambda row: row[0]):
            digest = sha256(str(next(members)[1]).encode())
            for _, conversation in members:
                digest.update(f",{conversation}".encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for every distinct sequence of first turns of ``conversations``, the empty one included.

    Takes the rows that :func:`numbered_turns` takes. ``ids`` may list further conversations, in its
    column ``conv_id``, that have no turns. A node is named by ``conv_id``, the smallest of the conversations that
    start with it, and ``depth``, its number of turns. The other columns are ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (characters of
    last turns that need not be stored again, over the subtree) and ``ends_sha256`` (digest of the ids of the
    conversations that end here).

    Equal conversations share all nodes. Without any conversation there are no rows.
    """
    turns = _prefixes(numbered_turns(conversations))
    known = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"))
    known = (known if ids is None else known.union(ids.select(F.col("conv_id").cast("bigint")))).filter("conv_id is not null").distinct()
    start = known.selectExpr("conv_id", "0L as depth", f"{ROOT} as node", "cast(null as binary) as parent", "0L as chars")
    prefixes = reliable(turns.union(start))

    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"))
    nodes = reliable(nodes)
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single_leaves"))
    nodes = reliable(nodes.join(children, "node", "left").fillna(0, ["n_children", "single_leaves"]))

    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _end_digests(prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id"))
    return nodes.join(parents, "parent", "left").join(_subtrees(nodes, prefixes), "node", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
