"""A Merkle manifest of a table of documents, and checks of received texts against it.

Every document is a leaf. The leaves of a source form a tree of runs of three, and the sources' roots
form another one up to the root of the table. Both are cut into aligned blocks of :data:`LEVELS` levels,
so a task holds one block, whatever the size of a source.

A received text is checked by the version of the tree that it gives: a new leaf and copies of its
ancestors, which share every other node with the original. Within a block the copies are made in
memory. Above it they follow the siblings that the block's top has in the upper blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.operators.ordering import ranked
from quarry.session import reliable

ARITY = 3
LEVELS = 6  # levels of a block, which has up to 729 nodes
CHUNK = 100_000  # rows of one source that meet its summary in one task
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Node = tuple[str, tuple]  # digest and children
SIDES = "path array<struct<left:string,right:string>>"
ROW = f"tree bigint, at bigint, size bigint, doc_id bigint, digest string, received string, subroot string, {SIDES}"


def leaf_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined(nodes: Iterable[Node]) -> Node:
    nodes = tuple(nodes)
    return sha256("".join(digest for digest, _ in nodes).encode()).hexdigest(), nodes


def height(size: int, most: int) -> int:
    """Levels above the nodes of a block, ``most`` or fewer, in a tree that has ``size`` of them."""
    return next((level for level in range(most) if ARITY**level >= size), most)


def grown(digests: Iterable[str], levels: int) -> Node:
    """The tree over at most ``ARITY ** levels`` digests. Its top is ``levels`` above them."""
    nodes = [(digest, ()) for digest in digests]
    for _ in range(levels):
        nodes = [joined(nodes[k:k + ARITY]) for k in range(0, len(nodes), ARITY)]
    return nodes[0]


def version(top: Node, at: int, level: int, digest: str) -> Node:
    """The tree with another leaf: copies the leaf's ancestors and shares all other nodes."""
    if not level:
        return digest, ()
    child, at = divmod(at, ARITY ** (level - 1))
    return joined((*top[1][:child], version(top[1][child], at, level - 1, digest), *top[1][child + 1:]))


def siblings(top: Node, at: int, level: int) -> list[dict[str, str]]:
    """Digests to the left and right of a leaf and its ancestors below ``top``, from the leaf up."""
    found = []
    while level:
        level -= 1
        child, at = divmod(at, ARITY**level)
        side = lambda nodes: "".join(digest for digest, _ in nodes)
        found.append({"left": side(top[1][:child]), "right": side(top[1][child + 1:])})
        top = top[1][child]
    return found[::-1]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1000) for row in batch.slice(part, 1000).to_pylist())
    for key, block in groupby(rows, key=lambda row: (row["tree"], row["block"])):
        yield key, list(block)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of every block, as a node of the tree above."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, block), rows in _blocks(batches):
            size = rows[0]["size"]
            top, _ = grown((row["digest"] for row in rows), height(size, levels))
            yield pa.RecordBatch.from_pydict({"tree": [tree], "at": [block], "size": [-(-size // ARITY**levels)], "digest": [top]})

    placed = nodes.select("tree", F.expr(f"at div {ARITY**levels}").alias("block"), "at", "size", "digest")
    return _in_blocks(placed).mapInArrow(run, "tree bigint, at bigint, size bigint, digest string")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the block tops above them, up to one node for each tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        tiers.append(reliable(_tops(tiers[-1], levels)))
    return tiers


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Every node with its siblings up to the root. ``above`` holds those of the blocks' tops."""
    names = [field.split()[0] for field in ROW.split(", ")]
    schema = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in (f.split() for f in ROW.split(", ")[:-1])]
                       + [("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (upper, *rows) in _blocks(batches):
            high = height(rows[0]["size"], levels)
            top = grown((row["digest"] for row in rows), high)
            for row in rows:
                at = row["at"] % ARITY**levels
                row["path"] = siblings(top, at, high) + upper["path"]
                row["subroot"] = upper["subroot"]
                if row["received"]:
                    row["received"], _ = version(top, at, high, row["received"])
                    for side in upper["path"]:
                        row["received"] = sha256((side["left"] + row["received"] + side["right"]).encode()).hexdigest()
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    filled = lambda some: some.select(*[F.col(n) if n in some.columns else F.lit(None).cast(k).alias(n) for n, k in (f.split(" ", 1) for f in ROW.split(", "))])
    below = filled(nodes).withColumn("block", F.expr(f"at div {ARITY**levels}"))
    upper = filled(above).withColumn("block", F.col("at")).withColumn("at", F.lit(-1).cast("bigint"))
    return _in_blocks(below.unionByName(upper)).mapInArrow(run, ROW).select(names)


def verified_documents(docs: DataFrame, received_col: str = "received", fields: Sequence[str] = FIELDS, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs``, and what the text in ``received_col`` would make of its root.

    ``fields`` names the id, the source, and further columns, the text last. Returns for each row
    ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``path`` (the digests to the left and
    right of the leaf and of each ancestor, from the leaf up) and ``received_root``, which equals ``root`` if the
    received text is the original one.

    Sources and ids ascend, nulls first; rows that share both are ordered by leaf. A null field differs
    from an empty one. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    key, source, *rest, text = fields
    leaves = docs.select(
        F.col(key).cast("bigint").alias("doc_id"), F.col(source).alias("source"),
        leaf_digest(fields).alias("digest"), leaf_digest([key, source, *rest, received_col]).alias("received"))
    leaves = ranked(leaves, ["source", "doc_id", "digest"], "row").withColumn("chunk", F.expr(f"row div {CHUNK}"))
    sources = leaves.groupBy("source").agg(F.min("row").alias("tree"), F.count("*").alias("size")).withColumn(
        "chunk", F.explode(F.expr(f"sequence(tree div {CHUNK}, (tree + size - 1) div {CHUNK})")))
    placed = leaves.alias("l").join(sources.alias("s"), F.expr("l.source <=> s.source and l.chunk = s.chunk"))
    trees = _tiers(reliable(placed.select("tree", F.expr("row - tree").alias("at"), "size", "doc_id", "digest", "received")), levels)

    subroots = ranked(trees[-1].select("tree", F.col("digest").alias("subroot")), ["tree"], "row")
    upper = _tiers(reliable(subroots.select(
        F.lit(0).cast("bigint").alias("tree"), F.expr("row - 1").alias("at"), F.lit(subroots.count()).cast("bigint").alias("size"),
        F.col("tree").alias("doc_id"), F.col("subroot").alias("digest"))), levels)
    top = upper[-1].first()
    if top is None:
        return docs.sparkSession.createDataFrame([], f"doc_id bigint, leaf string, subroot string, root string, {SIDES}, received_root string")

    paths = upper[-1].select("tree", "at", "doc_id" if len(upper) == 1 else F.lit(None).cast("bigint").alias("doc_id"), "digest", F.expr(
        "cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    for nodes in upper[-2::-1]:
        paths = reliable(_paths(nodes, paths, levels))
    paths = paths.select(F.col("doc_id").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.col("digest").alias("subroot"), "path")
    for nodes in trees[-2:0:-1]:
        paths = reliable(_paths(nodes, paths, levels))
    return _paths(trees[0], paths, levels).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(top["digest"]).alias("root"), "path", F.col("received").alias("received_root"))


def proof_digests(docs: DataFrame, received_col: str = "received", levels: int = LEVELS) -> DataFrame:
    """:func:`verified_documents` with each path as one digest (``proof_sha256``) and a verdict (``verified``)."""
    checked = verified_documents(docs, received_col, levels=levels)
    proof = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                          F.col("received_root").alias("folded_root"), (F.col("received_root") == F.col("root")).alias("verified"))
