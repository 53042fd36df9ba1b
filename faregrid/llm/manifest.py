"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves of a tree per source, and the roots of all sources are the
leaves of one more tree. A parent is the SHA-256 of up to ``FANOUT`` children's
digests. While a parent is hashed, the state of the hash before each child is
kept. To check another version of a row, its parent's state before that child
resumes with the new digest and the siblings to its right; those to the left
are never hashed again.

Trees are worked on in blocks of consecutive nodes, which are ``LEVELS`` levels
high, so a task holds 4,096 nodes at a time, however large a source is. Blocks
are built from the leaves up. Then each block learns the siblings on its way to
the root, from the top down, and proves its rows. Hash states do not outlive a
task: above a block they are made once more from the siblings to the left, and
resumed for each of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from faregrid.llm.texts import stored
from faregrid.session import new_run_dir

FANOUT = 16
LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Siblings before and after a node, as joined digests, for each level from its own up.
PATH = "array<struct<before: string, after: string>>"
PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of all fields: ``-`` for null, else the length in bytes, a colon and the value."""
    def part(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


class Block:
    """The tree over the digests of a block, with the hash state before every child."""

    def __init__(self, digests: list[str], levels: int) -> None:
        self.levels, self.states = [digests], []
        for _ in range(levels):
            states, parents = [], []
            for first in range(0, len(digests), FANOUT):
                state = sha256()
                for digest in digests[first:first + FANOUT]:
                    states.append(state.copy())
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.states.append(states)
            self.levels.append(digests := parents)

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, place: int) -> list[tuple[str, str]]:
        """Digests before and after a leaf and each of its ancestors among their siblings, joined."""
        found = []
        for nodes in self.levels[:-1]:
            first = place - place % FANOUT
            found.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + FANOUT])))
            place //= FANOUT
        return found

    def fold(self, place: int, digest: str, siblings: list[tuple[str, str]]) -> str:
        """The block's root if the leaf at ``place`` had another digest."""
        for states, (_, after) in zip(self.states, siblings):
            state = states[place].copy()
            state.update((digest + after).encode())
            digest, place = state.hexdigest(), place // FANOUT
        return digest


def levels_of(nodes: int, height: int) -> int:
    """Levels that a block rises, ``height`` at most, in a tree which has ``nodes`` nodes at its foot."""
    levels = 0
    while nodes > 1 and levels < height:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``place`` (from 0 within their ``tree``) and ``nodes`` (of their tree), in an order given by columns.

    Rows are sorted over all tasks; only one count per task and tree is added up.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("row", F.monotonically_increasing_id()), folder, "sorted")
    # The upper bits of a row's number are those of its task.
    placed = placed.withColumn("task", F.shiftright("row", 33))
    runs = placed.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    before = F.expr("sum(rows) OVER (PARTITION BY tree ORDER BY task)") - F.col("rows")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"),
                       F.expr("sum(rows) OVER (PARTITION BY tree)").alias("nodes"))
    return placed.join(runs, ["tree", "task"]).select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "nodes")


def _blocks(nodes: DataFrame, height: int, folder: str, name: str) -> DataFrame:
    """``(tree, block, nodes, items, root)`` for every block of ``nodes(tree, place, nodes, digest, ...)``."""
    others = [column for column in nodes.columns if column not in ("tree", "place", "nodes")]
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT**height).alias("block"), "nodes").agg(
        F.array_sort(F.collect_list(F.struct("place", *others))).alias("items"))

    def root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("nodes").to_pylist()
            roots = [Block(items.field("digest").to_pylist(), levels_of(count, height)).root
                     for items, count in zip(_lists(batch.column("items")), counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.string())], [*batch.schema.names, "root"])

    return stored(grouped.mapInArrow(root, StructType([*grouped.schema, StructField("root", StringType())])), folder, name)


def _lists(column: pa.ListArray) -> Iterator[pa.StructArray]:
    return (column[n].values for n in range(len(column)))


def _grow(nodes: DataFrame, height: int, folder: str) -> list[DataFrame]:
    """Blocks of all trees, one table per ``height`` levels, from the foot up. The last holds the root of every tree."""
    stages = []
    while True:
        stages.append(_blocks(nodes, height, folder, f"blocks-{len(stages)}"))
        if stages[-1].filter(F.col("nodes") > FANOUT**height).isEmpty():
            return stages
        # A tree that has reached its root goes on as a single node, which stays as it is.
        nodes = stages[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / FANOUT**height).alias("nodes"),
                                  F.col("root").alias("digest"))


def _descend(stages: list[DataFrame], height: int, paths: DataFrame, columns: str, read: Callable) -> DataFrame:
    """Rows that ``read(block, items, path, subroot)`` makes of the blocks at the foot.

    ``paths(tree, subroot, path)`` starts at the roots of the trees; every
    stage adds the siblings within its blocks.
    """
    paths = paths.withColumn("block", F.lit(0).cast("long"))
    for stage in reversed(stages):
        at_foot = stage is stages[0]
        joined = stage.join(paths, ["tree", "block"]).select("tree", "nodes", "items", "subroot", "path")
        schema = StructType.fromDDL(columns) if at_foot else StructType(
            [paths.schema["tree"], paths.schema["subroot"], paths.schema["path"], StructField("block", LongType())])

        def run(batches: Iterator[pa.RecordBatch], at_foot: bool = at_foot) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for n, items in enumerate(_lists(batch.column("items"))):
                    block = Block(items.field("digest").to_pylist(), levels_of(batch.column("nodes")[n].as_py(), height))
                    path, subroot = batch.column("path")[n].as_py(), batch.column("subroot")[n].as_py()
                    if at_foot:
                        yield read(block, items, path, subroot)
                        continue
                    for first in range(0, len(items), FANOUT):
                        part = range(first, min(first + FANOUT, len(items)))
                        found = [[dict(zip(("before", "after"), pair)) for pair in block.siblings(k)] + path for k in part]
                        tree = batch.column("tree").take(pa.array([n] * len(part)))
                        yield pa.RecordBatch.from_arrays(
                            [tree, pa.array([subroot] * len(part), pa.string()), pa.array(found, batch.column("path").type),
                             items.field("place").slice(first, len(part))], ["tree", "subroot", "path", "block"])

        paths = joined.mapInArrow(run, schema)
    return paths


def _prove(block: Block, items: pa.StructArray, path: list[dict], subroot: str | None) -> pa.RecordBatch:
    """Proof and folded root of every row of a block at the foot of a source's tree."""
    above = "".join(level["before"] + level["after"] for level in path).encode()
    resumed = [(sha256(level["before"].encode()), level["after"]) for level in path]
    proofs, folded = [], []
    for place, received in enumerate(items.field("received").to_pylist()):
        siblings = block.siblings(place)
        proofs.append(sha256("".join(before + after for before, after in siblings).encode() + above).hexdigest())
        digest = block.fold(place, received, siblings)
        for state, after in resumed:
            state = state.copy()
            state.update((digest + after).encode())
            digest = state.hexdigest()
        folded.append(digest)
    return pa.RecordBatch.from_arrays(
        [items.field("doc_id"), items.field("digest"), pa.array([subroot] * len(items), pa.string()),
         pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
        ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def prove_rows(documents: DataFrame, received: Column | None = None, height: int = LEVELS) -> DataFrame:
    """The manifest's digests of every row, and whether the row as received still belongs to it.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the row's source), ``root``
    (of the dataset), ``proof_sha256`` (a digest of all siblings on the way to
    the root), ``folded_root`` (the root that the received row leads to) and
    ``verified`` (whether it is the true one). Without ``received``, a column
    with the texts to check, the rows are checked against themselves.

    Blocks are ``height`` levels high; the digests do not depend on it.
    A row's digest covers ``FIELDS``; other columns are not read. Rows stand in
    order of id within their source, null first; rows that share an id by
    digest. Repeated rows are leaves of their own, a null source is a source,
    and an empty table gives no rows.
    """
    folder = new_run_dir(documents.sparkSession, "manifest")
    changed = [received if field == "text" and received is not None else field for field in FIELDS]
    leaves = documents.select(F.struct("source").alias("tree"), "doc_id", record_digest(*FIELDS).alias("digest"),
                              record_digest(*changed).alias("received"))
    sources = _grow(_numbered(leaves, ["doc_id", "digest", "received"], f"{folder}/rows"), height, f"{folder}/rows")
    subroots = sources[-1].select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    top = _grow(_numbered(subroots, ["source"], f"{folder}/sources"), height, f"{folder}/sources")
    root = top[-1].select("root").first()

    def to_source(block: Block, items: pa.StructArray, path: list[dict], _: str | None) -> pa.RecordBatch:
        found = [[dict(zip(("before", "after"), pair)) for pair in block.siblings(k)] + path for k in range(len(items))]
        return pa.RecordBatch.from_arrays([items.field("source"), items.field("digest"), pa.array(found, PATH_TYPE)],
                                          ["tree", "subroot", "path"])

    at_root = top[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    tree = f"tree {leaves.schema['tree'].dataType.simpleString()}"
    paths = stored(_descend(top, height, at_root, f"{tree}, subroot string, path {PATH}", to_source), folder, "paths")
    proved = _descend(sources, height, paths, f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, "
                      "proof_sha256 string, folded_root string", _prove)
    true_root = F.lit(root["root"] if root else None).cast("string")
    return proved.select("doc_id", "leaf", "subroot", true_root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == true_root).alias("verified"))
