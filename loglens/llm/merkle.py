"""A Merkle manifest of a data set: one root digest that vouches for every row.

Rows are leaves of one tree for each group, in ascending order of their ids, and
the groups' roots are leaves of a last tree.  Three neighbours at a time become
one digest.  A row is checked with the digests of its neighbours on the way to
the root.

No row is sorted to find its place.  Each group keeps its ids as bitmaps with
counts of the ids before them, and an id's rank in them is its place.  Tasks then
fill arrays of slots by place and reduce several levels of a tree at once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators import with_position
from loglens.session import save_for_reuse

FAN = 3
#: Levels that a task reduces, so it holds 3^7 slots.
LEVELS = 7

#: Ids of one bitmap, as in Spark's bitmap functions, and bytes counted as one entry of its directory.
CHUNK = 1 << 15
PART_BYTES = 512


def leaf_digest(*fields: Column) -> Column:
    """Lower-case hex SHA-256 of the fields: ``-`` for null, else UTF-8 byte count, ``:`` and value."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def reduce_slots(slots: list[str], levels: int) -> list[list[str]]:
    """The nodes of every level, from ``slots`` up."""
    out = [slots]
    for _ in range(levels):
        out.append([digest("".join(out[-1][i:i + FAN])) for i in range(0, len(out[-1]), FAN)])
    return out


def neighbours(levels: list[list[str]], slot: int) -> list[str]:
    """Digests to the left and to the right of a node's way up, in turn."""
    path = []
    for nodes in levels[:-1]:
        first = slot - slot % FAN
        path += ["".join(nodes[first:slot]), "".join(nodes[slot + 1:first + FAN])]
        slot //= FAN
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that follows from a node and its neighbours."""
    for left, right in zip(path[::2], path[1::2]):
        node = digest(left + node + right)
    return node


def with_rank(rows: DataFrame) -> DataFrame:
    """Add ``place``, the number of smaller ids in the same tree, and ``size``, the tree's number of ids.

    ``rows`` holds each ``tree`` and ``id`` once.  A null id is the smallest.
    """
    chunk = F.coalesce(F.shiftright("id", 15), F.lit(-(1 << 48) - 1))
    placed = rows.withColumn("chunk", chunk).withColumn(
        "bit", F.coalesce(F.col("id").bitwiseAND(F.lit(CHUNK - 1).cast("long")), F.lit(0).cast("long")))
    bitmaps, _ = save_for_reuse(placed.groupBy("tree", "chunk").agg(F.bitmap_construct_agg("bit").alias("bits")), "id-bitmaps")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    offsets = bitmaps.select("tree", "chunk", F.bitmap_count("bits").alias("n")).select(
        "tree", "chunk", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    head = lambda length: F.bitmap_count(F.substring("bits", F.lit(1), length))
    counts = F.array(*[head(F.lit(at)) for at in range(0, CHUNK // 8, PART_BYTES)])
    directory = bitmaps.join(offsets, ["tree", "chunk"]).withColumn("counts", counts)
    byte, part = F.expr("cast(bit div 8 as int)"), F.expr(f"cast(bit div {8 * PART_BYTES} as int)")
    last = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    rank = (F.col("before") + F.get("counts", part)
            + F.bitmap_count(F.substring("bits", part * PART_BYTES + 1, byte - part * PART_BYTES))
            + F.bit_count(last.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int)) - 1"))))
    return placed.join(directory, ["tree", "chunk"]).select(*rows.columns, rank.alias("place"), "size")


_NODES = "tree string, place long, size long, node string"


def _block(most: int) -> Column:
    return F.expr(f"place div {FAN ** most}").alias("block")


def _slots(rows: pa.Table, most: int) -> tuple[list[int], list[list[str]]]:
    """The places of a block's rows in its array of slots, and up to ``most`` levels above them."""
    at = [x % FAN ** most for x in rows.column("place").to_pylist()]
    slots = [""] * len(at)
    for place, node in zip(at, rows.column("node").to_pylist()):
        slots[place] = node
    return at, reduce_slots(slots, min(most, height(rows.column("size")[0].as_py())))


def _stages(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and what remains of them after every ``most`` levels, up to one node for each tree."""
    width = FAN ** most

    def reduce(rows: pa.Table) -> pa.Table:
        _, levels = _slots(rows, most)
        first = rows.slice(0, 1).to_pylist()[0]
        return pa.table({"tree": [first["tree"]], "place": [first["place"] // width],
                         "size": [-(-first["size"] // width)], "node": levels[-1]})

    largest, stages = nodes.agg(F.max("size")).first()[0] or 0, [nodes]
    while largest > 1 or len(stages) == 1:
        above = stages[-1].select("tree", "place", "size", "node").groupBy("tree", _block(most)).applyInArrow(reduce, _NODES)
        stages.append(save_for_reuse(above, "tree-nodes")[0])
        largest = -(-largest // width)
    return stages


def _with_paths(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """Every node's ``path`` through its block and then that of the node ``above`` it."""

    def extend(rows: pa.Table, parents: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"tree": pa.array([], pa.string()), "place": pa.array([], pa.int64()),
                             "path": pa.array([], pa.list_(pa.string()))})
        at, levels = _slots(rows, most)
        upper = parents.column("path")[0].as_py()
        return pa.table({"tree": rows.column("tree"), "place": rows.column("place"),
                         "path": pa.array([neighbours(levels, x) + upper for x in at], pa.list_(pa.string()))})

    return nodes.select("tree", "place", "size", "node", _block(most)).groupBy("tree", "block").cogroup(
        above.select("tree", F.col("place").alias("block"), "path").groupBy("tree", "block")).applyInArrow(
        extend, "tree string, place long, path array<string>")


def _ways_up(stages: list[DataFrame], top: DataFrame, most: int) -> DataFrame:
    """``path`` to the root for the nodes of the second stage, given those of the last."""
    for nodes in stages[-2:0:-1]:
        top = _with_paths(nodes, top, most)
    return top


def check_against_manifest(rows: DataFrame, most: int = LEVELS) -> DataFrame:
    """Build the manifest over ``rows`` and check what is offered for each row against it.

    ``rows``: ``group`` (string), ``id`` (long), ``leaf`` (digest of the row) and
    ``offered`` (digest of what is to be checked, null where it is the row
    itself).  Groups are ordered by their UTF-8 bytes, a null group first.

    Returns one row for each input row: ``group``, ``id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (digest of all neighbours on the way
    to the root), ``folded_root`` and ``verified``.  Rows that share group and id
    have one place, as have those without an id: the smallest digest takes it,
    all of them come back with it, and none is verified if they differ.  Tasks
    reduce ``most`` levels at a time.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    entries = rows.withColumn("tree", tree).groupBy("tree", "id").agg(
        F.min("leaf").alias("node"), F.min(F.struct("leaf", "offered")).getField("offered").alias("offered"),
        (F.min("leaf") == F.max("leaf")).alias("alike"), F.count("*").alias("copies"))
    entries, _ = save_for_reuse(entries, "tree-entries")
    leaves, _ = save_for_reuse(with_rank(entries), "tree-leaves")

    # The groups' roots are the leaves of the last tree.
    stages = _stages(leaves, most)
    ordered, _ = save_for_reuse(with_position(stages[-1].select(F.col("tree").alias("of"), "node"), [F.col("of")]), "subroots")
    subroots = ordered.select("of", "node", F.lit("").alias("tree"), (F.col("position") - 1).cast("long").alias("place"),
                              F.lit(ordered.count()).cast("long").alias("size"))
    above = _stages(subroots, most)
    top = above[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    ways = _with_paths(subroots, _ways_up(above, top, most), most)
    root = above[-1].select("tree", F.col("node").alias("root"))
    upper = subroots.join(ways, ["tree", "place"]).join(root, "tree").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("node").alias("subroot"), "root")
    upper, _ = save_for_reuse(upper, "subroot-paths")
    roots = upper.select("tree", "subroot", "root")
    parents = _ways_up(stages, upper.select("tree", "place", "path"), most).join(roots, "tree")

    def check(rows: pa.Table, parents: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return checked.empty_table()
        at, levels = _slots(rows, most)
        parent = parents.to_pylist()[0]
        proofs, folded = [], []
        for slot, leaf, offered in zip(at, rows.column("node").to_pylist(), rows.column("offered").to_pylist()):
            path = neighbours(levels, slot) + parent["path"]
            proofs.append(digest("".join(path)))
            folded.append(fold(offered or leaf, path))
        count = len(at)
        return pa.Table.from_arrays([
            rows.column("tree"), rows.column("id"), rows.column("node"), pa.array([parent["subroot"]] * count),
            pa.array([parent["root"]] * count), pa.array(proofs), pa.array(folded), rows.column("alike"),
            rows.column("copies")], schema=checked)

    checked = pa.schema([("tree", pa.string()), ("id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()),
                         ("root", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string()),
                         ("alike", pa.bool_()), ("copies", pa.int64())])
    found = leaves.withColumn("block", _block(most)).groupBy("tree", "block").cogroup(
        parents.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInArrow(
        check, "tree string, id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "alike boolean, copies long")
    return found.select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("group"), "id", "leaf", "subroot", "root",
        "proof_sha256", "folded_root", (F.col("alike") & (F.col("folded_root") == F.col("root"))).alias("verified"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")


def check_documents(docs: DataFrame, offered: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check texts that claim to be theirs.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, and
    every source is a group.  ``offered`` is the text to check for each row.
    Returns the columns of ``check_against_manifest``, the id as ``doc_id`` and
    the group as ``source``.
    """
    leaf = lambda text: leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    rows = docs.select(F.col("source").cast("string").alias("group"), F.col("doc_id").cast("long").alias("id"),
                       leaf(F.col("text")).alias("leaf"), F.when(~offered.eqNullSafe(F.col("text")), leaf(offered)).alias("offered"))
    return check_against_manifest(rows).withColumnsRenamed({"id": "doc_id", "group": "source"})
