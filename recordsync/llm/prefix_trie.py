"""The trie of conversations that begin alike, with totals of every subtree.

Conversations often share their first turns.  Each distinct beginning is a
node; how often it recurs tells how many tokens need computing only once.
Totals of subtrees come from a rollup in depth bands: a node adds to its
ancestors inside its band only, and a band's top hands its completed total to
the band above.  Bands of bands do the same, so that deep conversations cost
neither many steps nor many rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.tables import written

#: Levels of a band.
BAND = 16
#: Conversation ids that are joined before they are hashed.
IDS_AT_ONCE = 1 << 16


def digest(role: Column, text: Column) -> Column:
    """Equal for turns with equal role and text."""
    return F.md5(F.concat_ws(":", F.char_length(role), role, text))


def running(rows: DataFrame, order: list[str], how: Callable[[Column], Column],
            merge: Callable[[Column, Column], Column], **values: Column) -> DataFrame:
    """Add running values over the turns of each conversation.

    The rows are cut into parts along the order.  Each part is run through by
    itself and takes on what the conversation's earlier parts left, so that one
    very long conversation spreads over tasks.
    """
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = rows.groupBy("conv_id", "part").agg(*[how(v).alias(f"left_{k}") for k, v in values.items()])
    left = left.select("conv_id", "part", *[F.coalesce(how(F.col(f"left_{k}")).over(before), F.lit(0)).alias(f"left_{k}") for k in values])
    rows = rows.withColumns({k: how(v).over(inside) for k, v in values.items()}).join(left, ["conv_id", "part"])
    return rows.withColumns({k: merge(F.col(k), F.col(f"left_{k}")) for k in values}).drop(*[f"left_{k}" for k in values])


def paths(turns: DataFrame, folder: str) -> DataFrame:
    """``conv_id, depth, owner, n_convs, n_chars``: the nodes that each conversation passes, below the root.

    A node is known by its ``owner``, the smallest conversation that passes it, and its depth.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest(role, text).alias("digest"),
                                                     F.char_length(text).cast("long").alias("n_chars"))
    order = ["turn", "digest"]
    parts = written(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), f"{folder}/turns")
    placed = written(running(parts, order, F.sum, lambda a, b: a + b, depth=F.lit(1)), f"{folder}/placed")
    # What a conversation has said so far, in any order of addition: 128 bits over its numbered turns.
    said = running(placed, ["depth"], F.bit_xor, Column.bitwiseXOR, a=F.xxhash64("depth", "digest"), b=F.xxhash64("digest", "depth"))
    said = written(said.select("conv_id", "depth", "a", "b", "n_chars"), f"{folder}/said")
    nodes = said.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"))
    return said.join(nodes, ["depth", "a", "b"]).select("conv_id", "depth", "owner", "n_convs", "n_chars")


def subtree_sums(nodes: DataFrame, path: DataFrame, deepest: int, folder: str, unit: int = 1) -> DataFrame:
    """``conv_id, depth, n_leaves, saved_tokens`` summed over the subtree of every node at a multiple of ``unit`` levels."""
    height = unit * BAND
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    line = F.sort_array(F.collect_list(F.struct("depth", "owner"))).getField("owner")  # at most BAND of them
    lines = path.where(F.col("depth") % unit == 0).groupBy("conv_id", F.expr(f"depth div {height}").alias("band")).agg(line.alias("line"))

    def add_up(values: DataFrame, ancestors: Column) -> DataFrame:
        """Add values to some of the ancestors in the given band."""
        each = values.join(lines, ["conv_id", "band"]).select("band", F.explode(ancestors).alias("to"), "n_leaves", "saved_tokens")
        return each.groupBy(F.col("to.owner").alias("conv_id"), (F.col("band") * height + F.col("to.k") * unit).alias("depth")).agg(*sums)

    numbered = F.transform("line", lambda owner, k: F.struct(k.alias("k"), owner.alias("owner")))
    inside = add_up(nodes.withColumn("band", F.expr(f"depth div {height}")),
                    F.slice(numbered, 1, F.expr(f"cast(depth % {height} div {unit} + 1 as int)")))
    if deepest < height:
        return inside
    inside = written(inside, f"{folder}/sums-{unit}")
    tops = written(subtree_sums(inside.where(F.col("depth") % height == 0), path, deepest, folder, height), f"{folder}/tops-{unit}")
    # The band above takes the completed totals, but for its own top, which has them already.
    handed_up = add_up(tops.where("depth > 0").withColumn("band", F.expr(f"depth div {height} - 1")), F.slice(numbered, 2, BAND))
    others = inside.where(F.col("depth") % height > 0).unionByName(handed_up).groupBy("conv_id", "depth").agg(*sums)
    return tops.unionByName(others)


def joined_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sorted ``owner, depth, conv_id`` as ``owner, depth, first id, ids``, many ids in a row."""
    for (owner, depth), group in groupby(rows, itemgetter(0, 1)):
        while chunk := [r[2] for r in islice(group, IDS_AT_ONCE)]:
            yield owner, depth, chunk[0], ",".join(map(str, chunk))


def hashed_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The hash of each node's joined ids, read one row at a time."""
    for (owner, depth), group in groupby(rows, itemgetter(0, 1)):
        found = hashlib.sha256(next(group)[3].encode())
        for *_, ids in group:
            found.update(b"," + ids.encode())
        yield owner, depth, found.hexdigest()


def ends(finished: DataFrame, folder: str) -> DataFrame:
    """``owner, depth, ends_sha256`` of the nodes at which conversations end."""
    order = ["owner", "depth", "conv_id"]
    ids = map_rows(finished.select(*order).repartitionByRange(*order).sortWithinPartitions(*order), joined_ids,
                   "owner long, depth long, first long, ids string", lambda row: 100 + len(row[3]))
    ids = written(ids, f"{folder}/ends")
    return map_rows(ids.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "first"), hashed_ids,
                    "owner long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``conv_id, turn, role, text``.

    A node is named by ``conv_id``, the smallest conversation that begins so,
    and ``depth``, its number of turns; the root has none.  ``n_convs`` begin
    so, ``n_children`` nodes follow, ``n_leaves`` nodes of the subtree have no
    further turn.  ``saved_tokens`` sums over the subtree the characters that
    need not be read again; ``ends_sha256`` identifies the conversations that
    end here.

    Turns are taken in order of ``turn``, null first, equal ones in a fixed
    order of their content.  Null roles and texts count as empty, repeated rows
    as turns of their own; rows without a ``conv_id`` belong to no
    conversation.  ``conversations`` may name further ones (``conv_id``) that
    have no turn.  Other columns are ignored.  Without any conversation there
    is no node.
    """
    path = written(paths(turns, folder), f"{folder}/path")
    ids = path.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    ids = written(ids, f"{folder}/ids")
    first, n = ids.agg(F.min("conv_id"), F.count("*")).first()
    path = path.unionByName(ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(first).cast("long").alias("owner"),
                                       F.lit(n).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("n_chars")))
    deepest = path.agg(F.max("depth")).first()[0] or 0

    # From some depth on a conversation owns all nodes it passes; the last one before that is where it branches off.
    at = F.struct("depth", "owner")
    convs = written(path.groupBy("conv_id").agg(F.max(at).alias("last"), F.max(F.when(F.col("owner") != F.col("conv_id"), at)).alias("fork")),
                    f"{folder}/conversations")
    branches = (convs.where("last.owner = conv_id and fork is not null")
                .groupBy(F.col("fork.owner").alias("conv_id"), F.col("fork.depth").alias("depth")).agg(F.count("*").alias("branches")))
    parent = F.when(F.col("depth") == F.col("fork.depth") + 1, F.col("fork.owner")).when(F.col("depth") > 0, F.col("conv_id"))
    n_children = F.coalesce("branches", F.lit(0)) + (F.col("depth") < F.col("last.depth")).cast("long")
    nodes = written(path.where("owner = conv_id").join(convs, "conv_id").join(branches, ["conv_id", "depth"], "left")
                    .select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", n_children.alias("n_children"), "n_chars"), f"{folder}/nodes")
    values = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"))
    finished = ends(convs.select("last.owner", "last.depth", "conv_id"), folder).withColumnRenamed("owner", "conv_id")
    return (nodes.drop("n_chars").join(subtree_sums(values, path, deepest, folder), ["conv_id", "depth"]).join(finished, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
