"""Near-duplicate embeddings through an index of pivot permutations.

Some vectors serve as pivots.  Every vector is described by its nearest pivots
in order: it lives in the list of the nearest one and visits the lists of the
others.  Vectors that meet in a list and share enough pivots are compared.
Long lists are cut into blocks, so no task holds a whole list, and what leaves
a task is one row per vector, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.tables import run_folder, table, written
from recordsync.operators.components import connected_components

#: Vectors of one kind (living, visiting) in a block.
BLOCK_ROWS = 1024
MEETING = "list long, home_block int, visit_block int, at_home boolean, node long, copies long, places binary, vector binary"


def unit_vector(values: list[float | None] | None) -> bytes | None:
    """The direction in double precision; None for null, empty, zero or non-finite vectors."""
    if not values or None in values:
        return None
    x = np.array(values, dtype="<f8")
    largest = np.abs(x).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    x = x / largest
    return (x / np.sqrt(x @ x)).tobytes()


def pivots_of_size(vectors: DataFrame, size: int, wanted: int) -> DataFrame:
    """The first ``wanted`` vectors of ``size`` bytes by a hash; each partition hands on no more than that many."""
    return vectors.select("vector").where(F.octet_length("vector") == size).orderBy(F.xxhash64("vector"), "vector").limit(wanted)


def choose_pivots(vectors: DataFrame, n_vectors: int, max_pivots: int) -> dict[int, np.ndarray]:
    """A sample of distinct vectors by a hash, for each length that vectors have.

    About half the square root of their number, at least 128 and at most
    ``max_pivots``: more pivots keep the lists short as the table grows.
    """
    wanted = int(min(max_pivots, max(128, n_vectors ** 0.5 / 2)))
    sizes = [size for size, in vectors.select(F.octet_length("vector")).distinct().collect()]
    found = {size: [vector for vector, in pivots_of_size(vectors, size, wanted).collect()] for size in sizes}
    return {size: np.stack([np.frombuffer(x) for x in sorted(map(bytes, v))]) for size, v in found.items()}


def nearest_pivots(rows: Iterator[tuple], pivots: dict[int, np.ndarray]) -> Iterator[tuple]:
    """``node, copies, places, vector``: places are the numbers of the nearest pivots, nearest first."""
    while chunk := list(islice(rows, BLOCK_ROWS)):
        for size in {len(r[2]) for r in chunk}:
            part, centres = [r for r in chunk if len(r[2]) == size], pivots[size]
            near = np.stack([np.frombuffer(r[2]) for r in part]) @ centres.T
            visited = min(len(centres), round(12 * max(1.0, len(centres) / 128) ** 0.5))
            order = np.argsort(-near, axis=1, kind="stable")[:, :visited].astype("<i4")
            for (node, copies, vector), places in zip(part, order):
                yield node, copies, places.tobytes(), vector


def compare_block(living: list[tuple], visiting: list[tuple], place: int, at_least: float) -> Iterator[tuple]:
    """Links between the vectors of a block: ``node, links, linked_to`` for each that has one.

    ``linked_to`` ties the linked vectors of a block together.  A pair can meet
    in both vectors' lists: then each list counts it for the vector living there,
    else the only list counts it for both.
    """
    (a, a_copies, a_places, x), (b, b_copies, b_places, y) = (
        (np.array([r[4] for r in rows]), np.array([r[5] for r in rows]), np.stack([np.frombuffer(r[6], "<i4") for r in rows]),
         np.stack([np.frombuffer(r[7]) for r in rows])) for rows in (living, visiting))
    n_pivots = int(max(a_places.max(), b_places.max())) + 1
    a_has, b_has = np.zeros((len(a), n_pivots), np.float32), np.zeros((len(b), n_pivots), np.float32)
    np.put_along_axis(a_has, a_places, 1, axis=1)
    np.put_along_axis(b_has, b_places, 1, axis=1)
    shared = a_has @ b_has.T >= max(1, a_places.shape[1] // 3)
    i, j = np.nonzero(shared & (x @ y.T >= at_least) & (a[:, None] != b[None, :]))
    if not len(i):
        return
    home = b_places[j, 0]
    both_lists = (home == place) | (a_has[i, home] > 0)
    links_a = np.bincount(i, b_copies[j], len(a))
    links_b = np.bincount(j[~both_lists], a_copies[i[~both_lists]], len(b))
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    links = np.bincount(at, np.concatenate([links_a, links_b]), len(nodes))
    tied, p, q = np.arange(len(nodes)), at[:len(a)][i], at[len(a):][j]
    while True:
        least = np.minimum(tied[p], tied[q])
        new = tied.copy()
        np.minimum.at(new, p, least)
        np.minimum.at(new, q, least)
        new = new[new]
        if (new == tied).all():
            break
        tied = new
    for k in np.unique(np.concatenate([p, q])).tolist():
        yield int(nodes[k]), int(links[k]), int(nodes[tied[k]])


def link_vectors(vectors: DataFrame, folder: str, at_least: float = 0.95, max_pivots: int = 4096) -> DataFrame:
    """Per row of ``vec_id, embedding``: how many others are near, and the group that links make.

    ``n_links`` counts the rows found with a cosine of ``at_least``;
    ``component_id`` is the smallest ``vec_id`` that links lead to, the row's
    own included; ``kept`` holds where that is the row's own.  Vectors that are
    null, empty or zero, or hold null or non-finite numbers, link with nothing,
    and vectors link only with others of their length.  Repeated rows are
    copies of each other.  Rows without a ``vec_id`` are linked like others but
    never name a group that has an id.  Other columns are ignored; an empty
    table gives an empty one.
    """

    def directions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for vec_id, values in rows:
            yield vec_id, unit_vector(values)

    chosen = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = written(map_rows(chosen, directions, "vec_id long, vector binary", lambda row: 50 + len(row[1] or b""))
                   .withColumn("row_id", F.monotonically_increasing_id()), f"{folder}/vectors")
    # Equal vectors are one node, so that copies are counted and never compared.
    nodes = written(rows.where("vector is not null").groupBy("vector")
                    .agg(F.min("row_id").alias("node"), F.count("*").alias("copies")).select("node", "copies", "vector"), f"{folder}/nodes")
    pivots = choose_pivots(nodes, nodes.count(), max_pivots)
    indexed = written(map_rows(nodes, lambda found: nearest_pivots(found, pivots), "node long, copies long, places binary, vector binary",
                               lambda row: 100 + len(row[3])), f"{folder}/index")

    def list_number(size: int, place: int) -> int:
        return size << 20 | place

    def visits(found: Iterator[tuple]) -> Iterator[tuple]:
        for places, size in found:
            for k, place in enumerate(np.frombuffer(places, "<i4").tolist()):
                yield list_number(size, place), int(k == 0)

    lengths = (map_rows(indexed.select("places", F.octet_length("vector")), visits, "list long, lives long")
               .groupBy("list").agg(F.sum("lives"), F.count("*")).collect())  # one row per pivot
    blocks = {number: (-(-lives // BLOCK_ROWS), -(-all_rows // BLOCK_ROWS)) for number, lives, all_rows in lengths}

    def meet(found: Iterator[tuple]) -> Iterator[tuple]:
        for node, copies, places, vector in found:
            for k, place in enumerate(np.frombuffer(places, "<i4").tolist()):
                number = list_number(len(vector), place)
                home_blocks, visit_blocks = blocks[number]
                spread = node * 0x9E3779B97F4A7C15 >> 20
                for block in range(home_blocks):
                    yield number, block, spread % visit_blocks, False, node, copies, places, vector
                for block in range(visit_blocks) if k == 0 else ():
                    yield number, spread % home_blocks, block, True, node, copies, places, vector

    def compare(found: Iterator[tuple]) -> Iterator[tuple]:
        for (number, *_), block in groupby(found, itemgetter(0, 1, 2)):
            sides: tuple[list, list] = ([], [])
            for row in block:
                sides[row[3]].append(row)
            if all(sides):
                yield from compare_block(sides[1], sides[0], number & (1 << 20) - 1, at_least)

    key = ["list", "home_block", "visit_block"]
    meetings = map_rows(indexed, meet, MEETING, lambda row: 150 + len(row[7])).repartition(*key).sortWithinPartitions(*key)
    found = written(map_rows(meetings, compare, "node long, links long, linked_to long"), f"{folder}/links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("linked_to").alias("b")), f"{folder}/groups")
    counted = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("part")))
    linked = written(rows.join(counted, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("part", "row_id").alias("part")), f"{folder}/linked")
    return (linked.join(linked.groupBy("part").agg(F.min("vec_id").alias("component_id")), "part")
            .select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return link_vectors(table(spark, tables_dir, "embeddings"), run_folder(spark, "near_vectors"))
