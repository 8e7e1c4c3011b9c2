"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the unit vectors at random to 8 dimensions and decodes them to the
nearest point of the E8 lattice. A vector goes to its own cell and to the neighbouring cells nearest
to it; vectors that meet in a cell are compared by cosine. That finds the connected components. The
exact number of links then comes from comparing the members of each component with each other, since
linked vectors are always in one component.

Equal vectors count as one with a weight. Cells of more than CROWD members, and components of more than
BLOCK, are cut into blocks, and every two blocks are compared: so no task holds a whole crowd, and all
members still meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.components import connected_components
from basketlens.session import stored

MIN_COSINE = 0.93
TABLES = 4
PROBES = 6  # neighbouring cells; together 99 % of pairs at MIN_COSINE meet, and nearly all above 0.95
CROWD = 2048
#: Members of a component are compared in blocks of this size.
BLOCK = 256

_STEPS = np.array([[s if k == i else t if k == j else 0 for k in range(8)]
                   for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
                  + [[x / 2 for x in s] for s in product((1, -1), repeat=8) if np.prod(s) == 1])


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum."""
    near = np.rint(points)
    rest = points - near
    worst = np.abs(rest).argmax(1)
    at = np.arange(len(points))
    near[at, worst] += np.where(near.sum(1) % 2 != 0, np.where(rest[at, worst] >= 0, 1, -1), 0)
    return near


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest points of E8: even integer points, or those moved by a half in every coordinate."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def cells(units: np.ndarray) -> np.ndarray:
    """For each unit vector the hashes of its own and its probed cells in all tables."""
    found = []
    for table in range(TABLES):
        random = np.random.default_rng([table, units.shape[1]])
        points = units @ random.standard_normal((units.shape[1], 8))
        own = nearest_lattice_points(points)
        probes = np.argpartition(-((points - own) @ _STEPS.T), PROBES, axis=1)[:, :PROBES]
        all_cells = np.concatenate([own[:, None], own[:, None] + _STEPS[probes]], 1)
        mix = random.integers(1, 2**62, 8) | 1
        found.append(((all_cells * 2).astype(np.int64) * mix).sum(2) + table)
    return np.concatenate(found, 1)


def _units(column: pa.Array) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            width = np.array([len(v) for v in part["vector"]])
            for size in np.unique(width):  # vectors of other lengths never meet
                same = part.take(pa.array(np.flatnonzero(width == size)))
                keys = cells(_units(same["vector"]))
                row = np.repeat(np.arange(len(keys)), keys.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [same["label"].take(pa.array(row)), pa.array(keys.ravel()), same["node"].take(pa.array(row)),
                     same["vector"].take(pa.array(row))], ["label", "cell", "node", "vector"])


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups with two rows or more of a partition that is sorted by its keys."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        if not len(table):
            continue
        columns = [table[k].to_numpy() for k in keys]
        ends = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        starts = np.append(0, ends)
        for a, b in zip(starts[:-1], ends, strict=True):
            if b - a > 1:
                yield table.slice(a, b - a)
        rest = table.slice(starts[-1])
    if rest is not None and len(rest) > 1:
        yield rest


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.shape[1] != b.shape[1]:
        return np.zeros((len(a), len(b)), bool)
    return a @ b.T >= MIN_COSINE


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect each cell's linked vectors: one for each vector at most."""
    for group in _groups(batches, ["label", "cell", "one", "two"]):
        near = _near(units := _units(group["vector"].combine_chunks()), units)
        if near.sum() <= len(near):
            continue
        first = np.arange(len(near))
        while (least := np.where(near, first, len(near)).min(1)).tolist() != first.tolist():
            first = np.minimum(least, first)[np.minimum(least, first)]
        node = group["node"].to_numpy()
        linked = first != np.arange(len(near))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[first[linked]])], ["a", "b"])


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector the weight of its links in this pair of blocks, but for its own."""
    for group in _groups(batches, ["component", "one", "two"]):
        node, weight, block = (group[c].to_numpy() for c in ("node", "weight", "block"))
        units = _units(group["vector"].combine_chunks())
        near = _near(units, units)
        np.fill_diagonal(near, False)
        if group["one"][0] != group["two"][0]:
            near &= block[:, None] != block  # pairs within a block are counted with that block
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(near @ weight)], ["node", "links"])


def link_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """One row per vector: id, n_links (vectors of equal label with a cosine of MIN_COSINE or more) and
    component_id, the smallest id that its links lead to, itself included.

    Vectors that are null, empty, zero or hold null, infinite or undefined numbers, and those without a
    label, link with nothing. Repeated rows are vectors of their own and link with each other.
    """
    n = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0) & F.col(label_col).isNotNull(), F.lit(False))
    rows = stored(embeddings.select(F.col(id_col).alias("_id"), usable.alias("_usable"), F.when(usable, F.xxhash64(
        vector, F.col(label_col))).alias("node"), F.xxhash64(label_col).alias("label"), vector.alias("vector")), "vectors")
    nodes = stored(rows.filter("_usable").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("_id").alias("least"),
        F.count(F.lit(1)).alias("weight")), "distinct-vectors")

    in_cells = nodes.select("label", "node", "vector").mapInArrow(
        _emit_cells, nodes.select("label", F.col("label").alias("cell"), "node", "vector").schema)
    crowds = stored(in_cells.groupBy("label", "cell").count().filter(F.col("count") > CROWD), "crowded-cells")
    # Two blocks hold about CROWD members. A crowd has three blocks at least; all others are one block.
    blocks = F.coalesce(F.ceil(2 * F.col("count") / CROWD), F.lit(1).cast("bigint"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda b: (b != F.col("block")) | (blocks == 1))
    edges = (in_cells.join(crowds, ["label", "cell"], "left")
             .withColumn("block", F.pmod(F.xxhash64("cell", "node"), blocks)).withColumn("other", F.explode(others))
             .select("label", "cell", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "node", "vector")
             .repartition(n, "label", "cell", "one", "two").sortWithinPartitions("label", "cell", "one", "two")
             .mapInArrow(_link_cells, "a bigint, b bigint").distinct())
    groups = connected_components(edges)

    members = stored(nodes.join(groups, "node"), "component-members")
    sizes = stored(members.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("least").alias("component_id")),
                   "component-sizes")
    blocks = F.ceil(F.col("size") / BLOCK)
    paired = (members.join(sizes, "component").withColumn("block", F.pmod(F.hash("node"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
              .select("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                      "block", "node", "weight", "vector"))
    links = (paired.repartition(n, "component", "one", "two").sortWithinPartitions("component", "one", "two")
             .mapInArrow(_count_links, "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links")))
    found = stored(nodes.select("node", "weight", "least").join(links, "node", "left").join(groups, "node", "left")
                   .join(sizes, "component", "left")
                   .select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                           F.coalesce("component_id", "least").alias("component_id")), "vector-links")
    alone = rows.filter("not _usable").select("_id", F.lit(0).cast("bigint").alias("n_links"), F.col("_id").alias("component_id"))
    linked = rows.filter("_usable").select("_id", "node").join(found, "node").select("_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumnRenamed("_id", id_col)
