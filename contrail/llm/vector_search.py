"""Exact nearest vectors by inner product with two cover trees.

Queries and data are both indexed by cover trees: every node has a centre and a radius that covers
what is below it. A pair of nodes is skipped when even its best possible product lies below the
worst of the scores that each query of the group already has, so whole groups of queries leave
whole groups of vectors unread. Data is cut into slices of bounded size; each slice meets all
queries, and the best scores of the slices are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64


@dataclass
class Node:
    """A centre, the radius around it that covers the node's rows, and the nodes below it."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    below: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """A cover tree over ``vectors``: each level covers a node by centres of half its radius.

    Centres are chosen farthest first, so those of one level lie more than that radius apart.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    away = np.linalg.norm(own - centre, axis=1)
    node = Node(centre, float(away.max(initial=0.0)), rows)
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest, owner, centres = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=int), 0
    while centres < 16 and (not centres or nearest.max() > node.radius / 2):
        far = int(away.argmax() if not centres else nearest.argmax())
        distance = np.linalg.norm(own - own[far], axis=1)
        closer = distance < nearest
        nearest[closer], owner[closer] = distance[closer], centres
        centres += 1
    node.below = [cover_tree(vectors, rows[owner == c], leaf) for c in range(centres) if (owner == c).any()]
    return node


class Best:
    """The ``k`` best scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.score = np.full((queries, k), -np.inf)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> float:
        """The lowest score that a vector must reach to matter for some query of ``rows``."""
        return float(self.score[rows, -1].min())

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        reached = (scores >= self.score[rows, -1][:, None]).any(axis=0)
        if not reached.any():
            return
        scores = np.concatenate([self.score[rows], scores[:, reached]], axis=1)
        ids = np.concatenate([self.id[rows], np.broadcast_to(ids[reached], (len(rows), reached.sum()))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.score.shape[1]]
        self.score[rows] = np.take_along_axis(scores, order, 1)
        self.id[rows] = np.take_along_axis(ids, order, 1)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, tree: Node, ids: np.ndarray, k: int) -> Best:
    """The ``k`` rows of ``data`` with the highest inner product for each query, but not itself."""
    best = Best(len(queries), k)
    stack = [(cover_tree(queries), tree)]

    def bound(q: Node, d: Node) -> float:
        reach = np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius + q.radius * d.radius
        return float(q.centre @ d.centre + reach) * (1 + 1e-9) + 1e-6

    while stack:
        q, d = stack.pop()
        if bound(q, d) < best.worst(q.rows):
            continue
        if q.below and (not d.below or q.radius >= d.radius):
            stack += [(part, d) for part in q.below]
        elif d.below:
            stack += sorted(((q, part) for part in d.below), key=lambda pair: bound(*pair))
        else:
            scores = queries[q.rows] @ data[d.rows].T
            scores[query_ids[q.rows][:, None] == ids[d.rows]] = -np.inf
            best.add(q.rows, scores, ids[d.rows])
    return best


def whole_vectors(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id`` and ``vector``, each component as ``floor(scale * x)``.

    Rows with a null id, a null vector or a null or non-finite component take no part.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    return usable.select(
        F.col("vec_id").cast("long"), F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("vector")
    )


def nearest_vectors(
    queries: DataFrame, data: DataFrame, k: int = 5, slice_rows: int = 8192, query_rows: int = 2048
) -> DataFrame:
    """Each query's ``k`` vectors of ``data`` with the highest inner product, all if there are fewer.

    Both frames have ``vec_id`` and ``vector`` (whole numbers as doubles); a vector that is shorter
    than others counts as ending in zeros. A query's own id is left out, and ties go to the smaller
    id. Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``. Data is cut by a hash of
    the id into slices of about ``slice_rows``; a task holds one slice with its tree and
    ``query_rows`` queries at a time. Every slice must meet every query, so the queries are sent
    once per slice.
    """
    slices = max(1, -(-data.count() // slice_rows))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")
    own = data.select(home.alias("slice"), F.lit(False).alias("asks"), "vec_id", "vector")
    asking = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(True).alias("asks"), "vec_id", "vector"
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asks, ids, vectors in _blocks(batches, query_rows):
            if not asks:
                data_ids, data_vectors, tree = ids, vectors, cover_tree(vectors) if len(ids) else None
            elif tree is not None:
                width = max(vectors.shape[1], data_vectors.shape[1])
                best = search(_widen(vectors, width), ids, _widen(data_vectors, width), _widened(tree, width), data_ids, k)
                row, column = np.nonzero(best.score > -np.inf)
                found = [ids[row], best.id[row, column], best.score[row, column].astype(np.int64)]
                yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    met = own.unionByName(asking).repartition(slices, "slice").sortWithinPartitions("slice", "asks")
    found = met.mapInArrow(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(batches: Iterator[pa.RecordBatch], query_rows: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """For each slice in turn, one block with its data (maybe empty), then its queries in blocks."""
    current, asks, ids, parts = None, False, [], []

    def block():
        width = max((p.shape[1] for p in parts), default=0)
        whole = np.concatenate([_widen(p, width) for p in parts]) if parts else np.zeros((0, 0))
        return asks, np.concatenate(ids) if ids else np.zeros(0, np.int64), whole

    for batch in batches:
        keys = np.stack([batch["slice"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)], axis=1).astype(int)
        edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)]):
            if start == end:
                continue
            number, kind = int(keys[start, 0]), bool(keys[start, 1])
            if current is not None and (number, kind) != (current, asks) or sum(map(len, ids)) >= query_rows and asks:
                yield block()
                ids, parts = [], []
            if number != current and kind:  # a slice without data
                asks = False
                yield block()
            current, asks = number, kind
            part = batch.slice(start, end - start)
            ids.append(part["vec_id"].to_numpy())
            parts.append(_dense(part["vector"]))
    if current is not None:
        yield block()


def _dense(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _widen(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _widened(tree: Node, width: int) -> Node:
    if len(tree.centre) == width:
        return tree
    centre = np.pad(tree.centre, (0, width - len(tree.centre)))
    return Node(centre, tree.radius, tree.rows, [_widened(b, width) for b in tree.below])


def nearest_of_every_nth(embeddings: DataFrame, step: int = 50, k: int = 5) -> DataFrame:
    """The nearest vectors of the rows whose ``vec_id`` is divisible by ``step``, among all rows."""
    vectors = whole_vectors(embeddings)
    return nearest_vectors(vectors.where(F.col("vec_id") % step == 0), vectors, k)
