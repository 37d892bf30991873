"""Find hard negatives: rows of other labels that are close to an anchor, but less so than its own positives.

Rows are packed into R-trees by sort-tile-recursive order: sorted and cut into slabs by label, then by one
coordinate after the other, until a tile fills a leaf.  A box around each leaf, and around neighbouring boxes, bounds
every coordinate, and so the inner product of any row inside it with an anchor.  A search takes the box that could hold
the highest score first, and leaves out boxes whose scores lie outside all score windows or below all rows found.

Each task packs and searches the trees of its own rows, for blocks of anchors small enough to be sent to all tasks.
The best rows that the tasks find are then put together for each anchor.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.llm.frames import settle
from sightline.session import ship_package

#: Rows of a tree, rows of a leaf, and boxes under one box.
TREE, LEAF, FANOUT = 16384, 128, 8
#: Bytes of anchors that are sent to all tasks at a time.
BLOCK_BYTES = 16 << 20
#: Largest sum of products that floating point numbers hold exactly.
EXACT = 2.0 ** 53


class Tree(NamedTuple):
    """Packed rows, and for each level (leaves first) the lowest and highest coordinates and labels of its boxes."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    boxes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


class Search(NamedTuple):
    """What is asked for an anchor: ``most`` rows of its own or of other labels for each window of scores.

    ``found`` keeps the scores and ids of the best rows so far for each window, best first.
    """

    anchor: int
    label: int
    row: np.ndarray
    own: bool
    most: int
    names: list[int]
    low: np.ndarray
    high: np.ndarray
    found: list[tuple[np.ndarray, np.ndarray]]


def _tile(columns: list[np.ndarray], rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers in tiles of a leaf's size: sort by the first column, cut into slabs, go on inside each."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or not columns:
        return [rows]
    rows = rows[np.argsort(columns[0][rows], kind="stable")]
    slabs = max(1, round(leaves ** (1 / len(columns))))
    size = -(-leaves // slabs) * LEAF
    return [tile for at in range(0, len(rows), size) for tile in _tile(columns[1:], rows[at:at + size])]


def pack(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> Tree:
    """An R-tree over the rows, tiled by label and the coordinates that spread most."""
    widest = np.argsort(-rows.var(axis=0), kind="stable")[:max(1, int(np.log2(max(2, len(rows) / LEAF))) - 1)]
    order = np.concatenate(_tile([labels, *rows[:, widest].T], np.arange(len(rows))))
    ids, labels, rows = ids[order], labels[order], rows[order]
    firsts = np.arange(0, len(rows), LEAF)
    low, high = np.minimum.reduceat(rows, firsts), np.maximum.reduceat(rows, firsts)
    least, largest = np.minimum.reduceat(labels, firsts), np.maximum.reduceat(labels, firsts)
    boxes = [(low, high, least, largest)]
    while len(low) > 1:
        firsts = np.arange(0, len(low), FANOUT)
        low, high = np.minimum.reduceat(low, firsts), np.maximum.reduceat(high, firsts)
        least, largest = np.minimum.reduceat(least, firsts), np.maximum.reduceat(largest, firsts)
        boxes.append((low, high, least, largest))
    return Tree(ids, labels, rows, boxes)


def look_up(tree: Tree, asked: Search, bounds: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Add the tree's best rows to what the search has found.

    ``bounds`` has the lowest and highest possible score of each level's boxes.  Of equal scores the smaller id is
    better, so boxes that can only equal the last row found are still opened.
    """
    low, high = asked.low.copy(), asked.high
    for i, (scores, _) in enumerate(asked.found):
        if len(scores) == asked.most:
            low[i] = max(low[i], scores[-1])
    top = len(tree.boxes) - 1
    queue = [(-bounds[top][1][i], top, i) for i in range(len(bounds[top][1]))]
    heapq.heapify(queue)
    while queue:
        best, level, i = heapq.heappop(queue)
        if -best < low.min():
            break
        least, largest = tree.boxes[level][2][i], tree.boxes[level][3][i]
        if (not least <= asked.label <= largest) if asked.own else (least == largest == asked.label):
            continue
        if not ((-best >= low) & (bounds[level][0][i] <= high)).any():
            continue
        if level:
            for child in range(i * FANOUT, min((i + 1) * FANOUT, len(bounds[level - 1][1]))):
                heapq.heappush(queue, (-bounds[level - 1][1][child], level - 1, child))
            continue
        leaf = slice(i * LEAF, (i + 1) * LEAF)
        scores = tree.rows[leaf] @ asked.row
        fits = (scores >= low[:, None]) & (scores <= high[:, None])
        fits &= ((tree.labels[leaf] == asked.label) & (tree.ids[leaf] != asked.anchor)) if asked.own else (tree.labels[leaf] != asked.label)
        for w in np.flatnonzero(fits.any(axis=1)):
            scores_w = np.concatenate([asked.found[w][0], scores[fits[w]]])
            ids_w = np.concatenate([asked.found[w][1], tree.ids[leaf][fits[w]]])
            order = np.lexsort((ids_w, -scores_w))[:asked.most]
            asked.found[w] = scores_w[order], ids_w[order]
            if len(order) == asked.most:
                low[w] = scores_w[order[-1]]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of one width: shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task, a tree's worth at a time."""
    held, many = [], 0
    for batch in batches:
        while many + len(batch) >= TREE:
            yield pa.Table.from_batches([*held, batch.slice(0, TREE - many)]).combine_chunks().to_batches()[0]
            batch, held, many = batch.slice(TREE - many), [], 0
        if len(batch):
            held, many = [*held, batch], many + len(batch)
    if many:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _search(batches: Iterator[pa.RecordBatch], searches: list[Search]) -> Iterator[pa.RecordBatch]:
    """Pack the task's rows into trees, look up all anchors in each, and return the best rows for each window."""
    searches = [s._replace(found=[(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in s.names]) for s in searches]
    width = max((len(s.row) for s in searches), default=0)
    for batch in _trees(batches):
        rows = _matrix(batch.column("vector"), width)
        anchors = np.zeros((len(searches), rows.shape[1]), np.int64)
        for i, s in enumerate(searches):
            anchors[i, :len(s.row)] = s.row
        # Floating point products are much faster, and exact while no sum can pass 53 bits.
        if float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * rows.shape[1] < EXACT:
            rows, anchors = rows.astype(np.float64), anchors.astype(np.float64)
        tree = pack(batch.column("id").to_numpy(), batch.column("label").to_numpy(), rows)
        for at in range(0, len(searches), 1024):
            part = anchors[at:at + 1024]
            up, down = np.maximum(part, 0), np.minimum(part, 0)
            bounds = [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high, _, _ in tree.boxes]
            for i, s in enumerate(searches[at:at + 1024]):
                look_up(tree, s._replace(row=part[i]), [(lo[i], hi[i]) for lo, hi in bounds])
    for at in range(0, len(searches), 1024):
        found = [(s.anchor, name, i, score) for s in searches[at:at + 1024] for name, (scores, ids) in zip(s.names, s.found) for score, i in zip(scores.tolist(), ids.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([int(r[k]) for r in found], pa.int64()) for k in range(4)], names=["anchor_id", "window_id", "id", "score"])


def _blocks(asked: DataFrame, width: int) -> Iterator[list]:
    """The rows to search for, in blocks of about :data:`BLOCK_BYTES`."""
    count = asked.count()
    many = -(-count * width * 8 // BLOCK_BYTES)
    for i in range(many):
        yield asked.where(F.pmod(F.xxhash64("id"), F.lit(many)) == i).collect()


def _best(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within a score window.

    ``rows`` has ``id`` and ``label`` (long) and ``vector`` (array of long); a score is the inner product with the
    anchor.  An anchor's positives are the first ``positives`` other rows of its label, and the negatives of a
    positive the first ``negatives`` rows of other labels that score between ``low`` and ``high`` percent of it; higher scores
    come first, then smaller ids.  A positive with a negative score leaves no room for negatives, and anchors without
    positives or negatives have no rows.  Rows without id, label or vector, or with a null inside the vector,
    take no part; rows that share an id are one, with the smallest label and vector; shorter vectors end in
    zeros.  Scores must fit into 64 bits.

    All rows are compared for each anchor unless a box rules them out.  The only data sent to all tasks are blocks of
    anchors of a fixed size, one block after the other.
    """
    spark = rows.sparkSession
    ship_package(spark)
    whole = rows.select("id", "label", "vector", is_anchor.alias("asked")).where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    whole = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "asked")).alias("r")).select("id", "r.*")
    whole = settle(whole, "vectors")
    size = whole.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    # Neighbours in the first coordinate share a task's trees; the id parts rows that are equal in it.
    tiles = whole.select("id", "label", "vector").repartitionByRange(max(1, -(-size.n // TREE)), F.coalesce(F.get("vector", F.lit(0)), F.lit(0)), "id")
    tiles = settle(tiles, "tiles")
    found = []
    for block in _blocks(whole.where("asked").select("id", "label", "vector"), (size.width or 0) + 8):
        anchors = {r.id: (r.label, np.array(r.vector, np.int64)) for r in block}
        any_score = np.array([-np.inf]), np.array([np.inf])
        searches = [Search(i, label, row, True, positives, [0], *any_score, []) for i, (label, row) in anchors.items()]
        near = _best(tiles.mapInArrow(lambda b, s=searches: _search(b, s), "anchor_id long, window_id long, id long, score long"), positives).collect()

        windows = {}
        for r in near:
            least, most = -(-low * r.score // 100), high * r.score // 100
            if least <= most:
                windows.setdefault(r.anchor_id, []).append((r.id, least, most, r.score))
        searches = [Search(i, *anchors[i], False, negatives, [w[0] for w in own], np.array([w[1] for w in own], float), np.array([w[2] for w in own], float), []) for i, own in windows.items()]
        scores = spark.createDataFrame([(i, w[0], w[3]) for i, own in windows.items() for w in own], "_anchor long, _positive long, positive_score long")
        far = _best(tiles.mapInArrow(lambda b, s=searches: _search(b, s), "anchor_id long, window_id long, id long, score long"), negatives)
        far = far.join(scores, (F.col("anchor_id") == F.col("_anchor")) & (F.col("window_id") == F.col("_positive")))
        found.append(settle(far.select("anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in found:
        result = result.unionAll(part)
    return result
