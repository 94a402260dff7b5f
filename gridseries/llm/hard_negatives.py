"""Hard negatives for contrastive training: near vectors that carry another label.

Scores are exact inner products of whole-number vectors. Several candidates
share one product: their components are raised until none is negative and set
side by side in fields of one wide whole number. One multiplication for each
component of an anchor then scores all of them, and the fields are read back.

Anchors and candidates meet in tiles of bounded size. A tile passes on only its
own best rows for each anchor, so no task ever holds all scores of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 4096  # of a tile
ANCHORS = 16_384  # of a tile
AT_ONCE = 256  # anchors scored at once
EXACT_BITS = 53  # a double holds whole numbers of so many bits
WIDE_FIELDS = 4  # candidates in one number of unlimited width
NONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows (anchors x candidates), as 64-bit integers.

    Fields are as wide as the largest possible sum. Where at least one fits into
    a double, doubles hold the packed numbers; else integers of any width do. A
    product beyond 64 bits raises an ``OverflowError``.
    """
    low = min(anchors.min(initial=0), candidates.min(initial=0))
    span = int(max(anchors.max(initial=0), candidates.max(initial=0))) - int(low)
    width = (anchors.shape[1] * span * span).bit_length() or 1
    fields = EXACT_BITS // width or WIDE_FIELDS
    if width > EXACT_BITS:
        whole = np.frompyfunc(int, 1, 1)
        anchors, candidates, low = whole(anchors), whole(candidates), int(low)
    anchors, raised = anchors - low, candidates - low
    lanes = -(-len(raised) // fields)
    padded = np.zeros((fields * lanes, raised.shape[1]), raised.dtype)
    padded[:len(raised)] = raised
    packed = sum(part * (1 << width * field) for field, part in enumerate(np.split(padded, fields)))
    products = anchors @ packed.T
    if width <= EXACT_BITS:
        products = products.astype(np.int64)
    found = np.hstack([products >> width * field & (1 << width) - 1 for field in range(fields)])[:, :len(raised)]
    # (a + low)(c + low) summed, from the sum of a * c.
    bias = low * anchors.sum(axis=1)[:, None] + low * raised.sum(axis=1) + anchors.shape[1] * low * low
    return (found + (bias if width > EXACT_BITS else bias.astype(np.int64))).astype(np.int64)


def _joined(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def components(vectors: pa.ChunkedArray, dims: int, scale: int) -> np.ndarray:
    """One row of ``dims`` whole numbers for each vector: its components times ``scale``, rounded down."""
    lists = _joined(vectors)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), dims))
    rows[np.arange(dims) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
    return rows


def leaders(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` greatest scores of each row, the first column first among equals.

    ``NONE`` marks what may not be chosen. ``scores`` is overwritten.
    """
    rows, columns, every = [], [], np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        best = scores.argmax(axis=1)
        there = scores[every, best] != NONE
        rows.append(every[there])
        columns.append(best[there])
        scores[every, best] = NONE
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (every[:0], every[:0])


def _scored(anchors: pa.Table, candidates: pa.Table, scale: int):
    """For some anchors at a time: their places, scores with all candidates by id, and equal labels."""
    dims = max(pc.max(_joined(t["vector"]).value_lengths()).as_py() or 0 for t in (anchors, candidates))
    ours, theirs = components(anchors["vector"], dims, scale), components(candidates["vector"], dims, scale)
    labels, other = (t["label"].to_numpy() for t in (anchors, candidates))
    for start in range(0, len(ours), AT_ONCE):
        part = slice(start, start + AT_ONCE)
        yield start, packed_products(ours[part], theirs), labels[part][:, None] == other


def _in_tiles(anchors: DataFrame, vectors: DataFrame, tiles: tuple[int, int], best: Callable, schema: str) -> DataFrame:
    """``best`` of each pair of an anchor block and a candidate block."""
    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = anchors.select("*", block(tiles[0]).alias("a"), every(tiles[1]).alias("c"))
    # Both sides come from one table: new names for its columns keep them apart.
    right = vectors.select(*[F.col(x).alias(x) for x in vectors.columns], block(tiles[1]).alias("c"), every(tiles[0]).alias("a"))
    return left.groupBy("a", "c").cogroup(right.groupBy("a", "c")).applyInArrow(best, schema)


def _first(rows: DataFrame, keys: list[str], score: str, item: str, most: int) -> DataFrame:
    """The ``most`` rows of each key with the highest score, ties by the smaller item, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), item)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for every anchor and each of its nearest rows of the same label.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` says
    which rows are anchors. An anchor's positives are its ``positives`` best
    other rows of its label. For each, the ``negatives`` best rows of other
    labels follow that score from ``least`` to ``most`` percent of the positive.
    Equal scores go by the smaller id. Components are multiplied by ``scale``
    and rounded down.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part. Of rows with one id, the smallest (label, vector) counts.
    Shorter vectors are read as if zeros followed.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    vectors = vectors.withColumn("_anchor", F.coalesce(anchor, F.lit(False))).groupBy(F.col("vec_id").alias("id")).agg(
        F.min(F.struct("label", F.col("embedding").alias("vector"), "_anchor")).alias("_row")).select("id", "_row.*")
    anchors = vectors.where("_anchor").drop("_anchor")
    vectors = vectors.drop("_anchor")
    tiles = 1 + embeddings.where(anchor).count() // ANCHORS, 1 + embeddings.count() // CANDIDATES

    def nearest(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        theirs = theirs.sort_by("id")
        ids, other, found = ours["id"].to_numpy(), theirs["id"].to_numpy(), []
        for start, scores, alike in _scored(ours, theirs, scale):
            alike &= ids[start:start + AT_ONCE, None] != other
            rows, columns = leaders(np.where(alike, scores, NONE), positives)
            found.append((ids[start + rows], other[columns], scores[rows, columns]))
        return _table(["anchor_id", "positive_id", "positive_score"], found)

    def hardest(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        theirs = theirs.sort_by("id")
        ids, other, found = ours["id"].to_numpy(), theirs["id"].to_numpy(), []
        known = ours["found"].to_pylist()
        for start, scores, alike in _scored(ours, theirs, scale):
            scores = np.where(alike, NONE, scores)
            for place in range(positives):
                own = [(i, x[place]) for i, x in enumerate(known[start:start + AT_ONCE]) if len(x) > place]
                if not own:
                    break
                at = np.array([i for i, _ in own])
                goal = np.array([x["positive_score"] for _, x in own])
                goal_id = np.array([x["positive_id"] for _, x in own])
                # Whole-number bounds: the least rounded up, the most rounded down.
                low = np.array([-(-least * int(x) // 100) for x in goal])[:, None]
                high = np.array([most * int(x) // 100 for x in goal])[:, None]
                fits = scores[at]
                rows, columns = leaders(np.where((fits >= low) & (fits <= high), fits, NONE), negatives)
                found.append((ids[start + at[rows]], goal_id[rows], goal[rows], other[columns], fits[rows, columns]))
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)

    pairs = _in_tiles(anchors, vectors, tiles, nearest, "anchor_id long, positive_id long, positive_score long")
    chosen = _first(pairs, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(
        F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    mined = _in_tiles(anchors.join(chosen, "id"), vectors, tiles, hardest, (
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"))
    return _first(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(names: list[str], parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(names, columns, strict=True)})
