"""Hard negatives for training embeddings: rows of another label that score just below a positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from strikeline.llm.tables import keep

#: Positives of an anchor: its best-scoring rows of the same label.
POSITIVES = 5
#: Negatives of each positive.
NEGATIVES = 3
#: A negative scores at least and at most these percentages of the positive's score.
LEAST, MOST = 50, 95
#: A component x counts as floor(STEPS * x), so that scores are exact integers.
STEPS = 256
#: Bytes of anchors that are sent to all tasks at a time.
ANCHOR_BYTES = 16 << 20
#: Scores that a task works on at a time.
SCORES = 1 << 21
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def _by_length(vectors: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of packed vectors with as many components, as a matrix: doubles where they hold all scores exactly."""
    packed = vectors.to_pylist()
    sizes = np.array([len(v) for v in packed], dtype=np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        steps = np.frombuffer(b"".join(packed[i] for i in at), dtype=np.int64).reshape(len(at), -1)
        floats = steps.astype(np.float64)
        yield at, floats if (floats * floats).sum(axis=1).max() < 2.0**52 else steps


def _stepped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in whole steps, without those that are unusable."""
    for batch in batches:
        column = batch.column("embedding")
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes[sizes > 0]):
            at = np.flatnonzero(sizes == size)
            values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            with np.errstate(invalid="ignore", over="ignore"):
                steps = np.floor(values.reshape(-1, size) * STEPS)
                good = (steps * steps).sum(axis=1) < 2.0**63  # not so for null and non-finite components either
            at = pa.array(at[good])
            packed = pa.array([v.tobytes() for v in steps[good].astype(np.int64)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(at), batch.column("label").take(at), packed], names=["vec_id", "label", "vector"]
            )


def _highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores in each line and their columns; of equal ones the first. Changes `scores`."""
    lines = np.arange(len(scores))
    low = -np.inf if scores.dtype == np.float64 else LOWEST
    best = np.zeros((2, len(scores), count), dtype=np.int64)
    for k in range(count):
        column = scores.argmax(axis=1)
        top = scores[lines, column]
        best[0, :, k] = np.where(top == low, LOWEST, top)
        best[1, :, k] = column
        scores[lines, column] = low
    return best[0], best[1]


def _best_rows(anchors, same_label: bool, count: int):
    """Per anchor and slot of scores the best rows of a task's share, as (anchor_id, slot, score, vec_id).

    Slot s holds the scores above the anchor's limit s + 1 and up to limit s;
    limits fall. What a task has found so far is merged with each new piece,
    so it holds `count` rows for a slot and no more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = anchors.value
        anchor_ids, anchor_labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        limits = np.array(table.column("limits").to_pylist(), dtype=np.int64)
        groups = list(_by_length(table.column("vector")))
        found = np.full((2, limits.shape[1] - 1, len(anchor_ids), count), LOWEST, dtype=np.int64)  # scores, ids
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.sort_by("vec_id")
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            for rows, vectors in _by_length(batch.column("vector")):
                for own, matrix in groups:
                    if matrix.shape[1] != vectors.shape[1]:
                        continue
                    if matrix.dtype != vectors.dtype:
                        matrix, vectors = matrix.astype(np.int64), vectors.astype(np.int64)
                    height = max(1, SCORES // len(rows))
                    for i in range(0, len(own), height):
                        at = own[i : i + height]
                        scores = matrix[i : i + height] @ vectors.T
                        fits = (anchor_labels[at][:, None] == labels[rows][None, :]) == same_label
                        fits &= anchor_ids[at][:, None] != ids[rows][None, :]
                        low = -np.inf if scores.dtype == np.float64 else LOWEST
                        for slot in range(found.shape[1]):
                            inside = fits & (scores <= limits[at, slot][:, None]) & (scores > limits[at, slot + 1][:, None])
                            best, column = _highest(np.where(inside, scores, low), count)
                            best = np.concatenate([found[0, slot, at], best], axis=1)
                            which = np.concatenate([found[1, slot, at], ids[rows][column]], axis=1)
                            order = np.lexsort([which, ~best], axis=1)[:, :count]
                            found[0, slot, at] = np.take_along_axis(best, order, axis=1)
                            found[1, slot, at] = np.take_along_axis(which, order, axis=1)
        slot, anchor, k = np.nonzero(found[0] > LOWEST)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor_ids[anchor], slot, found[0, slot, anchor, k], found[1, slot, anchor, k])],
            names=["anchor_id", "slot", "score", "vec_id"],
        )

    return run


def _searched(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The best rows of each anchor and slot, by searching all rows for one block of anchors after the other.

    Rows are read where they lie; only anchors are sent around, in blocks of
    bounded size, and only the best rows of each task are shuffled.
    """
    spark = rows.sparkSession
    anchors = keep(anchors)
    size = anchors.agg(F.sum(F.octet_length("vector"))).first()[0] or 0
    blocks = -(-size // ANCHOR_BYTES)
    parts = []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            search = _best_rows(spark.sparkContext.broadcast(own), same_label, count)
            parts.append(keep(rows.mapInArrow(search, "anchor_id long, slot long, score long, vec_id long")))
    found = spark.createDataFrame([], "anchor_id long, slot long, score long, vec_id long")
    for part in parts:
        found = found.union(part)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= count)


def _percent(score: str, share: int, up: bool) -> Column:
    """`share` percent of a score, rounded down or up, without leaving 64 bits."""
    rest = F.pmod(F.col(score), F.lit(100))
    part = F.ceil(rest * share / 100) if up else F.floor(rest * share / 100)
    return F.expr(f"({score} - pmod({score}, 100L)) div 100") * share + part


def mine(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and positive the best-scoring rows of another label within a window below the positive.

    `embeddings` has vec_id, embedding and label; `is_anchor` picks the rows to
    mine for. A row's score is its inner product with the anchor, in whole
    steps; higher scores come first, then smaller ids. An anchor's positives
    are its five best other rows of the same label. A negative scores 50% to
    95% of the positive; the three best are returned as (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score).

    Rows take no part if their id, label or vector is null or empty, if a
    component is null or not finite, or if their score with themselves exceeds
    64 bits. Vectors of different lengths never meet. Of rows with one vec_id
    the one with the least label counts. Other columns are ignored.

    Method: the positives' upper limits cut the scores below them into
    disjoint slots. Tasks keep the three best rows of each slot, and the
    windows, which overlap, are answered by merging slots from theirs down.
    """
    columns = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("is_anchor")
    )
    picked = columns.where("is_anchor").select("vec_id").distinct()
    usable = columns.where("vec_id is not null and label is not null and embedding is not null")
    stepped = usable.mapInArrow(_stepped, "vec_id long, label long, vector binary")
    once = stepped.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = keep(once.select("vec_id", "row.*"))
    anchors = rows.join(picked, "vec_id")

    everything = F.array(F.lit(HIGHEST), F.lit(LOWEST))
    best = _searched(rows, anchors.withColumn("limits", everything), True, POSITIVES)
    best = keep(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "place"))
    best = best.withColumns({"most": _percent("positive_score", MOST, False), "least": _percent("positive_score", LEAST, True)})

    tops = F.transform(F.sort_array(F.collect_list(F.struct("place", "most"))), lambda x: x.most)
    slots = best.groupBy("anchor_id").agg(tops.alias("tops"), F.min("least").alias("least"))
    # Below the last limit nothing counts; anchors with fewer positives have empty slots there.
    ends = F.array_repeat(F.col("least") - 1, POSITIVES + 1)
    limits = F.slice(F.concat("tops", ends), 1, POSITIVES + 1)
    with_limits = slots.select(F.col("anchor_id").alias("vec_id"), limits.alias("limits"))
    found = _searched(rows, anchors.join(with_limits, "vec_id"), False, NEGATIVES)

    falling = F.sort_array(F.collect_list(F.struct("slot", "place", "vec_id", "score"))).alias("falling")
    merged = F.expr(f"slice(filter(falling, x -> x.slot >= place - 1), 1, {NEGATIVES})")
    return (
        best.join(found.groupBy("anchor_id").agg(falling), "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", "least", F.posexplode(merged).alias("rank", "negative"))
        .where("negative.score >= least")
        .selectExpr(
            "anchor_id", "positive_id", "rank + 1 as rank", "negative.vec_id as negative_id", "positive_score", "negative.score as negative_score"
        )
    )
