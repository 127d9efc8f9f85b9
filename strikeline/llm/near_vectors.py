"""Near-duplicate embeddings: Euclidean hashing finds candidates, exact cosines decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strikeline.llm.components import components
from strikeline.llm.tables import keep, linked_stars, read_table, split_groups, whole_groups
from strikeline.llm.textbytes import spread

#: Least cosine of a link.
COSINE = 0.95
#: Width of a quantisation step on a projection of unit vectors.
STEP = 2.0
#: Share of links right at COSINE that the tables may miss together; closer ones are missed far less.
MISSED = 0.005
#: Unrelated vectors that may share a bucket on average.
STRANGERS = 8


def same_step(distance: float) -> float:
    """Chance that two vectors at this distance fall into one step of a random projection."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_plan(vectors: int) -> tuple[int, int]:
    """Projections per table and number of tables for so many vectors.

    Projections grow with the logarithm of the count, to hold the number of
    unrelated vectors in a bucket; tables grow to reach the promised recall.
    """
    near, far = same_step(math.sqrt(2 - 2 * COSINE)), same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(vectors, 1) / STRANGERS) / -math.log(far)))
    return projections, math.ceil(math.log(MISSED) / math.log(1 - near**projections))


def _hashed(projections: int, tables: int):
    """Vectors that have a direction, as bytes, with their bucket in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]):
                at = np.flatnonzero(sizes == size)
                values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
                vectors = values.astype(np.float64).reshape(-1, size)
                with np.errstate(invalid="ignore", over="ignore"):
                    norms = np.linalg.norm(vectors, axis=1)
                good = np.isfinite(vectors).all(axis=1) & (norms > 0) & np.isfinite(norms)
                at, vectors, norms = at[good], vectors[good], norms[good]
                random = np.random.default_rng(20260303)
                lines = random.standard_normal((size, tables * projections))
                steps = np.floor((vectors / norms[:, None] @ lines + random.uniform(0, STEP, lines.shape[1])) / STEP)
                steps = steps.astype(np.int64).view(np.uint64).reshape(-1, tables, projections)
                key = np.full(steps.shape[:2], size, dtype=np.uint64)
                for k in range(projections):
                    key = spread(key * np.uint64(31) + steps[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[at].astype(np.int64)),
                        pa.array([v.tobytes() for v in vectors], pa.binary()),
                        pa.array([k.tobytes() for k in (key >> np.uint64(32)).astype(np.uint32)], pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(0, (len(at) + 1) * tables, tables, dtype=np.int32), pa.array(key.ravel().view(np.int64))
                        ),
                    ],
                    names=["vec_id", "vector", "marks", "buckets"],
                )

    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For vectors of a bucket: copies they link to (not counting pairs met in an earlier table) and a nearby id."""
    for table, cuts in whole_groups(batches, ["table", "bucket", "part"]):
        ids, numbers, parts, blocks, copies = (table.column(c).to_numpy() for c in ("vec_id", "table", "part", "block", "copies"))
        vectors, marks = table.column("vector").to_pylist(), table.column("marks").to_pylist()
        out = [(np.zeros(0, dtype=np.int64),) * 3]
        for a, b in zip(cuts, cuts[1:]):
            if b - a < 2 or len({len(v) for v in vectors[a:b]}) > 1:
                continue
            x = np.frombuffer(b"".join(vectors[a:b]), dtype=np.float64).reshape(b - a, -1)
            norms = np.linalg.norm(x, axis=1)
            linked = (x @ x.T) / (norms[:, None] * norms[None, :]) >= COSINE
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            stars = dict(zip(*linked_stars(ids[a:b], linked)))
            mark = np.frombuffer(b"".join(marks[a:b]), dtype=np.uint32).reshape(b - a, -1)
            for column in mark[:, : numbers[a]].T:
                linked &= column[:, None] != column[None, :]
            low, high = divmod(int(parts[a]), 2**31)
            if high:  # two blocks of a split bucket: vectors of one block meet in several parts and count in one
                own = blocks[a:b]
                here = (own == high) & (low == 0) | (own == 0) & (high == 1)
                linked &= (own[:, None] != own[None, :]) | here[:, None]
            links = linked @ copies[a:b]
            some = [i for i in range(b - a) if links[i] or ids[a + i] in stars]
            out.append((ids[a:b][some], links[some], np.array([stars.get(i, i) for i in ids[a:b][some]], dtype=np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["vec_id", "links", "near"])


def near_vector_groups(embeddings: DataFrame) -> DataFrame:
    """Link vectors with a cosine of 0.95 or more.

    Returns for every row vec_id, n_links (other vectors linked directly),
    component_id (the least vec_id reachable by links) and kept (whether that
    is itself). Vectors that are null, empty, zero, or have null or non-finite
    components link with nothing, as do vectors of different lengths and rows
    without a vec_id. vec_id is taken to be unique. Other columns are ignored.

    Method: random projections of the normalised vectors, cut into steps, put
    each vector into one bucket of several tables; exact cosines are computed
    within buckets only. Equal vectors are folded into one first. Buckets of
    any size are split into blocks, and tasks return counts and spanning links.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = vectors.where("vec_id is not null and embedding is not null")
    projections, tables = table_plan(usable.count())
    hashed = keep(usable.mapInArrow(_hashed(projections, tables), "vec_id long, vector binary, marks binary, buckets array<long>"))
    same = hashed.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    same = keep(same)
    distinct = same.select(F.col("first_id").alias("vec_id"), "copies").join(hashed, "vec_id")
    posts = distinct.select("vec_id", F.posexplode("buckets").alias("table", "bucket"))
    shared = posts.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    meeting = split_groups(posts.join(shared, ["table", "bucket"]), "bucket", "vec_id", "n")
    keys = ["table", "bucket", "part"]
    found = keep(
        meeting.join(distinct.select("vec_id", "vector", "marks", "copies"), "vec_id")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_compared, "vec_id long, links long, near long")
    )
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    linked = components(found.select("vec_id", "near")).withColumnsRenamed({"id": "first_id"})
    classes = same.join(links, "first_id", "left").join(linked, "first_id", "left")
    results = hashed.select("vec_id", "vector").join(classes, "vector").select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "first_id").alias("component"),
    )
    return (
        vectors.select("vec_id")
        .join(results, "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vector_groups(read_table(spark, source_dir, "embeddings"))
