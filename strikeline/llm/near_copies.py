"""Near-duplicate documents, found by MinHash signatures and confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strikeline.llm.components import components
from strikeline.llm.tables import by_bytes, keep, linked_stars, read_table, split_groups, whole_groups
from strikeline.llm.textbytes import flat_bytes, shingles, spread, word_bounds, word_hashes

#: Coordinates of a signature.
COORDINATES = 64
#: Documents are posted under this prefix of their coordinates. Two documents at
#: the least similarity share none of them with probability 0.25 ** 12, or 6e-8.
POSTED = 12
#: Pairs that agree in fewer coordinates are skipped; at similarity 0.75 that
#: befalls about 3 pairs in a million.
MATCHES = 32
#: Members of a posting list that one task compares; signatures are small, so more than usual.
LIST_BLOCK = 2048
#: Least similarity in percent: 100 * shared shingles >= 75 * all shingles of both.
SIMILARITY = 75

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, posted array<long>, sketch binary"


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes."""
    data, offsets = flat_bytes(column)
    begins, ends = word_bounds(data, offsets)
    found, firsts = shingles(word_hashes(data, begins, ends, fold_case=True), np.searchsorted(begins, offsets))
    for a, b in zip(firsts, firsts[1:]):
        own = np.sort(found[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(20260302)
    mask = random.integers(0, 2**64, COORDINATES, dtype=np.uint64)
    factor = random.integers(0, 2**64, COORDINATES, dtype=np.uint64) | np.uint64(1)
    for batch in by_bytes(batches, "text"):
        sizes, sums, mixed, signatures = [], [], [], []
        for own in shingle_sets(batch.column("text")):
            low = np.full(COORDINATES, 2**64 - 1, dtype=np.uint64)
            for i in range(0, len(own), 1024):
                low = np.minimum(low, ((own[i : i + 1024, None] ^ mask) * factor).min(axis=0))
            sizes.append(len(own))
            sums.append(own.sum(dtype=np.uint64))
            mixed.append(spread(own ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64))
            signatures.append(low)
        low = np.array(signatures)
        posted = pa.ListArray.from_arrays(
            np.arange(0, (len(low) + 1) * POSTED, POSTED, dtype=np.int32), pa.array(low[:, :POSTED].ravel().view(np.int64))
        )
        short = (spread(low) >> np.uint64(48)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(mixed, dtype=np.uint64).view(np.int64)),
                posted,
                pa.array([row.tobytes() for row in short], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "posted", "sketch"],
        )


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of a posting list that agree in enough coordinates."""
    for table, cuts in whole_groups(batches, ["post", "part"]):
        ids = table.column("doc_id").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint16).reshape(-1, COORDINATES)
        out: list[tuple[np.ndarray, np.ndarray]] = []
        pairs = cuts[:-1][np.diff(cuts) == 2]
        near = pairs[(sketches[pairs] == sketches[pairs + 1]).sum(axis=1) >= MATCHES]
        out.append((ids[near], ids[near + 1]))
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 2:
                own, agree = sketches[a:b], np.zeros((b - a, b - a), dtype=np.uint8)
                for column in own.T:
                    agree += column[:, None] == column[None, :]
                out.append(linked_stars(ids[a:b], agree >= MATCHES))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of a family whose full shingle sets are similar enough."""
    for table, cuts in whole_groups(batches, ["family", "part"]):
        ids = table.column("doc_id").to_numpy()
        texts = table.column("text")
        for a, b in zip(cuts, cuts[1:]):
            sets = [s for i in range(a, b, 64) for s in shingle_sets(texts.slice(i, min(64, b - i)).combine_chunks())]
            sizes = np.array([len(s) for s in sets])
            _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(b - a), sizes)
            shared = times[column] > 1
            row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            both = np.zeros((b - a, b - a), dtype=np.float32)  # exact up to 16 million shingles
            for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                i, j = np.searchsorted(column, [first, first + 4096])
                has = np.zeros((b - a, 4096), dtype=np.float32)
                has[row[i:j], column[i:j] - first] = 1
                both += has @ has.T
            either = sizes[:, None] + sizes[None, :] - both
            left, right = linked_stars(ids[a:b], 100 * both >= SIMILARITY * either)
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], names=["a", "b"])


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75% alike.

    Words are lower-cased (A-Z) and split at ASCII white space. A text of one
    to four words counts as one shingle; one without words, or null, has none
    and joins no group. Returns for every row its doc_id, n_shingles,
    component_id (the least doc_id its links reach) and kept (whether that is
    itself). Rows with the same doc_id count as one document; one without a
    doc_id is kept and links nothing. Other columns are ignored.

    Method: documents with equal sets are folded into one. Each is then posted
    under the first coordinates of its MinHash signature; documents that meet
    under a coordinate's value and agree in half of all coordinates form
    candidate families, inside which full shingle sets decide. Large lists
    and families are split into blocks, and tasks return spanning links only.
    """
    signed = keep(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_signatures, SIGNATURE))
    same = ["set_a", "set_b", "n_shingles"]
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("first_id"))
    sets = keep(sets)
    distinct = sets.select(F.col("first_id").alias("doc_id"), *same).join(signed, ["doc_id", *same])
    distinct = keep(distinct.select("doc_id", "posted", "sketch"))

    posts = distinct.select("doc_id", F.posexplode("posted")).select("doc_id", F.xxhash64("pos", "col").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    meeting = split_groups(posts.join(shared, "post"), "post", "doc_id", "n", LIST_BLOCK)
    meeting = meeting.join(distinct.select("doc_id", "sketch"), "doc_id")
    candidates = (
        meeting.repartition("post", "part").sortWithinPartitions("post", "part").mapInArrow(_matching, "a long, b long")
    )
    families = components(candidates).withColumnsRenamed({"id": "doc_id", "component": "family"})
    sizes = families.groupBy("family").agg(F.count("*").alias("n"))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    links = (
        split_groups(families.join(sizes, "family"), "family", "doc_id", "n")
        .join(texts.hint("merge"), "doc_id")  # shuffled at every size: families aren't bounded
        .repartition("family", "part")
        .sortWithinPartitions("family", "part")
        .mapInArrow(_confirmed, "a long, b long")
    )
    linked = components(links).withColumnsRenamed({"id": "first_id"})
    ends = sets.join(linked, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return (
        signed.select("doc_id", *same)
        .join(ends, same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def _with_keys(documents: DataFrame) -> DataFrame:
    """Add _key to the columns doc_id, text and any without an underscore in front: the doc_id, or for further texts under the same doc_id a high number of their own."""
    text = F.xxhash64("text")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").alias("_id"), text.alias("_text")).groupBy("_id")
    shared = keep(texts.agg(F.min("_text").alias("_first"), F.max("_text").alias("_last")).where("_first <> _last").drop("_last"))
    own = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    key = F.when(text != F.col("_first"), own).otherwise(F.col("doc_id").cast("long"))
    return documents.join(shared, F.col("doc_id") == F.col("_id"), "left").withColumn("_key", key).drop("_id", "_first")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the one with the least doc_id stays, once.

    Columns are those of `documents`; rows without a doc_id stay. Different
    texts under one doc_id are judged each by itself.
    """
    names = documents.columns
    documents = documents.toDF(*(n if n in ("doc_id", "text") else f"c{i}" for i, n in enumerate(names)))
    keyed = _with_keys(documents)
    groups = near_copy_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = groups.where("kept and doc_id is not null").select(F.col("doc_id").alias("_kept_id")).distinct()
    first = F.row_number().over(Window.partitionBy("_kept_id").orderBy("_kept_id"))
    stay = keyed.where("doc_id is not null").hint("merge").join(kept, F.col("_key") == F.col("_kept_id"))
    stay = stay.withColumn("_copy", first).where("_copy = 1").drop("_copy", "_kept_id", "_key")
    return stay.unionByName(documents.where("doc_id is null")).toDF(*names)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copy_groups(read_table(spark, source_dir, "documents"))
