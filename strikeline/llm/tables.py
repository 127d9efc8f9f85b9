"""Shared steps: reading tables, storing intermediates, whole groups in tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from strikeline.sinks import work_root

#: Members of a group that one task compares with each other; larger groups are split.
BLOCK = 1024
#: Bytes of text that a task works on at a time.
TEXT_BYTES = 2 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Store an intermediate in the cluster's shared work folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before, and several later steps read the rows without redoing them.
    """
    path = f"{work_root(df.sparkSession)}/intermediate-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `limit` bytes in a text column, so that memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by integer keys, with the offsets at which groups begin."""

    def changes(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
        for k in keys:
            values = table.column(k).to_numpy()
            new |= values[1:] != values[:-1]
        return np.flatnonzero(new) + 1

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[-1].column(k)[-1].as_py() == batch.column(k)[-1].as_py() for k in keys):
            held.append(batch)  # sorted, so the whole batch belongs to the group that is still open
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        cuts = changes(table)
        if len(cuts):
            yield table.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            table = table.slice(cuts[-1])
        held = table.to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.concatenate([[0], changes(table), [table.num_rows]])


def split_groups(members: DataFrame, group: str, member: str, size: str, block: int = BLOCK) -> DataFrame:
    """Deal each group's members to tasks `part` so that any two members meet in one of them.

    Groups of up to two blocks stay whole (part and block 0). Larger ones are
    cut into blocks by a hash of the member, and every two blocks meet in a
    part of their own, numbered low block * 2**31 + high block. So no task
    holds more than two blocks, however large the group is.
    """
    blocks = F.ceil(F.col(size) / block).cast("long")
    whole = F.col(size) <= 2 * block
    own = F.when(whole, F.lit(0).cast("long")).otherwise(F.pmod(F.xxhash64(member), blocks))
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda j: j != F.col("block"))
    part = F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda j: F.least(j, "block") * 2**31 + F.greatest(j, "block"))
    )
    return members.withColumn("block", own).withColumn("part", F.explode(part)).drop(size)


def linked_stars(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked member with the least id it can reach: the links a group needs, not all its pairs."""
    order = np.argsort(ids, kind="stable")
    linked, ids = linked[np.ix_(order, order)], ids[order]
    label = np.arange(len(ids), dtype=np.int32)
    while True:
        best = np.minimum(label, np.where(linked, label[None, :], np.int32(len(ids))).min(axis=1))
        best = best[best]
        if (best == label).all():
            break
        label = best
    far = ids[label] != ids
    return ids[far], ids[label][far]
