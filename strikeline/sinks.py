"""Stored tables: idempotent appends, partition overwrites and their locations.

Stored tables live under the shared folder the cluster names in
`spark.checkpoint.dir`, so every executor can reach them and a lost executor
only costs a task retry. Appends are idempotent: rows whose key is already
stored are dropped with a left-anti join before writing, which reads only the
stored partitions that the new rows touch.
A job that failed half-way is therefore repaired by simply running it again.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

STORE_CONF = "strikeline.store.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder: `strikeline.store.dir`, else the checkpoint folder.

    On a cluster the checkpoint folder must be a shared one, named by
    `spark.checkpoint.dir`; a machine-local folder would vanish with its
    executor. Only a local-mode session (as in tests) with neither setting
    gets a fresh local folder, registered as its checkpoint folder.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or strikeline.store.dir) to a shared folder: "
                "jobs store their state and lineage cuts there"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strikeline-"))
        current = sc.getCheckpointDir()
    return current


def store_for(spark: SparkSession, source_dir: str) -> str:
    """The store folder of one landed source folder, so different inputs never mix."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source_dir)) or "root"
    return os.path.join(work_root(spark), "store", f"{name}-{tag}")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0
    )


def touched(df: DataFrame, column: str) -> list:
    """The distinct non-null values of a partition column, such as a batch's trade dates: one value per partition."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of `df` whose key is not stored yet.

    `df` must already hold one row per key; nulls in a key are equal. An anti
    join doesn't prune partitions by itself, so the stored side is filtered to
    the values that the first partition column has in `df`.
    """
    new = df
    if table_exists(df.sparkSession, path):
        stored = df.sparkSession.read.schema(df.schema).parquet(path)
        if partition_by:
            df = cut_lineage(df)  # read twice, for the dates it touches and for the rows
            column = F.col(partition_by[0])
            stored = stored.filter(column.isin(touched(df, partition_by[0])) | column.isNull())
        stored = stored.select(*(F.col(k).alias(f"_stored_{k}") for k in key))
        new = df.join(stored, [df[k].eqNullSafe(stored[f"_stored_{k}"]) for k in key], "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in `df`, leaving the others untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result in the shared checkpoint folder.

    Reliable checkpoints survive executor loss, unlike cached or
    locally-checkpointed blocks.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
