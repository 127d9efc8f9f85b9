"""From raw documents to training tokens, in five stages that are each stored.

    python -c "import corpus_pipeline as p; from pyspark.sql import SparkSession as S; p.run(S.builder.getOrCreate(), 'tables')"
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from strikeline.llm import bpe, mixing, near_copies, quality, repeats
from strikeline.llm.tables import read_table
from strikeline.sinks import work_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are fit for training by the usual measures of their language and source."""
    return quality.drop_poor(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one already has."""
    return repeats.drop_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for, in mixed order."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids beside each document's own columns, checked by decoding them again."""
    vocabulary = bpe.default_vocabulary()
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.withColumn("n_tokens", F.expr("cast(octet_length(tokens) div 4 as long)")).withColumn("round_trip", same).drop("text", "decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each result is stored as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
