"""Readers for the landed tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strikeline.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from a folder of Parquet tables."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def exchange_holidays(spark: SparkSession, base_dir: str, exch_id: str = "NSE") -> DataFrame:
    """The days (one column, day) on which an exchange is closed, each once, by its holiday calendar."""
    listed = read_table(spark, base_dir, "holidays")
    return listed.where((listed["exch_id"] == exch_id) & listed["day"].isNotNull()).select("day").distinct()


class Tables:
    """Lazy accessor for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def read_evolved(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Read Parquet file sets written before and after columns were added, as one table.

    The explicit target schema makes columns missing from older files read
    as null, with no rewrite of the old files and no per-file schema merge
    on the driver.
    """
    return spark.read.schema(schema).parquet(*paths)
