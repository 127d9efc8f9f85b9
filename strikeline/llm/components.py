"""Connected components of a large, sparse set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strikeline.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """The component of every linked id: (id, component), its least id.

    `links` has two long columns, a and b; order, repeats and self-links don't
    matter, links with a null end are ignored. Each round points every id at
    the least id among its neighbours (first among the larger ones, then among
    the smaller), which turns the links into stars in a logarithmic number of
    rounds. Minima are combined before shuffling, so an id with very many
    links costs no single task more than its share.
    """

    def least(pairs: DataFrame) -> DataFrame:
        """For each u its neighbours v and the least m of them and u."""
        low = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        return pairs.join(low, "u")

    a, b = links.columns
    edges = keep(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} != {b}").distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        small = least(large)
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = keep(small.where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        state = now
