"""Mixing sources to target weights along a low-discrepancy schedule.

Only built-in DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strikeline.llm.tables import keep, read_table

#: Weights of the sources in code-point order, repeating; rows without a source come last.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Most often that a source may be repeated.
REPEATS = 2
#: Words per block, the unit in which sources alternate.
BLOCK_WORDS = 1024
#: Rows that are ordered together in one task.
STRETCH_ROWS = 1024
#: Slots of the schedule made in one go.
SLOT_RUN = 65536


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source.

    `sizes` has source, n_rows and source_size. Targets follow the weights,
    but stop at twice a source's size; what a full source can't take is shared
    by weight among the others. That level is the highest that any number of
    full sources (those that fill up first) would give. Adds source_no and
    target. The windows here run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.col("source_no") - 1, F.lit(len(WEIGHTS))) + 1)
    ranked = sizes.withColumn("source_no", place).withColumn("weight", weight)
    ranked = ranked.withColumn("most", F.col("source_size") * REPEATS)
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(SHARE) - full) / open_weight
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_no", "n_rows", "source_size", "target")
    )


def running_total(rows: DataFrame, group: str, stretch: str, order: list[Column], size: str) -> DataFrame:
    """Add `begin`, the total of `size` in the rows before within each group, and `place`, the row's number in its stretch.

    `stretch` cuts a group into pieces that follow each other in the order
    wanted, so that no task orders a whole group: pieces are summed up on
    their own and then moved by the total of the pieces before.
    """
    own = Window.partitionBy(group, stretch).orderBy(*order)
    before = Window.unboundedPreceding, -1
    totals = rows.groupBy(group, stretch).agg(F.sum(size).alias("total"))
    ahead = F.coalesce(F.sum("total").over(Window.partitionBy(group).orderBy(stretch).rowsBetween(*before)), F.lit(0))
    totals = totals.select(group, stretch, ahead.alias("ahead"))
    inner = F.coalesce(F.sum(size).over(own.rowsBetween(*before)), F.lit(0))
    placed = rows.withColumns({"begin": inner, "place": F.row_number().over(own)})
    return placed.join(totals, [group, stretch]).withColumn("begin", F.col("begin") + F.col("ahead")).drop("ahead")


def reverse_bits(value: str, bits: str) -> Column:
    """The lowest `bits` bits of a long in reverse order: a van der Corput point times 2 ** bits."""
    turned = value
    for shift, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF)):
        turned = f"(shiftrightunsigned({turned}, {shift}) & {mask}L | shiftleft({turned} & {mask}L, {shift}))"
    turned = f"(shiftrightunsigned({turned}, 32) | shiftleft({turned}, 32))"
    return F.expr(f"shiftrightunsigned({turned}, 64 - {bits})")


def source_slots(targets: DataFrame) -> DataFrame:
    """The schedule: (source_no, slot, block), where slots in order alternate between sources by target.

    Each source owns as many neighbouring points of a grid as it needs blocks.
    Read in van der Corput order, the grid spreads each source's points evenly
    over the whole schedule; their ranks are the numbers of the source's blocks.
    """
    everything = Window.orderBy("source_no")
    need = targets.withColumn("need", F.ceil(F.floor("target") / BLOCK_WORDS).cast("long"))
    need = need.withColumn("last", F.sum("need").over(everything)).withColumn("first", F.col("last") - F.col("need"))
    total = F.max("last").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    need = need.withColumn("bits", F.greatest(F.lit(1), F.length(F.bin(total)))).where("need > 0")
    runs = need.select("source_no", "first", "last", "bits", "need", F.explode(F.expr(f"sequence(first, last - 1, {SLOT_RUN}L)")).alias("run"))
    points = runs.repartition("source_no", "run").withColumn(
        "point", F.explode(F.expr(f"sequence(run, least(run + {SLOT_RUN}, last) - 1)"))
    )
    slots = points.withColumn("slot", reverse_bits("point", "bits")).withColumn("one", F.lit(1).cast("long"))
    stretch = F.expr(f"cast(floor(slot / pow(2, bits) * ceil(need / {STRETCH_ROWS})) as long)")
    ranked = running_total(slots.withColumn("stretch", stretch), "source_no", "stretch", [F.col("slot")], "one")
    return ranked.select("source_no", "slot", F.col("begin").alias("block"))


def mix_schedule(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lay out the mix: all documents with their source's target, and the pieces taken in order.

    A document's size is its number of words (runs without ASCII white space;
    null: 0). Each source's documents are shuffled by a hash, laid end to end
    and cut into blocks of equal words, which the source's slots take in turn,
    starting over when a source is used up. Reruns give the same mix.

    Returns (line, pieces). line: row_key, doc_id, text_hash, size,
    source_size, target, one row for each of `documents`. pieces: slot,
    row_key, turn (0 for the first time, 1 for the repeat), first_word,
    n_words.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))
    rows = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("text_hash"), words.alias("size")
    )
    rows = keep(rows)
    sizes = rows.groupBy("source").agg(F.count("*").alias("n_rows"), F.sum("size").alias("source_size"))
    targets = keep(source_targets(sizes))
    shuffled = (
        rows.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "text_hash", "size", "source_no", "source_size", "target", "n_rows")
        .withColumn("draw", F.xxhash64("doc_id", "text_hash", F.lit("mix")))
        .withColumn("stretch", F.pmod(F.col("draw"), F.ceil(F.col("n_rows") / STRETCH_ROWS)))
    )
    order = [F.col(c) for c in ("draw", "doc_id", "text_hash")]
    line = running_total(shuffled, "source_no", "stretch", order, "size")
    line = keep(line.withColumn("row_key", F.struct("source_no", "stretch", "place")).drop("draw", "stretch", "place", "n_rows"))

    turns = line.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(REPEATS - 1))))
    turns = turns.withColumn("low", F.col("begin") + F.col("turn") * F.col("source_size"))
    turns = turns.withColumn("high", F.least(F.col("low") + F.col("size"), F.floor("target"))).where("high > low")
    pieces = turns.withColumn("block", F.explode(F.expr(f"sequence(low div {BLOCK_WORDS}, (high - 1) div {BLOCK_WORDS})")))
    first = F.greatest(F.col("low"), F.col("block") * BLOCK_WORDS)
    taken = pieces.join(source_slots(targets), ["source_no", "block"]).select(
        "slot",
        "row_key",
        "turn",
        (first - F.col("low")).alias("first_word"),
        (F.least(F.col("high"), (F.col("block") + 1) * BLOCK_WORDS) - first).alias("n_words"),
    )
    return line, taken


def mix(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the schedule takes most of it.

    Columns are those of `documents`. Within each output partition, which
    holds a random share of the mix, rows follow the schedule. Rows without
    words are never taken; rows alike in doc_id and text are taken alike.
    """
    line, pieces = mix_schedule(documents)
    turns = pieces.groupBy("row_key", "turn").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("_slot"))
    turns = turns.join(line, "row_key").where("2 * taken >= size")
    turns = turns.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "turn").agg(F.min("_slot").alias("_slot"))
    names = documents.columns
    texts = documents.toDF(*(n if n in ("doc_id", "text") else f"c{i}" for i, n in enumerate(names)))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return texts.hint("merge").join(turns, same).sortWithinPartitions("_slot").select(*texts.columns).toDF(*names)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    line, pieces = mix_schedule(read_table(spark, source_dir, "documents"))
    taken = pieces.groupBy("row_key").agg(F.sum("n_words").alias("taken"))
    return line.join(taken, "row_key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )
