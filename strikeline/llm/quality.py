"""Quality rules whose limits follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strikeline.llm.tables import by_bytes, keep, read_table
from strikeline.llm.textbytes import SHINGLE_WORDS, flat_bytes, shingles, spread, word_bounds, word_hashes

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the flags between each two offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[offsets])


def _first_seen(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal values of one owner: whether each is the first, and how many there are."""
    order = np.lexsort([values, owner])
    new = np.concatenate([[True], (values[order][1:] != values[order][:-1]) | (owner[order][1:] != owner[order][:-1])])
    first, count = np.empty(len(values), dtype=bool), np.empty(len(values), dtype=np.int64)
    first[order] = new
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(values)))
    count[order] = np.repeat(sizes, sizes)
    return first, count


def measure(column: pa.Array) -> list[np.ndarray]:
    """The five measures of each text, in the order of MEASURES."""
    data, offsets = flat_bytes(column)
    if not len(data):
        return [np.zeros(len(column), dtype=np.int64) for _ in MEASURES]
    begins, ends = word_bounds(data, offsets)
    firsts = np.searchsorted(begins, offsets)
    owner = np.repeat(np.arange(len(column)), np.diff(firsts))

    space = (data == 32) | ((data >= 9) & (data <= 13))
    characters = _per_text(((data & 0xC0) != 0x80) & ~space, offsets)
    symbols = _per_text(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)), offsets)

    hashes = word_hashes(data, begins, ends, fold_case=False)
    runs, bounds = shingles(hashes, firsts)
    counts = np.diff(firsts)
    of_run = np.repeat(np.arange(len(column)), np.diff(bounds))
    start = np.arange(len(runs)) - np.repeat(bounds[:-1], np.diff(bounds)) + firsts[of_run]
    full = counts[of_run] >= SHINGLE_WORDS
    runs, of_run, start = runs[full], of_run[full], start[full]
    step = np.zeros(len(begins) + 1, dtype=np.int64)
    if len(runs):
        twice = start[_first_seen(runs, of_run)[1] > 1]
        np.add.at(step, twice, 1)
        np.add.at(step, twice + SHINGLE_WORDS, -1)
    repeated = _per_text(np.cumsum(step[:-1]) > 0, firsts)

    breaks = np.flatnonzero(data == 10)
    line_begin = np.unique(np.concatenate([offsets[:-1][counts > 0], breaks + 1]))
    line_end = np.append(line_begin[1:], len(data))
    worded = np.searchsorted(begins, line_end) > np.searchsorted(begins, line_begin)
    line_begin, line_end = line_begin[worded], line_end[worded]
    line_end = np.minimum(line_end, offsets[np.searchsorted(offsets, line_begin, side="right")])
    line_end = line_end - (data[line_end - 1] == 10)
    lines = word_hashes(data, line_begin, line_end, fold_case=False)
    of_line = np.searchsorted(offsets, line_begin, side="right") - 1
    again = ~_first_seen(spread(lines + (line_end - line_begin).astype(np.uint64)), of_line)[0] if len(lines) else np.zeros(0, dtype=bool)
    dup_lines = np.bincount(of_line[again], minlength=len(column))
    return [counts, characters, symbols, dup_lines, repeated]


def with_measures(documents: DataFrame) -> DataFrame:
    """All columns of `documents`, which has a column text, and the measures of each text."""
    names = documents.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes([batch.rename_columns([f"c{i}" for i in range(batch.num_columns)])], f"c{at}"):
                found = [pa.array(x.astype(np.int64)) for x in measure(part.column(at))]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names=[*names, *MEASURES])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, *(StructField(m, LongType()) for m in MEASURES)]))


#: What follows the language and source, as text over the measures.
RATES = {
    "word_length": "word_chars / n_words",
    "symbol_rate": "n_symbols / n_words",
    "dup_line_rate": "n_dup_lines / n_words",
}
#: A group's usual values reach as far as this share of its documents. Rarer kinds
#: of text, as junk is, don't move them; tables or code in every fifth document do.
SHARE = 0.9
#: A document may have so many times the highest usual value ...
TIMES = {"word_length": 1, "symbol_rate": 4, "dup_line_rate": 4}
#: ... and this much more in any case, so that a very uniform group loses nothing.
SLACK = {"word_length": 2, "symbol_rate": 0.15, "dup_line_rate": 0.05}
#: A few documents tell little about what is usual for a source, so limits leave this much more room the smaller it is.
ROOM = {"word_length": 1, "symbol_rate": 1, "dup_line_rate": 0.1}
#: Rates of short texts scatter more: this over the square root of the word count is added.
SCATTER = {"word_length": 10, "symbol_rate": 0, "dup_line_rate": 0.3}
#: A source is judged as if it held so many more documents that are usual for its
#: language. They weigh most for a handful of documents and fade as the source grows.
PRIOR = 40


def group_limits(measured: DataFrame) -> DataFrame:
    """Least and most of each rate that a document may have, per language and source.

    Quantiles come from sketches that Spark builds per task and merges, so
    memory doesn't grow with a group.
    """
    sketches = {r: F.kll_sketch_agg_double(r).alias(r) for r in RATES}
    good = measured.where("not base_failed")
    groups = good.rollup("lang", "source").agg(F.grouping_id().alias("level"), F.count("*").alias("n"), *sketches.values())
    groups = keep(groups.where("level <= 1"))
    percent = F.array(*(F.lit(i / 100) for i in range(101)))
    quantiles = [F.kll_sketch_get_quantile_double(r, percent).alias(r) for r in RATES]
    own = groups.where("level = 0").select("lang", "source", "n", *quantiles).alias("own")
    wide = groups.where("level = 1").select("lang", *quantiles).alias("wide")

    # The added documents may all lie below the highest tenth, so it begins lower among the source's own.
    share = F.greatest(SHARE - (1 - SHARE) * PRIOR / F.col("own.n"), F.lit(0.0))
    at, top = F.round(share * 100).cast("int"), round(SHARE * 100)
    weight = PRIOR / (PRIOR + F.col("own.n"))
    limits = []
    for r in RATES:
        mine, usual = F.col(f"own.{r}"), F.col(f"wide.{r}")
        low = (1 - weight) * mine[100 - at] + weight * usual[100 - top]
        high = (1 - weight) * mine[at] + weight * usual[top]
        slack = SLACK[r] + weight * ROOM[r]
        limits += [(low - slack).alias(f"{r}_least"), (high * TIMES[r] + slack).alias(f"{r}_most")]
    return own.join(wide, F.col("own.lang").eqNullSafe(F.col("wide.lang"))).select("own.lang", "own.source", *limits)


def _rated(measured: DataFrame) -> DataFrame:
    """Add base_failed and the rates."""
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    rates = {r: F.expr(f"case when n_words > 0 then {rule} end") for r, rule in RATES.items()}
    return measured.withColumns({"base_failed": failed, **rates})


def _verdicts(rated: DataFrame, limits: DataFrame) -> DataFrame:
    """Add kept by the limits of each row's group."""
    lang, source = (F.col(f"d.{c}").cast("string") for c in ("lang", "source"))
    same = lang.eqNullSafe(F.col("own.lang")) & source.eqNullSafe(F.col("own.source"))
    joined = rated.alias("d").join(limits.alias("own"), same, "left")
    usual = F.lit(True)
    for r in RATES:
        scatter = SCATTER[r] / F.sqrt(F.greatest("d.n_words", F.lit(1)))
        usual = usual & (F.col(f"d.{r}") <= F.col(f"own.{r}_most") + scatter)
        if r == "word_length":
            usual = usual & (F.col(f"d.{r}") >= F.col(f"own.{r}_least") - scatter)
    return joined.select("d.*", (~F.col("d.base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))


def _measured(documents: DataFrame) -> DataFrame:
    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("lang", "source")), "text"]
    return _rated(keep(with_measures(documents.select(*columns)).drop("text")))


def judge(documents: DataFrame) -> DataFrame:
    """Measure every document and decide which to keep.

    Returns for every row doc_id, the measures n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words, base_failed (under ten words, or over a
    fifth of the words in repeated five-word windows) and kept. A document
    that passes the base rules is dropped only if it has far more symbols or
    repeated lines, or far longer or shorter words, than is usual for its
    language and source. A null text counts as empty and fails; null languages
    and sources are groups of their own.
    """
    measured = _measured(documents)
    return _verdicts(measured, keep(group_limits(measured))).select("doc_id", *MEASURES, "base_failed", "kept")


def drop_poor(documents: DataFrame) -> DataFrame:
    """The documents that `judge` keeps, with their own columns.

    Texts are measured again where they lie, so only the limits are sent around.
    """
    limits = keep(group_limits(_measured(documents)))
    names = documents.columns
    plain = documents.toDF(*(n if n in ("text", "lang", "source") else f"_{i}" for i, n in enumerate(names)))
    kept = _verdicts(_rated(with_measures(plain)), limits).where("kept")
    return kept.select(*plain.columns).toDF(*names)


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, source_dir, "documents"))
