"""Periodic runs in texts: stretches of words that repeat the same few words over and over."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strikeline.llm.recompression import equal_words, grammar, mirrored
from strikeline.llm.tables import by_bytes
from strikeline.llm.textbytes import flat_bytes, word_bounds, word_hashes

#: Least length of a run in words; it also holds its period at least twice.
LEAST = 12
#: Bytes of text whose grammar is held at a time; a longer text is taken alone.
SLICE = 1 << 20
#: Pairs of grid points that are looked at together.
POINTS = 1 << 19
#: Points inside a run of so many words are not extended again for multiples of its period.
VERY_LONG = 1 << 12

RUNS = "array<struct<start: long, length: long, period: long>>"


def _grid(firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All (text, word, period) to look at.

    A run of period q has a stretch of at least max(q, LEAST - q) words that
    equal those q further on, so a grid of that step has a point in it.
    """
    sizes = np.diff(firsts)
    periods = np.where(sizes >= LEAST, sizes // 2, 0)
    texts = np.repeat(np.arange(len(sizes)), periods)
    q = np.arange(1, len(texts) + 1) - np.repeat(np.cumsum(periods) - periods, periods)
    step = np.maximum(q, LEAST - q)
    points = -(-(sizes[texts] - q) // step)
    total = np.cumsum(points)
    a = 0
    while a < len(q):
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + POINTS, side="right")))
        n = points[a:b]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        text = np.repeat(texts[a:b], n)
        yield text, firsts[text] + at * np.repeat(step[a:b], n), np.repeat(q[a:b], n)
        a = b


def find_runs(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some texts as (text, start in it, length, smallest period), by text, start and period.

    `words` holds the words' hashes and `firsts` where each text's begin, then
    their end. Words that equal those a period further on are extended to
    both sides by the grammar of the texts, read forwards and backwards.
    """
    found = []
    forth = back = known = None
    for text, at, q in _grid(firsts):
        same = words[at] == words[at + q]
        if known is not None:
            same &= (at + q >= known[0][at]) | (q % known[1][at] != 0)
        same = np.flatnonzero(same)
        if not len(same):
            continue
        if forth is None:
            forth = grammar(words, firsts)
            back = mirrored(forth)
        text, at, q = text[same], at[same], q[same]
        after = np.minimum(equal_words(forth, at, at + q), firsts[text + 1] - at - q)
        before = np.minimum(equal_words(back, len(words) - at, len(words) - at - q), at - firsts[text])
        length = before + after + q
        long = length >= np.maximum(LEAST, 2 * q)
        rows = np.stack([text, at - before - firsts[text], length, q])[:, long]
        found.append(np.unique(rows, axis=1))
        for i, s, size, p in found[-1][:, found[-1][2] >= VERY_LONG].T:
            if known is None:
                known = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
            begin, end = firsts[i] + s, firsts[i] + s + size
            if known[0][begin] < end:
                known[0][begin:end], known[1][begin:end] = end, p
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 4
    text, start, length, q = np.concatenate(found, axis=1)
    order = np.lexsort([q, length, start, text])
    text, start, length, q = text[order], start[order], length[order], q[order]
    new = np.ones(len(q), dtype=bool)  # the same stretch also has the multiples of its period
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    text, start, length, q = text[new], start[new], length[new], q[new]
    order = np.lexsort([q, start, text])
    return text[order], start[order], length[order], q[order]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text", SLICE):
        data, offsets = flat_bytes(batch.column("text"))
        begins, ends = word_bounds(data, offsets)
        firsts = np.searchsorted(begins, offsets)
        text, start, length, period = find_runs(word_hashes(data, begins, ends, fold_case=False), firsts)
        bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
        whole, kept = data.tobytes(), []
        for i in range(batch.num_rows):
            words = whole[offsets[i] : offsets[i + 1]].split()
            a, b = bounds[i], bounds[i + 1]
            if b > a:
                step = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(step, start[a:b] + period[a:b], 1)
                np.add.at(step, start[a:b] + length[a:b], -1)
                words = compress(words, (np.cumsum(step[:-1]) == 0).tolist())
            kept.append(b" ".join(words))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(firsts)),
                pa.ListArray.from_arrays(bounds.astype(np.int32), runs),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    A run is a stretch of at least 12 words in which words q apart are equal,
    for its smallest period q and at least two periods, and which no
    neighbouring word extends. Words are split at ASCII white space. Returns
    for every row doc_id, n_words, runs (start as a word number from 0, length
    and period, by start and period) and collapsed: the words that no run
    repeats from its first period, joined by one space. A null text counts as
    empty; rows are judged one by one, whatever their doc_id; other columns
    are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_collapsed, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_summaries(documents: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents)
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as size, r.start, r.period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.size div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
