"""Removal of repeated passages of 20 words or more, also within one text.

Recompression names runs and pairs of words in rounds, so equal passages get
equal names inside, wherever they stand. Every window of 20 words thereby
points to one of the boundaries between symbols that its own words determine.
Windows meet by what surrounds that boundary, and of equal ones all but the
earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strikeline.llm.recompression import named_pairs, named_runs
from strikeline.llm.tables import TEXT_BYTES, by_bytes, keep, read_table
from strikeline.llm.textbytes import BASE, flat_bytes, powers, spread, word_bounds, word_hashes

#: Words of a window.
WINDOW = 20
#: Rounds of recompression. What determines a boundary grows by a symbol on both sides
#: each time; after three it is about seven words, few enough to lie inside most windows.
ROUNDS = 3
#: Windows that one task compares for one boundary; more of them are dealt out one by one.
TOGETHER = 1 << 20

POSTED = "key long, doc_id long, text_hash int, start long, windows array<long>, size long"
FOUND = "doc_id long, text_hash int, begin long, end long, window long"


def window_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each window of 20 words in a row."""
    spans, done, out = words, 0, None
    for bit in range(WINDOW.bit_length()):
        size = 1 << bit
        if bit:
            half = size // 2
            spans = spans[:-half] + spans[half:] * np.uint64(pow(BASE, half, 2**64))
        if WINDOW & size:
            part = spans[done:] * np.uint64(pow(BASE, done, 2**64))
            out = part if out is None else out[: len(part)] + part[: len(out)]
            done += size
    return spread(out[: len(words) - WINDOW + 1])


def boundaries(words: np.ndarray, firsts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each round, the words from and up to which each boundary that is left is determined, as rising arrays.

    Whether two symbols join depends on their names alone, and so on all words
    from the boundary before them to the one after them in the round before.
    """
    fixed = np.zeros(len(words), dtype=bool)
    fixed[firsts[firsts < len(words)]] = True
    low = high = np.arange(len(words) + 1)
    out, names = [], words
    for number in range(ROUNDS):
        size = len(names)
        names, first = named_runs(names, fixed) if number % 2 else named_pairs(names, fixed, number)
        fixed, left = fixed[first], np.append(first, size)
        low = np.where(left > 0, low[left - 1], -1)
        high = np.append(high, len(words) + WINDOW)[left + 1]
        out.append((low, high))
    return out


def _surroundings(words: np.ndarray, firsts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For the window at each start a hash of the words that determine the boundary it points to.

    That is the boundary of the last round with the least such hash. A window
    inside a long run may have none; it points to one of an earlier round.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    size = 1 << len(words).bit_length()
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(BASE, size)[: len(words)], out=total[1:])
    back = powers(pow(BASE, -1, 2**64), size)
    left = np.arange(len(starts))
    for low, high in reversed(boundaries(words, firsts)):
        own = starts[left]
        a, b = np.searchsorted(low, own), np.searchsorted(high, own + WINDOW, side="right")
        some = np.flatnonzero(b > a)
        a, b = a[some], b[some]
        lo, hi = np.maximum(low, 0), np.minimum(high, len(words))
        least = spread((total[hi] - total[lo]) * back[lo] + (hi - lo).astype(np.uint64))
        wide, k = np.frexp((b - a).astype(np.float64))[1] - 1, 0
        while len(some):
            now = wide == k
            out[left[some[now]]] = np.minimum(least[a[now]], least[b[now] - (1 << k)])
            if k == (wide.max() if len(wide) else 0):
                break
            least = np.minimum(least[: -(1 << k)], least[1 << k :])
            k += 1
        left = np.delete(left, some)
        if not len(left):
            break
    return out


def _first_places(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each hash the least place at which it stands."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    out = np.empty(len(places), dtype=np.int64)
    out[order] = np.repeat(np.minimum.reduceat(places[order], new), np.diff(np.append(new, len(order)))) if len(order) else 0
    return out


def _stretches(*columns: np.ndarray) -> np.ndarray:
    """Where a row doesn't follow the one before: the first column rises by one, the others stay the same."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = columns[0][1:] != columns[0][:-1] + 1
    for column in columns[1:]:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that no earlier one in the same slice of documents equals, and where the others stand."""
    for batch in by_bytes(batches, "text", TEXT_BYTES // 2):
        ids, marks = (batch.column(c).to_numpy() for c in ("doc_id", "text_hash"))
        data, offsets = flat_bytes(batch.column("text"))
        begins, ends = word_bounds(data, offsets)
        firsts = np.searchsorted(begins, offsets)
        if len(begins) < WINDOW:
            continue
        words = word_hashes(data, begins, ends, fold_case=False)
        counts = np.maximum(np.diff(firsts) - WINDOW + 1, 0)
        text = np.repeat(np.arange(len(ids)), counts)
        inner = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = firsts[text] + inner
        hashes = window_hashes(words)[starts]
        places = (np.unique(ids, return_inverse=True)[1][text] << np.int64(32)) | inner
        fresh = _first_places(hashes, places) == places
        key = _surroundings(words, firsts, starts[fresh])

        first = _stretches(starts[fresh], text[fresh], key)
        old = _stretches(starts[~fresh], text[~fresh])
        sizes = np.diff(np.append(old, (~fresh).sum()))
        own, gone = np.flatnonzero(fresh)[first], np.flatnonzero(~fresh)[old]
        both = np.concatenate([own, gone])
        columns = [
            np.concatenate([key[first], spread(hashes[gone] + ids[text[gone]].astype(np.uint64))]).view(np.int64),
            ids[text[both]],
            marks[text[both]],
            inner[both],
            pa.ListArray.from_arrays(
                pa.array(np.concatenate([first, np.full(len(old) + 1, fresh.sum())]).astype(np.int32)), pa.array(hashes[fresh].view(np.int64))
            ),
            np.concatenate([np.zeros(len(first), dtype=np.int64), sizes]),
        ]
        table = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "doc_id", "text_hash", "start", "windows", "size"])
        for i in range(0, len(both), 1 << 16):
            yield table.slice(i, 1 << 16)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of words that an earlier window covers too.

    Where too many windows surround one boundary, each goes out by itself with
    its hash, to be compared in another task.
    """

    def rows(doc, mark, begin, end, window=None) -> pa.RecordBatch:
        window = pa.nulls(len(doc), pa.int64()) if window is None else pa.array(window)
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(mark), pa.array(begin), pa.array(end), window], names=["doc_id", "text_hash", "begin", "end", "window"])

    for table, whole in _bounded_groups(batches):
        doc, mark, start, size = (table.column(c).to_numpy() for c in ("doc_id", "text_hash", "start", "size"))
        old = size > 0
        yield rows(doc[old], mark[old], start[old], start[old] + size[old] + WINDOW - 1)
        windows = table.column("windows").combine_chunks()
        sizes = windows.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(doc)), sizes)
        at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = windows.flatten().to_numpy()
        if not whole:
            yield rows(doc[row], mark[row], at, at + WINDOW, hashes)
            continue
        places = (np.unique(doc, return_inverse=True)[1][row] << np.int64(32)) | at
        again = _first_places(hashes, places) < places
        row, at = row[again], at[again]
        first = _stretches(at, row)
        if len(first):
            last = np.append(first[1:], len(row)) - 1
            yield rows(doc[row[first]], mark[row[first]], at[first], at[last] + WINDOW)


def _bounded_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Tables of whole groups from batches sorted by key; groups with too many windows come in parts, marked False."""
    held: list[pa.RecordBatch] = []
    open_key, parted = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        same = int(np.searchsorted(keys, open_key, side="right")) if open_key == keys[0] else 0
        if same:
            held.append(batch.slice(0, same))
            parted |= sum(len(b.column("windows").flatten()) for b in held) > TOGETHER
            if parted:
                yield pa.Table.from_batches(held), False
                held = []
        if same < len(keys):
            last = int(np.searchsorted(keys, keys[-1]))
            whole = [*held, batch.slice(same, last - same)]
            if sum(b.num_rows for b in whole):
                yield pa.Table.from_batches(whole), True
            held, open_key, parted = [batch.slice(last)], keys[-1], False
    if held:
        yield pa.Table.from_batches(held), True


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        sizes, removed, kept = [], [], []
        for text, mark, ranges in zip(*(batch.column(c).to_pylist() for c in ("text", "text_hash", "ranges"))):
            words = (text or "").encode().split()
            sizes.append(len(words))
            ranges = [r for r in ranges or () if r["text_hash"] == mark]
            if ranges:
                step = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(step, [r["begin"] for r in ranges], 1)
                np.add.at(step, [r["end"] for r in ranges], -1)
                words = list(compress(words, (np.cumsum(step[:-1]) == 0).tolist()))
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept"])


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Where words are covered by a window that also starts earlier: (doc_id, text_hash, begin, end), which may overlap.

    `texts` has doc_id, text and text_hash, which tells texts with one doc_id apart.
    """
    usable = texts.where("doc_id is not null and text is not null")
    posted = usable.mapInArrow(_posted, POSTED)
    found = keep(posted.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated, FOUND))
    place = F.struct("doc_id", "begin")
    single = found.where("window is not null").withColumn("again", place > F.min(place).over(Window.partitionBy("window")))
    ranges = ["doc_id", "text_hash", "begin", "end"]
    return found.where("window is null").select(ranges).union(single.where("again").select(ranges))


def cut_repeated_windows(documents: DataFrame) -> DataFrame:
    """Remove from each text the words of passages that stand earlier, in another text or its own.

    A word goes if 20 consecutive words that cover it, of one document, also
    start in a document with a smaller doc_id or further up in the same one;
    texts are judged as they came in. Words are split at ASCII white space.
    Returns for every row doc_id, n_words, n_removed and kept, the words left,
    joined by one space. A null text counts as empty. Of rows with one doc_id,
    equal texts don't count against each other, and in different ones the
    window that starts first stays. Rows without a doc_id stay whole and take
    nothing from others. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumn("text_hash", F.hash("text"))
    ranges = repeated_ranges(texts).groupBy("doc_id").agg(F.collect_list(F.struct("text_hash", "begin", "end")).alias("ranges"))
    return texts.join(ranges, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without repeated passages."""
    cut = cut_repeated_windows(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
