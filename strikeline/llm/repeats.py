"""Removal of passages that repeat across documents, byte for byte.

A repeated passage is found through anchors: every window of 50 bytes
designates its 16 bytes with the least hash, so equal windows designate equal
anchors. Anchors that occur in one document only are dropped; around the
others, fragments of text meet by anchor, and a suffix array over the
fragments, with the tree of its common-prefix intervals, yields the maximal
repeats with all their occurrences. An anchor with too many different
surroundings for one task is left to a second way: there the windows themselves
are shuffled and find their equals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from strikeline.llm.tables import TEXT_BYTES, by_bytes, keep, read_table, whole_groups
from strikeline.llm.textbytes import BASE, byte_values, flat_bytes, spread

#: Least length of a repeat in bytes.
WINDOW = 50
#: Bytes of an anchor.
ANCHOR = 16
#: Window starts handled at a time; positions within fit the low bits of a sort key.
STRETCH = 1 << 18
#: Different surroundings of an anchor that one task compares.
CROWD = 8192
#: Room for the longest fragment (all windows that can share one anchor) in whole machine words.
FRAGMENT = math.ceil((2 * WINDOW - ANCHOR) / 8) * 8


def _anchors(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows that designate one anchor: (text, first window, last window, anchor's hash)."""
    mask = np.uint64(STRETCH * 2 - 1)
    for first in range(0, len(data) - WINDOW + 1, STRETCH):
        piece = byte_values(False)[data[first : first + STRETCH + WINDOW - 1]]
        spans, size = {1: piece}, 1
        while size * 2 <= ANCHOR:
            spans[size * 2] = spans[size][:-size] + spans[size][size:] * np.uint64(pow(BASE, size, 2**64))
            size *= 2
        grams, done = None, 0
        for size in sorted(spans, reverse=True):
            if ANCHOR - done >= size:
                part = spans[size][done:] * np.uint64(pow(BASE, done, 2**64))
                grams = part if grams is None else grams[: len(part)] + part[: len(grams)]
                done += size
        grams = spread(grams[: len(piece) - ANCHOR + 1])
        least = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
        width, wide = WINDOW - ANCHOR + 1, 1
        while wide * 2 <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if wide < width:
            least = np.minimum(least[: len(least) - width + wide], least[width - wide :])
        at = (least & mask).astype(np.int64)
        starts = np.arange(first, first + len(at))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, first, first + len(at))))
        inside = starts + WINDOW <= offsets[text + 1]
        starts, at, text = starts[inside], at[inside], text[inside]
        if not len(starts):
            continue
        new = np.flatnonzero((at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
        begin, end = np.concatenate([[0], new]), np.concatenate([new, [len(at)]]) - 1
        yield text[begin], starts[begin], starts[end], grams[at[begin]]


def _postings(buckets: int):
    """Anchors of each slice of documents, packed by bucket.

    Of an anchor that several documents of a slice hold, two go to its bucket;
    the rest are known to be repeated and only pass through some bucket. So a
    passage in very many documents doesn't pile up in one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 2 * TEXT_BYTES):
            ids = batch.column("doc_id").to_numpy()
            data, offsets = flat_bytes(batch.column("text"))
            found = [(ids[text], gram) for text, _, _, gram in _anchors(data, offsets)]
            if not found:
                continue
            docs, grams = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort([docs, grams])
            docs, grams = docs[order], grams[order]
            fresh = np.concatenate([[True], (docs[1:] != docs[:-1]) | (grams[1:] != grams[:-1])])
            docs, grams = docs[fresh], grams[fresh]
            second = np.concatenate([[False], grams[1:] == grams[:-1]])
            third = second & np.concatenate([[False], second[:-1]])
            bucket = _bucket(grams, buckets)
            bucket[third] = docs[third] % buckets
            order = np.lexsort([third, bucket])
            docs, grams, third, bucket = docs[order], grams[order], third[order], bucket[order]
            cuts = [0, *(np.flatnonzero((np.diff(bucket) != 0) | (third[1:] != third[:-1])) + 1), len(docs)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                by_doc = a + np.argsort(docs[a:b], kind="stable")
                own = grams[by_doc] if third[a] else _short(grams[by_doc])
                rows.append((int(bucket[a]), bool(third[a]), _packed(docs[by_doc]), own.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.bool_(), pa.binary(), pa.binary()))],
                names=["bucket", "known", "docs", "grams"],
            )

    return run


def _packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as the first one and the steps between them, in as few bytes as the largest step takes."""
    steps = np.diff(ascending)
    kind = next(k for k in ("<u1", "<u2", "<u4", "<u8") if not len(steps) or steps.max() < 256 ** int(k[2]))
    return kind[2].encode() + ascending[:1].astype("<i8").tobytes() + steps.astype(kind).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed[9:], dtype=f"<u{packed[:1].decode()}").astype(np.int64)
    return np.cumsum(np.concatenate([np.frombuffer(packed[1:9], dtype="<i8"), steps]))


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    return ((grams >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)


def _short(grams: np.ndarray) -> np.ndarray:
    """32 bits tell anchors of one bucket apart well enough: a clash only costs a needless comparison."""
    return (grams & np.uint64(2**32 - 1)).astype(np.uint32)


def _key(bucket: np.ndarray, short: np.ndarray) -> np.ndarray:
    return (bucket << np.int64(32)) | short.astype(np.int64)


def _repeated(buckets: int):
    """Documents with the anchors they share with another document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["bucket"]):
            for a, b in zip(cuts, cuts[1:]):
                bucket, known, docs, grams = (table.column(i).slice(a, b - a).to_pylist() for i in range(4))
                fresh = [i for i, old in enumerate(known) if not old]
                for i, old in enumerate(known):
                    if old:
                        own = np.frombuffer(grams[i], dtype=np.uint64)
                        yield _keys(_unpacked(docs[i]), _key(_bucket(own, buckets), _short(own)))
                if fresh:
                    doc = np.concatenate([_unpacked(docs[i]) for i in fresh])
                    gram = np.frombuffer(b"".join(grams[i] for i in fresh), dtype=np.uint32)
                    order = np.lexsort([doc, gram])
                    doc, gram = doc[order], gram[order]
                    begin = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
                    size = np.diff(np.append(begin, len(gram)))
                    several = np.repeat(doc[begin] != doc[begin + size - 1], size)
                    yield _keys(doc[several], _key(np.full(several.sum(), bucket[0]), gram[several]))

    return run


def _keys(docs: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(keys)], names=["doc_id", "key"])


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with compressed texts, the length in front: texts make up most of what is shuffled."""
    codec = pa.Codec("zstd", 3)
    for batch in by_bytes(batches, "text"):
        texts = [None if t is None else t.encode() for t in batch.column("text").to_pylist()]
        small = [None if t is None else len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in texts]
        yield _replaced(batch, pa.array(small, pa.binary()))


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with their texts, in slices of bounded size."""
    codec = pa.Codec("zstd")
    for batch in by_bytes(batches, "text", TEXT_BYTES // 2):
        texts = [
            None if t is None else codec.decompress(t[8:], int.from_bytes(t[:8], "little"), asbytes=True)
            for t in batch.column("text").to_pylist()
        ]
        yield _replaced(batch, pa.array(texts, pa.binary()).cast(pa.string()))


def _replaced(batch: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    columns = [texts if name == "text" else column for name, column in zip(batch.schema.names, batch.columns)]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def _fragments(buckets: int, places: bool):
    """The text around each shared anchor: all windows that designate it.

    With `places`, where each fragment stands; without, each distinct fragment
    of a slice of documents once, with the least and greatest doc_id there. So
    a passage in very many documents is folded up before it is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _restored(batches):
            batch = batch.filter(batch.column("keys").is_valid())
            data, offsets = flat_bytes(batch.column("text"))
            shared = np.sort(batch.column("keys").flatten().to_numpy())
            if not len(shared):
                continue
            ids, marks = batch.column("doc_id").to_numpy(), batch.column("text_hash").to_numpy()
            whole = data.tobytes()
            for text, begin, end, gram in _anchors(data, offsets):
                key = _key(_bucket(gram, buckets), _short(gram))
                at = np.minimum(np.searchsorted(shared, key), len(shared) - 1)
                hit = shared[at] == key
                text, begin, end, gram = text[hit], begin[hit], end[hit], gram[hit]
                fragments = [whole[a : b + WINDOW] for a, b in zip(begin.tolist(), end.tolist())]
                if places:
                    columns = {
                        "doc_id": ids[text],
                        "text_hash": marks[text],
                        "position": (begin - offsets[text]).astype(np.int32),
                        "fragment": pa.array(fragments, pa.binary()),
                    }
                else:
                    number: dict[bytes, int] = {}
                    which = np.array([number.setdefault(f, len(number)) for f in fragments], dtype=np.int64)
                    order = np.lexsort([ids[text], which])
                    last = np.flatnonzero(np.append(np.diff(which[order]) != 0, len(which) > 0))
                    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
                    columns = {
                        "anchor": gram[order[first]].view(np.int64),
                        "fragment": pa.array(list(number), pa.binary()),
                        "first_id": ids[text[order[first]]],
                        "last_id": ids[text[order[last]]],
                    }
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))

    return run


def maximal_repeats(fragments: list[bytes], groups: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Maximal repeats of 50 bytes or more within groups of fragments.

    Builds the sorted array of all suffixes that share their first 50 bytes
    with another, with the length of the prefix each shares with the one
    before, and scans it with a stack, which walks the tree of common-prefix
    intervals bottom-up. An interval whose occurrences all follow the same byte
    is part of a longer repeat and is skipped. Yields (length, fragments,
    offsets, least owner) for each repeat, with every occurrence.
    """
    sizes = np.array([len(f) for f in fragments])
    padded = np.zeros((len(fragments), 2 * FRAGMENT), dtype=np.uint8)
    padded[np.arange(2 * FRAGMENT)[None, :] < sizes[:, None]] = np.frombuffer(b"".join(fragments), dtype=np.uint8)
    counts = sizes - WINDOW + 1
    piece = np.repeat(np.arange(len(fragments)), counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, FRAGMENT, axis=1)[piece, offset]
    words = suffixes.view(">u8").astype(np.uint64)
    # Only suffixes that agree in 50 bytes have to be neighbours: order by a hash of those, then by what follows.
    whole, rest = divmod(WINDOW, 8)
    start = groups[piece].astype(np.uint64)
    for word in [*words.T[:whole], words[:, whole] >> np.uint64(64 - 8 * rest)]:
        start = spread(start * np.uint64(BASE) + word)
    by_start = np.argsort(start)
    same = start[by_start][1:] == start[by_start][:-1]
    shared = by_start[np.append(same, False) | np.append(False, same)] if len(start) else by_start
    order = shared[np.lexsort([*words[shared, whole:].T[::-1], start[shared]])]
    piece, offset, suffixes = piece[order], offset[order], suffixes[order]
    left = sizes[piece] - offset
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), FRAGMENT)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    common[(groups[piece[1:]] != groups[piece[:-1]]) | (common < WINDOW)] = 0
    before = np.where(offset > 0, padded[piece, offset - 1].astype(np.int64), -1 - np.arange(len(piece)))
    owner = owners[piece]
    common_, before_, owner_ = [*common.tolist(), 0], before.tolist(), owner.tolist()
    #: Open intervals: common length, first suffix, least owner, the byte before all (None once they differ).
    stack: list[tuple[int, int, int, int | None]] = []
    for i, length in enumerate(common_):
        if not length and not stack:
            continue
        first, least, byte = i, owner_[i], before_[i]
        while stack and stack[-1][0] > length:
            size, first, low, lead = stack.pop()
            least, byte = min(least, low), byte if byte == lead else None
            if byte is None:
                yield size, piece[first : i + 1], offset[first : i + 1], least
        if length:
            if stack and stack[-1][0] == length:
                size, first, low, lead = stack.pop()
                least, byte = min(least, low), byte if byte == lead else None
            stack.append((length, first, least, byte))


def _covers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of fragments that also occur in an earlier document, with that document."""
    for table, cuts in whole_groups(batches, ["anchor"]):
        fragments = table.column("fragment").to_pylist()
        first, last = table.column("first_id").to_numpy(), table.column("last_id").to_numpy()
        alone = np.flatnonzero(last > first)
        rows = [(alone, np.zeros(len(alone), dtype=np.int64), np.array([len(fragments[i]) for i in alone], dtype=np.int64), first[alone])]
        size = np.diff(cuts)
        group = np.repeat(np.arange(len(size)), size)
        several = np.flatnonzero(size[group] > 1)
        a = 0
        while a < len(several):
            b = int(np.searchsorted(group[several], group[several[min(a + 4096, len(several)) - 1]], side="right"))
            part = several[a:b]
            for length, piece, offset, least in maximal_repeats([fragments[i] for i in part], group[part], first[part]):
                own = first[part[piece]] > least
                piece, offset = part[piece[own]], offset[own]
                rows.append((piece, offset, offset + length, np.full(len(piece), least)))
            a = b
        piece, begin, end, least = (np.concatenate(x) for x in zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [table.column("anchor").combine_chunks().take(pa.array(piece)), table.column("fragment").combine_chunks().take(pa.array(piece)), pa.array(begin), pa.array(end), pa.array(least)],
            names=["anchor", "fragment", "begin", "end", "earlier_id"],
        )


def _crowded_covers(fragments: DataFrame) -> DataFrame:
    """The same parts as `_covers` finds, of fragments whose anchors are too crowded for one task.

    Windows meet by their own hash, and equal ones are folded up before they are
    shuffled, so no group grows with the number of surroundings. Neighbouring
    windows that the same earlier document has come out as one part.
    """
    windows = fragments.select(
        "anchor", "fragment", "first_id", "last_id", F.explode(F.sequence(F.lit(0), F.length("fragment") - WINDOW)).alias("begin")
    ).select(
        "anchor", F.xxhash64("fragment").alias("fragment_hash"), F.length("fragment").alias("size"), "first_id", "last_id", "begin",
        F.xxhash64(F.expr(f"substring(fragment, begin + 1, {WINDOW})")).alias("window"),
    )
    least = windows.groupBy("anchor", "window").agg(F.min("first_id").alias("earlier_id"), F.max("last_id").alias("latest_id"))
    # Either the earlier document has another fragment, or this one has later documents. With the same columns used on
    # both sides of the join, and none that may be null, Spark reads the fragments from one shuffle throughout.
    found = windows.join(least.where("earlier_id < latest_id"), ["anchor", "window"]).where("earlier_id < first_id or first_id < last_id")
    part = ["fragment_hash", "size", "earlier_id"]
    step = F.col("begin") - F.row_number().over(Window.partitionBy(part).orderBy("begin"))
    joined = found.withColumn("step", step).groupBy(*part, "step").agg(F.min("begin").alias("begin"), F.max("begin").alias("last"))
    return joined.selectExpr("fragment_hash", "size", "bigint(begin) as begin", f"bigint(last + {WINDOW}) as end", "earlier_id")


def _without(bounds: list[dict] | None, size: int) -> tuple[np.ndarray, int]:
    """Which bytes of a text stay, and the number of removed runs."""
    step = np.zeros(size + 1, dtype=np.int64)
    if bounds:
        np.add.at(step, [x["begin"] for x in bounds], 1)
        np.add.at(step, [x["end"] for x in bounds], -1)
    stays = np.cumsum(step[:-1]) == 0
    return stays, int((~stays[:1]).sum() + (stays[:-1] & ~stays[1:]).sum())


def _own_bounds(batch: pa.RecordBatch) -> Iterator[list[dict]]:
    """Each row's ranges, without those of another text that has the same doc_id."""
    for text_hash, bounds in zip(batch.column("text_hash").to_pylist(), batch.column("bounds").to_pylist()):
        yield [x for x in bounds or () if x["text_hash"] == text_hash]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _restored(batches):
        rows = []
        for text, bounds in zip(batch.column("text").to_pylist(), _own_bounds(batch)):
            data = (text or "").encode()
            stays, spans = _without(bounds, len(data)) if bounds else (None, 0)
            kept = data if stays is None else np.frombuffer(data, dtype=np.uint8)[stays].tobytes()
            rows.append((len(data), len(data) - len(kept), spans, kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _cut_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with shortened texts; a character goes only if all its bytes do."""
    for batch in _restored(batches):
        texts = batch.column("text").to_pylist()
        for i, bounds in enumerate(_own_bounds(batch)):
            if bounds and texts[i]:
                data = np.frombuffer(texts[i].encode(), dtype=np.uint8)
                stays, _ = _without(bounds, len(data))
                leads = np.flatnonzero((data & 0xC0) != 0x80)
                whole = np.repeat(np.logical_or.reduceat(stays, leads), np.diff(np.append(leads, len(data))))
                texts[i] = data[whole].tobytes().decode()
        yield _replaced(batch, pa.array(texts, pa.string())).drop_columns(["bounds", "text_hash"])


def with_bounds(documents: DataFrame) -> DataFrame:
    """Add `bounds`: the byte ranges of each text that also occur in a document with a smaller doc_id; texts come out squeezed.

    `documents` has doc_id, text and text_hash, and any other columns. Ranges
    may overlap, and carry the hash of the text they belong to.

    Texts are dealt out by doc_id once: Spark reuses that shuffle where the
    fragments are cut and where the ranges come back. Exact copies of an
    earlier text are told by their hash and length and not looked into.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    usable = documents.where("doc_id is not null and text is not null")
    same = ["text_hash", "n_bytes"]
    ids = keep(usable.select("doc_id", "text_hash", F.octet_length("text").cast("long").alias("n_bytes")))
    firsts = ids.groupBy(same).agg(F.min("doc_id").alias("first_id"))
    copies = ids.join(firsts, same).where(f"doc_id > first_id and n_bytes >= {WINDOW}")
    copies = copies.selectExpr("doc_id", "text_hash", "0L as begin", "n_bytes as end")

    postings = usable.select("doc_id", "text").mapInArrow(
        _postings(buckets), "bucket long, known boolean, docs binary, grams binary"
    )
    shared = (
        postings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeated(buckets), "doc_id long, key long")
    )
    keys = shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    keys = keep(keys.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"))
    kinds = [StructField(f.name, BinaryType()) if f.name == "text" else f for f in documents.schema.fields]
    dealt = documents.mapInArrow(_squeezed, StructType(kinds)).repartition(parts, "doc_id")
    keyed = dealt.join(keys.hint("merge"), "doc_id", "left").select("doc_id", "text", "text_hash", "keys")
    fragments = keyed.mapInArrow(_fragments(buckets, True), "doc_id long, text_hash long, position int, fragment binary")
    distinct = (
        keyed.mapInArrow(_fragments(buckets, False), "anchor long not null, fragment binary not null, first_id long not null, last_id long not null")
        .repartition("anchor")
        .groupBy("anchor", "fragment")
        .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
        .withColumn("crowd", F.count("*").over(Window.partitionBy("anchor")))
    )
    covers = (
        distinct.where(F.col("crowd") <= CROWD)
        .drop("crowd")
        .sortWithinPartitions("anchor")
        .mapInArrow(_covers, "anchor long, fragment binary, begin long, end long, earlier_id long")
        .select(F.xxhash64("fragment").alias("fragment_hash"), F.length("fragment").alias("size"), "begin", "end", "earlier_id")
        .union(_crowded_covers(distinct.where(F.col("crowd") > CROWD)))
    )
    found = (
        fragments.select("doc_id", "text_hash", "position", F.xxhash64("fragment").alias("fragment_hash"), F.length("fragment").alias("size"))
        .join(covers, ["fragment_hash", "size"])
        .where("earlier_id < doc_id")
        .selectExpr("doc_id", "text_hash", "position + begin as begin", "position + end as end")
    )
    bounds = found.union(copies).groupBy("doc_id").agg(F.collect_list(F.struct("text_hash", "begin", "end")).alias("bounds"))
    return dealt.join(bounds.hint("merge"), "doc_id", "left")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Remove from each text the bytes that an earlier document already has.

    A byte goes if a 50-byte string that covers it also occurs in a document
    with a smaller doc_id; texts are judged as they came in. Returns for every
    row doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the bytes
    left). A null text counts as empty; rows with the same doc_id don't count
    against each other; rows without a doc_id stay whole.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumn("text_hash", F.xxhash64("text"))
    return (
        with_bounds(texts)
        .select("doc_id", "text", "text_hash", "bounds")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def drop_repeats(documents: DataFrame) -> DataFrame:
    """The documents with texts shortened as by `cut_repeats`, but at whole characters; all rows and columns stay."""
    names = documents.columns
    texts = documents.toDF(*(f"c{i}" for i in range(len(names))))
    own = {n: f"c{i}" for i, n in enumerate(names)}
    texts = texts.withColumnRenamed(own["text"], "text").withColumns(
        {"doc_id": F.col(own["doc_id"]).cast("long"), "text_hash": F.xxhash64("text")}
    )
    schema = texts.drop("doc_id", "text_hash").schema
    return with_bounds(texts).drop("doc_id").mapInArrow(_cut_characters, schema).toDF(*names)


def repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    cut = cut_repeats(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
