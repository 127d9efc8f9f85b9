"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from strikeline.llm.tables import by_bytes, read_table

#: How byte-level BPE vocabularies of this family split a text into words: English
#: contractions, letters, digits, other signs (each with one space before), and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose tokens a task remembers at a time.
REMEMBERED = 1 << 19
POSITIONS = 40


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in a vocabulary file.

    Printable bytes of Latin-1 stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """What encoding and decoding need of a tokenizer file."""

    #: Bytes of each token, by id.
    strings: list[bytes]
    #: Token of each single byte.
    letters: list[int]
    #: Rank and result of merging two neighbours, by left id * 2**32 + right id.
    merges: dict[int, tuple[int, int]]
    #: Tokens that a text may spell out, by their text.
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE file in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        byte, ids = byte_letters(), model["vocab"]
        strings = [b""] * (1 + max([*ids.values(), *(t["id"] for t in added)]))
        for text, i in ids.items():
            strings[i] = bytes(byte[c] for c in text)
        for t in added:
            strings[t["id"]] = t["content"].encode()
        letters = [0] * 256
        for letter, b in byte.items():
            letters[b] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merges = {ids[a] << 32 | ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        return cls(strings, letters, merges, {t["content"]: t["id"] for t in added})


class Encoder(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, remembered by word."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS).findall
        names = "|".join(regex.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True))
        self.special = regex.compile(f"({names})") if names else None

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.merge(word.encode()), dtype="<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbours by rank, leftmost first among equals.

        Symbols form a doubly linked list. Possible merges wait in a priority
        queue; one whose symbols have changed since is skipped when it comes up.
        """
        letters, merges = self.vocabulary.letters, self.vocabulary.merges
        ids = [letters[b] for b in word]
        size = len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []
        for i in range(size - 1):
            found = merges.get(ids[i] << 32 | ids[i + 1])
            if found:
                queue.append(found[0] << POSITIONS | i)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & (1 << POSITIONS) - 1
            j = after[i]
            if ids[i] < 0 or j >= size:
                continue
            found = merges.get(ids[i] << 32 | ids[j])
            if not found or found[0] != entry >> POSITIONS:
                continue
            ids[i], ids[j] = found[1], -1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                found = merges.get(ids[i] << 32 | ids[k])
                if found:
                    heappush(queue, found[0] << POSITIONS | i)
            h = before[i]
            if h >= 0:
                found = merges.get(ids[h] << 32 | ids[i])
                if found:
                    heappush(queue, found[0] << POSITIONS | h)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """The packed token ids of a text; special tokens that it spells out become theirs."""
        parts = self.special.split(text) if self.special else [text]
        packed = []
        for i, part in enumerate(parts):
            if i % 2:
                packed.append(self.vocabulary.special[part].to_bytes(4, "little"))
            else:
                packed.extend(map(self.__getitem__, self.words(part)))
        return b"".join(packed)


def decode_ids(vocabulary: Vocabulary, packed: bytes) -> str:
    """The text that packed token ids spell; bytes that are no UTF-8 become replacement characters."""
    strings = vocabulary.strings
    return b"".join([strings[i] for i in np.frombuffer(packed, dtype="<u4").tolist()]).decode("utf-8", "replace")


def _with_column(df: DataFrame, source: str, name: str, kind, make) -> DataFrame:
    """`df` with a column made from another by `make()(values)`; one of the same name is replaced."""
    df = df.drop(name) if name != source else df
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            batch = batch.rename_columns([f"c{i}" for i in range(batch.num_columns)])
            for part in by_bytes([batch], f"c{at}"):
                values = [None if v is None else convert(v) for v in part.column(at).to_pylist()]
                made = pa.array(values, pa.binary() if isinstance(kind, BinaryType) else pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=names)

    names = [*df.columns, name]
    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(name, kind)]))


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add column tokens: the ids of the whole text, packed as little-endian unsigned 32-bit integers.

    That is the layout of token files for training, and a quarter of the size
    of text numbers. A null text gives no tokens (an empty value). A column
    tokens that was there before is replaced.
    """
    filled = documents.withColumn("text", F.coalesce("text", F.lit("")))
    return _with_column(filled, "text", "tokens", BinaryType(), lambda: Encoder(vocabulary).encode)


def decode(tokenized: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add column decoded: the text of the packed ids in column tokens; null where those are null."""
    return _with_column(tokenized, "tokens", "decoded", StringType(), lambda: lambda packed: decode_ids(vocabulary, packed))


def default_vocabulary() -> Vocabulary:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text decoded from them."""
    vocabulary = default_vocabulary()
    texts = read_table(spark, source_dir, "documents").select("doc_id", "text")
    decoded = decode(encode(texts, vocabulary).drop("text"), vocabulary)
    return decoded.select(
        "doc_id",
        F.expr("cast(octet_length(tokens) div 4 as long)").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
