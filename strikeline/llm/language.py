"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strikeline.llm.tables import by_bytes, read_table
from strikeline.llm.textbytes import flat_bytes

#: Bytes of an n-gram, and hashed n-grams that are told apart.
GRAM, GRAMS = 3, 1 << 15
#: Most languages that a model may hold; it is sent to every task.
MOST_LANGUAGES = 200
#: Count that every n-gram has to begin with.
PRIOR = 0.5
#: Evidence counts for at most so many n-grams, as those of a text aren't independent.
EVIDENCE = 40
#: A prediction is ambiguous if its score is below this.
CLEAR = 0.8
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Each byte as a letter: A-Z as a-z, bytes of longer characters as they are, all others as a gap."""
    values = np.zeros(256, dtype=np.uint32)
    values[97:123] = np.arange(97, 123)
    values[65:91] = values[97:123]
    values[128:] = np.arange(128, 256)
    return values


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in a row, without those of gaps only, and where each text's begin."""
    data, offsets = flat_bytes(column)
    letters = np.concatenate([_letters()[data], np.zeros(GRAM, dtype=np.uint32)])
    code = np.zeros(len(data), dtype=np.uint32)
    for k in range(GRAM):
        code = code << np.uint32(8) | letters[k : k + len(data)]
    inside = code != 0
    for k in range(1, GRAM):
        inside[np.maximum(offsets[1:] - k, 0)[offsets[1:] >= k]] = False  # would run into the next text
    firsts = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])[offsets]
    return (code[inside] * np.uint32(2654435761)) >> np.uint32(32 - int(math.log2(GRAMS))), firsts


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language over all of a task's texts."""
    total: dict[str, np.ndarray] = {}
    for batch in by_bytes(batches, "text"):
        found, firsts = grams(batch.column("text"))
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in set(langs):
            own = np.repeat(langs == lang, np.diff(firsts))
            total[lang] = total.get(lang, 0) + np.bincount(found[own], minlength=GRAMS)
    for lang, counts in total.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=["lang", "gram", "n"]
        )


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, one column for each binary question.

    Few languages get every way of parting them in two; more get random
    halves, ten times as many as would just tell them apart.
    """
    if languages <= 5:
        parts = np.arange(1, 2 ** max(languages - 1, 0))
        return np.array([[1 - 2 * (p >> i & 1) for p in parts] for i in range(languages)]).reshape(languages, len(parts))
    random = np.random.default_rng(20260304)
    columns = 10 * math.ceil(math.log2(languages))
    halves = np.where(np.arange(languages) < languages // 2, 1, -1)
    return np.array([random.permutation(halves) for _ in range(columns)]).T


@dataclass
class LanguageModel:
    languages: list[str]
    #: Codeword of each language.
    codes: np.ndarray
    #: Log-odds of each n-gram for each binary question.
    weights: np.ndarray
    #: How much each question's answer counts when a language is considered.
    trust: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword's language, and a score from 0 to 1."""
        found, firsts = grams(column)
        sizes = np.diff(firsts)
        answers = np.zeros((len(column), len(self.weights)))
        for question, weights in enumerate(self.weights):
            total = np.concatenate([[0], np.cumsum(weights[found], dtype=np.float64)])[firsts]
            answers[:, question] = np.diff(total) / np.maximum(sizes, 1) * np.minimum(sizes, EVIDENCE)
        loss = np.einsum("dlq,lq->dl", np.logaddexp(0, -answers[:, None, :] * self.codes[None]), self.trust)
        near = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / near.sum(axis=1)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows with a text and a lang.

    Only n-gram counts by language leave the tasks, so the driver holds a
    table whose size depends on the number of languages, not on the rows. Each
    binary classifier compares the mean n-gram shares of the languages on its
    two sides, so frequent languages don't outweigh rare ones.
    """
    texts = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    totals = texts.mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = totals.toArrow()
    names = np.array(table.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(names))
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; a model holds up to {MOST_LANGUAGES}")
    counts = np.full((len(languages), GRAMS), PRIOR)
    index = {lang: i for i, lang in enumerate(languages)}
    np.add.at(counts, ([index[n] for n in names], table.column("gram").to_numpy()), table.column("n").to_numpy())
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = [np.log(shares[q > 0].mean(axis=0)) - np.log(shares[q < 0].mean(axis=0)) for q in codes.T]
    weights = np.array(weights).reshape(-1, GRAMS)
    sure = np.maximum(codes * (shares @ weights.T), 1e-6)  # mean evidence that a language's own texts give each question
    return LanguageModel(languages, codes, weights.astype(np.float32), sure / np.maximum(sure.sum(axis=1, keepdims=True), 1e-6))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text from the text alone.

    Returns all columns of `documents` with lang_pred, score (0 to 1) and
    ambiguous (whether another codeword is nearly as close); columns of these
    names are replaced. A text that is null or has no letter gets und, score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes([batch.rename_columns([f"c{i}" for i in range(batch.num_columns)])], f"c{at}"):
                best, score = model.predict(part.column(at)) if model.languages else (np.zeros(part.num_rows, int), np.zeros(part.num_rows))
                names = pa.array([model.languages[i] if model.languages else UNKNOWN for i in best], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, names, pa.array(score)], names=result)

    plain = documents.drop("lang_pred", "score", "ambiguous")
    at, result = plain.columns.index("text"), [*plain.columns, "lang_pred", "score"]
    schema = plain.limit(0).selectExpr("*", "'' as lang_pred", "0d as score").schema
    for field in schema.fields[-2:]:
        field.nullable = True
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = plain.mapInArrow(run, schema)
    return found.withColumns(
        {
            "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(letters, F.col("score")).otherwise(0.0),
        }
    ).withColumn("ambiguous", F.col("score") < CLEAR)


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of all documents, by a model that a quarter of them is kept from."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    marked = documents.select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = train(marked.where("not held_out"))
    return identify(marked.drop("lang"), model).drop("text")
