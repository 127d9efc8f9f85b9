"""Periodic runs, repeated passages and hard negatives against direct versions, on made-up rows with odd ones among them."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from strikeline.llm import hard_negatives, periodic_runs, repeated_windows

from made_up import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VECTORS = "vec_id long, embedding array<float>, label int, score int, vector string, slot int"


def made_texts(seed, words):
    """Texts of few different words, which share passages with each other and repeat parts of themselves."""
    pick = random.Random(seed)
    shared = [[f"w{pick.randrange(words)}" for _ in range(pick.randint(15, 60))] for _ in range(5)]
    for i in range(60):
        text = []
        for _ in range(pick.randint(0, 5)):
            text += pick.choice(shared) if pick.random() < 0.5 else [f"w{pick.randrange(words)}" for _ in range(pick.randint(0, 30))]
        if len(text) > 20 and pick.random() < 0.5:
            period = pick.randint(1, len(text) // 3)
            for k in range(pick.randint(0, len(text) // 3) + period, len(text)):
                text[k] = text[k - period]
        yield i, pick.choice([" ", "\n", " \t "]).join(text)


ODD = [
    (100, None), (101, ""), (102, " \n\t "), (103, "é " * 30), (104, "a" * 5000), (105, "x\x00y " * 40), (106, prose(4, 30) + "\x85" + prose(4, 30)),
    (107, prose(5, 25)), (107, prose(5, 25)), (108, prose(6, 20_000)), (None, prose(5, 25)), (109, "one " * 30_000),
]


def runs_of(words):
    found = {}
    for q in range(1, min(len(words) // 2, 400) + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, q, length) for (start, length), q in found.items())


@pytest.mark.parametrize("words", [1, 2, 5, 300])
def test_periodic_runs_match_a_direct_search(documents, words):
    rows = [*made_texts(words, words), *ODD]
    got = periodic_runs.collapse_runs(documents(rows)).collect()
    expected = []
    for i, text in rows:
        own = WORD.findall(text or "")
        runs = runs_of(own)
        repeats = {k for start, q, length in runs for k in range(start + q, start + length)}
        expected.append((i, len(own), runs, " ".join(w for k, w in enumerate(own) if k not in repeats)))
    found = [(r.doc_id, r.n_words, [(x.start, x.period, x.length) for x in r.runs], r.collapsed) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_run_summary_names_the_longest_run(documents):
    rows = {r.doc_id: r for r in periodic_runs.run_summaries(documents([(1, "x " + "a b c " * 5), (2, "a b"), (3, None)])).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (1, 1, 15, 3, 5000)
    assert (rows[2].n_runs, rows[2].start, rows[2].period) == (0, None, None) and rows[3].n_runs == 0


def without_repeated_windows(rows):
    texts = [(i, WORD.findall(text or "")) for i, text in rows]
    first = {}
    for i, own in texts:
        for k in range(len(own) - 19 if i is not None else 0):
            window = tuple(own[k : k + 20])
            first[window] = min(first.get(window, (i, k)), (i, k))
    for i, own in texts:
        gone = {x for k in range(len(own) - 19) if i is not None and first[tuple(own[k : k + 20])] < (i, k) for x in range(k, k + 20)}
        yield i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)


@pytest.mark.parametrize("words", [1, 3, 300])
@pytest.mark.parametrize("together", [1 << 20, 40])
def test_repeated_windows_match_every_window(documents, monkeypatch, words, together):
    monkeypatch.setattr(repeated_windows, "TOGETHER", together)
    rows = [*made_texts(words, words), *ODD]
    got = repeated_windows.cut_repeated_windows(documents(rows).repartition(5)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(without_repeated_windows(rows), key=repr)


def test_empty_tables_give_empty_results(spark, documents):
    assert periodic_runs.run_summaries(documents([])).count() == 0
    assert repeated_windows.cut_repeated_windows(documents([])).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def negatives_of(rows, every):
    usable = {}
    for i, vector, label in rows:
        if i is None or label is None or not vector or not all(x is not None and np.isfinite(x) for x in vector):
            continue
        steps = [int(np.floor(float(np.float32(x)) * 256)) for x in vector]
        if sum(s * s for s in steps) < 2**63:
            usable[i] = (label, steps)
    for i in sorted(usable):
        if i % every:
            continue
        label, own = usable[i]
        scores = [(-sum(a * b for a, b in zip(own, v)), j, other == label) for j, (other, v) in usable.items() if len(v) == len(own)]
        positives = sorted(s for s in scores if s[2] and s[1] != i)[:5]
        for score, positive, _ in positives:
            window = sorted(s for s in scores if not s[2] and -50 * score <= -100 * s[0] <= -95 * score)[:3]
            for rank, (low, negative, _) in enumerate(window, 1):
                yield i, positive, rank, negative, -score, -low


def test_hard_negatives_match_a_direct_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 300)
    monkeypatch.setattr(hard_negatives, "SCORES", 200)
    pick = random.Random(9)
    rows = [(i, [pick.choice([0.0, 0.25, 0.5, 1.0, -0.5]) for _ in range(4)], pick.randrange(3)) for i in range(300)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], i % 2) for i in range(300, 340)]
    rows += [
        (400, None, 1), (405, [1.0, None, 0.0, 0.0], 1), (410, [float("nan")] * 4, 1), (415, [float("inf"), 0.0, 0.0, 0.0], 1), (420, [], 1),
        (425, [1.0] * 4, None), (430, [1.0, 1.0], 1), (431, [1.0, 1.0], 1), (432, [0.7, 0.7], 2), (435, [0.0] * 4, 1), (440, [1e30] * 4, 1),
        (445, [3e6] * 4, 1), (446, [3e6] * 4, 1), (447, [2e6] * 4, 2), (None, [1.0] * 4, 1),
    ]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in [*rows, rows[7]]], VECTORS)
    got = hard_negatives.mine(table, F.expr("vec_id % 5 = 0")).collect()
    expected = sorted(negatives_of(rows, 5))
    assert len(expected) > 500 and {445, 430} <= {r[0] for r in expected}
    assert sorted(map(tuple, got)) == expected
