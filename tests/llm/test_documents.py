"""Document operators against direct versions, on made-up rows with odd ones among them."""

import collections
import hashlib
import os
import re

import pytest
from strikeline.llm import bpe, language, mixing, near_copies, quality, repeats

from made_up import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = prose(1, 30_000)
BASE = prose(2, 80)
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "One  TWO"), (6, BASE), (7, BASE.upper()), (8, BASE + " more words here"),
    (9, BASE), (9, BASE), (10, LONG), (11, prose(3, 40) + " " + BASE), (None, BASE), (12, "é" * 60 + "ü" + "é" * 60), (13, "a" * 300),
    (14, "é" * 60), (15, "<|endoftext|> #|$ \x00 \U0001f600" + BASE[:100], None, None), (16, BASE[5:], "fr", None),
]


def shingle_set(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(documents):
    got = {r.doc_id: r for r in near_copies.near_copy_groups(documents(ODD)).collect()}
    sets = {i: shingle_set(t) for i, t, *_ in ODD if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                shared = len(sets[i] & sets[j])
                if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    for i, own in sets.items():
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(own), group[i], group[i] == i)
    assert got[None].kept
    left = near_copies.drop_near_copies(documents(ODD))
    assert sorted(r.doc_id or 0 for r in left.collect()) == sorted([0, *(i for i in sets if group[i] == i)])
    assert left.columns == documents(ODD).columns


def test_different_texts_under_one_id_all_stay(documents):
    rows = [(1, BASE), (5, prose(7, 40)), (5, prose(8, 40)), (5, prose(8, 40)), (5, BASE + " end"), (6, prose(7, 40))]
    left = near_copies.drop_near_copies(documents(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in left if r.text != prose(7, 40)) == sorted([rows[0], rows[2]])
    assert [r.text for r in left].count(prose(7, 40)) == 1


def test_large_groups_of_near_copies_are_split_without_losing_links(documents, monkeypatch):
    monkeypatch.setattr(near_copies, "LIST_BLOCK", 4)
    rows = [(i, f"{BASE} end{i} {i * 7}") for i in range(40)]
    assert {r.component_id for r in near_copies.near_copy_groups(documents(rows)).collect()} == {0}


def without_repeats(rows):
    first = {}
    for i, text in sorted((r[:2] for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if i is not None and first[data[k : k + 50]] < i:
                gone.update(range(k, k + 50))
        spans = sum(k - 1 not in gone for k in gone)
        yield i, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_match_every_window(documents, monkeypatch, crowd):
    """Whether surroundings of an anchor are compared in one task or, being too many, by their windows."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    phrase = " in the course of the following "
    crossed = [(100 + i, prose(300 + i % 7, 9)[-20:] + phrase + prose(400 + i % 5, 9)[:20]) for i in range(60)]
    rows = [*ODD, *crossed]
    got = repeats.cut_repeats(documents(rows)).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=key) == sorted(without_repeats(rows), key=key)


def test_shortened_texts_keep_rows_and_columns(documents):
    shorter = repeats.drop_repeats(documents(ODD))
    assert shorter.columns == documents(ODD).columns and shorter.count() == len(ODD)
    texts = {r.doc_id: r.text for r in shorter.collect()}
    assert texts[1] is None and texts[8] == " more words here"[-len(texts[8]) :] and texts[6] == BASE


def test_maximal_repeats_list_every_occurrence():
    import numpy as np

    same = b"0123456789" * 5 + b"abcdefg"
    fragments = [b"x" + same, b"y" + same, b"z" + same[:52], b"-" * 60]
    found = list(repeats.maximal_repeats(fragments, np.zeros(4, dtype=int), np.array([5, 6, 7, 8])))
    spans = {(length, tuple(sorted(zip(piece.tolist(), offset.tolist()))), least) for length, piece, offset, least in found}
    assert (57, ((0, 1), (1, 1)), 5) in spans and (52, ((0, 1), (1, 1), (2, 1)), 5) in spans


def measured(text):
    words = WORD.findall(text or "")
    runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_measures_and_verdicts(documents):
    good = [(100 + i, prose(i, 60), "en", "a") for i in range(80)]
    bad = [(200, " ".join(w + "###" for w in prose(5, 60).split())), (201, "\n".join([prose(6, 12)] * 3)), (202, "a b\na b\n" * 9)]
    rows = [*good, *bad, *ODD]
    got = collections.defaultdict(list)
    for r in quality.judge(documents(rows)).collect():
        got[r.doc_id].append(r)
    for i, text, *_ in rows:
        own = got[i][0]
        assert tuple(own[1:6]) == measured(text)
        assert own.base_failed == (own.n_words < 10 or 100 * own.n_repeat_words > 20 * own.n_words)
        assert not (own.base_failed and own.kept)
    assert all(got[i][0].kept for i, *_ in good) and not any(got[i][0].kept for i, *_ in bad)
    kept = quality.drop_poor(documents(rows))
    assert kept.columns == documents(rows).columns and kept.count() == sum(r.kept for x in got.values() for r in x)


def with_symbols(seed, share):
    """Made-up prose with a symbol after this share of its words, like a table or source code."""
    return " ".join(w + " |"[: 2 * (i * share % 1 < share)] for i, w in enumerate(prose(seed, 80).split()))


def test_small_sources_of_unusual_texts_are_judged_by_their_own_limits(documents):
    rows = [(i, prose(i, 80), "en", "news") for i in range(2000)]
    rows += [(1000 * n + 2000 + i, with_symbols(i, 0.3 + i % 5 / 10), "en", f"code{n}") for n in (*range(1, 11), 20, 49, 50) for i in range(n)]
    junk = [(99000 + i, " ".join(w + "###" for w in prose(i, 60).split()), "en", "tiny") for i in range(2)]
    assert {r.doc_id for r in quality.judge(documents(rows + junk)).collect() if r.kept} == {i for i, *_ in rows}


def test_tables_in_some_texts_of_a_source_are_usual_there(documents):
    rows = [(i, with_symbols(i, 0.3 + i % 5 / 10) if i % 10 < 3 else prose(i, 80), "en", "shop") for i in range(100)]
    junk = [(100, " ".join(w + "#######" for w in prose(5, 60).split()), "en", "shop")]
    rows += [(200 + i, prose(200 + i, 80), "en", "news") for i in range(200)]
    assert {r.doc_id for r in quality.judge(documents(rows + junk)).collect() if r.kept} == {i for i, *_ in rows}


def test_extra_columns_of_any_name_come_through(spark):
    names = ["doc_id", "text", "lang", "source", "_id", "_key", "_copy", "_slot", "_hash", "turn", "c1"]
    rows = [(i, prose(i, 40), "en", "a", *(f"{n}{i}" for n in names[4:])) for i in range(9)]
    table = spark.createDataFrame([*rows, (9, *rows[0][1:])], names)
    for made in (near_copies.drop_near_copies(table), quality.drop_poor(table), repeats.drop_repeats(table)):
        assert made.columns == names and {tuple(r) for r in made.collect()} >= set(rows)
    assert {tuple(r) for r in mixing.mix(table).collect()} <= {*rows, (9, *rows[0][1:])} and mixing.mix(table).columns == names


def direct_targets(sizes):
    """Share by weight; whatever goes over twice a size is shared among the others, until nothing does."""
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    targets, left = [0.0] * len(sizes), 1.5 * sum(sizes)
    while left > 1e-6:
        free = [i for i, n in enumerate(sizes) if targets[i] < 2 * n]
        total = sum(weights[i] for i in free)
        for i in free:
            targets[i] += left * weights[i] / total
        left = sum(max(0.0, t - 2 * n) for t, n in zip(targets, sizes))
        targets = [min(t, 2.0 * n) for t, n in zip(targets, sizes)]
    return targets


def test_targets_follow_the_weights(spark):
    for names, sizes in ((["a", "b", "c"], [600, 600, 600]), (["Z", "a", "é", None], [100, 900, 800, 5]), (["a", None], [1, 0]), (list("abcdefg"), [9, 5000, 3, 70, 1, 800, 2])):
        rows = [(n, 1, size) for n, size in zip(names, sizes)]
        made = mixing.source_targets(spark.createDataFrame(rows[::-1], "source string, n_rows long, source_size long"))
        assert [r.target for r in made.orderBy("source_no").collect()] == pytest.approx(direct_targets(sizes))


def test_mix_meets_targets(documents):
    rows = [(i, prose(i, 30 + i % 50), "en", s) for s, n in (("a", 300), ("b", 60), (None, 40), ("c", 5)) for i in range(n)] + ODD
    line, pieces = mixing.mix_schedule(documents(rows))
    taken = {str(r.row_key): r.n for r in pieces.groupBy("row_key").agg({"n_words": "sum"}).toDF("row_key", "n").collect()}
    by_source, total = collections.defaultdict(lambda: [0, 0, 0.0]), 0
    lines = line.collect()
    assert len(lines) == len(rows)
    for r in lines:
        n = taken.get(str(r.row_key), 0)
        assert 0 <= n <= 2 * r.size
        own = by_source[r.row_key.source_no]
        own[0], own[1], own[2], total = own[0] + r.size, own[1] + n, r.target, total + r.size
    for size, n, target in by_source.values():
        assert target <= 2 * size + 1e-6 and abs(n - target) <= 1
    assert sum(x[2] for x in by_source.values()) == pytest.approx(1.5 * total)
    slots = [r.slot for r in pieces.collect()]
    again = mixing.mix_schedule(documents(rows))[1]
    assert sorted(slots) == sorted(r.slot for r in again.collect())
    assert mixing.mix(documents(rows)).columns == documents(rows).columns


def test_bpe_matches_the_library_and_round_trips(documents):
    from tokenizers import Tokenizer

    vocabulary = bpe.default_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in bpe.decode(bpe.encode(documents(ODD), vocabulary), vocabulary).collect():
        ids = library.encode(r.text, add_special_tokens=False).ids
        assert bytes(r.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.decoded == r.text
    assert hashlib.sha256(bpe.decode_ids(vocabulary, b"\xa0\x00\x00\x00").encode()).digest()


def test_languages_on_held_out_documents(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    truth = dict(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang").collect())
    held = [r for r in language.languages(spark, source).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_languages_of_odd_texts(documents):
    for labelled in ([], ODD, [(1, "abc", "en", "a"), (2, "xyz", "fr", "a")], [(i, prose(i, 9), f"l{i}", "a") for i in range(7)]):
        model = language.train(documents(labelled))
        got = {r.doc_id: r for r in language.identify(documents([*ODD, (99, "12 345 !?")]), model).collect()}
        assert got[1].lang_pred == got[2].lang_pred == got[99].lang_pred == "und" and got[99].score == 0
        assert got[6].lang_pred in {*model.languages, "und"}


def test_empty_tables(documents):
    none = documents([])
    vocabulary = bpe.default_vocabulary()
    for made in (
        near_copies.near_copy_groups(none), near_copies.drop_near_copies(none), repeats.cut_repeats(none), repeats.drop_repeats(none),
        quality.judge(none), quality.drop_poor(none), mixing.mix(none), bpe.decode(bpe.encode(none, vocabulary), vocabulary),
    ):
        assert made.count() == 0
