"""Page and embedding operators against direct versions, on made-up rows with odd ones among them."""

import base64
import hashlib
import random
import re
import tempfile

import numpy as np
from made_up import prose
from strikeline.llm import components, main_text, near_vectors, tables, url_rules, warc

PAGE = "page_id long, url string, html string, text string, host string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGE)


def article(body):
    return f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>menu</a></nav>{body}<footer>end</footer></body></html>"


def test_main_text(spark):
    body = "<article><h1>A &amp; B</h1><p>one<br>two  <b>three</b>\n</p><p>caf&eacute;<div class='comments'>no</div></article>"
    rows = [(1, "http://a.org/1", article(body)), (1, "http://a.org/1", article(body)), (2, None, None), (3, "x", ""), (None, "http://b.org", "<p>cut &am"), (4, "http://a.org/2", f"<p>{prose(1, 30_000)}")]
    got = {r.page_id: r for r in main_text.main_text(pages(spark, rows)).collect()}
    assert got[1].text == "A & B\n\none two three\n\ncafé" and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == "" and got[None].text == "cut &am" and got[4].text == prose(1, 30_000)
    assert main_text.main_text(pages(spark, rows)).count() == len(rows)
    assert main_text.main_text(pages(spark, [])).count() == 0


def test_articles_stay_whatever_the_elements_around_them_are_called(spark):
    html = [
        "<body class='home has-sidebar'><p>story</p><div class=sidebar>links</div></body>",
        "<div class='page with-header'><div class=header>site</div><p>story</p></div>",
        "<html><head><title>t</title><body><p>story</p></body></html>",
        "<html><head><meta charset=utf-8><title>t</title><p>story</p></html>",
        "<body class=widget><div class='notice'><h1>story</h1><article class=promo>told</article></div></body>",
        "<main><article>story</article><div id=comments><article>first!</article></div></main>",
        "<div class=comments><article>story</article></div>",
        "<div class='top-menu'>a</div><article>story</article><div class='cookie-bar'>b</div><div class='article-comments'>c</div>",
        "<header>site</header><article><header class='header'><h1>story</h1></header><footer>share</footer></article>",
    ]
    got = {r.page_id: r.text for r in main_text.main_text(pages(spark, [(i, f"http://{i}.org/", h) for i, h in enumerate(html)])).collect()}
    assert got == {i: "story\n\ntold" if i == 4 else "story" for i in range(len(html))}


def test_text_that_a_site_repeats_is_a_template(spark):
    rows = [(i, f"http://s.org/{i}", f"<div class=box>Always the same</div><div class=story>{prose(i, 20)}</div>") for i in range(12)]
    got = main_text.main_text(pages(spark, rows)).collect()
    assert {r.page_id: r.text for r in got} == {i: prose(i, 20) for i in range(12)}


def test_each_layout_of_a_large_site_has_its_own_templates(spark):
    rows = [(i, f"http://s.org/{i}", f"<div class=box{'abcdefgh'[i % 8]}>Notice {i % 8}</div><div class=story>{prose(i, 20)}</div>") for i in range(80)]
    copied = f"<div class=essay>{prose(99, 20)}</div>"
    rows += [(100 + i, f"http://s.org/essay?visit={i}", copied) for i in range(6)]
    got = {r.page_id: r.text for r in main_text.main_text(pages(spark, rows)).collect()}
    assert got == {i: prose(i if i < 100 else 99, 20) for i, *_ in rows}


def test_text_of_a_single_page_stays_on_sites_of_any_size(spark):
    def page(i, n):
        story = "".join(f"<div>{prose(i * 10 + k, 6)}</div>" for k in range(2 + i % 4))
        return i, f"http://s{n}.org/{i}", f"<div class=box>Always the same</div><section class=story>{story}</section>"

    rows = [page(i, n) for n in (4, 40, 10_000) for i in range(n)]
    got = main_text.main_text(pages(spark, rows)).collect()
    expected = {(f"http://s{n}.org/{i}", "\n\n".join(prose(i * 10 + k, 6) for k in range(2 + i % 4))) for n in (4, 40, 10_000) for i in range(n)}
    assert {(r.url, r.text) for r in got} == expected


def random_urls(count):
    pick = random.Random(4)
    hosts = ["net", "a.net", "example.net", "EN.example.net", "example.com", "a.b.example.com", "badexample.com", "org", "x.org", "com", ""]
    paths = ["", "/", "/en", "/en/", "/en/a", "/de/", "/de/fr/", "/fr/", "/fr/x?q=/de/", "?x=/en/", "#/fr/", "/EN/", "/en/../de/"]
    return [f"{pick.choice(['http://', 'x://', '://', '', 'http:/'])}{pick.choice(hosts)}{pick.choice(paths)}" for _ in range(count)]


def test_url_verdicts_match_all_rules_tried_in_turn(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    urls = random_urls(2000)
    for r in url_rules.judge_urls(pages(spark, [(i, u, None) for i, u in enumerate(urls)])).collect():
        found = re.match(r"^.*?://([^/?#]*)([^?#]*)", urls[r.page_id])
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [x for x in rules if (host == x[0] or host.endswith("." + x[0])) and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == ((best[0] + best[1], best[2]) if best else (None, "allow"))


def test_url_rules(spark):
    want = {
        "http://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de": ("a.example.net", "/de", "net/", "block"),
        "https://net": ("net", "", None, "allow"),
        "https://example.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "no url": ("", "", None, "allow"),
        "http://x.org/fr/http://a.net/": ("x.org", "/fr/http://a.net/", "org/fr/", "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, None) for i, url in enumerate(want)]
    got = sorted(url_rules.judge_urls(pages(spark, rows)).collect())
    assert [tuple(r[1:]) for r in got] == list(want.values())
    same = (url_rules.Rule("allow", "a.b", "/x"), url_rules.Rule("block", "a.b", "/x"))
    assert url_rules.Trie(same).find("c.a.b", "/xy/z").verdict == "block"


def test_archives_round_trip(spark):
    texts = ["same", "same", "WARC/1.1\r\n\r\nodd\r\n\r\n", "", None, "é" * 100_000, "same"]
    rows = [(i, f"http://a/{i}\r\nX: y", t) for i, t in enumerate(texts)] + [(None, None, "only one")]
    path = tempfile.mkdtemp(prefix="strikeline-warc-") + "/archive"
    warc.write_archive(pages(spark, rows), path)
    records = warc.read_archive(spark, path)
    last = {t or "": i for i, t in enumerate(texts)}
    got = {r.page_id: r for r in warc.resolve_revisits(records).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        data, first = (text or "").encode(), last[text or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("response", None) if first == i else ("revisit", first)
        assert tuple(got[i]) == (i, len(data), digest, *kind)
    assert {r.page_id: bytes(r.payload).decode() for r in records.collect() if r.payload is not None}[5] == texts[5]


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(tables.split_groups, "__defaults__", (8,))  # splits even small buckets
    random = np.random.default_rng(3)
    base = random.standard_normal((30, 16))
    rows = [(i, (base[i % 30] + random.standard_normal(16) * 0.1 * (i % 3)).tolist()) for i in range(200)]
    rows += [(200 + i, (base[0] * (1 + i)).tolist()) for i in range(40)] + [(300, rows[0][1]), (301, rows[0][1])]
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [None] + [1.0] * 15), (404, [float("nan")] * 16), (405, [float("inf")] * 16), (406, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, links int")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    ids = np.array([i for i, _ in rows])
    least = ids.copy()
    for _ in rows:
        least = np.array([least[row].min() for row in linked])
    got = {r.vec_id: r for r in near_vectors.near_vector_groups(table).collect()}
    missed = sum(int(linked[k].sum()) - 1 - got[i].n_links for k, i in enumerate(ids))
    assert 0 <= missed <= 0.02 * linked.sum()
    assert sum(got[i].component_id == low for i, low in zip(ids, least)) >= 0.98 * len(ids)
    for i, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert near_vectors.near_vector_groups(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (200, 201), (201, 200), (None, 3)]
    got = {r.id: r.component for r in components.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)} | {200: 200, 201: 200}
