"""Main text of web pages, by the importance of each branch in its site's merged style tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strikeline.llm.tables import by_bytes, keep, read_table

#: Elements without text of their own to show.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "canvas", "iframe", "object", "select", "button", "textarea"}
#: Elements whose markup says that they aren't the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Names in class, id or role of sections that hold articles of others: readers' comments and teasers.
COMPANIONS = {"comment", "comments", "comments-area", "comment-list", "related", "related-posts"}
#: All names in class, id or role that say that an element isn't the article. Only whole
#: names count, since "has-sidebar" or "with-header" describe what stands beside the article.
ASIDE_NAMES = COMPANIONS | {
    "ad", "ads", "ad-box", "ad-slot", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent",
    "cookie", "cookies", "cookie-banner", "cookie-consent", "cookie-notice", "disclaimer", "footer", "header", "main-menu", "main-nav",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "share", "share-buttons", "sidebar",
    "site-footer", "site-header", "site-nav", "social", "social-share", "sponsor", "sponsored", "subscribe", "widget",
}
#: Names that also count as the last part of another, as in "top-menu" or "article-comments" ...
ASIDE_ENDS = {"ad", "ads", "breadcrumbs", "comments", "footer", "menu", "nav", "navbar", "newsletter", "sidebar"}
#: ... or as the first part, as in "cookie-bar" ...
ASIDE_STARTS = {"cookie", "cookies"}
#: ... but not after these, which describe what stands beside the article.
BESIDE = {"has", "with", "no", "without", "is"}
#: What may stand in a head; anything else ends it, with or without </head>.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that hold the article where a page has them.
MAIN = {"article", "main"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: A branch is a template's if its importance stays below this.
IMPORTANCE = 0.35
#: The more layouts a branch has, the more their variety protects it: 1 less this to the power of their number.
LAYOUT_DECAY = 0.9


def aside_names(named: str) -> set[str]:
    """Which names in a class, id or role say that an element isn't the article."""
    found = set()
    for name in named.split():
        first, *_, last = name.split("-") if "-" in name else (name, name)
        if name in ASIDE_NAMES:
            found.add(name)
        elif first in ASIDE_STARTS:
            found.add(first)
        elif last in ASIDE_ENDS and first not in BESIDE:
            found.add(last)
    return found


class Blocks(HTMLParser):
    """Splits a page into blocks of text: (branch, in the article, text).

    An element that is aside by its name only is judged when the page has been
    read: if it turned out to hold an article or main element, its text stays.
    Sections for readers' comments and teasers may hold such elements, but not
    the page's first.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, label in the branch, aside, in the article, numbers of the elements around that are aside by name.
        self.open: list[tuple[str, str, bool, bool, frozenset[int]]] = []
        self.text: list[tuple[frozenset[int], str]] = []
        self.found: list[tuple[str, bool, list[tuple[frozenset[int], str]]]] = []
        #: By number, whether an element that is aside by name is for comments or teasers.
        self.companion: list[bool] = []
        #: Numbers of those that hold the article after all.
        self.cleared: set[int] = set()
        self.seen: set[str] = set()

    def flush(self) -> None:
        if self.text:
            branch = "/".join(x[1] for x in self.open if x[0] in BLOCKS)
            self.found.append((branch, bool(self.open and self.open[-1][3]), self.text))
            self.text = []

    def end_head(self) -> None:
        for i, x in enumerate(self.open):
            if x[0] == "head":
                del self.open[i:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            self.flush()
            if self.open and self.open[-1][0] == "p" or tag == "li" and self.open and self.open[-1][0] == "li":
                self.open.pop()
        elif tag == "br":
            self.text.append((frozenset(), "\n"))
        if tag in VOID:
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        aside, main, around = self.open[-1][2:] if self.open else (False, False, frozenset())
        aside = aside or tag in HIDDEN or tag in ASIDE and not (main and tag == "header")  # an article's own header holds its title
        names = aside_names(named) if named and tag not in ("html", "body") else set()
        if main:
            names.discard("header")
        if names:
            around = around | {len(self.companion)}
            self.companion.append(not COMPANIONS.isdisjoint(names))
        if tag in MAIN and not aside:
            self.cleared.update(i for i in around if tag not in self.seen or not self.companion[i])
            self.seen.add(tag)
        # Numbers, as in post-123, differ between pages of one layout.
        self.open.append((tag, f"{tag}.{re.sub('[0-9]+', '0', named)}" if named else tag, aside, main or tag in MAIN, around))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if any(x[0] in BLOCKS for x in self.open[i:]):
                    self.flush()
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.open:
            self.text.append((frozenset(), data))
        elif not self.open[-1][2]:
            self.text.append((self.open[-1][4], data))

    def split(self, html: str) -> list[tuple[str, bool, str]]:
        self.feed(html)
        self.close()
        self.flush()
        texts = (" ".join("".join(t for around, t in pieces if around <= self.cleared).split()) for _, _, pieces in self.found)
        return [(branch, main, text) for (branch, main, _), text in zip(self.found, texts) if text]


BLOCK_TYPE = "array<struct<branch: string, main: boolean, text: string>>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("branch", pa.string()), ("main", pa.bool_()), ("text", pa.string())]))
    for batch in by_bytes(batches, "html"):
        found = [
            [{"branch": b, "main": m, "text": t} for b, m, t in Blocks().split(html)] if html else []
            for html in batch.column("html").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([*batch.drop_columns("html").columns, pa.array(found, kind)], names=["page_id", "url", "blocks"])


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark, hash sign or the end; lower-cased."""
    return F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def template_branches(blocks: DataFrame) -> DataFrame:
    """The texts (host, branch, text_hash) that a template repeats, by the host's merged style tree.

    `blocks` has host, page, branch, at and text_hash, one row for each page and block.
    Each branch is judged over the m pages that have it, however many others
    the host has, and one more page of its own, so that two or three pages
    prove nothing. A text on c of them has entropy log c / log m: 0 for text of
    one page, 1 for text of all; the texts' importance is one less the mean.
    A branch's layout on a page is the number of its blocks there; the layouts'
    entropy to the base m is 0 if all pages have the same. It raises the
    importance and never lowers it. Of a branch with little importance the
    texts go that stand on several pages; text of one page always stays.
    """
    branch = ["host", "branch"]
    counts = blocks.groupBy(*branch, "text_hash").agg(F.count_distinct("page").alias("c"))
    texts = counts.groupBy(*branch).agg((F.sum(F.col("c") * F.log("c")) / F.sum("c")).alias("repeated"))
    layouts = blocks.groupBy(*branch, "page").agg(F.count_distinct("at").alias("size")).groupBy(*branch, "size").agg(F.count("*").alias("c"))
    layouts = layouts.groupBy(*branch).agg(
        F.sum("c").alias("m"), F.count("*").alias("layouts"), (F.sum(F.col("c") * F.log("c")) / F.sum("c")).alias("alike")
    )
    share = F.col("m") / (F.col("m") + 1) / F.log(F.col("m") + 1)
    content, layout = 1 - F.col("repeated") * share, 1 - F.col("alike") * share
    varied = 1 - F.pow(F.lit(LAYOUT_DECAY), F.col("layouts") - 1)
    importance = content + (1 - content) * varied * layout
    templates = layouts.join(texts, branch).where(importance < IMPORTANCE).select(*branch)
    return counts.where("c > 1").join(templates, branch).select(*branch, "text_hash")


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of each page.

    Returns for every row page_id, url, text and n_chars. Blocks of text keep
    their order and are joined by an empty line; white space within a block
    becomes one space. Menus, headers, footers, sidebars, notices, adverts,
    forms and reader comments go by their markup; other text outside an
    article element goes if the site repeats it and its branch from page to page. On
    pages that have an article element, nothing in it goes by repetition. A
    null or empty page has an empty text.
    """
    parsed = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _blocks, f"page_id long, url string, blocks {BLOCK_TYPE}"
    )
    parsed = keep(parsed.withColumns({"host": host_of(F.col("url")), "row": F.monotonically_increasing_id()}))
    # Copies of a page count as one, so that an article isn't taken for a template where it stands at several addresses.
    page = F.xxhash64(F.transform("blocks", lambda b: b["text"]))
    loose = parsed.select("host", "row", page.alias("page"), F.posexplode("blocks").alias("at", "b")).where("not b.main")
    loose = loose.select("host", "row", "page", "at", "b.branch", F.xxhash64("b.text").alias("text_hash"))
    # Stored first, so that their real sizes decide whether larger tables have to be shuffled for them.
    templates = keep(template_branches(loose))
    found = loose.drop("page").join(templates, ["host", "branch", "text_hash"])
    found = keep(found.groupBy("row").agg(F.collect_set("at").alias("templates")))
    stays = F.filter("blocks", lambda b, at: ~F.coalesce(F.array_contains("templates", at), F.lit(False)))
    text = F.array_join(F.transform(stays, lambda b: b["text"]), "\n\n")
    return parsed.join(found, "row", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, source_dir, "pages"))
