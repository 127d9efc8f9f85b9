"""Allowing and blocking URLs by the longest rule for their host and path."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strikeline.llm.tables import read_table

#: Most rules that are sent to the tasks: about 100 MB there.
MOST_RULES = 500_000


class Rule(NamedTuple):
    verdict: str
    #: For this host and all its subdomains.
    host: str
    #: For paths that start so.
    path: str


DEFAULT_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


class Trie:
    """Rules by host labels from the last to the first, then by path segments.

    A rule's path may end within a segment, so the last segment is kept as the
    start that a URL's segment must have.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        if len(rules) > MOST_RULES:
            raise ValueError(f"{len(rules)} rules; up to {MOST_RULES} can be sent to every task")
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, start = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            held = node.setdefault("starts", {}).get(start)
            if held is None or rule.verdict == "block":
                node["starts"][start] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule by characters of host and path that fits; of equally long ones the more specific host's."""
        best, segments, node = None, path.split("/"), self.root
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            below = node
            for segment in segments:
                for start, rule in below.get("starts", {}).items():
                    if segment.startswith(start) and (best is None or len(rule.host + rule.path) >= len(best.host + best.path)):
                        best = rule
                below = below.get(("path", segment))
                if below is None:
                    break
        return best


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """Decide for each URL by the longest rule that fits, or else by `default`.

    Returns for every row page_id, host, path, rule (host and path; null if
    none fits) and verdict. The host stands between the first :// and the next
    slash, question mark, hash sign or the end, with A-Z lower-cased; the path
    follows up to a question mark, hash sign or the end. Both are empty for a
    null URL or one without ://. Where an allow and a block rule are the same,
    block holds.
    """
    trie = Trie(tuple(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.find(h, p) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            named = pa.array([f.host + f.path if f else None for f in found], pa.string())
            verdicts = pa.array([f.verdict if f else default for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, named, verdicts], names=["page_id", "host", "path", "rule", "verdict"])

    def part(group: int):
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    urls = pages.select(F.col("page_id").cast("long"), F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))
    return urls.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read_table(spark, source_dir, "pages"))
