"""Allow and block lists of hosts and paths, matched by a trie."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import UPPER
from rillflow.session import ship_package

#: Node keys that can't be host labels or path segments.
RULES, PATHS = "/rules", "/paths"


class UrlTrie:
    """Rules in a trie over reversed host labels, then over path segments.

    A rule is (verdict, host, path). It fits its host and all subdomains, where
    the url's path starts with the rule's. The rule with the longest host wins,
    then the one with the longest path; of rules alike in both, the last given.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(PATHS, {})
            *whole, rest = path.split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            # The last segment may be the start of the url's: it is kept beside the whole ones.
            node.setdefault(RULES, {})[rest] = (host + path, verdict)

    @staticmethod
    def _by_path(node: dict, path: str) -> tuple[str, str] | None:
        best = None
        for segment in path.split("/"):
            if starts := node.get(RULES):
                # Longer starts of the segment come later and win.
                for n in range(min(len(segment), max(map(len, starts))) + 1):
                    best = starts.get(segment[:n], best)
            if (node := node.get(segment)) is None:
                break
        return best

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule (its host and path in one) and its verdict."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            if (node := node.get(label)) is None:
                break
            if PATHS in node:
                best = self._by_path(node[PATHS], path) or best
        return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower()), path


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Judge every page's url by the rules of :class:`UrlTrie`.

    The trie is broadcast; a url costs one walk along its labels and segments,
    whatever the number of rules. Keep the list small enough for each executor's
    memory. Returns page_id, host, path, rule (null where none fits) and verdict
    (then ``default``). Other columns are ignored; repeated rows are kept.
    """
    spark = pages.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        match = trie.value.match
        found = [match(h, p) or (None, default) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    return rows.withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.*")
