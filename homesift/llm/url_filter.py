"""Allow and block decisions for URLs, from a list of hosts and paths.

An entry names a host, a path and a verdict. It fits its host and every subdomain of it, on paths
that begin with the entry's path. Of all entries that fit, the one with the most host labels counts,
and among those the one with the longest path. So an allowed section of a blocked site, or a blocked
section of an allowed one, needs no order in the list.

The list becomes a trie over host labels from the right and then path segments, and is broadcast: one
walk per URL finds the longest match. Lists over ``MAX_ENTRIES`` are matched by a join instead, on the
same labels and segments.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.common import free_name, read_table

MAX_ENTRIES = 1_000_000
LONGEST_ENTRY = 2_048
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_SEGMENT = r"[^/]*/|[^/]+$"

# The pages of the study: whole domains, and single languages of some of them.
PAGE_ENTRIES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
ENTRY_SCHEMA = "host string, path string, verdict string"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark or hash, in lower case; else empty.

    A port or user name stays part of the host.
    """
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 2)


class UrlTrie:
    """Entries by host labels from the right; each host node holds a trie of path segments.

    A segment includes the slash that ends it, so ``/en/`` is a slash and ``en/``. An entry whose
    path doesn't end in a slash therefore fits that one page only.
    """

    def __init__(self, entries: list[tuple[str, str, str]]):
        self.hosts: dict = {}
        for host, path, verdict in sorted(entries):
            node = self.hosts
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            # Labels are strings, so None is free for the paths, and for the entry that ends at a segment.
            node = node.setdefault(None, {})
            for segment in re.findall(_SEGMENT, path):
                node = node.setdefault(segment, {})
            node.setdefault(None, (host + path, verdict))

    def longest_match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """(entry, verdict) of the entry with the most host labels, then the longest path."""
        node, with_paths = self.hosts, []
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                with_paths.append(node[None])
        segments = re.findall(_SEGMENT, path) if with_paths else []
        for node in reversed(with_paths):
            found = node.get(None)
            for segment in segments:
                node = node.get(segment)
                if node is None:
                    break
                found = node.get(None, found)
            if found:
                return found
        return None, None


def judge_urls(pages: DataFrame, entries: DataFrame, url: str = "url", default: str = "allow",
               max_entries: int = MAX_ENTRIES) -> tuple[DataFrame, list[str]]:
    """Add host, path, the entry that decides and the verdict; also returns the four column names.

    ``entries`` has the columns host, path and verdict. Entries with a null are ignored; of equal
    hosts and paths with different verdicts, the alphabetically first counts (allow before block).
    A URL that no entry fits has a null entry and the verdict ``default``; a null URL, or one without
    ``://``, has an empty host and path. All rows and columns of ``pages`` stay, and a new column
    gets underscores where its name is taken.
    """
    names = []
    for base in ("host", "path", "rule", "verdict"):
        names.append(free_name([*pages.columns, *names], base))
    host, path, rule, verdict = names
    split = pages.withColumn(host, host_of(F.col(url))).withColumn(path, path_of(F.col(url)))
    entries = entries.dropna(subset=["host", "path", "verdict"]).groupBy(
        F.translate("host", UPPER, LOWER).alias("host"), "path").agg(F.min("verdict").alias("verdict"))
    # Both the number and the length of the entries are bounded before they are broadcast.
    short = F.length("host") + F.length("path") <= LONGEST_ENTRY
    n, n_short = entries.limit(max_entries + 1).agg(F.count("*"), F.count_if(short)).first()
    add = _match_by_trie if n <= max_entries and n == n_short else _match_by_join
    found = free_name([*pages.columns, *names], "found")
    return (add(split, entries, host, path, found)
            .withColumn(rule, F.col(found)["rule"])
            .withColumn(verdict, F.coalesce(F.col(found)["verdict"], F.lit(default)))
            .drop(found)), names


def _match_by_trie(split: DataFrame, entries: DataFrame, host: str, path: str, found: str) -> DataFrame:
    trie = split.sparkSession.sparkContext.broadcast(UrlTrie([tuple(e) for e in entries.select("host", "path", "verdict").collect()]))
    kind = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    @F.arrow_udf("rule string, verdict string")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array([dict(zip(("rule", "verdict"), trie.value.longest_match(h, p), strict=True)) for h, p in pairs], kind)

    return split.withColumn(found, match(host, path))


def _match_by_join(split: DataFrame, entries: DataFrame, host: str, path: str, found: str) -> DataFrame:
    """Look up every host suffix with every path prefix of each distinct URL, and keep the longest found."""
    urls = split.select(F.col(host).alias("h"), F.col(path).alias("p")).distinct()
    labels, segments = F.split("h", r"\."), F.regexp_extract_all("p", F.lit(_SEGMENT), F.lit(0))
    tried = (urls.withColumn("n_labels", F.explode(F.sequence(F.lit(1), F.size(labels))))
             .withColumn("host", F.array_join(F.slice(labels, -F.col("n_labels"), F.col("n_labels")), "."))
             .withColumn("n_segments", F.explode(F.sequence(F.lit(0), F.size(segments))))
             .withColumn("path", F.array_join(F.slice(segments, F.lit(1), F.col("n_segments")), "")))
    best = tried.join(entries, ["host", "path"]).groupBy("h", "p").agg(F.max_by(
        F.struct(F.concat("host", "path").alias("rule"), "verdict"), F.struct("n_labels", "n_segments")).alias(found))
    return split.join(best, (F.col(host) == F.col("h")) & (F.col(path) == F.col("p")), "left").drop("h", "p")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged, names = judge_urls(pages, spark.createDataFrame(PAGE_ENTRIES, ENTRY_SCHEMA))
    return judged.select("page_id", *names)
