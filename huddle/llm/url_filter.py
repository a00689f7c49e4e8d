"""Allow or block URLs by host and path rules and by site names, looked up in a sorted array of digests.

The rules' 64-bit xxhash digests are kept sorted in a file that Spark copies once
to every machine and all its Python workers map into memory. A URL's candidate
rules (its host and parent hosts, with each path prefix length that occurs) are
looked up together by binary search; the stored rule is then compared in full,
so equal digests of different strings do no harm.

Blocked sites are listed by name, without an ending, as the same site often
returns under another one: ``adnxs`` stands for adnxs.com and
www.adnxs.example.org alike. The list is an input, a text file with one name
per line; ``blocked_sites.txt`` beside this module is used where none is given.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import join_path

# (host, path, verdict): a rule fits its host and all subdomains, and paths that start with its path.
PATH_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SITE_LIST = Path(__file__).with_name("blocked_sites.txt")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class DigestIndex:
    """Sorted digests of (host, path) strings, with the strings themselves to confirm a hit."""

    def __init__(self, keys: np.ndarray, ends: np.ndarray, strings: np.ndarray):
        self.keys, self.ends, self.strings = keys, ends, strings

    @staticmethod
    def build(entries: Sequence[str], folder: str) -> list[str]:
        """Write the index of distinct strings as three array files and return their paths."""
        entries = sorted(set(entries), key=lambda e: (xxhash.xxh64_intdigest(e.encode()), e))
        data = [entry.encode() for entry in entries]
        parts = {"keys": np.array([xxhash.xxh64_intdigest(d) for d in data], dtype=np.uint64),
                 "ends": np.cumsum([0, *map(len, data)]).astype(np.int64),
                 "strings": np.frombuffer(b"".join(data) or b" ", dtype=np.uint8)}
        name, paths = uuid.uuid4().hex, []
        for part, values in parts.items():
            paths.append(os.path.join(folder, f"{name}-{part}.npy"))
            np.save(paths[-1], values)
        return paths

    def contains(self, entries: Sequence[str]) -> np.ndarray:
        """Which of the strings are in the index."""
        data = [entry.encode() for entry in entries]
        digests = np.array([xxhash.xxh64_intdigest(d) for d in data], dtype=np.uint64)
        at, found = np.searchsorted(self.keys, digests), np.zeros(len(data), dtype=bool)
        hits = np.flatnonzero((at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == digests)) \
            if len(self.keys) else []
        for row in hits:
            place = at[row]
            while place < len(self.keys) and self.keys[place] == digests[row] and not found[row]:
                found[row] = bytes(self.strings[self.ends[place]:self.ends[place + 1]]) == data[row]
                place += 1
        return found


def split_url(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty for null urls and those without ``://``."""
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return urls.withColumns({"host": F.translate(F.regexp_extract(text, after, 1), UPPER, LOWER),
                             "path": F.regexp_extract(text, after, 2)})


def site_names(lines: Sequence[str]) -> list[str]:
    """The names of a site list in lower case, without blank lines and comments (``#``)."""
    names = (line.partition("#")[0].strip().strip(".").lower() for line in lines)
    return sorted({name for name in names if name})


def longest_entries(urls: DataFrame, entries: Sequence[str], candidates: Callable[[str, str], list[str]],
                    name: str) -> DataFrame:
    """Add the longest of a URL's ``candidates`` that is an entry, in column ``name``; null if none is.

    ``urls`` has ``host`` and ``path``. Entries are given by the caller and are
    held on the driver while the index is written; the data never are.
    """
    # Spark serves these files to the executors, which keep their own copies.
    paths = DigestIndex.build(entries, tempfile.mkdtemp(prefix="url-rules-"))
    for path in paths:
        urls.sparkSession.sparkContext.addFile(path)
    files = [os.path.basename(path) for path in paths]

    @F.pandas_udf("string")
    def lookup(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        index = DigestIndex(*(np.load(SparkFiles.get(file), mmap_mode="r") for file in files))
        for hosts, paths_ in batches:
            tried = [candidates(h, p) if h else [] for h, p in zip(hosts, paths_)]
            hit = iter(index.contains([c for row in tried for c in row]))
            fitting = [[c for c in row if next(hit)] for row in tried]
            yield pd.Series([max(row, key=len) if row else None for row in fitting], dtype=object)

    return urls.withColumn(name, lookup("host", "path"))


def longest_rules(urls: DataFrame, rules: Sequence[tuple[str, str]], name: str) -> DataFrame:
    """Add the longest fitting rule, as host and path joined, in column ``name``; null if none fits."""
    depths = sorted({host.count(".") + 1 for host, _ in rules})
    lengths = sorted({len(path) for _, path in rules})

    def candidates(host: str, path: str) -> list[str]:
        labels = host.split(".")
        return [".".join(labels[-depth:]) + path[:length] for depth in depths if depth <= len(labels)
                for length in lengths if length <= len(path)]

    return longest_entries(urls, [host + path for host, path in rules], candidates, name)


def named_sites(urls: DataFrame, names: Sequence[str], name: str) -> DataFrame:
    """Add the longest listed site name among the neighbouring labels of the host; null if there is none."""
    depths = sorted({site.count(".") + 1 for site in names})

    def candidates(host: str, path: str) -> list[str]:
        labels = host.partition(":")[0].split(".")
        return [".".join(labels[at:at + depth]) for depth in depths for at in range(len(labels) - depth + 1)]

    return longest_entries(urls, names, candidates, name)


def judge(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = PATH_RULES,
          blocked_sites: Sequence[str] | None = None) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to every row with a ``url``.

    The longest fitting rule decides. Where none fits, sites of the list are
    blocked under every ending and with all subdomains; all else, null urls
    included, is allowed. Columns of these names are replaced.
    """
    names = site_names(SITE_LIST.read_text("utf-8").splitlines() if blocked_sites is None else blocked_sites)
    urls = split_url(urls.drop("host", "path", "rule", "verdict"))
    urls = longest_rules(urls, [(host, path) for host, path, _ in rules], "rule")
    urls = named_sites(urls, names, "_blocked")
    of_rule = F.when(F.col("rule").isin([h + p for h, p, verdict in rules if verdict == "block"]), "block")
    of_host = F.when(F.col("_blocked").isNotNull(), "block").otherwise("allow")
    return urls.withColumn("verdict", F.when(F.col("rule").isNotNull(), F.coalesce(of_rule, F.lit("allow")))
                           .otherwise(of_host)).drop("_blocked")


def judged_pages(spark: SparkSession, folder: str, site_list: str | None = None) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL; ``site_list`` is the path of a list of blocked sites."""
    sites = None if site_list is None else [row.value for row in spark.read.text(site_list).collect()]
    pages = spark.read.parquet(join_path(folder, "pages.parquet")).select("page_id", "url")
    return judge(pages, blocked_sites=sites).select("page_id", "host", "path", "rule", "verdict")
