"""URL filter: allow and block entries over hosts and paths, longest match first.

An entry is a host with an optional path, such as ``org/`` or
``example.org/en/1``. It fits its host and every subdomain, if the URL's path
starts with the entry's path. Entries lie in one trie: host labels from the
right (``org``, ``example``), then path segments. The deepest entry on a
URL's way through the trie decides, so a narrow allow entry can open a
part of a blocked site and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecraft.llm.frames import ascii_lower, stored, table
from tablecraft.session import ship_package

#: Most characters of entries that one broadcast trie may hold (some 100 MB in a worker); longer lists take several.
MAX_TRIE_CHARS = 20_000_000

#: The entries of the page report: (verdict, host and path).
PAGE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/"))


class UrlTrie:
    """A trie over reversed host labels and path segments."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {verdict!r}")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault("labels", {}).setdefault(label, {})
            if slash:
                node = node.setdefault("path", {})
                *segments, last = path.split("/")
                for segment in segments:
                    node = node.setdefault("segments", {}).setdefault(segment, {})
                node.setdefault("lengths", set()).add(len(last))
                node = node.setdefault("starts", {}).setdefault(last, {})
            if node.get("entry", ("", ""))[1] != "block":  # on both lists: blocked
                node["entry"] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The deepest entry that fits: more host labels first, then the longer path."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get("labels", {}).get(label)
            if node is None:
                break
            best = self._on_path(node, path) or node.get("entry") or best
        return best

    @staticmethod
    def _on_path(node: dict, path: str) -> tuple[str, str] | None:
        node, best = node.get("path") if path.startswith("/") else None, None
        at = 1
        while node is not None:
            for length in sorted(node.get("lengths", ()), reverse=True):  # a few, however many entries a folder has
                if (start := node["starts"].get(path[at:at + length])) is not None:
                    best = start["entry"]
                    break
            end = path.find("/", at)
            node = node.get("segments", {}).get(path[at:end]) if end >= 0 else None
            at = end + 1
        return best


def narrowness(entry: tuple[str, str]) -> tuple:
    """The order in which fitting entries decide: longer hosts, then longer paths, then blocks."""
    host, slash, path = entry[0].partition("/")
    return len(host), len(slash + path), entry[1] == "block"


def trie_parts(rules: Iterable[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    """The entries in parts of at most ``MAX_TRIE_CHARS`` characters; one empty part if there are none."""
    part, chars = [], 0
    for verdict, rule in rules:
        if part and chars + len(rule) > MAX_TRIE_CHARS:
            yield part
            part, chars = [], 0
        part.append((verdict, rule))
        chars += len(rule)
    yield part


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    pattern = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return ascii_lower(host), path


def judge_urls(df: DataFrame, url_col: str, rules: Iterable[tuple[str, str]],
               default: str = "allow") -> DataFrame:
    """Add host, path, the deciding entry and the verdict to each row.

    ``rules`` are (verdict, entry) pairs. A URL that no entry fits has a NULL
    ``rule`` and the ``default`` verdict; so has a NULL, empty or malformed
    URL. Rows are never dropped or merged. Existing columns named ``host``,
    ``path``, ``rule`` or ``verdict`` are replaced. The trie is broadcast.
    Entries of more than ``MAX_TRIE_CHARS`` take several tries, one after another: the
    table is stored in between, so that a worker holds one at a time, and the narrowest entry of all decides.
    """
    ship_package(df.sparkSession)
    host, path = host_and_path(F.col(url_col))
    kept = [F.col(c) for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    judged = df.select(*kept, host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    for number, part in enumerate(trie_parts(rules)):
        judged = judge_part(stored(judged, "url-verdicts") if number else judged, UrlTrie(part))
    return judged


def judge_part(judged: DataFrame, entries: UrlTrie) -> DataFrame:
    """Replace rule and verdict of the URLs for which ``entries`` has a narrower entry."""
    trie = judged.sparkSession.sparkContext.broadcast(entries)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def decide(hosts: pa.Array, paths: pa.Array, rules: pa.Array, verdicts: pa.Array) -> pa.Array:
        decided = []
        for host, path, *known in zip(*(x.to_pylist() for x in (hosts, paths, rules, verdicts))):
            found = trie.value.find(host, path)
            decided.append(found if found and (known[0] is None or narrowness(found) > narrowness(known)) else known)
        return pa.StructArray.from_arrays([pa.array([x[i] for x in decided], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    return judged.withColumn("__judged", decide("host", "path", "rule", "verdict")).select(
        *[c for c in judged.columns if c not in ("rule", "verdict")], "__judged.rule", "__judged.verdict")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the URL of every page, by ``PAGE_RULES``."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, "url", PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
