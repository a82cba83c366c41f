"""Allow and block rules for URLs, matched in a trie.

A rule names a host and a path. It fits that host and all its subdomains where
the URL's path starts with the rule's. The trie has the host's labels from the
last to the first, then the path's complete segments; what follows a rule's last
slash is kept at the node and compared with the start of the next segment. One
walk along a URL meets every rule that fits it, and the longest one decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.llm.frames import map_batches

ALLOW, BLOCK = "allow", "block"
#: Every task holds the trie; more rules than this, about 1 GB, are applied by a join.
MAX_RULES = 1_000_000
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
_URL = re.compile(r".*?://([^/?#]*)([^?#]*)", re.DOTALL)


@dataclass
class Node:
    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    #: By the start of the next segment: the rule's text and verdict.
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty for null and for text without ``://``."""
    found = _URL.match(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def build_trie(rules: list[tuple[str, str]]) -> Node:
    """Trie of (verdict, rule) pairs such as ``("block", "example.org/ads/")``; of two verdicts for a rule, block counts."""
    top = Node()
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{verdict!r} is neither {ALLOW!r} nor {BLOCK!r}")
        host, slash, path = rule.partition("/")
        node = top
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.labels.setdefault(label, Node())
        *segments, start = path.split("/")
        for segment in segments if slash else ():
            node = node.segments.setdefault(segment, Node())
        # A rule without a slash fits any path, also an empty one.
        key = start if slash else None
        if node.rules.get(key, ("", ALLOW))[1] == ALLOW:
            node.rules[key] = (rule, verdict)
    return top


def longest_rule(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits, with its verdict; of equally long ones, that with the longer host."""
    best: tuple[str, str] | None = None

    def offer(rule: tuple[str, str]) -> None:
        nonlocal best
        if best is None or len(rule[0]) >= len(best[0]):
            best = rule

    node: Node | None = trie
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        if None in node.rules:
            offer(node.rules[None])
        if path.startswith("/"):
            at = node
            segments = path[1:].split("/")
            for i, segment in enumerate(segments):
                if at.rules:
                    for end in range(len(segment) + 1):
                        if segment[:end] in at.rules:
                            offer(at.rules[segment[:end]])
                if i == len(segments) - 1 or segment not in at.segments:
                    break
                at = at.segments[segment]
    return best


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (``page_id, url``).

    ``rule`` is null and the verdict ``otherwise`` where no rule fits, as for null
    and malformed URLs. Repeated rows are judged one by one. More than ``MAX_RULES`` rules
    are applied by ``judged_by_join``, with the same results.
    """
    if len(rules) > MAX_RULES:
        return judged_by_join(pages, pages.sparkSession.createDataFrame(rules, "verdict string, rule string"), otherwise)
    trie = build_trie(rules)

    def work(batch: pa.RecordBatch) -> dict:
        parts = [split_url(u.as_py()) for u in batch.column("url")]
        found = [longest_rule(trie, *p) or (None, otherwise) for p in parts]
        text = pa.string()
        return {
            "page_id": batch.column("page_id"),
            "host": pa.array([p[0] for p in parts], text),
            "path": pa.array([p[1] for p in parts], text),
            "rule": pa.array([r[0] for r in found], text),
            "verdict": pa.array([r[1] for r in found], text),
        }

    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    return map_batches(urls, work, "page_id long, host string, path string, rule string, verdict string")


def judged_by_join(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """As ``judged_urls``, for ``rules`` (verdict, rule) of any number.

    A rule is keyed by its host and the complete segments of its path, and each distinct
    URL meets the keys that can fit it: its host's suffixes with its path's beginnings.
    """
    lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = urls.select("url").distinct().filter(F.col("url").isNotNull()).select(
        "url",
        F.translate(F.regexp_extract("url", whole, 1), lower, lower.lower()).alias("host"),
        F.regexp_extract("url", whole, 2).alias("path"),
    )
    labels, segments = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    # Beginnings end with a slash; rules without any slash have a key of their own.
    starts = F.transform(F.sequence(F.lit(1), F.size(segments)), lambda i: F.array_join(F.slice(segments, 1, i), "/"))
    starts = F.filter(F.transform(starts, lambda p: F.concat(p, F.lit("/"))), lambda p: F.startswith(F.col("path"), p))
    keyed = parts.select("url", "path", F.explode(hosts).alias("key_host"), F.array_append(starts, F.lit("")).alias("starts"))
    keyed = keyed.select("url", "path", "key_host", F.explode("starts").alias("key_path"))

    slash = F.instr("rule", "/")
    rule_path = F.when(slash > 0, F.substr("rule", slash)).otherwise("")
    named = rules.select(
        "verdict",
        "rule",
        F.translate(F.substring_index("rule", "/", 1), lower, lower.lower()).alias("key_host"),
        F.regexp_extract(rule_path, r"(?s)^(.*/)?", 1).alias("key_path"),
        rule_path.alias("rule_path"),
    )
    fits = keyed.join(named, ["key_host", "key_path"]).filter(F.startswith("path", F.col("rule_path")))
    # As in the trie: the longest rule, then the longer host, and block before allow.
    order = F.struct(F.length("rule"), F.length("key_host"), F.col("verdict") == BLOCK)
    best = fits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    judged = parts.join(best, "url", "left").select("url", "host", "path", "best.*")
    return urls.join(judged, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
    )
