"""URL rules looked up in a Bloom filter cascade.

A cascade answers exactly, without a join, whether a key is listed, for all
keys of a known universe.  Its first filter holds the listed keys, the
second those unlisted keys of the universe that the first lets through by
mistake, the third the listed keys that the second catches by mistake, and
so on until no mistake is left.  The universe here is every key that some
URL of the corpus could match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.sources.sinks import saved

HASHES = 5
# Share of other keys that a filter lets through by mistake, at most.
MISTAKES = 0.01
# A cascade goes to every task; longer lists are dealt into parts with a cascade each, looked up one after another.
LARGEST_LIST = 20_000_000

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _positions(keys: list[str], level: int, bits: int) -> np.ndarray:
    """Bit positions of each key (row) in the filter of one level."""
    first = np.array([xxhash.xxh64_intdigest(k, level) for k in keys], np.uint64)
    step = (first >> np.uint64(32)) | np.uint64(1)
    return (first[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(bits)


@dataclass
class Cascade:
    """Bloom filters of alternating levels, each an array of 64-bit words."""

    levels: list[np.ndarray]

    def listed(self, keys: list[str]) -> np.ndarray:
        """Whether each key, one of the universe, is listed."""
        inside = np.ones(len(keys), bool)
        depth = np.zeros(len(keys), np.int64)
        for level, words in enumerate(self.levels):
            at = _positions(keys, level, 64 * len(words)) if keys else np.zeros((0, HASHES), np.uint64)
            inside &= ((words[at // np.uint64(64)] >> (at % np.uint64(64))) & np.uint64(1)).all(axis=1)
            depth += inside
        return depth % 2 == 1


def _filter(keys: DataFrame, level: int, n_keys: int, n_others: int) -> np.ndarray:
    """Bloom filter of a column of keys; its parts are made and joined by Spark.

    However many the others are, about as many of them pass as there are keys
    at most, so that the next filter is no larger.
    """
    share = min(MISTAKES, n_keys / max(1, n_others))
    bits_per_key = -HASHES / math.log1p(-(share ** (1 / HASHES)))
    words = max(1, math.ceil(n_keys * bits_per_key / 64))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_positions(batch.column(0).to_pylist(), level, 64 * words))
            word, first = np.unique(at // np.uint64(64), return_index=True)
            masks = np.bitwise_or.reduceat(np.uint64(1) << (at % np.uint64(64)), first) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(masks.view(np.int64))], ["word", "mask"])

    found = keys.mapInArrow(parts, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    made = np.zeros(words, np.uint64)
    made[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return made


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that tells ``listed`` from ``others``, two tables of distinct keys without overlap."""
    levels: list[np.ndarray] = []
    inside, outside = listed, others
    n, n_outside = inside.count(), outside.count()
    while n:
        level = len(levels)
        levels.append(_filter(inside, level, n, n_outside))
        one = Cascade([levels[-1]])

        def passing(batches: Iterator[pa.RecordBatch], one: Cascade = one, level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = _positions(batch.column(0).to_pylist(), level, 64 * len(one.levels[0]))
                through = ((one.levels[0][at // np.uint64(64)] >> (at % np.uint64(64))) & np.uint64(1)).all(axis=1)
                yield batch.filter(pa.array(through))

        inside, outside = saved(outside.mapInArrow(passing, outside.schema), "cascade-level"), inside
        n, n_outside = inside.count(), n
    return Cascade(levels)


def _keys(lengths: list[int]) -> Column:
    """All ``host + path`` rules that could fit a URL: its host or a parent domain, and a start of its path."""
    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring("path", F.lit(1), n)))))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict on every page's URL as ``page_id, host, path, rule, verdict``.

    ``rules`` has columns ``rule`` -- a host directly followed by a path, such
    as ``example.com/de/`` -- and ``verdict``, ``block`` or ``allow``.  A rule
    fits its host and all subdomains if the URL's path starts with its path;
    the longest one that fits decides.  A URL that the cascade finds on no
    list has a null ``rule`` and the verdict ``otherwise``.

    Null URLs and those without ``://`` have an empty host and path and fit no
    rule.  Rules that are null or lack a slash are ignored; of a rule given
    both verdicts, ``block`` holds.  Repeated rows stay; other columns are not
    read.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rules = saved(
        rules.where(F.instr("rule", "/") > 0).groupBy(F.col("rule").alias("key")).agg(F.max("verdict").alias("rule_verdict")),
        "url-rules",
    )
    lengths = [r[0] for r in rules.select(F.length("key") - F.instr("key", "/") + 1).distinct().collect()]
    keyed = parts.withColumn("keys", _keys(sorted(lengths)))
    universe = saved(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    in_use = saved(universe.join(rules, "key"), "rules-in-use")
    n_parts = max(1, math.ceil(in_use.count() / LARGEST_LIST))
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, keys array<string>, rule string, verdict string"
    judged = keyed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")})
    for part in range(n_parts):
        if part:
            judged = saved(judged, "urls-judged-in-part")
        dealt = F.crc32("key") % n_parts == part
        rules_here, blocks = in_use.where(dealt), F.col("rule_verdict") == "block"
        listed = build_cascade(rules_here.select("key"), universe.where(dealt).join(rules_here, "key", "left_anti"))
        blocked = build_cascade(rules_here.where(blocks).select("key"), rules_here.where(~blocks).select("key"))
        judged = judged.mapInArrow(_judge_by(listed, blocked, part, n_parts), schema)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def _judge_by(listed: Cascade, blocked: Cascade, part: int, n_parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives URLs the longest rule that fits among those so far and those of one part of the list."""

    def length(rule: str) -> tuple[int, int]:
        return len(rule), rule.index("/")

    def judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, rules, verdicts = (batch.column(c).to_pylist() for c in ("keys", "rule", "verdict"))
            keys = sorted({k for some in lists for k in some if crc32(k.encode()) % n_parts == part})
            met = [k for k, yes in zip(keys, listed.listed(keys)) if yes]
            here = {k: "block" if yes else "allow" for k, yes in zip(met, blocked.listed(met))}
            for i, some in enumerate(lists):
                best = max((k for k in some if k in here), key=length, default=None)
                if best is not None and (rules[i] is None or length(best) > length(rules[i])):
                    rules[i], verdicts[i] = best, here[best]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path", "keys")), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "keys", "rule", "verdict"],
            )

    return judge_batches
