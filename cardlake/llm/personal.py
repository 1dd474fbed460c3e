"""Personal data by bootstrapped contextual extraction.

Identifiers with a fixed form -- email and IP addresses, payment cards,
phone numbers -- are found by their form and serve as seeds.  The words
around them are lexical patterns.  Patterns and the identifier-like strings
that they surround make a graph, on which trust is passed back and forth in
a few rounds: a pattern is trusted if most of what it surrounds is, and a
string if a trusted pattern surrounds it.  Patterns trusted in the end mark
further identifiers whose form alone gives nothing away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.sources.sinks import saved

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern needs so many trusted strings, and so large a share of all it surrounds.
LEAST_SUPPORT = 5
LEAST_TRUST = 0.8
# Identifier-like strings are at most this long and hold this many digits or an @.
LONGEST, LEAST_DIGITS = 64, 5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
# A further group of digits after a space, hyphen or bracket, and letters that numbers in groups begin with.
_GROUP = re.compile(r"(?:[ -]|\)[ -]?|[ -]?\()([0-9]+)(?![\w@]|[.,:/][0-9]|-[A-Za-z])")
_LEAD = re.compile(r"(?<![^\s\"'(:=])(?:[A-Z]{1,4}|\+)$")
# Two neighbours with so many digits each are two numbers, not groups of one.
WHOLE_NUMBER = 7
_WORD = re.compile(r"\w+|[^\w\s]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def by_form(text: str) -> list[tuple[int, int, int]]:
    """Identifiers of known form as (start, index in ``KINDS``, end), in that order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _grouped(text: str, at: int, limit: int) -> int:
    """End of the number that starts at ``at`` and may go on in further groups of digits, up to ``limit``."""
    end = at
    while end < limit and text[end] in "0123456789":
        end += 1
    digits = end - at
    while (group := _GROUP.match(text, end, limit)) and min(digits, len(group[1])) < WHOLE_NUMBER:
        digits, end = digits + len(group[1]), group.end()
    return end


def _like_identifiers(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings that look like identifiers and touch none of the ``taken`` spans.

    They stand between spaces, or are numbers written in several groups of
    digits.  Longer rows of numbers are taken one by one.
    """
    mark, done, row_end = _MARK.search(text), 0, 0
    spans = iter(sorted((s, e) for s, _, e in taken))
    span = next(spans, None)
    while mark:
        start = end = mark.start()
        while start > done and not text[start - 1].isspace() and end - start <= LONGEST:
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        first = mark.start()
        while span and span[1] <= first:
            span = next(spans, None)
        if first >= row_end and text[first] != "@" and not (span and span[0] <= first):
            lead = _LEAD.search(text[start:first])
            begin = first - len(lead[0]) if lead else first
            if begin == start or not text[begin - 1].isalnum():
                row_end = _grouped(text, first, span[0] if span else len(text))
            if begin > start and text[begin - 1] == "(" and ")" in text[begin:row_end]:
                begin -= 1
            if row_end > end and row_end - begin <= LONGEST:
                if sum(map(text[begin:row_end].count, "0123456789")) >= LEAST_DIGITS:
                    yield begin, row_end
                done = row_end
                mark = _MARK.search(text, done)
                continue
        done = end
        word = text[start:end].strip("\"'()[]{}<>.,;:!?*#$%&|")
        start = text.find(word, start)
        while span and span[1] <= start:
            span = next(spans, None)
        free = not span or span[0] >= start + len(word)
        if free and len(word) <= LONGEST and ("@" in word[1:-1] or sum(map(word.count, "0123456789")) >= LEAST_DIGITS):
            yield start, start + len(word)
        mark = _MARK.search(text, done)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a string, and the words on either side of it."""
    before = [w.lower() for w in _WORD.findall(text[max(0, start - 60) : start])[-2:]]
    after = [w.lower() for w in _WORD.findall(text[end : end + 30])[:1]]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return [*found, f"{before[-1]} _ {after[0]}"] if before and after else found


_MENTION = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_USE = pa.struct([*_MENTION, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds, uses = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            known = by_form(text)
            seeds.append([{"start": s, "kind": k, "end": e} for s, k, e in known])
            more = [(s, None, e) for s, e in _like_identifiers(text, known)]
            uses.append([
                {"start": s, "kind": k, "end": e, "value": text[s:e].lower(), "patterns": _patterns(text, s, e)}
                for s, k, e in known + more
            ])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(seeds, pa.list_(_MENTION)), pa.array(uses, pa.list_(_USE))],
            ["doc_id", "seeds", "uses"],
        )


def trusted_patterns(uses: DataFrame) -> DataFrame:
    """Patterns worth trusting, as ``(pattern, kind)``, from rows ``(value, kind, pattern)``.

    ``kind`` is null for strings that only look like identifiers.
    """
    edges = saved(uses.select("pattern", "value").distinct(), "pattern-graph")
    seeds = saved(uses.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind")), "seeds")
    sizes = saved(edges.groupBy("pattern").agg(F.count("*").alias("surrounded")), "pattern-sizes")
    trusted = seeds.withColumn("trust", F.lit(1.0))
    for _ in range(ROUNDS):
        support = edges.join(trusted, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("support"))
        scored = support.where(F.col("support") >= LEAST_SUPPORT).join(sizes, "pattern").withColumn(
            "trust", F.col("support") / F.col("surrounded")
        )
        patterns = saved(scored.where(F.col("trust") >= LEAST_TRUST).select("pattern", "kind", "trust"), "patterns")
        if patterns.isEmpty():
            break
        best = F.max(F.struct("trust", "kind")).alias("best")
        found = edges.join(patterns, "pattern").groupBy("value").agg(best).select("value", "best.kind", "best.trust")
        trusted = saved(
            found.join(seeds, "value", "left_anti").union(seeds.withColumn("trust", F.lit(1.0))), "trusted"
        )
    return patterns.select("pattern", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text.

    Returns a row for each row of ``docs``: ``doc_id``; ``seeds``, the
    identifiers found by their form; and ``spans``, these and those found by
    trusted patterns.  Both are arrays of ``(start, kind, end)`` in order of
    start and kind; ``kind`` is an index in :data:`KINDS`, positions count
    characters and the end is exclusive.  Null and empty texts have empty
    arrays, repeated rows stay repeated, and other columns are not read.
    """
    kinds = "array<struct<start:long,kind:int,end:long>>"
    scanned = docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, seeds {kinds}, "
               "uses array<struct<start:long,kind:int,end:long,value:string,patterns:array<string>>>"
    )
    scanned = saved(scanned.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    uses = scanned.select("row", F.inline("uses")).select("row", "start", "kind", "end", "value", F.explode("patterns").alias("pattern"))
    patterns = trusted_patterns(uses.select("value", "kind", "pattern")).withColumnRenamed("kind", "found_kind")
    more = uses.where("kind is null").join(patterns, "pattern").groupBy("row", "start", "end").agg(F.min("found_kind").alias("kind"))
    more = more.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    return scanned.join(more, "row", "left").select(
        "doc_id", "seeds", F.array_sort(F.concat("seeds", F.coalesce("more", F.array().cast(kinds)))).alias("spans")
    )
