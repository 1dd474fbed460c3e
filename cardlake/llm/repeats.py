"""Removing passages that occur more than once, with an enhanced suffix array per anchor.

A passage of ``window`` bytes that occurs anywhere else is found like this.
Every window has an anchor: the run of ``gram`` bytes in it with the lowest
hash.  Equal windows have equal anchors at equal places, so a text falls
into stretches of neighbouring windows with one anchor, and a window can
only be equal to windows of stretches with an equal anchor.  Stretches that
are equal as a whole are recognised by their hash.  Where stretches with one
anchor differ, the suffixes that begin at the anchor are sorted, the lengths
of their common prefixes scanned with a stack into a tree of intervals, and
in each interval the text to the left of the anchor tells how far the
repeat reaches back.  This gives all occurrences of every maximal repeat.

An anchor within very many different stretches is never compared in one
task: its stretches are cut again, by longer and longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.sources.sinks import saved

WINDOW = 400
# Anchor lengths, as shares of the window, for the first cut and further ones.
GRAMS = (0.08, 0.5, 0.8, 0.95, 1.0)
# Different stretches with one anchor that one task compares.
COMPARED_AT_ONCE = 200
# Contents that make up more than this share of all stretches, 10,000 at most, are matched without a shuffle.
FREQUENT = 1e-4
# Windows handled at once; bounds memory for very long texts.
PIECE = 1 << 17
# Rows that a task makes before it hands them on; one text can make very many.
ROWS_AT_ONCE = 20_000

_PLACE_BITS = np.uint64(20)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.array([1] + [_BASE] * (PIECE + 65536), np.uint64), dtype=np.uint64)
_INVERSES = np.cumprod(np.array([1] + [pow(_BASE, -1, 1 << 64)] * (PIECE + 65536), np.uint64), dtype=np.uint64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    if width == 1:
        return values
    size = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


def stretches(text: bytes, window: int = WINDOW, gram: int = 32) -> Iterator[tuple[int, int, int, int, int]]:
    """Neighbouring windows with one anchor: (first start, windows, anchor's distance from it, anchor's hash, content's hash)."""
    for at in range(0, len(text) - window + 1, PIECE):
        count = min(PIECE, len(text) - window + 1 - at)
        values = np.frombuffer(text, np.uint8, count + window - 1, at).astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _POWERS[: len(values)], out=sums[1:])
        hashes = (sums[gram:] - sums[:-gram]) * _INVERSES[: len(values) - gram + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_lowest(ranked, window - gram + 1) & np.uint64((1 << 20) - 1)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(anchors)) + 1
        firsts = np.concatenate([[0], cuts])
        places = anchors[firsts]
        for first, end, place, anchor in zip(
            firsts.tolist(), [*cuts.tolist(), count], places.tolist(), hashes[places].view(np.int64).tolist()
        ):
            content = xxhash.xxh3_64_intdigest(text[at + first : at + end - 1 + window])
            yield at + first, end - first, place - first, anchor, content - (1 << 63)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def _intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """Tree of common prefixes, bottom up, as (length, first, last), from those of neighbours in sorted order."""
    stack = [(0, 0)]
    for i, length in enumerate([*prefixes, 0], 1):
        first = i - 1
        while length < stack[-1][0]:
            top, first = stack.pop()
            yield top, first, i - 1
        if length > stack[-1][0]:
            stack.append((length, first))


def occurrences(members: list[tuple[int, bytes]], window: int = WINDOW) -> list[tuple[int, int] | None]:
    """Which part of each text also occurs in another one, counting repeats of ``window`` bytes or more.

    All texts hold the same anchor, each at the given place, and only repeats
    over the anchor count.
    """
    after = [text[at:] for at, text in members]
    before = [text[:at][::-1] for at, text in members]
    order = sorted(range(len(members)), key=after.__getitem__)
    found: list[tuple[int, int] | None] = [None] * len(members)
    for length, first, last in _intervals([_shared(after[i], after[j]) for i, j in zip(order, order[1:])]):
        inside = order[first : last + 1]
        if length + max(len(before[i]) for i in inside) < window:
            continue
        inside.sort(key=before.__getitem__)
        reach = [0, *(_shared(before[i], before[j]) for i, j in zip(inside, inside[1:])), 0]
        for i, back in zip(inside, map(max, reach, reach[1:])):
            if back + length >= window:
                at, (start, end) = members[i][0], found[i] or (members[i][0], members[i][0])
                found[i] = min(start, at - back), max(end, at + length)
    return found


def _with_keys(batch: pa.RecordBatch, rows: tuple[int, ...], names: list[str], columns: Iterator[pa.Array]) -> pa.RecordBatch:
    """New columns beside the keys of the batch's ``rows`` that they come from."""
    return pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), *columns], ["key", *names])


def _spans(texts: DataFrame, window: int, grams: tuple[float, ...]) -> DataFrame:
    """Repeated parts ``(key, start, end)`` of ``texts``, which has columns ``key`` and ``text`` (binary)."""
    key_type = texts.schema["key"].dataType.simpleString()
    gram = max(1, round(grams[0] * window))

    names = ["start", "windows", "place", "anchor", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = ((i, s) for i, text in enumerate(batch.column("text")) for s in stretches(text.as_py() or b"", window, gram))
            while some := list(islice(each, ROWS_AT_ONCE)):
                rows, found = zip(*some)
                yield _with_keys(batch, rows, names, map(pa.array, zip(*found)))

    runs = saved(texts.mapInArrow(
        cut, f"key {key_type}, start long, windows long, place long, anchor long, content long"
    ).withColumns({c: F.col(c).cast("int") for c in ("start", "windows", "place")}), "stretches")
    often = saved(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    runs = saved(runs.join(often, "anchor"), "stretches-with-common-anchors")
    contents = saved(
        runs.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "windows", "place")).alias("at")),
        "contents",
    )
    repeated, keys = contents.where("n > 1"), ["anchor", "content"]
    frequent = F.col("n") > FREQUENT * runs.count()
    few_frequent = F.broadcast(repeated.where(frequent).select(keys))
    whole = runs.join(few_frequent, keys).unionByName(
        runs.join(few_frequent, keys, "left_anti").join(repeated.where(~frequent).select(keys), keys)
    ).select(
        "key", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("windows") + window - 1).cast("long").alias("end")
    )
    variety = saved(contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "differing-anchors")
    wanted = contents.join(variety, "anchor").groupBy("at.key").agg(
        F.collect_list(F.struct("at.start", "at.windows", "at.place", "anchor", "kinds")).alias("places")
    )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = (
                (i, (p["start"], p["place"], p["anchor"], p["kinds"], text[p["start"] : p["start"] + p["windows"] + window - 1]))
                for i in range(len(batch))
                for text in (batch.column("text")[i].as_py(),)
                for p in batch.column("places")[i].as_py()
            )
            while some := list(islice(each, ROWS_AT_ONCE)):
                rows, found = zip(*some)
                yield _with_keys(batch, rows, ["start", "place", "anchor", "kinds", "text"], map(pa.array, zip(*found)))

    taken = texts.join(wanted, "key").mapInArrow(
        take, f"key {key_type}, start long, place long, anchor long, kinds long, text binary"
    )
    crowded = F.col("kinds") > COMPARED_AT_ONCE
    if not (split := not variety.where(crowded).isEmpty()):
        few = taken
    else:
        taken = saved(taken, "differing-stretches")
        few = taken.where(~crowded)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, group = None, []

        def found() -> Iterator[tuple]:
            for (key, start, _, _), span in zip(group, occurrences([(p, t) for _, _, p, t in group], window)):
                if span:
                    yield key, start + span[0], start + span[1]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            keys, starts, ends = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, key_arrow), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["key", "start", "end"]
            )

        key_arrow = pa.int64()
        for batch in batches:
            key_arrow, rows = batch.schema.field("key").type, []
            for key, start, place, this, text in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "place", "anchor", "text"))):
                if this != anchor:
                    rows += found()
                    anchor, group = this, []
                group.append((key, start, place, text))
            yield batch_of(rows)
        if group:
            yield batch_of(list(found()))

    spans = whole.union(
        few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, f"key {key_type}, start long, end long")
    )
    if split:
        again = taken.where(crowded).select(F.struct("key", "start").alias("key"), "text")
        deeper = _spans(again, window, grams[1:])
        spans = spans.union(deeper.select(
            F.col("key.key"), F.col("key.start") + F.col("start"), F.col("key.start") + F.col("end")
        ))
    return spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text, kept, done, n_spans = text or b"", [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > done or not n_spans:
                    kept.append(text[done:start])
                    n_spans += 1
                done = max(done, end)
            kept = b"".join([*kept, text[done:]])
            out.append((len(text), len(text) - len(kept), n_spans, sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, kinds)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every text without the bytes that lie in a repeated passage.

    A byte goes if some string of ``window`` bytes over it also starts
    anywhere else in the table, in the same text or another; occurrences may
    overlap, and never reach over the end of a text.  Texts are judged as they
    came, as UTF-8.  Returns for each row ``doc_id, n_bytes, n_removed,
    n_spans, kept_sha256, kept``: the text's size, the bytes removed, in how
    many unbroken runs, and the hash and bytes of what is left.

    Null and short texts have nothing to remove.  A row repeated whole counts
    as another text.  Other columns are not read.
    """
    # Rows are told apart by a hash of id and text; rows equal in both have the same repeats.
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("text"))
    spans = _spans(texts.where(F.length("text") >= window).select("key", "text"), window, GRAMS)
    spans = saved(spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
