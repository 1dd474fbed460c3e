"""Near-duplicate documents by MinHash, found with an LSH forest.

A document is the set of its word shingles.  A signature of 128 MinHash
values stands for each set, and is put in order 16 times, each time read
from another place.  In every order, sets whose signatures begin alike lie
side by side.  How many values must agree is settled region by region: three
to start with, and more where so many sets agree that one task could not
compare them.  Neighbours whose signatures are alike as a whole become
candidates, and links are confirmed on the full sets.

Two sets of similarity 0.8 miss each other in all 16 orders with a chance of
1 in 100,000 where three values must agree; the chance grows in regions that
need more, where other members usually join the two all the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected
from cardlake.sources.sinks import saved

VALUES, ORDERS = 128, 16
# Leading values that must agree: in most regions the first number, in crowded ones a later one.
DEPTHS = (3, 5, 8, 14, 30, VALUES)
# A region is crowded if it holds more sets or more shingles than this.
MOST_SETS, MOST_SHINGLES = 2000, 1 << 23
# How far a similarity judged by two bits of each value may lie below the true one: four standard deviations.
ERROR = 0.17

# Shingles and words handled at once, and words that a task remembers.
AT_ONCE, REMEMBERED = 1 << 18, 1 << 20
_random = np.random.default_rng(1)
_FACTORS = _random.integers(0, 1 << 64, VALUES, np.uint64) | np.uint64(1)


class _Words(dict):
    """Hash of every word seen so far."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, shingle: int, words: _Words) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; of the whole text if it has fewer words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) > REMEMBERED:
        words.clear()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    width = min(shingle, len(found))
    mixed = np.full(max(0, len(found) - shingle + 1) or min(1, len(found)), width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values (columns) of every nonempty set (row)."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), VALUES), np.uint32)
    for i, factor in enumerate(_FACTORS):
        found[:, i] = np.minimum.reduceat(joined * factor, starts).astype(np.uint32)
    return found


def sketches(values: np.ndarray) -> np.ndarray:
    """The last two bits of every MinHash value, as four 64-bit numbers a set."""
    bits = (values.astype(np.uint8) & 3).reshape(len(values), -1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return np.bitwise_or.reduce(bits, axis=2).view(np.uint64)


def _described(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row of ``docs``: size and hash of its set, its signature and sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()

        def rows(keys: list[pa.Array], sets: list[np.ndarray]) -> pa.RecordBatch:
            some = [s for s in sets if len(s)]
            values = signatures(some) if some else np.empty((0, VALUES), np.uint32)
            each = zip(values, sketches(values))
            found = [
                (len(s), xxhash.xxh3_128_digest(s), *(v.tobytes() for v in next(each))) if len(s) else (0, None, None, None) for s in sets
            ]
            return pa.RecordBatch.from_arrays(
                [*keys, *map(pa.array, zip(*found), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                ["doc_id", "text_hash", "n_shingles", "set_hash", "signature", "sketch"],
            )

        for batch in batches:
            keys = [batch.column("doc_id"), batch.column("text_hash")]
            first, sets, waiting = 0, [], 0
            for i, text in enumerate(batch.column("text")):
                sets.append(shingle_set(text.as_py(), shingle, words))
                waiting += len(sets[-1])
                if waiting > AT_ONCE:
                    yield rows([k.slice(first, len(sets)) for k in keys], sets)
                    first, sets, waiting = i + 1, [], 0
            if sets:
                yield rows([k.slice(first) for k in keys], sets)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        describe, f"doc_id {id_type}, text_hash long, n_shingles long, set_hash binary, signature binary, sketch binary"
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the ``wanted`` sets, read again from a text of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle, words).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(sets, pa.binary())], ["set_id", "shingles"])

    # Both tables grow alike, so neither is ever sent to all tasks.
    wanted = wanted.hint("merge")
    one = docs["doc_id"].eqNullSafe(wanted["first_id"]) & (F.xxhash64(docs["text"]) == wanted["first_hash"])
    return docs.join(wanted, one).select("set_id", "text").mapInArrow(read, "set_id long, shingles binary")


def _regions(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches, cut anew so that rows with one ``key`` stay together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (waiting and waiting[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _alike(regions: np.ndarray, sizes: np.ndarray, sketch: np.ndarray, similarity: float) -> np.ndarray:
    """For each row, the first row that a chain of alike rows of its region leads to."""
    roots = np.arange(len(regions))
    # Unlike sets agree in a quarter of the bit pairs.
    most = 0.75 * VALUES * (1 - similarity + ERROR)
    ends, apart, here = [], 0, np.arange(len(regions))
    while True:
        apart += 1
        here = here[: np.searchsorted(here, len(regions) - apart)]
        here = here[regions[here] == regions[here + apart]]
        if not len(here):
            break
        there = here + apart
        near = np.minimum(sizes[here], sizes[there]) >= similarity * np.maximum(sizes[here], sizes[there])
        a, b = here[near], there[near]
        differing = sketch[a] ^ sketch[b]
        differing = (differing | (differing >> np.uint64(1))) & np.uint64(0x5555555555555555)
        same = np.bitwise_count(differing).sum(axis=1) <= most
        ends.append((a[same], b[same]))
    if not ends:
        return roots
    a, b = (np.concatenate(e) for e in zip(*ends))
    while True:
        low = np.minimum(roots[a], roots[b])
        before = roots.copy()
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _candidate_groups(rows: DataFrame, similarity: float) -> DataFrame:
    """Sets that are alike by their sketches, as ``(group_id, set_id)``, from rows with a ``region`` each.

    Equal groups found in several orders get one ``group_id``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _regions(batches, "region"):
            regions, ids, sizes = (part[c].to_numpy() for c in ("region", "set_id", "n_shingles"))
            sketch = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
            roots = _alike(regions, sizes, sketch, similarity)
            order = np.argsort(roots, kind="stable")
            _, firsts, counts = np.unique(roots[order], return_index=True, return_counts=True)
            mixed = ids[order].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            groups = np.repeat(np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), firsts), counts).view(np.int64)
            several = np.repeat(counts > 1, counts)
            yield pa.RecordBatch.from_arrays([pa.array(groups[several]), pa.array(ids[order][several])], ["group_id", "set_id"])

    return rows.select("region", "set_id", "n_shingles", "sketch").repartition("region").sortWithinPartitions("region").mapInArrow(
        compare, "group_id long, set_id long"
    )


def _candidates(sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame | None]:
    """Groups ``(group_id, set_id)`` in which links are to be looked for, and the rows of crowded regions, if any."""
    place = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("place")
    rows, found, first_crowded = sets.select("set_id", "n_shingles", "sketch", "signature", place), [], None
    turned = F.concat("signature", "signature")
    start = F.col("place") * (4 * VALUES // ORDERS) + 1
    for depth in DEPTHS:
        rows = rows.withColumn("region", F.xxhash64("place", F.substring(turned, start, F.lit(4 * depth))))
        regions = saved(
            rows.groupBy("region").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.min("set_id").alias("first"))
            .where("n > 1"),
            "regions",
        )
        crowded = (F.col("n") > 2) & (_load("n", "total") > 1)
        found.append(_candidate_groups(rows.join(regions.where(~crowded).hint("merge"), "region"), similarity))
        regions = regions.where(crowded)
        if regions.isEmpty():
            break
        rows = saved(rows.join(regions.select("region", "first"), "region"), "crowded-regions")
        first_crowded = first_crowded or rows
        if depth == DEPTHS[-1]:
            # Sets that agree in all values are each compared with the first of them.
            pair = rows.where("set_id != first").select(F.xxhash64("set_id", "first").alias("group_id"), F.array("set_id", "first").alias("pair"))
            found.append(pair.select("group_id", F.explode("pair").alias("set_id")))
        rows = rows.drop("first", "region")
    return reduce(DataFrame.union, found), first_crowded


def _load(n: str, total: str) -> Column:
    """Size of a region as a share of what one task compares."""
    return F.greatest(F.col(n) / MOST_SETS, F.col(total) / MOST_SHINGLES)


def _left_over(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows that compare, in each crowded region, all sets with those not yet joined to its largest group.

    Both are dealt into blocks, and each pair of blocks is a region of its own.
    """
    rows = saved(
        crowded.join(roots, F.col("set_id") == F.col("node"), "left")
        .select("region", "set_id", "n_shingles", "sketch", F.coalesce("root", "set_id").alias("root")),
        "rooted-regions",
    )
    groups = rows.groupBy("region", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    largest = F.max(F.struct("n", "total", "root"))
    blocks = saved(
        groups.groupBy("region").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), largest.alias("main"))
        .where("n > main.n")
        .withColumns({"more": F.col("n") - F.col("main.n"), "more_total": F.col("total") - F.col("main.total")})
        .select("region", F.col("main.root").alias("main"), F.ceil(2 * _load("n", "total")).cast("int").alias("blocks"),
                F.ceil(2 * _load("more", "more_total")).cast("int").alias("more_blocks")),
        "blocks",
    )
    rows = rows.join(blocks, "region")

    def dealt(rows: DataFrame, own: str, others: str) -> DataFrame:
        block = F.pmod(F.xxhash64("set_id"), own).cast("int").alias(own)
        each = F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others)
        return rows.select("region", "set_id", "n_shingles", "sketch", block, each)

    pairs = dealt(rows, "blocks", "more_blocks").unionByName(dealt(rows.where("root != main"), "more_blocks", "blocks"))
    return pairs.withColumn("region", F.xxhash64("region", "blocks", "more_blocks"))


def links_in(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links to join all of ``sets`` that chains of similar ones connect.

    Two sets are similar if ``100 * intersection >= percent * union``.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        union = len(np.unique(np.concatenate(sets)))
        return [(0, 1)] if 100 * (sizes.sum() - union) >= percent * union else []
    kinds, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    inside, joined, links = np.zeros(len(kinds), bool), np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        own = codes[starts[i] : starts[i + 1]]
        inside[own] = True
        shared = np.add.reduceat(inside[codes[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1], dtype=np.int64)
        inside[own] = False
        similar = i + 1 + np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared))
        for root, first in zip(*np.unique(joined[similar], return_index=True)):
            if root != joined[i]:
                links.append((i, int(similar[first])))
                joined[joined == root] = joined[i]
    return links


def _confirmed(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between sets of one group, from rows ``(group_id, set_id, shingles)``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _regions(batches, "group_id"):
            groups, ids = part["group_id"].to_numpy(), part["set_id"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in part["shingles"].to_pylist()]
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            links = [(ids[at + a], ids[at + b]) for at, end in zip(cuts, cuts[1:]) if end - at > 1 for a, b in links_in(sets[at:end], percent)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return members.repartition("group_id").sortWithinPartitions("group_id").mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, n_shingles, component_id``.

    Documents are linked if their sets of word shingles have at least
    ``percent`` of their union in common.  ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included.  Letters A to Z
    count as lower case, and white space of ASCII separates words.

    A text with fewer words than ``shingle`` has its whole row of words as its
    only shingle.  Null texts and those without words have no shingles and are
    linked with nothing.  Repeated rows stay repeated; rows without an id are
    linked too, and get a null ``component_id`` only if no row linked with them
    has an id.  Other columns are not read; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    described = saved(_described(texts, shingle), "shingle-sets")
    some = described.where("set_hash is not null")
    # One row per distinct set, so that copies are not compared; a text with an id stands for it if there is one.
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash")))
    sets = saved(
        some.groupBy("set_hash").agg(first.alias("first"), *(F.first(c).alias(c) for c in ("n_shingles", "signature", "sketch")))
        .select("set_hash", "first.first_id", "first.first_hash", "n_shingles", "signature", "sketch",
                F.monotonically_increasing_id().alias("set_id")),
        "distinct-sets",
    )

    def links(groups: DataFrame) -> DataFrame:
        groups = saved(groups.distinct(), "candidate-groups")
        wanted = sets.join(groups.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "first_id", "first_hash")
        full = _full_sets(texts, saved(wanted, "wanted-sets"), shingle)
        return saved(_confirmed(groups.join(full, "set_id"), percent), "links")

    groups, crowded = _candidates(sets, percent / 100)
    found = links(groups)
    roots = saved(connected(found, "a", "b"), "near-duplicate-sets")
    if crowded is not None:
        found = found.union(links(_candidate_groups(_left_over(crowded, roots), percent / 100)))
        roots = saved(connected(found, "a", "b"), "near-duplicate-sets")
    rooted = saved(
        sets.join(roots, F.col("set_id") == F.col("node"), "left").select("set_hash", "first_id", F.coalesce("root", "set_id").alias("root")),
        "rooted-sets",
    )
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = saved(rooted.join(ids, "root").select("set_hash", "component_id"), "set-components")
    alone = described.where("set_hash is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.join(member, "set_hash").select("doc_id", "n_shingles", "component_id").union(alone)
