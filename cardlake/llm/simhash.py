"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Fingerprints that differ in at most ``radius`` bits are
linked.  Candidates come from ``2**(radius + 1) - 1`` hash tables, each
keeping the fingerprint bits of one mask.  The masks are built so that for
any ``radius`` bit positions some mask leaves all of them out: two
fingerprints within the radius therefore meet in at least one table, with
certainty and not just with high probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected
from cardlake.sources.sinks import saved

BITS = 64
SEED = 42
# Shingle hashes counted at once; bounds memory for very long texts.
COUNT_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the whole text as a signed 64-bit integer; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[s:e], SEED) for s, e in zip(starts, ends[width - 1 :])]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNT_AT_ONCE):
        part = np.array(hashes[at : at + COUNT_AT_ONCE], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Column of :func:`fingerprint`, computed in Arrow batches."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which, for any ``radius`` bit positions, one leaves them all out.

    Every bit position gets a nonzero vector of ``radius + 1`` bits, and there
    is a mask for every nonzero vector ``v``: it keeps the positions whose
    vector has an odd number of bits in common with ``v``.  Any ``radius``
    vectors leave some nonzero ``v`` orthogonal to all of them.
    """
    top = 2 ** (radius + 1)
    masks = []
    for v in range(1, top):
        mask = sum(1 << i for i in range(BITS) if ((1 + i % (top - 1)) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` joining all fingerprints of ``prints`` within the radius.

    ``prints`` has one column, ``fingerprint``, of distinct values.  Two
    fingerprints are connected through the links exactly if a chain of
    fingerprints, each within ``radius`` bits of the next, leads from one to
    the other.  ``radius`` is 0 or 2.

    In a table's crowded buckets, pairs are not compared one by one.
    Fingerprints two bits apart each become the same value by flipping one
    bit, so every fingerprint is listed under itself and its one-bit flips,
    in the positions that the table's mask leaves out.  All that meet under
    one value are within the radius of each other, and at most 65 can.
    """
    if radius not in (0, 2):
        raise ValueError("radius must be 0 or 2")
    if radius == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = covering_masks(radius)
    tables = F.array(*[
        F.struct(F.lit(m).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept")) for m in masks
    ])
    posted = saved(prints.select("fingerprint", F.inline(tables)), "simhash-tables")
    crowded = saved(posted.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "crowded")
    met = posted.join(crowded, ["mask", "kept"]).groupBy("fingerprint").agg(
        F.bit_or(F.bitwise_not("mask")).alias("left_out")
    )
    single_bits = F.array(*[F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)])
    flips = F.filter(single_bits, lambda bit: F.col("left_out").bitwiseAND(bit) != 0)
    under = met.select(
        "fingerprint", F.explode(F.concat(F.array(F.lit(0).cast("long")), flips)).alias("flip")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    meeting = under.groupBy("value").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    return meeting.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every row of ``docs`` as ``(doc_id, fingerprint, component_id, group_fingerprint, text_hash)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document's own included.  Null and empty texts have fingerprint 0 and
    are linked like any other; rows without a ``doc_id`` are grouped too, and
    get a null ``component_id`` only if no row of their group has an id.
    ``group_fingerprint`` is the smallest fingerprint of the group, and
    ``text_hash`` tells rows with one id apart.  Repeated rows stay repeated.
    Other columns of ``docs`` are not read.  An empty table gives no rows.
    """
    prints = saved(
        docs.select(
            "doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint"), F.xxhash64("text").alias("text_hash")
        ),
        "simhash",
    )
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-simhash")
    roots = saved(connected(near_links(distinct.select("fingerprint"), radius), "a", "b"), "simhash-groups")
    rooted = saved(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group_fingerprint")
        ),
        "rooted-simhash",
    )
    ids = saved(rooted.groupBy("group_fingerprint").agg(F.min("first_id").alias("component_id")), "group-ids")
    member = saved(rooted.join(ids, "group_fingerprint").drop("first_id"), "simhash-members")
    return prints.join(member, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "group_fingerprint", "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest id.

    Rows without an id give way to rows with one.  Of a row that is repeated
    whole, one copy stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("text_hash")))
    kept = saved(
        near_duplicates(docs, shingle, radius).groupBy("group_fingerprint").agg(first.alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")),
        "kept-documents",
    )
    hashed = docs.withColumn("__hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(kept["kept_id"]) & (hashed["__hash"] == kept["kept_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__hash"]).drop("__hash")
