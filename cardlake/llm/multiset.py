"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Paragraphs are cut into short parts, every part hashes to a wide vector, and
a text's fingerprint is the sum of its parts' vectors, each lane modulo a
power of two.  The order of the paragraphs does not matter, and inserting or
deleting one adds or subtracts its vector, without the rest of the text.  A
part's vector holds plus or minus one number in each lane, about the square
root of its length.  Two fingerprints therefore also tell how much the texts
share: the cosine between them estimates the share of text in common.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lanes of 32 bits do not wrap in texts of up to a thousand million characters, however repetitive.
LANES = 256
# A paragraph ends with its line or its sentence, so that an edit spoils little of a text.
BREAK = re.compile(r"\n+|(?<=[.!?]) +")
# Of so many neighbouring places in a paragraph, the one whose next characters have the
# smallest hash is a cut.  No part is longer than CUT_WITHIN + CUT_BY characters, and an
# edit moves only the cuts near it.
CUT_WITHIN, CUT_BY = 64, 8
PLACES_AT_ONCE = 1 << 20
HASHED_AT_ONCE = 1024
FIRST_ID = -(1 << 63)


def _cuts(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places inside the paragraphs ``starts`` to ``ends`` that the characters after them make cuts."""
    reach = CUT_WITHIN + CUT_BY - 1
    long = ends - starts >= reach
    found = [np.empty(0, np.int64)]
    if not long.any():
        return found[0]
    # Only windows that lie within one paragraph count.
    whole = np.zeros(len(text) + 1, np.int8)
    whole[starts[long]] = 1
    whole[ends[long] - reach + 1] -= 1
    whole = np.cumsum(whole, dtype=np.int8).view(bool)
    for at in range(0, len(text) - reach + 1, PLACES_AT_ONCE):
        some = text[at : at + PLACES_AT_ONCE + reach - 1].encode("utf-32-le", "replace")
        best = np.frombuffer(some, np.uint32).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for step, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
            best = best[:-step] * np.uint64(factor) + best[step:]
        # Of equal hashes the last one wins, which also cuts repetitive text evenly.
        best = (best & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(best), 0, -1, dtype=np.uint64)
        last = len(best)
        for step in (1, 2, 4, 8, 16, 32):
            best = np.minimum(best[:-step], best[step:])
        places = last - (best[whole[at : at + len(best)]] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        found.append(at + places[np.diff(places, prepend=-1) != 0])
    return np.concatenate(found)


def parts(text: str) -> Iterator[str]:
    """The short parts of all paragraphs, in order."""
    breaks = np.array([m.span() for m in BREAK.finditer(text)], np.int64).reshape(-1, 2)
    starts, ends = np.append(0, breaks[:, 1]), np.append(breaks[:, 0], len(text))
    starts, ends = starts[starts < ends], ends[starts < ends]
    if len(starts):
        begins = np.union1d(starts, _cuts(text, starts, ends))
        stops = np.minimum(np.append(begins[1:], len(text)), ends[np.searchsorted(starts, begins, "right") - 1])
        yield from map(text.__getitem__, map(slice, begins.tolist(), stops.tolist()))


def vector(text: str | None) -> np.ndarray:
    """Fingerprint of a whole text as ``LANES`` numbers modulo 2**32; zeros for an empty one."""
    total = np.zeros(LANES, np.int64)
    for some in batched(parts(text or ""), HASHED_AT_ONCE):
        weights = np.rint(np.sqrt([len(p) for p in some]) * 2).astype(np.float64)
        digests = b"".join(blake2b(p.encode("utf-8", "replace"), digest_size=LANES // 8).digest() for p in some)
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(len(some), -1), axis=1)
        total += (2 * (weights @ bits) - weights.sum()).astype(np.int64)
    return total.astype(np.uint32)


def combined(added: np.ndarray, removed: np.ndarray | None = None, to: np.ndarray | None = None) -> np.ndarray:
    """Fingerprint ``to`` after inserting and deleting the paragraphs of two others."""
    base = np.zeros(LANES, np.uint32) if to is None else to
    return base + added - (np.zeros(LANES, np.uint32) if removed is None else removed)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of text that two fingerprints have in common, 0 to 1; 1 if they are equal."""
    if np.array_equal(a, b):
        return 1.0
    x, y = a.view(np.int32).astype(np.float64), b.view(np.int32).astype(np.float64)
    norm = float(np.sqrt((x @ x) * (y @ y)))
    return min(max(float(x @ y) / norm, 0.0), 1.0) if norm else 0.0


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row against the next row of its run; guests only serve as that next row."""
    before = None
    for batch in batches:
        out = []
        for run, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("run", "guest", "doc_id", "text"))):
            text = text or ""
            row = (run, guest, doc_id, text, vector(text))
            if before and before[0] == run and not before[1]:
                _, _, id_before, old, print_before = before
                half = len(old) // 2
                edited = old[: len(old) - half] + text[:half]
                print_edited = vector(edited)
                out.append((
                    id_before, len(old), sha256(edited.encode("utf-8", "replace")).hexdigest(),
                    print_before.tobytes().hex(), print_edited.tobytes().hex(),
                    likeness(print_before, print_edited), likeness(print_before, row[4]),
                ))
            before = row
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = list(zip(*out)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited form of it, and how alike they are.

    In the edited form, the last ``n_chars // 2`` characters give way to the
    first as many of the next document in order of ``doc_id`` (the first one
    follows the last).  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.

    Documents are dealt out in runs of neighbouring ids, each followed by the
    first document of the next run, so that every text moves once.  Null
    texts count as empty.  Rows without an id come first; rows with the same
    id follow each other in order of their texts.  An only row follows
    itself.  An empty table gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID))
    cuts = docs.agg(F.min(place), F.percentile_approx(place, [i / runs for i in range(1, runs)], 100 * runs)).first()
    starts = np.array(sorted({cuts[0], *(cuts[1] or ())} - {None}), np.int64)

    @F.arrow_udf("array<struct<run:int,guest:boolean>>")
    def runs_of(places: pa.Array) -> pa.Array:
        found = []
        for at, p in zip((np.searchsorted(starts, places.to_numpy(), "right") - 1).tolist(), places.to_pylist()):
            own = {"run": at, "guest": False}
            found.append([own, {"run": (at - 1) % len(starts), "guest": True}] if starts[at] == p else [own])
        return pa.array(found, pa.list_(pa.struct([("run", pa.int32()), ("guest", pa.bool_())])))

    dealt = docs.select(F.explode(runs_of(place)).alias("at"), "doc_id", "text").select("at.run", "at.guest", "doc_id", "text")
    return (
        dealt.repartition("run").sortWithinPartitions("run", "guest", "doc_id", "text")
        .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double")
    )
