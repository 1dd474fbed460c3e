"""Token alignment between two tokenizers, by windows that end before space-marked tokens.

Each text is tokenised whole by both tokenizers.  Where tokens of both end at
one byte and the next token of each begins with a space, the text is cut.
What lies between two cuts is a window, mostly a single word, and how the
tokens of a window match depends on its token ids alone.  So each task works
out a window once and remembers it by its ids.

How many documents link two token ids is counted over the whole corpus.
Documents are kept in blocks of bounded size, each of which asks only for the
counts of its own pairs; no task holds the counts of all.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.sources.sinks import saved

# Windows that a task remembers, and the ids that the two sides of one may have at most to be remembered.
REMEMBERED, LONGEST = 200_000, 64
# Different pairs of all documents in a block.
BLOCK_PAIRS = 1 << 20

# How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokens:
    """A byte-level vocabulary of ranked merges, from the content of a ``tokenizer.json``.

    Texts are encoded with a space in front, and the strings of special tokens as plain text.
    """

    def __init__(self, content: str):
        self.content = content

    def __reduce__(self):
        return ByteTokens, (self.content,)

    @classmethod
    def load(cls, path: str) -> "ByteTokens":
        with open(path, encoding="utf-8") as f:
            return cls(f.read())

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of every token; none for special ones."""
        spec = json.loads(self.content)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in merges)
        if spec["normalizer"] or any(vocabulary[m] != i for i, m in enumerate(merged, 256)):
            raise ValueError("only byte-level vocabularies in order of their merges are supported")
        # Printable bytes stand for themselves; the others, in order, for the signs from U+0100 on.
        printable = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
        others = iter(range(256, 512))
        byte = {chr(b if b in printable else next(others)): b for b in range(256)}
        found = [b""] * (max(vocabulary.values()) + 1)
        special = {t["content"] for t in spec["added_tokens"]}
        for entry, i in vocabulary.items():
            if entry not in special:
                found[i] = bytes(map(byte.__getitem__, entry))
        return found

    @cached_property
    def _coder(self):
        import tiktoken

        ranks = {piece: i for i, piece in enumerate(self.pieces) if piece}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._coder.encode_ordinary(" " + text)


class MarkedPieces:
    """A SentencePiece vocabulary that puts a space in front of each text, from the content of a ``.model`` file."""

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self):
        return MarkedPieces, (self.content,)

    @classmethod
    def load(cls, path: str) -> "MarkedPieces":
        with open(path, "rb") as f:
            return cls(f.read())

    @cached_property
    def _coder(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of every piece; none for control signs."""
        coder = self._coder

        def content(i: int) -> bytes:
            piece = coder.id_to_piece(i)
            if coder.is_byte(i):
                return bytes([int(piece[3:5], 16)])
            return b"" if coder.is_control(i) or coder.is_unknown(i) else piece.replace("▁", " ").encode()

        return [content(i) for i in range(len(coder))]

    def encode(self, text: str) -> list[int]:
        return self._coder.encode(text, num_threads=1)


class Aligner:
    """Matches the tokens of two tokenizers, and remembers the windows it has seen."""

    def __init__(self, a: ByteTokens | MarkedPieces, b: ByteTokens | MarkedPieces):
        self.sides = a, b
        self.lengths = [np.array([*map(len, s.pieces)]) for s in self.sides]
        self.marked = [np.array([p[:1] == b" " for p in s.pieces]) for s in self.sides]
        self.windows: dict[tuple[bytes, bytes], str] = {}

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray] | None:
        """Tokens of either side, groups, the groups as text and all linked pairs; None without matching tokens."""
        if not text:
            return None
        lists = [s.encode(text) for s in self.sides]
        plain = b" " + text.encode()
        if any(b"".join(map(s.pieces.__getitem__, some)) != plain for s, some in zip(self.sides, lists)):
            return None
        ids = [np.array(some, np.uint32) for some in lists]
        ends = [np.cumsum(n[i]) for n, i in zip(self.lengths, ids)]
        firsts = []  # for each side, the first token of every group, and the end
        for own, other in (ends, ends[::-1]):
            met = np.zeros(len(plain) + 1, bool)
            met[other] = True
            firsts.append(np.concatenate([[0], np.flatnonzero(met[own]) + 1]))
        inner = np.logical_and(*(m[i[f[1:-1]]] for m, i, f in zip(self.marked, ids, firsts)))
        cuts = np.concatenate([[0], np.flatnonzero(inner) + 1, [len(firsts[0]) - 1]])
        return len(ids[0]), len(ids[1]), len(firsts[0]) - 1, self._written(ids, lists, firsts, cuts), self._links(*ids, *firsts)

    def _written(self, ids: list[np.ndarray], lists: list[list[int]], firsts: list[np.ndarray], cuts: np.ndarray) -> str:
        """The groups as text, window by window; ``cuts`` are the first groups of windows."""
        sides = []
        for some, first in zip(ids, firsts):
            data, at = some.tobytes(), (4 * first[cuts]).tolist()
            sides.append([data[s:e] for s, e in zip(at, at[1:])])
        keys = [*zip(*sides)]
        found = [*map(self.windows.get, keys)]
        if None in found:
            (a, b), (to_a, to_b), cuts = lists, (f.tolist() for f in firsts), cuts.tolist()
            if len(self.windows) > REMEMBERED:
                self.windows.clear()
            for n, (key, known) in enumerate(zip(keys, found)):
                if known is None:
                    found[n] = ";".join([
                        f"{a[i]}|{b[k]}" if j - i == m - k == 1 else f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}"
                        for g in range(cuts[n], cuts[n + 1]) for i, j, k, m in ((to_a[g], to_a[g + 1], to_b[g], to_b[g + 1]),)
                    ])
                    if len(key[0]) + len(key[1]) <= 4 * LONGEST:
                        self.windows[key] = found[n]
        return ";".join(found)

    @staticmethod
    def _links(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> np.ndarray:
        """Every token of ``a`` with every one of ``b`` in its group, as one number each."""
        per_group = np.diff(first_b)
        group = np.repeat(np.arange(len(per_group)), np.diff(first_a))
        times = per_group[group]
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first_b[group], times)
        return np.repeat(a.astype(np.int64) << 32, times) | b[place]


_RESULT = "n_a long, n_b long, n_groups long, n_links long"


def _aligned(docs: DataFrame, a: ByteTokens | MarkedPieces, b: ByteTokens | MarkedPieces) -> DataFrame:
    """Per row of ``docs``: token figures, groups, and each different pair with its number of links, in blocks of rows."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = Aligner(a, b), TaskContext.get().partitionId()
        block = size = 0
        for batch in batches:
            ids, first, rows = batch.column("doc_id"), 0, []

            def done() -> pa.RecordBatch:
                columns = zip(*rows)
                kinds = [pa.int64()] * 4 + [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
                return pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(rows)), *map(pa.array, columns, kinds)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "pairs", "times"],
                )

            for i, text in enumerate(batch.column("text")):
                found = aligner.align(text.as_py())
                if found:
                    pairs, times = np.unique(found[4], return_counts=True)
                    size += len(pairs)
                    rows.append((*found[:3], len(found[4]), sha256(found[3].encode()).hexdigest(), task << 32 | block, pairs, times))
                else:
                    rows.append((0, 0, 0, 0, "", task << 32 | block, [], []))
                if size > BLOCK_PAIRS:
                    yield done()
                    first, rows, block, size = i + 1, [], block + 1, 0
            if rows:
                yield done()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {id_type}, {_RESULT}, groups_sha256 string, block long, pairs array<long>, times array<int>"
    )


def align_tokens(docs: DataFrame, a: ByteTokens | MarkedPieces, b: ByteTokens | MarkedPieces) -> DataFrame:
    """How the tokens that ``a`` and ``b`` make of each whole text match.

    Places where tokens of both end cut a text into groups, and each token of
    ``a`` is linked with each of ``b`` in its group.  The count of two token
    ids is the number of rows of ``docs`` in which they are linked.

    Returns for each row ``doc_id``; the tokens ``n_a`` and ``n_b``;
    ``n_groups``; ``n_links``; ``n_best``, the links whose count is the highest
    that the id of ``a`` has; ``count_sum`` over all links; and
    ``groups_sha256``, the hash of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that either side's tokens don't restore
    exactly, have zeros and an empty hash.  Repeated rows count as rows of
    their own.  Other columns are not read; an empty table gives no rows.
    """
    rows = saved(_aligned(docs, a, b), "aligned-tokens")
    asked = saved(
        rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")), "pairs-of-blocks"
    )
    counts = saved(asked.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    first = F.shiftright("pair", 32).alias("a")
    # One row for each id of one vocabulary.
    highest = counts.groupBy(first).agg(F.max("count").alias("highest"))
    judged = counts.select("*", first).join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.select("block", "pair").join(judged, "pair")

    def add_up(some: pa.Table, known: pa.Table) -> pa.Table:
        pairs, order = known["pair"].to_numpy(), np.argsort(known["pair"].to_numpy())
        lists, times = some["pairs"].combine_chunks(), some["times"].combine_chunks().flatten().to_numpy()
        at = order[np.searchsorted(pairs, lists.flatten().to_numpy(), sorter=order)] if len(pairs) else np.zeros(0, np.int64)
        ends = np.cumsum([0, *lists.value_lengths().to_pylist()])

        def total(values: np.ndarray) -> pa.Array:
            sums = np.concatenate([[0], np.cumsum(values * times)]).astype(np.int64)
            return pa.array(sums[ends[1:]] - sums[ends[:-1]])

        best, count = (known[c].to_numpy()[at] for c in ("best", "count"))
        columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        return some.select(columns).append_column("n_best", total(best)).append_column("count_sum", total(count)).select(
            [*columns[:5], "n_best", "count_sum", "groups_sha256"]
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, f"doc_id {id_type}, {_RESULT}, n_best long, count_sum long, groups_sha256 string"
    )
