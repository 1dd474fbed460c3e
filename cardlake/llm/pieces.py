"""SentencePiece encoding and decoding with one forward pass over shared prefixes.

The distinct marked words of a batch are put in order, which lays them out
as a trie, and walked depth first.  The forward table -- for every prefix,
the piece that the best segmentation of that prefix ends with -- is kept
while walking, so letters that many words begin with are handled once.

In a vocabulary of ranked merges the best segmentation is the one that
merging gives, the highest-ranked pair first.  It has a property that makes
a forward pass exact: a row of pieces is the merged form of its text exactly
if this holds for each two neighbours.  So a prefix ends with the one piece
that agrees with the piece before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# Words and neighbouring pieces that a task remembers from batch to batch.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 500_000
# Words put in order at once, and characters of a very long text split at once; both bound memory.
WORDS_AT_ONCE = 200_000
PIECE = 1 << 20

_NORMAL, _USER, _BYTE = 1, 4, 6
_MARKED = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_LETTERS = "A-Za-z\u00c0-\u024f"
_MARKED_LETTERS = re.compile(f"{SPACE}*[{_LETTERS}]+|{SPACE}*[^{_LETTERS}{SPACE}]+|{SPACE}+")
_BORDER = re.compile(f"[{_LETTERS}][^{_LETTERS}]|[^{_LETTERS}{SPACE}][{_LETTERS}]")


class PieceModel:
    """A SentencePiece vocabulary of ranked merges with byte fallback."""

    def __init__(self, model: bytes):
        self.model = model
        self._pairs = 0

    def __reduce__(self):
        return _of_process, (self.model,)

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a ``.model`` file; tasks get its content, not its path."""
        with open(path, "rb") as f:
            return cls(f.read())

    @cached_property
    def _spec(self):
        from sentencepiece import sentencepiece_model_pb2 as pb

        spec = pb.ModelProto()
        spec.ParseFromString(self.model)
        if spec.trainer_spec.model_type != pb.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only vocabularies of ranked merges with byte fallback are supported")
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only vocabularies that leave texts as they are can be decoded exactly")
        return spec

    @cached_property
    def ids(self) -> dict[str, int]:
        """Id of every piece that text can match."""
        found = {p.piece: i for i, p in enumerate(self._spec.pieces) if p.type in (_NORMAL, _USER)}
        if any(SPACE in piece.lstrip(SPACE) for piece in found):
            raise ValueError("pieces that reach over a word's start are not supported")
        return found

    @cached_property
    def _rank(self) -> dict[str, float]:
        """When merging makes each piece of two or more letters: the lower, the earlier."""
        return {p: -self._spec.pieces[i].score for p, i in self.ids.items() if len(p) > 1}

    @cached_property
    def _halves(self) -> dict[str, tuple[str, str]]:
        """The two pieces that each piece is merged from; pieces that merging never makes are missing."""
        halves = {}
        for piece in self._rank:
            steps = list(self._merge(piece))
            if len(steps[-1]) == 1:
                halves[piece] = tuple(steps[-2])
        return halves

    @cached_property
    def _endings(self) -> dict[str, list[tuple[int, str, bytes, set[str], set[str]]]]:
        """For everything that some piece begins with: the pieces that it ends with.

        Each with its length as a negative number, its ids, and the pieces
        before it that are known to agree with it and not to.
        """
        single = [p for p in self.ids if len(p) == 1]
        pieces = {p: (-len(p), p, self._code(p), {""}, set()) for p in (*single, *self._halves)}
        begun = {p[:n] for p in pieces for n in range(len(p) + 1)}
        return {text: [pieces[text[i:]] for i in range(len(text) - 1, -1, -1) if text[i:] in pieces] for text in begun}

    def _code(self, piece: str) -> bytes:
        """Id of a piece, or those of its bytes, as four bytes each."""
        ids = [self.ids[piece]] if piece in self.ids else [self._bytes[b] for b in piece.encode("utf-8", "replace")]
        return np.array(ids, np.int32).tobytes()

    @cached_property
    def _bytes(self) -> list[int]:
        ids = {int(p.piece[3:5], 16): i for i, p in enumerate(self._spec.pieces) if p.type == _BYTE}
        return [ids[b] for b in range(256)]

    @cached_property
    def _parted(self) -> re.Pattern:
        """What a text is parted by: marked words, without the signs after them if no piece holds both."""
        return _MARKED if any(_BORDER.search(p) for p in self.ids) else _MARKED_LETTERS

    @cached_property
    def _texts(self) -> list[bytes]:
        """What each id stands for."""
        return [
            bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
            else p.piece.replace(SPACE, " ").encode() if p.type in (_NORMAL, _USER) else b""
            for p in self._spec.pieces
        ]

    @cached_property
    def _words(self) -> dict[str, bytes]:
        return {}

    def _merge(self, text: str) -> Iterator[list[str]]:
        """The pieces of a short text after each merge, highest rank and then leftmost first."""
        parts = list(text)
        while True:
            yield parts
            best = min(((self._rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._rank), default=None)
            if best is None:
                return
            at = best[1]
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]

    def _agree(self, before: str, piece: str) -> bool:
        """Whether merging ``before + piece`` gives just these two.

        Goes back through the merges that made the two pieces, the latest
        first, and looks for one over the border between them that would have
        come earlier.  Of merges with one rank, the left one comes first.
        """
        rank, limit = self._rank, float("inf")
        while True:
            if rank.get(before + piece, limit) < limit:
                return False
            made_before, made_piece = rank.get(before, -1), rank.get(piece, -1)
            if made_before > made_piece:
                limit, before = made_before, self._halves[before][1]
            elif made_piece >= 0:
                limit, piece = made_piece + 0.5, self._halves[piece][0]
            else:
                return True

    def _walk(self, words: list[str]) -> None:
        """Find the pieces of ``words``, sorted and distinct, and remember their ids."""
        # For each prefix: its last piece, all its ids, and its longest ending that some piece begins with.
        pieces, ids, open_ends, last = [""], [b""], [""], ""
        endings = self._endings
        if self._pairs > REMEMBERED_PAIRS:
            del self._endings
            endings, self._pairs = self._endings, 0
        for word in words:
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del pieces[shared + 1 :], ids[shared + 1 :], open_ends[shared + 1 :]
            open_end = open_ends[-1]
            for letter in word[shared:]:
                open_end += letter
                while open_end not in endings:
                    open_end = open_end[1:]
                for back, piece, code, fitting, others in endings[open_end]:
                    before = pieces[back]
                    if before in fitting:
                        break
                    if before not in others:
                        self._pairs += 1
                        if self._agree(before, piece):
                            fitting.add(before)
                            break
                        others.add(before)
                else:  # a letter that is in no piece
                    back, piece, code = -1, letter, self._code(letter)
                pieces.append(piece)
                ids.append(ids[back] + code)
                open_ends.append(open_end)
            self._words[word], last = ids[-1], word

    def _parts(self, text: str | None) -> Iterator[list[str]]:
        """The marked words of a text, in lists of bounded size for very long texts."""
        if not text:
            return
        text = (SPACE if self._spec.normalizer_spec.add_dummy_prefix else "") + text.replace(" ", SPACE)
        at = 0
        while at < len(text):
            end = at + PIECE
            while SPACE in text[end : end + 1] and end < len(text):  # to the end of a run of spaces
                end += 1
            end = text.find(SPACE, end) if end < len(text) else len(text)
            end = len(text) if end < 0 else end
            yield self._parted.findall(text, at, end)
            at = end

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The ids of each whole text; none for a null or empty one."""
        flat, ends, words, waiting = bytearray(), [0], [], 0

        def flush() -> None:
            if len(self._words) > REMEMBERED_WORDS:
                self._words.clear()
            self._walk(sorted(set(chain.from_iterable(filter(None, words))) - self._words.keys()))
            for some in words:
                if some is None:
                    ends.append(len(flat) // 4)
                else:
                    flat.extend(b"".join(map(self._words.__getitem__, some)))
            words.clear()

        for text in texts:
            for some in self._parts(text):
                words.append(some)
                waiting += len(some)
                if waiting > WORDS_AT_ONCE:
                    flush()
                    waiting = 0
            words.append(None)
        flush()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))

    def decode(self, ids: list[int] | None) -> str:
        """The text that ``ids`` stand for."""
        text = b"".join(map(self._texts.__getitem__, ids or ())).decode("utf-8", "replace")
        return text[1:] if self._spec.normalizer_spec.add_dummy_prefix and text[:1] == " " else text


@lru_cache(1)
def _of_process(model: bytes) -> PieceModel:
    """The model that all tasks of a Python process share, with the words it remembers."""
    return PieceModel(model)


def encoded(text: Column, model: PieceModel) -> Column:
    """Column with the piece ids of each whole text, an empty list for null and empty texts."""

    @F.arrow_udf("array<int>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield model.encode(texts.to_pylist())

    return of(text)


def decoded(ids: Column, model: PieceModel) -> Column:
    """Column with the text of each list of piece ids.

    Encoded text comes back exactly, but for two things the format cannot
    tell apart: the sign U+2581 comes back as a space, and null as an empty text.
    """

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            yield pa.array([model.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return of(ids)
