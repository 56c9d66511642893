"""Encodes texts with a SentencePiece model of the merge type, without running its merges.

A sequence of pieces is the model's encoding exactly if every two neighbours
are what merging their joined text gives.  So the encoder takes the longest
piece at each place, checks it against the piece before, and goes back when
nothing fits; places from which no encoding goes on are never tried twice.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from granary.llm.batches import map_texts

SPACE = "▁"
_STRAY = re.compile("[\udc80-\udcff]")
# Longer words are encoded each time, so that the memory for known words is bounded.
_KEPT_CHARS, _KEPT_SEGMENTS = 64, 1 << 19


class _KnownSegments(dict):
    """The ids of segments, found when first asked for; starts anew when full."""

    def __init__(self, find: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self._find = find

    def __missing__(self, segment: str) -> tuple[int, ...]:
        ids = self._find(segment)
        if len(segment) <= _KEPT_CHARS:
            if len(self) >= _KEPT_SEGMENTS:
                self.clear()
            self[segment] = ids
        return ids


class PieceEncoder:
    """Encoder and decoder of one model file."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        everything = range(self._model.get_piece_size())
        self._text = [self._model.id_to_piece(i) for i in everything]
        self._control = {i for i in everything if self._model.is_control(i)}
        self._bytes = {i: int(self._text[i][3:5], 16) for i in everything if self._model.is_byte(i)}
        self._data = [bytes([self._bytes[i]]) if i in self._bytes
                      else self._text[i].replace(SPACE, " ").encode("utf-8") for i in everything]
        self._data[self._model.unk_id()] = " ⁇ ".encode("utf-8")
        self._byte_ids = {value: i for i, value in self._bytes.items()}
        special = self._control | self._bytes.keys() | {self._model.unk_id()}
        self._ids = {self._text[i]: i for i in everything if i not in special}
        self._chars = {text for text in self._ids if len(text) == 1}
        self._spaced = {i for text, i in self._ids.items() if text[0] == SPACE}
        self._score = {text: self._model.get_score(i) for text, i in self._ids.items()}
        if any(SPACE in text.lstrip(SPACE) or (text.startswith(2 * SPACE) and text.strip(SPACE)) for text in self._ids):
            raise ValueError("pieces that reach across words are not supported")
        joining = {char for text in self._ids if len(text) > 1 for char in text}
        gaps = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joining)
        # A word with the spaces before it, spaces that no word follows, or a character that joins nothing.
        self._segments = re.compile(f"{SPACE}*[^{SPACE}{gaps}]+|{SPACE}+|[{SPACE}{gaps}]")
        self._pieces = ahocorasick.Automaton()
        for text, i in self._ids.items():
            self._pieces.add_word(text, i)
        self._pieces.make_automaton()
        self._size = list(map(len, self._text))
        # The longest piece that a piece begins with, besides itself.
        self._shorter = {i: next((self._ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._ids), None)
                         for text, i in self._ids.items()}
        self._fits = lru_cache(1 << 20)(self._fits)
        self._known = _KnownSegments(self._segment)
        self._numerals = list(map(str, everything))

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging the best pair again and again, leftmost first."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        pairs = [(-self._score[a + b], i, a + b) for i, (a, b) in enumerate(zip(text, text[1:])) if a + b in self._score]
        heapify(pairs)
        while pairs:
            _, left, joined = heappop(pairs)
            right = after[left]
            if parts[left] is None or right == len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right], after[left] = joined, None, after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < len(parts) and parts[a] + parts[b] in self._score:
                    heappush(pairs, (-self._score[parts[a] + parts[b]], a, parts[a] + parts[b]))
        return [part for part in parts if part is not None]

    def _fits(self, first: int, second: int) -> bool:
        pair = [self._text[first], self._text[second]]
        return self.merged("".join(pair)) == pair

    def _backtrack(self, text: str) -> list[int]:
        """The pieces of a text all of whose characters are pieces."""
        fits, sizes, shorter, longest = self._fits, self._size, self._shorter, self._pieces.iter_long
        failed = bytearray(len(text) + 1)
        taken: list[int] = []
        at, matches = 0, longest(text)
        piece = next(matches)[1]
        while True:
            end = at + sizes[piece]
            if not failed[end] and (not taken or fits(taken[-1], piece)):
                taken.append(piece)
                if end == len(text):
                    return taken
                # Without a match at hand, the search starts anew from this place.
                matches = matches or longest(text, end)
                at, piece = end, next(matches)[1]
                continue
            matches = None
            while (piece := shorter[piece]) is None:
                failed[at] = 1
                piece = taken.pop()
                at -= sizes[piece]

    def _word(self, word: str) -> list[int]:
        if self._chars.issuperset(word):
            return self._backtrack(word)
        ids, start = [], 0
        for at, char in enumerate(word):
            if char not in self._chars:
                ids += self._backtrack(word[start:at]) if at > start else []
                start = at + 1
                ids += [self._byte_ids[b] for b in char.encode("utf-8")] if self._byte_ids else [self._model.unk_id()]
        return ids + self._backtrack(word[start:]) if start < len(word) else ids

    def _segment(self, segment: str) -> tuple[int, ...]:
        word = segment.lstrip(SPACE)
        spaces = len(segment) - len(word)
        ids = self._word((SPACE if spaces else "") + word) if word else []
        # The last space belongs to the word, unless the word leaves it alone.
        if ids and spaces:
            spaces -= 1
            if ids[0] == self._ids[SPACE]:
                ids, spaces = ids[1:], spaces + 1
        return (*(self._ids[run] for run in self.merged(SPACE * spaces)), *ids) if spaces else tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text, without start and end; none for NULL and empty texts."""
        segments = self._segments.findall(self._model.normalize(text or ""))
        return list(chain.from_iterable(map(self._known.__getitem__, segments)))

    def numerals(self, ids: list[int]) -> str:
        """The decimal ids, joined by one space."""
        return " ".join(map(self._numerals.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: control pieces vanish, byte pieces join to characters."""
        closed = bool(ids) and ids[-1] in self._control
        inner = ids[:-1] if closed else ids
        if self._control.isdisjoint(inner):
            runs = [inner] if inner else []
        else:
            runs = [list(run) for control, run in groupby(inner, self._control.__contains__) if not control]
        text = "".join(map(self._characters, runs))
        return text[1:] if runs and runs[0][0] in self._spaced else text

    def _characters(self, ids: list[int]) -> str:
        text = b"".join(map(self._data.__getitem__, ids)).decode("utf-8", "surrogateescape")
        # Bytes that fit nowhere became surrogates, each one a replacement character.
        return text if text.isascii() else _STRAY.sub("\ufffd", text)

    @property
    def end_id(self) -> int:
        return self._model.eos_id()


@lru_cache(2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, made once per process."""
    return PieceEncoder(path)


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row, how many ids its text has, and hashes of the ids and of the text they decode to.

    The ids close with the end id, so NULL and empty texts have one.  Rows
    repeat as in the input; columns other than ``doc_id`` and ``text`` are
    ignored.  ``model_path`` must be readable on every executor.
    """
    def make():
        model = encoder(model_path)

        def digests(text: str | None) -> tuple:
            ids = [*model.encode(text), model.end_id]
            return (len(ids), hashlib.sha256(model.numerals(ids).encode()).hexdigest(),
                    hashlib.sha256(model.decode(ids).encode("utf-8")).hexdigest())
        return digests
    return map_texts(docs, make, [("n_tokens", pa.int64(), "long"), ("ids_sha256", pa.string(), "string"),
                                  ("decoded_sha256", pa.string(), "string")])


def encoded_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's pieces, by default with the 32,000-piece model of ``$TOKENIZER_DIR``."""
    return piece_digests(spark.read.parquet(f"{root}/documents.parquet"),
                         model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
