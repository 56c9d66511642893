"""Finds passages in which a text repeats itself, word by word.

A run is a stretch that repeats with some period and cannot be extended.  The
text is read once, word by word.  Whenever a block of a power-of-two length is
complete, it is looked up just before itself; a copy there starts a comparison
of the text with itself one period earlier, which every further word continues
or ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from granary.llm.batches import map_texts

# A run has at least this many periods and words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
# Bytes of a word's code.  Only the first one is above 127, so codes are found at their own places only.
_WIDTH = 4
_KNOWN_WORDS = 1 << 20
# Block lengths with the shortest and longest period that each one looks for.
_BLOCKS = [(2 << i, ((4 << i) + 1) // 3, ((8 << i) + 1) // 3 - 1) for i in range(40)]


class RunFinder:
    """Takes words one after another and collects the runs among them.

    A run of period ``p`` goes on for ``3 * p`` words after its first period, so
    some whole block of ``b`` words, with ``2 * b - 1 <= 3 * p``, lies there and
    repeats what stands ``p`` words earlier.  Each block length thus looks for
    its own range of periods.
    """

    def __init__(self, codes: dict[bytes, bytes] | None = None):
        self._codes = {} if codes is None else codes
        self._text = bytearray()
        self._words: list[bytes] = []
        # Period and start of every comparison that holds up to the last word.
        self._open: list[tuple[int, int]] = []
        self._found: dict[tuple[int, int], int] = {}

    def _code(self, word: bytes) -> bytes:
        n = len(self._codes)
        return self._codes.setdefault(word, bytes((128 | n >> 21, n >> 14 & 127, n >> 7 & 127, n & 127)))

    def extend(self, words: Iterable[bytes]) -> None:
        """Append words."""
        text, seen, known = self._text, self._words, self._codes.get
        for word in words:
            text += known(word) or self._code(word)
            seen.append(word)
            if self._open:
                self._advance(word)
            length = len(seen)
            if not length & 1:
                for size, shortest, longest in _BLOCKS:
                    if length & (size - 1):
                        break
                    # Most blocks are ruled out by their last word; searching long ones is as fast.
                    if size > 16 or word in seen[-1 - longest: -shortest]:
                        self._catch(size, shortest, longest)

    def _advance(self, word: bytes) -> None:
        last = len(self._words) - 1
        for period, start in self._open:
            if self._words[last - period] != word:
                self._close(period, start, last)
        self._open = [(p, s) for p, s in self._open if self._words[last - p] == word]

    def _close(self, period: int, start: int, end: int) -> None:
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            # A stretch also repeats with multiples of its period; the smallest one counts.
            self._found[start, end] = min(period, self._found.get((start, end), period))

    def _catch(self, size: int, shortest: int, longest: int) -> None:
        """Look for the last ``size`` words one period earlier."""
        length = len(self._words)
        first, until = length - size, length - shortest
        for period, start in self._open:
            # Copies within a run of a shorter period belong to that run.
            if period < shortest and start <= first:
                until = min(until, start + size - 1)
        block = self._text[first * _WIDTH:]
        at = self._text.find(block, max(0, first - longest) * _WIDTH, max(0, until) * _WIDTH)
        while at >= 0:
            copy = at // _WIDTH
            self._compare(first - copy, copy)
            at = self._text.find(block, at + _WIDTH, until * _WIDTH)

    def _compare(self, period: int, start: int) -> None:
        if all(period != p for p, _ in self._open):
            words = self._words
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            self._open.append((period, start))

    def finish(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of every run, in this order."""
        for period, start in self._open:
            self._close(period, start, len(self._words))
        self._open = []
        return sorted((start, end - start, period) for (start, end), period in self._found.items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per row, its runs of at least four periods and six words.

    Words are separated by ASCII white space.  Returns ``n_runs``, the
    ``start``, ``length``, ``period`` and ``exponent_milli`` of the longest run
    (the first of equal ones; NULL without runs) and hashes of all runs and of
    the text that is left without the repeats.  NULL, empty and blank texts
    have no runs.  Rows repeat as in the input; columns other than ``doc_id``
    and ``text`` are ignored.
    """
    def make():
        codes: dict[bytes, bytes] = {}

        def measure(text: str | None) -> tuple:
            if len(codes) > _KNOWN_WORDS:
                codes.clear()
            words = (text or "").encode("utf-8").split()
            finder = RunFinder(codes)
            finder.extend(words)
            runs = finder.finish()
            start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
            listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
            return (len(runs), start, length, period, 1000 * length // period if runs else None,
                    hashlib.sha256(listed.encode()).hexdigest(),
                    hashlib.sha256(b" ".join(collapsed(words, runs))).hexdigest())
        return measure
    numbers = ("n_runs", "start", "length", "period", "exponent_milli")
    return map_texts(docs, make, [(name, pa.int64(), "long") for name in numbers]
                     + [(name, pa.string(), "string") for name in ("runs_sha256", "collapsed_sha256")])
