"""Chat conversations as training text, with typed content parts and a loss mask.

Every turn becomes one delimited segment, so turns are formatted in parallel
and a conversation is its segments in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Tokens that one unit stands for: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
_SEGMENT = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings: every ``<|`` gets a backslash inside, existing ones one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class PartFlattener:
    """Visits the parts of a message in order and collects text, attachments and token counts.

    Neighbouring text parts are escaped as one text, since a control string
    could be split between them.
    """

    def __init__(self):
        self._pieces: list[str] = []
        self._open_text: list[str] = []
        self.attachments: list[str] = []
        self.tokens = 0

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        if kind == "text":
            text = part["text"] or ""
            self._open_text.append(text)
            self.tokens += len(text.split())
        elif kind in TOKENS_PER_UNIT:
            self._close_text()
            self._pieces.append(f"<|{kind}|>")
            self.attachments.append(part["uri"] or "")
            self.tokens += TOKENS_PER_UNIT[kind] * (part["units"] or 1)
        else:
            raise ValueError(f"unknown content part: {kind}")

    def _close_text(self) -> None:
        self._pieces.append(escape("".join(self._open_text)))
        self._open_text.clear()

    def body(self) -> str:
        """The flattened message."""
        self._close_text()
        return "".join(self._pieces)


def text_part(text: Column) -> Column:
    """A message's content as one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast("array<struct<kind: string, text: string>>")


def format_turns(turns: DataFrame) -> DataFrame:
    """One formatted segment per row of ``conv_id, turn, role, parts``.

    Adds ``segment``, ``loss_start`` and ``loss_end`` (code points within the
    segment; equal unless the role is ``assistant``), ``attachments`` in the
    order of their placeholders, and ``n_tokens``.  NULL text is empty text and
    a NULL role an empty role; unknown part kinds raise an error.  Rows that share
    a turn number follow each other in the order of their formatted text.
    """
    keys = [turns.schema[name] for name in ("conv_id", "turn")]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in keys] + [
        "segment string, loss_start long, loss_end long, attachments array<string>, n_tokens long"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                flat = PartFlattener()
                for part in parts or []:
                    flat.visit({"uri": None, "units": None, **part})
                head = f"{START}{escape(role or '').replace(chr(10), ' ')}\n"
                body = flat.body()
                stop = len(head) + (len(body) if role == "assistant" else 0)
                rows.append((head + body + END + "\n", len(head), stop, flat.attachments, flat.tokens))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)] + [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                ["conv_id", "turn", "segment", "loss_start", "loss_end", "attachments", "n_tokens"])

    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(run, schema)


class _Digest:
    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, start: int, end: int) -> None:
        for role, text in _SEGMENT.findall(segment):
            self.turns += 1
            self.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode("utf-8"))
        learned = unescape(segment[start:end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode("utf-8"))
        self.chars += len(segment)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text.

    Turns are streamed in order through running hashes, so memory does not
    grow with a conversation's length.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv, d):
            return pa.RecordBatch.from_pylist(
                [dict(zip(names, (conv, d.turns, d.all.hexdigest(), d.loss_chars, d.loss.hexdigest(), d.chars)))],
                schema)
        schema, conv, digest = None, None, None
        for batch in batches:
            schema = schema or pa.schema(list(zip(names, (
                batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))))
            for current, segment, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or current != conv:
                    if digest is not None:
                        yield row(conv, digest)
                    conv, digest = current, _Digest()
                digest.add(segment, start, end)
        if digest is not None:
            yield row(conv, digest)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
            .select("conv_id", "segment", "loss_start", "loss_end")
            .mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))
