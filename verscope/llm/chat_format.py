"""Formats conversations as training text, with a mask of what the model shall learn.

Every turn becomes a piece of text between marks. Its content is a list of typed parts: text is
written as it is, while an image, a piece of audio or a document becomes a placeholder with its
number in the turn, its reference is recorded, and the tokens that it expands to are counted. Marks
inside texts are escaped, so the original turns and their parts can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: What stands before and after the content of each role's turn; other roles are named in their mark.
MARKS = {"system": ("[SYS] ", " [/SYS]\n"), "user": ("[INST] ", " [/INST]\n"), "assistant": ("", "</s>\n")}
TURN = re.compile(
    r"\[SYS\] (?P<system>.*?) \[/SYS\]\n|\[INST\] (?P<user>.*?) \[/INST\]\n"
    r"|\[TURN (?P<name>\S*)\] (?P<other>.*?) \[/TURN\]\n|(?P<assistant>.*?)</s>\n", re.DOTALL
)
#: Everything that could be taken for a mark or a placeholder. One more backslash makes it text.
CONTROL = re.compile(r"([\[<])(\\*)(/?(?:SYS|INST|TURN|image|audio|document)\b|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:SYS|INST|TURN|image|audio|document)\b|/?s>)")
PLACEHOLDER = re.compile(r"<(image|audio|document) (\d+)>")
PARTS = "array<struct<type:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>>"
#: Tokens for each square of so many pixels a side, for each second, and for each page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 800


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class Flattener:
    """Visits the parts of a turn in order and keeps what their placeholders stand for.

    Neighbouring texts are escaped as one, as a mark could begin in one and end in the next.
    """

    def __init__(self) -> None:
        self.attachments: list[dict] = []
        self.written: list[str] = []
        self.texts: list[str] = []

    def visit(self, part: dict) -> None:
        {"image": self.visit_image, "audio": self.visit_audio, "document": self.visit_document}.get(part["type"], self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self.attach(part, ceil((part["width"] or 1) / PATCH) * ceil((part["height"] or 1) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, ceil((part["seconds"] or 0) * PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * PER_PAGE)

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"type": part["type"], "reference": part["reference"], "tokens": tokens})
        self.written += [escape("".join(self.texts)), f"<{part['type']} {len(self.attachments)}>"]
        self.texts = []

    def content(self) -> str:
        return "".join(self.written) + escape("".join(self.texts))


def piece(role: str | None, parts: list[dict] | None) -> tuple:
    """A turn's text, the range of it that the model learns, and its attachments."""
    visitor = Flattener()
    for part in parts or []:
        visitor.visit(part)
    content = visitor.content()
    before, after = MARKS.get(role) or (f"[TURN {quote(role or '', safe='')}] ", " [/TURN]\n")
    end = len(before) + len(content)
    return before + content + after, len(before) if role == "assistant" else end, end, visitor.attachments


def read_contents(text: str) -> Iterator[tuple[str, str]]:
    """Role and content of each turn of a formatted text, as it was written."""
    for found in TURN.finditer(text):
        kind = found.lastgroup
        yield unquote(found["name"]) if kind == "other" else kind, found[kind]


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text; placeholders stay."""
    for role, content in read_contents(text):
        yield role, unescape(content)


def read_parts(content: str) -> list[tuple[str, str | int]]:
    """The parts of a turn's written content: ("text", the text) or an attachment's type and number."""
    parts: list[tuple[str, str | int]] = []
    end = 0
    for found in PLACEHOLDER.finditer(content):
        parts += [("text", unescape(content[end : found.start()])), (found[1], int(found[2]))]
        end = found.end()
    return [part for part in [*parts, ("text", unescape(content[end:]))] if part[1] != ""]


def formatted(turns: DataFrame) -> DataFrame:
    """turns (conv_id, turn, role, parts) as pieces of text: a conversation's text is its pieces in order.

    Returns conv_id, turn, piece, learn_from and learn_to (the code points of the piece that the
    loss covers: an assistant's content) and attachments. Conversations lie together, sorted by
    turn; a null turn comes first, and equal turns are ordered by their pieces. A null role is an
    empty name, null parts are an empty text. No conversation has to fit into memory.
    """
    schema = (
        "conv_id long, turn long, piece string, learn_from int, learn_to int, "
        "attachments array<struct<type:string,reference:string,tokens:int>>"
    )
    kinds = [to_arrow_type(field.dataType) for field in StructType.fromDDL(schema)][2:]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*map(piece, batch.column("role").to_pylist(), batch.column("parts").to_pylist()))) or [()] * 4
            columns = [batch.column("conv_id"), batch.column("turn"), *(pa.array(v, k) for v, k in zip(rows, kinds))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "piece", "learn_from", "learn_to", "attachments"])

    pieces = turns.select("conv_id", "turn", "role", F.col("parts").cast(PARTS)).mapInArrow(write, schema)
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece")


def digests(pieces: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, in the order that `formatted` gives.

    One row per conversation: n_turns, turns_sha256 (of role, line break, content, line break for
    each turn), loss_chars and loss_sha256 (of all text that the loss covers) and formatted_chars.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    columns = [field.name for field in StructType.fromDDL(schema)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "learn_from", "learn_to")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conversation, pieces in groupby(rows(batches), key=itemgetter(0)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, start, end in pieces:
                for role, content in read_turns(text):
                    turns.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                learnt = unescape(text[start:end])
                loss.update(learnt.encode())
                loss_chars += len(learnt)
                chars += len(text)
            done.append((conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in done])
                done = []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in done])

    return pieces.select("conv_id", "piece", "learn_from", "learn_to").mapInArrow(read, schema)
