"""Chat formatting at token level.

Each text is encoded on its own and reserved ids, which no text can produce,
mark roles and turn ends. The same markers are strings when a conversation is
shown as text, so texts that contain them are escaped there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from quotecraft.llm.tokens import encode, encoder, vocabulary_path

# Reserved ids follow the vocabulary in this order. The last two frame any other role's name.
MARKERS = ("### System: ", "### User: ", "### Assistant: ", "</turn>", "### Role: ", "</role>")
ROLES = {"system": 0, "user": 1, "assistant": 2}
TURN_END, ROLE_START, ROLE_END = 3, 4, 5
FIRST_RESERVED = 50257
# Only from the start of a run of backslashes, and never part of it again: long runs stay linear.
CONTROL = re.compile(r"(?<!\\)(\\*+)(" + "|".join(map(re.escape, MARKERS)) + r"|\Z)")


def escape(text: str) -> str:
    """Double the backslashes before a control string or the end, and put one more before a control string."""
    return CONTROL.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def assemble(turns: list[tuple[str | None, str | None]], vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a conversation and the mask of those to learn: the assistant's texts."""
    parts, learned = [], []
    add = lambda ids, learn=False: (parts.append(np.asarray(ids, "<u4")), learned.append(learn))
    for role, text in turns:
        if role in ROLES:
            add([FIRST_RESERVED + ROLES[role]])
        else:
            add([FIRST_RESERVED + ROLE_START])
            add(encode(escape(role or ""), vocabulary))
            add([FIRST_RESERVED + ROLE_END])
        add(encode(escape(text or ""), vocabulary), role == "assistant")
        add([FIRST_RESERVED + TURN_END])
    ends = np.cumsum([len(p) for p in parts], dtype="int64")
    steps = np.zeros(int(ends[-1]) + 1 if parts else 1, "int64")
    for part, end, learn in zip(parts, ends, learned, strict=True):
        if learn:
            steps[end - len(part)] += 1
            steps[end] -= 1
    return np.concatenate(parts or [np.zeros(0, "<u4")]), np.cumsum(steps)[:-1].astype("u1")


def show(ids: np.ndarray, vocabulary: str) -> str:
    """A formatted conversation as text, markers included."""
    cuts = np.flatnonzero(ids >= FIRST_RESERVED)
    parts, at = [], 0
    for cut in cuts:
        parts += [encoder(vocabulary).decode(ids[at:cut].tolist()), MARKERS[int(ids[cut]) - FIRST_RESERVED]]
        at = cut + 1
    return "".join(parts) + encoder(vocabulary).decode(ids[at:].tolist())


def read_back(ids: np.ndarray, mask: np.ndarray, vocabulary: str) -> tuple[list[dict], str]:
    """The turns of a formatted conversation and all text under its mask."""
    turns, learned, role, at = [], [], "", 0
    for cut in np.flatnonzero(ids >= FIRST_RESERVED):
        text = unescape(encoder(vocabulary).decode(ids[at:cut].tolist()))
        kind = int(ids[cut]) - FIRST_RESERVED
        if kind < len(ROLES):
            role = list(ROLES)[kind]
        elif kind == ROLE_END:
            role = text
        elif kind == TURN_END:
            turns.append({"role": role, "text": text})
            under = ids[at:cut][mask[at:cut] == 1]
            learned.append(unescape(encoder(vocabulary).decode(under.tolist())))
        at = cut + 1
    return turns, "".join(learned)


READ = StructType([
    StructField("turns", ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))),
    StructField("loss_text", StringType()), StructField("n_turns", IntegerType())])
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
# Ids or rows that a task turns into results at a time; a longer conversation goes alone.
BLOCK_IDS, BLOCK_ROWS = 1 << 18, 256


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple[str | None, str | None]]]]:
    """Each conversation with its turns, from rows in order; one at a time is held."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True))
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        yield conv_id, [(role, text) for _, role, text in turns]


def format_conversations(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id, turn, role, text``.

    ``ids`` are little-endian unsigned 32-bit integers, ``loss_mask`` has one
    byte per id, ``formatted`` is the same as text. Turns follow ``turn``, a
    null first; ties follow role and text, and repeated rows stay. Null roles
    and texts count as empty. Tasks read sorted turns and hold a block of
    conversations at a time, however many they are given.
    """
    path = vocabulary or vocabulary_path()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), ("ids", pa.binary()), ("loss_mask", pa.binary()), ("formatted", pa.string())])
        made, held = [], 0
        for conv_id, turns in _conversations(chain([first], batches)):
            ids, mask = assemble(turns, path)
            made.append({"conv_id": conv_id, "ids": ids.tobytes(), "loss_mask": mask.tobytes(), "formatted": show(ids, path)})
            held += len(ids)
            if held >= BLOCK_IDS:
                yield pa.RecordBatch.from_pylist(made, schema)
                made, held = [], 0
        yield pa.RecordBatch.from_pylist(made, schema)

    turns = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.select("conv_id", "role", "text").mapInArrow(build, StructType([
        rows.schema["conv_id"], StructField("ids", BinaryType()), StructField("loss_mask", BinaryType()),
        StructField("formatted", StringType())]))


def read_conversations(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Turns and learned text, recovered from ids and mask alone."""
    path = vocabulary or vocabulary_path()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(at, BLOCK_ROWS) for batch in batches for at in range(0, batch.num_rows, BLOCK_ROWS)):
            read = [read_back(np.frombuffer(i.as_py(), "<u4"), np.frombuffer(m.as_py(), "u1"), path)
                    for i, m in zip(block.column("ids"), block.column("loss_mask"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("conv_id"), block.column("formatted"), pa.array([t for t, _ in read], TURNS),
                 pa.array([x for _, x in read], pa.string()), pa.array([len(t) for t, _ in read], pa.int32())],
                names=["conv_id", "formatted", *READ.names])

    return formatted.select("conv_id", "formatted", "ids", "loss_mask").mapInArrow(parse, StructType([
        formatted.schema["conv_id"], formatted.schema["formatted"], *READ.fields]))
