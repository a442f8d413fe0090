"""Chat transcripts as training examples, one for each assistant turn.

An example is everything said up to an assistant turn, and only that turn's
text is trained on.  :func:`format_turns` formats the turns and marks where
examples end, and :func:`example_texts` writes each example out with its whole
context.  Examples are written and read some megabytes at a time, as together
they grow with the square of a conversation's length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcraft.llm.corpus import share_code

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Examples are passed on in batches of about this many characters.
BATCH_CHARS = 1 << 22
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    """Break up control strings inside a text; null counts as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    """The text or role that :func:`escape` was given."""
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text) if "\\" in text else text


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format every turn and mark the examples that end with it.

    ``formatted`` holds the turn between its markers and ``begins`` the number
    of characters of the conversation before it.  For turns of ``trained_role``,
    ``example`` counts the conversation's examples from 0, and ``loss_start`` and
    ``loss_end`` bound the characters to train on; other turns have null there.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own, and rows without ``conv_id`` form one
    conversation.  Null roles and texts count as empty.  Rows of a conversation
    stay together and in order within one partition.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    turns = conversations.select("conv_id", "turn", "role", "text").withColumns(
        {"head": F.length(head), "formatted": F.concat(head, escape(F.col("text")), F.lit(TURN_END))}
    )
    trained = F.coalesce(F.col("role") == trained_role, F.lit(False))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.sum(F.length("formatted")).over(so_far) - F.length("formatted")
    placed = turns.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("position"),
        "formatted",
        begins.alias("begins"),
        F.when(trained, F.sum(trained.cast("long")).over(so_far) - 1).alias("example"),
        "head",
    )
    start = F.when(F.col("example").isNotNull(), F.col("begins") + F.col("head"))
    end = F.when(F.col("example").isNotNull(), F.col("begins") + F.length("formatted") - len(TURN_END))
    return placed.withColumns({"loss_start": start, "loss_end": end}).drop("head")


def _write_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the turns up to each reply.

    Turns after a conversation's last reply give one more row, with the whole
    conversation and without ``example``.
    """
    current, said, rest, rows, size, kind = None, None, False, [], 0, None

    def output():
        kinds = [kind, pa.int64(), pa.large_string(), pa.int64(), pa.int64()]
        names = ["conv_id", "example", "text", "loss_start", "loss_end"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, formatted, example, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if said is None or conv_id != current:
                if rest:
                    rows.append((current, None, said, None, None))
                    size += len(said)
                current, said = conv_id, ""
            said += formatted
            rest = example is None
            if not rest:
                rows.append((conv_id, example, said, start, end))
                size += len(said)
            if size >= BATCH_CHARS:
                yield output()
                rows, size = [], 0
    if rest:
        rows.append((current, None, said, None, None))
    if rows:
        yield output()


def _read_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation's examples; its last row holds all turns."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_examples"]
    current, whole = None, None

    def row():
        turns, said = whole.split(TURN_END)[:-1], hashlib.sha256()
        for turn in turns:
            role, text = turn[len(TURN_START) :].split("\n", 1)
            said.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        return (current, len(turns), said.hexdigest(), loss_chars, loss.hexdigest(), chars, examples)

    def output(rows):
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        done, kind = [], batch.schema.field("conv_id").type
        for conv_id, example, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if whole is None or conv_id != current:
                if whole is not None:
                    done.append(row())
                current, loss_chars, loss, chars, examples = conv_id, 0, hashlib.sha256(), 0, 0
            whole = text
            if example is not None:
                reply = unescape(text[start:end])
                loss_chars += len(reply)
                loss.update(reply.encode())
                chars += len(text)
                examples += 1
        if done:
            yield output(done)
    if whole is not None:
        yield output([row()])


def _in_order(turns: DataFrame) -> DataFrame:
    share_code(turns.sparkSession)
    ordered = turns.sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "formatted", "example", "loss_start", "loss_end")


def example_texts(turns: DataFrame) -> DataFrame:
    """Write out each example of :func:`format_turns` with its whole context.

    The result grows with the square of a conversation's length.
    """

    def write(batches):
        for batch in _write_examples(batches):
            yield batch.set_column(2, "text", batch.column("text").cast(pa.string()))

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_type}, example long, text string, loss_start long, loss_end long"
    return _in_order(turns).mapInArrow(write, schema).where(F.col("example").isNotNull())


def read_back(turns: DataFrame) -> DataFrame:
    """Write out all examples, parse them and return one row of digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a line
    break, and ``loss_sha256`` all text that examples train on, as it was before
    formatting.  ``formatted_chars`` counts the characters of all examples, each
    with its context.  Examples are read in the task that writes them, so they
    are never stored or shuffled.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long"
    return _in_order(turns).mapInArrow(lambda batches: _read_examples(_write_examples(batches)), schema)
