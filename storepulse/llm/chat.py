"""Chat transcripts rebuilt from event logs and rendered for training.

A conversation is stored as a log of events.  The log is partitioned by
conversation and sorted by sequence; folding it in order gives the final
messages, which are rendered with turn marks.  The spans of assistant text are
the loss mask.

Events have these kinds:

``message``     a complete message
``delta``       a streamed piece, appended to the latest message if that has the
                same role and is still open, else the start of an open message
``edit``        replaces the text of message number ``target`` and drops all later
                messages, which answered the old text
``regenerate``  drops the latest message if it is the assistant's
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import append_columns

TURN, END = "<|im_start|>", "<|im_end|>"
# Strings that common chat templates treat as control marks.
CONTROL_STRINGS = [TURN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
LOSS_ROLE = "assistant"

# A control string is defused by a backslash after its first character.  One that
# already has backslashes there gets one more, which makes the step reversible.
_MARKS = "|".join(f"{re.escape(c[0])}(?:\\\\*){re.escape(c[1:])}" for c in CONTROL_STRINGS)
ESCAPE = re.compile(f"(?={_MARKS})(.)", re.DOTALL)
UNESCAPE = re.compile(f"(?={_MARKS})(.)\\\\", re.DOTALL)


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def escape_role(role: str) -> str:
    """Roles stand on one line, so their line breaks are written out."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Transcript:
    """The messages of one conversation while its events are folded in."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.messages: list[tuple[str, list[str]]] = []
        self.open = False

    def apply(self, kind: str | None, role: str | None, text: str | None, target: int | None) -> None:
        role, text = role or "", text or ""
        if kind == "delta":
            if self.open and self.messages and self.messages[-1][0] == role:
                self.messages[-1][1].append(text)
            else:
                self.messages.append((role, [text]))
            self.open = True
            return
        if kind == "edit":
            if target is not None and 0 <= target < len(self.messages):
                self.messages[target:] = [(self.messages[target][0], [text])]
        elif kind == "regenerate":
            if self.messages and self.messages[-1][0] == LOSS_ROLE:
                self.messages.pop()
        else:
            self.messages.append((role, [text]))
        self.open = False

    def render(self) -> tuple[str, list[dict[str, int]]]:
        """The formatted transcript and the (start, end) of each assistant text in it."""
        parts, spans, at = [], [], 0
        for role, pieces in self.messages:
            head, body, tail = f"{TURN}{escape_role(role)}\n", escape("".join(pieces)), f"{END}\n"
            if role == LOSS_ROLE:
                spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
            at += len(head) + len(body) + len(tail)
            parts += (head, body, tail)
        return "".join(parts), spans


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
OUTPUT_CHARS = 8_000_000


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``loss_spans``.

    ``events`` has conv_id, seq, kind, role, text, target.  Null texts and roles
    are empty, a null kind is a whole message, and events without a conversation
    form one of their own.  Events that share a sequence number are taken in the
    order of their role and text; repeated events are applied each time.  A task
    streams its sorted events and holds one conversation at a time.
    """
    cols = ["conv_id", "seq", "kind", "role", "text", "target"]
    log = events.select(*cols).repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text", "kind", "target")
    schema = T.StructType([log.schema["conv_id"], T.StructField("formatted", T.StringType()), T.StructField("loss_spans", SPANS)])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, size, id_type = None, [], 0, None

        def batch() -> pa.RecordBatch:
            ids, texts, spans = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(texts, pa.string()), pa.array(spans, ARROW_SPANS)], names=schema.names
            )

        for b in batches:
            id_type = b.schema.field(0).type
            for conv_id, _, kind, role, text, target in zip(*[c.to_pylist() for c in b.columns], strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append((current.conv_id, *current.render()))
                        size += len(done[-1][1])
                        if size > OUTPUT_CHARS:
                            yield batch()
                            done, size = [], 0
                    current = Transcript(conv_id)
                current.apply(kind, role, text, target)
        if current is not None:
            done.append((current.conv_id, *current.render()))
            yield batch()

    return log.mapInArrow(fold, schema)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn, read back from a formatted transcript."""
    turns = []
    for turn in formatted.split(f"{END}\n")[:-1]:
        role, _, text = turn.removeprefix(TURN).partition("\n")
        turns.append((unescape_role(role), unescape(text)))
    return turns


SUMMARY = T.StructType([
    T.StructField("n_turns", T.LongType()),
    T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()),
    T.StructField("loss_sha256", T.StringType()),
    T.StructField("formatted_chars", T.LongType()),
])


def summarize(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each transcript, all read back from its formatted text and mask."""

    def row(text: str, spans: list[dict[str, int]]) -> tuple:
        turns = parse_turns(text)
        digest = hashlib.sha256()
        for role, said in turns:
            digest.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
        masked = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
        loss = hashlib.sha256(masked.encode("utf-8", "replace")).hexdigest()
        return len(turns), digest.hexdigest(), len(masked), loss, len(text)

    def start():
        def work(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
            rows = [row(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)]
            return [pa.array(c) for c in zip(*rows, strict=True)]

        return work

    return append_columns(formatted, ["formatted", "loss_spans"], SUMMARY, start).drop("loss_spans", "formatted")


def message_events(conversations: DataFrame) -> DataFrame:
    """A table of finished messages (conv_id, turn, role, text) as an event log."""
    return conversations.select(
        "conv_id",
        F.col("turn").alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
        F.lit(None).cast("long").alias("target"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation of a message table and summarise what was written."""
    return summarize(format_conversations(message_events(conversations)))
