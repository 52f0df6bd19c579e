"""Format conversations as training text with a loss mask.

A message is a list of typed parts.  A visitor, one function per part type, flattens them in
order into text: text parts are escaped, image, audio and document parts become placeholders
whose attachment and expanded number of tokens are recorded.  Control strings inside texts
are escaped reversibly, so a text can never open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, shuffle_partitions

START, END = "<|im_start|>", "<|im_end|>"
PART_TYPE = ("struct<type: string, text: string, uri: string, width: int, height: int, "
             "seconds: double, pages: int>")
IMAGE_PATCH = 28  # pixels of a square that becomes one token
AUDIO_TOKENS = 25  # per second
PAGE_TOKENS = 512


def escape(text: Column) -> Column:
    """Put a backslash into each ``<|`` (and one more into ``<\\|`` and so on)."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _seam(before: Column, after: Column) -> Column:
    """A backslash where a ``<|`` would arise between two parts."""
    return F.when(before.rlike(r"<\\*$") & after.rlike(r"^\\*\|"), F.lit("\\")).otherwise(F.lit(""))


def _tokens(value: Column) -> Column:
    return F.greatest(F.ceil(F.coalesce(value, F.lit(0))), F.lit(1)).cast("long")


def _visit(part: Column) -> Column:
    """The text of one part and, unless it is text, its expanded number of tokens."""
    patches = (F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH))
    visits = {"image": _tokens(patches), "audio": _tokens(part["seconds"] * AUDIO_TOKENS),
              "document": _tokens(part["pages"] * PAGE_TOKENS)}
    flat = F.struct(escape(F.coalesce(part["text"], F.lit(""))).alias("text"),
                    F.lit(None).cast("long").alias("tokens"))
    for kind, tokens in visits.items():
        flat = F.when(part["type"] == kind, F.struct(F.lit(f"<|{kind}|>").alias("text"),
                                                     tokens.alias("tokens"))).otherwise(flat)
    return F.struct(flat["text"].alias("text"), flat["tokens"].alias("tokens"),
                    part["type"].alias("type"), part["uri"].alias("uri"))


def text_part(text: Column) -> Column:
    """A message of one text part."""
    empty = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"),
                            *[F.lit(None).cast(t).alias(c) for c, t in empty.items()]))


def format_turns(messages: DataFrame) -> DataFrame:
    """Format ``messages(conv_id, turn, role, parts)``, one row per turn.

    Returns ``conv_id, turn, formatted, loss_start, loss_length, attachments``.  A conversation's
    text is the ``formatted`` of its turns in order.  The loss covers what an assistant says,
    ``loss_length`` characters from ``loss_start`` in ``formatted`` (0 for other roles).
    ``attachments`` lists type, uri and expanded tokens of the placeholders in order.  Null
    roles and texts are empty, null parts are skipped; a line break in a role is escaped.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")),
                     lambda p: p.isNotNull())
    role = F.regexp_replace(F.regexp_replace(escape(F.coalesce("role", F.lit(""))),
                                             "%", "%25"), "\n", "%0A")
    seen = messages.select("conv_id", "turn", "role", role.alias("shown"),
                           F.transform(parts, _visit).alias("flat"))
    body = F.aggregate("flat", F.lit(""), lambda done, p: F.concat(done, _seam(done, p["text"]), p["text"]))
    head = F.concat(F.lit(START), F.col("shown"), F.lit("\n"))
    spoken = F.coalesce(F.col("role") == "assistant", F.lit(False))
    attached = F.filter("flat", lambda p: p["tokens"].isNotNull())
    return (seen.withColumn("body", body).select(
        "conv_id", "turn", F.concat(head, "body", F.lit(END + "\n")).alias("formatted"),
        F.length(head).alias("loss_start"),
        F.when(spoken, F.length("body")).otherwise(0).alias("loss_length"),
        F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"),
                                                 p["tokens"].alias("tokens"))).alias("attachments")))


_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def _unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class TurnReader:
    """Finds the turns of one conversation in its formatted text by their marks.

    The text may arrive in pieces of any length; only an unfinished turn is held.
    """

    def __init__(self):
        self.rest = ""

    def read(self, piece: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn that ends in this piece, as they were before escaping."""
        text, done = self.rest + piece, 0
        for turn in _TURN.finditer(text):
            done = turn.end()
            role = turn[1].replace("%0A", "\n").replace("%25", "%")
            yield _unescaped(role), _unescaped(turn[2])
        self.rest = text[done:]


_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from the conversations of ``format_turns``.

    The text of each conversation streams past in order and its turns are found by their marks.
    Only running digests are held, so a conversation may have any number of turns.  Turns with
    equal numbers are ordered by role and text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, reader, done = None, TurnReader(), []
        for batch in batches:
            for conv, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if open_ is None or open_[0] != conv:
                    if open_:
                        done.append(open_)
                    open_ = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    reader = TurnReader()
                for role, said in reader.read(text):
                    open_[1] += 1
                    open_[2].update(f"{role}\n{said}\n".encode())
                loss = _unescaped(text[start:start + length])
                open_[3] += len(loss)
                open_[4].update(loss.encode())
                open_[5] += len(text)
            if done:
                yield _digested(done)
                done = []
        if open_:
            yield _digested([open_])

    said = unescape(F.col("formatted").substr(F.lit(1), F.length("formatted") - len(END) - 1))
    rows = formatted.repartition(shuffle_partitions(formatted.sparkSession), "conv_id")
    return (rows.sortWithinPartitions("conv_id", "turn", said)
            .select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(run, _DIGESTS))


def _digested(rows: list[list]) -> pa.RecordBatch:
    conv, turns, all_, chars, loss, length = zip(*rows)
    names = [c.split()[0] for c in _DIGESTS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, pa.int64()), pa.array(turns, pa.int64()), pa.array([h.hexdigest() for h in all_]),
         pa.array(chars, pa.int64()), pa.array([h.hexdigest() for h in loss]),
         pa.array(length, pa.int64())], names)


def format_and_read_back(conversations: DataFrame) -> DataFrame:
    """Format plain ``conversations(conv_id, turn, role, text)`` and digest what can be read back."""
    messages = conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                    F.col("turn").cast("long").alias("turn"), "role",
                                    text_part(F.col("text")).alias("parts"))
    return digest_conversations(format_turns(messages))
