r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all preceding turns are its
context, and only its reply is trainable.  A turn is written as::

    <|im_start|>role
    text<|im_end|>

Control strings inside a text are made harmless by a backslash after their
``<``, which :func:`unescape` takes out again.

Turns that no reply follows come as a last example without a trainable part,
so nothing of a conversation is lost.

A task reads its conversations turn by turn and holds the transcript of one at
a time.  The examples of one conversation repeat its earlier turns, as the
method asks, so their total length grows with the square of its turns.

Defined results: null roles and texts are empty; turns with equal numbers follow
each other by role, then text; repeated rows stay; a null turn number comes first;
turns without a conversation's id form one conversation;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.frames import with_workers

START, END = "<|im_start|>", "<|im_end|>"
EXAMPLES = "conv_id string, example int, text string, loss_start long, loss_end long"
DIGESTS = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
#: Characters of examples that a task hands on at once.
BATCH_CHARS = 1 << 24

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role(role: str) -> str:
    """A role on a line of its own, whatever it holds."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def examples(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text", target: str = "assistant") -> DataFrame:
    """One row ``(conv_id, example, text, loss_start, loss_end)`` for each reply.

    The trainable part is ``text[loss_start:loss_end]``, counted in code
    points.  A conversation's examples follow each other in one partition.
    """
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "example", "text", "loss_start", "loss_end"]
        conv, number, done, open_turns, rows, held = None, 0, "", "", [], 0
        for batch in batches:
            for conv_, role_, text_ in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv_ != conv:
                    if open_turns:
                        rows.append((conv, number, done + open_turns, end := len(done + open_turns), end))
                    conv, number, done, open_turns = conv_, 0, "", ""
                head, body = f"{START}{_role(role_ or '')}\n", escape(text_ or "")
                open_turns += f"{head}{body}{END}\n"
                if role_ == target:
                    done, open_turns = done + open_turns, ""
                    end = len(done) - len(END) - 1
                    rows.append((conv, number, done, end - len(body), end))
                    number, held = number + 1, held + len(done)
                if held >= BATCH_CHARS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        if open_turns:
            rows.append((conv, number, done + open_turns, end := len(done + open_turns), end))
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    turns = with_workers(conversations).select(
        F.col(f"`{conv_id}`").cast("long").alias("conv_id"), F.col(f"`{turn}`").alias("turn"),
        F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select(F.col("conv_id").cast("string"), "role", "text").mapInPandas(expand, EXAMPLES)
            .withColumn("conv_id", F.col("conv_id").cast("long")))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that an example was made of."""
    return [(_read_role(role), unescape(body)) for role, body in _TURN.findall(text)]


def digests(conversations: DataFrame) -> DataFrame:
    """Checksums of each conversation and of its trainable text, read back from its examples."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, last, chars, loss_chars, loss = None, "", 0, 0, hashlib.sha256()

        def row():
            turns = read_turns(last)
            whole = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode())
            return conv, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            rows = []
            for r in batch.itertuples():
                if r.conv_id != conv or not last:
                    if last:
                        rows.append(row())
                    conv, chars, loss_chars, loss = r.conv_id, 0, 0, hashlib.sha256()
                last, trained = r.text, unescape(r.text[r.loss_start:r.loss_end])
                chars, loss_chars = chars + len(last), loss_chars + len(trained)
                loss.update(trained.encode())
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")])
        if last:
            yield pd.DataFrame([row()], columns=[c.split()[0] for c in DIGESTS.split(", ")])

    found = examples(conversations).withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(read, DIGESTS)
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))
