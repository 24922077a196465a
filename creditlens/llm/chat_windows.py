"""Conversations as training texts of limited length.

A conversation becomes one or more windows. A window consists of whole turns: the system
turn, some of the turns before it as history, and new turns as far as the token budget goes.
Running totals of the turns' tokens tell where it begins and ends. The loss mask covers what
assistants say in new turns only, so each of their texts is a target once.

Each turn is written as ``### Role: text </turn>`` and a line feed. Control strings inside a
text or role are escaped with a backslash, so ``parse_window`` gets every turn back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from creditlens.llm.token_counts import count_tokens

HEAD, END = "### ", " </turn>\n"
WINDOW = [("window", pa.int32()), ("text", pa.string()), ("n_tokens", pa.int64()), ("repeated", pa.int32()),
          ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
DIGEST = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
          ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())]


def escape(text: str) -> str:
    """Free of ``### `` and ``</turn>``; ``unescape`` turns it back."""
    return text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>").replace("### ", "##\\# ")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The turn in the template, and where its text begins."""
    head = HEAD + escape(role).replace(":", "\\:") + ": "
    return head + escape(text) + END, len(head)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window."""
    turns = []
    for turn in text.split(END)[:-1]:
        role, own = re.match(r"### ((?:[^\\:]|\\.)*): (.*)", turn, re.DOTALL).groups()
        turns.append((unescape(role), unescape(own)))
    return turns


class _Windows:
    """Windows of one conversation, made as its turns arrive; holds no more than a window's turns."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple | None = None
        self.turns: list[tuple] = []  # (formatted, text's start, whether a target, total tokens up to here)
        self.total = self.new = self.count = 0  # new: where the new turns begin in self.turns

    def add(self, role: str, text: str, tokens: int) -> dict | None:
        """Take a turn; gives the window that is full before it, if any."""
        formatted, start = format_turn(role, text)
        if role == "system" and self.system is None and not self.turns:
            self.system = (formatted, start, False, tokens)
            return None
        done = None
        fixed = self.system[3] if self.system else 0
        if self.turns and fixed + self.total + tokens - self._before(0) > self.budget:
            while self.new and fixed + self.total + tokens - self._before(0) > self.budget:
                self._forget()  # history makes room for new turns
            if self.new < len(self.turns) and fixed + self.total + tokens - self._before(0) > self.budget:
                done = self.take()
                while self.turns and (self.total - self._before(0) > self.history
                                      or fixed + self.total + tokens - self._before(0) > self.budget):
                    self._forget()
        self.total += tokens
        self.turns.append((formatted, start, role == "assistant", self.total, tokens))
        return done

    def _before(self, at: int) -> int:
        """Total tokens before a held turn."""
        return self.turns[at][3] - self.turns[at][4] if self.turns else self.total

    def _forget(self) -> None:
        self.turns.pop(0)
        self.new = max(0, self.new - 1)

    def take(self) -> dict | None:
        """The window of all turns held; its new turns are history from now on."""
        if self.new == len(self.turns) and (self.turns or self.system is None or self.count):
            return None
        parts, loss, at = [], [], 0
        fixed = [self.system] if self.system else []
        for i, (formatted, start, target, *_) in enumerate([*fixed, *self.turns]):
            if target and i - len(fixed) >= self.new:
                loss.append((at + start, at + len(formatted) - len(END)))
            parts.append(formatted)
            at += len(formatted)
        out = {"window": self.count, "text": "".join(parts), "loss": loss,
               "n_tokens": (self.system[3] if self.system else 0) + self.total - self._before(0),
               "repeated": self.new + (len(fixed) if self.count else 0)}
        self.new, self.count = len(self.turns), self.count + 1
        return out


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows with whether their conversation (first column) differs from the row before."""
    last, begun = None, False
    for batch in batches:
        for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield not begun or key != last, key, row
            last, begun = key, True


def _schema(table: DataFrame, fields: list) -> tuple[T.StructType, pa.Schema]:
    """Columns of a result keyed by conv_id, for Spark and for Arrow."""
    spark = T.StructType([table.schema["conv_id"], *(T.StructField(n, from_arrow_type(t)) for n, t in fields)])
    return spark, to_arrow_schema(spark)


def format_conversations(conversations: DataFrame, ranks_path: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of every conversation, from rows (conv_id, turn, role, text).

    Returns (conv_id, window, text, n_tokens, repeated, loss): ``repeated`` leading turns stand in
    an earlier window too; ``loss`` has the spans of characters to learn. A window has at most
    ``budget`` tokens, ``history`` of them repeated ones besides the system turn; only a turn
    that is longer by itself (with the system turn) gets a longer window, alone.

    Turns come in the order of ``turn``; equal ones, repeated rows too, by role and text, and all are
    kept. A null text or role is empty; rows with a null conv_id are one conversation. Only a
    first turn counts as system turn. Rows of a conversation stream through one task, as one window
    depends on the last, but only a window's turns are held. Other columns are not read.
    """
    schema, arrow = _schema(conversations, WINDOW)
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, state, last = [], _Windows(budget, history), None
        for new, key, (_, role, text) in _groups(batches):
            if new:
                out.append((last, state.take()))
                state, last = _Windows(budget, history), key
            out.append((key, state.add(role, text, count_tokens(format_turn(role, text)[0], ranks_path))))
            if len(out) > 1000:
                yield pa.RecordBatch.from_pylist([{"conv_id": k, **w} for k, w in out if w], arrow)
                out = []
        out.append((last, state.take()))
        yield pa.RecordBatch.from_pylist([{"conv_id": k, **w} for k, w in out if w], arrow)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, schema))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of ``format_conversations`` say, read back from their texts and masks.

    Per conversation: ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed for each turn;
    ``loss_chars`` and ``loss_sha256`` of all text under the loss masks, unescaped; and
    ``formatted_chars``, the length of all windows.
    """
    schema, arrow = _schema(windows, DIGEST)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, state = [], None

        def close() -> None:
            if state:
                out.append((state["key"], state["n"], state["turns"].hexdigest(), state["loss_chars"],
                            state["loss"].hexdigest(), state["chars"], state["windows"]))

        for new, key, (_, text, repeated, loss) in _groups(batches):
            if new:
                close()
                state = {"key": key, "n": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(),
                         "chars": 0, "windows": 0}
            for role, own in parse_window(text)[repeated:]:
                state["turns"].update(f"{role}\n{own}\n".encode())
                state["n"] += 1
            for span in loss:
                target = unescape(text[span["start"]:span["end"]])
                state["loss_chars"] += len(target)
                state["loss"].update(target.encode())
            state["chars"] += len(text)
            state["windows"] += 1
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, x, strict=True)) for x in out], arrow)

    return (windows.select("conv_id", "window", "text", "repeated", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "window").mapInArrow(run, schema))
