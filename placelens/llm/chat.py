"""Chat transcripts as token sequences for training.

Each turn becomes ``<|turn|>role<|text|>text<|end|>``.  The parts are encoded
one by one and joined with reserved ids behind the vocabulary, so no text can
produce a marker.  In written form it could, so control strings inside texts
are escaped, and can be restored.  The loss covers what assistants say: its
mask is the prefix sum of +1 where such a text begins and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.bpe import Tokenizer, read_ranks, tokenizer

MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# The markers above and those of other common templates; a backslash after the
# first character disarms them, and one more stands for each that was there.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str, own: Tokenizer) -> tuple[list[int], np.ndarray]:
    """Token ids of a turn and its loss mask."""
    turn, content, end = range(own.size, own.size + 3)
    parts = [[turn], own.encode(escape(role)), [content], own.encode(escape(text)), [end]]
    starts = np.cumsum([0, *map(len, parts)])
    edges = np.zeros(starts[-1] + 1, np.int8)
    if role == "assistant":
        edges[starts[3]] += 1
        edges[starts[4]] -= 1
    return [token for part in parts for token in part], np.cumsum(edges[:-1], dtype=np.int8)


def written(ids: list[int], own: Tokenizer) -> str:
    """The tokens as text, markers included."""
    out, plain = [], []
    for token in [*ids, None]:
        if token is None or token >= own.size:
            out += own.decode(plain)
            plain = []
            out += [] if token is None else [MARKERS[token - own.size]]
        else:
            plain.append(token)
    return "".join(out)


def format_turns(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``tokens`` (ids) and ``loss`` (0 or 1 for each) to every turn; a
    conversation is its turns in order.  NULL roles and texts are empty."""
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("tokens array<int>, loss array<byte>")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        own = tokenizer(ranks.value)
        return pd.DataFrame([format_turn(r or "", t or "", own) for r, t in zip(roles, texts)], columns=["tokens", "loss"])

    return turns.withColumn("_formatted", formatted("role", "text")).withColumns(
        {"tokens": F.col("_formatted.tokens"), "loss": F.col("_formatted.loss")}).drop("_formatted")


class _Reader:
    """Reads one conversation back, turn by turn, in constant memory."""

    def __init__(self, conversation: str | None):
        self.conversation, self.turns, self.chars, self.loss_chars = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, ids: np.ndarray, loss: np.ndarray, own: Tokenizer) -> None:
        text = written(ids.tolist(), own)
        role, content = text.removeprefix(MARKERS[0]).removesuffix(MARKERS[2]).split(MARKERS[1])
        self.turns += 1
        self.chars += len(text)
        self.all.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
        learnt = unescape("".join(own.decode(ids[loss == 1].tolist())))
        self.loss_chars += len(learnt)
        self.loss.update(learnt.encode())

    def row(self) -> tuple:
        return self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars) of formatted conversations, from their tokens alone.

    Turns go by number; turns with the same number, or none, by role and text.
    Repeated rows are repeated turns, and rows without conv_id one conversation.
    A sorted stream passes through each task, so a conversation of any length
    needs little memory."""
    ranks = formatted.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, reader, rows = tokenizer(ranks.value), None, []
        for batch in batches:
            for conversation, ids, loss in zip(batch["conversation"], batch["tokens"], batch["loss"]):
                if reader is None or reader.conversation != conversation:
                    rows += [reader.row()] if reader else []
                    reader = _Reader(conversation)
                reader.add(ids, loss, own)
            yield pd.DataFrame(rows, columns=names)
            rows = []
        yield pd.DataFrame([reader.row()] if reader else [], columns=names)

    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.withColumn("conversation", F.col("conv_id").cast("string")).repartition("conversation").sortWithinPartitions(
        "conversation", "turn", "role", "text").select("conversation", "tokens", "loss")
    found = ordered.mapInPandas(read, "conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.select(F.col("conversation").cast(formatted.schema["conv_id"].dataType).alias("conv_id"), *names[1:])
