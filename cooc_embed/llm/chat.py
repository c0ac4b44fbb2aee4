"""Chat examples: one for each assistant turn, with all turns before it as context.

An example is the text of the conversation up to and with one assistant turn; only that
reply, its characters ``[loss_start, loss_end)``, is trained on.  Turns after the last
assistant turn become an example with nothing to train on, so that no turn is lost.

Each turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Inside roles and texts a backslash goes between ``<`` and ``|``, and one more where
backslashes stand there already, so control strings occur only where the template puts
them and every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"
EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Roles end at a line feed, so theirs are written as backslash and n."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(text: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn of a formatted conversation."""
    turns = (turn.removesuffix(END).split("\n", 1) for turn in text.split(START)[1:])
    return [(unescape_role(role), unescape(said)) for role, said in turns]


def _example(conv_id, number: int, text: str, loss: tuple[int, int]) -> dict:
    return {"conv_id": conv_id, "example": number, "text": text, "loss_start": loss[0], "loss_end": loss[1]}


def example_kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns in order of conversation and turn -> examples.  A task holds the text of one
    conversation at a time and hands on examples once they add up to some megabytes."""
    conv_id, text, number, trained, begun = None, "", 0, True, False
    ready, size = [], 0

    def columns(rows):
        return pd.DataFrame(rows, columns=["conv_id", "example", "text", "loss_start", "loss_end"]).astype({"conv_id": "Int64"})

    for batch in batches:
        for this, role, said in zip(batch["conv_id"], batch["role"], batch["text"]):
            this = None if pd.isna(this) else int(this)
            if not begun or this != conv_id:
                if begun and not trained:
                    ready.append(_example(conv_id, number, text, (0, 0)))
                conv_id, text, number, begun = this, "", 0, True
            role, said = role or "", escape(said or "")
            text += f"{START}{escape_role(role)}\n"
            loss = (len(text), len(text) + len(said))
            text += said + END
            trained = role == "assistant"
            if trained:
                ready.append(_example(conv_id, number, text, loss))
                number, size = number + 1, size + len(text)
            if size > 4_000_000:
                yield columns(ready)
                ready, size = [], 0
    if begun and not trained:
        ready.append(_example(conv_id, number, text, (0, 0)))
    if ready:
        yield columns(ready)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_end)`` from ``(conv_id, turn, role, text)``.

    Turns follow ``turn``, nulls first, then role and text.  Null roles and texts are
    empty, and repeated rows are turns of their own.  Rows without a ``conv_id`` make up
    one conversation.  Examples are numbered from 0 in each conversation."""
    turns = conversations.select("conv_id", "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(example_kernel, EXAMPLES)


def digest_kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Examples in order -> one row for each conversation, read back from their texts."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_examples"]
    conv_id, state = None, None

    def row():
        last, loss, n_loss, n_chars, n = state
        turns = read_turns(last)
        whole = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
        return (conv_id, len(turns), whole, n_loss, loss.hexdigest(), n_chars, n)

    for batch in batches:
        done = []
        for this, text, start, end in zip(batch["conv_id"], batch["text"], batch["loss_start"], batch["loss_end"]):
            this = None if pd.isna(this) else int(this)
            if state is None or this != conv_id:
                if state is not None:
                    done.append(row())
                conv_id, state = this, ("", hashlib.sha256(), 0, 0, 0)
            _, loss, n_loss, n_chars, n = state
            said = unescape(text[start:end])
            loss.update(said.encode())
            state = (text, loss, n_loss + len(said), n_chars + len(text), n + 1)
        if done:
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
    if state is not None:
        yield pd.DataFrame([row()], columns=names).astype({"conv_id": "Int64"})


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say, for comparison with its turns: number and
    SHA-256 of the turns, characters and SHA-256 of all trained text, and the length of
    all examples.  ``examples`` is the result of :func:`format_conversations`, whose
    rows already lie together by conversation and in order."""
    return examples.mapInPandas(
        digest_kernel,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long",
    )
