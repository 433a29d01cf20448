"""Chat formatting with any template, and where each turn ended up in its output."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.llm.batches import map_rows

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

# Control strings of the default template, with any number of backslashes inside.
_CONTROL = re.compile(r"(\[|<<|<)(\\*)(/?(?:INST\]|ROLE>>|s>))")


def escape(text: str) -> str:
    """``text`` without control strings: each gets one more backslash inside."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def instruction_template(turns: list[Turn]) -> str:
    """User turns between [INST] marks, assistant turns up to </s>, others named."""
    parts = ["<s>"]
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {escape(text)} [/INST]")
        elif role == "assistant":
            parts.append(f" {escape(text)} </s>")
        else:
            parts.append(f"<<ROLE>>{escape(role)}\n{escape(text)}<</ROLE>>")
    return "".join(parts)


def role_of(mark: str) -> str:
    """The role that the text before a turn's own text stands for."""
    mark = mark.removeprefix("<s>")
    if mark == "[INST] ":
        return "user"
    if mark == " ":
        return "assistant"
    return unescape(mark.removeprefix("<<ROLE>>").removesuffix("\n"))


class RewritesHistory(ValueError):
    """The template changes what it wrote for earlier turns."""


@dataclass(frozen=True)
class Span:
    """A turn in the output: from ``start``, its own text in [text_start, text_end)."""

    start: int
    text_start: int
    text_end: int


def turn_spans(turns: list[Turn], template: Template) -> tuple[str, list[Span]]:
    """The output for ``turns`` and where each of them is, for any template.

    The turns are rendered one more at a time. What a render adds to the one
    before is the last turn's; a render that doesn't begin with the one before
    means the template rewrites history. Inside, the turn's text begins where
    two renders with different one-character texts part, and what follows them
    there follows the text as well.
    """
    output, spans = "", []
    for i, (role, text) in enumerate(turns):
        longer = template([*turns[:i], (role, text)])
        if not longer.startswith(output):
            raise RewritesHistory(f"turn {i + 1} changes the text of earlier turns")
        one, other = (template([*turns[:i], (role, probe)]) for probe in "")
        begin = next(k for k in range(len(output), len(one)) if one[k] != other[k])
        spans.append(Span(len(output), begin, len(longer) - (len(one) - begin - 1)))
        output = longer
    return output, spans


def format_conversations(conversations: DataFrame,
                         template: Template = instruction_template) -> DataFrame:
    """Every conversation as training text, with its turns and loss mask.

    Turns are taken by turn (missing first), then role and text, so that repeated
    turns have one order. A missing text or role counts as empty, and rows without
    a conv_id form one conversation. Returns conv_id, formatted, turn_starts,
    loss_starts and loss_ends (the assistant texts, in code points), roles and
    texts as read back from the output, and error: set, with no output, if the
    template rewrites history.
    """
    fields = {"conv_id": pa.int64(), "formatted": pa.string(),
              "turn_starts": pa.list_(pa.int64()), "loss_starts": pa.list_(pa.int64()),
              "loss_ends": pa.list_(pa.int64()), "roles": pa.list_(pa.string()),
              "texts": pa.list_(pa.string()), "error": pa.string()}

    def one(turns: list[dict]) -> tuple:
        try:
            output, spans = turn_spans([(t["role"], t["text"]) for t in turns], template)
        except RewritesHistory as fault:
            return None, [], [], [], [], [], str(fault)
        roles = [role_of(output[s.start:s.text_start]) for s in spans]
        loss = [s for s, role in zip(spans, roles, strict=True) if role == "assistant"]
        return (output, [s.start for s in spans], [s.text_start for s in loss],
                [s.text_end for s in loss], roles,
                [unescape(output[s.text_start:s.text_end]) for s in spans], None)

    def run(rows: dict[str, list]) -> dict[str, list]:
        done = [one(turns) for turns in rows["turns"]]
        names = [name for name in fields if name != "conv_id"]
        return {"conv_id": rows["conv_id"],
                **{name: [d[i] for d in done] for i, name in enumerate(names)}}

    turns = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turns)).alias("turns"))
    return map_rows(grouped, run, fields)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and loss text of every formatted conversation, counted and hashed."""
    def run(rows: dict[str, list]) -> dict[str, list]:
        loss = ["".join(unescape(text[a:b]) for a, b in zip(starts, ends, strict=True))
                for text, starts, ends in zip(rows["formatted"], rows["loss_starts"],
                                              rows["loss_ends"], strict=True)]
        told = ["".join(f"{r}\n{t}\n" for r, t in zip(roles, texts, strict=True))
                for roles, texts in zip(rows["roles"], rows["texts"], strict=True)]
        return {"conv_id": rows["conv_id"], "n_turns": [len(r) for r in rows["roles"]],
                "turns_sha256": list(map(_sha, told)), "loss_chars": list(map(len, loss)),
                "loss_sha256": list(map(_sha, loss)),
                "formatted_chars": [len(t) for t in rows["formatted"]]}

    return map_rows(format_conversations(conversations), run, {
        "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
        "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
