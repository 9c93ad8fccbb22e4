"""One chat format for conversations of many layouts.

A conversation is a JSON record. The paths of its fields, with ``[]`` for lists, make
its schema fingerprint. The fingerprint selects one of the declared layouts, which says
where the turns lie. All records come out as::

    <|role|>user<|text|>Hello<|end|><|role|>assistant<|text|>Hi<|end|>

``<|`` never occurs inside a role or text: a backslash is put between the two
characters, and one more where there are some already, so reading takes one away again.
The loss mask lists where the texts of assistant turns lie, in characters.

Defined cases: a NULL or missing role or text is empty; a record without turns gives an
empty text; a record that is NULL, no JSON object or of an unknown layout has a NULL
``layout`` and no turns; repeated turns are all kept; fields that a layout does not name
are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record lie.

    ``each`` names a list of turns with a ``role`` and ``text`` field. Without it,
    ``turns`` lists (role, fields) and the fields' texts are joined by a blank line.
    """

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def needs(self) -> set[str]:
        if self.each:
            return {f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"}
        return {fields[0] for role, fields in self.turns if role != "system"}

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.each:
            turns = [t for t in record[self.each] if isinstance(t, dict)]
            pairs = [(_text(t.get(self.role)), _text(t.get(self.text))) for t in turns]
            return [(self.roles.get(role, role), text) for role, text in pairs]
        found = [(r, [_text(record[f]) for f in fs if record.get(f)]) for r, fs in self.turns]
        return [(role, "\n\n".join(texts)) for role, texts in found if texts or role != "system"]


LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content"),
    Layout(
        "conversations",
        each="conversations",
        role="from",
        text="value",
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "instruction",
        turns=(
            ("system", ("system",)),
            ("user", ("instruction", "input")),
            ("assistant", ("output",)),
        ),
    ),
    Layout(
        "prompt", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))
    ),
    Layout(
        "response", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))
    ),
)
FORMATTED = "struct<layout: string, fingerprint: string, text: string, loss: array<struct<start: long, end: long>>>"
TURNS = "struct<turns: array<struct<role: string, text: string>>, loss_text: string>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FORMATTED = pa.struct(
    [("layout", pa.string()), ("fingerprint", pa.string()), ("text", pa.string()), ("loss", _SPANS)]
)
_PAIRS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_TURNS = pa.struct([("turns", _PAIRS), ("loss_text", pa.string())])
_turn = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def _text(value: object) -> str:
    if value is None or isinstance(value, str):
        return value or ""
    return json.dumps(value, ensure_ascii=False)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of all fields in ``value`` that hold no further fields."""
    if isinstance(value, dict) and value:
        inner = [field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()]
        return set().union(*inner)
    if isinstance(value, list) and any(isinstance(v, dict | list) for v in value):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted text and the places of the assistant's texts."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"<|role|>{escape(role)}<|text|>", escape(text)
        if role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "<|end|>"]
        at += len(head) + len(body) + len("<|end|>")
    return "".join(parts), loss


def format_records(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """``layout``, ``fingerprint``, formatted ``text`` and ``loss`` of JSON records."""

    @F.arrow_udf(FORMATTED)
    def convert(records: pa.Array) -> pa.Array:
        chosen: dict[str, Layout | None] = {}
        rows = []
        for raw in records.to_pylist():
            try:
                value = json.loads(raw or "null")
            except ValueError:
                value = None
            paths = field_paths(value) if isinstance(value, dict) else set()
            key = fingerprint(paths)
            if key not in chosen:
                chosen[key] = next((x for x in layouts if x.needs() <= paths), None)
            layout = chosen[key]
            text, loss = format_turns(layout.read(value) if layout else [])
            rows.append(
                {"layout": layout and layout.name, "fingerprint": key, "text": text, "loss": loss}
            )
        return pa.array(rows, _FORMATTED)

    return convert(record)


def read_formatted(text: Column, loss: Column) -> Column:
    """The turns of a formatted text, and the text under the loss mask, unescaped."""

    @F.arrow_udf(TURNS)
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for value, masked in zip(texts.to_pylist(), spans.to_pylist()):
            found = _turn.findall(value or "")
            under = [unescape(value[s["start"] : s["end"]]) for s in masked or []]
            turns = [{"role": unescape(r), "text": unescape(t)} for r, t in found]
            rows.append({"turns": turns, "loss_text": "".join(under)})
        return pa.array(rows, _TURNS)

    return read(text, loss)


def records_of_turns(turns: DataFrame) -> DataFrame:
    """One ``messages`` record per conv_id from rows of conv_id, turn, role and text."""
    message = F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content")
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", message.alias("message"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.to_json(F.struct(F.col("turns.message").alias("messages"))).alias("record")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations given by rows of turns, formatted, with what reading them back gives."""
    formatted = records_of_turns(turns).select(
        "conv_id", format_records(F.col("record")).alias("chat")
    )
    back = formatted.select(
        "conv_id", "chat", read_formatted(F.col("chat.text"), F.col("chat.loss")).alias("back")
    )
    whole = F.array_join(
        F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
        "",
    )
    return back.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("back.loss_text").cast("long").alias("loss_chars"),
        F.sha2("back.loss_text", 256).alias("loss_sha256"),
        F.length("chat.text").cast("long").alias("formatted_chars"),
        "chat.layout",
    )
