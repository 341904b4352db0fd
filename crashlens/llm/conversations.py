"""Conversations as training text, with the spans that a model learns, and back."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.chat_templates import compile_template
from crashlens.llm.text import map_batches

#: A turn stands between ``<turn role>`` and ``</turn>``, each on a line of its own. Only what an assistant says is learned.
TURNS = """\
{% for turn in turns %}<turn {{ turn.role | as_name }}>
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}
</turn>
{% endfor %}"""
TURN = re.compile(r"<turn ([^>\n]*)>\n(.*?)\n</turn>\n", re.DOTALL)
NAME_SIGNS = {"\\": "\\\\", ">": "\\g", "\n": "\\n"}


def escape(text: str | None) -> str:
    """Put a backslash before every turn marker inside a text, and before the backslashes that precede it."""
    return re.sub(r"(\\*</?turn)", r"\\\1", text or "")


def unescape(text: str) -> str:
    return re.sub(r"\\(\\*</?turn)", r"\1", text)


def as_name(role: str | None) -> str:
    """A role that fits on a marker's line."""
    return re.sub(r"[\\>\n]", lambda m: NAME_SIGNS[m[0]], role or "")


def from_name(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"g": ">", "n": "\n"}.get(m[1], m[1]), name)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a text that the turn template made."""
    return [(from_name(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def format_conversations(messages: DataFrame, template: str = TURNS, id_col: str = "conv_id") -> DataFrame:
    """Render each conversation's rows, in the order of ``turn``, to one training text.

    ``messages`` has the id, ``turn``, ``role`` and ``text``. Returns the id,
    ``formatted`` and ``learned``, an array of start and end (exclusive, in code
    points) of the parts to be learned. Turns with the same number are ordered
    by role and text, and repeated rows are repeated turns; a null number comes
    first, a null role or text is empty. Rows without an id are one
    conversation. A conversation is one training example, rendered by one task.
    """
    turns = messages.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def make():
        render = compile_template(template, {"escape": escape, "as_name": as_name})

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, spans = zip(*(render(turns=turns) for turns in batch.column("turns").to_pylist()))
            learned = [[{"start": a, "end": b} for a, b in own] for own in spans]
            return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts), pa.array(learned, span)], [id_col, "formatted", "learned"])

        return step

    return map_batches(turns, make, f"{id_col} {turns.schema['id'].dataType.simpleString()}, formatted string, learned array<struct<start:long,end:long>>")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text to be learned."""
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    def make():
        def one(formatted: str, learned: list[dict]):
            turns = read_turns(formatted)
            text = "".join(unescape(formatted[x["start"] : x["end"]]) for x in learned)
            return len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(text), digest(text), len(formatted)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = zip(*map(one, batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()))
            return pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns)], names)

        return step

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = format_conversations(messages)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return map_batches(formatted, make, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
