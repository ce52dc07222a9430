"""Convert conversations of differing layouts into one chat template, and read them back.

The field paths of a record are hashed into a fingerprint, which selects a declared mapping from the
record's fields to turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text_arrays import add_columns

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of this and other templates; texts never hold them unescaped.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_PLAIN = re.compile(r"([<\[])(\\*)(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")")
_ESCAPED = re.compile(_PLAIN.pattern.replace(r"(\\*)", r"\\(\\*)"))
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


@dataclass(frozen=True)
class Layout:
    """Where turns are: in a list of records, or in single fields of given roles."""

    items: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, str], ...] = ()
    optional: frozenset[str] = field(default_factory=frozenset)

    def path_sets(self) -> list[tuple[str, ...]]:
        if self.items:
            return [(f"{self.items}[].{self.role}", f"{self.items}[].{self.text}")]
        needed = {name for _, name in self.turns} - self.optional
        some = chain.from_iterable(combinations(sorted(self.optional), n) for n in range(len(self.optional) + 1))
        return [tuple(needed | set(one)) for one in some]


LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("messages", "role", "text"),
    Layout("conversations", "from", "value"),
    Layout(turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=frozenset({"system", "input"})),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=frozenset({"system"})),
    Layout(turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(turns=(("user", "question"), ("assistant", "answer"))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(paths): layout for layout in LAYOUTS for paths in layout.path_sets()}
_KNOWN = {path for layout in LAYOUTS for paths in layout.path_sets() for path in paths}


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all fields with a value, such as ``messages[].role``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return set() if value is None else {at}


def canonical_turns(record: object) -> tuple[str, list[tuple[str, str]] | None]:
    """The record's fingerprint over the fields that any layout knows, and its turns if a layout fits."""
    mark = fingerprint(field_paths(record) & _KNOWN)
    layout = MAPPINGS.get(mark)
    if not layout:
        return mark, None
    if layout.items:
        pairs = [(str(one.get(layout.role) or ""), one.get(layout.text)) for one in record[layout.items] if isinstance(one, dict)]
    else:
        pairs = [(role, record[name]) for role, name in layout.turns if record.get(name) is not None]
    return mark, [(ROLES.get(role, role), "" if text is None else str(text)) for role, text in pairs]


def escape(text: str) -> str:
    """Put a backslash into each control string, and one more into those that have some already."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where in it the assistant's texts are."""
    out, size, spans = [], 0, []
    for role, text in turns:
        head = START + escape(role).replace("\n", " ") + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        out += [head, body, END, "\n"]
        size += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``fingerprint``, ``formatted`` and ``loss_spans`` to each row, from its JSON ``record``.

    ``loss_spans`` are the places of the assistant's texts in ``formatted``, in code points. Records of an
    unknown layout, broken and null ones have null in ``formatted``; their fingerprint tells which mapping
    is missing. Null texts count as empty. Columns named like an added one are replaced.
    """

    def make(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"fingerprint": [], "formatted": [], "loss_spans": []}
        for value in batch.column(record).to_pylist():
            try:
                mark, turns = canonical_turns(json.loads(value or "null"))
            except ValueError:
                mark, turns = None, None
            formatted, spans = render(turns) if turns is not None else (None, None)
            out["fingerprint"].append(mark)
            out["formatted"].append(formatted)
            out["loss_spans"].append(spans and [{"start": a, "end": b} for a, b in spans] if turns is None or spans else [])
        return out

    return add_columns(records, make, "fingerprint string, formatted string, loss_spans array<struct<start: long, end: long>>", record)


def read_chats(chats: DataFrame) -> DataFrame:
    """Add ``turns`` and ``loss_text``, read back from ``formatted`` and ``loss_spans``."""

    def make(batch: pa.RecordBatch) -> dict[str, list]:
        texts, spans = batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()
        return {
            "turns": [None if t is None else [{"role": r, "text": x} for r, x in parse(t)] for t in texts],
            "loss_text": [None if t is None else "".join(unescape(t[s["start"]:s["end"]]) for s in where)
                          for t, where in zip(texts, spans, strict=True)],
        }

    return add_columns(chats, make, "turns array<struct<role: string, text: string>>, loss_text string", "formatted")


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows ``conv_id, turn, role, text``, and digest what is read back."""
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("rows"))
    messages = F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    read = read_chats(format_chats(grouped.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))).drop("record"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "fingerprint")
