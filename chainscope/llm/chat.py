"""Chat formatting for records of different layouts.

The nested field paths of a record (``messages[].role``) are hashed into a schema
fingerprint. Each known fingerprint selects a declarative layout that says where
roles and texts are; all layouts end in the same list of turns, which one
template renders together with a mask of the text to learn from.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.llm.arrays import add_columns

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    Either ``turns`` names a list whose items hold a role and a text field, or
    ``fields`` lists (role, field) pairs in speaking order. ``optional`` fields may be absent.
    A turn's text may also be a list of parts with a field ``text`` each. Fields named in ``repeats`` may stand
    beside the turns and say nothing new.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    fields: tuple[Turn, ...] = ()
    optional: tuple[str, ...] = ()
    repeats: tuple[str, ...] = ()

    def paths(self) -> list[frozenset[str]]:
        """Every set of field paths that a record of this layout may have."""
        if self.turns:
            text = f"{self.turns}[].{self.text}"
            parts = {f"{text}[].text", f"{text}[].type"}
            texts = [{text}, parts, parts | {text}]
            return [frozenset({f"{self.turns}[].{self.role}", *own, *more}) for own in texts
                    for n in range(len(self.repeats) + 1) for more in itertools.combinations(self.repeats, n)]
        always = {path for _, path in self.fields} - set(self.optional)
        return [frozenset(always.union(some)) for n in range(len(self.optional) + 1)
                for some in itertools.combinations(self.optional, n)]

    def read(self, record: dict) -> list[Turn]:
        """The turns of a record; a ``ValueError`` if one of them is no turn or has a part without text."""
        if self.turns:
            if not all(isinstance(t, dict) for t in record[self.turns]):
                raise ValueError("a turn without fields")
            return [(self.roles.get(role := as_text(t.get(self.role)), role), joined_parts(t.get(self.text)))
                    for t in record[self.turns]]
        joined: list[Turn] = []
        for role, path in self.fields:
            if text := as_text(record.get(path)):
                if joined and joined[-1][0] == role:
                    text = f"{joined.pop()[1]}\n\n{text}"
                joined.append((role, text))
        return joined


LAYOUTS = (
    Layout("messages", "messages", "role", "content", repeats=("prompt",)),
    Layout("conversations", "conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Layout("instruction", fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
    Layout("prompt and completion", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt and response", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")),
           optional=("system",)),
    Layout("question and answer", fields=(("user", "question"), ("assistant", "answer"))),
)


def as_text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def joined_parts(value: object) -> str:
    """A turn's text, which may come as a list of parts."""
    if not isinstance(value, list):
        return as_text(value)
    if not all(isinstance(part, dict) and isinstance(part.get("text"), str) for part in value):
        raise ValueError("a part without text")
    return "".join(part["text"] for part in value)


def field_paths(value: object, at: str = "") -> set[str]:
    """The paths of all leaves of a nested record; items of a list share ``[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


KNOWN = {fingerprint(paths): layout for layout in LAYOUTS for paths in layout.paths()}
#: Other fields (ids, sources, scores) don't take part in the fingerprint.
USED = frozenset().union(*(paths for layout in LAYOUTS for paths in layout.paths()))

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that trainers or tokenizers may take for markup; inside a text they get a backslash after the first character.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(sorted({re.escape(c[1:]) for c in CONTROL}))
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(\\*)({_REST})"), re.compile(rf"([<\[])\\(\\*)({_REST})")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[Turn], learn_from: str = "assistant") -> tuple[str, list[int]]:
    """The formatted conversation, and start and end of each text to learn from (code points, flat list)."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n", escape(text)
        if role == learn_from:
            spans += [at + len(head), at + len(head) + len(body)]
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns that ``render`` was given."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
            for role, text in _TURN.findall(formatted)]


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_spans`` for a column of JSON records.

    All three are null for a null, broken or unknown record, also if only one of its turns is broken. Input columns of these names are replaced.
    """
    def convert(text: str | None) -> tuple[str | None, str | None, list[int] | None]:
        try:
            value = json.loads(text or "null")
            layout = KNOWN.get(fingerprint(field_paths(value) & USED)) if isinstance(value, dict) else None
            if layout:
                formatted, spans = render(layout.read(value))
                formatted.encode()  # half of a surrogate pair, as an escape may leave it, is no text
                return layout.name, formatted, spans
        except (ValueError, RecursionError):
            pass
        return None, None, None

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [convert(text) for text in batch.column(record).to_pylist()]
        return [pa.array([f[i] for f in found], kind)
                for i, kind in enumerate((pa.string(), pa.string(), pa.list_(pa.int32())))]

    return add_columns(records, "layout string, formatted string, loss_spans array<int>", lambda: compute, record)


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text) and ``loss_text`` (all text under the mask, unescaped) from the formatted text."""
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [t or "" for t in batch.column("formatted").to_pylist()]
        spans = [s or [] for s in batch.column("loss_spans").to_pylist()]
        turns = [[{"role": role, "text": text} for role, text in parse(t)] for t in texts]
        learned = ["".join(unescape(t[a:b]) for a, b in zip(s[::2], s[1::2])) for t, s in zip(texts, spans)]
        return [pa.array(turns, turn), pa.array(learned, pa.string())]

    return add_columns(formatted, "turns array<struct<role:string,text:string>>, loss_text string", lambda: compute,
                       "formatted")


def conversation_records(turns: DataFrame) -> DataFrame:
    """One JSON record a conversation from rows by turn (conv_id, turn, role, text), ties in role and text order.

    A null role or text counts as empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    in_order = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["content"]))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(in_order.alias("messages"))).alias("record"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read: turns and text to learn from."""
    back = read_back(format_records(conversation_records(turns)))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
