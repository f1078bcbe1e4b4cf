"""One chat format from many record layouts, chosen by schema fingerprint.

A record's nested field paths are hashed; the hash selects a declarative mapping that says
where its turns are.  The turns are then written in one template, with the characters that
count for the loss marked.  Control strings inside texts are escaped, so that no text can pose
as a turn and the template reads back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where each known layout keeps its turns: pairs of a role and the path of its text.  A role
#: that starts with "$" is itself read from a path.  Paths with [] repeat for each list entry.
LAYOUTS = [
    [("$role", "text")],
    [("$role", "content")],
    [("$from", "value")],
    [("user", "prompt"), ("assistant", "response")],
    [("user", "prompt"), ("assistant", "completion")],
    [("system", "system"), ("user", "prompt"), ("assistant", "response")],
    [("user", "question"), ("assistant", "answer")],
    [("user", "instruction"), ("assistant", "output")],
    [("user", "instruction"), ("user", "input"), ("assistant", "output")],
    [("$messages[].role", "messages[].content")],
    [("$conversations[].from", "conversations[].value")],
]
#: Speakers of the layouts that say whom a text is from; a field "role" holds a role already.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
CONTROLS = ["[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "<s>", "</s>"]
TURN = re.compile(r"\[SYS\](.*?)\[/SYS\]|\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>|(.*?)</s>", re.DOTALL)
FORMATTED = ("struct<layout:string,turns:array<struct<role:string,text:string>>,formatted:string,"
             "loss:array<struct<start:int,end:int>>>")


def _paths(value: object, at: str = "") -> set[str]:
    if isinstance(value, dict):
        return set().union(*(_paths(v, f"{at}.{k}".lstrip(".")) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _used(layout: list[tuple[str, str]]) -> set[str]:
    return {p.lstrip("$") for role, path in layout for p in (role, path) if p == path or role[0] == "$"}


MAPPINGS = {fingerprint(_used(layout)): layout for layout in LAYOUTS}
#: Other fields of a record, such as ids and dates, don't enter its fingerprint.
KNOWN_PATHS = set().union(*map(_used, LAYOUTS))


def _values(record: dict, path: str) -> list:
    name, is_list, rest = path.partition("[].")
    return [entry.get(rest) for entry in record.get(name) or []] if is_list else [record.get(name)]


def read_record(record: object) -> tuple[str | None, list[tuple[str, str]]]:
    """A record's fingerprint and turns; (None, []) for an unknown layout."""
    key = fingerprint(_paths(record) & KNOWN_PATHS)
    if not isinstance(record, dict) or key not in MAPPINGS:
        return None, []
    turns = []
    for role, path in MAPPINGS[key]:
        texts = _values(record, path)
        roles = _values(record, role[1:]) if role[0] == "$" else [role] * len(texts)
        names = ROLE_NAMES if role.endswith("from") else {}
        turns += [(names.get(r, r) or "", t or "") for r, t in zip(roles, texts)]
    return key, [(str(r), t if isinstance(t, str) else json.dumps(t, ensure_ascii=False)) for r, t in turns]


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for control in CONTROLS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The template's text, and the spans of assistant texts in it in code points."""
    out, loss, at = [], [], 0
    for role, text in turns:
        own = escape(text)
        if role == "assistant":
            loss.append((at, at + len(own)))
            own = f"{own}</s>"
        elif role == "user":
            own = f"[INST] {own} [/INST]"
        elif role == "system":
            own = f"[SYS]{own}[/SYS]"
        else:
            own = f"[ROLE]{escape(role)}[/ROLE]{own}</s>"
        out.append(own)
        at += len(own)
    return "".join(out), loss


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The turns that a formatted text holds."""
    for found in TURN.finditer(formatted):
        system, user, role, other, assistant = found.groups()
        if role is not None:
            yield unescape(role), unescape(other)
        else:
            name, text = next(x for x in (("system", system), ("user", user), ("assistant", assistant)) if x[1] is not None)
            yield name, unescape(text)


def format_chat(record: Column) -> Column:
    """Format JSON records: a struct of layout, turns, formatted text and loss spans.

    Records that are null, no JSON, or of an unknown layout have a null layout, no turns and an
    empty text.  Null texts are empty; null roles are the empty role.
    """

    @F.arrow_udf(FORMATTED)
    def formatted(records: pa.Array) -> pa.Array:
        rows = []
        for value in records:
            try:
                layout, turns = read_record(json.loads(value.as_py() or "null"))
            except ValueError:
                layout, turns = None, []
            text, loss = format_turns(turns)
            rows.append({"layout": layout, "turns": [{"role": r, "text": t} for r, t in turns], "formatted": text,
                         "loss": [{"start": s, "end": e} for s, e in loss]})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("layout", pa.string()), ("turns", pa.list_(turn)),
                                         ("formatted", pa.string()), ("loss", pa.list_(span))]))

    return formatted.asNondeterministic()(record)


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the pieces of each conversation as they pass; only the running digests are held."""
    names = [c.split()[0] for c in SUMMARY.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in SUMMARY.split(", ")])
    key, state = None, None

    def row() -> dict:
        n, turns, chars, loss, total = state
        return dict(zip(names, (key, n, turns.hexdigest(), chars, loss.hexdigest(), total)))

    for batch in batches:
        done = []
        for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
            if state is None or conv != key:
                done += [row()] if state else []
                key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in read_turns(text):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            for span in spans:
                said = unescape(text[span["start"]:span["end"]])
                state[2] += len(said)
                state[3].update(said.encode())
            state[4] += len(text)
        yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist([row()] if state else [], schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, and digest what the format reads back.

    Takes conv_id, turn, role and text.  Each row is formatted on its own, so a conversation of
    any length is formatted by many tasks; its pieces, in order, are the training text.  Turns
    without a number come first; equal numbers are ordered by role, then by text.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    pieces = turns.select("conv_id", "turn", "role", "text", format_chat(record).alias("chat"))
    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "chat.formatted", "chat.loss").mapInArrow(_summarise, SUMMARY))
