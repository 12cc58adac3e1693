"""Chat formatting with exact loss spans, for any template.

A template is a black box: a function from a list of turns to one string.  To
learn where a turn's text went, the conversation is rendered turn by turn and
each output is compared with the one before.  What was added is the turn's
span; the place of its text inside is found by rendering the turn with two
different one-character texts and seeing where they differ.  A template that
changes earlier output when a turn is added rewrites history; such
conversations are reported, as their loss spans can't be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers and chat templates treat as control tokens.
CONTROLS = (START, MIDDLE, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ESCAPE = re.compile("|".join(map(re.escape, ("\\", *CONTROLS))))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}\n", re.DOTALL)

RESULT = "formatted string, spans array<struct<start: long, stop: long, loss: boolean>>, rewrites boolean"


def escape(text: str) -> str:
    """Doubles backslashes and puts one into every control string, so that none is left; ``unescape`` gives the text back."""
    return _ESCAPE.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: role and text of each turn between control tokens, both escaped."""
    return "".join(f"{START}{escape(role)}{MIDDLE}{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _common_start(a: str, b: str) -> int:
    """How many first characters are equal, by halving the stretch in question."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate_turns(render: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int]], bool]:
    """The output, where each turn's text stands in it, and whether the template rewrites history."""
    done, spans, rewrites = render([]), [], False
    for i, (role, text) in enumerate(turns):
        before = turns[:i]
        now = render([*before, (role, text)])
        rewrites |= not now.startswith(done)
        one, other = (render([*before, (role, probe)]) for probe in "ab")
        start = _common_start(one, other)
        spans.append((start, len(now) - _common_start(one[:start:-1], other[:start:-1])))
        done = now
    return done, spans, rewrites


def format_conversations(turns: DataFrame, render: Template = marked_turns, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, spans, rewrites.

    Turns go by ``turn`` (null first), equal ones by role and text, so repeated
    rows stay and results don't depend on the rows' order.  Null roles and texts
    count as empty, and rows with a null ``conv_id`` form one conversation.
    ``spans`` holds each text's place in ``formatted``, in characters, and
    whether it counts for the loss.  A conversation is formatted in one task, as
    its result is one string.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                part = batch.slice(i, 100)
                given = [[(t["role"], t["text"]) for t in x] for x in part.column("turns").to_pylist()]
                formatted, spans, rewrites = zip(*(locate_turns(render, x) for x in given))
                marked = [[{"start": a, "stop": b, "loss": role in loss_roles} for (a, b), (role, _) in zip(s, x)] for s, x in zip(spans, given)]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("loss", pa.bool_())]))
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), pa.array([len(x) for x in given], pa.int64()), pa.array(formatted), pa.array(marked, kind), pa.array(rewrites)], names=["conv_id", "n_turns", "formatted", "spans", "rewrites"])

    return whole.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, {RESULT}")
