"""Recover the turns of plain-text chat transcripts.

Each line of a transcript is in one of six hidden states: the first or a later
line of a system, user or assistant turn.  What shows is a speaker marker, if
any, a blank line before, a question mark at the end and the line's length.  A
hidden Markov model learns from labelled lines how states show and follow each
other; Viterbi finds the likeliest states of a whole transcript, so turns are
found even where markers are unknown, misleading or missing.  Turns are then
rendered in one canonical form.

Defined results: blank lines belong to no turn; a missing or blank transcript
has no turns and renders as an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROLES = ("system", "user", "assistant")
# A word of up to 20 letters at the start of a line, set off by a colon or enclosed in signs.
_MARKER = re.compile(r"\s*(?:[\[<#*|(]+\s*([^\W\d_]{1,20})\s*[\]>#*|):]+:?|([^\W\d_]{1,20})\s*[:>])\s*")
_LENGTHS = (40, 120, 400)
_FEATURES = 4


def observe(text: str | None) -> tuple[list[str], list[tuple[str, ...]]]:
    """The lines that aren't blank, and what each shows."""
    lines, shown, gap = [], [], "start"
    for line in (text or "").split("\n"):
        if not line.strip():
            gap = gap if gap == "start" else "gap"
            continue
        marker = _MARKER.match(line)
        word = (marker[1] or marker[2]).lower() if marker else ""
        lines.append(line)
        shown.append((f"m:{word}", f"g:{gap}", f"q:{line.rstrip().endswith('?')}", f"l:{int(np.searchsorted(_LENGTHS, len(line)))}"))
        gap = "none"
    return lines, shown


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (state, what follows or shows) over labelled transcripts."""
    for batch in batches:
        found = []
        for text, states in zip(batch.column("text").to_pylist(), batch.column("states").to_pylist()):
            shown = observe(text)[1]
            if len(shown) != len(states):
                raise ValueError("a labelled transcript needs one state for each line that isn't blank")
            found += [(s, x) for s, seen in zip(states, shown) for x in seen]
            found += [(a, f"t:{b}") for a, b in zip([-1, *states], states)]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in ((0, pa.int64()), (1, pa.string()))], ["state", "shows"])


class TurnModel:
    """State 2r is the first line of a turn of role r, 2r + 1 a later one."""

    def __init__(self, counts: dict[tuple[int, str], int]):
        n = 2 * len(ROLES)
        values = sorted({x for _, x in counts if not x.startswith("t:")})
        self.number = {x: i for i, x in enumerate(values)}
        shows, follows = np.full((len(values) + _FEATURES, n), 0.5), np.full((n + 1, n), 0.01)
        for (state, x), count in counts.items():
            if x.startswith("t:"):
                follows[state, int(x[2:])] += count
            else:
                shows[self.number[x], state] += count
        # A later line can only continue its own role.
        for role in range(len(ROLES)):
            allowed = np.isin(np.arange(n + 1), (2 * role, 2 * role + 1))
            follows[~allowed, 2 * role + 1] = 0
        with np.errstate(divide="ignore"):
            self.follows = np.log(follows / follows.sum(axis=1, keepdims=True))
        kinds = [x[0] for x in values] + ["m", "g", "q", "l"]  # the last four stand for unseen values
        self.unseen = {k: len(values) + i for i, k in enumerate("mgql")}
        totals = {k: shows[[i for i, x in enumerate(kinds) if x == k]].sum(axis=0) for k in "mgql"}
        self.shows = np.log(shows / np.array([totals[k] for k in kinds]))

    def states(self, shown: list[tuple[str, ...]]) -> list[int]:
        """The likeliest states of a transcript's lines (Viterbi)."""
        if not shown:
            return []
        seen = np.array([self.shows[[self.number.get(x, self.unseen[x[0]]) for x in line]].sum(axis=0) for line in shown])
        best, back = self.follows[-1] + seen[0], []
        for line in seen[1:]:
            paths = best[:, None] + self.follows[:-1]
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + line
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit_turns(labelled: DataFrame) -> TurnModel:
    """The model of ``labelled`` (text, states: one per line that isn't blank)."""
    counts = labelled.select("text", "states").mapInArrow(_count_lines, "state bigint, shows string").groupBy("state", "shows").count()
    # Marker words seen once tell nothing and would let the model grow with the data.
    return TurnModel({(r["state"], r["shows"]): r["count"] for r in counts.where("count > 1 or shows not like 'm:%'").collect()})


def _turns(model: TurnModel, text: str | None) -> list[tuple[str, str]]:
    lines, shown = observe(text)
    turns: list[tuple[str, list[str]]] = []
    for line, seen, state in zip(lines, shown, model.states(shown)):
        if state % 2 == 0:
            known = seen[0] != "m:" and seen[0] in model.number
            turns.append((ROLES[state // 2], [line[_MARKER.match(line).end():] if known else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(lines).strip()) for role, lines in turns]


def parse_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """Per row of ``transcripts`` (conv_id, text): conv_id, roles (of its turns
    in order), turns (their texts) and chat, the canonical rendering."""
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_turns(shared.value, t.as_py()) for t in batch.column("text")]
            chats = ["".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns) for turns in found]
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array([[t[k] for t in turns] for turns in found], texts) for k in (0, 1)), pa.array(chats, pa.string())],
                ["conv_id", "roles", "turns", "chat"])

    return transcripts.select("conv_id", "text").mapInArrow(run, "conv_id bigint, roles array<string>, turns array<string>, chat string")
