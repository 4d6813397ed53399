"""Chat transcripts to canonical turns, with roles recovered by a hidden Markov model.

Every line of a transcript is in a hidden state: the first or a later line of a
turn by some role.  What shows are features of the line: the speaker marker it
starts with, the blank line before it, its length and whether it asks.  The most
likely states, found by the Viterbi algorithm, give the turns, so a missing or
unusual marker does not break a conversation apart.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedline.session import materialize

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A short name at the start of a line, set off by a colon or by brackets or stars around it.
MARKER = re.compile(r"\s*(?:[<\[(*#|]+\s*(?P<framed>[^\W\d_]\w{0,19})\s*:?\s*[>\])*#|]+:?|(?P<named>[^\W\d_]\w{0,19})\s?:)(?:\s+|$)")
TURNS = "array<struct<role:string,text:string>>"


def line_features(lines: list[str]) -> list[tuple[str, str, str]]:
    """The observed values of each line: marker name, shape after a blank line or not, and ending."""
    found, after_blank = [], True
    for line in lines:
        marker = MARKER.match(line)
        name = (marker["framed"] or marker["named"]).lower() if marker else ""
        length = min(len(line), 4095).bit_length() // 2
        found.append((f"marker:{name}", f"shape:{after_blank}:{length}", f"asks:{line.rstrip().endswith('?')}"))
        after_blank = not line.strip()
    return found


@dataclass
class RoleModel:
    """States as (role, starts a turn), with logarithms of their chances.

    ``emissions`` has a row of chances per feature value, by state; values never
    seen count as their kind's entry under the kind alone.  ``speakers`` are the marker
    names that set off turns of one role; others belong to the text.
    """

    states: list[tuple[str, bool]]
    start: np.ndarray
    steps: np.ndarray
    emissions: dict[str, np.ndarray]
    speakers: frozenset[str] = frozenset()

    def decode(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most likely state of every line."""
        if not lines or not self.states:
            return []
        seen = np.array([sum(self.emissions.get(v, self.emissions[v.split(":")[0]]) for v in values)
                         for values in line_features(lines)])
        best, back = self.start + seen[0], np.zeros(seen.shape, np.int16)
        for i in range(1, len(lines)):
            ways = best[:, None] + self.steps
            back[i] = ways.argmax(axis=0)
            best = ways.max(axis=0) + seen[i]
        at, path = int(best.argmax()), []
        for i in range(len(lines) - 1, -1, -1):
            path.append(self.states[at])
            at = int(back[i, at])
        return path[::-1]

    def turns(self, transcript: str | None) -> list[dict[str, str]]:
        """Roles and texts of the turns; speaker markers and blank lines around a turn's text are left out.

        A model that has learned no role makes the whole transcript one turn of role ``unknown``.
        """
        if not (transcript or "").strip():
            return []
        lines, turns = transcript.split("\n"), []
        for line, (role, first) in zip(lines, self.decode(lines) or [("unknown", False)] * len(lines)):
            if first or not turns:
                marker = MARKER.match(line)
                marker = marker if marker and (marker["framed"] or marker["named"]).lower() in self.speakers else None
                turns.append((role, [line[marker.end():] if marker else line]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": text} for role, part in turns if (text := "\n".join(part).strip())]


def fit_roles(labelled: DataFrame, least_share: float = 1e-4) -> RoleModel:
    """Count transitions and features over all rows of ``labelled``.

    ``lines`` holds a transcript's lines in order, as structs of ``text``, ``role``
    and ``first`` (whether the line starts a turn).  Only counts reach the session, and
    only those of at least ``least_share`` of all lines, which bounds their number.
    """
    def count(batches):
        for batch in batches:
            counts: dict[tuple[str, str], int] = {}
            for lines in batch.column("lines").to_pylist():
                states = [f"{line['role']}\t{line['first']}" for line in lines or []]
                for before, state, values in zip(["", *states], states, line_features([line["text"] or "" for line in lines or []])):
                    for value in (f"after:{before}", *values):
                        counts[state, value] = counts.get((state, value), 0) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in counts], pa.string()), pa.array([v for _, v in counts], pa.string()),
                 pa.array(list(counts.values()), pa.int64())], ["state", "value", "n"])

    counts = materialize(labelled.select("lines").mapInArrow(count, "state string, value string, n long").groupBy(
        "state", "value").agg(F.sum("n").alias("n")))
    lines = counts.filter(F.col("value").startswith("after:")).agg(F.sum("n")).first()[0] or 0
    rows = counts.filter(F.col("n") >= lines * least_share).orderBy("state", "value").collect()
    names = sorted({r["state"] for r in rows})
    place = {name: i for i, name in enumerate(names)}
    tables: dict[str, np.ndarray] = {}
    for r in rows:
        tables.setdefault(r["value"], np.full(len(names), 0.5))[place[r["state"]]] += r["n"]
    kinds: dict[str, np.ndarray] = {}
    for value, table in tables.items():
        kinds[value.split(":")[0]] = kinds.get(value.split(":")[0], np.full(len(names), 0.5)) + table
    chances = {value: np.log(table / kinds[value.split(":")[0]]) for value, table in tables.items()}
    unseen = {kind: np.log(0.5 / total) for kind, total in kinds.items()}
    # "after" counts say how often a state follows another; normalise them by the state before.
    follows = np.array([tables.get(f"after:{name}", np.full(len(names), 0.5)) for name in names]).reshape(len(names), len(names))
    first = tables.get("after:", np.full(len(names), 0.5))
    # A speaker's name sets off turns of one role, and a fair share of them.
    speakers = set()
    for value, table in tables.items():
        at = int(table.argmax())
        turns = sum(t[at] - 0.5 for v, t in tables.items() if v.startswith("after:"))
        if value.startswith("marker:") and names[at].endswith("True") and table[at] >= 0.9 * table.sum() - len(names) and table[at] > 0.01 * turns:
            speakers.add(value.removeprefix("marker:"))
    return RoleModel(
        [(name.split("\t")[0], name.endswith("True")) for name in names], np.log(first / max(first.sum(), 1)),
        np.log(follows / np.maximum(follows.sum(axis=1, keepdims=True), 1)), {**unseen, **chances}, frozenset(speakers))


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``transcripts`` with ``turns`` (role and text) and ``chat``, the turns in one canonical text.

    Each turn is rendered as ``<|role|>``, a line break, its text and ``<|end|>``.  A
    null or blank ``transcript`` has no turns and an empty chat.  Columns of these
    names are replaced; all rows and other columns stay.
    """
    rows = transcripts.drop("turns", "chat")
    kinds = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(batches):
        for batch in batches:
            turns = [model.turns(t) for t in batch.column("transcript").to_pylist()]
            chats = ["\n".join(f"<|{t['role']}|>\n{t['text']}<|end|>" for t in chat) for chat in turns]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, kinds), pa.array(chats, pa.string())], [*batch.schema.names, "turns", "chat"])

    schema = StructType([*rows.schema.fields, *StructType.fromDDL(f"turns {TURNS}, chat string").fields])
    return rows.mapInArrow(parse, schema)
