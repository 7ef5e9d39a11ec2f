"""Roles and turns from plain chat transcripts, by a hidden Markov model over their lines.

The hidden state of a line is its speaker and whether it opens a turn. What shows is a speaker marker such as ``User:``,
a blank line before it, and a question mark. Probabilities are counted from transcripts with known speakers. The most
likely states of a whole transcript (Viterbi) give its turns even where markers are missing or misleading; turns are then
rendered in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
NAMES = {"system": 1, "instructions": 1, "user": 2, "human": 2, "question": 2, "assistant": 3, "ai": 3, "bot": 3, "answer": 3}
MARKER = re.compile(rf"^[^\w\n]{{0,8}}({'|'.join(NAMES)})[^\w\n]{{0,3}}[:>\])][^\S\n]*", re.IGNORECASE)
STATES, SYMBOLS = 2 * len(ROLES), 16
TURNS = "array<struct<role:string,text:string>>"


def symbols(lines: list[str]) -> np.ndarray:
    """What shows of each line, as one number."""
    found = [MARKER.match(line) for line in lines]
    blank = [True, *(not line.strip() for line in lines[:-1])]
    return np.array([4 * (NAMES[m[1].lower()] if m else 0) + 2 * b + line.rstrip().endswith("?") for m, b, line in zip(found, blank, lines)], int)


@dataclass(frozen=True)
class Model:
    """Logarithms of the probabilities of first states, next states and symbols."""

    first: np.ndarray
    next: np.ndarray
    shows: np.ndarray

    def states(self, seen: np.ndarray) -> np.ndarray:
        """The most likely states of a transcript's lines."""
        score, back = self.first + self.shows[:, seen[0]], np.zeros((seen.size, STATES), np.int8)
        for i in range(1, seen.size):
            ways = score[:, None] + self.next
            back[i] = ways.argmax(0)
            score = ways.max(0) + self.shows[:, seen[i]]
        path = [int(score.argmax())]
        for i in range(seen.size - 1, 0, -1):
            path.append(int(back[i][path[-1]]))
        return np.array(path[::-1])


def train(labelled: DataFrame) -> Model:
    """Count a model from ``labelled``: transcript, and states with one number per line (2 * role, + 1 if it goes on)."""
    size = STATES * (1 + STATES + SYMBOLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((STATES, 1 + STATES + SYMBOLS), np.int64)
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text and states:
                    state = np.array(states)
                    counts[state[0], 0] += 1
                    np.add.at(counts, (state[:-1], 1 + state[1:]), 1)
                    np.add.at(counts, (state, 1 + STATES + symbols(text.split("\n"))), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(counts.ravel())], names=["cell", "n"])

    cells = labelled.select("transcript", "states").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.full(size, 0.1)
    for cell in cells:  # as many rows as the model has numbers
        counts[cell["cell"]] += cell["n"]
    first, following, shows = np.split(counts.reshape(STATES, -1), [1, 1 + STATES], axis=1)
    return Model(np.log(first[:, 0] / first.sum()), np.log(following / following.sum(1, keepdims=True)), np.log(shows / shows.sum(1, keepdims=True)))


def turns(text: str, model: Model) -> list[dict]:
    """Speaker and text of each turn, without the marker and outer blanks."""
    lines = text.split("\n")
    states = model.states(symbols(lines))
    opens = np.flatnonzero((states % 2 == 0) | (np.diff(states // 2, prepend=-1) != 0)).tolist()
    return [{"role": ROLES[states[a] // 2], "text": MARKER.sub("", "\n".join(lines[a:b]), count=1).strip()} for a, b in zip(opens, [*opens[1:], len(lines)])]


def parse_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """conv_id, turns and rendered, the canonical text, of each row with conv_id and transcript.

    A null or blank transcript has no turns and renders as an empty text. Other columns are ignored.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = [turns(text, model) if text and text.strip() else [] for text in batch.column(1).to_pylist()]
            rendered = ["".join(f"<|{t['role']}|>\n{t['text']}\n" for t in own) for own in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(rendered, pa.string())], names=["conv_id", "turns", "rendered"])

    return transcripts.select(F.col("conv_id").cast("long"), "transcript").mapInArrow(parse, f"conv_id long, turns {TURNS}, rendered string")
