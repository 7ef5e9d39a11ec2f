"""Transcripts made up for the test, with known speakers and some markers left out."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tallyhouse.llm import chat


def test_roles_are_recovered(spark):
    rng = random.Random(1)
    rows, known = [], {}
    for number in range(200):
        lines, states, turns = [], [], []
        for turn in range(rng.randint(1, 6)):
            role = ("user", "assistant")[turn % 2]
            body = [f"made up line {rng.random():.3f}" for _ in range(rng.randint(1, 3))]
            marker = "" if turn and rng.random() < 0.1 else f"{role.title()}: "
            lines += [marker + body[0], *body[1:], ""]
            states += [2 * chat.ROLES.index(role)] + [2 * chat.ROLES.index(role) + 1] * len(body)
            turns.append((role, "\n".join(body)))
        rows.append((number, "\n".join(lines), states, "x"))
        known[number] = turns
    odd = [(500, None, None, "x"), (501, "", [], "x"), (502, " \n", None, "x"), (None, "User: hi", None, "x"), (503, "User: " + "long\n" * 50_000, None, "x")]
    table = spark.createDataFrame(rows + odd, "conv_id long, transcript string, states array<int>, rendered string")
    found = {r.conv_id: r for r in chat.parse_transcripts(table, chat.train(table.where("conv_id < 100"))).collect()}
    assert len(found) == len(rows) + len(odd)
    right = sum([tuple(t) for t in found[i].turns] == known[i] for i in range(100, 200))
    assert right >= 95
    assert all(found[i].turns == [] and found[i].rendered == "" for i in (500, 501, 502))
    assert found[None].rendered == "<|user|>\nhi\n" and len(found[503].turns) == 1
    assert chat.parse_transcripts(table.limit(0), chat.train(table.limit(0))).count() == 0


def test_states_are_the_best_of_all_sequences():
    rng = np.random.default_rng(3)
    for length in (1, 2, 5):
        model = chat.Model(*(np.log(rng.random(shape)) for shape in (chat.STATES, (chat.STATES, chat.STATES), (chat.STATES, chat.SYMBOLS))))
        seen = rng.integers(0, chat.SYMBOLS, length)

        def likelihood(path):
            return model.first[path[0]] + sum(model.next[a, b] for a, b in zip(path, path[1:])) + sum(model.shows[s, x] for s, x in zip(path, seen))

        best = max(itertools.product(range(chat.STATES), repeat=length), key=likelihood)
        assert tuple(model.states(seen)) == best
