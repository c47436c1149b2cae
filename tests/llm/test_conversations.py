"""Conversation repair against a plain search over all edits; all turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from profilekit.llm.conversations import repair_conversations


def plain(rows):
    """Faults, and the cheapest edits that sort first, found by trying edits in the order of cost and letters."""
    rows = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        state = (at, roles[-1:], len(roles) > 0)
        if state in done:
            continue
        done.add(state)
        steps = [("I", 2, at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append(("D", 3, at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                cut = faults[at] == "truncated"
                steps += [("K", cut, at + 1, role, text), *(("R", 2 + cut, at + 1, r, text) for r in ("user", "assistant"))]
        for edit, price, to, role, text in steps:
            if role is None:
                heapq.heappush(queue, (cost + price, audit + edit, to, roles, out))
            elif re.fullmatch("(s?(ua)*u?)?", roles + (role[:1] or "-")):
                heapq.heappush(queue, (cost + price, audit + edit, to, roles + role[:1], [*out, (role, text)]))
    numbers = {t for t, _, _ in rows if t is not None}
    first = [r[1][:1] for r in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, audit, out,
    )


def test_same_as_plain_search(spark):
    rng = random.Random(3)
    talks = {i: [(rng.choice([None, k, k, k + i % 2]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), rng.choice(["Hi.", "So?\n", "cut", "", " \t", None, "é!", "and"])) for k in range(rng.randint(1, 7))] for i in range(300)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(5)
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.turns]) for r in repair_conversations(frame).collect()}
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        assert got[conv] == plain(turns), turns
    assert repair_conversations(frame.limit(0)).count() == 0


def test_long_conversation(spark):
    turns = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(20_000)]
    found = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert (found.cost, found.audit) == (0, "K" * 20_000)
