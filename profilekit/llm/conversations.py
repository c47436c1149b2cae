"""Repair of conversations whose turns are damaged, at the least cost.

A repaired conversation is an optional system turn, then user and assistant in turns. Each row becomes
one letter: the role it has and whether it is sound, cut off, or has to go. These signatures repeat a
lot, and their ends even more. So they are sorted from the end, which makes an automaton whose nodes
are shared endings; the cheapest edits from a node on are found once for each state of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.llm.storage import stored

WHITE_SPACE = " \t\n\v\f\r"
NAMES = {"u": "user", "a": "assistant"}

#: States of the grammar: the start, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that has to come next in each state, and the state after it.
NEEDED, NEXT = "uuau", (USER, USER, ASSISTANT, USER)

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: At the end of every conversation: how many turns are still missing in each state.
MISSING = (0, 2, 1, 0)

TURN = "struct<role:string,text:string>"


def _after(letter: str, node: tuple, rerole: int, delete: int, insert: int) -> tuple:
    """The node for a row followed by ``node``: for each state the least cost from here on, and the first edit.

    Letters are s, u, a or o (any other role), in upper case for a text that is cut off, and x for a row
    that has to go. Of equally cheap edits the one that sorts first wins; each leads to one state only.
    """
    later = node[0]
    options = []
    for state in range(4):
        edits = {DELETE: delete + later[state]}
        if letter != "x":
            cut, role = int(letter.isupper()), letter.lower()
            if role == NEEDED[state]:
                edits[KEEP] = cut + later[NEXT[state]]
            elif role == "s" and state == START:
                edits[KEEP] = cut + later[SYSTEM]
            edits[REROLE] = rerole + cut + later[NEXT[state]]
        options.append(edits)
    cost = [min(edits.values()) for edits in options]
    for _ in range(3):  # an inserted turn leads to another state of the same node
        cost = [min(own, insert + cost[NEXT[state]]) for state, own in enumerate(cost)]
    for state, edits in enumerate(options):
        edits[INSERT] = insert + cost[NEXT[state]]
    return tuple(cost), tuple(min(e for e, c in edits.items() if c == cost[state]) for state, edits in enumerate(options))


def cheapest_edits(signatures: Iterable[str], rerole: int = 2, delete: int = 3, insert: int = 2) -> Iterator[tuple[str, int, str]]:
    """Each signature with its least cost and edits; they have to come reversed and sorted.

    The path of nodes for one signature stays until the next one leaves it, so memory is bounded by the longest.
    """
    path, last = [(tuple(n * insert for n in MISSING), tuple(INSERT if n else "" for n in MISSING))], ""
    for signature in signatures:
        del path[len(commonprefix([last, signature])) + 1 :]
        for letter in signature[len(path) - 1 :]:
            path.append(_after(letter, path[-1], rerole, delete, insert))
        last = signature
        edits, state, at = [], START, len(signature)
        while edit := path[at][1][state]:
            edits.append(edit)
            if edit == KEEP and signature[at - 1].lower() == "s":
                state = SYSTEM
            elif edit != DELETE:
                state = NEXT[state]
            at -= edit != INSERT
        yield signature, path[-1][0][START], "".join(edits)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for conversations: their signature, its letters from the end, and counts of what is wrong."""
    names = ["conv", "signature", "gaps", "blank", "duplicate", "truncated", "illegal"]
    for batch in batches:
        out = []
        for turns in batch.column("turns").to_pylist():
            seen, letters, wrong = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
            for turn in turns:
                text, said = turn["text"].rstrip(WHITE_SPACE), (turn["role"], turn["text"])
                fault = "blank" if not text else "duplicate" if said in seen else "truncated" if text[-1] not in ".!?" else None
                seen.add(said)
                letter = turn["role"][:1] if turn["role"][:1] in ("s", "u", "a") else "o"
                if fault:
                    wrong[fault] += 1
                    letter = letter.upper() if fault == "truncated" else "x"
                letters.append(letter)
            first = [turn["role"][:1] for turn in turns]
            numbers = {turn["turn"] for turn in turns} - {None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
            out.append(("".join(reversed(letters)), gaps, *wrong.values(), illegal))
        columns = zip(*out, strict=True) if out else [[]] * 6
        yield pa.record_batch([batch.column("conv"), *(pa.array(c, pa.int64() if k else pa.string()) for k, c in enumerate(columns))], names)


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    solved = cheapest_edits(signature for batch in batches for signature in batch.column("signature").to_pylist())
    while some := list(islice(solved, 1000)):
        yield pa.record_batch([pa.array(x) for x in zip(*some, strict=True)], ["own", "cost", "audit"])


def apply_edits(turns: list[dict], audit: str) -> list[dict]:
    """The repaired turns: each edit but an insertion takes the next turn."""
    out, left, state = [], iter(turns), START
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit == KEEP and state == START and turn["role"][:1] == "s":
            state = SYSTEM
        else:
            if edit != KEEP:
                turn = {"role": NAMES[NEEDED[state]], "text": turn["text"]}
            state = NEXT[state]
        out.append({"role": turn["role"], "text": turn["text"]})
    return out


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns = [apply_edits(*x) for x in zip(batch.column("turns").to_pylist(), batch.column("audit").to_pylist(), strict=True)]
        at = batch.schema.get_field_index("turns")
        yield batch.set_column(at, "turns", pa.array(turns, kind))


def repair_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row for each conversation: what was wrong, the cheapest edits, and the repaired ``turns``.

    Rows count in the order of their turn number (nulls first; equal ones by role and text). Their first
    fault counts: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at
    the end). ``gaps`` is how many turn numbers are missing, ``illegal`` how many neighbours' roles may not follow
    each other. ``audit`` has a letter for each edit: K keeps a row, R (2) gives it the role due, D (3) deletes it,
    I (2) inserts an empty turn. Blank and duplicate rows must go; a truncated one that stays costs 1.

    A null role or text counts as one space, all rows with a null ``conv_col`` are one conversation, and other
    columns are not read. A conversation is repaired as a whole, so it has to fit into a task's memory. Without rows
    there is no conversation.
    """
    fill = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    turns = F.struct(F.col(turn_col).cast("long").alias("turn"), fill(role_col).alias("role"), fill(text_col).alias("text"))
    whole = stored(rows.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(turns)).alias("turns")), "conversations")

    conv = f"conv {rows.schema[conv_col].dataType.simpleString()}"
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long"
    read = stored(whole.mapInArrow(_read, f"{conv}, signature string, {counts}"), "signatures")
    solved = read.select("signature").distinct().repartitionByRange("signature").sortWithinPartitions("signature")
    solved = solved.mapInArrow(_solve, "own string, cost long, audit string")
    edits = read.join(solved, F.col("signature") == F.col("own")).drop("signature", "own").withColumnRenamed("conv", "own_conv")
    due = whole.join(edits, F.col("conv").eqNullSafe(F.col("own_conv"))).drop("own_conv")
    out = due.mapInArrow(_repair, f"{conv}, turns array<{TURN}>, {counts}, cost long, audit string")
    return out.select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns")
