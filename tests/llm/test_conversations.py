"""Repair of conversations against a plain dynamic program over whole strings. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from derivscreen.llm import conversations

SCHEMA = "note string, conv_id long, turn long, role string, text string, partition int"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Counts, cost, edits and digest of one conversation given as ordered (turn, role, text)."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    # Per state the cheapest way to finish: cost, letters, repaired lines. An insertion is worth it three times at most.
    finish = {"": (0, "", ()), "a": (0, "", ()), "u": (3, "I", ("assistant:",)), "s": (6, "II", ("user:", "assistant:"))}
    for (_, role, text), fault in zip(reversed(rows), reversed(faults), strict=True):
        best = {}
        for state in finish:
            cost, letters, lines = finish[state]
            ways = [(cost + 4, "D" + letters, lines)]
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                to = FOLLOWS[state]
                cost, letters, lines = finish[to]
                ways.append((cost + 3 + extra, "R" + letters, (f"{NAMES[to]}:{text}", *lines)))
                kept = role[:1]
                if kept == to or (kept == "s" and state == ""):
                    cost, letters, lines = finish[kept]
                    ways.append((cost + extra, "K" + letters, (f"{role}:{text}", *lines)))
            best[state] = min(ways)
        for _ in range(3):
            inserted = {}
            for state, way in best.items():
                cost, letters, lines = best[FOLLOWS[state]]
                inserted[state] = min(way, (cost + 3, "I" + letters, (NAMES[FOLLOWS[state]] + ":", *lines)))
            best = inserted
        finish = best
    cost, letters, lines = finish[""]
    turns = [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost,
        letters,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "so", "", " \n", "well.  ", "é?", "x" * 40 + ".", "x" * 40 + "!"]
    roles = ["system", "user", "assistant", "tool", "", None, "user", "assistant"]
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 9)):
            number = None if rng.random() < 0.05 else turn + rng.choice([0, 0, 0, 1, 3])
            rows.append((conv, number, rng.choice(roles), rng.choice([*texts, None, f"turn {turn}."])))
    rows += rng.sample(rows, 30)
    # One conversation of very many turns, one with a very long run of equal symbols, one without an id.
    rows += [(1000, k, ("user", "assistant")[rng.random() < 0.5], f"t{k % 900}" + rng.choice(". ")) for k in range(4000)]
    rows += [(1001, k, "user", f"t{k}.") for k in range(3000)]
    rows += [(None, 1, "user", "a long one. " * 100_000), (None, 2, "assistant", "Fine.")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("partitions", [1, 13])
def test_repairs_equal_a_plain_dynamic_program(spark, partitions):
    rows = made_up_conversations()
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for turns in expected.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    table = spark.createDataFrame([("extra", *row, 7) for row in rows], SCHEMA).repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small partitions apart
    try:
        found = conversations.repair_conversations(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert len(found) == len(expected)
    for row in found:
        assert tuple(row)[1:] == plain_repair(expected[row.conv_id]), row.conv_id
        symbols = re.sub("D", "", row.audit)
        assert len(symbols) != 1


def test_empty_table_gives_no_repairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_conversations(empty).collect() == []
