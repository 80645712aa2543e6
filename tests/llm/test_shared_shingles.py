"""Similarity join on shingles against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from derivscreen.llm import shared_shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "node string, doc_id long, text string, size string"


def plain_components(rows, percent):
    """(id, set size, smallest id reachable) of every row."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    parts = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = parts[a], parts[b]
                parts = [new if part == old else part for part in parts]
    smallest = {}
    for part, (doc_id, _) in zip(parts, rows, strict=True):
        known = [i for i in (smallest.get(part), doc_id) if i is not None]
        smallest[part] = min(known) if known else None
    return sorted(((i, len(s), smallest[p]) for (i, _), s, p in zip(rows, sets, parts, strict=True)), key=str)


def edited(rng, words, edits, word="x"):
    words = words.copy()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"{word}{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    passage = [f"p{k}" for k in range(60)]
    rows = []
    for family in range(6):
        base = [f"f{family}.{rng.randrange(500)}" for _ in range(rng.choice([30, 90, 200]))] + passage
        rows += [edited(rng, base, rng.randrange(5)) for _ in range(40)]
        # Chains: each text differs a little from the one before.
        chain = base
        for _ in range(12):
            chain = edited(rng, chain, 1, "y").split()
            rows.append(" ".join(chain))
    rows += [" ".join(passage), " ".join(passage).upper(), "one two", "ONE  two", "one three", "one", "É é", "é É"]
    rows += [None, "", " \n", "a b c " * 40_000, "a b c " * 30_000]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    # Rows without an id or with one that another row has.
    rows += [(None, rows[5][1]), (None, "alone without an id"), (None, None), (3, rows[9][1]), (4, rows[4][1])]
    table = spark.createDataFrame([("c", *row, "d") for row in rows], SCHEMA).repartition(5)
    for percent in (90, 75):
        found = shared_shingles.linked_documents(table, percent).collect()
        assert sorted((tuple(row) for row in found), key=str) == plain_components(rows, percent)


def test_empty_table_has_no_components(spark):
    assert shared_shingles.linked_documents(spark.createDataFrame([], SCHEMA)).collect() == []
