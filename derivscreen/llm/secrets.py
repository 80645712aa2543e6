"""Secrets in texts: fixed patterns, and formats learnt from the credentials that these find.

Credentials found by the patterns in any document are the labelled
examples of a format. Their prefix tree is turned into a probabilistic
automaton by merging states whose frequencies of ending and of going on with
each character are compatible. Every other string of 16 or more characters
that credentials may have is then scored by how much likelier a format is than
ordinary text, which writes words, words in capitals, and numbers.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.llm.words import text_slices
from derivscreen.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

# A format is learnt from up to this many distinct credentials.
SAMPLE_CREDENTIALS = 1_000
# Merging accepts differences that chance explains with this probability.
MERGE_LEVEL = 0.05
# Bits per character by which a format must beat ordinary text.
MIN_ADVANTAGE = 1.0
# Probability of a step that no example took.
UNSEEN = 1e-4


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the fixed patterns, leftmost and non-overlapping per kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


class FormatAutomaton:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: list[str], level: float = MERGE_LEVEL):
        self.visits, self.ends = [0], [0]
        self.steps: list[dict[str, int]] = [{}]
        self.taken: list[Counter[str]] = [Counter()]
        self._spread = math.sqrt(0.5 * math.log(2 / level))
        for example in sorted(examples):
            self._add(example)
        self._merge_states()

    def _add(self, example: str) -> None:
        state = 0
        self.visits[0] += 1
        for character in example:
            self.taken[state][character] += 1
            if character not in self.steps[state]:
                self.steps[state][character] = len(self.visits)
                self.visits.append(0)
                self.ends.append(0)
                self.steps.append({})
                self.taken.append(Counter())
            state = self.steps[state][character]
            self.visits[state] += 1
        self.ends[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states, and the states that both lead to, differ by no more than chance."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            limit = self._spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > limit:
                return False
            for character in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a][character] / n - self.taken[b][character] / m) > limit:
                    return False
            pairs += [(self.steps[a][c], child) for c, child in self.steps[b].items() if c in self.steps[a]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a tree of states to the state that replaces its root."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            self.taken[a].update(self.taken[b])
            for character, child in self.steps[b].items():
                if character in self.steps[a]:
                    pairs.append((self.steps[a][character], child))
                else:
                    self.steps[a][character] = child

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            known = set(settled)
            open_steps = [
                (self.visits[child], -child, state, character)
                for state in settled
                for character, child in self.steps[state].items()
                if child not in known
            ]
            if not open_steps:
                return
            _, child, state, character = max(open_steps)
            twin = next((s for s in settled if self._alike(s, -child)), None)
            if twin is None:
                settled.append(-child)
            else:
                self.steps[state][character] = twin
                self._fold(twin, -child)

    def bits(self, text: str) -> float:
        """Bits needed to produce ``text``; fewer means likelier."""
        state, total = 0, 0.0
        for character in text:
            share = self.taken[state][character] / self.visits[state]
            total -= math.log2(max(share, UNSEEN))
            state = self.steps[state].get(character, 0)
        return total - math.log2(max(self.ends[state] / self.visits[state], UNSEEN))


class SecretFinder:
    """Fixed patterns and learnt formats, as one function of a text."""

    def __init__(self, examples: dict[str, list[str]], ordinary: dict[str, int]):
        self.formats = [FormatAutomaton(strings) for strings in examples.values() if strings]
        total = sum(ordinary.values()) + 1
        self._ordinary = {character: -math.log2(n / total) for character, n in ordinary.items()}
        self._rare = -math.log2(1 / total)

    def _ordinary_bits(self, candidate: str) -> float:
        """Bits that ordinary text needs for a string, written in the cheapest way."""
        ways = [candidate]
        if candidate.isupper():
            ways.append(candidate.lower())
        bits = [sum(self._ordinary.get(character, self._rare) for character in way) for way in ways]
        if candidate.upper() == candidate.lower():
            bits.append(len(candidate) * math.log2(10))
        return min(bits)

    def advantage(self, candidate: str) -> float:
        """Bits per character by which the likeliest format beats ordinary text."""
        if not self.formats:
            return -math.inf
        likeliest = min(form.bits(candidate) for form in self.formats)
        return (self._ordinary_bits(candidate) - likeliest) / len(candidate)

    def spans(self, text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """Spans of the fixed patterns, and those of learnt formats outside them."""
        base = base_spans(text)
        added = [
            (m.start(), m.end(), "format")
            for m in CANDIDATE.finditer(text)
            if not any(start < m.end() and m.start() < end for start, end, _ in base)
            and self.advantage(m[0]) >= MIN_ADVANTAGE
        ]
        return base, added


def span_list(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` by start, then kind in the order of ``KINDS``, joined by commas."""
    ordered = sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Credentials by kind, and how often each ASCII character stands in the texts (kind "text")."""
    for batch in batches:
        found: Counter[tuple[str, str]] = Counter()
        characters = np.zeros(128, np.int64)
        for texts in text_slices(batch.column(0)):
            for text in texts.to_pylist():
                for start, end, kind in base_spans(text):
                    found[kind, ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]] += 1
                characters += np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)[:128]
        found.update({("text", chr(k)): int(characters[k]) for k in np.flatnonzero(characters)})
        yield pa.RecordBatch.from_pydict(
            {
                "kind": pa.array([kind for kind, _ in found], pa.string()),
                "value": pa.array([value for _, value in found], pa.string()),
                "n": pa.array(list(found.values()), pa.int64()),
            }
        )


def learn_formats(docs: DataFrame) -> SecretFinder:
    """Learn from all documents, and from up to ``SAMPLE_CREDENTIALS`` of the distinct credentials of each kind."""
    found = (
        docs.select("text")
        .mapInArrow(_examples, "kind string, value string, n long")
        .groupBy("kind", "value")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    examples = {
        kind: [
            row.value
            for row in found.where(F.col("kind") == kind).orderBy(F.xxhash64("value")).limit(SAMPLE_CREDENTIALS).collect()
        ]
        for kind in KINDS[:3]
    }
    ordinary = {row.value: row.n for row in found.where("kind = 'text'").collect()}  # at most 128 characters
    return SecretFinder(examples, ordinary)


SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_format long"


def find_secrets(docs: DataFrame, finder: SecretFinder) -> DataFrame:
    """Spans of every text in code points, end exclusive; null texts count as empty and have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in text_slices(batch.column(1)):
                for text in texts.to_pylist():
                    base, added = finder.spans(text)
                    kinds = Counter(kind for _, _, kind in base)
                    digest = hashlib.sha256(span_list(base).encode()).hexdigest()
                    rows.append((*(kinds[kind] for kind in KINDS[:3]), digest, span_list(base + added), len(added)))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, types, strict=True))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, SCHEMA)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return find_secrets(docs, learn_formats(docs))
