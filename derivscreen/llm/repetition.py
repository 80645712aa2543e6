"""Repetition inside documents, from suffix arrays over their words.

The suffixes of a text's word sequence are sorted by prefix doubling; the
longest common prefix of neighbours gives, for each word, the longest passage
starting there that occurs again. The union of these passages is the repeated
part of the text. Many texts are sorted together as one array, in which
suffixes of different texts never compare equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.llm.words import IS_SPACE, Words, find_words, text_slices, word_hashes
from derivscreen.sources.tables import read_table

# A passage counts as repeated from this many words.
MIN_REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_WORDS_PERCENT = 20
# Limits of the suffix-array rule: share of characters in repeated passages, longest repeated passage.
MAX_REPEATED_CHARS_PERCENT = 20
MAX_REPEAT_WORDS = 100
# Pairs of words that are compared in one step; bounds its memory.
COMPARED_AT_ONCE = 1 << 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE_SPACE = " \t\x0b\x0c\r"


def sort_suffixes(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all suffixes by their first word, and by all their words (these are unique).

    ``words`` are equal where two words are, ``text_of`` (ascending) names each word's text.
    """
    n = len(words)
    order = np.lexsort((words, text_of))
    new = np.ones(n, dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
    symbols = np.empty(n, dtype=np.int64)
    symbols[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank, step = symbols.copy(), 1
    tied = order[~(new & np.append(new[1:], True))]
    while len(tied):
        after = np.minimum(tied + step, n - 1)
        inside = (tied + step < n) & (text_of[after] == text_of[tied])
        follow = np.where(inside, rank[after], -1)
        sort = np.lexsort((follow, rank[tied]))
        tied, follow, group = tied[sort], follow[sort], rank[tied][sort]
        index = np.arange(len(tied))
        first_of_group = np.ones(len(tied), dtype=bool)
        first_of_group[1:] = group[1:] != group[:-1]
        new = first_of_group.copy()
        new[1:] |= follow[1:] != follow[:-1]
        offset = np.maximum.accumulate(np.where(new, index, 0)) - np.maximum.accumulate(np.where(first_of_group, index, 0))
        rank[tied] = group + offset
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2
    return symbols, rank


def common_prefixes(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` (never the same one) share from their start."""
    n = len(symbols)
    closed = np.append(symbols, -1)
    common = np.zeros(len(a), dtype=np.int64)
    alike, width = np.arange(len(a)), 1
    while len(alike):
        still = []
        for part in np.array_split(alike, len(alike) * width // COMPARED_AT_ONCE + 1):
            at = common[part][:, None] + np.arange(width)
            same = closed[np.minimum(a[part][:, None] + at, n)] == closed[np.minimum(b[part][:, None] + at, n)]
            whole = same.all(axis=1)
            common[part] += np.where(whole, width, same.argmin(axis=1))
            still.append(part[whole])
        alike, width = np.concatenate(still), 2 * width
    return common


def longest_repeats(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Per word, the length in words of the longest passage starting there that occurs again in its text.

    A suffix and its neighbour in the order share one word less than the
    suffixes one word earlier do, if the words before both are equal. So only
    the other pairs are compared; their common prefixes add up to about
    n log n words at most, and memory stays in proportion to the words.
    """
    n = len(words)
    symbols, rank = sort_suffixes(words, text_of)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]

    starts_text = np.ones(n, dtype=bool)
    starts_text[1:] = text_of[1:] != text_of[:-1]
    follows = ~starts_text & (before >= 0) & ~starts_text[before] & (text_of[before] == text_of)
    earlier = np.roll(symbols, 1)
    follows &= earlier == earlier[before]
    compared = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(n, dtype=np.int64)
    shared[compared] = common_prefixes(symbols, compared, before[compared])
    source = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    shared = shared[source] - (np.arange(n) - source)

    out = shared.copy()
    out[suffixes[:-1]] = np.maximum(shared[suffixes[:-1]], shared[suffixes[1:]])
    return out


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def repetition_of(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text of a slice, as named in ``SCHEMA``."""
    words: Words = find_words(texts)
    n_words, n = words.counts, len(words.starts)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    repeats = longest_repeats(word_hashes(words, fold_case=False), text_of) if n else np.zeros(0, np.int64)
    long_enough = np.where(repeats >= MIN_REPEAT_WORDS, repeats, 0)
    covered = np.maximum.accumulate(np.arange(n) + long_enough) > np.arange(n) if n else np.zeros(0, bool)
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, text_of, long_enough)

    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets - offsets[0]
    characters = np.concatenate([[0], np.cumsum(((words.data & 0xC0) != 0x80) & ~IS_SPACE[words.data])])
    in_word = characters[words.ends] - characters[words.starts]
    dup_lines = []
    for text in texts.to_pylist():
        lines = [line for line in text.split("\n") if line.strip(_LINE_SPACE)] if "\n" in text else []
        dup_lines.append(len(lines) - len(set(lines)))
    return {
        "n_words": n_words,
        "word_chars": np.diff(characters[offsets]),
        "n_symbols": _per_text(_SYMBOL[words.data], offsets),
        "n_dup_lines": np.array(dup_lines, dtype=np.int64),
        "n_repeat_words": _per_text(covered, words.firsts),
        "repeat_chars": _per_text(in_word * covered, words.firsts),
        "longest_repeat": longest,
    }


SCHEMA = (
    "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, repeat_chars long, longest_repeat long"
)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(1)):
            columns = {name: pa.array(values, pa.int64()) for name, values in repetition_of(texts).items()}
            yield pa.RecordBatch.from_pydict({"id": batch.column(0)[at : at + len(texts)], **columns})
            at += len(texts)


def repetition_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size, symbols, repeated lines and repeated passages of every text.

    ``n_repeat_words`` and ``repeat_chars`` measure the union of all passages
    of five or more words that occur twice or more in the text, first
    occurrence included; ``longest_repeat`` is the longest of them. All are 0
    for null texts and texts without words.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_measure, SCHEMA)


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass: long enough, and not made of repeated passages."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS_PERCENT * F.col("n_words")
    )
    clean = (100 * F.col("repeat_chars") <= MAX_REPEATED_CHARS_PERCENT * F.col("word_chars")) & (
        F.col("longest_repeat") <= MAX_REPEAT_WORDS
    )
    return repetition_counts(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "repeat_chars",
        "longest_repeat",
        failed.alias("base_failed"),
        (~failed & clean).alias("kept"),
    )
