"""Toxicity scores from a string-kernel support vector machine.

Two words are similar when they share subsequences of four letters, where
each letter between them lowers the weight; so an insult keeps most of its
similarity when characters are put into it. Marks and digits inside a word
are left out, and single letters in a row count as one word.

Insults also come as one stem with many endings, so a word is compared as a
whole and by its beginnings, and its similarities are added up.

The machine is trained on sentences of labelled documents. Its landmarks are
the words and stems most tied to toxic labels; the Nystroem map turns kernel
values at the landmarks into coordinates, a sentence is the sum of its words,
and a document counts as its worst sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.llm.words import POSITION_FACTORS, find_words, mix, text_slices
from derivscreen.sources.tables import read_table

# Labelled documents used for training: at most this many, in the order of a hash of their id.
TRAINING_DOCUMENTS = 10_000
MAX_LANDMARKS = 32
MIN_LANDMARK_DOCUMENTS = 3
# A word tied to toxic labels differs from chance by this many standard deviations.
MIN_LANDMARK_DEVIATION = 4.0
# ... and by at least this share of the strongest word's deviation.
MIN_RELATIVE_DEVIATION = 0.3
LANDMARK_LETTERS = (4, 16)
# Lengths of the beginnings by which a longer word is also compared, in bytes.
STEM_LETTERS = range(4, 9)
SUBSEQUENCE = 4
GAP_WEIGHT = 0.8
# Kernel values are raised to this power, which keeps them a kernel and mutes chance similarity.
SHARPNESS = 2
# A word that has less than this share of a landmark's letters, in their order, counts as unlike it.
MIN_SHARED_LETTERS = 0.7
BLOCK_WORDS = 4096
# Longer words are read as overlapping windows.
WINDOW, WINDOW_STEP = 24, 12
# Words a task remembers before it starts afresh (16 bytes each).
REMEMBERED_WORDS = 2_000_000

FOLDED_LETTER = np.zeros(256, dtype=np.uint8)
FOLDED_LETTER[97:123] = FOLDED_LETTER[65:91] = np.arange(97, 123)
FOLDED_LETTER[128:] = np.arange(128, 256)
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?")] = True


@dataclass
class Tokens:
    """Letters of each word or window (one column each, padded with 0), with its text and sentence."""

    letters: np.ndarray
    text_of: np.ndarray
    sentence_of: np.ndarray


def find_tokens(texts: pa.Array) -> Tokens:
    """Words of four letters or more of a slice of texts."""
    words = find_words(texts)
    n = len(words.starts)
    folded = FOLDED_LETTER[words.data]
    before = np.concatenate([[0], np.cumsum(folded > 0)])
    starts, ends = before[words.starts], before[words.ends]
    text_of = np.repeat(np.arange(len(texts)), words.counts)
    lines = np.cumsum(words.data == 10)[words.starts] if n else np.zeros(0, np.int64)
    begins = np.ones(n, dtype=bool)
    begins[1:] = _SENTENCE_END[words.data[words.ends[:-1] - 1]] | (np.diff(lines) > 0) | (np.diff(text_of) > 0)
    sentence_of = np.cumsum(begins) - 1

    single = ends - starts == 1
    joined = np.zeros(n, dtype=bool)
    joined[1:] = single[1:] & single[:-1] & (text_of[1:] == text_of[:-1])
    heads = np.flatnonzero(~joined)
    tails = np.append(heads[1:], n) - 1
    starts, sizes = starts[heads], ends[tails] - starts[heads]
    long_enough = sizes >= SUBSEQUENCE
    heads, starts, sizes = heads[long_enough], starts[long_enough], sizes[long_enough]

    windows = np.maximum(1, -(-(sizes - (WINDOW - WINDOW_STEP)) // WINDOW_STEP))
    part = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(starts, windows) + part * WINDOW_STEP
    sizes = np.minimum(np.repeat(sizes, windows) - part * WINDOW_STEP, WINDOW)
    heads = np.repeat(heads, windows)
    kept = np.append(folded[folded > 0], np.zeros(WINDOW, np.uint8))
    letters = np.zeros((WINDOW, len(starts)), dtype=np.uint8)
    for k in range(WINDOW):
        letters[k] = np.where(sizes > k, kept[starts + k], 0)
    return Tokens(letters, text_of[heads], sentence_of[heads])


def token_keys(letters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each column of letters."""
    packed = np.ascontiguousarray(letters.T).view(np.uint64)
    return mix((mix(packed) * POSITION_FACTORS[: packed.shape[1]]).sum(axis=1, dtype=np.uint64))


def subsequence_kernel(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Gap-weighted count of common subsequences of ``SUBSEQUENCE`` letters, per column of ``s`` and ``t``.

    ``t`` may have one column, which is then compared with every column of ``s``.
    """
    n, gap = s.shape[1], np.float32(GAP_WEIGHT)
    # above[i][b]: weight of common subsequences of i + 1 letters that end before this row and at or before b.
    above = np.zeros((SUBSEQUENCE - 1, len(t) + 1, n), dtype=np.float32)
    total = np.zeros(n, dtype=np.float32)
    for a in range(len(s)):
        if not s[a].any():
            break
        match = (s[a] == t) & (t > 0)
        row = np.zeros_like(above)
        for b in np.flatnonzero(t.any(axis=1)):
            hit = match[b] * (gap * gap)
            total += hit * above[-1, b]
            row[0, b + 1] = hit
            row[1:, b + 1] = hit * above[:-1, b]
            row[:, b + 1] += gap * (above[:, b + 1] + row[:, b]) - gap * gap * above[:, b]
        above = row
    return total


def common_letters(words: np.ndarray, landmark: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each column of ``words`` with a landmark of up to 16 letters."""
    masks = np.zeros(256, dtype=np.uint16)
    for k, letter in enumerate(landmark):
        masks[letter] |= np.uint16(1 << k)
    masks[0] = 0
    state = np.full(words.shape[1], 0xFFFF, dtype=np.uint16)
    for row in words:
        shared = state & masks[row]
        state = (state + shared) | (state - shared)
    return np.bitwise_count(~state & np.uint16((1 << len(landmark)) - 1))


def _blocks(sizes: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, int]]:
    """Cut columns into blocks of like size, each with its largest size."""
    order = np.argsort(sizes, kind="stable")
    for at in range(0, len(order), length):
        block = order[at : at + length]
        yield block, int(sizes[block[-1]])


def _kernels(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """``subsequence_kernel`` column by column, in blocks that fit the processor's cache."""
    out = np.zeros(s.shape[1], dtype=np.float32)
    for block, size in _blocks(np.count_nonzero(s, axis=0), BLOCK_WORDS):
        out[block] = subsequence_kernel(s[:size, block], t[:, block])
    return out


def landmark_similarity(words: np.ndarray, landmarks: list[bytes]) -> np.ndarray:
    """Normalised kernel of each column of ``words`` with each landmark (words x landmarks)."""
    out = np.zeros((words.shape[1], len(landmarks)), dtype=np.float32)
    columns = np.zeros((LANDMARK_LETTERS[1], len(landmarks)), dtype=np.uint8)
    near = np.zeros(out.shape, dtype=bool)
    for k, landmark in enumerate(landmarks):
        columns[: len(landmark), k] = np.frombuffer(landmark, dtype=np.uint8)
    for block, size in _blocks(np.count_nonzero(words, axis=0), 8 * BLOCK_WORDS):
        letters = words[:size, block]
        for k, landmark in enumerate(landmarks):
            enough = max(SUBSEQUENCE, int(np.ceil(MIN_SHARED_LETTERS * len(landmark))))
            near[block, k] = common_letters(letters, np.frombuffer(landmark, dtype=np.uint8)) >= enough
    word, k = np.nonzero(near)
    if len(word):
        compared = np.flatnonzero(near.any(axis=1))
        own = np.zeros(len(out), dtype=np.float32)
        own[compared] = _kernels(words[:, compared], words[:, compared])
        value = _kernels(words[:, word], columns[:, k])
        out[word, k] = (value / np.sqrt(own[word] * _kernels(columns, columns)[k])) ** SHARPNESS
    return out


def word_similarity(words: np.ndarray, landmarks: list[bytes]) -> np.ndarray:
    """Similarity of each column of ``words`` to each landmark, summed over the word and its stems."""
    parts, owners = [words], [np.arange(words.shape[1])]
    for size in STEM_LETTERS:
        longer = np.flatnonzero(words[size])
        stems = words[:, longer]
        stems[size:] = 0
        parts.append(stems)
        owners.append(longer)
    letters, owner = np.concatenate(parts, axis=1), np.concatenate(owners)
    _, first, place = np.unique(token_keys(letters), return_index=True, return_inverse=True)
    similar = landmark_similarity(letters[:, first], landmarks)
    near = similar.any(axis=1)[place]
    out = np.zeros((words.shape[1], len(landmarks)), dtype=np.float32)
    np.add.at(out, owner[near], similar[place[near]])
    return out


@dataclass
class ToxicityModel:
    """Weight of a word's similarity to each landmark, and the bias of a sentence."""

    landmarks: list[bytes]
    weights: np.ndarray
    bias: float


class TextScorer:
    """Scores texts in one task; each distinct word is compared with the landmarks once."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._keys, self._values = np.zeros(0, np.uint64), np.zeros(0, np.float32)

    def _word_values(self, letters: np.ndarray) -> np.ndarray:
        keys = token_keys(letters)
        distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED_WORDS:
            self._keys, self._values = self._keys[:0], self._values[:0]
        new = ~np.isin(distinct, self._keys, assume_unique=True)
        if new.any():
            values = word_similarity(letters[:, first[new]], self._model.landmarks) @ self._model.weights
            all_keys = np.concatenate([self._keys, distinct[new]])
            order = np.argsort(all_keys)
            self._keys = all_keys[order]
            self._values = np.concatenate([self._values, values.astype(np.float32)])[order]
        return self._values[np.searchsorted(self._keys, distinct)][place]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability-like score of each text: the logistic of its worst sentence's margin."""
        margin = np.zeros(len(texts))
        if self._model.landmarks:
            tokens = find_tokens(texts)
            if len(tokens.text_of):
                sentences, first, place = np.unique(tokens.sentence_of, return_index=True, return_inverse=True)
                sums = np.bincount(place, self._word_values(tokens.letters), len(sentences))
                np.maximum.at(margin, tokens.text_of[first], sums)
        return 1 / (1 + np.exp(-4 * (margin + self._model.bias)))


def toxic_words(sample: DataFrame) -> list[bytes]:
    """Words and stems most tied to toxic labels among ``sample(text, toxic)``; at most ``MAX_LANDMARKS``."""
    low, high = LANDMARK_LETTERS
    words = F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", ""), r"\s+"))
    stems = F.transform(words, lambda word: F.array(word, *(F.left(word, F.lit(k)) for k in STEM_LETTERS)))
    counts = sample.groupBy().agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
    share = (F.col("in1") + F.col("in0")) / (F.col("n1") + F.col("n0"))
    spread = F.sqrt(share * (1 - share) * (1 / F.col("n1") + 1 / F.col("n0")))
    rows = (
        sample.select("toxic", F.explode(F.array_distinct(F.flatten(stems))).alias("word"))
        .where(F.octet_length("word").between(low, high))
        .groupBy("word")
        .agg(F.sum("toxic").alias("in1"), F.sum(1 - F.col("toxic")).alias("in0"))
        .where(F.col("in1") >= MIN_LANDMARK_DOCUMENTS)
        .crossJoin(F.broadcast(counts))  # one row
        .where("n1 > 0 and n0 > 0")
        .withColumn("deviation", F.try_divide(F.col("in1") / F.col("n1") - F.col("in0") / F.col("n0"), spread))
        .where(F.col("deviation") >= MIN_LANDMARK_DEVIATION)
        .orderBy(F.desc("deviation"), F.desc(F.length("word")), "word")
        .limit(20 * MAX_LANDMARKS)
        .collect()
    )
    chosen: dict[str, float] = {}
    for row in rows:
        if row.deviation < MIN_RELATIVE_DEVIATION * rows[0].deviation:
            break
        # A longer form adds nothing to a stem that marks toxic documents as surely.
        share = row.in1 / (row.in1 + row.in0)
        implied = any(
            (row.word.startswith(word) or word.startswith(row.word)) and known >= share - 0.05
            for word, known in chosen.items()
        )
        if len(chosen) < MAX_LANDMARKS and not implied:
            chosen[row.word] = share
    return [word.encode() for word in chosen]


def _sentence_features(landmarks: list[bytes]):
    """Per labelled text, the features of the sentence most similar to the landmarks."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(0)):
                out = np.zeros((len(texts), len(landmarks)))
                tokens = find_tokens(texts)
                if len(tokens.text_of):
                    similar = word_similarity(tokens.letters, landmarks)
                    sentences, first, place = np.unique(tokens.sentence_of, return_index=True, return_inverse=True)
                    sums = np.zeros((len(sentences), len(landmarks)))
                    near = np.flatnonzero(similar.any(axis=1))
                    np.add.at(sums, place[near], similar[near])
                    worst = np.lexsort((sums.sum(axis=1), tokens.text_of[first]))
                    out[tokens.text_of[first][worst]] = sums[worst]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[at : at + len(texts)], pa.array(list(out), pa.list_(pa.float64()))],
                    ["toxic", "features"],
                )
                at += len(texts)

    return features


def fit_margin(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    sign = 2.0 * y - 1
    shrink = np.diag(np.append(np.full(x.shape[1] - 1, penalty), 1e-6))
    weights = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return 0.5 * w @ shrink @ w + np.square(np.maximum(0, 1 - sign * (x @ w))).sum()

    for _ in range(50):
        inside = sign * (x @ weights) < 1
        near = x[inside]
        gradient = shrink @ weights - 2 * near.T @ (sign[inside] - near @ weights)
        step = np.linalg.solve(shrink + 2 * near.T @ near + 1e-9 * np.eye(len(weights)), gradient)
        size = 1.0
        while loss(weights - size * step) > loss(weights) and size > 1e-6:
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``max_documents`` rows of ``labels(doc_id, toxic)`` and their texts.

    Without toxic or without clean labels, or when no word is tied to them,
    the model has no landmarks and gives every text the same low score.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    # At most max_documents pairs of numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    landmarks = toxic_words(sample)
    if not landmarks:
        return ToxicityModel([], np.zeros(0), -1.0)
    rows = sample.mapInArrow(_sentence_features(landmarks), "toxic int, features array<double>").toPandas()
    x, y = np.array(rows["features"].tolist()), rows["toxic"].to_numpy()
    padded = np.zeros((WINDOW, len(landmarks)), dtype=np.uint8)
    for k, landmark in enumerate(landmarks):
        padded[: len(landmark), k] = np.frombuffer(landmark, dtype=np.uint8)
    values, vectors = np.linalg.eigh(landmark_similarity(padded, landmarks).astype(float))
    kept = values > 1e-6
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    weights = fit_margin(x @ nystroem, y)
    return ToxicityModel(landmarks, nystroem @ weights[:-1], float(weights[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every text; null and empty texts score as a sentence without similar words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(model)
        for batch in batches:
            scores = [scorer.scores(texts) for texts in text_slices(batch.column(1), 2 << 20)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` whose text scores under one half, with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(model)
        for batch in batches:
            scores = [scorer.scores(texts) for texts in text_slices(batch.column(place), 2 << 20)]
            yield batch.filter(pa.array(np.concatenate(scores or [np.zeros(0)]) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: Column | str) -> Column:
    """One document in five is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id"))
    return toxicity_scores(docs, train(docs, labels)).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
