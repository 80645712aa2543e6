"""Confirming which sets of shingles are similar, without moving sets that cannot be.

Sets are NumPy arrays of distinct 64-bit numbers. Each has a name made of its
members, a size, and a small bitmap from which many pairs can be ruled out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derivscreen.llm.stored import stored
from derivscreen.llm.words import text_slices

# A set's bitmap says for each bit whether an odd number of shingles falls on it. It has so many 64-bit numbers at
# least, and doubles with the set, so that it holds half a bit a shingle or more.
MARK_NUMBERS = 16
SHINGLES_PER_NUMBER = 128


def as_lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(values), pa.int64()))


def number_sums(ordered: np.ndarray) -> np.ndarray:
    mixed = ordered.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return np.array([mixed.sum(dtype=np.uint64), (mixed * (mixed >> np.uint64(17))).sum(dtype=np.uint64)])


def set_name(ordered: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    return number_sums(ordered).tobytes()


def parity_marks(ordered: np.ndarray) -> np.ndarray:
    numbers = MARK_NUMBERS
    while numbers * SHINGLES_PER_NUMBER < len(ordered):
        numbers *= 2
    return np.packbits(np.bincount(ordered % (64 * numbers), minlength=64 * numbers) % 2).view(np.int64)


def _folded(marks: str, numbers: Column) -> Column:
    """A bitmap of half the size, as the set would have it."""
    halves = F.slice(marks, F.lit(1), numbers), F.slice(marks, numbers + 1, numbers)
    return F.when(F.size(marks) > numbers, F.zip_with(*halves, lambda one, other: one.bitwiseXOR(other))).otherwise(F.col(marks))


def marks_allow(min_percent: int) -> Column:
    """False only where sizes and bitmaps prove two sets too different: under a differing bit lies a shingle of only one.

    The sizes must differ by less than a factor of two, so that one bitmap is twice as long as the other at most.
    """
    small, large = F.least("l.size", "r.size"), F.greatest("l.size", "r.size")
    numbers = F.least(F.size("l.marks"), F.size("r.marks"))
    bits = F.zip_with(
        _folded("l.marks", numbers), _folded("r.marks", numbers), lambda one, other: F.bit_count(one.bitwiseXOR(other))
    )
    apart = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return F.when(
        100 * small >= min_percent * large, 100 * (small + large - apart) >= min_percent * (small + large + apart)
    ).otherwise(False)


def ordered_pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _named_sets(
    sets_of: Callable[[pa.Array], list[np.ndarray]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                sets = [s for s in sets_of(texts) if len(s)]
                if sets:
                    names = pa.array([set_name(s) for s in sets], pa.binary())
                    yield pa.RecordBatch.from_arrays([names, as_lists(sets)], ["node", "shingles"])

    return named


def similar_pairs(
    pairs: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    sets_of: Callable[[pa.Array], list[np.ndarray]],
    min_percent: int,
) -> DataFrame:
    """Those of ``pairs(a, b)`` whose whole sets have a Jaccard similarity of ``min_percent`` percent.

    ``sets(node, doc_id)`` names a row of ``texts(doc_id, text)`` for every
    set; only the texts of sets in ``pairs`` are read again.
    """
    pairs = stored(pairs, "candidate-pairs")
    involved = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    named = stored(sets.select("node", "doc_id").join(involved, "node"), "involved-sets")
    ids = named.select(F.col("doc_id").alias("id")).distinct()
    # Other rows may share such an id, hence the second look at the sets themselves.
    chosen = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    whole = chosen.mapInArrow(_named_sets(sets_of), "node binary, shingles array<long>")
    whole = stored(whole.join(named.select("node"), "node", "left_semi").dropDuplicates(["node"]), "whole-sets")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    found = (
        pairs.join(whole.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(whole.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= min_percent * union)
    )
    return stored(found.select("a", "b"), "links")


def with_smallest_ids(rows: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the component, of every row."""
    named = sets.select("node", "doc_id").join(labels, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = named.join(smallest, "component").select("node", "smallest")
    component = F.when(F.isnull("node"), F.col("doc_id")).otherwise(F.col("smallest"))
    return (
        rows.select("doc_id", "n_shingles", "node")
        .join(named, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
    )
