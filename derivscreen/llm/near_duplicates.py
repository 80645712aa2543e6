"""Near-duplicate documents by min-max hashing.

A document's set is its distinct five-word shingles (case of A-Z ignored; a
shorter text is one shingle). Two documents are linked when their sets have
a Jaccard similarity of at least 0.85 (or another threshold that the caller
names), and a document's component holds everything reachable over links.

Method. Each of 144 permutations of the hashed shingles gives two signature
values, its minimum and its maximum, so 288 values cost 144 hash evaluations.
Bands of several values each put documents into buckets. They are as long as
they can be while a pair at exactly the threshold shares no bucket with a
probability of about 1e-5 at most: thirty-six bands of eight values for 0.85,
forty-eight of six for 0.8. Pairs that share a common passage (0.3) rarely meet.
Documents with equal sets are folded into one first.

Components need no list of all links. First every member of a bucket is
compared with one leader, over a few bands and then over all: a family of
thousands of copies costs one comparison each and is one component by then.
Buckets that still hold several components give all pairs between them, except
those that bitmaps of their sets prove too different, and these are compared.
So every pair that shares a bucket has been compared, ruled out or joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.llm.graph import connected_components
from derivscreen.llm.set_links import (
    as_lists,
    marks_allow,
    ordered_pair,
    parity_marks,
    set_name,
    similar_pairs,
    with_smallest_ids,
)
from derivscreen.llm.stored import stored
from derivscreen.llm.words import find_words, shingle_hashes, text_slices, word_hashes
from derivscreen.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 85
PERMUTATIONS = 144
# Probability with which a pair at the threshold may share no bucket.
MAX_MISSED = 1.1e-5
# Bands of the first look at the buckets; the later ones read all bands.
FIRST_BANDS = 4

_random = np.random.default_rng(7)
PERMUTATION_FACTORS = _random.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
BAND_FACTORS = _random.integers(1, 2**63, 2 * PERMUTATIONS, dtype=np.uint64) | np.uint64(1)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, node binary, marks array<long>, bands array<long>"


def band_count(min_percent: int) -> int:
    """The fewest equal bands of a signature that miss hardly any pair of ``min_percent`` percent similarity."""
    values = 2 * PERMUTATIONS
    counts = [n for n in range(1, values + 1) if values % n == 0]
    return next((n for n in counts if (1 - (min_percent / 100) ** (values // n)) ** n <= MAX_MISSED), values)


def min_max_signature(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Minimum and maximum of each text's shingles under every permutation (texts x 2 * permutations)."""
    out = np.empty((2 * PERMUTATIONS, len(firsts)), dtype=np.uint64)
    for k, factor in enumerate(PERMUTATION_FACTORS):
        permuted = shingles * factor
        out[k] = np.minimum.reduceat(permuted, firsts)
        out[PERMUTATIONS + k] = np.maximum.reduceat(permuted, firsts)
    return out.T


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket key per text and band; value ``k`` belongs to band ``k`` modulo the band count."""
    values = signature.reshape(len(signature), -1, bands)
    keys = (values * BAND_FACTORS[None, : values.shape[1], None]).sum(axis=1, dtype=np.uint64)
    keys += np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(29)
    return keys * np.uint64(0xBF58476D1CE4E5B9)


def _text_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts)
    return shingle_hashes(words, word_hashes(words, fold_case=True), SHINGLE_WORDS)


def _distinct_sets(shingles: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _signatures(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0), 0
            for texts in text_slices(batch.column(1)):
                shingles, bounds = _text_sets(texts)
                sets = _distinct_sets(shingles, bounds)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                keys = band_keys(min_max_signature(shingles, bounds[full]), n_bands).view(np.int64) if len(full) else []
                bands = [np.zeros(0, np.int64)] * len(sets)
                for t, row in zip(full, keys, strict=True):
                    bands[t] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[at : at + len(texts)],
                        pa.array(sizes),
                        pa.array([set_name(s) if len(s) else None for s in sets], pa.binary()),
                        as_lists([parity_marks(s) for s in sets]),
                        as_lists(bands),
                    ],
                    ["doc_id", "n_shingles", "node", "marks", "bands"],
                )
                at += len(texts)

    return sign


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Every member of a bucket with the bucket's leader, unless both are in one component."""
    leader = F.min(F.struct("node", "component")).alias("leader")
    return (
        members.join(members.groupBy("bucket").agg(leader), "bucket")
        .where(F.col("component") != F.col("leader.component"))
        .select(*ordered_pair("node", "leader.node"))
        .distinct()
    )


def _possible(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs without those that sizes and bitmaps rule out."""
    marked = sets.select("node", "size", "marks")
    return (
        pairs.join(marked.alias("l"), F.col("a") == F.col("l.node"))
        .join(marked.alias("r"), F.col("b") == F.col("r.node"))
        .where(marks_allow(min_percent))
        .select("a", "b")
    )


def _open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold several of the components in ``labels``."""
    placed = members.select("bucket", "band", "node").join(labels, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = stored(parts.where("low != high").select("bucket"), "mixed-buckets")
    return stored(placed.join(mixed, "bucket"), "open-members")


def duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` (smallest id reachable over links).

    Links need a similarity of ``min_percent`` percent, more than 50. Null and
    word-less texts have no shingles and are components of their own. Rows
    that share an id are documents of their own; a component has a null id
    only if none of its documents has another. Only the two named columns are
    read, so other columns may have any names. An empty table gives an empty
    result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInArrow(_signatures(band_count(min_percent)), SIGNATURE_SCHEMA), "signatures")
    described = [F.first(name).alias(name) for name in ("n_shingles", "marks", "bands")]
    sets = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *described)
    sets = stored(sets.withColumnRenamed("n_shingles", "size"), "distinct-sets")

    members = sets.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = members.join(stored(shared, "shared-buckets"), "bucket").withColumn("component", F.col("node"))
    members = stored(members, "bucket-members")

    def links(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs, sets, texts, lambda some: _distinct_sets(*_text_sets(some)), min_percent)

    found = links(_possible(_leader_pairs(members.where(F.col("band") < FIRST_BANDS)), sets, min_percent))
    labels = connected_components(found)
    members = _open_members(members, labels)
    found = found.unionByName(links(_possible(_leader_pairs(members), sets, min_percent)))
    labels = connected_components(found)
    members = _open_members(members, labels)

    marked = members.join(sets.select("node", "size", "marks"), "node")
    apart = (F.col("l.node") < F.col("r.node")) & (F.col("l.component") != F.col("r.component"))
    pairs = marked.alias("l").join(marked.alias("r"), "bucket").where(apart & marks_allow(min_percent))
    more = links(pairs.select(*ordered_pair("l.node", "r.node")).distinct())
    if not more.isEmpty():
        labels = connected_components(found.unionByName(more))
    return with_smallest_ids(rows, sets, labels).withColumnRenamed("doc_id", "id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document; ``kept`` marks the one document of each component that stays."""
    return duplicate_components(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )
