"""Exact similarity join of documents on their three-word shingles.

A document's set is its distinct three-word shingles (case of A-Z ignored; a
shorter text is one shingle). Two documents are linked when their sets have a
Jaccard similarity of at least 0.9, and no such pair is missed.

Method. Shingles are put in one order for all documents, rare ones first. Two
sets that are similar enough share a shingle among the first tenth of each,
their prefixes. Documents with equal sets count as one. Documents with equal
prefixes and sizes form a group, and only groups meet on the shingles of their
prefixes: a pair of groups goes on if sizes and positions of the shared shingle
allow the similarity. The members of such pairs are then compared in full.

Components need no list of all links, so thousands of near copies are not
paired with each other. First every group is compared with one leader per
shingle, and every member with one leader per group. This joins nearly all
copies. Then all pairs of groups and members that lie in different components
yet are compared, however many there are. Small bitmaps of both sets rule out
most pairs that fall short.

"Rare" is read from a table of hashed counts over all documents. Its size is
fixed; shingles that share a cell only share their place in the order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.llm.graph import connected_components
from derivscreen.llm.set_links import (
    as_lists,
    marks_allow,
    number_sums,
    ordered_pair,
    parity_marks,
    set_name,
    similar_pairs,
    with_smallest_ids,
)
from derivscreen.llm.stored import stored
from derivscreen.llm.words import find_words, shingle_hashes, text_slices, word_hashes
from derivscreen.sources.tables import read_table

SHINGLE_WORDS = 3
MIN_PERCENT = 90
# Shingles are counted in this many cells (a power of two).
CELL_BITS = 18
# Steps of the order per doubling of a cell's count.
STEPS_PER_DOUBLING = 6
SET_SCHEMA = "doc_id long, n_shingles long, node binary, group long, prefix array<long>, marks array<long>"


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts)
    return shingle_hashes(words, word_hashes(words, fold_case=True), SHINGLE_WORDS)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences per cell over all texts of a task."""
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            counts += np.bincount(_cells(_shingles(texts)[0]), minlength=len(counts))
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(counts[filled])], ["cell", "n"])


def shingle_places(texts: DataFrame) -> np.ndarray:
    """Per cell the place of its shingles in the common order, 0 (rare) to 255."""
    totals = texts.select("text").mapInArrow(_cell_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    rows = totals.toArrow()  # one row per cell at most
    counts = np.zeros(1 << CELL_BITS)
    counts[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    typical = np.median(counts)
    steps = STEPS_PER_DOUBLING * np.log2(1 + counts / max(typical, 1))
    return np.minimum(steps, 255).astype(np.uint64)


def _ordered_sets(texts: pa.Array, places: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles, by place and then by hash; a shingle's number holds both."""
    shingles, bounds = _shingles(texts)
    numbers = (places[_cells(shingles)] << np.uint64(55)) | (shingles & np.uint64((1 << 55) - 1))
    numbers = numbers.view(np.int64)
    return [np.unique(numbers[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _number(values: np.ndarray) -> int:
    """A 64-bit name of a group's prefix and size."""
    return int(number_sums(values).view(np.int64)[1])


def prefix_length(n_shingles: int, min_percent: int) -> int:
    """Of two sets that are similar enough, each has a shared shingle among so many of its first ones."""
    return n_shingles - -(-min_percent * n_shingles // 100) + 1


def _describe(places: np.ndarray, min_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0), 0
            for texts in text_slices(batch.column(1)):
                sets = _ordered_sets(texts, places)
                prefixes = [s[: prefix_length(len(s), min_percent)] for s in sets]
                groups = [_number(np.append(p, len(s))) for s, p in zip(sets, prefixes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[at : at + len(texts)],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_name(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array(groups, pa.int64()),
                        as_lists(prefixes),
                        as_lists([parity_marks(s) for s in sets]),
                    ],
                    ["doc_id", "n_shingles", "node", "group", "prefix", "marks"],
                )
                at += len(texts)

    return describe


def _whole_sets(places: np.ndarray) -> Callable[[pa.Array], list[np.ndarray]]:
    return lambda texts: _ordered_sets(texts, places)


def _sizes_allow(min_percent: int) -> Column:
    """Whether two groups that first share a shingle at these positions can be similar enough."""
    shared = F.least(F.col("l.size") - F.col("l.position"), F.col("r.size") - F.col("r.position"))
    return (100 + min_percent) * shared >= min_percent * (F.col("l.size") + F.col("r.size"))


class Corpus:
    """The texts to join, their distinct sets and the groups these form."""

    def __init__(self, texts: DataFrame, min_percent: int) -> None:
        self.texts, self.min_percent = texts, min_percent
        self.places = shingle_places(texts)
        self.rows = stored(texts.mapInArrow(_describe(self.places, min_percent), SET_SCHEMA), "shingle-sets")
        filled = self.rows.where("node IS NOT NULL").withColumnRenamed("n_shingles", "size")
        described = [F.first(name).alias(name) for name in ("group", "size", "marks")]
        self.sets = stored(filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), *described), "distinct-sets")
        sizes = self.sets.groupBy("group").agg(F.min("node").alias("leader"), F.count("*").alias("members"))
        self.groups = stored(sizes, "prefix-groups")

        groups = filled.groupBy("group").agg(F.first("size").alias("size"), F.first("prefix").alias("prefix"))
        place = F.posexplode("prefix").alias("position", "shingle")
        lists = groups.select("group", F.col("size").cast("int").alias("size"), place)
        shared = lists.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
        self.lists = stored(lists.join(stored(shared, "shared-shingles"), "shingle"), "shingle-lists")

    def leader_pairs(self) -> DataFrame:
        """Every group with the leader of each of its shingles, every member with the leader of its group."""
        # Sizes that differ too much cannot link: a shingle has a leader for each range of sizes.
        lists = self.lists.withColumn("span", F.floor(F.log(F.col("size").cast("double")) * 10))
        first = F.min(F.struct("position", "group", "size")).alias("first")
        leaders = lists.groupBy("shingle", "span").agg(first).select("shingle", "span", "first.*")
        met = (
            lists.alias("l")
            .join(leaders.alias("r"), ["shingle", "span"])
            .where((F.col("l.group") != F.col("r.group")) & _sizes_allow(self.min_percent))
            .select(F.col("l.group").alias("one"), F.col("r.group").alias("other"))
            .distinct()
        )
        named = self.groups.select("group", "leader")
        of_groups = met.join(named.alias("l"), F.col("one") == F.col("l.group")).join(
            named.alias("r"), F.col("other") == F.col("r.group")
        )
        of_members = self.sets.join(self.groups.where("members > 1"), "group").where("node != leader")
        pairs = of_groups.select(*ordered_pair("l.leader", "r.leader")).unionByName(
            of_members.select(*ordered_pair("node", "leader"))
        )
        marked = self.sets.select("node", "size", "marks")
        return (
            pairs.distinct()
            .join(marked.alias("l"), F.col("a") == F.col("l.node"))
            .join(marked.alias("r"), F.col("b") == F.col("r.node"))
            .where(marks_allow(self.min_percent))
            .select("a", "b")
        )

    def open_pairs(self, labels: DataFrame) -> DataFrame:
        """All pairs of sets in different components that shingles, sizes and bitmaps leave possible."""
        members = self.sets.select("node", "group", "size", "marks").join(labels, "node", "left")
        # A group of one set without links is a component of its own, named by the group.
        own = F.col("group").cast("string").cast("binary")
        joined = members.join(self.groups.where("members > 1").select("group"), "group", "left_semi")
        joined = joined.unionByName(members.where("component IS NOT NULL")).select(
            "group", F.coalesce("component", "node").alias("component")
        )
        labelled = joined.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        labelled = stored(labelled, "labelled-groups")
        lists = self.lists.join(labelled, "group", "left").select(
            "group", "shingle", "size", "position", F.coalesce("low", own).alias("low"), F.coalesce("high", own).alias("high")
        )
        one_component = (F.col("l.low") == F.col("r.high")) & (F.col("l.high") == F.col("r.low"))
        mixed = lists.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most"))
        lists = stored(lists.join(mixed.where("least != most").select("shingle"), "shingle"), "mixed-lists")
        met = (
            lists.alias("l")
            .join(lists.alias("r"), "shingle")
            .where((F.col("l.group") < F.col("r.group")) & ~one_component & _sizes_allow(self.min_percent))
            .select(F.col("l.group").alias("one"), F.col("r.group").alias("other"))
            .distinct()
        )
        within = labelled.where("low != high").select(F.col("group").alias("one"), F.col("group").alias("other"))
        component = F.coalesce("component", "node").alias("component")
        members = members.select("node", "group", "size", "marks", component)
        return (
            met.unionByName(within)
            .join(members.alias("l"), F.col("one") == F.col("l.group"))
            .join(members.alias("r"), F.col("other") == F.col("r.group"))
            .where((F.col("l.component") != F.col("r.component")) & marks_allow(self.min_percent))
            .select(*ordered_pair("l.node", "r.node"))
            .distinct()
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those pairs ``(a, b)`` whose whole sets are similar enough."""
        return similar_pairs(pairs, self.sets, self.texts, _whole_sets(self.places), self.min_percent)


def linked_documents(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles``, ``component_id``.

    Links need a similarity of ``min_percent`` percent, more than 50.

    ``component_id`` is the smallest id among all documents that links reach,
    the document itself included. Null and word-less texts have no shingles
    and stand alone. Rows that share an id are documents of their own; a
    component has a null id only if none of its documents has another. Only
    the two named columns are read. An empty table gives an empty result.
    """
    if not 50 < min_percent <= 100:
        raise ValueError("min_percent must be above 50 and at most 100")
    corpus = Corpus(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")), min_percent)
    links = corpus.links(corpus.leader_pairs())
    labels = connected_components(links)
    more = corpus.links(corpus.open_pairs(labels))
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))
    return with_smallest_ids(corpus.rows, corpus.sets, labels)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of 90 percent similarity in three-word shingles."""
    return linked_documents(read_table(spark, tables_dir, "documents"))
