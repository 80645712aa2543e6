"""Exact ranked search: the best documents for each item of a query set, by the words they share.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z lower-cased. A document's score sums, over the item's terms, the term's
weight (rarer terms weigh more) times a share that grows with its occurrences
in the document and shrinks with the document's length. All but the weights'
logarithm is integer arithmetic, so equal scores are equal everywhere.

Method. One pass over the texts writes an index: the occurrences of the query
set's terms, and the counts that weights and lengths need. A second pass reads
only the index. Per item it groups documents by the set of terms they hold,
as bit masks. The largest shares of a mask's terms bound the score of all its
documents, so masks are opened from the highest bound down, until no bound
reaches the last of the best documents so far. Every task hands on its best
documents of each item, and the best of these are the result.

The query set is taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derivscreen.llm.words import Words, find_words, text_slices, word_hashes
from derivscreen.session import run_folder
from derivscreen.sources.tables import read_table

BEST = 20
# Text of the query set that is searched for at once; its terms go to every task.
ITEM_BLOCK_BYTES = 8 << 20
# Occurrences that are grouped at once; bounds the memory of a task.
BLOCK_POSTINGS = 4 << 20
MASK_BITS = 62

# Bytes as terms see them: separators become spaces, capitals small letters.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(128)]

INDEX_SCHEMA = (
    "filled long, total_terms long, ids array<long>, lengths array<long>, "
    "docs array<int>, terms array<int>, counts array<int>"
)


class Item(NamedTuple):
    """An item's distinct terms, as positions in the vocabulary, with their repeats."""

    terms: np.ndarray
    repeats: np.ndarray


class Postings(NamedTuple):
    """Occurrences by term: documents and shares of term ``t`` lie from ``firsts[t]`` to ``firsts[t + 1]``."""

    firsts: np.ndarray
    docs: np.ndarray
    shares: np.ndarray
    largest: np.ndarray


def find_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Terms of a slice of texts (nulls filled) and their hashes."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    plain = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(TERM_BYTES[data])
    )
    words = find_words(plain)
    return words, word_hashes(words, fold_case=False)


def _index(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]

    def as_list(values: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0), 0
            for texts in text_slices(batch.column(1)):
                words, hashes = find_terms(texts)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                doc = np.repeat(np.arange(len(texts)), words.counts)[known]
                pairs, counts = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([int(np.count_nonzero(words.counts))]),
                        pa.array([len(hashes)]),
                        as_list(ids[at : at + len(texts)], pa.int64()),
                        as_list(words.counts, pa.int64()),
                        as_list(pairs // len(vocabulary), pa.int32()),
                        as_list(pairs % len(vocabulary), pa.int32()),
                        as_list(counts, pa.int32()),
                    ],
                    names,
                )
                at += len(texts)

    return index


def _by_term(weights: np.ndarray, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray, damping: np.ndarray) -> Postings:
    order = np.argsort(terms, kind="stable")
    docs, terms, counts = docs[order], terms[order], counts[order].astype(np.int64)
    shares = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * damping[docs]))
    firsts = np.searchsorted(terms, np.arange(len(weights) + 1))
    largest = np.zeros(len(weights), np.int64)
    held = np.flatnonzero(np.diff(firsts))
    if len(held):
        largest[held] = np.maximum.reduceat(shares, firsts[held])
    return Postings(firsts, docs, shares, largest)


def _grouped_by_mask(postings: Postings, item: Item, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents in groups that hold the same terms of an item: each document's group and each group's highest score."""
    group, bounds = np.zeros(n_docs, np.int64), np.zeros(1, np.int64)
    for start in range(0, len(item.terms), MASK_BITS):
        masks = np.zeros(n_docs, np.int64)
        some = item.terms[start : start + MASK_BITS]
        for bit, term in enumerate(some):
            masks[postings.docs[postings.firsts[term] : postings.firsts[term + 1]]] |= 1 << bit
        distinct, mask_of = np.unique(masks, return_inverse=True)
        highest = np.zeros(len(distinct), np.int64)
        for bit, (term, repeats) in enumerate(zip(some, item.repeats[start : start + MASK_BITS], strict=True)):
            highest += (distinct >> bit & 1) * repeats * postings.largest[term]
        both, group = np.unique(group * len(distinct) + mask_of, return_inverse=True)
        bounds = bounds[both // len(distinct)] + highest[both % len(distinct)]
    return group, bounds


def best_of_block(
    postings: Postings, item: Item, order_ids: np.ndarray, best: int, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that may be among the ``best`` of an item, and their scores, best first.

    Scores under ``floor`` are not wanted. Groups of documents are opened by
    falling bound, more at a time as it goes on.
    """
    n_docs = len(order_ids)
    group, bounds = _grouped_by_mask(postings, item, n_docs)
    by_bound = np.argsort(-bounds, kind="stable")
    sizes = np.cumsum(np.bincount(group, minlength=len(bounds))[by_bound])
    rank = np.empty(len(bounds), np.int64)
    rank[by_bound] = np.arange(len(bounds))
    doc_rank = rank[group]
    top, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    opened, wanted = 0, 4 * best
    while opened < len(bounds) and bounds[by_bound[opened]] >= max(floor, 1):
        until = int(np.searchsorted(sizes, wanted)) + 1
        chosen = np.flatnonzero((doc_rank >= opened) & (doc_rank < until))
        slot = np.full(n_docs, -1)
        slot[chosen] = np.arange(len(chosen))
        found = np.zeros(len(chosen), np.int64)
        for term, repeats in zip(item.terms, item.repeats, strict=True):
            part = slice(postings.firsts[term], postings.firsts[term + 1])
            at = slot[postings.docs[part]]
            found[at[at >= 0]] += repeats * postings.shares[part][at >= 0]
        top, scores = np.concatenate([top, chosen]), np.concatenate([scores, found])
        keep = np.flatnonzero(scores >= max(floor, 1))
        keep = keep[np.lexsort((order_ids[top[keep]], -scores[keep]))][:best]
        top, scores = top[keep], scores[keep]
        if len(top) == best:
            floor = int(scores[-1])
        opened, wanted = until, 4 * max(wanted, int(sizes[min(until, len(sizes)) - 1]))
    return top, scores


def _index_blocks(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        lengths = np.diff(batch.column("docs").offsets.to_numpy())
        start = 0
        for row, length in enumerate(lengths):
            if size and size + length > postings:
                yield pa.Table.from_batches([*held, batch.slice(start, row - start)])
                held, size, start = [], 0, row
            size += int(length)
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _rank(
    items: list[Item], weights: np.ndarray, filled: int, total_terms: int, best: int, block_postings: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def flat(table: pa.Table, name: str) -> pa.Array:
        return pa.chunked_array([chunk.flatten() for chunk in table.column(name).chunks]).combine_chunks()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per item the best documents so far: order of ids (null last), scores, ids.
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.int64())) for _ in items]
        for table in _index_blocks(batches, block_postings):
            ids = flat(table, "ids")
            order_ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            lengths = flat(table, "lengths").to_numpy()
            shift = np.concatenate([[0], np.cumsum(_list_sizes(table, "ids"))[:-1]])
            docs = flat(table, "docs").to_numpy() + np.repeat(shift, _list_sizes(table, "docs"))
            damping = 75 + (25 * lengths * filled) // total_terms
            postings = _by_term(weights, docs, flat(table, "terms").to_numpy(), flat(table, "counts").to_numpy(), damping)
            for k, item in enumerate(items):
                orders, scores, held = tops[k]
                floor = int(scores[-1]) if len(scores) == best else 1
                found, more = best_of_block(postings, item, order_ids, best, floor)
                if len(found):
                    orders, scores = np.concatenate([orders, order_ids[found]]), np.concatenate([scores, more])
                    keep = np.lexsort((orders, -scores))[:best]
                    held = pa.concat_arrays([held, ids.take(pa.array(found))]).take(pa.array(keep))
                    tops[k] = (orders[keep], scores[keep], held)
        numbers = np.repeat(np.arange(len(items)), [len(scores) for _, scores, _ in tops])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(numbers, pa.int32()),
                pa.concat_arrays([held for _, _, held in tops]),
                pa.array(np.concatenate([scores for _, scores, _ in tops])),
            ],
            ["item", "doc_id", "score"],
        )

    return rank


def _list_sizes(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([np.diff(chunk.offsets.to_numpy()) for chunk in table.column(name).chunks])


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """Distinct items with a text, in blocks of about ``ITEM_BLOCK_BYTES``."""
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield rows


def _rank_block(spark: SparkSession, texts: DataFrame, rows: list, best: int, block_postings: int) -> DataFrame:
    words, hashes = find_terms(pa.array([row.text for row in rows], pa.large_string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    items = []
    for first, end in zip(words.firsts[:-1], words.firsts[1:], strict=True):
        terms, repeats = np.unique(np.searchsorted(vocabulary, hashes[first:end]), return_counts=True)
        items.append(Item(terms, repeats))

    folder = run_folder(spark, "term-index")
    texts.mapInArrow(_index(vocabulary), INDEX_SCHEMA).write.parquet(folder)
    index = spark.read.parquet(folder)
    filled, total_terms = index.agg(F.sum("filled"), F.sum("total_terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    filled = filled or 0
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    found = index.mapInArrow(
        _rank(items, weights, filled, max(total_terms or 0, 1), best, block_postings), "item int, doc_id long, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(rows)], "number int, item_id long")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .join(F.broadcast(names), F.col("item") == F.col("number"))
        .select("item_id", "rank", "doc_id", "score")
    )


def best_documents(
    docs: DataFrame, items: DataFrame, best: int = BEST, block_postings: int = BLOCK_POSTINGS
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents of every item with a score above 0.

    Reads ``docs(doc_id, text)`` and ``items(item_id, text)``; other columns
    may have any names. Equal scores rank by ascending id, documents without an
    id last; rows that share an id are documents of their own. A null text has
    no terms. Equal items count once; different texts of one ``item_id`` are
    ranked each by itself. Without documents or items the result is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    ranked = [_rank_block(spark, texts, rows, best, block_postings) for rows in _item_blocks(items)]
    if not ranked:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
