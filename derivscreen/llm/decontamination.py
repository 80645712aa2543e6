"""Documents that contain benchmark items, found by SimHash over item-sized windows.

A window of a document is compared with the items of its own length in words.
Both get a 64-bit SimHash of their five-word shingles. Fingerprints are cut
into one block more than the search radius, so any two within the radius
agree on a whole block, and an equality join on blocks finds all of them.
Candidates are then compared exactly, each shingle weighted by how often it
occurs.

Blocks as short as such a radius asks for match most unrelated fingerprints
too, so they are compared only where a window shares one of an item's rarest
shingles. A window that is similar enough lacks few of the item's shingles; one
more than these are looked for, so at least one is found. The shingles of every
document pass through one hash join with these, which is taken in blocks of
bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derivscreen.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At similarity 0.8 fingerprints differ in 10 of 64 bits on average and in over 19 once in a thousand.
RADIUS = 19
BITS = 64
# Windows also begin up to this many words beside where a shared shingle puts them, for words put in or left out.
SLACK = 2
# Benchmark shingles sent to every task at once (32 bytes each), and document ids (8 bytes each).
BROADCAST_SHINGLES = 1_000_000
BROADCAST_IDS = 2_000_000


def _words(text: Column) -> Column:
    """Words of a text; null if it has none."""
    return F.split(F.nullif(F.btrim(text, F.lit(" \t\n\x0b\f\r")), F.lit("")), SPACES)


def with_shingles(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``, the hashes of its five-word shingles in order.

    A text of fewer words is one shingle as a whole. The array is null for
    null texts and those without words. Words are hashed in a column of their
    own, so that each is hashed once.
    """
    words = _words(F.lower("text"))
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(1)))
    run = F.transform(
        starts, lambda first, i: F.xxhash64(first, *(F.get("_words", i + k) for k in range(1, SHINGLE_WORDS)))
    )
    return (
        rows.withColumn("_words", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("shingles", F.when(F.size("_words") > 0, run))
        .drop("text", "_words")
    )


def with_fingerprint(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the SimHash of the array ``shingles``: each bit is the majority over the shingles."""
    bits = [F.sum(F.shiftrightunsigned("shingle", k).bitwiseAND(F.lit(1))).alias(f"bit{k}") for k in range(BITS)]
    counted = rows.select(*keys, F.explode("shingles").alias("shingle")).groupBy(*keys).agg(F.count("*").alias("n"), *bits)
    set_bits = (
        F.when(2 * F.col(f"bit{k}") > F.col("n"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))
        for k in range(BITS)
    )
    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), set_bits).alias("fingerprint"))


def fingerprint_blocks(fingerprint: Column) -> Column:
    """``RADIUS + 1`` pairs of block number and value, which together hold all bits."""
    cuts = [k * BITS // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(
        *(
            F.struct(
                F.lit(k).alias("block"),
                F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
            )
            for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
        )
    )


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles of two arrays, counting repeats."""

    def times(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda x: x == value))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda total, value: total + F.least(times(a, value), times(b, value))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def rare_shingles(items: DataFrame) -> DataFrame:
    """``(item, item_shingles, item_at, shingle)``: the shingles of ``items(item, shingles)`` that fewest items hold.

    A window of at least the least similarity holds ``MIN_SIMILARITY`` of an
    item's shingles, repeats counted, so it holds one of any that outnumber the rest.
    """
    places = items.select("item", F.size("shingles").alias("item_shingles"), F.posexplode("shingles").alias("item_at", "shingle"))
    frequency = places.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("item").orderBy("n", "shingle", "item_at")
    missing = F.col("item_shingles") - F.ceil(F.col("item_shingles") * F.lit(MIN_SIMILARITY) - F.lit(1e-9))
    return (
        places.join(frequency, "shingle")
        .withColumn("rank", F.row_number().over(rarest))
        .where(F.col("rank") <= missing + 1)
        .select("item", "item_shingles", "item_at", "shingle")
    )


def _shared_shingles(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, doc_shingles, at, item, item_shingles, item_at)`` for every rare shingle of an item in a document."""
    known = rare_shingles(items).checkpoint()
    blocks = -(-known.count() // BROADCAST_SHINGLES)
    # The outer form keeps Spark from adding a filter on the array, which would compute it once more per word.
    rows = with_shingles(docs.select("doc_id", "text")).select(
        "doc_id", F.size("shingles").alias("doc_shingles"), F.posexplode_outer("shingles").alias("at", "shingle")
    )
    # Blocks are even parts by hash; each is within the broadcast bound up to chance.
    found = [
        rows.join(F.broadcast(known.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == k)), "shingle")
        for k in range(max(blocks, 1))
    ]
    return reduce(DataFrame.unionByName, found).drop("shingle")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, word_start, n_words, similarity)``: the best window of each document for each item it contains.

    Reads ``doc_id, text`` and ``item_id, text``. Null texts match nothing. A
    document shorter than an item is compared as a whole. Items of fewer than
    five words are too short to tell a quote from chance, so they match only
    documents that consist of the same words. Repeated ids give one row.
    """
    texts = benchmark.select("item_id", F.size(_words(F.col("text"))).alias("n_words"), "text")
    named = with_shingles(texts).where("shingles is not null").withColumn("item", F.xxhash64("shingles")).checkpoint()
    # Items with equal words are searched once.
    items = named.select("item", "shingles").dropDuplicates(["item"])
    last_start = F.greatest(F.col("doc_shingles") - F.col("item_shingles"), F.lit(0))
    starts = F.sequence(F.col("at") - F.col("item_at") - SLACK, F.col("at") - F.col("item_at") + SLACK)
    window_key = ["doc_id", "item_shingles", "start"]
    candidates = (
        _shared_shingles(docs, items)
        .select("doc_id", "item", "item_shingles", last_start.alias("last"), F.explode(starts).alias("start"))
        .select(*window_key[:2], "item", F.greatest(F.lit(0), F.least("start", "last")).alias("start"))
        .distinct()
        .checkpoint()
    )
    ids = candidates.select("doc_id").distinct()
    hit = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    cut = (
        with_shingles(docs.select("doc_id", "text").join(hit, "doc_id", "left_semi"))
        .join(candidates.select(*window_key).distinct(), "doc_id")
        .select(*window_key, F.slice("shingles", F.col("start") + 1, F.col("item_shingles")).alias("shingles"))
        .checkpoint()
    )
    item_blocks = with_fingerprint(items, ["item"]).select(
        "item", F.col("fingerprint").alias("item_fingerprint"), F.inline(fingerprint_blocks(F.col("fingerprint")))
    )
    window_blocks = (
        with_fingerprint(cut, window_key)
        .join(candidates, window_key)
        .select(*window_key, "item", "fingerprint", F.inline(fingerprint_blocks(F.col("fingerprint"))))
    )
    near = (
        window_blocks.join(item_blocks, ["item", "block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
        .select(*window_key, "item")
        .distinct()
    )
    best = (
        near.join(cut, window_key)
        .join(items.select("item", F.col("shingles").alias("item_text")), "item")
        .withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_text")))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "item")
        .agg(F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best"))
    )
    return (
        best.join(named.select("item", "item_id", "n_words").distinct(), "item")
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("best", "n_words"), F.struct("best.similarity", -F.col("best.start"), "n_words")).alias("of"))
        .select("doc_id", "item_id", F.col("of.best.start").alias("word_start"), "of.n_words", "of.best.similarity")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
