"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the times it is taken on average. Among all rates
that give each source its target number of words, entropy balancing picks
those nearest to taking everything once. They have the form exp(multiplier of
the source), and the multipliers minimise a convex function, whose Newton
steps need only each source's words. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derivscreen.llm.ranks import with_rank
from derivscreen.sources.tables import read_table

# Weights of the sources in the order of their names, repeating; sources without a name come last.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Newton steps end when every source's words are this near to its target, as a share of it.
TOLERANCE = 1e-9
MAX_STEPS = 200
# After rounding, single copies are added or dropped so many times to come nearer to the targets.
CORRECTIONS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(words: DataFrame) -> DataFrame:
    """``(source, words, target)`` from ``words(source, words)``, one row per source.

    The sum of all words is shared by ``WEIGHTS``. A target stops at
    ``MAX_REPEATS`` times its source's words, and the rest is shared again.
    In the order in which sources fill up, the level of those still open rises
    with each source that stops and falls once one is closed too early, so the
    highest of these levels is the right one.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # one row per source
    place = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    weighted = words.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), place)).withColumn(
        "most", MAX_REPEATS * F.col("words")
    )
    by_level = Window.orderBy("level", F.asc_nulls_last("source"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filled = weighted.withColumn("level", F.col("most") / F.col("weight"))
    left = F.sum("words").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # The level of this and all later sources if exactly the earlier ones are full.
    filled = filled.withColumn("open_level", left / shares)
    common = F.max("open_level").over(everything)
    target = F.least(F.col("most").cast("double"), F.col("weight") * common)
    return filled.select("source", "words", target.alias("target"))


def balance(targets: DataFrame) -> DataFrame:
    """Add ``rate`` to ``(source, words, target)``: exp of the multipliers that solve the balancing dual.

    The dual is the sum of ``words * exp(m) - target * m`` over sources. A
    Newton step moves each multiplier by its gradient over its curvature; both
    come from the source's own row, so a step is one pass over the sources and
    only the largest remaining gap reaches the driver. Sources without words keep rate 1.
    """
    taken = F.col("words") * F.exp("multiplier")
    state = targets.withColumn("multiplier", F.lit(0.0)).checkpoint()
    for _ in range(MAX_STEPS):
        gap = state.where("words > 0").agg(F.max(F.abs(taken / F.col("target") - 1))).first()[0]
        if gap is None or gap <= TOLERANCE:
            break
        for _ in range(4):
            step = F.when(F.col("words") > 0, (F.col("target") - taken) / taken).otherwise(0.0)
            state = state.withColumn("multiplier", F.col("multiplier") + step)
        state = state.checkpoint()
    return state.withColumn("rate", F.least(F.exp("multiplier"), F.lit(float(MAX_REPEATS)))).drop("multiplier")


def _running_copies(rank: Column, rate: Column) -> Column:
    # Rates carry rounding errors of about 1e-12; the small term keeps a rate of 3 at three copies.
    return F.floor(rank * rate + 0.5 + 1e-6)


def mix_sources(docs: DataFrame, row_col: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and whole ``copies`` of every document.

    Copies follow the running sum of rates over a source's documents in the
    order of their size, so each length is repeated as often as the others.
    What is left to the target is then met by single copies of the best size.
    Null texts have no words; a null source is a source of its own; repeated
    ids count one by one. No document has more than ``MAX_REPEATS`` copies.
    The result keeps ``row_col``, which tells rows with equal ids apart.
    """
    row = [row_col] if row_col else []
    sized = docs.select(
        *row,
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(1), "doc_id").alias("_tie"),
    ).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("words")))
    rates = balance(targets).select(F.col("source").alias("_source"), F.col("words").alias("source_size"), "target", "rate")
    # Lengths within half a per cent share a bucket; sixteen parts by hash keep a common length apart.
    length = F.floor(F.log1p("size") * 200).cast("long")
    bucket = length * 16 + F.pmod("_tie", F.lit(16))
    ranked = with_rank(sized, "source", bucket, ["size", "_tie", "doc_id", *row]).drop("group_rows")
    copies = _running_copies(F.col("rank"), F.col("rate")) - _running_copies(F.col("rank") - 1, F.col("rate"))
    mixed = (
        ranked.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.least(copies, F.lit(MAX_REPEATS)).cast("int"))
        .drop("_source", "rate", "_tie")
        .checkpoint()
    )
    for _ in range(CORRECTIONS):
        mixed = _corrected(mixed).checkpoint()
    return mixed.drop("rank")


def _corrected(mixed: DataFrame) -> DataFrame:
    """Add or drop one copy per source, of the document whose size is nearest to what the source is off."""
    off = mixed.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("off")
    ).select(F.col("source").alias("_source"), "off")
    sign = F.signum("off").cast("int")
    better = F.abs(F.abs("off") - F.col("size")) < F.abs("off")
    free = (F.col("copies") + sign).between(0, MAX_REPEATS)
    chosen = (
        mixed.join(off, F.col("source").eqNullSafe(F.col("_source")))
        .where(better & free)
        .groupBy("source")
        .agg(F.min_by(F.struct("rank", sign.alias("change")), F.struct(F.abs(F.abs("off") - F.col("size")), "rank")).alias("best"))
        .select(F.col("source").alias("_source"), F.col("best.rank").alias("_rank"), F.col("best.change").alias("change"))
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank"))
    return (
        mixed.join(chosen, same, "left")
        .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))
        .drop("_source", "_rank", "change")
    )


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, repeats counted."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
