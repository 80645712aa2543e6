"""Training shards that each hold the corpus mixture, by proportional interleaving.

The rows of each source are put in a random but repeatable order. Row ``r``
of a source with ``n`` rows stands at ``(r - 1/2) / n``, so the rows of every
source spread evenly over the interval from 0 to 1. Sorting all rows by this
position and cutting the line into equal runs gives shards whose row counts
differ by at most one and whose share of every source is that of the corpus
to within about a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.llm.ranks import with_rank
from derivscreen.sources.tables import read_table

SHARDS = 24
SEED = 42
# Parts in which the rows of a source, and then all rows, are numbered.
RANK_BUCKETS = 4096


def interleaved_shards(docs: DataFrame, n_shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` and gapless ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes and eight more for its length. Null
    texts count as empty, a null source is a source of its own, and repeated
    rows are placed one by one. With fewer rows than shards some stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_shuffle"),
    )
    shuffled = F.shiftrightunsigned("_shuffle", 52).cast("int")  # the highest 12 of 64 bits
    # The sign bit comes first in the bucket, so order by the unsigned value: non-negative before negative.
    placed = with_rank(
        rows.withColumn("_sign", F.col("_shuffle") < 0), "source", shuffled, ["_sign", "_shuffle", "doc_id"]
    ).withColumn("_position", (F.col("rank") - 0.5) / F.col("group_rows"))
    line = with_rank(
        placed.drop("rank", "group_rows"),
        None,
        F.floor(F.col("_position") * RANK_BUCKETS).cast("int"),
        ["_position", "_sign", "_shuffle", "source", "doc_id"],
    ).selectExpr("*", f"(rank - 1) * {n_shards} div group_rows as shard")
    first = f"(shard * group_rows + {n_shards - 1}) div {n_shards}"
    return line.selectExpr(
        "doc_id", "source", "size", "text_crc32", "cast(shard as int) as shard", f"rank - 1 - {first} as slot"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; row counts of shards differ by at most one."""
    return interleaved_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
