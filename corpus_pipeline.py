"""From a raw corpus to training shards, one stage after the other.

Toxic documents go, one document of each group of near duplicates stays,
documents that contain benchmark items go, sources are mixed to their target
weights, and the result is laid out in shards that each hold the mixture.
Every stage reads what the one before it wrote, so a run that is stopped can
go on from its last finished stage. The result has every column of the
documents, with the shard and slot of each training row.

Document ids may be null or stand in several rows: each row counts as a
document of its own. Stages tell rows apart by numbers of their own, in a
column that no input column can clash with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.llm import decontamination, mixture, near_duplicates, shards, toxicity
from derivscreen.session import run_folder
from derivscreen.sources.tables import read_table

# Tables of ids up to this many rows (under 32 MB) are sent to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
# Training data keeps one of the documents that are similar to this many percent.
NEAR_DUPLICATE_PERCENT = 80


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """Rows with a number each, written so that every read sees the same, and the name of that column."""
    row = "row_number"
    while row.lower() in (name.lower() for name in docs.columns):
        row += "_"
    path = run_folder(spark, "numbered-rows")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def _by_row(table: DataFrame) -> DataFrame:
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labels of those that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.is_held_out("doc_id"))
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every group of near duplicates: that with the smallest id, one without an id only if none has any."""
    numbered, row = _numbered(spark, docs)
    parts = near_duplicates.duplicate_components(numbered, row, min_percent=NEAR_DUPLICATE_PERCENT)
    parts = parts.select(F.col("id").alias(row), F.col("component_id").alias("_component")).checkpoint()
    by_id = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col(row).alias("row"))
    kept = parts.join(numbered.select(row, "doc_id"), row).groupBy("_component").agg(F.min(by_id).alias("first"))
    copies = parts.join(kept.select(F.col("first.row").alias(row)), row, "left_anti").select(row)
    return numbered.join(_by_row(copies), row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    numbered, row = _numbered(spark, docs)
    texts = numbered.select(F.col(row).alias("doc_id"), "text")
    found = decontamination.benchmark_matches(texts, read_table(spark, tables_dir, "benchmark"))
    found = found.select(F.col("doc_id").alias(row)).distinct()
    return numbered.join(_by_row(found), row, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mixture takes it."""
    numbered, row = _numbered(spark, docs)
    copies = mixture.mix_sources(numbered, row_col=row).where("copies > 0")
    times = F.array_repeat(F.lit(0), F.col("copies")).alias("_times")
    repeated = numbered.join(_by_row(copies.select(row, times)), row)
    return repeated.select(*docs.columns, F.explode("_times").alias("_time")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every row with its ``shard`` and ``slot``; copies of a document are spread like different ones."""
    numbered, row = _numbered(spark, docs)
    rows = numbered.select(F.col(row).alias("doc_id"), "source", "text")
    placed = shards.interleaved_shards(rows).select(F.col("doc_id").alias(row), "size", "text_crc32", "shard", "slot")
    own = [name for name in docs.columns if name.lower() not in ("size", "text_crc32", "shard", "slot")]
    return numbered.select(row, *own).join(_by_row(placed), row).drop(row)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns every training row with its shard and slot."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
