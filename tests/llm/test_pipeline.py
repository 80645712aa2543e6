"""The whole corpus pipeline on made-up documents with odd rows and columns."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, shard string, size int"


def documents(spark, folder, rows):
    """Tables with ``rows`` of (id, text, source); the insults are made up for this test."""
    docs = [(i, text, "en", source, None, "own", "old", -1) for i, text, source in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("gruntface" in (text or ""))) for i, text, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = spark.createDataFrame([(1, " ".join(f"b{k}" for k in range(30)))], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_returns_whole_training_rows(spark, tmp_path):
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(25)), "ab"[i % 5 == 0]) for i in range(400)]
    rows += [(1000 + i, f"you are a gruntface {i} and a gruntface again", "a") for i in range(60)]
    rows += [(2000, rows[3][1], "a"), (2001, "x " + " ".join(f"b{k}" for k in range(30)), "a"), (None, "no id here", "b"), (2002, None, None)]
    documents(spark, tmp_path, rows)
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert set(found.columns) >= {"doc_id", "text", "lang", "source", "n_chars", "_row", "shard", "slot"}
    found = found.collect()
    texts = {text for _, text, _ in rows}
    assert all(row.text in texts and row["_row"] == "own" for row in found)
    ids = {row.doc_id for row in found}
    assert not ids & {2000, 2001} and sum(i is not None and 1000 <= i < 1060 for i in ids) < 5
    slots = Counter((row.shard, row.slot) for row in found)
    assert max(slots.values()) == 1 and all(isinstance(row.shard, int) for row in found)
    # Copies of one document lie in different shards as a rule.
    shards = defaultdict(list)
    for row in found:
        shards[row.text].append(row.shard)
    repeated = [places for places in shards.values() if len(places) > 1]
    assert len(repeated) > 10 and sum(len(set(places)) > 1 for places in repeated) > 0.7 * len(repeated)


def test_empty_documents_pass_every_stage(spark, tmp_path):
    documents(spark, tmp_path, [(1, "a b c", "a")])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, str(tmp_path)).count() == 0
