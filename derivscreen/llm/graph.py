"""Connected components of a link table, as repeated joins and grouped minima."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from derivscreen.llm.stored import stored


# Nodes whose links a task joins at once; bounds its memory.
FOREST_NODES = 1_000_000


def _stars_within(kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of a task as stars: every node with the smallest one that the task's links reach."""

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict = {}

        def root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        def joined() -> pa.RecordBatch:
            pairs = [(node, root(node)) for node in list(parents)]
            nodes, roots = zip(*((node, top) for node, top in pairs if node != top), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(roots, kind)], ["u", "v"])

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                low, high = sorted((root(a), root(b)))
                parents[high] = low
            if len(parents) >= FOREST_NODES:
                yield joined()
                parents.clear()
        if parents:
            yield joined()

    return stars


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no larger one, or larger ones only."""
    upper = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"))
    ends = upper.unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("below")))
    counts = ends.groupBy("node").agg(F.count("*").alias("n"), F.sum("below").alias("below"))
    return counts.where("below > 0 AND n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Every task first joins its own links into stars, so fewer are shuffled.
    Two steps then alternate until only stars are left: every node points its
    larger neighbours to its smallest neighbour, then its smaller ones. Both
    keep the graph connected, and together they end in stars after about
    log^2(nodes) steps. Each step groups by node with map-side minima, and
    its links are written to files, whose size decides how the next one joins them.
    """
    proper = links.select("a", "b").where("a != b")
    kind = links.schema["a"].dataType
    stars = _stars_within(to_arrow_type(kind))
    edges = stored(proper.mapInArrow(stars, f"u {kind.simpleString()}, v {kind.simpleString()}"), "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("least"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
            .where("u != v")
            .distinct()
        )
        edges = stored(small, "links")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.unionByName(centres)
