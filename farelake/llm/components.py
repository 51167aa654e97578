"""Connected components of an undirected graph held in a DataFrame."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.checkpoints import materialize

# A task holds so many links in memory at a time.
LINKS_A_TASK = 100_000


def _local_stars(links_at_once: int):
    """A task function that replaces links by links to the smallest node they connect, so many at a time."""

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}
        held, moved = 0, False

        def root(node: int) -> int:
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = node = parent.setdefault(up, up)
            return node

        def found() -> pa.RecordBatch:
            below = [node for node in parent if parent[node] != node]
            roots = [root(node) for node in below]
            return pa.RecordBatch.from_arrays([pa.array(below, pa.int64()), pa.array(roots, pa.int64()), pa.array([moved] * len(below), pa.bool_())], ["a", "b", "moved"])

        for batch in batches:
            if held and held + batch.num_rows > links_at_once:
                yield found()
                parent.clear()
                held, moved = 0, False
            held += batch.num_rows
            moved = moved or bool(pc.any(batch.column("moved")).as_py())
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        yield found()

    return stars


def connected_components(links: DataFrame, links_a_task: int = LINKS_A_TASK) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node reachable.

    Links are rewritten in turns until each component is a star around its smallest node.  A turn points every
    node and all its neighbours at the smallest among them, and notes whether that was news to any.  The number of
    tasks follows the number of links, however many partitions hold them: once one task can hold all links, it
    connects them without further turns.  Nodes without links are absent; rows with a null end are ignored.
    """
    joined = lambda rows, tasks: materialize(rows.coalesce(tasks).mapInArrow(_local_stars(links_a_task), "a bigint, b bigint, moved boolean"))
    links = materialize(links.where("a is not null and b is not null and a <> b").select("a", "b", F.lit(True).alias("moved")))
    while True:
        count, moved = links.agg(F.count("*"), F.count_if("moved")).first()
        if not moved:
            break
        if count <= links_a_task:
            links = joined(links, 1)
            break
        both = links.select("a", "b").union(links.select("b", "a"))
        # The smallest neighbours are written out, so that the join reads two plain tables and Spark can split
        # the rows of a node with very many links.
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        told = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"), (F.col("m") != F.least("a", "b")).alias("moved"))
        told = told.union(least.select("a", F.col("m").alias("b"), F.lit(False))).where("a <> b")
        links = joined(told, -(-3 * count // links_a_task))
    star = lambda node: F.struct(F.col(node).alias("node"), F.col("b").alias("root"))
    return links.select(F.inline(F.array(star("a"), star("b")))).distinct()
