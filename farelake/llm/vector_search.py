"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are lengthened to a common norm, which turns the largest inner product
into the smallest distance.  A table hashes each vector by a few random Gaussian
projections cut into cells.  A query visits the buckets of a table from the
likeliest to hold its neighbours downwards, until their estimated chances add up
to the target and they hold enough vectors.  Candidates of all tables are ranked by their exact inner product.
"""

from collections.abc import Iterator
from itertools import product
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.sources.checkpoints import materialize

TABLES = 2
PROJECTIONS = 4
CELLS = 4
TARGET_CHANCE = 0.8
NEIGHBOURS = 20
SAMPLE_ROWS = 2_000
BLOCK_ROWS = 4_096

# The cells of the first projections name the region that a bucket lies in; tasks work on regions.
_REGION_PROJECTIONS = 2
_REGIONS = CELLS**_REGION_PROJECTIONS
_CELL_WIDTH = 0.7


class ProbeHasher:
    """Buckets of vectors, and the buckets a query should visit, for every table."""

    def __init__(self, dimensions: int, norm: float, closeness: float):
        random = np.random.default_rng(11)
        self.norm, self.closeness = norm, closeness
        self.directions = random.standard_normal((TABLES, PROJECTIONS, dimensions + 1))
        offsets = random.uniform(-0.25, 0.25, (TABLES, PROJECTIONS, 1))
        self.edges = (np.arange(1, CELLS) - CELLS / 2 + offsets) * _CELL_WIDTH

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """(tables, rows) bucket numbers."""
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        longer = np.column_stack([vectors, rest]) / self.norm
        projected = np.einsum("tpd,nd->tpn", self.directions, longer)
        cells = (projected[..., None] >= self.edges[:, :, None, :]).sum(axis=-1)
        return np.einsum("tpn,p->tn", cells, CELLS ** np.arange(PROJECTIONS - 1, -1, -1))

    def chances(self, queries: np.ndarray) -> np.ndarray:
        """(tables, queries, buckets) estimated chances that a near neighbour lies in each bucket."""
        unit = queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))
        # A neighbour at cosine c projects around c times the query's projection.
        centre = self.closeness * np.einsum("tpd,nd->tnp", self.directions[:, :, :-1], unit)
        spread = np.sqrt(2 * (1 - self.closeness**2))
        below = np.vectorize(erf)((self.edges[:, None] - centre[..., None]) / spread) / 2 + 0.5
        full = np.concatenate([np.zeros((*below.shape[:-1], 1)), below, np.ones((*below.shape[:-1], 1))], axis=-1)
        cells = np.diff(full, axis=-1)
        out = cells[:, :, 0]
        for place in range(1, PROJECTIONS):
            out = (out[..., None] * cells[:, :, place, None, :]).reshape(*out.shape[:-1], -1)
        return out

    def visits(self, queries: np.ndarray, target: float, held: np.ndarray, enough: int) -> np.ndarray:
        """(tables, queries, buckets) whether to visit: the likeliest buckets whose chances reach ``target``.

        ``held`` has the vectors in each table's buckets.  A query goes on until it has met ``enough`` of them in
        every table, or all there are.
        """
        chances = self.chances(queries)
        order = np.argsort(-chances, axis=-1)
        ranked = np.take_along_axis(chances, order, axis=-1)
        rows = np.take_along_axis(np.broadcast_to(held[:, None], chances.shape), order, axis=-1)
        wanted = (np.cumsum(ranked, axis=-1) - ranked < target) | (np.cumsum(rows, axis=-1) - rows < enough)
        visits = np.zeros(chances.shape, dtype=bool)
        np.put_along_axis(visits, order, wanted, axis=-1)
        return visits


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _fit(vectors: DataFrame, dimensions: int, neighbours: int) -> ProbeHasher:
    """Measure the largest norm on all rows, and how close neighbours are on SAMPLE_ROWS of them."""
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, norm = vectors.agg(F.count("*"), F.sqrt(F.max(squared))).first()
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks())
    norms = np.sqrt((sample**2).sum(axis=1))
    probes = sample[:200] / norms[:200, None]
    scores = probes @ sample.T / norm
    np.fill_diagonal(scores, -np.inf)
    rank = min(max(1, round(neighbours * len(sample) / rows)), max(1, len(sample) - 1))
    closest = np.sort(scores, axis=1)[:, -rank]
    finite = closest[np.isfinite(closest)]
    return ProbeHasher(dimensions, norm, float(np.clip(np.median(finite) if len(finite) else 0.5, 0.05, 0.95)))


def _best(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, count: int):
    """Query positions, row positions and exact scores of each query's best rows; ties go to smaller ids."""
    rough = queries @ vectors.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    kth = np.partition(rough, -count, axis=1)[:, -count] if rough.shape[1] > count else np.full(len(rough), -np.inf)
    # Fast products round differently from block to block, so near ties are all scored again in a fixed order.
    margin = 1e-9 * np.maximum(np.abs(np.where(np.isfinite(kth), kth, 0)), 1)
    q, r = np.nonzero((rough >= (kth - margin)[:, None]) & np.isfinite(rough))
    score = np.concatenate([(queries[q[i : i + 65536]] * vectors[r[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < count], r[rank < count], score[rank < count]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    target: float = TARGET_CHANCE,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's largest inner products among ``vectors``.

    Both inputs have vec_id and embedding.  A query is never its own
    neighbour; ties go to the smaller vec_id, which is unique.  Vectors that are null, zero or
    hold null or non-finite components take no part, nor do those of another
    length than most.  A query has fewer than ``neighbours`` rows only if there are
    fewer other vectors.
    """
    usable = lambda df: (
        df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where("vec_id is not null and exists(vector, x -> x <> 0)")
        .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    )
    lengths = usable(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    alike = F.size("vector") == lengths.n
    vectors, queries = usable(vectors).where(alike), usable(queries).where(alike)
    hasher = _fit(vectors, lengths.n, neighbours)
    shared = vectors.sparkSession.sparkContext.broadcast(hasher)
    per_region = CELLS ** (PROJECTIONS - _REGION_PROJECTIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for table, buckets in enumerate(shared.value.buckets(_matrix(batch.column("vector")))):
                    region = table * _REGIONS + buckets // per_region
                    columns = [batch.column("vec_id"), batch.column("vector"), pa.array(region.astype(np.int32)), pa.array((buckets % per_region).astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "region", "bucket"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                visits = shared.value.visits(_matrix(part.column("vector")), target, held, neighbours + 1)
                for table, region in product(range(TABLES), range(_REGIONS)):
                    inside = visits[table, :, region * per_region : (region + 1) * per_region]
                    rows = np.flatnonzero(inside.any(axis=1))
                    mask = inside[rows] @ (1 << np.arange(per_region, dtype=np.int64))
                    columns = [part.column("vec_id").take(pa.array(rows)), part.column("vector").take(pa.array(rows)), pa.array(np.full(len(rows), table * _REGIONS + region, dtype=np.int32)), pa.array(mask.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "region", "bucket"])

    def search(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        sides = [table.filter(pa.array(side)).combine_chunks() for side in (is_query, ~is_query)]
        found = []
        if all(side.num_rows for side in sides):
            (ids, masks, wanted), (rows, buckets, known) = (
                (s["vec_id"].to_numpy(), s["bucket"].to_numpy(), _matrix(s["vector"].combine_chunks())) for s in sides
            )
            for bucket in np.unique(buckets):
                r = np.flatnonzero(buckets == bucket)
                visiting = np.flatnonzero(masks >> bucket & 1)
                for start in range(0, len(visiting), 512):
                    q = visiting[start : start + 512]
                    i, j, score = _best(wanted[q], known[r], ids[q], rows[r], neighbours)
                    found.append((ids[q[i]], rows[r[j]], score))
        a, b, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        order = np.lexsort((b, -score, a))
        a, b, score = a[order], b[order], score[order]
        keep = np.arange(len(a)) - np.searchsorted(a, a) < neighbours
        return pa.table({"query_id": a[keep], "vec_id": b[keep], "score": score[keep]})

    schema = "vec_id bigint, vector array<double>, region int, bucket int"
    placed = materialize(vectors.mapInArrow(place, schema))
    # One more than ``neighbours`` is asked for, as a query can meet itself.  There is one count per bucket.
    counts = placed.groupBy("region", "bucket").count().toArrow()
    held = np.zeros(TABLES * CELLS**PROJECTIONS, dtype=np.int64)
    held[counts["region"].to_numpy() * per_region + counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    held = held.reshape(TABLES, -1)
    # Regions with many rows are cut into blocks, and their queries go to every block.
    blocks = materialize(placed.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    rows = placed.join(F.broadcast(blocks), "region").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    asked = queries.mapInArrow(probe, schema).join(F.broadcast(blocks), "region").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = rows.withColumn("is_query", F.lit(False)).unionByName(asked.withColumn("is_query", F.lit(True)))
    found = met.groupBy("region", "block").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
