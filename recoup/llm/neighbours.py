"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors get one more component that makes them equally long, so the largest inner
product is the smallest distance. Each table cuts Gaussian projections into cells of
equal width; a bucket is one cell in every projection. A query visits the buckets
around its own in the order in which they are likely to hold its neighbours, and
what all tables find is ranked by exact inner products.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoup.llm.store import written

_ROWS = 20_000  # index rows per task, and the most of one bucket that stay together


class Tables:
    """The hash tables: projections, offsets and perturbations, equal on every machine."""

    def __init__(self, size: int, longest: float, tables: int, hashes: int, width: float, probes: int, seed: int):
        draw = np.random.default_rng(seed)
        self.longest, self.probes = longest, probes
        self.directions = draw.normal(size=(tables, size + 1, hashes)) / (width * longest)
        self.offsets = draw.random((tables, 1, hashes))
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=hashes)))
        self.names = draw.integers(1, 1 << 62, hashes) | 1

    def _bucket(self, table: int, cells: np.ndarray) -> np.ndarray:
        return cells @ self.names * (2 * table + 1)

    def _places(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.hstack([vectors, last[:, None]]) @ self.directions + self.offsets

    def index(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector, by table."""
        last = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(1)))
        cells = np.floor(self._places(vectors, last)).astype(np.int64)
        return np.array([self._bucket(table, own) for table, own in enumerate(cells)])

    def visit(self, vectors: np.ndarray) -> np.ndarray:
        """The buckets that each query visits, by table, likeliest first. A step to a
        neighbouring cell costs the squared distance to its border."""
        lengths = np.maximum(np.sqrt((vectors**2).sum(1)), 1e-300)
        places = self._places(vectors / lengths[:, None] * self.longest, np.zeros(len(vectors)))
        found = []
        for table, own in enumerate(places):
            cells = np.floor(own)
            below = own - cells
            cost = below**2 @ (self.steps < 0).T + (1 - below) ** 2 @ (self.steps > 0).T
            order = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
            found.append(self._bucket(table, cells.astype(np.int64)[:, None, :] + self.steps[order]))
        return np.array(found)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _indexed(tables: Tables):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for buckets in tables.index(_matrix(batch.column(1))):
                    yield pa.RecordBatch.from_arrays([pa.array(buckets), *batch.columns], ["bucket", "vec_id", "vector"])

    return task


def _visited(tables: Tables):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets = np.concatenate(tables.visit(_matrix(batch.column(1))), axis=1)
                offsets = np.arange(len(buckets) + 1, dtype=np.int32) * buckets.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["query_id", "query", "buckets"])

    return task


def _rank(k: int, tables: int):
    """A function giving the best rows of an index part for each query that visits it."""
    names = ["query_id", "vec_id", "score"]

    def task(index: pa.Table, queries: pa.Table) -> pa.Table:
        results: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if index.num_rows and queries.num_rows:
            cells, place = np.unique(index["cell"].to_numpy(), return_inverse=True)
            ids, vectors = index["vec_id"].to_numpy(), _matrix(index["vector"])
            asked, lists = queries["query_id"].to_pylist(), queries["cells"]
            wanted_by = _matrix(queries["query"])
            most = k * tables  # rows that may hold no more than k different vectors
            for first in range(0, len(asked), 128):
                block = wanted_by[first : first + 128] @ vectors.T
                for offset, rough in enumerate(block):
                    query_id, query = asked[first + offset], wanted_by[first + offset]
                    visited = lists[first + offset].as_py()
                    open_rows = ids != query_id
                    if visited is not None:  # null: all of them
                        open_rows &= np.isin(cells, visited)[place]
                    rows = np.flatnonzero(open_rows)
                    if len(rows) > most:
                        near = rough[rows]
                        least = np.partition(near, len(near) - most)[len(near) - most]
                        rows = rows[near >= least - 1e-9 * max(1.0, abs(least))]
                    # Row by row, so that equal vectors get equal scores wherever they stand.
                    scores = (vectors[rows] * query).sum(axis=1)
                    unique, at = np.unique(ids[rows], return_index=True)
                    best = at[np.lexsort((unique, -scores[at]))[:k]]
                    for result, values in zip(results, (np.full(len(best), query_id), ids[rows[best]], scores[best]), strict=True):
                        result.append(values)
        return pa.table(dict(zip(names, map(np.concatenate, results), strict=True)))

    return task


def _usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = 3,
    hashes: int = 8,
    width: float = 3.0,
    probes: int = 96,
    seed: int = 5,
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row.

    ``queries`` is a condition on ``vec_id``; all rows but the query's own are
    candidates. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, ties by id.
    Rows without an id, and vectors that are null, zero, not finite or of another
    length than most, take no part. Of rows that share an id, the one with the lowest
    vector counts. A query that finds fewer than ``k`` rows is compared with all.

    ``width`` is in units of the longest vector. Narrower cells and fewer probes read
    less of the index and find fewer neighbours; the defaults suit vectors whose
    neighbours are hardly nearer than chance.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == size["size"]).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.agg(F.sqrt(F.max(square))).first()[0]
    asked = rows.filter(queries)
    hashed = Tables(size["size"], longest, tables, hashes, width, probes, seed)

    # Of equal vectors, only the first k + 1 can be among the k nearest of a query.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("place", F.row_number().over(equal)).filter(F.col("place") <= k + 1).drop("place")
    index = written(candidates.mapInArrow(_indexed(hashed), "bucket long, vec_id long, vector array<double>"), "vector-index")

    # Large buckets are split, and cells (parts of buckets) dealt to tasks.
    cuts = index.groupBy("bucket").agg(F.ceil(F.count("*") / _ROWS).alias("cuts"))
    parts = index.count() // _ROWS + 1
    cell = F.xxhash64("bucket", "cut")
    part = F.pmod("cell", F.lit(parts)).alias("part")
    stored = index.join(cuts, "bucket").withColumn("cut", F.pmod(F.xxhash64("vec_id"), "cuts")).withColumn("cell", cell)
    stored = stored.select(part, "cell", "vec_id", "vector")
    probes_of = asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    visits = (
        probes_of.mapInArrow(_visited(hashed), "query_id long, query array<double>, buckets array<long>")
        .select("query_id", F.explode(F.array_distinct("buckets")).alias("bucket"))
        .join(cuts, "bucket")
        .withColumn("cut", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
        .withColumn("cell", cell)
        .groupBy("query_id", part).agg(F.collect_list("cell").alias("cells"))
    )

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    def searched(visits: DataFrame) -> DataFrame:
        asked_by_part = visits.join(probes_of, "query_id").select("part", "query_id", "query", "cells")
        return stored.groupBy("part").cogroup(asked_by_part.groupBy("part")).applyInArrow(
            _rank(k, tables), "query_id long, vec_id long, score double"
        )

    first = written(ranked(searched(visits)), "neighbours")
    full = first.groupBy("query_id").count().filter(F.col("count") >= k)
    short = probes_of.select("query_id").join(full, "query_id", "left_anti")
    if not short.isEmpty():
        everywhere = short.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        all_of = searched(everywhere.withColumn("cells", F.lit(None).cast("array<long>")))
        first = first.join(full, "query_id", "left_semi").unionByName(ranked(all_of))
    return first.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
