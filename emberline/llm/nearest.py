"""Exact search for the vectors of largest inner product, over a pivot-distance index.

Each vector is filed under its nearest pivot, in order of its distance to it,
and the order is cut into annuli of bounded size. By the triangle inequality
a query's distances to the pivots bound every product within an annulus. A
query first searches its most promising annulus, and then only those whose
bound reaches the worst of the results it has.

Products become distances by one more coordinate that gives all stored
vectors the same length: the nearest vector is then the one of largest product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.samples import sample_rows
from emberline.llm.shared import Shared
from emberline.session import scratch_path
from emberline.sources.tables import read_table

PIVOTS = 64
# Vectors per annulus, and the most annuli, so that their directory can go to every task.
ANNULUS_ROWS = 4096
MOST_ANNULI = 1 << 16
# Queries that meet an annulus in one task.
QUERIES_AT_ONCE = 8192
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(rows: DataFrame, scale: int = 64, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``: each component times ``scale``, rounded down.

    Vectors that are null, empty, or hold a null or non-finite component take
    no part, nor do null ids. A repeated id counts once, with its smallest vector.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


class Pivots(NamedTuple):
    """Pivot vectors, the squared length that all stored vectors are raised to, and the annuli."""

    vectors: np.ndarray
    length2: float
    annuli: pd.DataFrame

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """The added coordinate of stored vectors."""
        return np.sqrt(np.maximum(0, self.length2 - (vectors**2).sum(axis=1)))

    def distances(self, vectors: np.ndarray, lifted: np.ndarray | float) -> np.ndarray:
        """Distance of each vector, with its added coordinate, to each pivot."""
        products = vectors @ self.vectors.T + np.outer(np.broadcast_to(lifted, len(vectors)), self.lift(self.vectors))
        lengths = (vectors**2).sum(axis=1) + np.broadcast_to(lifted, len(vectors)) ** 2
        return np.sqrt(np.maximum(0, lengths[:, None] + self.length2 - 2 * products))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest product each query can have in each annulus, with room for rounding."""
        away = self.distances(queries, 0.0)[:, self.annuli["pivot"]]
        gap = np.maximum(0, np.maximum(away - self.annuli["far"].to_numpy(), self.annuli["near"].to_numpy() - away))
        lengths = (queries**2).sum(axis=1)[:, None] + self.length2
        return (lengths - gap**2) / 2 + 1e-6 * lengths + 1e-3


def build_index(vectors: DataFrame) -> tuple[DataFrame, Pivots]:
    """Store every vector with its annulus; the pivots are a sample of PIVOTS vectors."""
    spark = vectors.sparkSession
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = vectors.agg(F.count("*"), F.max(squares)).first()
    chosen = [r.v for r in sample_rows(vectors, "vec_id", PIVOTS).collect()]
    pivots = Pivots(np.array(chosen, float), float(longest or 0), pd.DataFrame())
    shared = Shared(spark, pivots)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = np.stack(batch.v).astype(float)
                away = shared.value.distances(found, shared.value.lift(found))
                yield batch.assign(pivot=away.argmin(axis=1), away=away.min(axis=1))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(annulus=TaskContext.get().partitionId())

    parts = min(MOST_ANNULI, -(-count // ANNULUS_ROWS) or 1)
    filed = vectors.mapInPandas(file, "vec_id long, v array<long>, pivot int, away double")
    path = scratch_path(spark, "vector-index")
    # Equal vectors are equally far from their pivot; their ids let them be spread all the same.
    (filed.repartitionByRange(parts, "pivot", "away", F.xxhash64("vec_id"))
     .mapInPandas(number, "vec_id long, v array<long>, pivot int, away double, annulus int").write.parquet(path))
    index = spark.read.parquet(path)
    annuli = (index.groupBy("annulus", "pivot").agg(F.min("away").alias("near"), F.max("away").alias("far"))
              .toPandas().sort_values(["annulus", "pivot"], ignore_index=True))
    return index, pivots._replace(annuli=annuli)


def best_products(queries: np.ndarray, query_ids: np.ndarray, stored: np.ndarray, ids: np.ndarray,
                  k: int) -> pd.DataFrame:
    """Each query's ``k`` largest products with other ids; ``ids`` ascend, so that ties go to smaller ones."""
    exact = float if np.abs(queries).max() * np.abs(stored).max() * stored.shape[1] < 2**53 else np.int64
    scores = (queries.astype(exact) @ stored.astype(exact).T).astype(np.int64)
    allowed = query_ids[:, None] != ids[None, :]
    scores[~allowed] = np.iinfo(np.int64).min
    k = min(k, len(ids))
    worst = np.partition(scores, -k, axis=1)[:, -k][:, None]
    above, level = scores > worst, scores == worst
    room = k - above.sum(axis=1)
    rows, columns = np.nonzero((above | (level & (np.cumsum(level, axis=1) <= room[:, None]))) & allowed)
    return pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores[rows, columns]})


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Every query's ``k`` largest inner products with other vectors: query_id, rank, vec_id, score.

    ``vectors`` holds ``vec_id`` and ``v`` (whole numbers), as whole_vectors()
    makes them; ``is_query`` picks the queries among them. Ties go to the
    smaller id; a query with fewer than ``k`` partners gets them all. Products
    are exact up to 2**63. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    vectors.write.parquet(path)
    vectors = spark.read.parquet(path)
    if not vectors.take(1):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index, pivots = build_index(vectors)
    queries = vectors.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    parts = -(-queries.count() // QUERIES_AT_ONCE) or 1
    shared = Shared(spark, pivots)
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def route(first: bool):
        """Send queries to their most promising annulus, or to all others that may hold better results."""
        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            numbers, starts = np.unique(shared.value.annuli["annulus"], return_index=True)
            for batch in batches:
                if len(batch):
                    bounds = np.maximum.reduceat(shared.value.bounds(np.stack(batch.q).astype(float)), starts, axis=1)
                    best = np.arange(len(numbers)) == bounds.argmax(axis=1)[:, None]
                    rows, columns = np.nonzero(
                        best if first else ~best & (bounds >= batch.least.to_numpy(float)[:, None]))
                    yield pd.DataFrame({"annulus": numbers[columns], "query_id": batch.query_id.to_numpy()[rows],
                                        "q": batch.q.to_numpy()[rows]})
        return send

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        stored = stored.sort_values("vec_id")
        matrix, ids = np.stack(stored.v), stored.vec_id.to_numpy()
        return pd.concat([best_products(np.stack(asked.q[at:at + 256]), asked.query_id[at:at + 256].to_numpy(),
                                        matrix, ids, k) for at in range(0, len(asked), 256)])

    def results(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInPandas(route(first), "annulus int, query_id long, q array<long>").withColumn(
            "part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
        path = scratch_path(spark, "vector-results")
        (index.select("annulus", "part", "vec_id", "v").groupBy("annulus", "part")
         .cogroup(sent.groupBy("annulus", "part")).applyInPandas(search, FOUND).write.parquet(path))
        return spark.read.parquet(path)

    near = results(queries.withColumn("least", F.lit(0.0)), first=True)
    worst = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least"))
    floors = queries.join(worst, "query_id", "left").fillna(float("-inf"), ["least"])
    place = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return (near.union(results(floors, first=False)).withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return top_products(whole_vectors(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
