"""Exact top-k inner products over norm-sorted vectors.

Queries and candidates meet in cells of bounded size. A cell goes through its
candidates by falling length. Both sides are rotated so that the first
coordinates carry most of the variance; their partial sum plus the product of
the remaining lengths (Cauchy-Schwarz) bounds a score from above, and only
candidates whose bound reaches a query's k-th best score so far are scored in
full. The search ends when no remaining length can reach it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Queries and candidates in a cell, on average, and candidates that are bounded together.
CELL_QUERIES, CELL_VECTORS, STEP = 4096, 4096, 256
#: Vectors on which the rotation is fitted at most (it decides the speed, not the result).
ROTATION_ROWS = 10_000


def rotation(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of dimensions, the right singular vectors of a bounded sample."""
    rows = [np.array(r["vector"]) for r in vectors.select("vector").limit(ROTATION_ROWS).collect()]
    groups = ((n, np.array([r for r in rows if len(r) == n])) for n in {len(r) for r in rows})
    return {n: np.linalg.svd(x.T @ x)[0] for n, x in groups}


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, turn: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, vector id, score) of at least each query's k best, ties by smaller id."""
    if turn is None:
        turn = np.eye(queries.shape[1])
    head = max(1, queries.shape[1] // 4)
    order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
    vectors, ids = vectors[order], ids[order]
    q, x = queries @ turn, vectors @ turn
    q_length, x_length = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
    q_rest, x_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(x[:, head:], axis=1)
    top = np.full((len(q), k), -np.inf)  # each query's best scores so far, in no order
    top_ids = np.full((len(q), k), np.iinfo(np.int64).max)
    for begin in range(0, len(x), STEP):
        slack = 1e-9 * q_length * x_length[begin] + 1e-6  # rounding of the rotated sums
        least = top.min(1) - slack
        alive = np.flatnonzero(q_length * x_length[begin] >= least)
        if not len(alive):
            break
        part = slice(begin, begin + STEP)
        bound = q[alive, :head] @ x[part, :head].T + q_rest[alive, None] * x_rest[part]
        who, what = np.nonzero((bound >= least[alive, None]) & (query_ids[alive, None] != ids[part]))
        who, what = alive[who], what + begin
        score = np.einsum("ij,ij->i", queries[who], vectors[what])
        all_who = np.concatenate((np.repeat(np.arange(len(q)), k), who))
        all_score, all_ids = np.concatenate((top.ravel(), score)), np.concatenate((top_ids.ravel(), ids[what]))
        ranked = np.lexsort((all_ids, -all_score, all_who))
        first = np.searchsorted(all_who[ranked], np.arange(len(q)))
        keep = ranked[first[:, None] + np.arange(k)]
        top, top_ids = all_score[keep], all_ids[keep]
    who, place = np.nonzero(np.isfinite(top))
    return who, top_ids[who, place], top[who, place]


def search(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (doubles); rows with a null id,
    a null vector or a null or non-finite component take no part, and only
    vectors of equal size meet. Rows that repeat an id count as that vector
    itself for its query, and once each as candidates of others. Returns
    ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and
    ``score``; fewer rows where there are fewer candidates. Scores of
    integer vectors are exact below 2^53.
    """
    sound = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = vectors.filter(sound).select("vec_id", "vector", F.size("vector").alias("n"))
    queries = vectors.filter(is_query).dropDuplicates()
    rows, columns = queries.count() // CELL_QUERIES + 1, vectors.count() // CELL_VECTORS + 1
    place = lambda parts, salt: F.pmod(F.xxhash64("vec_id", "vector", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    # a vector that many rows repeat would fill one column, so rows are dealt out by a random number as well
    spread = F.pmod(place(columns, 1) + F.monotonically_increasing_id(), F.lit(columns)).cast("int")
    cells = (queries.select("vec_id", "vector", "n", F.lit(True).alias("asks"), place(rows, 0).alias("row"), every(columns).alias("column"))
             .union(vectors.select("vec_id", "vector", "n", F.lit(False), every(rows), spread)))
    turns = rotation(vectors)

    def cell(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        n = table.column("n")[0].as_py()
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, n)
        ids = table.column("vec_id").to_numpy()
        who, found, score = best(values[asks], ids[asks], values[~asks], ids[~asks], k, turns.get(n)) if n and asks.any() and not asks.all() else (np.zeros(0, int),) * 3
        return pa.table({"query_id": ids[asks][who], "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})

    found = cells.groupBy("n", "row", "column").applyInArrow(cell, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th embedding with all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(finite).select("vec_id", whole.alias("vector"))
    return search(table, F.col("vec_id") % 50 == 0, 5).withColumn("score", F.col("score").cast("long"))
