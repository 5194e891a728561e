"""Principal components and whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred table of vectors A is never copied, squared or collected. Each
step multiplies it once by a vector and its transpose by the result, in one
pass over the rows, and adds a row to a small bidiagonal matrix B with
``A V = U B``. The singular values of B and its right vectors give the
deviations and components of A. The long left vectors U are kept as the short
vectors W with ``U = A W``, so that both sides stay orthogonal to all earlier
ones at no further pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.tables import stored

#: Sums that reach the driver for each pass.
MERGED = 8
#: Steps without new directions are left to rounding below this part of the largest deviation.
NOISE = 1e-10
#: Components with a smaller part of the largest deviation can't be told from rounding.
SMALLEST = 1e-7
#: Errors, in parts of the largest value, of a finished search and of one that only rules out larger values.
EXACT, ROUGH = 1e-14, 1e-3
#: With so few directions left, finishing them costs less than a second search.
FEW = 32


class Components(NamedTuple):
    n: int  # vectors
    sums: list  # their sum, by dimension
    basis: np.ndarray  # unit components as columns, by falling deviation
    deviations: np.ndarray  # standard deviation along each
    explained: np.ndarray  # part of all variance

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray | None:
    """Sum of ``measure`` over blocks of rows, added up on the executors (None without rows)."""

    def add(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sums = None
        for block in blocks:
            sums = block if sums is None else sums + block
        if sums is not None:
            yield pa.RecordBatch.from_pydict({"sums": [sums.astype(kind).tobytes()]})

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(measure(matrix(b)) for b in batches if b.num_rows)

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(x, kind) for b in batches for x in b.column("sums").to_pylist())

    parts = vectors.select("vector").mapInArrow(measured, "sums binary").repartition(MERGED).mapInArrow(merged, "sums binary").collect()
    return sum(np.frombuffer(p["sums"], kind) for p in parts) if parts else None


def across(vector: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """What is left of ``vector`` across all earlier unit vectors; twice, as once leaves rounding."""
    for _ in range(2 if earlier else 0):
        base = np.array(earlier)
        vector = vector - base.T @ (base @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, wanted: int, known: np.ndarray, least: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, bool]:
    """The largest singular values across the ``known`` directions and their right vectors, and whether all directions were seen.

    ``product(w)`` gives ``A^T A w`` and the squared length of ``A w``. The
    search ends when ``wanted`` triplets are right to double precision, or
    when the largest value is clearly below ``least``.
    """
    held, free = list(known), size - len(known)
    v: list[np.ndarray] = []
    w: list[np.ndarray] = []  # u = A w
    z: list[np.ndarray] = []  # A^T u
    upper = np.zeros((free + 1, free + 1))
    beta, follow = 0.0, None
    for j in range(free):
        if follow is None:  # a first or an unseen direction
            follow = across(rng.standard_normal(size), held + v)
        v.append(across(follow / np.linalg.norm(follow), held + v))
        v[-1] /= np.linalg.norm(v[-1])
        left = v[-1] - (beta * w[-1] if beta else 0)
        for _ in range(2 if w else 0):
            left = left - np.array(w).T @ (np.array(z) @ left)
        back, squared = product(left)
        alpha, largest = np.sqrt(squared), max(np.abs(upper).max(), np.sqrt(squared))
        if alpha <= NOISE * largest:
            beta, follow = 0.0, None
            w.append(np.zeros(size))
            z.append(np.zeros(size))
            continue
        upper[j, j] = alpha
        w.append(left / alpha)
        z.append(back / alpha)
        follow = across(z[-1] - alpha * v[-1], held + v)
        beta = float(np.linalg.norm(follow))
        if beta <= NOISE * largest:
            beta, follow = 0.0, None
        u, values, right = np.linalg.svd(upper[: j + 1, : j + 1])
        wrong = beta * np.abs(u[-1, :wanted])
        done = (wrong <= EXACT * values[0]).all() or wrong[0] <= ROUGH * values[0] < ROUGH * (1 - ROUGH) * least
        if beta and free - j - 1 > FEW and j + 1 >= wanted and done:
            return values[:wanted], right[:wanted] @ np.array(v), False
        upper[j, j + 1] = beta
    _, values, right = np.linalg.svd(upper[:free, :free])
    return values[:wanted], right[:wanted] @ np.array(v).reshape(free, size), True


def components(vectors: DataFrame, most: int = 8, seed: int = 0) -> Components | None:
    """Up to ``most`` principal components of ``vector``; None without rows.

    All vectors must have one length and finite components. Directions along
    which nothing varies are no components. A search that ends early is
    followed by one across what it found, as equal deviations hide each other.
    """
    whole = np.int64 if vectors.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long") else np.float64
    sums = total(vectors, lambda x: np.append(x.sum(0), len(x)), whole)
    if sums is None:
        return None
    n, sums = int(sums[-1]), sums[:-1].tolist()
    mean = np.array([s / n for s in sums])
    variance = total(vectors, lambda x: np.array([np.square(x - mean).sum()]))[0] / n

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            along = centred @ w
            return np.append(centred.T @ along, along @ along)

        found = total(vectors, both)
        return found[:-1], float(found[-1])

    values, basis = np.zeros(0), np.zeros((0, len(mean)))
    if variance > 0:
        rng = np.random.default_rng(seed)
        values, basis, all_seen = bidiagonalise(product, len(mean), most, basis, 0, rng)
        while not all_seen:
            more, directions, _ = bidiagonalise(product, len(mean), 1, basis, values[-1], rng)
            if more[0] <= values[-1] * (1 + 1e-9):
                break
            order = np.argsort(-np.append(values, more), kind="stable")[:most]
            values, basis = np.append(values, more)[order], np.vstack((basis, directions))[order]
    kept = values > SMALLEST * values.max(initial=0)
    deviations = values[kept] / np.sqrt(n)
    return Components(n, sums, basis[kept].T, deviations, deviations**2 / variance if variance else deviations)


def whiten(vectors: DataFrame, found: Components) -> DataFrame:
    """One row per vector and component: ``component`` (from 1), ``whitened`` and ``explained`` follow the other columns."""
    scale, mean, explained = found.basis / found.deviations, found.mean, found.explained
    width = len(explained)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and width:
                rows = pa.array(np.repeat(np.arange(batch.num_rows), width))
                kept = batch.drop_columns(["vector"]).take(rows)
                new = [np.tile(np.arange(1, width + 1, dtype=np.int32), batch.num_rows), ((matrix(batch) - mean) @ scale).ravel(), np.tile(explained, batch.num_rows)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, new)], [*kept.schema.names, "component", "whitened", "explained"])

    kept = vectors.drop("vector")
    return vectors.select("*").mapInArrow(run, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema) + "component int, whitened double, explained double")


def identity_error(vectors: DataFrame, found: Components) -> float:
    """Largest entry of the whitened vectors' covariance less the identity."""
    scale, mean, width = found.basis / found.deviations, found.mean, len(found.explained)

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scale
        return np.append(y.T @ y, y.sum(0))

    sums = total(vectors, moments) / found.n
    covariance = sums[: width * width].reshape(width, width) - np.outer(sums[width * width :], sums[width * width :])
    return float(np.abs(covariance - np.eye(width)).max(initial=0))


def comparable(table: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has finite components only and the length that most of these have."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = table.filter(finite & (F.size(column) > 0))
    usual = table.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return table.filter(F.size(column) == (usual["length"] if usual else 0))


def squared_deviation(found: Components) -> Column:
    """Exact sum of ``(n * x - sum) ** 2`` over the dimensions of an integer vector (null beyond 64 bits)."""
    apart = F.zip_with("vector", F.array(*map(F.lit, found.sums)), lambda x, s: F.lit(found.n).cast("long") * x - s)
    return F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))


def whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/1024, along the 8 directions in which they vary most.

    Vectors that are null, empty or hold null or non-finite components take
    no part, and neither do those of another length than most.
    """
    table = comparable(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + F.lit(100_000).cast("long"))
    vectors = stored(table.select("vec_id", steps.alias("vector")), "vectors")
    found = components(vectors)
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = whiten(vectors.withColumn("deviation", squared_deviation(found)), found)
    return rows.select("vec_id", "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(identity_error(vectors, found)).alias("identity_error"))
