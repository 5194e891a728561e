"""Documents packed into token sequences of one length, by a configuration linear program.

A configuration is a set of lengths that fit into one sequence together. The
program asks how often to use each configuration so that all documents find a
place in as few sequences as possible. It only sees how many documents have
each length, so its size doesn't depend on the corpus. Multiplicative weights
make lengths with many documents left attractive, a knapsack dynamic program
finds the best configuration at these prices, and the fractional counts are
rounded; what rounding leaves over goes to the sequences it fits best.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import BROADCAST_KEYS, stored
from voltaic.llm.words import pieces as pieces_of

#: Tokens of a sequence, and the id that ends each document.
CAPACITY, END = 4096, 1
#: Bytes of text that are encoded together.
ENCODED = 4 << 20
#: Lengths that one knapsack chooses from, drawn by how much of each is left.
CHOICE = 64
#: How strongly weights fall with the part of a length that has a place: in the draw, and in the price.
DRAW, PRICE = 8.0, 0.1
#: Part of its scarcest length's documents that a configuration takes at once.
STEP = 0.5


class Plan(NamedTuple):
    """Runs of places: the documents ``first``, ``first + 1``, ... of one length go to consecutive sequences."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def knapsack(lengths: np.ndarray, most: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each length to take, at most ``most``, for the highest price within ``capacity``."""
    best = np.zeros(capacity + 1)
    chosen = []
    for i, (length, left, price) in enumerate(zip(lengths.tolist(), most.tolist(), prices.tolist(), strict=True)):
        left, copies = min(left, capacity // length), 1
        while left > 0:  # any number is a sum of these
            copies = min(copies, left)
            size = copies * length
            value = best[: capacity + 1 - size] + copies * price
            better = value > best[size:]
            np.copyto(best[size:], value, where=better)
            chosen.append((i, copies, size, better))
            left, copies = left - copies, 2 * copies
    taken, room = np.zeros(len(lengths), np.int64), capacity
    for i, copies, size, better in reversed(chosen):
        if room >= size and better[room - size]:
            taken[i] += copies
            room -= size
    return taken


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """A fractional solution: positions in ``lengths``, copies of each, and how often to use them.

    Every length ends with all of its documents placed and none twice.
    """
    rng = np.random.default_rng(seed)
    placed = np.zeros(len(lengths))  # part of each length's documents
    found = []
    while len(open_ := np.flatnonzero(placed < 1 - 1e-9)):
        if len(open_) > CHOICE:
            drawn = rng.gumbel(size=len(open_)) - DRAW * placed[open_]
            open_ = np.sort(open_[np.argpartition(-drawn, CHOICE)[:CHOICE]])
        left = (1 - placed[open_]) * counts[open_]
        taken = knapsack(lengths[open_], np.ceil(left - 1e-9).astype(np.int64), lengths[open_] * np.exp(-PRICE * placed[open_]), capacity)
        some = taken > 0
        at, taken = open_[some], taken[some]
        last = (left[some] / taken).min()
        times = min(last, max(1.0, STEP * (counts[at] / taken).min()))
        placed[at] += taken * times / counts[at]
        found.append((at, taken, times))
    return found


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Plan:
    """Places for ``counts`` documents of each of the ascending ``lengths``."""
    found = configurations(lengths, counts, capacity)
    used, sequences = np.zeros(len(lengths), np.int64), 0
    runs: list[tuple[int, int, int, int]] = []
    times = np.array([t for *_, t in found])
    whole = np.floor(times + 1e-9).astype(np.int64)
    nearest = np.argsort(whole - times, kind="stable")
    for copies in (whole, np.ones_like(whole)):  # round down, then up as long as documents are left
        for i in nearest.tolist():
            at, taken, _ = found[i]
            n = int(min(copies[i], ((counts[at] - used[at]) // taken).min()))
            if n > 0:
                offset = 0
                for kind, each in zip(at.tolist(), taken.tolist(), strict=True):
                    for _ in range(each):
                        runs.append((int(lengths[kind]), int(used[kind]), sequences, offset))
                        used[kind] += n
                        offset += int(lengths[kind])
                sequences += n
    room: list[tuple[int, int]] = []  # what is free in the sequences of the rest
    for kind in range(len(lengths) - 1, -1, -1):
        length = int(lengths[kind])
        for rank in range(int(used[kind]), int(counts[kind])):
            i = bisect_left(room, (length, 0))
            if i == len(room):
                free, sequence, sequences = capacity, sequences, sequences + 1
            else:
                free, sequence = room.pop(i)
            runs.append((length, rank, sequence, capacity - free))
            insort(room, (free - length, sequence))
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 4).T)


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Token ids of each text and an ``end`` id, cut only where they exceed ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a tokenizers file, read by the driver; it must
    drop white space. Returns a row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (ids before it), ``length``, ``ids`` (32 bits each, little-endian),
    and ``part`` and ``nth``, which number the pieces of each length. A null or
    empty text is its ``end`` id alone.
    """
    model = Path(tokenizer).read_text("utf-8")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from voltaic.llm.word_ids import word_ids  # the worker's own module remembers words between tasks

        encoder, part = word_ids(model), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in pieces_of(batches, most=ENCODED):
            ids, sizes = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end).astype("<u4")
            sizes = sizes + 1
            cuts = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(sizes)), cuts)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            length = np.minimum(capacity, sizes[rows] - piece * capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(rows), np.int64)
            nth[order] = seen[ranked] + np.arange(len(rows)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=capacity + 1)
            bounds = 4 * np.concatenate(([0], np.cumsum(length)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity),
                "length": pa.array(length),
                "ids": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]).cast(pa.binary()),
                "part": pa.array(np.full(len(rows), part, np.int32)),
                "nth": pa.array(nth),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, nth long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's place in as few sequences as can be found.

    ``pieces`` is a stored table with ``length``, ``part`` and ``nth`` of
    ``tokenize``; its other columns stay. Only the number of pieces of each
    length reaches the driver.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "lengths")
    histogram = np.array(sorted(map(tuple, before.groupBy("length").agg(F.sum("n")).collect())), np.int64).reshape(-1, 2).T
    plan = plan_sequences(*histogram, capacity)
    kinds = np.searchsorted(plan.length, np.arange(capacity + 2))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.empty(len(rank), np.int64)
            for kind in np.unique(length):
                rows = length == kind
                runs = slice(kinds[kind], kinds[kind + 1])
                at[rows] = runs.start + np.searchsorted(plan.first[runs], rank[rows], "right") - 1
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(plan.sequence[at] + rank - plan.first[at]), pa.array(plan.offset[at])], [*kept.schema.names, "sequence_id", "offset"])

    before = before.drop("n")
    ranked = pieces.join(F.broadcast(before) if before.count() <= BROADCAST_KEYS else before, ["part", "length"])
    kept = pieces.drop("part", "nth")
    return (ranked.select(*kept.columns, (F.col("before") + F.col("nth")).alias("rank"))
            .mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", sequence_id long, offset long"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and ``starts``, the offsets at which pieces begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"), F.col("parts.offset").alias("starts")))


def default_tokenizer() -> str:
    """The tokenizer with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 4096 tokens."""
    pieces = stored(tokenize(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer()), "pieces")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
