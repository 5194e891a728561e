"""Remove passages that occur more than once, by relative Lempel-Ziv parsing.

The reference is the whole corpus. It is indexed by phrases: each window of
``length`` words has one anchor, the leftmost smallest hash among its word
blocks of half that length, and the consecutive windows of one anchor form a
phrase. Equal windows have equal anchors, so the index splits into reference
blocks by anchor and a document meets just the blocks that can hold its text.
Parsing extends a factor while phrases are copies of indexed ones; where a
factor ends inside a phrase, the windows of that phrase are checked one by
one. Factors and checked windows of ``length`` words or more are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.tables import matching, stored
from voltaic.llm.words import hashes, pieces, ranges, split, windows

def leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest of each ``width`` consecutive values."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[: len(at) - step], at[step:]
        at, reach = np.where(values[left] <= values[right], left, right), reach + step
    return at


def phrases(length: int):
    """Function for ``mapInArrow``: the phrases of each document, with their anchors."""
    block = length // 2 + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split(piece.column("text"))
            if len(words.starts) < length:
                continue
            each, row = hashes(words), np.repeat(np.arange(piece.num_rows), np.diff(words.first))
            blocks = windows(each, block)
            anchors = leftmost_smallest(blocks, length - block + 1)
            inside = np.flatnonzero(row[: len(anchors)] == row[length - 1 :])
            bounds = np.flatnonzero(np.diff(anchors[inside], prepend=-1))
            if not len(bounds):
                continue
            starts, counts = inside[bounds], np.diff(bounds, append=len(inside))
            yield pa.RecordBatch.from_pydict({
                "anchor": blocks[anchors[starts]].view(np.int64),
                "phrase": ranges(each, starts, starts + counts + length - 1).view(np.int64),
                "row": piece.column("row").take(pa.array(row[starts])),
                "start": (starts - words.first[row[starts]]).astype(np.int32),
                "windows": counts.astype(np.int32),
            })

    return run


def single_windows(length: int):
    """Function for ``mapInArrow``: every window of the listed phrases, by its hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split(piece.column("text"))
            each, spans = hashes(words), piece.column("spans")
            row = np.repeat(np.arange(piece.num_rows), np.diff(spans.offsets.to_numpy()))
            start, count = (spans.flatten().field(k).to_numpy() for k in ("start", "windows"))
            row, start = np.repeat(row, count), np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = words.first[row] + start
            yield pa.RecordBatch.from_pydict({
                "window": ranges(each, at, at + length).view(np.int64),
                "row": piece.column("row").take(pa.array(row)),
                "start": start.astype(np.int32),
            })

    return run


def cut(length: int):
    """Function for ``mapInArrow``: remove the words that the spans' windows cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            totals, removed, spans, kept = [], [], [], []
            for text, found in zip(piece.column("text"), piece.column("spans"), strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                change = np.zeros(len(words) + 1, np.int32)
                if found.is_valid:
                    start, count = (found.values.field(k).to_numpy() for k in ("start", "windows"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count + length - 1, -1)
                covered = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0))
                spans.append([{"start": int(a), "words": int(b - a)} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                removed.append(int(covered.sum()))
                kept.append(b" ".join(compress(words, ~covered) if removed[-1] else words).decode())
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())]))), "kept_text": pa.array(kept, pa.string()),
            })

    return run


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that also start anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Repeats
    are judged on the input, in other documents and in the same one, and all
    their occurrences go. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, the removed ``spans`` (first word, number of
    words) and ``kept_text``, words joined by one space. A null text has no
    words. Rows that repeat an id and text are repeats of each other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = docs.select("row", "text").mapInArrow(phrases(length), "anchor long, phrase long, row long, start int, windows int")
    index = found.groupBy("anchor").agg(F.count("*").alias("copies"), F.min("phrase").alias("low"), F.max("phrase").alias("high")).filter("copies > 1")
    factors = stored(found.drop("phrase").join(index, "anchor").select("row", "start", "windows", (F.col("low") == F.col("high")).alias("copied")), "factors")

    span = F.struct("start", "windows")
    ends = factors.filter("not copied").groupBy("row").agg(F.collect_set(span).alias("spans"))
    singles = stored(matching(docs.select("row", "text"), ends.select("row")).join(ends, "row")
                     .mapInArrow(single_windows(length), "window long, row long, start int"), "windows")
    repeated = singles.groupBy("window").agg(F.count("*").alias("copies")).filter("copies > 1")
    checked = singles.join(repeated, "window", "left_semi").select("row", "start", F.lit(1).alias("windows"))
    spans = stored(factors.filter("copied").select("row", "start", "windows").union(checked).groupBy("row").agg(F.collect_set(span).alias("spans")), "spans")
    touched = matching(docs, spans.select("row")).join(spans, "row").select("doc_id", "text", "spans")
    whole = matching(docs, spans.select("row"), "left_anti").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return (touched.union(whole)
            .mapInArrow(cut(length), "doc_id long, n_words long, n_removed long, spans array<struct<start: int, words: int>>, kept_text string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 35 words or more that occur more than once."""
    return (remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans"))
