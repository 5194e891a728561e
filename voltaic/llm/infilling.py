"""Fill-in-the-middle training texts, rearranged in place and restored exactly.

A text is cut at two of its line ends into prefix, middle and suffix. Each
part gets its mark in one byte buffer, in reading order, and the parts then
change places by rotations: a rotation swaps two neighbouring blocks by
reversing each of them and then both together, so it needs no second copy of
the text. Running the rotations backwards and dropping the marks gives the
text back, byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.words import pieces

#: Bytes that change places at once while a block is reversed.
CHUNK = 1 << 16


class Marks(NamedTuple):
    """What precedes each part; texts that contain one of these stay as they are."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"


def reverse(buffer: np.ndarray, start: int, end: int) -> None:
    """Turn ``buffer[start:end]`` around, from both ends inwards."""
    while end - start > 1:
        step = min((end - start) // 2, CHUNK)
        left = buffer[start : start + step].copy()
        buffer[start : start + step] = buffer[end - step : end][::-1]
        buffer[end - step : end] = left[::-1]
        start, end = start + step, end - step


def rotate(buffer: np.ndarray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring blocks ``start:middle`` and ``middle:end``."""
    reverse(buffer, start, middle)
    reverse(buffer, middle, end)
    reverse(buffer, start, end)


def cuts(text: bytes, key: str, seed: int) -> tuple[int, int, int, int, int]:
    """Number of lines, the ends of prefix and middle in bytes, and two draws below 100.

    All follow from the hash of ``seed:key``, so they don't depend on where
    or how often the text is processed.
    """
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    place = lambda line: int(ends[line - 1]) if line else 0
    return len(ends), place(low), place(high), chosen % 100, order % 100


def rearrange(text: bytes, low: int, high: int, suffix_first: bool, marks: Marks) -> bytes:
    """The marked parts as prefix, suffix, middle; or as suffix, prefix, middle."""
    buffer = bytearray(text)
    for place, mark in ((high, marks.suffix), (low, marks.middle), (0, marks.prefix)):
        buffer[place:place] = mark
    view = np.frombuffer(buffer, np.uint8)
    middle = low + len(marks.prefix)
    suffix = high + len(marks.prefix) + len(marks.middle)
    rotate(view, middle, suffix, len(view))
    if suffix_first:
        rotate(view, 0, middle, middle + len(view) - suffix)
    return bytes(buffer)


def put_back(output: bytes, suffix_first: bool, marks: Marks) -> bytes:
    """The text from which ``rearrange`` made ``output``."""
    buffer = bytearray(output)
    view = np.frombuffer(buffer, np.uint8)
    middle = output.index(marks.middle)
    suffix = output.index(marks.suffix)
    if suffix_first:
        prefix = output.index(marks.prefix)
        rotate(view, 0, prefix, middle)
        suffix = middle - prefix
    rotate(view, suffix, middle, len(view))
    middle = suffix
    suffix = middle + len(output) - output.index(marks.middle)
    del view  # a buffer that is looked at can't shrink
    for place, mark in ((suffix, marks.suffix), (middle, marks.middle), (0, marks.prefix)):
        del buffer[place : place + len(mark)]
    return bytes(buffer)


def code_points(text: bytes) -> int:
    return len(text) - int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80))


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7, marks: Marks = Marks()) -> DataFrame:
    """Rearrange ``percent`` of the texts for training on gaps.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``
    and ``middle_chars`` (code points, null if plain) and ``output``. The form
    is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: the
    text as it is, for texts that are empty, contain a mark or aren't chosen.
    A null text counts as empty. Id and ``seed`` fix the cuts, so repeated ids
    are cut by the same draws; rows without an id share those of an empty one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = []
            for key, text in zip(piece.column("key").to_pylist(), piece.column("text").cast(pa.binary()).to_pylist(), strict=True):
                text = text or b""
                n, low, high, chosen, order = cuts(text, key or "", seed)
                if not text or chosen >= percent or any(mark in text for mark in marks):
                    rows.append((n, "plain", None, None, text))
                    continue
                suffix_first = order < suffix_first_percent
                rows.append((n, "spm" if suffix_first else "psm", code_points(text[:low]), code_points(text[low:high]), rearrange(text, low, high, suffix_first, marks)))
            n, form, prefix, middle, output = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    keyed = docs.select("doc_id", F.col("doc_id").cast("string").alias("key"), "text")
    return keyed.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(rearranged: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """Add ``restored``, the original text, from ``form`` and ``output`` (null stays null)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "output"):
            outputs = piece.column("output").cast(pa.binary()).to_pylist()
            texts = [x if form == "plain" or x is None else put_back(x, form == "spm", marks) for form, x in zip(piece.column("form").to_pylist(), outputs, strict=True)]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*piece.schema.names, "restored"])

    kept = rearranged.drop("restored")
    return kept.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", restored string")


def infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with digests of the output and of the text restored from it."""
    rearranged = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256).alias(f"{column}_sha256")
    return restore(rearranged).select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))
