"""Exact duplicates by counting quotient filters.

A fingerprint's leading bits (the quotient) name a block, the rest (the
remainder) is stored sorted beside its count. Every partition builds such
filters for its own rows; merging two is a sorted merge that adds counts, so
nothing is lost and copies are summed before the shuffle. Only fingerprints
counted more than once lead to a comparison of whole texts, by length and
SHA-256 over all bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.session import ensure_checkpoint_dir

#: Entries that one block of the merged filter holds on average, and that a partition gathers before it writes.
BLOCK_ENTRIES = 1 << 19


def build_filters(quotient_bits: int):
    """Function for ``mapInArrow``: fingerprints in, filter blocks out."""

    def blocks(fingerprints: np.ndarray) -> pa.RecordBatch:
        values, counts = np.unique(fingerprints, return_counts=True)
        quotients = (values >> np.uint64(64 - quotient_bits)).astype(np.int64)
        bounds = np.flatnonzero(np.diff(quotients, prepend=-1, append=-1))
        remainders = values & np.uint64((1 << (64 - quotient_bits)) - 1)
        return pa.RecordBatch.from_pydict({
            "block": quotients[bounds[:-1]],
            "remainders": [remainders[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)],
            "counts": [counts[a:b].astype(np.int64).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)],
        })

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= BLOCK_ENTRIES:
                yield blocks(np.concatenate(held))
                held = []
        if sum(map(len, held)):
            yield blocks(np.concatenate(held))

    return build


def merge_filters(quotient_bits: int):
    """Function for ``applyInPandas`` on one block: the fingerprints counted more than once."""

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        remainders = np.frombuffer(b"".join(blocks["remainders"]), np.uint64)
        counts = np.frombuffer(b"".join(blocks["counts"]), np.int64)
        order = np.argsort(remainders, kind="stable")
        firsts = np.flatnonzero(np.diff(remainders[order], prepend=~remainders[order[:1]]))
        repeated = remainders[order][firsts][np.add.reduceat(counts[order], firsts) > 1]
        quotient = np.uint64(int(blocks["block"].iloc[0]) << (64 - quotient_bits))
        return pd.DataFrame({"fingerprint": (repeated | quotient).view(np.int64)})

    return merge


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of a one-column table of longs that occur more than once; ``rows`` sizes the blocks."""
    bits = max(6, (rows // BLOCK_ENTRIES).bit_length())
    built = fingerprints.mapInArrow(build_filters(bits), "block long, remainders binary, counts binary")
    return built.groupBy("block").applyInPandas(merge_filters(bits), "fingerprint long")


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are equal once each run of white space counts as one space.

    Returns one row per input row: the key, ``keep_id`` (smallest key of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text counts
    as empty; null keys count as members but are never kept unless all keys
    of the group are null; rows with equal keys are all members. An empty
    table gives an empty result, other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = (docs.select(F.col(key).alias("doc_id"), plain.alias("plain"))
            .select("doc_id", F.xxhash64("plain").alias("fingerprint"), F.octet_length("plain").alias("n_bytes"), F.sha2("plain", 256).alias("text_sha256"))
            .checkpoint())
    suspects = rows.join(repeated_fingerprints(rows.select("fingerprint"), rows.count()), "fingerprint", "left_semi")
    same = ["n_bytes", "text_sha256"]
    groups = suspects.groupBy(*same).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1")
    return (rows.join(groups, same, "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return group_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
