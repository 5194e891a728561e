"""Score documents by masked pseudo-likelihood.

A small network reads the two words on either side of a hidden word and
predicts it; a document's score is the sum of its words' log-probabilities.
Words are counted over the whole corpus in a table that grows with the
vocabulary. Frequent words are classes of their own, rare ones share a class;
the network predicts the class in two halves, and the counts, joined to the
words, give the word within its class. Every
partition trains a copy on all of its documents, and the copies are averaged
by their number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.tables import BROADCAST_KEYS, stored
from voltaic.llm.words import hashes, pieces, split
from voltaic.session import ensure_checkpoint_dir

#: Classes per half (classes: its square), classes that rare words share (a power of two), hidden units.
HALF, RARE, HIDDEN = 32, 128, 16
CLASSES = HALF * HALF
OFFSETS = (-2, -1, 1, 2)
#: Words in one training step, its size, and copies that one task averages.
STEP_WORDS, RATE, MERGED = 8192, 0.15, 64
SHAPES = {"inputs": (len(OFFSETS) * (CLASSES + 1), HIDDEN), "first": (HIDDEN, HALF), "first_bias": (1, HALF), "second": (HIDDEN, HALF), "second_bias": (HALF, HALF)}


class Lexicon(NamedTuple):
    frequent: np.ndarray  # sorted hashes of the words with a class of their own
    own: np.ndarray  # their classes
    within: np.ndarray  # for each class, what to add to the log of a rare word's count for its log-probability in the class


def word_hashes(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and each text's first word."""
    words = split(piece.column("text"), lower=True)
    return hashes(words).view(np.int64), words.first


def classes_of(words: np.ndarray, known: Lexicon) -> np.ndarray:
    """Class of each word."""
    at = np.minimum(np.searchsorted(known.frequent, words), len(known.frequent) - 1)
    return np.where(known.frequent[at] == words, known.own[at], CLASSES - RARE + (words & (RARE - 1))).astype(np.int32)


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: word counts of each piece."""
    for piece in pieces(batches):
        words, counts = np.unique(word_hashes(piece)[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words, "n": counts.astype(np.int64)})


def lexicon(docs: DataFrame) -> tuple[Lexicon, DataFrame]:
    """The classes, and the count ``n`` of every ``word``."""
    counts = stored(docs.select("text").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    top = counts.orderBy(F.desc("n"), "word").limit(CLASSES - RARE).collect()
    totals = np.zeros(CLASSES, np.int64)
    for row in counts.groupBy(F.col("word").bitwiseAND(F.lit(RARE - 1)).alias("rare")).agg(F.sum("n").alias("n")).collect():
        totals[CLASSES - RARE + row["rare"]] = row["n"]
    for row in top:
        totals[CLASSES - RARE + (row["word"] & (RARE - 1))] -= row["n"]
    frequent = np.array([row["word"] for row in top], np.int64)
    own = np.argsort(frequent)
    return Lexicon(frequent[own], own, -np.log(np.maximum(totals, 1))), counts


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Input row for each word and offset; words outside the text count as one more class."""
    begin, end = (np.repeat(x, np.diff(first)) for x in (first[:-1], first[1:]))
    at = np.arange(len(classes))
    rows = np.empty((len(OFFSETS), len(classes)), np.int32)
    for k, offset in enumerate(OFFSETS):
        near = at + offset
        inside = (near >= begin) & (near < end)
        rows[k] = np.where(inside, classes[np.clip(near, 0, max(0, len(classes) - 1))], CLASSES) + k * (CLASSES + 1)
    return rows


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The network's matrices as views of one flat array."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        out[name] = flat[at : at + shape[0] * shape[1]].reshape(shape)
        at += shape[0] * shape[1]
    return out


def forward(net: dict[str, np.ndarray], rows: np.ndarray, first_half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden units and the log-probabilities of both halves (the second given the first)."""
    hidden = net["inputs"][rows[0]]
    for more in rows[1:]:
        hidden += net["inputs"][more]
    hidden = np.tanh(hidden)
    out = []
    for logits in (hidden @ net["first"] + net["first_bias"], hidden @ net["second"] + net["second_bias"][first_half]):
        logits -= logits.max(1, keepdims=True)
        out.append(logits - np.log(np.exp(logits).sum(1, keepdims=True)))
    return hidden, out[0], out[1]


def learn(start: np.ndarray, words: Lexicon):
    """Function for ``mapInArrow``: train a copy of the network on all words of a partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, seen = start.copy(), 0
        net, squares = unpack(flat), np.full(len(flat), 1e-3, np.float32)
        slope = np.zeros_like(flat)
        grad = unpack(slope)
        for piece in pieces(batches):
            each, first = word_hashes(piece)
            classes = classes_of(each, words)
            rows = contexts(classes, first)
            for begin in range(0, len(classes), STEP_WORDS):
                part = slice(begin, begin + STEP_WORDS)
                one, two = np.divmod(classes[part], HALF)
                hidden, p, q = forward(net, rows[:, part], one)
                at = np.arange(len(one))
                p, q = np.exp(p), np.exp(q)
                p[at, one] -= 1
                q[at, two] -= 1
                back = (p @ net["first"].T + q @ net["second"].T) * (1 - hidden * hidden)
                grad["first"][:], grad["second"][:], grad["first_bias"][:] = hidden.T @ p, hidden.T @ q, p.sum(0)
                for j in range(HALF):
                    grad["second_bias"][:, j] = np.bincount(one, q[:, j], HALF)
                for j in range(HIDDEN):
                    grad["inputs"][:, j] = np.bincount(rows[:, part].ravel(), np.tile(back[:, j], len(OFFSETS)), len(grad["inputs"]))
                slope /= len(one)
                squares += slope * slope
                flat -= RATE * slope / np.sqrt(squares)
            seen += len(classes)
        if seen:
            yield pa.RecordBatch.from_pydict({"network": [flat.tobytes()], "words": [seen]})

    return run


def average(networks: DataFrame) -> np.ndarray | None:
    """Mean of the copies by their words, a bounded number in each task."""

    def merge(table: pa.Table) -> pa.Table:
        total, words = np.zeros(0), 0
        for network, n in zip(table.column("network"), table.column("words").to_pylist(), strict=True):
            part = np.frombuffer(network.as_py(), np.float32) * np.float64(n)
            total, words = (total + part if words else part), words + n
        return pa.table({"network": [(total / words).astype(np.float32).tobytes()], "words": [words]})

    networks = networks.checkpoint()
    while (n := networks.count()) > 1:
        groups = -(-n // MERGED)
        key = F.pmod(F.xxhash64("network"), F.lit(groups)).alias("group")
        networks = networks.groupBy(key).applyInArrow(merge, "network binary, words long").checkpoint()
    row = networks.first()
    return np.frombuffer(row["network"], np.float32) if row else None


def train(docs: DataFrame, words: Lexicon) -> np.ndarray:
    """One pass over all documents from a fixed start."""
    start = (np.random.default_rng(0).standard_normal(sum(a * b for a, b in SHAPES.values())) * 0.1).astype(np.float32)
    trained = average(docs.select("text").mapInArrow(learn(start, words), "network binary, words long"))
    return start if trained is None else trained


def score(docs: DataFrame, words: Lexicon, counts: DataFrame, network: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (sum) and ``per_word`` (null without words) for each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = unpack(network)
        for piece in pieces(batches):
            own, first = word_hashes(piece)
            classes = classes_of(own, words)
            rows, each = contexts(classes, first), words.within[classes]
            for begin in range(0, len(classes), STEP_WORDS):
                part = slice(begin, begin + STEP_WORDS)
                one, two = np.divmod(classes[part], HALF)
                _, p, q = forward(net, rows[:, part], one)
                at = np.arange(len(one))
                each[part] += p[at, one] + q[at, two]
            sums = np.concatenate(([0.0], np.cumsum(each)))
            rare = classes >= CLASSES - RARE
            ends = np.concatenate(([0], np.cumsum(rare)))[first]
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), "n_words": np.diff(first), "classes": sums[first[1:]] - sums[first[:-1]],
                                              "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own[rare]))})

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, classes double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "class-scores")
    repeated = counts.filter("n > 1").select("word", F.log("n").alias("log_n"))  # the log of a single one is 0
    within = (scored.select("row", F.explode("rare").alias("word")).join(F.broadcast(repeated) if repeated.count() <= BROADCAST_KEYS else repeated, "word")
              .groupBy("row").agg(F.sum("log_n").alias("within")))
    total = F.col("classes") + F.coalesce("within", F.lit(0.0))
    return scored.join(within, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"))


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Train on all documents and score them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row
    per input row; null and empty texts have no words and score 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words, counts = lexicon(docs)
    return score(docs, words, counts, train(docs, words))


def fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    return pseudo_likelihood(spark.read.parquet(f"{data_dir}/documents.parquet"))
