"""Encode texts to SentencePiece ids, sampling distinct segmentations.

All segmentations of a text form a lattice of vocabulary pieces. Sampling
without replacement adds Gumbel noise to every segmentation and keeps the
best: an A-star search holds subtrees with the perturbed score of their best
member as an exact bound, takes the best subtree, follows it down to a leaf,
and puts the siblings it passed back with scores below its own. A piece never
runs over the start of a word, so words have lattices of their own and each
distinct word of a batch is solved once.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltaic.llm.words import mix, pieces, ranges

SPACE, SPACE_SIGN = 0x20, 0x2581
#: Stands for a space sign that the text itself contains; it is no piece, so it goes by bytes.
OWN_SIGN = 0x110000
#: Text bytes whose distinct words are solved together.
BATCH_BYTES = 1 << 19
#: A subtree whose log-probability is this low can't change a perturbed score in double precision.
NEGLIGIBLE = -45.0


class Vocabulary(NamedTuple):
    prefixes: np.ndarray  # sorted hashes of all beginnings of pieces
    slots: np.ndarray  # index of the first such hash for each 20 leading bits
    ids: np.ndarray  # piece id for each, or -1
    weights: np.ndarray  # log-weight by id
    pieces: list[str]
    byte_ids: np.ndarray  # id of each byte piece


class Lattice(NamedTuple):
    first: np.ndarray  # index of each position's first edge, and the number of edges
    at: np.ndarray  # position where an edge begins
    length: np.ndarray  # code points that an edge covers
    piece: np.ndarray  # its piece id; below 0: code point -1 - id by bytes
    log_p: np.ndarray  # log-probability of the edge, given its position
    sums: np.ndarray  # running sum of probabilities over all edges


def load_vocabulary(path: str, temperature: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model. Ranks, which BPE models keep as scores, become Zipf weights -log(2 + rank)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    names, scores = [model.id_to_piece(i) for i in every], np.array([model.get_score(i) for i in every])
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) and SPACE_SIGN not in map(ord, names[i].lstrip(chr(SPACE_SIGN)))]
    if (scores == np.round(scores)).all():
        scores = -np.log(2 - scores)
    known = {names[i][:n]: -1 for i in plain for n in range(1, len(names[i]) + 1)} | {names[i]: i for i in plain}
    points = np.frombuffer("".join(known).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(k) for k in known])
    hashed = ranges(mix(points), ends - [len(k) for k in known], ends)
    order = np.argsort(hashed)
    hashed = hashed[order]
    slots = np.searchsorted(hashed >> np.uint64(44), np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
    return Vocabulary(np.append(hashed, np.uint64((1 << 64) - 1)), slots, np.append(np.array(list(known.values()), np.int32)[order], -1), scores / temperature, names, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))


def solve(points: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """The lattices of many words that stand one after the other; ``ends`` has each position's end of word."""
    at, length, found = np.arange(len(points), dtype=np.int32), 0, []
    scattered = mix(points.astype(np.uint64))
    lone = np.ones(len(points), bool)  # no piece for the code point by itself
    while len(at):
        length += 1
        keys = ranges(scattered, at, at + length)
        slot = vocabulary.slots[keys >> np.uint64(44)]
        while len(late := np.flatnonzero(vocabulary.prefixes[slot] < keys)):
            slot[late] += 1
        known = vocabulary.prefixes[slot] == keys
        at, ids = at[known], vocabulary.ids[slot[known]]
        found.append((at[ids >= 0], np.full((ids >= 0).sum(), length, np.int32), ids[ids >= 0]))
        if length == 1:
            lone[found[0][0]] = False
        at = at[at + length < ends[at]]
    bare = np.flatnonzero(lone).astype(np.int32)
    found.append((bare, np.ones(len(bare), np.int32), -1 - points[bare].astype(np.int32)))
    at, length, piece = (np.concatenate(x) for x in zip(*reversed(found), strict=True))  # long pieces, which are likely, first
    order = np.argsort(at, kind="stable")
    at, length, piece = at[order], length[order], piece[order]
    weight = np.where(piece >= 0, vocabulary.weights[np.maximum(piece, 0)], 2 * vocabulary.weights.min())
    first = np.searchsorted(at, np.arange(len(points) + 1))

    rest = np.zeros(len(points) + 1)  # log-weight of all ways from a position to the end of its word
    left = ends - np.arange(len(points))
    left = left.astype(np.uint16 if len(points) and left.max() < 1 << 16 else np.int64)
    by_left = np.argsort(left, kind="stable")
    for here in np.split(by_left, np.flatnonzero(np.diff(left[by_left])) + 1) if len(points) else ():
        n = first[here + 1] - first[here]
        bounds = np.cumsum(n) - n
        edges = np.repeat(first[here] - bounds, n) + np.arange(n.sum())
        ahead = at[edges] + length[edges]
        rest[here] = np.logaddexp.reduceat(weight[edges] + np.where(ahead < ends[at[edges]], rest[ahead], 0), bounds)
    ahead = at + length
    log_p = weight + np.where(ahead < ends[at], rest[ahead], 0) - rest[at]
    return Lattice(first, at, length, piece, log_p, np.concatenate(([0.0], np.cumsum(np.exp(log_p)))))


def follow(lattice: Lattice, at: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample each word's way from a position to its end: all edges in order, and each word's first one."""
    who, steps, counts = np.arange(len(at)), [], np.zeros(len(at), np.int64)
    at = at.copy()
    while len(who):
        here = at[who]
        low, high = lattice.first[here], lattice.first[here + 1]
        chance = (mix(seeds[who] + np.uint64((len(steps) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)) * 2.0**-53
        aim = lattice.sums[low] + chance * (lattice.sums[high] - lattice.sums[low])
        edge = low.copy()
        later = np.flatnonzero((aim >= lattice.sums[edge + 1]) & (edge + 1 < high))
        while len(later):
            edge[later] += 1
            later = later[(aim[later] >= lattice.sums[edge[later] + 1]) & (edge[later] + 1 < high[later])]
        steps.append((who, edge))
        counts[who] += 1
        at[who] = here + lattice.length[edge]
        who = who[at[who] < ends[who]]
    first = np.concatenate(([0], np.cumsum(counts)))
    edges = np.empty(first[-1], np.int64)
    for k, (who, edge) in enumerate(steps):
        edges[first[who] + k] = edge
    return edges, first


def search(lattice: Lattice, starts: np.ndarray, ends: np.ndarray, ways: list[tuple[np.ndarray, np.ndarray]], begin: int, stop: int, seed: int) -> tuple[list[np.ndarray], float]:
    """Segmentations (edges) of words ``begin`` to ``stop`` with the highest perturbed scores, and the next such score.

    ``ways`` has, for each segmentation wanted, a sampled way through every word.
    """
    random, out = np.random.default_rng(seed), []
    none = np.zeros(0, np.int64)
    # a subtree: bound, tie-breaker, log-probability and edges up to a position, its word, and the edges already taken from there
    heap = [(-random.gumbel(), 0, 0.0, none, begin - 1, None, ())]

    def put_back(location: float, bound: float, *rest) -> None:
        if location > -np.inf:  # Gumbel noise, at most -bound
            heapq.heappush(heap, (np.log(np.exp(min(location + bound, 700.0)) + random.exponential()) - location, random.integers(1 << 62), *rest))

    for edges, first in ways:
        if not heap:
            break
        bound, _, log_p, path, word, position, taken = heapq.heappop(heap)
        own = none
        if position is not None:
            here = [e for e in range(lattice.first[position], lattice.first[position + 1]) if e not in taken]
            mass = np.cumsum(np.exp(lattice.log_p[here]))
            pick = min(int(np.searchsorted(mass, random.random() * mass[-1], "right")), len(here) - 1)
            others = mass[-1] - np.exp(lattice.log_p[here[pick]])
            if len(here) > 1 and others > 0:
                put_back(log_p + np.log(others), bound, log_p, path, word, position, (*taken, here[pick]))
            path, log_p = np.append(path, here[pick]), log_p + lattice.log_p[here[pick]]
            ahead = position + lattice.length[here[pick]]
            if ahead < ends[word]:
                own, _ = follow(lattice, np.array([ahead]), ends[word : word + 1], random.integers(1 << 63, size=1).astype(np.uint64))
        new = np.concatenate((own, edges[first[word + 1] : first[stop]]))
        out.append(np.concatenate((path, new)))

        steps = lattice.log_p[new]
        before = log_p + np.cumsum(steps) - steps
        with np.errstate(divide="ignore"):
            location = before + np.log(-np.expm1(np.minimum(steps, 0)))  # of all siblings that a step passes
        passed = np.flatnonzero(location > NEGLIGIBLE)
        location = location[passed]
        score = location - np.log(np.exp(np.minimum(location + bound, 700)) + random.exponential(size=len(passed)))
        best = np.argpartition(-score, len(ways))[: len(ways) + 1] if len(score) > len(ways) + 1 else range(len(score))
        for k in best:
            step = int(passed[k])
            at_word = word if step < len(own) else int(np.searchsorted(first, first[word + 1] + step - len(own), "right")) - 1
            heapq.heappush(heap, (-score[k], random.integers(1 << 62), before[step], np.concatenate((path, new[:step])), at_word, int(lattice.at[new[step]]), (int(new[step]),)))
    return out, -heap[0][0] if heap else -np.inf


def sample(vocabulary: Vocabulary, samples: int, seed: int):
    """Function for ``mapInArrow``: each document's sampled segmentations."""

    def to_ids(piece: np.ndarray) -> np.ndarray:
        ascii_only = (piece < 0) & (piece >= -128)
        if ascii_only.any():
            piece = np.where(ascii_only, vocabulary.byte_ids[np.where(ascii_only, -1 - piece, 0)], piece)
        if not len(piece) or piece.min() >= 0:
            return piece
        by_bytes = lambda p: vocabulary.byte_ids[list(chr(SPACE_SIGN if p == OWN_SIGN else p).encode("utf-8", "surrogatepass"))]
        return np.concatenate([by_bytes(-1 - p) if p < 0 else [p] for p in piece.tolist()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=BATCH_BYTES):
            texts = [" " + t if t else "" for t in batch.column("text").to_pylist()]
            points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
            bounds = np.cumsum([0, *map(len, texts)])
            points[points == SPACE_SIGN] = OWN_SIGN
            points[points == SPACE] = SPACE_SIGN
            sign = points == SPACE_SIGN
            begins = sign.copy()
            begins[1:] &= ~sign[:-1]
            begins[bounds[:-1][np.diff(bounds) > 0]] = True
            begins = np.flatnonzero(begins)
            lengths = np.diff(begins, append=len(points))
            _, chosen, which = np.unique(ranges(mix(points.astype(np.uint64)), begins, begins + lengths), return_index=True, return_inverse=True)
            stops = np.cumsum(lengths[chosen])
            heads = stops - lengths[chosen]
            inside = np.repeat(begins[chosen] - heads, lengths[chosen]) + np.arange(lengths[chosen].sum())
            lattice = solve(points[inside], np.repeat(stops, lengths[chosen]), vocabulary)

            starts, ends, first = heads[which], stops[which], np.searchsorted(begins, bounds)
            keys = mix(np.array([hash((k, seed)) & (1 << 64) - 1 for k in batch.column("doc_id").to_pylist()], np.uint64))
            seeds = np.repeat(keys, np.diff(first)) + (np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
            ways = [follow(lattice, starts, ends, mix(seeds + np.uint64(j))) for j in range(samples)]
            out: list[tuple] = []
            for doc, key, a, b in zip(batch.column("doc_id").to_pylist(), keys.tolist(), first.tolist(), first[1:].tolist(), strict=False):
                found, threshold = search(lattice, starts, ends, ways, a, b, key)
                for k, edges in enumerate(found):
                    log_p = float(lattice.log_p[edges].sum())
                    ratio = log_p - threshold
                    out.append((doc, k, to_ids(lattice.piece[edges]), log_p, 0.0 if ratio > 5 else ratio if ratio < -30 else float(np.log(-np.expm1(-np.exp(ratio))))))
            docs, order, ids, log_p, inclusion = zip(*out, strict=True)
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(order, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32))), pa.array(log_p), pa.array(inclusion)],
                ["doc_id", "sample", "ids", "log_p", "log_inclusion"])
        pa.default_memory_pool().release_unused()  # the worker stays for later stages

    return run


def encode(docs: DataFrame, model: str, samples: int = 2, temperature: float = 1.0, seed: int = 0) -> DataFrame:
    """Sample up to ``samples`` distinct segmentations of each text, without replacement.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored; ``model``
    is the path of a SentencePiece model, read by the driver. Returns one row
    per input row and segmentation: ``doc_id``, ``sample`` (from 0, by
    falling perturbed score), ``ids``, ``log_p`` and ``log_inclusion``, the
    logarithm of the probability that a segmentation this likely is sampled,
    given the best one left out. The row's id and ``seed`` fix the noise. A
    null or empty text has one segmentation, without ids; a short text may
    have fewer than ``samples``.
    """
    vocabulary = load_vocabulary(model, temperature)
    return docs.select("doc_id", "text").mapInArrow(sample(vocabulary, samples, seed), "doc_id long, sample int, ids array<int>, log_p double, log_inclusion double")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, the exact text that ``ids`` encode (null for null)."""
    vocabulary = load_vocabulary(model)
    plain = [p.replace(chr(SPACE_SIGN), " ").encode() for p in vocabulary.pieces]
    for byte, i in enumerate(vocabulary.byte_ids):
        plain[i] = bytes([byte])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else b"".join(map(plain.__getitem__, ids))[1:].decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    kept = encoded.drop("text")
    return kept.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", text string")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return encode(spark.read.parquet(f"{data_dir}/documents.parquet"), default_model())
