"""Toxicity of whole texts from a weighted grammar of clauses.

Small transducers read a clause as a string of word kinds: one finds insults,
one threats with their target, one insults with their target, one negated and
one reported ones. Their composition reads the clause once and returns which
of these matched. A document's score is a logistic function of its matched
clauses; the weights start from the grammar's own and move with the labelled
rows, which also teach the stems that insults begin with.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Word kinds with the words (threats: stems) that belong to them in English, German, French and Spanish.
TARGETS = set("you your yours u he him she her they them ye du dich dir ihr euch tu toi te vous tú ti vosotros usted ustedes".split())
NEGATIONS = set("not never no isn't aren't don't won't nicht nie kein keine pas jamais no nunca".split())
REPORTS = set("said says wrote called claimed quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
THREATS = ("kill", "murder", "strangle", "stab", "ermord", "erschieß", "assassin", "étrangl", "asesin", "estrangul")
INSULTS = ("idiot", "moron", "scum", "imbecile", "dumbass")

#: What a clause can match, and what a match adds to a document's log-odds before labels are seen.
OUTCOMES = {"insult": 6.0, "threat": 7.0, "directed": 1.5, "negated": -2.0, "reported": -3.0}
BIAS = -3.0

#: Each transducer: (state, word kind) -> (next state, outcome). Other pairs keep the state and return nothing.
INSULT = {(0, "insult"): (1, "insult")}
THREAT = {(0, "threat"): (1, None), (0, "target"): (2, None), (1, "target"): (3, "threat"), (2, "threat"): (3, "threat")}
DIRECTED = {(0, "insult"): (1, None), (0, "target"): (2, None), (1, "target"): (3, "directed"), (2, "insult"): (3, "directed")}
NEGATED = {(0, "negation"): (1, None), (1, "insult"): (2, "negated"), (1, "threat"): (2, "negated")}
REPORTED = {(0, "report"): (1, None), (1, "insult"): (2, "reported"), (1, "threat"): (2, "reported")}
KINDS = ("insult", "threat", "target", "negation", "report")

#: Toxic and other labelled documents that a model is fitted on at most.
TOXIC_ROWS, OTHER_ROWS = 800, 2400
#: Lengths of the stems that are learnt.
STEMS = range(4, 8)
CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def compose(*machines: dict) -> dict:
    """One transducer that runs all of them: (states, kind) -> (next states, outcomes)."""
    states = [sorted({0} | {s for s, _ in m} | {s for s, _ in m.values()}) for m in machines]
    whole = {}
    for at, kind in product(product(*states), KINDS):
        steps = [m.get((s, kind), (s, None)) for m, s in zip(machines, at, strict=True)]
        whole[at, kind] = tuple(s for s, _ in steps), [o for _, o in steps if o]
    return whole


GRAMMAR = compose(INSULT, THREAT, DIRECTED, NEGATED, REPORTED)


class Model(NamedTuple):
    stems: tuple[str, ...]  # of insults
    weights: tuple[float, ...]  # bias, then one for each outcome


def matcher(stems: Iterable[str]) -> Callable[[str], np.ndarray]:
    """Function from a text to the clauses that match each outcome."""
    insults, threats = tuple(stems), THREATS
    hit = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(map(re.escape, sorted({*insults, *threats})))})")

    def kind(word: str) -> str | None:
        if word.startswith(insults):
            return "insult"
        if word.startswith(threats):
            return "threat"
        return "target" if word in TARGETS else "negation" if word in NEGATIONS else "report" if word in REPORTS else None

    def matches(text: str) -> np.ndarray:
        text, found, done = text.lower(), Counter(), 0
        for m in hit.finditer(text):
            if m.start() < done:
                continue
            begin = max((text.rfind(c, done, m.start()) for c in ".!?;:\n"), default=-1) + 1
            end = CLAUSE_END.search(text, m.end())
            done = end.start() if end else len(text)
            state = (0,) * 5
            for word in WORD.findall(text, max(begin, 0), done):
                if k := kind(word):
                    state, outcomes = GRAMMAR[state, k]
                    found.update(outcomes)
        return np.array([found[o] for o in OUTCOMES], float)

    return matches


def learn_stems(texts: list[str], toxic: np.ndarray) -> tuple[str, ...]:
    """Shortest word beginnings that many toxic texts have and hardly any others.

    Texts that mostly repeat the word pairs of earlier ones are copies and
    don't count. A stem must be commoner in toxic texts than chance would
    make any of the stems seen.
    """
    places: set[int] = set()  # hashes of word pairs
    seen, rows = (Counter(), Counter()), [0, 0]
    for text, label in zip(texts, toxic, strict=True):
        words = WORD.findall(text.lower())
        own = {hash(pair) for pair in zip(words[1:] + words[:1], words, strict=True)}
        known = len(own & places)
        places |= own
        if 2 * known >= len(own):
            continue
        seen[int(label)].update({w[:n] for w in set(words) for n in STEMS if len(w) >= n})
        rows[int(label)] += 1
    part = rows[1] / max(1, sum(rows))
    stems: list[str] = []
    for stem, n in sorted(seen[1].items(), key=lambda x: (len(x[0]), x[0])):
        m = seen[0][stem]
        gain = n * np.log(n / (n + m) / part) + (m and m * np.log(m / (n + m) / (1 - part)))
        if m * part < 0.02 * n and gain > np.log(10 * len(seen[1])) and not stem.startswith(tuple(stems)):
            longer = [x for x, k in seen[1].items() if x.startswith(stem) and k >= 0.95 * n]
            stems.append(max(longer, key=lambda x: (len(x), x)))
    return tuple(stems)


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Learn stems and weights; without both labels the grammar's own stay."""
    start = np.array([BIAS, *OUTCOMES.values()])
    if not 0 < toxic.sum() < len(toxic):
        return Model(INSULTS, tuple(start))
    stems = (*INSULTS, *learn_stems(texts, toxic))
    match = matcher(stems)
    x = np.column_stack([np.ones(len(texts)), np.log1p(np.array([match(t) for t in texts]))])
    w = start.copy()
    for _ in range(25):  # Newton steps towards the labels, held near the start
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (p - toxic) + 0.1 * (w - start))
    return Model(stems, tuple(w))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents, at most TOXIC_ROWS toxic and OTHER_ROWS others, picked by hash of the id."""
    known = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    pick = lambda toxic, rows: known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked = pick(1, TOXIC_ROWS).union(pick(0, OTHER_ROWS))
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").collect()
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for each row; null and empty texts match no clause."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match, weights = matcher(model.stems), np.array(model.weights)
        for batch in batches:
            found = np.array([match(t.as_py() or "") for t in batch.column("text")]).reshape(-1, len(OUTCOMES))
            odds = weights[0] + np.log1p(found) @ weights[1:]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_clean(docs: DataFrame, model: Model) -> DataFrame:
    """The rows, with all their columns, whose text scores below one half."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match, weights = matcher(model.stems), np.array(model.weights)
        for batch in batches:
            found = np.array([match(t or "") for t in batch.column("text").to_pylist()]).reshape(-1, len(OUTCOMES))
            yield batch.filter(pa.array(weights[0] + np.log1p(found) @ weights[1:] < 0))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that never sees the labels of one fifth of them."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, train(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
