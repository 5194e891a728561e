"""Packed token sequences: exact ids, gapless places, few sequences."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from odd_rows import SCHEMA, documents
from tokenizers import Tokenizer

from voltaic.llm import packing
from voltaic.llm.tables import stored
from voltaic.llm.word_ids import WordIds


def texts() -> list[str | None]:
    odd = ["a\x1cb c\x85d e f g", "x<|endoftext|>y <|startoftext|> z<|", "A.B <|ENDOFTEXT|> c.,d E. é. it's. I\u0307. a.\u0308 O'S! 5.a", "<|endoftext|> A.B", "ΑΣ ΑΣ. İx ́a é '́s don't it'S 12ab", "﻿z ǅ ŉ ß ẞ", "\t\n ", "don't.stop!!! 3.14 …", "word " * 9000]
    return [r[1] for r in documents()] + odd


def check_packing(rows: list, capacity: int) -> int:
    """Every sequence is gapless and within the capacity; returns their number."""
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


@pytest.mark.parametrize("capacity", [4096, 50])
def test_documents_keep_their_ids(spark, capacity):
    rows = [(i, t, "s", "x", "y", "z") for i, t in enumerate(texts())] + [(None, "no id", "", "", "", ""), (3, "one", "", "", "", "")]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = stored(packing.tokenize(spark.createDataFrame(rows, SCHEMA).repartition(4), packing.default_tokenizer(), capacity), "pieces")
    packed = packing.pack(pieces, capacity)
    found = packed.collect()
    check_packing(found, capacity)
    expected = []
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(i, k, start, ids[start : start + capacity]) for k, start in enumerate(range(0, len(ids), capacity))]
    key = lambda r: (r[0] is None, r[0], r[1], r[3])
    assert sorted(((r["doc_id"], r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found), key=key) == sorted(expected, key=key)
    whole = {r["sequence_id"]: r for r in packing.sequences(packed).collect()}
    for r in found:
        s = whole[r["sequence_id"]]
        assert s["ids"][4 * r["offset"] :][: len(r["ids"])] == r["ids"] and r["offset"] in s["starts"]


def places(plan: packing.Plan, lengths: np.ndarray, counts: np.ndarray) -> list[dict]:
    rows = []
    for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
        first = plan.first[plan.length == length]
        for rank in range(count):
            i = np.flatnonzero(plan.length == length)[np.searchsorted(first, rank, "right") - 1]
            rows.append({"length": length, "sequence_id": int(plan.sequence[i] + rank - plan.first[i]), "offset": int(plan.offset[i])})
    return rows


def test_plans_are_close_to_the_least_number():
    rng = np.random.default_rng(1)
    for capacity, sizes, spare in ((512, rng.geometric(0.01, 20_000), 1.003), (100, np.full(1000, 34), 1.0), (100, np.repeat([51, 49], 500), 1.0), (64, np.array([64, 1, 63]), 1.0), (90, np.repeat([45, 30, 15], [80, 120, 240]), 1.0)):
        lengths, counts = np.unique(np.minimum(sizes, capacity), return_counts=True)
        plan = packing.plan_sequences(lengths, counts, capacity)
        made = check_packing(places(plan, lengths, counts), capacity)
        least = 500 if capacity == 100 and sizes[0] == 34 else -(-int(lengths @ counts) // capacity)
        assert made <= np.ceil(least * spare), (capacity, made, least)


def test_the_knapsack_finds_the_highest_price():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths, most, prices = rng.integers(1, 9, 4), rng.integers(0, 4, 4), rng.random(4)
        every = np.array(np.meshgrid(*[np.arange(m + 1) for m in most])).reshape(4, -1).T
        best = (every @ prices)[every @ lengths <= 12].max()
        taken = packing.knapsack(lengths, most, prices, 12)
        assert (taken <= most).all() and taken @ lengths <= 12 and np.isclose(taken @ prices, best)


def test_an_empty_table(spark):
    pieces = stored(packing.tokenize(spark.createDataFrame([], SCHEMA), packing.default_tokenizer()), "pieces")
    assert packing.pack(pieces).collect() == []


def test_forgotten_words_are_encoded_again(monkeypatch):
    import pyarrow as pa
    from voltaic.llm import word_ids

    monkeypatch.setattr(word_ids, "REMEMBERED", 5)
    encoder = WordIds(open(packing.default_tokenizer(), encoding="utf-8").read())
    for text in ("a b c d", "a b e f g", "a h", "a b c d e f g h i j k"):
        ids, sizes = encoder.encode(pa.array(["left out", text, None, text])[1:])
        alone = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == alone * 2 and sizes.tolist() == [len(alone), 0, len(alone)]
