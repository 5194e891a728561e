"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from odd_rows import SCHEMA, documents
from voltaic.llm.exact_copies import group_copies
from voltaic.llm.repeated_passages import remove_repeats

WORD = r"[^\x20\x09-\x0D]+"


def test_exact_copies(spark):
    docs = documents()
    groups = defaultdict(list)
    for i, text, *_ in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    found = group_copies(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found) == sorted((i, min(g), len(g), i == min(g)) for g in groups.values() for i in g)


def linked(docs, size, percent):
    """Number of shingles and component of each document, by comparing all pairs."""
    sets = {}
    for i, text, *_ in docs:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return sorted((i, len(s), root[i]) for i, s in sets.items())


def test_repeated_passages(spark):
    docs = documents()
    docs += docs[-2:]  # repeated rows are repeats of each other
    words = [re.findall(WORD, text or "") for _, text, *_ in docs]
    seen = Counter(tuple(w[j : j + 35]) for w in words for j in range(len(w) - 34))
    expected = []
    for (i, *_), own in zip(docs, words, strict=True):
        gone = {j + k for j in range(len(own) - 34) if seen[tuple(own[j : j + 35])] > 1 for k in range(35)}
        expected.append((i, len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)))
    found = remove_repeats(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in found) == sorted(expected)
