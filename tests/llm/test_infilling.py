"""Fill-in-the-middle texts against a version that only slices and joins."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
from odd_rows import SCHEMA, documents

from voltaic.llm import infilling


def sliced(doc_id, text: str | None, percent: int, suffix_first: int, seed: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    a, b, c = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < suffix_first:
        return doc_id, len(lines), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return doc_id, len(lines), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def odd_documents() -> list[tuple]:
    texts = ["\n", "\n\n\n", "a\n", "é\nü\n\nñ", "<P>\nx", "a<M", "<\nS>\n<", "x\r\ny\r\n", "line\n" * 40_000, "ß" * 300_000, "<<P\n>\n>S>", " \n\x0b\n"]
    rows = documents() + [(1000 + i, t, "s", "x", "y", "z") for i, t in enumerate(texts * 4)]
    return rows + [(None, "a\nb\nc", "s", "x", "y", "z"), (1003, "é\nü\n\nñ", "s", "x", "y", "z")]


def test_texts_are_rearranged_and_restored(spark):
    rows = odd_documents()
    for percent, suffix_first in ((100, 50), (60, 0), (100, 100)):
        made = infilling.fill_in_middle(spark.createDataFrame(rows, SCHEMA), percent, suffix_first)
        found = infilling.restore(made).collect()
        expected = [sliced(r[0], r[1], percent, suffix_first, 7) for r in rows]
        order = lambda r: (r[0] is None, r[0], r[5])
        assert sorted((tuple(r)[:6] for r in found), key=order) == sorted(expected, key=order)
        assert sorted(r["restored"] for r in found) == sorted(r[1] or "" for r in rows)


def test_an_empty_table(spark):
    assert infilling.restore(infilling.fill_in_middle(spark.createDataFrame([], SCHEMA))).collect() == []


def test_rotation_swaps_blocks_of_any_size():
    rng = np.random.default_rng(0)
    for size in (0, 1, 2, 5, 3 * infilling.CHUNK + 1):
        values = rng.integers(0, 256, size + 4).astype(np.uint8)
        for cut in {0, size // 3, size}:
            turned = values.copy()
            infilling.rotate(turned, 2, 2 + cut, 2 + size)
            assert (turned == np.concatenate((values[:2], values[2 + cut : 2 + size], values[2 : 2 + cut], values[2 + size :]))).all()
