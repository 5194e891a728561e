"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, score string, row string, size string"


def documents(seed: int = 1) -> list[tuple]:
    """Texts with copies, shared passages, nulls, empty and long texts, repeated rows and columns with clashing names."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["été", "ñu", "Über", "a,b"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(60), text(120)
    texts = [None, "", "   ", "one", "one two", "One  two", text(3000), "same " * 90, "same " * 200]
    texts += [text(rng.randrange(1, 200)) for _ in range(12)]
    texts += [f"{text(20)} {passage} {text(30)}" for _ in range(4)]
    for _ in range(8):
        copy = base.split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [base, base.replace(" ", "\n\t", 5), base]
    return [(i * 3 + 1, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
