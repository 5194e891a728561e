"""Token ids of whole texts by way of their distinct words.

A tokenizer that drops white space gives a text the ids of its words, one
after the other. Most words of a corpus occur often, so each Python worker
keeps the ids of the words that it met, also from one task to the next.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that a worker remembers (about 200 bytes each), and words that are encoded together.
REMEMBERED, TOGETHER = 1 << 20, 4096


class WordIds:
    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.any_case = '"Lowercase"' in model
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.marks = "".join(m for m in ".,;:!?" if len(cut(f"a{m}")) == 2)

    def alone(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode new words in one go and cut the ids apart by where their text begins."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        rare = [w for w in words if any(a in w for a in self.added)]  # added tokens don't respect the cuts
        self.known.update((w, self.alone(w)) for w in rare)
        plain = [w for w in words if w not in self.known] if rare else words
        for begin in range(0, len(plain), TOGETHER):
            part = plain[begin : begin + TOGETHER]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            cuts = 4 * np.searchsorted(starts, np.cumsum([len(w) + 1 for w in part]))
            self.known.update((w, ids[a:b]) for w, a, b in zip(part, [0, *cuts.tolist()], cuts.tolist(), strict=False))

    def alike(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids and fewer different words: in lower case and with marks apart from letters, where the tokenizer does both."""
        same = pc.ascii_lower(texts) if self.any_case else texts
        special = [pc.match_substring(same, a, ignore_case=True) for a in self.added]
        if self.marks:
            same = pc.replace_substring_regex(same, f"([A-Za-z])([{self.marks}])", r"\1 \2")
        for found in special:
            same = pc.if_else(found, texts, same)
        return same

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has (none for null)."""
        texts = texts.cast(pa.large_string()).fill_null("").take(pa.array(np.arange(len(texts))))  # Arrow's ascii_lower is wrong on slices
        words = pc.ascii_split_whitespace(self.alike(texts))
        flat = words.flatten().dictionary_encode()
        joined = pa.ListArray.from_arrays(pa.array([0, len(flat.dictionary)], pa.int32()), flat.dictionary.cast(pa.string()))
        distinct = pc.binary_join(joined, " ")[0].as_py().split(" ") if len(flat.dictionary) else []
        new = [w for w in distinct if w and w not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                new = [w for w in distinct if w]
            self.learn(new)
        ids = [self.known[w] if w else b"" for w in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(sizes) - sizes
        which = flat.indices.to_numpy()
        size = sizes[which]
        ends = np.cumsum(size)
        taken = np.repeat(first[which] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return np.frombuffer(b"".join(ids), "<u4")[taken], np.diff(np.concatenate(([0], ends))[bounds])


@lru_cache(maxsize=1)
def word_ids(model: str) -> WordIds:
    """The worker's encoder for a tokenizer, given as the text of its file."""
    return WordIds(model)
