"""Personal data in texts: exact patterns, and a conditional random field for other spellings.

E-mail and IP addresses, payment cards and phone numbers in their usual form
are found by pattern. A linear-chain conditional random field over word
shapes, trained on a small labelled table, then reads every word and adds what
is written in other ways, such as a phone number without country code or an
address with its at sign spelled out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.words import hashes, pieces, split

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
AT = re.compile(r"@|(?<![^\W_])at(?![^\W_])", re.I)
DOT = re.compile(r"[^\W_]\.[^\W_]|(?<![^\W_])dot(?![^\W_])", re.I)

#: Words that tell what stands next to them.
CUES = frozenset("at dot call phone tel telephone text mobile cell fax ring card visa mail email ip host server version section order id".split())
#: Words, padding included, that are decoded at once; a longer run is decoded alone.
PADDED = 1 << 16
#: Longer words are no cues.
SHORT = 64
LETTERS, DIGIT, REPEATS = re.compile(r"[^\W\d_]+"), re.compile(r"[0-9]"), re.compile(r"(.)\1{4,}")
LABELS = ("other", *KINDS)
#: Made-up sentences; braces hold a kind and the words that belong to it.
EXAMPLES = """\
call me on {phone (415) 555-0132} after six
my number is {phone 555-0187} and his is {phone 555-0121}
phone: {phone 020 7946 0018} or ask at the desk
tel. {phone 030 555 0199} between nine and five
ring {phone 415-555-0164} for the keys
mobile {phone 0171 555 0143} thanks
you can text {phone (212) 555-0175} any time
write to {email anna [at] example [dot] com} today
mail {email jo.smith(at)example.org} for details
contact {email lee at example dot net} about the room
send it to {email kim_AT_example.com} please
her address is {email max [at] example [dot] org} now
reach us at {email info@localhost} on site
the card {card 4111/1111/1111/1111} was charged
card no. {card 5500.0000.0000.0004} is on file
pay with {card 4012_8888_8888_1881} at the till
host {ip 10[.]0[.]0[.]7} was blocked
traffic from {ip 192[.]168[.]1[.]20} stopped
released under version 2.0 of the licence
Licensed under CC BY-NC 4.0.
in 2019 there were 1200 people and 35 dogs
the meeting is on 12-05-2021 at 10:30 in room 4
chapter 3 has 27 pages and 14 figures
it costs 1,299.00 or 49.95 a month
password=ab12cd34ef56 for the test account
token = "1f0c9d8e7b6a5f4e3d2c1b0a99887766" in the file
order 10045-22 was shipped on 2020-01-31
the ratio rose from 0.25 to 0.75 in 10 years
see section 4.2.1 and table 12
about 100 000 visitors came in 2018
follow @news and @weather for more
serial AB-1234-XY is out of stock
built with python 3.11 and gcc 12.2.0
he scored 21 of 25 points in 40 minutes
id 4929384756 in row 17
the sum of 12 34 56 is 102
look at the dot on the map and call me back
we met at the station, and she looked at me
he works at home (mostly) and reads e-mail at night
"Good morning," said the host; the card was on the table.
The phone rang twice - nobody was there - and then it stopped...
It's a well-known fact that the server isn't up/down at will!
See the text at https://example.org/a/b?c=d for more.
x = f(a, b) + g[i] # comment
from 1914 to 1918, and again in 1939
add 2 cups of flour, 1/2 cup of sugar and 3 eggs
a 5-4 vote on 12 March 1998
call 3 friends and text them 2 photos
order 66 cards at 15 each
mail {email pat (at) example (dot) org} if it breaks
my email: {email chris dot doe at example dot com}
telephone {phone 0221-555-0134} or fax {phone 0221-555-0135}
you reach the office under {phone 555 0110} until noon
server {ip 172 . 16 . 0 . 9} is down
The old house on the hill had been empty for many years before they bought it
Most of the work was done by hand, and nobody complained about the long hours
When the rain stopped we walked along the river until it was dark
She asked whether the new rules would apply to everyone or only to some
There is no simple answer to this question, but we can try to find one
They say that reading before sleep helps you to rest; I am not so sure
Our teacher told us a story about a king, a fox and a golden ring
The results were better than expected although the sample was small
He opened the door, looked around and left without a word
If you want to learn a language, speak it every day with other people
"""


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    turned = [int(d) for d in reversed(digits)]
    return (sum(turned[::2]) + sum(sum(divmod(2 * d, 10)) for d in turned[1::2])) % 10 == 0


def usual_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything in its usual form; patterns match leftmost and don't overlap within a kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and LOCAL.fullmatch(text, begin - 1, begin):
            begin -= 1
        if begin < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            spans.append((0, begin, done))
        at = text.find("@", max(done, at + 1))
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, fits in ((2, CARD, lambda d: 13 <= len(d) <= 19 and luhn(d)), (3, PHONE, lambda d: 9 <= len(d) <= 15)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if fits(re.sub(r"[^0-9]", "", m.group()))]
    return spans


class Traits(NamedTuple):
    shape: str  # letters as a, digits as 9
    digits: int  # their number, up to 12
    cue: str  # the word itself, if it is one of CUES


def traits(word: str) -> Traits:
    """What the field sees of a word."""
    bare = word.strip(".,:;!?()[]<>_").lower() if len(word) <= SHORT else ""
    cue = bare if bare in CUES else ""
    if word.isalpha():
        return Traits("a", 0, cue)
    shape = LETTERS.sub("a", word)
    if digits := len(DIGIT.findall(shape)):
        shape = DIGIT.sub("9", shape)
    return Traits(REPEATS.sub(r"\1\1\1\1+", shape) if len(shape) > 4 else shape, min(digits, 12), cue)


def roles(word: Traits | None) -> tuple[list[str], list[str], list[str]]:
    """Features of a word (None: the edge of a text) for itself, for the next word and for the one before."""
    if word is None:
        return [], ["p=<", "pw="], ["n=>", "nw="]
    return [f"s={word.shape}", f"d={word.digits}", f"w={word.cue}", "1"], [f"p={word.shape}", f"pw={word.cue}"], [f"n={word.shape}", f"nw={word.cue}"]


def features(words: Sequence[str]) -> list[list[str]]:
    """Features of each word of a text: its own and those that its neighbours lend it."""
    known = [roles(w) for w in (None, *map(traits, words), None)]
    return [own + before[1] + after[2] for before, (own, _, _), after in zip(known, known[1:], known[2:], strict=False)]


class Field(NamedTuple):
    names: dict[str, int]  # feature -> row of weights
    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label x next label


def word_scorer(field: Field) -> Callable[[str | None], np.ndarray]:
    """What a word adds to the label scores of itself, the next word and the one before."""
    score = lambda word: np.array([field.weights[[field.names[f] for f in own if f in field.names]].sum(0) for own in roles(word)], np.float32)
    kept = lru_cache(maxsize=1 << 14)(score)
    return lambda word: kept(word and traits(word))


def label_scores(table: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Scores of each label for each word; row 0 of ``table`` is the edge of a text, and ``first`` bounds the texts."""
    filled = np.diff(first) > 0
    before, after = np.roll(ids, 1), np.roll(ids, -1)
    before[first[:-1][filled]] = after[first[1:][filled] - 1] = 0
    return table[ids, 0] + table[before, 1] + table[after, 2]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def parse_examples(table: str) -> list[tuple[list[str], list[int]]]:
    """Words and label numbers of each marked-up line."""
    out = []
    for line in table.splitlines():
        words, labels = [], []
        for kind, inner, plain in re.findall(r"\{(\w+) ([^}]*)\}|([^{}\s]+)", line):
            new = inner.split() if kind else [plain]
            words += new
            labels += [LABELS.index(kind or "other")] * len(new)
        out.append((words, labels))
    return out


def train(examples: list[tuple[list[str], list[int]]], steps: int = 300, rate: float = 0.3, decay: float = 0.003) -> Field:
    """Maximum likelihood by gradient steps, all sentences at once."""
    names: dict[str, int] = {}
    for words, _ in examples:
        for own in features(words):
            for f in own:
                names.setdefault(f, len(names))
    field = Field(names, np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS), len(LABELS))))
    there = np.arange(max(len(w) for w, _ in examples)) < np.array([[len(w)] for w, _ in examples])
    active = np.zeros((*there.shape, len(names)))
    gold = np.zeros((*there.shape, len(LABELS)))
    for i, (words, labels) in enumerate(examples):
        for j, own in enumerate(features(words)):
            active[i, j, [names[f] for f in own]] = 1
            gold[i, j, labels[j]] = 1
    pairs = there[:, 1:, None, None]
    gold_moves = (gold[:, :-1, :, None] * gold[:, 1:, None, :] * pairs).sum((0, 1))
    n = there.shape[1]
    for _ in range(steps):
        scores = active @ field.weights
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            ahead[:, t] += np.where(there[:, t, None], _log_sum(ahead[:, t - 1, :, None] + field.moves, 1), 0)
        for t in range(n - 2, -1, -1):
            back[:, t] = np.where(there[:, t + 1, None], _log_sum(field.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2), 0)
        total = _log_sum(ahead[:, 0] + back[:, 0], 1)
        marginal = np.exp(ahead + back - total[:, None, None]) * there[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + field.moves + (scores + back)[:, 1:, None, :] - total[:, None, None, None]) * pairs
        field.weights[:] += rate * (np.einsum("stf,stl->fl", active, gold - marginal) / len(examples) ** 0.5 - decay * field.weights)
        field.moves[:] += rate * ((gold_moves - joint.sum((0, 1))) / len(examples) ** 0.5 - decay * field.moves)
    return field


def open_runs(field: Field, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of words that could have a label, with one word on either side.

    A word is left out if "other" leads by more than any labels around it can
    make up for. It is "other" in the best sequence, so what lies on either side
    of it can be decoded apart without a change to the result.
    """
    come, go = field.moves[:, 1:] - field.moves[:, :1], field.moves[1:] - field.moves[:1]
    gain = (np.maximum(0, come.max(0)) + np.maximum(0, go.max(1))).max()
    open_ = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(1) <= gain + 1e-3)
    text = np.searchsorted(first, open_, "right")
    new = np.ones(len(open_), bool)
    new[1:] = (np.diff(open_) > 1) | (np.diff(text) > 0)
    last = np.roll(new, -1)
    return np.maximum(open_[new] - 1, first[text[new] - 1]), np.minimum(open_[last] + 2, first[text[last]])


def best_labels(field: Field, scores: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The best label sequence of each run, 0 outside; runs of similar length are decoded together."""
    labels = np.zeros(len(scores), np.int8)
    order = np.argsort(ends - begins, kind="stable")
    while len(order):
        size = max(1, PADDED // max(1, int(ends[order[-1]] - begins[order[-1]])))
        block, order = order[-size:], order[:-size]
        at = begins[block, None] + np.arange((ends - begins)[block].max())
        there = at < ends[block, None]
        path = viterbi(scores[np.minimum(at, len(scores) - 1)], there, field.moves.astype(np.float32))
        labels[at[there]] = path[there]
    return labels


def viterbi(scores: np.ndarray, there: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best labels of padded runs (runs x words x labels)."""
    n, longest, k = scores.shape
    path, came, best = np.zeros((n, longest), np.int8), np.empty((longest, n, k), np.int8), scores[:, 0]
    for t in range(1, longest):
        ways = best[:, :, None] + moves
        came[t] = np.where(there[:, t, None], ways.argmax(1), np.arange(k))
        best = np.where(there[:, t, None], ways.max(1) + scores[:, t], best)
        best = best - best.max(1, keepdims=True)  # long runs keep their precision
    path[:, -1] = best.argmax(1)
    for t in range(longest - 1, 0, -1):
        path[:, t - 1] = came[t, np.arange(n), path[:, t]]
    return path


def decode(field: Field, sentences: Sequence[Sequence[str]]) -> list[np.ndarray]:
    """The best label sequence of each sentence."""
    number = {w: i for i, w in enumerate(dict.fromkeys(w for s in sentences for w in s), 1)}
    first = np.cumsum([0, *map(len, sentences)])
    scores = label_scores(np.stack([*map(word_scorer(field), (None, *number))]), np.array([number[w] for s in sentences for w in s], np.int64), first)
    return np.split(best_labels(field, scores, first[:-1], first[1:]), first[1:-1])


def is_plausible(kind: int, found: str) -> bool:
    """Whether a labelled text has what its kind can't do without."""
    if kind == 0:
        return "@" in found or bool(AT.search(found) and DOT.search(found))
    digits = re.sub(r"[^0-9]", "", found)
    fits = (4 <= len(digits) <= 12, 13 <= len(digits) <= 19 and luhn(digits), 7 <= len(digits) <= 15)
    return fits[kind - 1] and not re.search(r"[^\W\d_]", found)


def added_spans(texts: Sequence[str], known: Sequence[list[tuple[int, int, int]]], field: Field,
                score: Callable[[str | None], np.ndarray] | None = None) -> list[list[tuple[int, int, int]]]:
    """What the field finds in the texts beside the known spans."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    words = split(pa.array(texts, pa.string()))
    if not len(words.starts):
        return out
    _, some, ids = np.unique(hashes(words), return_index=True, return_inverse=True)
    spelled = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[some].tolist(), words.ends[some].tolist(), strict=True)]
    scores = label_scores(np.stack([*map(score or word_scorer(field), (None, *spelled))]), ids + 1, words.first)
    labels = best_labels(field, scores, *open_runs(field, scores, words.first))

    new = np.diff(labels, prepend=-1) != 0
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    begins = np.flatnonzero(new)
    lasts = np.append(begins[1:], len(labels)) - 1
    begins, lasts = begins[labels[begins] > 0], lasts[labels[begins] > 0]
    if not len(begins):
        return out
    points = np.cumsum((words.data & 0xC0) != 0x80) - 1  # number of each byte's code point in all texts
    offsets = np.cumsum([0, *map(len, texts)])
    owner = np.searchsorted(words.first, begins, "right") - 1
    taken: dict[int, tuple[list[int], list[int]]] = {}
    for i, kind, start, end in zip(owner.tolist(), (labels[begins] - 1).tolist(), (points[words.starts[begins]] - offsets[owner]).tolist(),
                                   (points[words.ends[lasts] - 1] + 1 - offsets[owner]).tolist(), strict=True):
        found = texts[i][start:end].rstrip(".,;:!?")
        if i not in taken:
            usual = sorted((s, e) for _, s, e in known[i])
            taken[i] = [s for s, _ in usual], [0, *accumulate((e for _, e in usual), max)]
        starts, reach = taken[i]
        if is_plausible(kind, found) and reach[bisect_left(starts, start + len(found))] <= start:
            out[i].append((kind, start, start + len(found)))
    return out


def find(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Personal data in each text, by pattern and by the field (default: trained on EXAMPLES).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row with ``usual`` and ``added``, arrays of (kind,
    start, end) in code points, in order of kind and start. Null and empty
    texts have none.
    """
    field = field or train(parse_examples(EXAMPLES))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = lambda spans: pa.array([[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(x)] for x in spans], kind)
        score = word_scorer(field)
        for batch in pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            telling = [bool(TELLING.search(t)) for t in texts]
            usual = [usual_spans(t) if it else [] for t, it in zip(texts, telling, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows(usual), rows(added_spans(texts, usual, field, score))], ["doc_id", "usual", "added"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, usual {spans}, added {spans}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find(spark.read.parquet(f"{data_dir}/documents.parquet"))
    order = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    joined = lambda c: F.array_join(F.transform(F.array_sort(F.transform(c, order)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("usual"), 256).alias("base_sha256"), joined(F.concat("usual", "added")).alias("spans"))
