"""Toxicity, personal data, fluency and segmentations."""

from __future__ import annotations

import itertools
import math
import os
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from odd_rows import SCHEMA, documents

from voltaic.llm import fluency, personal_data, segmentations, toxicity
from voltaic.llm.words import hashes, split


def test_grammar_reads_clauses():
    match = toxicity.matcher(toxicity.INSULTS)
    read = lambda text: {o for o, n in zip(toxicity.OUTCOMES, match(text), strict=True) if n}
    assert read("A fine day. You idiot! Bye") == {"insult", "directed"}
    assert read("he is not an idiot") == {"insult", "directed", "negated"}
    assert read("I will kill you") == {"threat"}
    assert read("killing time; you may go") == set()
    assert read("") == set()


def test_toxicity_on_held_out_labels(spark, sf01):
    scores = {r["doc_id"]: r for r in toxicity.toxicity(spark, sf01).filter("held_out").collect()}
    labels = [(r["toxic"], scores[r["doc_id"]]["predicted"]) for r in spark.read.parquet(f"{sf01}/labels.parquet").collect() if r["doc_id"] in scores]
    assert sum(a == b for a, b in labels) >= 0.9 * len(labels)
    caught = sum(a == b == 1 for a, b in labels)
    assert caught >= 0.6 * sum(a for a, _ in labels) and caught >= 0.9 * sum(b for _, b in labels)


def test_toxicity_without_labels_and_with_odd_rows(spark):
    docs = spark.createDataFrame([*documents(), (900, "you idiot", None, "", "", ""), (None, "idiot", None, "", "", "")], SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = toxicity.score(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    clean = toxicity.keep_clean(docs, model)
    assert clean.columns == docs.columns and 900 not in {r["doc_id"] for r in clean.collect()} and clean.count() >= len(documents())


def test_personal_data_by_pattern_and_by_field():
    field = personal_data.train(personal_data.parse_examples(personal_data.EXAMPLES))
    text = "mail x@y@c.d.e, 1.2.3.4 and 256.1.1.1, card 4111 1111 1111 1111; +1 (555) 010-9999. Please call (312) 555-0111 now"
    usual = personal_data.usual_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in usual] == [("email", "y@c.d.e"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [text[a:b] for _, a, b in personal_data.added_spans([text], [usual], field)[0]] == ["(312) 555-0111"]
    assert personal_data.added_spans(["in 2019 there were 12 dogs", ""], [[], []], field) == [[], []]


#: Made up for this test; none of these sentences is in the training table.
HELD_OUT = """\
you can call her on {phone (646) 555-0173} after lunch
my new mobile is {phone 0176 555 0128}, please save it
fax {phone 020 7946 0991} if the line is busy
text me: {phone 555-0149}
the office phone {phone 312-555-0107} was off
please write to {email tom [at] firm [dot] com} by Friday
her mail {email ann.lee(at)school.org} works again
email {email joe at shop dot net} with questions
we send it to {email root@localhost} each night
the card {card 4111.1111.1111.1111} has expired
host {ip 192[.]168[.]0[.]44} did not answer
the town had 4500 people in 1871 and 12000 in 1910
she met him at the market and they looked at the dot in the sky
chapter 12 begins on page 310
version 3.2.1 was released on 2021-04-17
it sold for 1,250,000 at an auction in May 2004
the match ended 3-2 after 120 minutes
they ordered 24 chairs and 6 tables for 980.50
we drove 350 km in 4 hours
no numbers here, only words and a few commas, nothing else
"""


def test_the_field_on_sentences_it_has_not_seen():
    field = personal_data.train(personal_data.parse_examples(personal_data.EXAMPLES))
    wanted, found = set(), set()
    for i, line in enumerate(HELD_OUT.splitlines()):
        assert line not in personal_data.EXAMPLES
        text = re.sub(r"\{\w+ ([^}]*)\}", r"\1", line)
        wanted |= {(i, kind, inner) for kind, inner in re.findall(r"\{(\w+) ([^}]*)\}", line)}
        found |= {(i, personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.added_spans([text], [[]], field)[0]}
    assert len(wanted & found) >= 0.8 * len(wanted) and len(wanted & found) >= 0.9 * len(found), (wanted - found, found - wanted)


def test_open_runs_give_the_labels_of_whole_texts():
    field = personal_data.train(personal_data.parse_examples(personal_data.EXAMPLES))
    texts = [re.sub(r"\{\w+ ([^}]*)\}", r"\1", HELD_OUT).replace("\n", " "), "", "é 555-0199 " + "plain words " * 50 + "call (212) 555-0175", "one"]
    whole = personal_data.decode(field, [t.split() or ["-"] for t in texts])
    spans = personal_data.added_spans(texts, [[]] * len(texts), field)
    for text, labels, found in zip(texts, whole, spans, strict=True):
        words = [m.span() for m in re.finditer(r"\S+", text)]
        runs = [list(g) for label, g in itertools.groupby(range(len(words)), labels.__getitem__) if label]
        expected = [(int(labels[r[0]]) - 1, words[r[0]][0], text[words[r[0]][0] : words[r[-1]][1]].rstrip(".,;:!?")) for r in runs]
        assert found == [(k, a, a + len(t)) for k, a, t in expected if personal_data.is_plausible(k, t)]


def test_time_grows_with_the_text():
    field = personal_data.train(personal_data.parse_examples(personal_data.EXAMPLES), steps=20)
    took = []
    for n in (20_000, 80_000):
        text, begin = "12 word 7.5 and " * n, time.process_time()
        personal_data.added_spans([text], [personal_data.usual_spans(text)], field)
        took.append(time.process_time() - begin)
    assert took[1] < 10 * took[0]


def test_a_long_run_does_not_pad_the_others():
    field = personal_data.train(personal_data.parse_examples(personal_data.EXAMPLES), steps=20)
    runs = [["call", "(312)", "555-0111", "now"]] * 400 + [["12", "7.5"] * 5000] + [["in", "2019"]]
    tracemalloc.start()
    labels = personal_data.decode(field, runs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20
    assert [len(x) for x in labels] == [len(x) for x in runs]
    assert all((a == personal_data.decode(field, [r])[0]).all() for a, r in zip(labels[399:], runs[399:], strict=True))


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    assert personal_data.find(docs).count() == docs.count()


def test_fluent_texts_score_higher(spark):
    plain = [(i, "the cat sat on the mat and the dog lay on the rug " * 20) for i in range(40)]
    docs = spark.createDataFrame([*plain, (100, "rug the the mat on and lay sat the cat on dog " * 20), (101, None), (102, "")], "doc_id long, text string")
    scores = {r["doc_id"]: r for r in fluency.pseudo_likelihood(docs).collect()}
    assert scores[0]["per_word"] > scores[100]["per_word"]
    assert scores[101]["log_likelihood"] == scores[102]["log_likelihood"] == 0 and scores[101]["per_word"] is None


def test_each_rare_word_has_its_own_count(spark):
    names, seen = [f"x{i}" for i in range(40000)], {}
    for name, h in zip(names, hashes(split(pa.array(names))).tolist(), strict=True):
        if (pair := seen.setdefault((h >> 48, h & 127), name)) != name:  # hashes that agree at both ends
            break
    filler = " ".join(f"f{i}" for i in range(1000))
    docs = [(0, " ".join([filler] * 5)), (1, pair), (2, name), (3, f"{pair} {pair} {pair}")]
    scores = {r["doc_id"]: r["log_likelihood"] for r in fluency.pseudo_likelihood(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert abs(scores[1] - scores[2] - math.log(4)) < 1e-4


@pytest.fixture
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return segmentations.default_model()


def test_segmentations_are_distinct_and_decode(spark, model):
    rows = [(i, t) for i, t, *_ in documents()] + [(500, "tab\tand ▁ sign  two"), (501, "x" * 3000)]
    found = segmentations.decode(segmentations.encode(spark.createDataFrame(rows, "doc_id long, text string"), model, samples=3), model).collect()
    by_doc = defaultdict(list)
    for r in found:
        assert r["text"] == (dict(rows)[r["doc_id"]] or "")
        by_doc[r["doc_id"]].append(tuple(r["ids"]))
    assert by_doc.keys() == dict(rows).keys() and all(len({*x}) == len(x) for x in by_doc.values())


def test_segmentations_follow_their_probabilities(spark, model):
    n = 6000
    found = segmentations.encode(spark.createDataFrame([(i, "the tin") for i in range(n)], "doc_id long, text string"), model).collect()
    first = Counter(tuple(r["ids"]) for r in found if r["sample"] == 0)
    p = {tuple(r["ids"]): math.exp(r["log_p"]) for r in found}
    ids, count = first.most_common(1)[0]
    assert abs(count / n - p[ids]) < 0.03
    assert abs(sum(math.exp(r["log_p"] - r["log_inclusion"]) for r in found) / n - 1) < 0.05  # inclusion scores weigh samples without bias
