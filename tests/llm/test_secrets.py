"""All credentials here are made up for the tests."""

import random

import numpy as np
import pytest

from crashlens.llm.secrets import ShapeScores, all_spans, find_secrets, pattern_spans, redact_secrets, train_tagger
from tests.llm.conftest import words


def key(seed: int) -> str:
    return "".join(random.Random(seed).choice("0123456789abcdef") for _ in range(40))


def training_texts():
    return {k: " ".join(words(k, 25)) + (f' token = "{key(k)}" ' if k % 2 else " 4111111111111111 555-1234 ") + " ".join(words(k + 500, 25)) for k in range(240)}


def test_patterns():
    text = b'Password: hunter2x secret=abc token:token:abcdefg AKIA' + b"A1" * 8 + b" " + key(1).encode()
    assert [(kind, text[a:b]) for a, b, kind in pattern_spans(text)] == [
        ("assign", b"Password: hunter2x"), ("access", b"AKIA" + b"A1" * 8), ("hex", key(1).encode())]


def test_learned_tags_find_what_no_pattern_names(make_docs, odd_texts):
    docs = make_docs(training_texts())
    tagger = train_tagger(docs)
    unseen = "ghp_9aF3kQ7xZ2mB8vL4nR6tY1wE5uI0oP3s"
    new = make_docs({1: f"ä my key {unseen} is here", 2: " ".join(words(7, 300)), 3: " ".join([*words(8, 30), "4111111111111111", "and", "555-1234", *words(9, 30)])})
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in find_secrets(new, tagger).collect()}
    assert found == {1: [(9, 9 + len(unseen), "tagged")], 2: [], 3: []}
    assert redact_secrets(new, tagger).where("doc_id = 1").first().text == "ä my key [SECRET] is here"
    assert find_secrets(make_docs(odd_texts), tagger).count() == len(odd_texts)
    redacted = redact_secrets(make_docs(odd_texts), tagger).collect()
    assert [(r.text, r.n_chars) for r in redacted] == [(t, None if t is None else len(t)) for _, t in odd_texts]
    assert redact_secrets(make_docs([]), train_tagger(make_docs([]))).count() == 0


LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
#: Forms that the training texts lack: how they begin, and how many letters of which set follow.
UNSEEN = {"prefixed": ("ghp_", 36, LETTERS), "dotted": ("eyJ0eXAi.", 60, LETTERS + "."), "signs": ("", 40, LETTERS + "+/"), "capitals": ("", 32, "0123456789ABCDEF")}


@pytest.fixture(scope="module")
def tagger(make_docs):
    return train_tagger(make_docs(training_texts()))


@pytest.mark.parametrize("form", UNSEEN)
def test_unseen_forms_without_telltale_words(tagger, form):
    (start, length, letters), rng, scores, found = UNSEEN[form], random.Random(6), ShapeScores(tagger.shape), 0
    for seed in range(100):
        before, secret, after = " ".join(words(seed, 30)) + " ", start + "".join(rng.choices(letters, k=length)), " " + " ".join(words(seed + 900, 30))
        assert not all_spans((before + after).encode(), tagger, scores)
        found += (len(before), len(before + secret), "tagged") in all_spans((before + secret + after).encode(), tagger, scores)
    assert found >= 80


def test_training_ignores_the_order_and_copies_of_rows(tagger, make_docs):
    texts = list(training_texts().items())
    again = train_tagger(make_docs(texts[::-1] + texts[:40] * 3).repartition(3))
    assert all(np.array_equal(getattr(tagger, part), getattr(again, part)) for part in ("shape", "before", "after", "document", "order"))


def test_tagged_spans_keep_clear_of_matches_in_long_texts(tagger):
    text = (f'ä token = "{key(1)}" and ghp_9aF3kQ7xZ2mB8vL4nR6tY1wE5uI0oP3s ' * 3000).encode()
    spans = all_spans(text, tagger, ShapeScores(tagger.shape))
    matches = [s for s in spans if s[2] != "tagged"]
    assert matches == sorted(pattern_spans(text), key=lambda s: s[0]) and spans == sorted(spans, key=lambda s: s[0])
    ends = sorted((a, b) for a, b, kind in spans if kind != "hex")
    assert all(b <= c for (_, b), (c, _) in zip(ends, ends[1:]))
