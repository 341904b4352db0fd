"""Models judged on texts they haven't seen. Texts and labels are made up for the tests."""

import random
from crashlens.llm.toxicity import Training, features, fit, score_toxicity, train
from crashlens.llm.hashing import WordHashes, word_hashes
from tests.llm.conftest import words

import numpy as np


def test_pairs_of_terms_decide():
    # neither word says anything alone: the label is 1 where both or none of the two occur
    rng, how, hashes = random.Random(2), Training(factors=4, steps=400, decay=1e-5), WordHashes()
    cases = [(a, b) for a in (0, 1) for b in (0, 1)] * 150
    texts = [" ".join([*rng.sample(words(1, 30), 5), *["insult"] * a, *["people"] * b]).encode() for a, b in cases]
    labels = np.array([int(a == b) for a, b in cases])
    machine = fit([features(t, hashes, how) for t in texts[:400]], labels[:400], 0.5, how)
    right = [(machine.score(features(t, hashes, how)) >= 0.5) == y for t, y in zip(texts[400:], labels[400:])]
    assert np.mean(right) > 0.95


def test_toxicity_of_unseen_texts_and_odd_rows(spark, make_docs, odd_texts):
    texts = {k: " ".join(words(k, 60) + ["awful", "fool"] * (k % 3 == 0)) for k in range(300)}
    docs = make_docs(texts)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)] + [(None, 1), (900, 0), (5, None)], "doc_id long, label int")
    machine = train(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, machine).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 == 0) for k in range(200, 300))
    odd = score_toxicity(make_docs(odd_texts), machine).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r.score <= 1 for r in odd)
    assert all(r.score < 0.5 for r in odd if r.doc_id in (1, 2, 3, 4))
    assert score_toxicity(make_docs([]), train(make_docs([]), labels.limit(0))).count() == 0


def test_word_hashes_follow_the_words():
    for text in (b"", b" \n", b"a", b" ab  abc\x0bab ", b"x" * 100 + b" y " + b"x" * 64 + b" " + b"x" * 100, b"12345678 123456789 12345678"):
        found, known = word_hashes(text).tolist(), text.split()
        assert len(found) == len(known) and len(set(zip(found, known))) == len(set(found)) == len(set(known))
