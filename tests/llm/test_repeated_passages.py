import random

from crashlens.llm.repeated_passages import remove_repeats
from tests.llm.conftest import words


def brute_force(texts, length):
    first, kept = set(), {}
    for i in sorted(texts):
        w = texts[i].split(" ")
        keep, own = [True] * len(w), [tuple(w[k:k + length]) for k in range(len(w) - length + 1)]
        for k, passage in enumerate(own):
            if passage in first:
                keep[k:k + length] = [False] * length
        first.update(own)
        kept[i] = " ".join(x for x, k in zip(w, keep) if k)
    return kept


def test_removes_what_all_passages_show(make_docs):
    rng, texts = random.Random(3), {}
    shared = [words(900 + k, rng.randint(15, 70)) for k in range(6)]
    for i in range(40):
        parts = [words(i, rng.randint(0, 30)), *(x for p in rng.sample(shared, 3) for x in (p, words(1000 * i, rng.randint(0, 3))))]
        texts[i] = " ".join(w for part in parts for w in part)
    found = remove_repeats(make_docs(texts), length=20).collect()
    assert {r.doc_id: r.kept_text for r in found} == brute_force(texts, 20)
    assert all(r.n_words - r.n_removed == len(r.kept_text.split()) for r in found)


def test_odd_rows(make_docs, odd_texts):
    rows = remove_repeats(make_docs(odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    assert {(r.doc_id, r.n_removed) for r in rows if r.n_removed} == {(6, 120)}
    assert remove_repeats(make_docs([])).count() == 0
