import random

from crashlens.llm.near_duplicates import Similarity, near_duplicates
from tests.llm.conftest import words


def brute_force(texts, how):
    """Smallest id reachable over links, all pairs compared."""
    sets = {}
    for i, text in texts.items():
        w = text.lower().split(" ") if text else []
        width = min(how.shingle_words, len(w))
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} if width else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= how.percent * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_those_of_all_pairs(make_docs):
    rng, texts = random.Random(5), {}
    for family in range(6):  # copies with up to nine changed words: some are linked only through others
        base = words(family, 90)
        for copy in range(14):
            changed = list(base)
            for at in rng.sample(range(90), rng.randint(0, 9)):
                changed[at] = rng.choice(["the", "of", f"w{copy}"])
            texts[100 * copy + family] = " ".join(changed)
    how = Similarity(shingle_words=2)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(make_docs(texts), how=how).collect()}
    assert found == brute_force(texts, how)


def test_odd_rows(make_docs, odd_texts):
    rows = near_duplicates(make_docs(odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    found = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert found[6].component_id == 5 and not found[6].kept and found[5].kept
    assert all(found[i].kept and found[i].n_shingles == 0 for i in (1, 2, 3))
    assert [r.kept for r in rows if r.doc_id is None] == [True]
    assert near_duplicates(make_docs([])).count() == 0
