from crashlens.llm.quality_rules import clean_lines, keep_clean_documents, repeated_window_words
from tests.llm.conftest import words

GOOD = ["The " + " ".join(words(k, 20)) + "." for k in range(5)]


def test_lines_fail_one_by_one_and_documents_by_their_loss(make_docs):
    menu, signs = "home | news | about | contact", "win$$$ now### free&&& money***"
    texts = {1: "\n".join(GOOD), 2: "\n".join([menu, *GOOD, signs, "All rights reserved."]), 3: "\n".join([*GOOD[:4], signs, *(" ".join(w + "$$$" for w in words(50 + k, 20)) for k in range(4)), GOOD[0]]), 4: "too short"}
    found = {r.doc_id: r for r in clean_lines(make_docs(texts)).collect()}
    assert found[1].cleaned == found[2].cleaned == texts[1]
    assert [found[k].kept for k in (1, 2, 3, 4)] == [True, True, False, False]
    assert found[3].n_dup_lines == 1 and found[4].base_failed and not found[3].base_failed
    kept = keep_clean_documents(make_docs(texts))
    assert kept.columns == make_docs({}).columns and {(r.doc_id, r.n_chars) for r in kept.collect()} == {(1, len(texts[1])), (2, len(texts[1]))}


def test_measures():
    assert repeated_window_words(b"a b c d a b c x".split()) == 6
    assert repeated_window_words(b"a a a a a".split()) == 5
    assert repeated_window_words(b"a b c".split()) == 0


def test_odd_rows(make_docs, odd_texts):
    rows = clean_lines(make_docs(odd_texts)).collect()
    assert len(rows) == len(odd_texts) and {r.doc_id for r in rows if r.n_words == 0} == {1, 2, 3}
    assert {r.doc_id: r.word_chars for r in rows}[9] == len("ÄÖß漢字́\x00\x85end")
    assert keep_clean_documents(make_docs([])).count() == 0
