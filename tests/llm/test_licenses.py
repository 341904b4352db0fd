import random
import re

import pytest

from crashlens.llm.license_templates import LICENSES, PHRASES
from crashlens.llm.licenses import MARKUP, TokenAutomaton, license_matches, words_of


def found(template, text):
    words = words_of(text.encode())
    return list(TokenAutomaton(template).matches(b" " + b" ".join(words) + b" ", words))


def test_optional_and_replaceable_wording():
    template = '<<beginOptional>>Head<<endOptional>> Use by <<var;name="who";match=".+">> is <<beginOptional>>hereby <<beginOptional>>and now<<endOptional>><<endOptional>> free<<beginOptional>>, always<<endOptional>>'
    assert found(template, "USE by ann, and bob: is free") == [(0, 7)]
    assert found(template, "x use by ann is hereby and now free always") == [(1, 9)]
    assert found(template, "use by is free") == found(template, "use by ann is and now free") == found(template, "use by ann was free") == []
    assert found('in <<var;name="v";match="version 3|release three">> only', "in version 3 only in release three only in version three only") == [(0, 4), (4, 8)]
    assert found("a a", "a a a a") == [(0, 2), (1, 3), (2, 4)]
    for bad in ("<<beginOptional>>x", "x<<endOptional>>", "<<what>>", "", 'a<<var;name="x";match="[ab]+">>'):
        with pytest.raises(ValueError):
            TokenAutomaton(bad)


def test_equals_regular_expressions_on_random_words():
    template = 'a b <<beginOptional>>c<<endOptional>> <<var;name="x";match=".*">> d <<var;name="y";match="a|b c">> e'
    pattern = re.compile(r"a b (?:c )?(?:\w )*?d (?:a |b c )e ")
    rng = random.Random(5)
    hits = 0
    for _ in range(3000):
        words = rng.choices("abcde", k=rng.randint(4, 40))
        text = "".join(w + " " for w in words)
        ends = {m.end() // 2 for k in range(len(words)) for e in range(k, len(words) + 1) if (m := pattern.fullmatch(text, 2 * k, 2 * e))}
        assert {end for _, end in found(template, text)} == ends
        hits += bool(ends)
    assert hits > 20


def test_every_license_matches_its_own_wording_and_no_other_license():
    for name, label, wording in PHRASES + LICENSES:
        parts = MARKUP.split(wording)
        text = "".join(p if k % 2 == 0 else " " if "Optional" in p else " 3 " if "3|4" in p else " universal " if "universal" in p else " someone else " for k, p in enumerate(parts))
        labels = {other for _, other, w in PHRASES + LICENSES if found(w, f"Before. {text} After.")}
        assert label in labels and labels <= {label, "bsd-2"}, name
        assert not found(wording, text.replace("ARRANT", "arant").replace("nder", "nter").replace("CC", "C").replace("GNU", "").replace("Apache", "").replace("WITH REGARD", "").replace("granted", "")), name


def test_documents(make_docs, odd_texts):
    rows = [*odd_texts, (20, "Released under the MIT License. Apache License, Version 2.0! Under the mit-license"), (21, "under the mit license " * 50_000), (22, "permission is hereby granted " * 50_000)]
    got = license_matches(make_docs(rows), PHRASES + LICENSES).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [(m.label, m.first, m.last) for m in by_id[20].matches] == [("mit", 1, 5), ("apache-2", 5, 9), ("mit", 10, 14)]
    assert len(by_id[21].matches) == 50_000 and by_id[21].n_matched == by_id[21].n_words == 200_000
    assert by_id[1].matches == by_id[2].matches == by_id[22].matches == [] and by_id[1].n_words == 0
    assert license_matches(make_docs([]), PHRASES).count() == 0
