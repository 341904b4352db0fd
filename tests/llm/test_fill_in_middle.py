import hashlib

from crashlens.llm.fill_in_middle import digests, fill_in_middle, framed_texts, plain_texts
from crashlens.llm.framed_text import FrameCodec
from tests.llm.conftest import words


def brute_force(key, text):
    """Form, lengths and result by slicing the whole text."""
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_parts_of_framed_texts():
    codec, text = FrameCodec(units_per_frame=7), "añb漢c😀d<M" * 5 + ">"
    framed = codec.store(text)
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1):
            assert "".join(codec.read(framed, a, b)) == "".join(codec.read(codec.part(framed, a, b))) == text[a:b]
    assert codec.part(framed, 3, 30).frames[1:3] == framed.frames[1:3]
    assert codec.places(framed, ("<M>", "d<", "none")) == {"<M>": text.index("<M>"), "d<": text.index("d<")}
    assert codec.store("").units == 0 and codec.places(codec.store(""), ("x",)) == {}


def test_equals_slicing_and_restores(make_docs, odd_texts):
    rows = [*odd_texts, *((k, f"<{' '.join(words(k, k % 30))}<") for k in range(100, 400)), (11, "has <S> inside"), (12, "é" * 200_000)]
    found = fill_in_middle(framed_texts(make_docs(rows)))
    want = sorted((str(k), *brute_force(k, t), t or "") for k, t in rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(tuple(map(str, (r.doc_id, r.text))) for r in plain_texts(found).collect()) == sorted((k, out) for k, *_, out, _ in want)
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) for r in digests(found).collect()]
    assert sorted(map(str, got)) == sorted(str((None if k == "None" else int(k), *rest, sha(out), sha(text))) for k, *rest, out, text in want)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert digests(fill_in_middle(framed_texts(make_docs([])))).count() == 0
