import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.packing import OpenSequences, pack, word_tokenizer


def test_pieces_give_back_every_document(make_docs, odd_texts):
    texts = [(i, t) for i, t in odd_texts if i not in (6, None)] + [(20 + k, "Some few words, it's 3." * k) for k in range(30)]
    rows = pack(make_docs(texts), word_tokenizer(), length=64).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for i, text in texts:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [64 * r.piece for r in own]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(ends.values()) <= 64
    assert pack(make_docs([]), word_tokenizer()).count() == 0


@pytest.mark.parametrize("most", [1, 5, 1000])
def test_best_fit_within_bounded_space(most):
    rng, bins, free = random.Random(most), OpenSequences(100, most), {}
    for _ in range(2000):
        size = rng.randint(1, 100)
        fitting = [space for space in free.values() if space >= size]
        number, offset = bins.place(size)
        assert 100 - offset == (min(fitting) if fitting else 100)
        if fitting:
            assert free.pop(number) == min(fitting)
        still_open = {n for numbers in bins.by_space.values() for n in numbers}
        if closed := set(free) - still_open:
            assert not fitting and len(free) == most and [free[n] for n in closed] == [min(free.values())]
            free = {n: space for n, space in free.items() if n in still_open}
        if 100 - offset > size:
            free[number] = 100 - offset - size
        assert set(free) == still_open and len(free) <= most
