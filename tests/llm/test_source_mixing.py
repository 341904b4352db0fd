from collections import Counter

import pytest

import corpus_pipeline
from crashlens.llm.source_mixing import Mixture, mixed
from tests.llm.conftest import SCHEMA


def sources(spark, sizes):
    return spark.createDataFrame([(1000 * n + k, "a b c", "en", s, 5, 3, "x", None, "t", 1) for n, (s, size) in enumerate(sizes.items()) for k in range(size)], SCHEMA)


def test_weights_and_repetition(spark):
    docs = sources(spark, {"large": 800, "small": 100, None: 100})
    rows = mixed(docs, how=Mixture(max_epochs=2.5)).select("doc.*", "mix").collect()
    copies, taken = Counter(r.doc_id for r in rows), Counter(r.source for r in rows)
    assert taken["large"] == 800 and len(copies) == 1000 and all(r[-1].tokens == 4 for r in rows)
    assert taken["small"] == pytest.approx(250, abs=2) and taken[None] == pytest.approx(250, abs=2)
    assert {copies[k] for k in range(1000, 1100)} == {2, 3}


def test_budget_and_entropy(spark):
    docs = sources(spark, {"a": 600, "b": 300, "c": 100})
    rows = mixed(docs, how=Mixture(max_epochs=10, budget_tokens=1200)).select("doc.source").collect()
    assert len(rows) == pytest.approx(300, abs=3) and Counter(r.source for r in rows)["c"] == pytest.approx(100, abs=2)
    sharp = Counter(r.source for r in mixed(docs, how=Mixture(max_epochs=10, max_entropy=0.5, budget_tokens=4000)).select("doc.source").collect())
    assert sharp["a"] > 750 and sharp["c"] < 40


def test_odd_rows(make_docs, odd_texts):
    rows = mixed(make_docs(odd_texts)).select("doc.doc_id").collect()
    assert {r.doc_id for r in rows} == {i for i, _ in odd_texts}
    assert mixed(make_docs([])).count() == 0


def test_blocks_are_permutations_of_all_sources(spark):
    docs = sources(spark, {"large": 900, "small": 300})
    rows = mixed(docs, how=Mixture(max_epochs=1.5, block_tokens=1000)).select("doc.source", "mix.*").collect()
    for block in {r.block for r in rows}:
        inside = [r.source for r in sorted((r for r in rows if r.block == block), key=lambda r: r.place)]
        half = len(inside) // 2
        assert 0.2 < Counter(inside[:half])["small"] / half < 0.5 and 0.2 < Counter(inside[half:])["small"] / half < 0.5


def test_pipeline_lays_documents_out_in_the_mixtures_order(spark):
    docs = sources(spark, {"large": 900, "small": 300})
    rows = corpus_pipeline.mix_sources(spark, docs, "").select("doc_id", "source").collect()
    places = {}
    for at, r in enumerate(rows):
        places.setdefault(r.doc_id, []).append(at)
    apart = [b - a for a, b in (x for x in places.values() if len(x) == 2)]
    assert len(apart) == pytest.approx(150, abs=5) and sum(x > 5 for x in apart) > 0.95 * len(apart)
    assert all(Counter(r.source for r in rows[at : at + 200])["small"] > 20 for at in range(0, 1200, 200))
