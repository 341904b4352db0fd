"""Every stage takes what the one before it returns, with odd rows or none at all."""

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import words

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_with_odd_rows_and_without_rows(spark, make_docs, odd_texts, name, stage):
    docs, none = make_docs(odd_texts), make_docs([])
    rows = stage(spark, docs, "")
    assert rows.count() > 0 and stage(spark, none, "").count() == 0
    if name != "packing":
        assert rows.schema == docs.schema


@needs_tokenizer
def test_stages_take_effect(spark, make_docs, tmp_path):
    """Made-up documents: good ones, a near copy, one with an invented password, and junk."""
    good = {k: "\n".join("The " + " ".join(words(100 * k + line, 15)) + "." for line in range(8)) for k in range(30)}
    texts = good | {100: good[1] + " end", 101: good[2] + '\npassword = "hunter2hunter2"', 102: "$$$ ### " * 50, 103: None}
    make_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in packed.select("doc_id").collect()}
    assert set(range(30)) - {1, 2} <= kept and not {102, 103} & kept and len({1, 100} & kept) == len({2, 101} & kept) == 1
