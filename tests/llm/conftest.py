"""Small document tables that the tests build, with odd rows among them."""

import random

import pytest

#: Columns that a table may have beside its own, under names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, id string, mix string, tokens string, plan int"


def words(seed: int, count: int) -> list[str]:
    """Made-up words; the same seed gives the same words."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame(
            [(i, t, None if k % 5 == 4 else "en", None if k % 7 == 6 else f"s{k % 3}", None if t is None else len(t), 3, "x", None, "t", 1) for k, (i, t) in enumerate(rows)], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank and repeated rows, a null id, one word, signs only, a very long text."""
    usual = " ".join(words(1, 120))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, usual), (6, usual), (6, usual), (None, usual), (7, "## || $$"),
            (8, " ".join(words(2, 60_000))), (9, "ÄÖ ß 漢字 ́ \x00 \x85 end"), (10, "a\n" * 200)]
