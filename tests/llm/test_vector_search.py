import numpy as np
import pytest

from crashlens.llm.vector_search import nearest, threshold_search


def expected(ids, values, own, query, k):
    scores = values @ query
    order = [n for n in np.lexsort((ids, -scores)) if ids[n] != own][:k]
    return [(int(ids[n]), float(scores[n])) for n in order]


@pytest.mark.parametrize("shape", ["spread", "few strong", "ties"])
def test_equals_a_full_scan(shape):
    rng = np.random.default_rng(1)
    values = rng.integers(-50, 50, (3000, 12)).astype(float)
    if shape == "few strong":  # the lists show the best rows at once, so reading stops early
        values[::300] *= 40
    if shape == "ties":
        values = np.sign(values)
    ids = rng.permutation(3000)
    queries = np.vstack([values[:40], np.zeros((1, 12))])
    owners = np.append(ids[:40], -1)
    found = {int(own): list(zip(i.tolist(), s.tolist())) for own, i, s in threshold_search((owners, queries), (ids, values), 5)}
    assert found == {int(o): expected(ids, values, o, q, 5) for o, q in zip(owners, queries)}


def test_odd_vectors_and_blocks(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 1.0]), (4, None), (5, [1.0, None]), (6, [1.0, float("nan")]), (7, []), (8, [1.0, 2.0, 3.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = sorted((r.query_id, r.rank, r.id, r.score) for r in nearest(df, df, k=2, block_rows=2).collect())
    assert found == [(1, 1, 2, 5.0), (1, 2, 3, 2.0), (2, 1, 1, 5.0), (2, 2, 3, 2.0), (3, 1, 1, 2.0), (3, 2, 2, 2.0)]
    assert nearest(df.limit(0), df).count() == nearest(df, df.limit(0)).count() == 0
