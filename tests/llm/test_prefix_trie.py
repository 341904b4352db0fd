import hashlib
import random
from collections import defaultdict

import pytest

from crashlens.llm import prefix_trie as P

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key string, n_convs string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Nodes from a dictionary of all prefixes."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    children = {p: sum(len(q) == len(p) + 1 for q in below[p]) for p in members}
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], sum(not children[q] for q in below[p]),
             sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q), digest(c for c in ids if len(conversations[c]) == len(p))) for p, ids in members.items()}


@pytest.fixture(scope="module")
def made_up_turns():
    """Invented chats from few different turns, so that many share their beginning; some end early, some are equal."""
    rng = random.Random(3)
    return {c * 7 - 20: [(rng.choice("ab"), rng.choice(["x", "yé", ""])) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))] for c in range(150)}


def test_equals_brute_force(spark, made_up_turns, monkeypatch):
    turns = made_up_turns | {10_000 + k: [("a", "same"), ("b", "same")] for k in range(60)} | {20_000 + k: [("a", "same"), ("b", str(k))] for k in range(60)}
    df = spark.createDataFrame([(c, t) for c, t in turns.items()], f"conv_id long, turns {P.TURNS}").repartition(5)
    want = brute_force(turns)
    assert {tuple(r) for r in P.trie_of(df).collect()} == want
    monkeypatch.setattr(P, "IDS_PER_TEXT", 7)
    monkeypatch.setattr(P, "HOT_PARENTS", 4)
    monkeypatch.setattr(P, "MOST_CELLS", 0)  # a sketch too small to prove much
    rows = P.trie_of(df).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_sketch_never_takes_a_shared_prefix_for_a_single_one(spark, made_up_turns):
    df = spark.createDataFrame([(c, t) for c, t in made_up_turns.items()], f"conv_id long, turns {P.TURNS}").repartition(4)
    keys = P.prefix_keys(df)
    times = {bytes(r.key): r["count"] for r in keys.selectExpr("explode(keys) key").groupBy("key").count().collect()}
    width = 8 * P.PIECE
    for row in P.screened(keys, width, P.sketch_of(keys, width)).collect():
        assert all(times[bytes(k)] > 1 for k in row["keys"]) and len(row["keys"]) == row.alone


def test_odd_rows(spark):
    rows = [(1, 2, "b", "second"), (1, 1, "a", "first"), (1, None, None, None), (2, None, "", ""), (2, 1, "a", "first"), (2, 1, "a", "first"),
            (None, 1, "a", "first"), (3, 1, "ab", "c"), (4, 1, "a", "bc"), (5, 1, "a", "long " * 500_000)]
    said = spark.createDataFrame([(*r, 1, "k", "n") for r in rows], SCHEMA)
    a, none = ("a", "first"), ("", "")
    want = {1: [none, a, ("b", "second")], 2: [none, a, a], 3: [("ab", "c")], 4: [("a", "bc")], 5: [("a", "long " * 500_000)]}
    assert {tuple(r) for r in P.prefix_trie(said).collect()} == brute_force(want)
    assert P.prefix_trie(said.where("false")).collect() == []
