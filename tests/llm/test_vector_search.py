"""The vectors with the largest inner products, against scoring every pair."""

import math
import random

import pytest

from tidings.llm import vector_search
from tidings.llm.vector_search import top_inner_products

TYPE = "vec_id long, embedding array<double>, score string"


def _plain(rows, queries, k, scale=64):
    """(query_id, rank, vec_id, score) by Python's whole numbers."""

    def known(rows):
        found = {}
        for i, v in rows:
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
                v = [math.floor(scale * x) for x in v]
                found[i] = min(v, found.get(i, v))
        return found

    vectors, result = known(rows), []
    for q, a in known(queries).items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)
        result += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(result)


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, "own") for i, v in rows], TYPE)


@pytest.mark.parametrize("spread", [0.2, 40.0, 90_000.0])
def test_search_equals_scoring_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    monkeypatch.setattr(vector_search, "GROUP", 100)
    draw = random.Random(1)
    centres = [[draw.gauss(0, spread) for _ in range(6)] for _ in range(9)]
    rows = [(i, [x + draw.gauss(0, spread / 20) for x in draw.choice(centres)]) for i in range(0, 900, 2)]
    rows += [(i + 1, v) for i, v in rows[:40]] + [(2001 + i, rows[0][1]) for i in range(30)]
    queries = [r for r in rows if r[0] % 3 == 0]
    result = top_inner_products(_frame(spark, rows), _frame(spark, queries), 7)
    assert sorted(map(tuple, result.collect())) == _plain(rows, queries, 7)


def test_blocks_below_the_last_kept_score_are_skipped(monkeypatch):
    scored = []
    best = vector_search._best
    monkeypatch.setattr(vector_search, "_best", lambda ids, *rest: scored.append(len(ids)) or best(ids, *rest))
    np = vector_search.np
    blocks = [(np.arange(8) + 10 * b, np.full((8, 2), b, np.int32)) for b in range(20)]
    _, ids, _ = vector_search._search(np.array([-1]), np.array([[1, 1]]), blocks, 3)
    assert ids.tolist() == [190, 191, 192] and len(scored) == 1


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (None, [1.0, 1.0]),
        (6, [0.5]), (7, []), (8, [-1.0, 3.0, 2.0]), (9, [1.0, 2.0]), (9, [1.0, 2.0]), (9, [0.0, 9.0]),
    ]
    result = top_inner_products(_frame(spark, rows), _frame(spark, rows)).collect()
    assert sorted(map(tuple, result)) == _plain(rows, rows, 20)
    assert {r.vec_id for r in result} == {1, 6, 7, 8, 9}


def test_empty_tables(spark):
    some, none = _frame(spark, [(1, [1.0]), (2, [1.0])]), _frame(spark, [])
    assert top_inner_products(none, some).collect() == top_inner_products(some, none).collect() == []
    assert top_inner_products(none, none).collect() == []
