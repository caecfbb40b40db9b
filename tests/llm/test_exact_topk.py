import random

import pytest
from placeloom.llm import exact_topk, queries


def plain_top(vectors, asking, k):
    out = []
    for q in asking:
        if q in vectors:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 3, 60])
def test_matches_plain_search_over_blocks(rows, monkeypatch, spread):
    monkeypatch.setattr(exact_topk, "CANDIDATE_BLOCK", 64)
    monkeypatch.setattr(exact_topk, "QUERY_BLOCK", 16)
    pick = random.Random(spread)
    vectors = {i: [pick.randint(-spread, spread) for _ in range(7)] for i in range(300)}
    vectors[300], vectors[301] = [], [5, 5]
    table = [(i, v, 1) for i, v in vectors.items()] + [(3, [99] * 7, 1), (400, None, 1), (401, [None, 1], 1), (None, [1], 1)]
    asking = [*range(0, 302, 6), 301, 301, 400, 999, None]
    got = exact_topk.top_k(rows(table, "vec_id long, vector array<long>, score int"), rows([(i,) for i in asking], "id long"), 9)
    assert sorted(map(tuple, got.collect())) == plain_top(vectors, set(asking), 9)


@pytest.mark.parametrize("n", [0, 1, 4])
def test_fewer_candidates_than_asked_for(rows, n):
    table = rows([(i, [i, 1]) for i in range(n)], "vec_id long, vector array<long>")
    got = exact_topk.top_k(table, table.select("vec_id"), 9).collect()
    assert sorted(map(tuple, got)) == plain_top({i: [i, 1] for i in range(n)}, range(n), 9)
