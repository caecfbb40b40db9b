"""Autocomplete that forgives typing mistakes, against a plain search over all places."""

import random

import pytest
import regex

from oracle import duckdb_rows, multiset
from placeloom.plans import catalog

WORD = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")


def edits_of(text):
    """Every text one edit away, over the letters that matter for the test's words."""
    def around(letters):
        for i in range(len(text) + 1):
            yield text[:i] + text[i + 1:]
            yield text[:i] + text[i + 1:i + 2] + text[i:i + 1] + text[i + 2:]
            for c in letters:
                yield text[:i] + c + text[i:]
                yield text[:i] + c + text[i + 1:]
    return around


def plain(requests, places, k=10):
    """The answers by comparing every query word with every start of every label word."""
    starts = {}  # term: labels with it
    for place in places:
        for w in WORD.findall(place[2].lower()):
            for n in range(1, min(20, len(w)) + 1):
                starts.setdefault(w[:n], set()).add(place)
    letters = sorted({c for t in starts for c in t})
    found = {}

    def matches(word):
        if word not in found:
            exact = starts.get(word, set())
            near = set()
            if len(word) >= 3:
                near = set().union(*(starts.get(t, ()) for t in set(edits_of(word)(letters)) - {word}))
            found[word] = {p: 0 if p in exact else 1 for p in exact | near}
        return found[word]

    out = []
    for request, text, layer in requests:
        words = sorted({w[:20] for w in WORD.findall((text or "").lower())})
        if not words:
            continue
        per_word = [matches(w) for w in words]
        hits = [(sum(m[p] for m in per_word), p) for p in set.intersection(*(set(m) for m in per_word)) if layer in (None, p[1])]
        hits.sort(key=lambda h: (h[0], h[1][3] is None, -(h[1][3] or 0), h[1][0], h[1][2], h[1][1]))
        out += [(request, i + 1, *p, e) for i, (e, p) in enumerate(hits[:k])]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_typos_in_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    places = {(r.id, r.layer, r.label, r.population_rank) for r in catalog.clean_place_documents(spark, folder).collect() if r.label is not None}
    requests = duckdb_rows(folder, "SELECT DISTINCT request_id, query_text, layer FROM search_requests")
    got = catalog.autocomplete_typo_tolerant(spark, folder)
    assert got.columns == ["request_id", "position", "id", "layer", "label", "population_rank", "edits"]
    rows = got.collect()
    assert multiset(rows) == multiset(plain(requests, places))
    exact = catalog.autocomplete_search(spark, folder).collect()
    assert multiset(exact) == multiset(tuple(r)[:6] for r in rows if r.edits == 0)
    assert len(rows) > len(exact) > 0
