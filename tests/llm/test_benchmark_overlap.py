import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from placeloom.llm import benchmark_overlap, queries
from placeloom.llm.benchmark_overlap import Passages, _overlaps, _parts, decontaminate, overlaps
from placeloom.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, spans int", "item_id long, text string"


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, benchmark, size):
    """(doc, words, hit words, items) by comparing all windows as lists of words."""
    windows = {}
    for item, text in benchmark:
        words = split(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for doc, text, *_ in docs:
        words, hit, items = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[tuple(words[i:i + n])]
        out.append((doc, len(words), sorted(hit), sorted(str(i) for i in items - {None})))
    return sorted(out, key=repr)


def found(df):
    rows = df.collect()
    for r in rows:
        ends = [s.word + s.words for s in r.spans]
        assert all(a < s.word for a, s in zip(ends, r.spans[1:], strict=False))
    return sorted(((r.doc_id, r.n_words, [i for s in r.spans for i in range(s.word, s.word + s.words)], r["items"])
                   for r in rows), key=repr)


@pytest.mark.parametrize("block", [1 << 24, 300])
@pytest.mark.parametrize("size", [1, 3, 10])
def test_matches_plain_search(rows, monkeypatch, block, size):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", block)
    pick = random.Random(size)

    def text(n):
        return "".join(pick.choice(["a", "B", "ç", "12", "Äb", "日本"]) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    docs = [(i, text(pick.randint(0, 60)), 1) for i in range(150)]
    items = [(i % 25, text(pick.randint(0, 14))) for i in range(30)] + [(None, text(5)), (3, None), (7, "?!")]
    docs += [(None, None, 1), (5, docs[5][1], 1), (500, "", 1), (501, items[0][1] + "-" + items[1][1], 1), (502, "x" * 3000, 1)]
    assert found(overlaps(rows(docs, DOCS), rows(items, ITEMS), size)) == plain(docs, items, size)


def in_one_task(docs, items, size):
    """The same in this process, where a test can change how texts are hashed and cut into parts."""
    passages = Passages([i for i, _ in items], pa.array([t for _, t in items]), size)
    texts = pa.array([t for _, t in docs], pa.string())
    batch = pa.RecordBatch.from_arrays([pa.array([d for d, _ in docs]), texts], ["doc", "text"])
    out = []
    for part in _parts([batch], "text"):
        none = pa.array([[] for _ in range(len(part))], pa.list_(pa.string()))
        words, spans, named = _overlaps(passages, part["text"], none, none)
        hits = [[i for s in found for i in range(s["word"], s["word"] + s["words"])] for found in spans]
        out += zip(part["doc"].to_pylist(), np.diff(words.first).tolist(), hits, named, strict=True)
    return sorted(out, key=repr)


def test_long_texts_and_words_over_several_parts(monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "PART_BYTES", 64)
    long = "z" * 500
    docs = [(1, f"{'w ' * 300}one two {long} three{' w' * 300}"), (2, f"two {long}"), (3, "one two")]
    items = [(1, f"ONE two {long} three"), (2, "w w w w")]
    assert in_one_task(docs, items, 3) == plain(docs, items, 3)


def test_equal_hashes_do_not_count(monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "window_hashes", lambda words, size: words[:max(0, len(words) - size + 1)] * 0)
    docs, items = [(1, "a b c d e"), (2, "c d x"), (3, "x c d")], [(1, "a b c"), (2, "c d x"), (3, "a b c")]
    assert in_one_task(docs, items, 3) == plain(docs, items, 3)


def test_removal_of_passages_and_documents(rows):
    docs = rows([(1, "Ünder: the Quick, brown fox. End", 7), (2, "the quick", 8), (None, None, 9), (4, "the quick brown", 7)], DOCS)
    items = rows([(1, "THE quick brown"), (2, "the quick brown fox")], ITEMS)
    cut = decontaminate(docs, items, 3)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect()), key=repr) == sorted([(1, "Ünder: . End", 7), (2, "the quick", 8), (None, None, 9), (4, "", 7)], key=repr)
    assert {r.spans for r in decontaminate(docs, items, 3, whole=True).collect()} == {8, 9}


def test_empty_tables(rows):
    docs, items = rows([(1, "a b", 1)], DOCS), rows([(1, "a")], ITEMS)
    assert found(overlaps(docs, items.limit(0))) == [(1, 2, [], [])]
    assert overlaps(docs.limit(0), items).collect() == []
    assert decontaminate(docs, items.limit(0)).collect() == docs.collect()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, folder, "benchmark").collect()]
    want = {d: (n, len(hit), len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), bool(hit)) for d, n, hit, i in plain(docs, items, 10)}
    got = queries.benchmark_passages(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(docs)
    assert any(r.contaminated for r in got) and not all(r.contaminated for r in got)
