import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placeloom.llm import queries, toxicity

INSULTS = ["dolt", "oafish", "nitwitted", "blockheads"]  # made up for the test


def made_up_documents(n=600):
    """Random words, every fourth text with an inflected insult; made up for the test."""
    pick = random.Random(8)
    syllables = ["ta", "ren", "mo", "sil", "ka", "der", "on", "vi"]
    docs = []
    for i in range(n):
        words = ["".join(pick.choices(syllables, k=pick.choice([1, 2, 3]))) for _ in range(pick.choice([5, 60, 300]))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(pick.randrange(len(words)), pick.choice(INSULTS) + pick.choice(["", "s", "er"]))
        docs.append((i, " ".join(words), int(i % 4 == 0)))
    return docs


def test_separates_documents_it_did_not_learn_from(rows):
    docs = made_up_documents()
    table = rows([(i, t, "x", 1.0) for i, t, _ in docs], "doc_id long, text string, terms string, score double")
    labels = rows([(i, y, 2) for i, _, y in docs if i % 3], "doc_id long, toxic int, counts int")
    got = {r.doc_id: r for r in toxicity.score(table, labels).collect()}
    assert len(got) == len(docs)
    for i, _, toxic in docs:
        assert (got[i].score >= 0.3) == bool(toxic), got[i]
        assert len(got[i].evidence) == 15


def test_copy_of_a_toxic_example_without_telling_terms(rows):
    docs = made_up_documents()
    threat = "quiet words that only this made up threat has in common with its own copy"
    table = rows([(i, t) for i, t, _ in docs] + [(2000, threat), (2001, threat.upper())], "doc_id long, text string")
    labels = rows([(i, y) for i, _, y in docs] + [(2000, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(table, labels).collect()}
    assert got[2001].score >= 0.3 and got[2001].evidence[0][:2] == (2000, 1)
    assert all((got[i].score >= 0.3) == bool(toxic) for i, _, toxic in docs)


def test_word_index_finds_the_exact_nearest():
    texts = [t for _, t, _ in made_up_documents(150)] + ["", "ta ta ren"]
    counts = [Counter(t.split()) for t in texts]
    index = toxicity.WordIndex(pa.array([list(c) for c in counts], pa.list_(pa.string())), pa.array([list(c.values()) for c in counts], pa.list_(pa.int32())))
    idf = {w: np.log((1 + len(texts)) / (1 + sum(w in c for c in counts))) + 1 for w in set().union(*counts)}
    vectors = [{w: (1 + np.log(n)) * idf[w] for w, n in c.items()} for c in counts]
    size = [np.sqrt(sum(x * x for x in v.values())) for v in vectors]
    for i, near in enumerate(index.nearest(map(toxicity.word_counts, texts), 15, without=list(range(len(texts))))):
        plain = sorted((sum(x * v.get(w, 0) for w, x in vectors[i].items()) / (size[i] * size[j])
                        for j, v in enumerate(vectors) if j != i and vectors[i].keys() & v.keys()), reverse=True)[:15]
        assert np.allclose([s for s, _ in near], plain, atol=1e-4)


def test_odd_rows(rows):
    docs = [(i, t) for i, t, _ in made_up_documents(200)] + [(1000, None), (1001, ""), (1002, "dolt " * 60_000), (1002, "dolt"), (None, "dolt x")]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (7, None), (8, 1), (5000, 1)]
    got = toxicity.score(rows(docs, "doc_id long, text string"), rows(labels, "doc_id long, toxic int")).collect()
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.score >= 0.3} == {*range(0, 200, 4), 1002, None}


@pytest.mark.parametrize("docs", [[], [(1, "word"), (2, None)]], ids=["no documents", "no labels"])
def test_nothing_to_learn_from(rows, docs):
    got = toxicity.score(rows(docs, "doc_id long, text string"), rows([], "doc_id long, toxic int")).collect()
    assert [r.score for r in got] == [0.0] * len(docs)


def test_index_finds_the_exact_nearest():
    pick = np.random.default_rng(3)
    vectors = []
    for _ in range(700):
        terms = pick.choice(40, pick.integers(1, 6), replace=False)
        weights = pick.random(len(terms)) + 0.1
        vectors.append(dict(zip(terms.tolist(), (weights / np.linalg.norm(weights)).tolist(), strict=True)))
    vectors += vectors[:100]
    index = toxicity.BlockMaxIndex(vectors, block=16)
    for i in range(0, 800, 7):
        plain = sorted((-round(sum(w * v.get(t, 0) for t, w in vectors[i].items()), 9), j)
                       for j, v in enumerate(vectors) if j != i and vectors[i].keys() & v.keys())[:15]
        got = index.nearest(vectors[i], 15, without=i)
        assert np.allclose([s for s, _ in got], [-s for s, _ in plain], atol=1e-8)
        assert sum(a[1] == b[1] for a, b in zip(got, plain, strict=True)) >= 13  # near ties may differ in the last digit


def test_held_out_accuracy(spark, sf01):
    scores = queries.toxic_documents(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    right = scores.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.9
