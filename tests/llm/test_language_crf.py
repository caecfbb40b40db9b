import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeloom.llm import language_crf, queries

SYLLABLES = {"aa": ["ta", "ren", "mo", "sil"], "bb": ["schu", "ber", "keit", "ung"], "cc": ["eau", "tion", "ré", "oi"]}


def made_up_text(pick, language, n):
    """Words of a made-up language."""
    return " ".join("".join(pick.choices(SYLLABLES[language], k=pick.choice([1, 2, 3]))) for _ in range(n))


def test_messages_give_the_exact_marginals():
    pick = np.random.default_rng(1)
    potentials, moves = pick.random((9, 3)) + 0.01, pick.random((3, 3)) + 0.01
    first = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    want = np.zeros((9, 3))
    for path in itertools.product(range(3), repeat=9):
        weight = np.prod([potentials[t, s] * (1 if first[t] else moves[path[t - 1], s]) for t, s in enumerate(path)])
        want[np.arange(9), path] += weight
    forward, backward = language_crf.chain(potentials, moves, first)
    got = forward * backward
    assert np.allclose(got / got.sum(1, keepdims=True), want / want.sum(1, keepdims=True))


def test_labels_the_words_of_switched_text():
    import pandas as pd

    pick = random.Random(2)
    texts = [(made_up_text(pick, lang, 80), lang) for lang in SYLLABLES for _ in range(20)]
    model = language_crf.learn(pd.DataFrame(texts, columns=["text", "language"]))
    words = language_crf.words_of(made_up_text(pick, "aa", 12) + " " + made_up_text(pick, "cc", 15))
    weights, sizes = model.emissions(words)
    found = model.marginals(weights.reshape(-1, 3), np.arange(27) == 0).argmax(1)
    assert set(sizes) == {3} and found.tolist() == [0] * 12 + [2] * 15
    assert all(model.moves[i, i] > model.moves[i, j] for i in range(3) for j in range(3) if i != j)


def test_whole_documents_and_odd_rows(rows):
    pick = random.Random(4)
    docs = [(i, made_up_text(pick, lang, pick.choice([3, 50, 400])), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 34 _ ! ½ ²", "bb"), (1003, "Keit " * 60_000, None),
           (1003, "keitung", None), (None, "eau eaution", "cc")]
    table = rows([(*d, 1) for d in docs + odd], "doc_id long, text string, lang string, score int")
    got = language_crf.identify(table, F.col("doc_id") % 4 != 2).collect()
    found = {(r.doc_id, r.language) for r in got}
    assert len(got) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in got)
    assert found == {(i, lang) for i, _, lang in docs} | {
        (1000, "und"), (1001, "und"), (1002, "und"), (1003, "bb"), (None, "cc")}


@pytest.mark.parametrize("docs", [[], [(1, "word", None), (2, None, None)]], ids=["no documents", "no languages"])
def test_nothing_to_learn_from(rows, docs):
    got = language_crf.identify(rows(docs, "doc_id long, text string, lang string")).collect()
    assert [(r.language, r.score) for r in got] == [("und", 0.0)] * len(docs)


def test_held_out_accuracy(spark, sf01):
    got = queries.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
