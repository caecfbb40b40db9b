import random

import pytest

import corpus_pipeline

SYLLABLES = {"aa": ["ta", "ren", "mo", "sil"], "bb": ["schu", "ber", "keit", "ung"]}


@pytest.fixture()
def folder(rows, scratch):
    """Made-up documents in two made-up languages, every fifth with a made-up insult."""
    pick = random.Random(3)
    docs, labels = [], []
    for i in range(500):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(pick.choices(SYLLABLES[lang], k=pick.choice([1, 2, 3]))) for _ in range(300)]
        if i % 5 == 0:
            words[pick.randrange(300)] = "nitwit"
            words[pick.randrange(300)] = "doltish"
        docs.append((i, " ".join(words), lang, None if i % 7 == 0 else "web", 0))
        labels.append((i, 1, int(i % 5 == 0)))
    text = docs[1][1]
    docs += [
        (1001, text.upper(), "aa", "web", 0), (1002, text + " ta", "aa", None, 0), (1003, "12 34", None, None, None),
        (1004, None, None, None, None), (1005, docs[5][1], "aa", "web", 0), (1006, *docs[2][1:]), (1006, *docs[2][1:])]
    rows(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    rows(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_drops_its_own(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    gone = [{*range(0, 500, 5), 1005}, {1003, 1004}, {1, 2}, {1002}]
    for n, ((_, stage), expected) in enumerate(zip(corpus_pipeline.STAGES[:-1], gone, strict=True)):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        assert docs.columns == columns
        now = {r.doc_id for r in docs.collect()}
        assert left - now == expected
        left = now
    assert docs.count() == len(left)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left


def test_rows_without_an_id_of_their_own(spark, folder, scratch):
    """Made-up rows that share an id or have none are judged one by one."""
    given = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}

    def row(doc_id, of, more=""):
        return (doc_id, given[of].text + more, *given[of][2:])

    added = [row(None, 3, " nitwit doltish"), row(None, 4), row(None, 11), row(None, 6, " ta"), (None, "12 34", None, None, 0),
             row(7, 8), (None, given[9].text[:900], "aa", "web", 0), (None, given[12].text[:900], "bb", "web", 0)]
    docs = spark.createDataFrame([r for i, r in given.items() if i < 500 and i % 5] + added, spark.read.parquet(f"{folder}/documents.parquet").schema)
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{scratch}/single-{n}")
        docs = spark.read.parquet(f"{scratch}/single-{n}")
    left = docs.collect()
    assert {r.doc_id for r in left} == {None, *(i for i in range(500) if i % 5)}
    assert {r.text for r in left if r.doc_id is None} == {given[9].text[:900], given[12].text[:900]}
    assert [r.text for r in left if r.doc_id == 7] == [given[7].text]


def test_empty_tables(rows, scratch):
    rows([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    rows([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(rows([], "a int").sparkSession, scratch).collect() == []
