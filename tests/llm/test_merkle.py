import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeloom.llm import merkle
from placeloom.sources.tables import read_table


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root, and for every leaf what stands left and right of its path."""
    proofs, level, under = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i, leaf_numbers in enumerate(under):
            other = level[i ^ 1] if i ^ 1 < len(level) else ""
            for n in leaf_numbers:
                proofs[n].append((other, "") if i % 2 else ("", other))
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
    return level[0], proofs


def plain(rows):
    """(key, group, leaf, subroot, root, proof) of (key, group, leaf) rows."""
    def order(value):
        return value is not None, value.encode() if isinstance(value, str) else value

    rows = sorted(rows, key=lambda r: (order(r[1]), order(r[0]), r[2]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([r[2] for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    return [(*r, subroot, root, proof + above)
            for g, (subroot, proofs), above in zip(groups, trees, upper, strict=True) for r, proof in zip(g, proofs, strict=True)]


def found(df):
    return sorted(((r.key, r.lang, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in df.collect()), key=repr)


@pytest.mark.parametrize("block_levels", [2, 12])
@pytest.mark.parametrize("sizes", [[1], [2, 1, 5], [40, 8, 64, 3, 33, 1]])
def test_matches_plain_trees(rows, block_levels, sizes):
    langs = [None, "en", "Zz", "é", "en-GB", ""]
    table = [(pick, langs[g], digest(str((g, i))), f"row {i}") for g, n in enumerate(sizes)
             for i, pick in enumerate(random.Random(n).sample(range(1000), n))]
    table[-1:] += [(None, "en", digest("none"), None), (5, "en", digest("a"), "twice"), (5, "en", digest("a"), "twice")] if len(sizes) > 2 else []
    got = merkle.manifest(rows(table, "key int, lang string, leaf string, tree string"), "key", "lang", "leaf", block_levels)
    assert got.columns == ["key", "lang", "leaf", "subroot", "root", "proof", "tree"]
    assert found(got) == sorted(plain([r[:3] for r in table]), key=repr)
    assert got.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert got.where(merkle.folded(F.lit(digest("other")), F.col("proof")) == F.col("root")).count() == 0


@pytest.mark.parametrize("width", [1, 2, 7, 64, 100])
def test_missing_nodes_are_the_fewest(width):
    pick = random.Random(width)
    for n in {1, width // 3 or 1, width}:
        places = np.array(sorted(pick.sample(range(width), n)))
        needed, known, w = set(), set(places.tolist()), width
        for level in range(merkle.levels_above(width)):
            needed |= {(level, p ^ 1) for p in known if p ^ 1 < w and p ^ 1 not in known}
            known, w = {p >> 1 for p in known}, (w + 1) // 2
        assert set(zip(*(x.tolist() for x in merkle.missing_nodes(places, width)), strict=True)) == needed


def test_proofs_of_some_rows(rows):
    table = [(0, i, 50, digest(str(i))) for i in range(50)]
    trees = merkle.build(rows(table, "tree int, place long, width long, leaf string"), 3)
    some = merkle.prove(trees, trees.leaves.where("place in (3, 4, 49) or place between 20 and 30")).collect()
    _, proofs = tree([r[3] for r in table])
    assert len(some) == 14 and all([tuple(s) for s in r.proof] == proofs[r.place] for r in some)


def test_empty_table(rows):
    assert merkle.manifest(rows([], "key int, lang string, leaf string"), "key", "lang", "leaf").collect() == []


def test_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = docs.select(F.col("doc_id").alias("key"), "lang", merkle.row_digest(*fields).alias("leaf"))

    def leaf(row):
        return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in fields))

    want = plain([(r.doc_id, r.lang, leaf(r)) for r in docs.collect()])
    assert found(merkle.manifest(leaves, "key", "lang", "leaf")) == sorted(want, key=repr)
