"""Near copies by SimHash fingerprints that differ in few bits.

A fingerprint has eight bytes. Two that differ in at most d bits (d < 8)
agree in at least 8 - d byte positions. The inverted index lists fingerprints
by the bytes they hold at chosen positions; the positions of its terms are
chosen so that any 8 - d agreeing positions include those of some term. Within
a list, the agreeing bytes of each pair are tallied, pairs that reach the
guaranteed number are kept, and their bits are compared.

Equal fingerprints are listed once. Lists longer than a block are cut into
blocks, and every two blocks meet in a task of their own, so that neither a
list nor its pairs have to fit anywhere. A task returns only as many links as
connect what it found connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from placeloom.operators.components import smallest_reachable
from placeloom.session import stored

BYTES = 8
SEED = 42
#: Fingerprints of a list that meet in one task, in two blocks of half as many.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the text's shingle hashes.

    Words are runs of non-blanks, with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; without words it gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle)
    spans = map(slice, starts[:last + 1].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)), "<u8", last + 1)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 14, len(hashes), 1 << 14)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """key and fingerprint (a long with the 64 bits) of every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch.key, "fingerprint": [fingerprint(t, shingle) for t in batch.text]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(compute, f"key {kind}, fingerprint long")


def term_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of up to three byte positions, one of them within any `shared` positions."""
    size = min(3, shared)
    open_sets = set(combinations(range(BYTES), shared))
    terms = []
    while open_sets:
        covers = {t: sum(set(t) <= set(s) for s in open_sets) for t in combinations(range(BYTES), size)}
        best = max(covers, key=covers.get)
        terms.append(best)
        open_sets = {s for s in open_sets if not set(best) <= set(s)}
    return terms


def connecting(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints which near pairs connect."""
    differing = prints[:, None] ^ prints[None, :]
    tally = (differing.view(np.uint8).reshape(*differing.shape, BYTES) == 0).sum(2, dtype=np.uint8)
    near = (tally >= BYTES - max_distance) & (np.bitwise_count(differing.view(np.uint64)) <= max_distance)
    unseen = np.ones(len(prints), bool)
    for first in range(len(prints)):
        reached = [first] if unseen[first] else []
        unseen[first] = False
        for at in reached:
            new = np.flatnonzero(near[at] & unseen)
            unseen[new] = False
            reached += new.tolist()
            yield from zip(prints[new].tolist(), repeat(int(prints[at])))


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct `fingerprint` values within max_distance bits."""
    def byte(position: int):
        return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255)

    terms = F.array(*(
        F.struct(F.lit(n).alias("term"), sum((byte(p) * (1 << 8 * i) for i, p in enumerate(t)), F.lit(0)).alias("value"))
        for n, t in enumerate(term_positions(BYTES - max_distance))))
    postings = prints.select("fingerprint", F.inline(terms))
    sizes = postings.groupBy("term", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") * 2 / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # One block meets itself; of several, each meets every other one.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))
    lists = (postings.join(sizes.select("term", "value", blocks.alias("blocks")), ["term", "value"])
             .withColumn("own", own).withColumn("other", F.explode(others))
             .groupBy("term", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("fingerprint").alias("prints")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {link for prints in batch.prints if len(prints) > 1
                     for link in connecting(np.asarray(prints, np.int64), max_distance)}
            yield pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    return lists.select("prints").mapInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                max_distance: int = 4) -> DataFrame:
    """One row per document: key, fingerprint (long), component_id.

    Documents are linked when their fingerprints differ in at most
    `max_distance` bits (0 to 7); component_id is the smallest key that links
    lead to. Null and blank texts have fingerprint 0 and are linked like any
    other. Rows with a null key belong to components but never name one.
    Other columns of `docs` are not read.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError("max_distance must be from 0 to 7")
    documents = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    classes = stored(documents.groupBy("fingerprint").agg(F.min("key").alias("smallest")), "fingerprint-classes")
    groups = smallest_reachable(links(classes, max_distance)).toDF("fingerprint", "root")
    classes = classes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = classes.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = classes.join(names, "root").select("fingerprint", "component_id")
    return documents.join(named, "fingerprint", "left").select(
        F.col("key").alias(key), "fingerprint", "component_id")
