"""Exact top-k search by inner product, with one uniform threshold for all score lists.

A vector is cut into parts, and each part ranks the candidates by its own
share of the score: a score list. The k best totals are found in three phases:

1. Each block of candidates reads the top of its lists, totals what it finds
   there and hands in its k best totals. The k-th best of all of them is a
   safe cutoff for the query: k candidates reach it.
2. A candidate that reaches the cutoff has a share of at least the cutoff
   divided by the number of lists in some list. With this threshold, the same
   for all lists, each block collects every entry that can matter.
3. The shares that these entries lack are added, and totals below the cutoff
   go. The few that remain are ranked.

Queries and candidates meet block by block, so no task holds all of either.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.session import stored

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
#: Queries that a task scores at a time.
STEP = 256
LISTS = 2


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row a vector; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _shares(queries: pd.DataFrame, candidates: pd.DataFrame):
    """Steps of queries, each with the share that every list gives every candidate.

    A query's own row gets no share in any list.
    """
    width = max(map(len, [*queries.vector, *candidates.vector]))
    ids, many = candidates.id.to_numpy(), _matrix(candidates.vector, width)
    cuts = np.linspace(0, width, LISTS + 1).astype(int)
    for at in range(0, len(queries), STEP):
        some = queries.iloc[at:at + STEP]
        few = _matrix(some.vector, width)
        shares = np.stack([few[:, a:b] @ many[:, a:b].T for a, b in zip(cuts, cuts[1:], strict=False)])
        shares[:, some.id.to_numpy()[:, None] == ids] = -np.inf
        yield some, shares


def best_totals(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Phase 1 for one block: k totals of each query."""
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, shares in _shares(queries, candidates) if len(queries) and len(candidates) else ():
            top = min(k, shares.shape[2])
            at = np.argpartition(-shares, top - 1, axis=2)[..., :top]
            totals = shares.sum(0)
            for i, query in enumerate(some.id):
                reached = -np.sort(-totals[i, np.unique(at[:, i])])[:k]
                found.append((query, reached[np.isfinite(reached)].astype(np.int64)))
        return pd.DataFrame(found, columns=["query_id", "totals"])
    return run


def entries(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """Phases 2 and 3 for one block: the candidates that reach each query's cutoff."""
    found = [pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")]
    for some, shares in _shares(queries, candidates) if len(queries) and len(candidates) else ():
        cutoff = some.cutoff.astype(float).fillna(-np.inf).to_numpy()
        query, at = np.nonzero((shares >= cutoff[:, None] / LISTS).any(0))
        totals = shares[:, query, at].sum(0)
        keep = (totals >= cutoff[query]) & np.isfinite(totals)
        found.append(pd.DataFrame({"query_id": some.id.to_numpy()[query[keep]], "id": candidates.id.to_numpy()[at[keep]],
                                   "score": totals[keep].astype(np.int64)}))
    return pd.concat(found)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): the k best candidates of every query.

    `vectors` holds the candidates and `queries` (one column, the keys) says
    which of them search; a query never finds its own key. key and the
    components of vector are long integers whose products sum to less than
    2^53. Ties go to the smaller key. Rows with a null key, a null vector or a
    null component take no part; of rows that repeat a key the smallest vector
    counts. Shorter vectors end in zeros. With fewer than k candidates, a
    query gets all. Other columns are not read.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    rows = stored(rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
                  .groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    asking = stored(rows.join(queries.toDF("id").distinct(), "id", "left_semi"), "query-vectors")
    across = -(-rows.count() // CANDIDATE_BLOCK) or 1
    down = -(-asking.count() // QUERY_BLOCK) or 1

    def spread(side: DataFrame, own: str, blocks: int, other: str, times: int):
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(times - 1)))).groupBy("down", "across")

    candidates = spread(rows, "across", across, "down", down)
    totals = spread(asking, "down", down, "across", across).cogroup(candidates).applyInPandas(
        best_totals(k), "query_id long, totals array<long>")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("total")))
    cutoffs = totals.select("query_id", F.explode("totals").alias("total")).withColumn("place", place).where(
        F.col("place") == k).select(F.col("query_id").alias("id"), F.col("total").alias("cutoff"))
    found = spread(asking.join(cutoffs, "id", "left"), "down", down, "across", across).cogroup(candidates).applyInPandas(
        entries, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
