"""Toxicity of texts by their nearest labelled examples.

Terms are beginnings of words, so that a word counts in all its inflections.
Those that labelled examples tie to toxicity span a space in which documents
and examples are TF-IDF vectors, with document frequencies of the whole corpus.
Each document votes with its nearest examples by exact cosine, found in an
inverted index whose postings lie in blocks: the greatest weight of a term in a
block bounds what the block can score, and blocks below the k-th best score so
far are skipped. Votes weigh more the nearer they are, and are calibrated by
what the examples' own votes, each without itself, turned out to mean.

Documents without a telling term are compared by all of their words, in an
index of the same examples' words. Such vectors share many common words with
every example, so that no block could be skipped, and all postings are added up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from math import log, sqrt

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from placeloom.llm.parts import in_parts
from placeloom.session import stored

#: A term's length in letters.
LETTERS = (4, 5, 6, 7, 8)
#: Least log-likelihood ratio of a term and toxicity: chance alone reaches it once in 20 million terms.
LEAST_RATIO = 30.0
#: Added to distances over all words, where only copies and near copies come close: they outvote all others.
COPY = 0.01
WORD = re.compile(r"\w+")


def example_terms(text: str) -> tuple[int, list[str]]:
    """A mark that near copies of the text mostly share, and the text's terms."""
    words = WORD.findall(text.lower())
    runs = (" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    mark = min(map(xxh64_intdigest, runs)) >> 1
    return mark, sorted({w[:n] for w in set(words) for n in LETTERS if len(w) >= n})


def telling_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """The terms that (doc, text, toxic) examples tie most to toxicity."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = [example_terms(t or "") for t in batch.text]
            yield pd.DataFrame({"doc": batch.doc.astype(str), "toxic": batch.toxic, "mark": [m for m, _ in found],
                                "terms": [t for _, t in found]})

    # Near copies would tie all of their words to their label; one of them counts.
    distinct = examples.mapInPandas(split, "doc string, toxic int, mark long, terms array<string>").groupBy("mark").agg(
        F.min_by(F.struct("toxic", "terms"), "doc").alias("of")).select("of.*")
    distinct = stored(distinct, "toxicity-examples")
    toxic, n = distinct.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    a, k = F.col("toxic"), F.col("docs")
    ratio = 2 * (part(a, k * toxic / n) + part(k - a, k * (n - toxic) / n)
                 + part(toxic - a, (n - k) * toxic / n) + part(n - k - toxic + a, (n - k) * (n - toxic) / n)) if n else F.lit(0.0)
    rows = (distinct.select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("docs"))
            .where(a * n > k * toxic).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
            .orderBy(F.desc("ratio"), "term").limit(max_terms).collect())
    return [r.term for r in rows]


def term_counter(terms: list[str]) -> Callable[[str], dict[int, int]]:
    """A function that counts the terms (by their numbers) in a lower-cased text."""
    finder = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        finder.add_word(term, (i, len(term)))
    finder.make_automaton()
    return lambda text: Counter(i for end, (i, size) in finder.iter(text)
                                if end < size or not WORD.match(text[end - size])) if terms else {}


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """doc, terms (numbers in `terms`) and counts of every (doc, text) row."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = term_counter(terms)
        for batch in in_parts(batches):
            found = [counter((text or "").lower()) for text in batch.text]
            yield pd.DataFrame({"doc": batch.doc, "terms": [list(f) for f in found], "counts": [list(f.values()) for f in found]})

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInPandas(count, f"doc {kind}, terms array<int>, counts array<int>")


def word_lists(terms: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turns labelled texts into their different words and counts, and marks those without any of the terms."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = term_counter(terms)
        for batch in in_parts(batches):
            found = [word_counts(text) for text in batch.text]
            yield batch[["doc", "mark", "toxic"]].assign(
                plain=[not counter((text or "").lower()) for text in batch.text],
                words=[list(f) for f in found], counts=[list(f.values()) for f in found])

    return split


class BlockMaxIndex:
    """Exact nearest examples by cosine, over postings in blocks.

    Postings lie in a few flat arrays, in order of term and block; starts tells
    where those of each term and block begin, most holds their greatest weight.
    """

    def __init__(self, vectors: list[dict[int, float]], block: int = 64):
        # Examples that share their strongest term lie together, which keeps bounds tight.
        self.order = sorted(range(len(vectors)), key=lambda i: (max(vectors[i], key=vectors[i].get), i))
        self.block, self.blocks = block, -(-len(vectors) // block)
        sizes = np.array([len(vectors[i]) for i in self.order], np.int64)
        terms = np.fromiter((t for i in self.order for t in vectors[i]), np.int64, sizes.sum())
        weights = np.fromiter((w for i in self.order for w in vectors[i].values()), float, sizes.sum())
        places = np.repeat(np.arange(len(vectors)), sizes)
        self.terms = int(terms.max(initial=-1)) + 1
        part = terms * self.blocks + places // block
        order = np.argsort(part, kind="stable")
        self.places, self.weights = (places % block).astype(np.int32)[order], weights[order]
        self.starts = np.searchsorted(part[order], np.arange(self.terms * self.blocks + 1))
        most = np.zeros(self.terms * self.blocks)
        np.maximum.at(most, part, weights)
        self.most = most.reshape(self.terms, self.blocks)

    def nearest(self, query: dict[int, float], k: int, without: int | None = None) -> list[tuple[float, int]]:
        """The k best (cosine, example) with a cosine over 0, ties to the smaller example."""
        terms = np.array([t for t in query if t < self.terms], np.int64)
        asked = np.array([query[t] for t in terms.tolist()])
        bounds = asked @ self.most[terms] if len(terms) else np.zeros(self.blocks)
        best: list[tuple[float, int]] = []
        for b in np.argsort(-bounds, kind="stable").tolist():
            if bounds[b] <= 0 or len(best) == k and bounds[b] < -best[-1][0] - 1e-9:
                break
            scores = np.zeros(self.block)
            parts = terms * self.blocks + b
            for weight, i, j in zip(asked.tolist(), self.starts[parts].tolist(), self.starts[parts + 1].tolist(), strict=True):
                if i < j:
                    scores[self.places[i:j]] += weight * self.weights[i:j]
            own = ((-round(float(scores[p]), 9), self.order[b * self.block + p]) for p in np.flatnonzero(scores).tolist())
            best = sorted([*best, *(x for x in own if x[1] != without)])[:k]
        return [(-s, i) for s, i in best]


def word_counts(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


class WordIndex:
    """Exact nearest examples by cosine over all words of whole texts.

    words and counts hold a list for each example: its different words, and how often each occurs.
    """

    def __init__(self, words: pa.ListArray, counts: pa.ListArray):
        self.examples = len(words)
        coded = words.flatten().dictionary_encode()
        self.words = {w: i for i, w in enumerate(coded.dictionary.to_pylist())}
        sizes, words = pc.list_value_length(words).to_numpy(zero_copy_only=False), coded.indices.to_numpy(zero_copy_only=False)
        weights = 1 + np.log(counts.flatten().to_numpy(zero_copy_only=False).astype(np.float32))
        places = np.repeat(np.arange(self.examples, dtype=np.int32), sizes)
        frequency = np.bincount(words, minlength=len(self.words))
        self.unseen = float(np.log(1 + self.examples) + 1)
        idf = np.log((1 + self.examples) / (1 + frequency)) + 1
        self.idf = idf.tolist()
        weights *= idf[words]
        weights /= np.sqrt(np.bincount(places, weights.astype(float) ** 2, self.examples))[places]
        order = np.argsort(words, kind="stable")
        self.places, self.weights = places[order], weights[order].astype(np.float32)
        self.starts = np.concatenate([[0], np.cumsum(frequency)]).tolist()
        # Common words have a weight for every example, which adds up faster than a list.
        common = np.flatnonzero(frequency * 25 > self.examples).tolist()
        self.rows = np.zeros((len(common), self.examples), np.float32)
        self.common = {word: row for row, word in enumerate(common)}
        for row, word in enumerate(common):
            a, b = self.starts[word], self.starts[word + 1]
            self.rows[row, self.places[a:b]] = self.weights[a:b]

    def nearest(self, texts: Iterable[dict[str, int]], k: int, without: list[int] | None = None) -> Iterator[list[tuple[float, int]]]:
        """For each text, given by its word counts, the k best (cosine, example)
        with a cosine over 0, ties to the smaller example."""
        texts, at = iter(texts), -250
        while part := list(islice(texts, 250)):
            at += 250
            common = np.zeros((len(part), len(self.rows)), np.float32)
            sizes, listed = np.ones(len(part)), []
            for n, text in enumerate(part):
                square, own = 0.0, []
                for word, count in text.items():
                    i = self.words.get(word)
                    weight = (1 + log(count)) * (self.unseen if i is None else self.idf[i])
                    square += weight * weight
                    if i in self.common:
                        common[n, self.common[i]] = weight
                    elif i is not None:
                        own.append((self.starts[i], self.starts[i + 1], weight))
                sizes[n] = sqrt(square) or 1.0
                listed.append(own)
            for n, (scores, own) in enumerate(zip(common @ self.rows, listed, strict=True)):
                if own:
                    weights = np.concatenate([self.weights[a:b] * np.float32(w) for a, b, w in own])
                    scores += np.bincount(np.concatenate([self.places[a:b] for a, b, _ in own]), weights, self.examples)
                if without is not None:
                    scores[without[at + n]] = 0
                scores = np.round(scores / np.float32(sizes[n]), 5)
                least = np.partition(scores, -k)[-k] if k < len(scores) else 0
                best = np.flatnonzero((scores >= least) & (scores > 0))
                best = best[np.argsort(-scores[best], kind="stable")][:k]
                yield [(min(1.0, float(scores[i])), int(i)) for i in best]


def vote(near: list[tuple[float, int]], toxic: np.ndarray, least: float = 0.05) -> float:
    """The toxic part of the votes, each weighing the inverse of its distance (plus `least`)."""
    weights = np.array([1 / (1 + least - s) for s, _ in near])
    return float(weights @ toxic[[i for _, i in near]] / weights.sum())


def rising_rates(votes: list[float], toxic: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve from votes to the rate of toxic examples."""
    pools: list[list[float]] = []  # votes, examples, toxic ones
    for v, t in sorted(zip(votes, toxic, strict=True)):
        pools.append([v, 1, t])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            v, n, t = pools.pop()
            pools[-1] = [pools[-1][0] + v, pools[-1][1] + n, pools[-1][2] + t]
    return np.array([v / n for v, n, _ in pools]), np.array([t / (n + 1) for _, n, t in pools])


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_examples: int = 8000, max_terms: int = 2000, neighbours: int = 15) -> DataFrame:
    """One row per document: key, score (0 to 1), evidence.

    labels: (key, label 0/1) rows of the documents to learn from; at most
    max_examples of them are drawn by a hash of the key, and at most max_terms
    terms are kept. Everything else covers all documents and whole texts.
    evidence lists the nearest examples with their keys, labels and cosines.
    Documents without a telling term are compared by all their words; those
    that share no word with an example, empty and null texts among them, get the
    rate of toxic examples without a word. Null labels and keys are ignored in
    `labels`; with nothing to learn from, every score is 0. Other columns are
    not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    drawn = stored(labels.select(F.col(key).alias("doc"), F.col(label).cast("int").alias("toxic"))
                   .where("doc is not null and toxic is not null").groupBy("doc").agg(F.max("toxic").alias("toxic"))
                   .orderBy(F.xxhash64("doc"), "doc").limit(max_examples), "toxicity-labels")
    terms = telling_terms(rows.join(drawn, "doc"), max_terms)
    counted = stored(term_counts(rows, terms), "toxicity-terms")

    n = counted.count()
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    idf = np.array([np.log((1 + n) / (1 + frequency.get(i, 0))) + 1 for i in range(len(terms))])

    def vector(found, counts) -> dict[int, float]:
        weights = idf[found] * (1 + np.log(counts))
        return dict(zip(map(int, found), (weights / np.linalg.norm(weights)).tolist(), strict=True))

    known = sorted(counted.join(drawn, "doc").collect(), key=lambda r: r.doc)
    known = [r for r in known if r.terms]
    vectors = [vector(r.terms, r.counts) for r in known]
    toxic, names = np.array([r.toxic for r in known]), [r.doc for r in known]
    index = BlockMaxIndex(vectors)

    votes = [(vote(near, toxic), r.toxic) for i, r in enumerate(known) if (near := index.nearest(vectors[i], neighbours, i))]
    curve = rising_rates(*zip(*votes, strict=True)) if votes else None

    kind = rows.schema["doc"].dataType.simpleString()
    whole = rows.join(drawn, "doc").withColumn("mark", F.xxhash64("text")).mapInPandas(
        word_lists(terms), f"doc {kind}, mark long, toxic int, plain boolean, words array<string>, counts array<int>").toArrow()
    whole = whole.sort_by([("doc", "ascending"), ("mark", "ascending")]).combine_chunks()
    all_toxic, all_names = whole["toxic"].to_numpy(), whole["doc"].to_pylist()
    lists = whole["words"].combine_chunks(), whole["counts"].combine_chunks()
    words = WordIndex(*lists)
    plain = np.flatnonzero(whole["plain"].to_numpy()).tolist()
    counted_words = (dict(zip(*(x[i].as_py() for x in lists), strict=True)) for i in plain)
    found = zip(plain, words.nearest(counted_words, neighbours, plain), strict=True)
    votes = [(vote(near, all_toxic, COPY), int(all_toxic[i])) for i, near in found if near]
    # Few toxic examples lack telling terms; above the votes they got, rates rise to 1 for a unanimous vote.
    all_curve = None
    if votes:
        at, rates = rising_rates(*zip(*votes, strict=True))
        all_curve = np.array([*at, max(votes)[0], 1.0]), np.array([*rates, rates[-1], 1.0])
    wordless = all_toxic[pc.list_value_length(lists[0]).to_numpy(zero_copy_only=False) == 0]
    otherwise = float(wordless.sum() / (len(wordless) + 1))
    shared = spark.sparkContext.broadcast(((index, toxic, names, curve, 0.05), (words, all_toxic, all_names, all_curve, COPY), otherwise))

    # Arrow keeps what is freed for itself; later jobs of this process need it.
    del whole, lists
    pa.default_memory_pool().release_unused()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        telling, every, otherwise = shared.value
        counter = term_counter(terms)
        for batch in in_parts(batches):
            scores, evidence = [], []
            counts = [counter((text or "").lower()) for text in batch.text]
            others = every[0].nearest((word_counts(t) for t, found in zip(batch.text, counts, strict=True) if not found), neighbours)
            for found in counts:
                index, toxic, names, curve, least = telling if found else every
                near = index.nearest(vector(list(found), list(found.values())), neighbours) if found else next(others)
                scores.append(float(np.interp(vote(near, toxic, least), *curve)) if near and curve else otherwise)
                evidence.append([{"doc": names[i], "toxic": int(toxic[i]), "cosine": s} for s, i in near])
            yield pd.DataFrame({"doc": batch.doc, "score": scores, "evidence": evidence})

    return rows.mapInPandas(judge, f"doc {kind}, score double, evidence array<struct<doc: {kind}, toxic: int, cosine: double>>"
                            ).withColumnRenamed("doc", key)
