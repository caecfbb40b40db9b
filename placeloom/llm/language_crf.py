"""Languages of words and texts by a linear-chain conditional random field.

Every word of a text gets a probability for each language from its letters
(n-grams, among them the word's first and last letters), from word lists of the
languages, and from its neighbours through learned transitions. That labels
code-switched text word by word; a document's language is the one that most of
its words speak.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.llm.parts import in_parts
from placeloom.session import stored
from placeloom.llm.word_cache import WordCache

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Weights are kept for this many hashed n-grams.
BUCKETS = 1 << 18
LONGEST = 4
#: A word enters a language's list when its examples hold it this often.
LISTED = 3


def words_of(text: str | None) -> list[str]:
    """The words of a text, none if it has no letter (½ and ² look like words otherwise)."""
    return LETTERS.findall(text.lower()) if text and any(map(str.isalpha, text)) else []


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 1- to 4-grams of all words, blank-framed, and where each word's begin."""
    parts = [_ngrams(words[i:i + 10_000]) for i in range(0, len(words), 10_000)]
    sizes = np.concatenate([s for _, s in parts])
    return np.concatenate([b for b, _ in parts]), np.cumsum(sizes) - sizes


def _ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The same for some of the words, with each word's number of n-grams."""
    letters = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))  # letters from here to the word's end
    key, buckets, owner = np.zeros(len(letters), np.uint64), [], []
    for n in range(1, LONGEST + 1):
        key = key * np.uint64(0x9E3779B97F4A7C15) + np.append(letters[n - 1:], np.zeros(n - 1, np.uint64)) + np.uint64(n)
        whole = left >= n
        mixed = key[whole] * np.uint64(0xC2B2AE3D27D4EB4F)
        buckets.append((mixed >> np.uint64(46)).astype(np.int32))
        owner.append(word[whole])
    owner = np.concatenate(owner)
    return np.concatenate(buckets)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def chain(potentials: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages at every word, each up to a factor.

    potentials: (words, languages), of all texts one after another. moves:
    (languages, languages). first: whether a word begins a text; what comes
    before it then has no influence. The texts are cut into about as many
    spans as a span has words. Spans are first multiplied out side by side,
    then linked, so numpy takes a step for all spans at once.
    """
    n, k = potentials.shape
    span = max(1, int(np.sqrt(n)))
    spans = -(-n // span)
    here = np.ones((spans * span, k))
    here[:n] = potentials
    cut = np.ones(spans * span, bool)
    cut[:n] = first
    here, cut = here.reshape(spans, span, k), cut.reshape(spans, span)
    free = np.ones_like(moves)
    step = np.where(cut[..., None, None], free, moves)  # into each word

    through = np.broadcast_to(np.eye(k), (spans, k, k))
    for t in range(span):
        through = through @ step[:, t] * here[:, t, None]
        through = through / through.max((1, 2), keepdims=True)
    into, back = np.ones((spans, k)), np.ones((spans, k))
    for s in range(1, spans):
        into[s] = into[s - 1] @ through[s - 1]
        into[s] /= into[s].sum()
        back[-s - 1] = through[-s] @ back[-s]
        back[-s - 1] /= back[-s - 1].sum()

    forward, backward = np.empty_like(here), np.empty_like(here)
    for t in range(span):
        into = (into[:, None] @ step[:, t])[:, 0] * here[:, t]
        into /= into.sum(1, keepdims=True)
        forward[:, t] = into
    for t in reversed(range(span)):
        backward[:, t] = back
        back = (step[:, t] @ (here[:, t] * back)[..., None])[..., 0]
        back /= back.sum(1, keepdims=True)
    return forward.reshape(-1, k)[:n], backward.reshape(-1, k)[:n]


class LanguageModel:
    """A trained field: weights of n-grams, of word lists and of transitions."""

    def __init__(self, languages: list[str], lists: dict[str, int]):
        k = len(languages)
        self.languages, self.lists = languages, lists
        self.letters, self.listed, self.moves = np.zeros((BUCKETS, k)), np.zeros((k, k)), np.zeros((k, k))

    def _listed(self, words: list[str]) -> np.ndarray:
        """Whether each word is on each language's list."""
        found = np.fromiter((self.lists.get(w, 0) for w in words), np.int64, len(words))
        return (found[:, None] >> np.arange(len(self.languages)) & 1).astype(float)

    def _emissions(self, buckets: np.ndarray, starts: np.ndarray, listed: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.letters[buckets], starts) + listed @ self.listed

    def emissions(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What the words say without their neighbours, as WordCache takes it."""
        weights = self._emissions(*ngrams(words), self._listed(words))
        return weights.ravel(), np.full(len(words), len(self.languages))

    def marginals(self, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of every language at every word."""
        forward, backward = chain(np.exp(weights - weights.max(1, keepdims=True)), np.exp(self.moves), first)
        both = forward * backward
        return both / both.sum(1, keepdims=True)

    def train(self, words: list[str], spoken: np.ndarray, first: np.ndarray, rounds: int = 30,
              rate: float = 0.3, penalty: float = 1e-3) -> None:
        """Fit to words in order, their languages, and which of them begin a text."""
        distinct = list(dict.fromkeys(words))
        number = {w: i for i, w in enumerate(distinct)}
        at = np.fromiter(map(number.get, words), np.int64, len(words))
        buckets, starts = ngrams(distinct)
        listed, k = self._listed(distinct), len(self.languages)
        owner = np.repeat(np.arange(len(distinct), dtype=np.int32), np.diff(starts, append=len(buckets)))
        gold = np.eye(k)[spoken]
        inner = ~first[1:]
        seen = gold[:-1][inner].T @ gold[1:][inner]
        steps = [np.zeros_like(w) for w in (self.letters, self.listed, self.moves)]
        for _ in range(rounds):
            weights = self._emissions(buckets, starts, listed)[at]
            here, moves = np.exp(weights - weights.max(1, keepdims=True)), np.exp(self.moves)
            forward, backward = chain(here, moves, first)
            both = forward * backward
            over = both / both.sum(1, keepdims=True) - gold
            before, after = forward[:-1][inner], (here * backward)[1:][inner]
            pairs = moves * (before.T @ (after / ((before @ moves) * after).sum(1, keepdims=True)))
            per_word = np.stack([np.bincount(at, over[:, j], len(distinct)) for j in range(k)], 1)
            slopes = (np.stack([np.bincount(buckets, per_word[owner, j], BUCKETS) for j in range(k)], 1),
                      listed.T @ per_word, pairs - seen)
            for weight, slope, total in zip((self.letters, self.listed, self.moves), slopes, steps, strict=True):
                slope = slope / len(words) + penalty * weight / len(words)
                total += slope ** 2
                weight -= rate * slope / np.sqrt(total + 1e-16)


def learn(examples: pd.DataFrame, run: int = 40, seed: int = 7) -> LanguageModel:
    """A model from texts and their languages.

    The texts are cut into runs of about `run` words, and runs of all
    languages are dealt into made-up code-switched texts, which teach the
    transitions.
    """
    languages = sorted(set(examples.language))
    texts = [(languages.index(lang), words_of(text)) for text, lang in zip(examples.text, examples.language, strict=True)]
    counts = [Counter() for _ in languages]
    for lang, words in texts:
        counts[lang].update(words)
    lists: dict[str, int] = Counter()
    for lang, count in enumerate(counts):
        for word, n in count.items():
            if n >= LISTED:
                lists[word] |= 1 << lang
    model = LanguageModel(languages, dict(lists))
    pick = np.random.default_rng(seed)
    runs = []
    for lang, words in texts:
        cuts = np.flatnonzero(pick.random(len(words)) < 1 / run).tolist()
        runs += [(lang, words[a:b]) for a, b in zip([0, *cuts], [*cuts, len(words)], strict=True) if a < b]
    runs = [runs[i] for i in pick.permutation(len(runs))]
    words = [w for _, ws in runs for w in ws]
    if words and len(languages) > 1:
        first = np.zeros(len(words), bool)
        first[np.cumsum([0, *(len(ws) for _, ws in runs[:-1])])[::5]] = True
        model.train(words, np.repeat([lang for lang, _ in runs], [len(ws) for _, ws in runs]), first)
    return model


def examples_of(docs: DataFrame, key: str, text: str, language: str, learn_from, per_language: int) -> pd.DataFrame:
    """At most per_language texts of each language, drawn by a hash of the key."""
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("doc"), "doc"))
    drawn = (docs.where(learn_from).select(F.col(key).alias("doc"), F.col(language).alias("language"))
             .where("doc is not null and language is not null").withColumn("place", place)
             .where(F.col("place") <= per_language).groupBy("doc").agg(F.min("language").alias("language")))
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return texts.join(stored(drawn, "language-examples"), "doc").orderBy("doc", "text").select("text", "language").toPandas()


def identify(docs: DataFrame, learn_from=None, key: str = "doc_id", text: str = "text", language: str = "lang",
             per_language: int = 100) -> DataFrame:
    """One row per document: key, language, score, words.

    language speaks most of the document's words and score (0 to 1) is its
    part of them; `words` counts the words of every language. Texts without a
    letter, null and empty ones among them, are `und` with score 0, and so is
    every text when there is nothing to learn from.

    The model learns from documents that the condition learn_from selects and
    whose language is not null: at most per_language whole texts of each
    language, on the driver. Other columns are not read.
    """
    model = learn(examples_of(docs, key, text, language, F.lit(True) if learn_from is None else learn_from, per_language))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        k = len(model.languages)
        cache = WordCache(model.emissions, np.float64, limit=200_000)
        for part in in_parts(batches):
            words = [words_of(t) if k else [] for t in part.text]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            spoken = np.zeros((len(words), k))
            if sizes.any():
                weights, _ = cache.lookup([w for doc in words for w in doc])
                starts = (np.cumsum(sizes) - sizes)[sizes > 0]
                first = np.zeros(sizes.sum(), bool)
                first[starts] = True
                spoken[sizes > 0] = np.add.reduceat(model.marginals(weights.reshape(-1, k), first), starts)
            best = spoken.argmax(1) if k else sizes
            yield pd.DataFrame({
                "doc": part.doc, "language": [model.languages[b] if n else UNKNOWN for b, n in zip(best, sizes, strict=True)],
                "score": [min(1.0, s[b] / n) if n else 0.0 for s, b, n in zip(spoken, best, sizes, strict=True)],
                "words": [dict(zip(model.languages, s.tolist(), strict=True)) for s in spoken]})

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc {kind}, language string, score double, words map<string, double>"
                            ).withColumnRenamed("doc", key)
