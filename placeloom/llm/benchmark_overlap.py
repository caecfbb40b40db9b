"""Benchmark passages in training texts, and texts without them.

Texts are compared by their words: runs of digits, letters and non-ASCII
characters, with A-Z lower-cased. A window is `size` consecutive words of a
benchmark item, or all words of a shorter one. The hashes of all windows go to
every task as a sorted set; each task hashes the windows of its texts, looks
them up and compares the words of those it finds, so that no hash collision
counts. The set holds a block of the benchmark of at most BLOCK_BYTES of text.
A larger benchmark takes several blocks, one after the other, each against all
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.session import stored

#: Benchmark text that one set of windows covers.
BLOCK_BYTES = 16 << 20
#: Text that a task works on at a time.
PART_BYTES = 2 << 20

SPANS = "array<struct<word: int, words: int, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([(name, pa.int32()) for name in ("word", "words", "start", "end")]))
_ITEMS = pa.list_(pa.string())

_SPACE = 32
_LETTERS = np.full(256, _SPACE, np.uint8)
for _byte in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _LETTERS[_byte] = _byte
_LETTERS[65:91] = _LETTERS[97:123]

_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


@lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The normalised words of several texts, in one row.

    bytes: the texts with a space for all that is no part of a word; starts,
    ends: where each word lies there; first: the number of each text's first
    word, and of all words at the end.
    """

    def __init__(self, texts: pa.Array):
        # A line end after each text keeps the words of neighbours apart.
        none, end = (pa.scalar(t, pa.large_string()) for t in ("", "\n"))
        ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), none), none, end)
        _, offsets, data = ended.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(ended) + 1, ended.offset * 8)
        self.raw = np.frombuffer(data, np.uint8, self.offsets[-1]) if len(ended) and data else np.empty(0, np.uint8)
        self.bytes = _LETTERS[self.raw]
        edges = np.flatnonzero(np.diff(self.bytes != _SPACE, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, whatever stands before it."""
        out = np.empty(len(self.starts), np.uint64)
        up, down = _powers(_BASE, PART_BYTES), _powers(pow(_BASE, -1, 1 << 64), PART_BYTES)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + PART_BYTES - 1)))
            size = int(self.ends[to - 1] - begin)
            if size >= len(up):  # a single word longer than a part
                up, down = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self.bytes[begin:begin + size] * up[:size], out=sums[1:])
            starts, ends = self.starts[at:to] - begin, self.ends[at:to] - begin
            out[at:to] = (sums[ends] - sums[starts]) * down[starts]
            at = to
        out ^= out >> np.uint64(32)
        return out * _STEP

    def texts(self, at: np.ndarray) -> list[bytes]:
        whole = self.bytes.tobytes()
        return [whole[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist(), strict=True)]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every `size` consecutive words, from the hashes of the words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _STEP
        out += words[k:k + n]
    return out ^ (out >> np.uint64(29))


@dataclass
class WindowSet:
    """The different windows of one size, in order of their hashes.

    words: where each first occurs among the benchmark's words; the names of
    its items are items[starts[i]:starts[i + 1]].
    """

    size: int
    hashes: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    filter: np.ndarray = field(init=False)
    shift: np.uint64 = field(init=False)

    def __post_init__(self):
        bits = max(10, int(len(self.hashes) * 16).bit_length())
        self.shift = np.uint64(64 - bits)
        self.filter = np.zeros(1 << bits, bool)
        self.filter[self.hashes >> self.shift] = True


class Passages:
    """The windows of a block of the benchmark, ready to be found in texts."""

    def __init__(self, names: list, texts: pa.Array, size: int):
        words = Words(texts)
        known: dict[bytes, int] = {}
        self.ids = np.array([known.setdefault(w, len(known)) for w in words.texts(np.arange(len(words.starts)))], np.int32)
        self.known = known
        # In the order of their names as text, so that lists of items come out sorted.
        self.names = sorted({str(name) for name in names if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        item = np.array([-1 if name is None else number[str(name)] for name in names], np.int64)
        lengths = np.diff(words.first)
        hashes = words.hashes()
        self.sets = [self._windows(hashes, words.first[:-1], lengths, item, n, n == size)
                     for n in sorted({min(size, n) for n in lengths.tolist() if n})]

    def _windows(self, hashes, first, lengths, item, size: int, longer: bool) -> WindowSet:
        chosen = np.flatnonzero(lengths >= size if longer else lengths == size)
        count = lengths[chosen] - size + 1
        at = np.repeat(first[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
        names = np.repeat(item[chosen], count)
        own = window_hashes(hashes, size)[at]
        order = np.lexsort([*(self.ids[at + k] for k in reversed(range(size))), own])
        at, names, own = at[order], names[order], own[order]
        new = np.ones(len(at), bool)
        new[1:] = own[1:] != own[:-1]
        for k in range(size):
            new[1:] |= self.ids[at[1:] + k] != self.ids[at[:-1] + k]
        window = np.cumsum(new) - 1
        pairs = np.unique(np.stack([window, names])[:, names >= 0], axis=1)
        starts = np.searchsorted(pairs[0], np.arange(window[-1] + 2))
        return WindowSet(size, own[new], at[new], starts, pairs[1])

    def find(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray, WindowSet]]:
        """(size, first words, windows, set) of all windows in the texts, for each size."""
        hashes = words.hashes() if self.sets and len(words.starts) else np.empty(0, np.uint64)
        for windows in self.sets:
            own = window_hashes(hashes, windows.size)
            at = np.flatnonzero(windows.filter[own >> windows.shift])
            end = words.first[np.searchsorted(words.first, at, side="right")]
            at = at[at + windows.size <= end]
            place = np.searchsorted(windows.hashes, own[at])
            found_at, found = [], []
            while len(at):
                same = place < len(windows.hashes)
                same[same] = windows.hashes[place[same]] == own[at[same]]
                at, place = at[same], place[same]
                equal = self._equal(words, at, windows.words[place], windows.size)
                found_at.append(at[equal])
                found.append(place[equal])
                # Different windows of one hash lie side by side.
                at, place = at[~equal], place[~equal] + 1
            if found:
                yield windows.size, np.concatenate(found_at), np.concatenate(found), windows

    def _equal(self, words: Words, at: np.ndarray, there: np.ndarray, size: int) -> np.ndarray:
        asked = np.unique((at[:, None] + np.arange(size)).ravel())
        ids = np.array([self.known.get(w, -1) for w in words.texts(asked)], np.int32)
        equal = np.ones(len(at), bool)
        for k in range(size):
            equal &= ids[np.searchsorted(asked, at + k)] == self.ids[there + k]
        return equal


def _overlaps(passages: Passages, texts: pa.Array, spans: pa.Array, items: pa.Array) -> tuple[Words, list, list]:
    """The words of the texts, and the spans and items of each, those found before included."""
    words = Words(texts)
    n = len(words.starts)
    change = np.zeros(n + 1, np.int64)
    named: dict[int, np.ndarray] = {}
    for size, at, found, windows in passages.find(words):
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
        text = np.searchsorted(words.first, at, side="right") - 1
        order = np.argsort(text, kind="stable")
        edges = np.flatnonzero(np.diff(text[order], prepend=-1, append=-1)) if len(at) else []
        for a, b in zip(edges[:-1], edges[1:]):
            mark = named.setdefault(int(text[order[a]]), np.zeros(len(passages.names), bool))
            for w in np.unique(found[order[a:b]]).tolist():
                mark[windows.items[windows.starts[w]:windows.starts[w + 1]]] = True
    for i in np.flatnonzero(pc.list_value_length(spans).to_numpy(zero_copy_only=False)).tolist():
        for s in spans[i].as_py():
            change[words.first[i] + s["word"]] += 1
            change[words.first[i] + s["word"] + s["words"]] -= 1

    hit = np.cumsum(change[:-1]) > 0
    runs = np.diff(hit, prepend=False, append=False)
    runs[words.first[:-1][words.first[:-1] < n]] |= hit[words.first[:-1][words.first[:-1] < n]]
    begin = np.flatnonzero(runs[:-1] & hit) if n else np.empty(0, np.int64)
    ends = np.flatnonzero(runs)
    end = ends[np.searchsorted(ends, begin, side="right")] if len(begin) else begin
    all_spans: list[list] = [[] for _ in range(len(texts))]
    if len(begin):
        characters = np.concatenate([[0], np.cumsum((words.raw & 0xC0) != 0x80)])
        text = np.searchsorted(words.first, begin, side="right") - 1
        base = characters[words.offsets[text]]
        rows = np.stack([begin - words.first[text], end - begin,
                         characters[words.starts[begin]] - base, characters[words.ends[end - 1]] - base], 1)
        for i, row in zip(text.tolist(), rows.tolist(), strict=True):
            all_spans[i].append(dict(zip(("word", "words", "start", "end"), row, strict=True)))
    all_items = items.to_pylist()
    for i, mark in named.items():
        new = [passages.names[k] for k in np.flatnonzero(mark)]
        all_items[i] = sorted({*all_items[i], *new}) if all_items[i] else new
    return words, all_spans, all_items


def _cut(text: str | None, spans: list[dict]) -> str | None:
    """The text without the characters of its spans."""
    if not spans:
        return text
    edges = [0, *(p for s in spans for p in (s["start"], s["end"])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _parts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most PART_BYTES of text, or a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _blocks(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[Passages]:
    """The benchmark's windows, in blocks of about BLOCK_BYTES of text."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        yield Passages(part["item"].to_pylist(), part["text"].combine_chunks(), size), block == blocks - 1


def _marked(docs: DataFrame, text: str, benchmark: DataFrame, item: str, passage: str, size: int, finish) -> DataFrame:
    """docs after `finish(batch, words, spans, items)`, a (columns, schema) pair: see the callers."""
    make, schema = finish
    spans, items = "overlap spans", "overlap items"
    rows = docs.withColumns({spans: F.array().cast(SPANS), items: F.array().cast("array<string>")})
    for passages, last in _blocks(benchmark, item, passage, size):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def mark(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in _parts(batches, text):
                words, found, named = _overlaps(shared.value, batch[text], batch[spans], batch[items])
                if last:
                    yield make(batch.drop_columns([spans, items]), words, found, named)
                else:
                    at = batch.schema.names.index(spans)
                    yield batch.set_column(at, spans, pa.array(found, _SPANS)).set_column(at + 1, items, pa.array(named, _ITEMS))

        rows = rows.mapInArrow(mark, schema if last else rows.schema)
        if not last:
            rows = stored(rows, "benchmark-overlaps")
    return rows


def overlaps(docs: DataFrame, benchmark: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text",
             item: str = "item_id", passage: str = "text") -> DataFrame:
    """One row per document: key, n_words, spans, items.

    spans: the stretches of words that lie in a window of the benchmark, each
    with its first word and number of words, and with its start and end in
    characters. items: the benchmark items with a window in the text, as text
    and in its order. Null and wordless texts have neither. Rows that repeat a
    key are judged one by one. Items of the same key count as one; those
    without a key mark spans but aren't listed. Other columns are not read.
    """
    def report(batch: pa.RecordBatch, words: Words, spans: list, items: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch["key"], pa.array(np.diff(words.first), pa.int64()), pa.array(spans, _SPANS), pa.array(items, _ITEMS)],
            ["key", "n_words", "spans", "items"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = _marked(rows, "text", benchmark, item, passage, size,
                    (report, f"key {kind}, n_words long, spans {SPANS}, items array<string>"))
    return found.withColumnRenamed("key", key)


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10, whole: bool = False, text: str = "text",
                  item: str = "item_id", passage: str = "text") -> DataFrame:
    """The documents without the benchmark's passages, all columns as they were.

    Cuts the passages out of the texts or, if `whole`, leaves out the documents
    that hold any. Spaces and marks beside a passage stay.
    """
    def clean(batch: pa.RecordBatch, words: Words, spans: list, items: list) -> pa.RecordBatch:
        if whole:
            return batch.filter(pa.array([not s for s in spans], pa.bool_()))
        at = batch.schema.names.index(text)
        if not any(spans):
            return batch
        cut = [_cut(t, s) for t, s in zip(batch[text].to_pylist(), spans, strict=True)]
        return batch.set_column(at, batch.schema.field(at), pa.array(cut, batch.schema.field(at).type))

    return _marked(docs, text, benchmark, item, passage, size, (clean, docs.schema))
